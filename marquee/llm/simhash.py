"""SimHash near-duplicate documents, compared bit plane by bit plane.

Every text gets a 64-bit fingerprint. Fingerprints within ``radius`` bits of
each other leave some of ``m`` equal bit blocks untouched, so they meet in a bucket
keyed by those blocks. Inside a bucket the fingerprints are stored as vertical
bit planes: one bitwise operation advances the distance counters of 64 pairs,
and a fingerprint's row is abandoned once all its pairs are past the radius.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.shared import connected_components, in_parts, settled, sized

SEED = 42
BITS = 64
# Fingerprints meant to share a bucket, and the most that one comparison takes:
# larger buckets are cut into parts, and every pair of parts is compared.
BUCKET = 512
PART = 2048

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_PLACE = (np.arange(8) * 256).astype(np.uint16)


def text_fingerprint(text: str | None, shingle: int) -> int:
    """Majority bits of the XXH64 hashes of all word shingles, repeats included."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = list(itertools.accumulate(map((1).__add__, map(len, words)), initial=0))
    pieces = (joined[a : b - 1] for a, b in zip(ends, ends[shingle:]))
    hashes = np.fromiter((xxhash.xxh64_intdigest(p, SEED) for p in pieces), np.uint64, len(words) - shingle + 1)
    places = hashes.view(np.uint8).reshape(-1, 8) + _BYTE_PLACE
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    return int.from_bytes(np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """64-bit fingerprint of a text column as a signed long; NULL and wordless texts give 0."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return of_texts(text)


def close_rows(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows with a partner within ``radius`` bits, and each one's partners as packed bits.

    The distance counters start at ``2**k - 1 - radius``, so a pair that passes the
    radius carries out of the top bit, which marks it as too far for good.
    """
    n = len(prints)
    lanes = -(-n // 64)
    bits = np.unpackbits(prints.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    padded = np.zeros((BITS, lanes * 64), np.uint8)
    padded[:, :n] = bits.T
    planes = np.packbits(padded, axis=1, bitorder="little").view(np.uint64)
    ones = np.uint64(0xFFFFFFFFFFFFFFFF)
    rows = np.arange(n)
    over = np.zeros((n, lanes), np.uint64)
    over[rows, rows // 64] = np.uint64(1) << (rows % 64).astype(np.uint64)  # a print is no partner of itself
    if n % 64:
        over[:, -1] |= ones << np.uint64(n % 64)
    width = max(1, radius.bit_length())
    start = 2**width - 1 - radius
    counters = [np.full((n, lanes), ones if start >> k & 1 else 0, np.uint64) for k in range(width)]
    flip = np.where(bits, ones, np.uint64(0))
    for plane in range(BITS):
        carry = planes[plane][None, :] ^ flip[rows, plane][:, None]
        for k in range(width):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        over |= carry
        if plane % 8 == 7:
            alive = (over != ones).any(axis=1)
            if not alive.all():
                rows, over = rows[alive], over[alive]
                counters = [c[alive] for c in counters]
                if not len(rows):
                    break
    return rows, ~over


def bucket_links(ids: np.ndarray, prints: np.ndarray, radius: int) -> tuple[list[int], list[int]]:
    """Links that tie each connected set of a bucket to its smallest id, one per further member."""
    rows, near = close_rows(prints, radius)
    at = {int(r): k for k, r in enumerate(rows)}
    left, right, seen = [], [], set()
    for row in at:
        if row in seen:
            continue
        seen.add(row)
        members, edge = [row], [row]
        while edge:
            reached = np.bitwise_or.reduce(near[[at[r] for r in edge]], axis=0)
            found = np.flatnonzero(np.unpackbits(reached.view(np.uint8), bitorder="little"))
            edge = [int(r) for r in found if int(r) not in seen]
            seen.update(edge)
            members += edge
        own = ids[members]
        root = int(own.min())
        left += [int(i) for i in own if i != root]
        right += [root] * (len(left) - len(right))
    return left, right


def untouched_blocks(n: int, radius: int) -> list[int]:
    """Bit masks of which two prints within ``radius`` agree on at least one.

    Of ``m`` blocks, ``m - radius`` stay equal. More blocks give longer, more
    selective masks; ``m`` is the smallest whose masks spread ``n`` prints over
    buckets of :data:`BUCKET`.
    """
    for m in range(radius + 1, min(BITS, radius + 5)):
        cuts = [round(k * BITS / m) for k in range(m + 1)]
        blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
        masks = [sum(c) for c in itertools.combinations(blocks, m - radius)]
        if n <= BUCKET << min(mask.bit_count() for mask in masks):
            break
    return masks


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that connect the ids of all prints within ``radius`` bits.

    ``prints`` has one row ``id, print`` per distinct fingerprint. A connected
    set of a bucket is returned as a star, not as all its pairs.
    """
    n = prints.count()
    masks = untouched_blocks(n, radius)
    buckets = max(1, math.ceil(n / BUCKET))
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(
        *[
            F.struct(F.lit(k).alias("mask"), F.pmod(F.xxhash64(F.col("print").bitwiseAND(F.lit(m))), F.lit(buckets)).alias("bucket"))
            for k, m in enumerate(signed)
        ]
    )
    keyed = prints.select("id", "print", F.explode(keys).alias("k")).select("id", "print", "k.*")
    cut = in_parts(keyed, ["mask", "bucket"], PART)
    own = F.pmod(F.xxhash64("print", F.lit("part")), F.col("parts"))
    paired = cut.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    paired = paired.select(
        "mask", "bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id", "print"
    )

    def links(group: pd.DataFrame) -> pd.DataFrame:
        a, b = bucket_links(group["id"].to_numpy(), group["print"].to_numpy().view(np.uint64), radius)
        return pd.DataFrame({"a": np.array(a, np.int64), "b": np.array(b, np.int64)})

    return paired.groupBy("mask", "bucket", "i", "j").applyInPandas(links, "a long, b long")


def simhash_groups(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id, print, component_id`` for every row of ``docs (doc_id, text)``.

    Texts whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links. Texts without
    words, NULL included, have fingerprint 0 and link like any other. A row
    without ``doc_id`` gets the component of equal fingerprints (NULL if none has an id)
    and links no others. Repeated rows get the same result.
    """
    prints = settled(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("print")), "simhash")
    first = prints.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("id"))
    first = settled(first, "simhash-distinct")
    roots = connected_components(near_links(first, radius)).withColumnRenamed("node", "id")
    of_print = first.join(roots, "id", "left").select("print", F.coalesce("root", "id").alias("component_id"))
    return prints.join(of_print, "print", "left").select("doc_id", "print", "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with the smallest ``doc_id`` of every SimHash group; rows without an id stay."""
    groups = simhash_groups(docs.select("doc_id", "text"), shingle, radius)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(sized(settled(copies, "simhash-copies")), "doc_id", "left_anti").select(*docs.columns)
