"""Removal of passages that repeat across documents, by seed and extend.

A window is ``length`` consecutive words. Winnowing picks the smallest hash among the word
groups of each window as its seed, so equal windows have equal seeds, wherever they
stand. Documents meet on seeds alone; only where a seed is shared is the match extended
both ways, as the strip of all windows that chose the seed. Strips found whole in an
earlier document are settled at once; the others are compared window by window.
Neighbouring repeats join into maximal ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.shared import settled, sized

_BASE = 0x9E3779B97F4A7C15 | 1


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` neighbours, built from runs of half the size."""
    if len(words) < length:
        return words[:0]
    total, covered, power, size = None, 0, words, 1
    while True:
        if length & size:
            part = power[covered : covered + len(words) - length + 1]
            total = part if total is None else total * np.uint64(pow(_BASE, size, 1 << 64)) + part
            covered += size
        if covered == length:
            return _mixed(total)
        power = power[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + power[size:]
        size *= 2


def run_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def text_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def window_seeds(words: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Per window of ``length`` words: its seed and the hashes of the single words."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    group = (length + 1) // 2
    return run_minima(run_hashes(hashes, group), length - group + 1) if len(words) >= length else hashes[:0], hashes


def _strips(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last-plus-one window of every run of equal seeds."""
    cuts = np.flatnonzero(seeds[1:] != seeds[:-1]) + 1
    return np.concatenate(([0], cuts)), np.concatenate((cuts, [len(seeds)]))


def shared_seeds(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id, seeds``: per document its seeds that other documents have too."""

    def seeds_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(window_seeds(text_words(t), length)[0]).view(np.int64) for t in batch["text"]]
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), [len(f) for f in found])
            yield pd.DataFrame({"doc_id": doc_ids, "seed": np.concatenate(found) if found else np.zeros(0, np.int64)})

    seeds = settled(docs.select("doc_id", "text").mapInPandas(seeds_of, "doc_id long, seed long"), "passage-seeds")
    shared = seeds.groupBy("seed").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    return seeds.join(shared.select("seed"), "seed").groupBy("doc_id").agg(F.collect_list("seed").alias("seeds"))


def strips_at(docs: DataFrame, length: int) -> DataFrame:
    """One row per strip of windows whose seed is in the document's ``seeds``.

    ``first`` is the strip's first window, ``windows`` the hash of each, ``strip`` that of all.
    """

    def strips_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text_hash, text, wanted in batch[["doc_id", "text_hash", "text", "seeds"]].itertuples(index=False):
                seeds, hashes = window_seeds(text_words(text), length)
                if not len(seeds):
                    continue
                windows = run_hashes(hashes, length).view(np.int64)
                starts, ends = _strips(seeds)
                found = np.isin(seeds[starts], np.asarray(wanted, np.int64).view(np.uint64))
                for a, b in zip(starts[found], ends[found]):
                    strip = xxhash.xxh64_intdigest(windows[a:b].tobytes()) - (1 << 63)
                    rows.append((doc_id, text_hash, int(seeds[a]) - (1 << 63), strip, int(a), windows[a:b]))
            yield pd.DataFrame(rows, columns=["doc_id", "text_hash", "seed", "strip", "first", "windows"])

    kinds = "doc_id long, text_hash long, seed long, strip long, first int, windows array<long>"
    return docs.mapInPandas(strips_of, kinds)


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id, text_hash, runs``: runs of windows ``[first, size]`` that an earlier document has too."""
    seeds = sized(settled(shared_seeds(docs, length), "passage-shared"), "seeds")
    strips = settled(strips_at(docs.join(seeds, "doc_id"), length), "passage-strips")
    place = ["doc_id", "text_hash", "first"]
    firsts = settled(strips.groupBy("seed", "strip").agg(F.min("doc_id").alias("earliest")), "passage-firsts")
    judged = strips.select(*place, "seed", "strip", F.size("windows").alias("size")).join(firsts, ["seed", "strip"])
    whole = judged.where("earliest < doc_id").select(*place, "size")
    # Where all strips of a seed are equal, that settles it. Elsewhere windows are compared one
    # by one. A window's first document holds it in a strip that no earlier document has
    # whole, so those strips alone tell where each window occurs first.
    varied = firsts.groupBy("seed").agg(F.min("strip").alias("a"), F.max("strip").alias("b")).where("a <> b").select("seed")
    open_ = firsts.join(varied, "seed").select("seed", "strip", F.col("earliest").alias("doc_id"))
    own = strips.join(open_, ["seed", "strip", "doc_id"])
    windows = own.select("doc_id", "text_hash", "seed", "first", F.posexplode("windows").alias("k", "window"))
    earliest = windows.groupBy("seed", "window").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    single = (
        windows.join(earliest, ["seed", "window"])
        .where("a < doc_id")
        .select("doc_id", "text_hash", (F.col("first") + F.col("k")).alias("first"), F.lit(1).alias("size"))
    )
    runs = whole.union(single).groupBy("doc_id", "text_hash")
    return runs.agg(F.collect_list(F.struct("first", "size")).alias("runs"))


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Every row of ``docs (doc_id, text)`` without the passages an earlier document has.

    A word goes if some window of ``length`` words covers it whose words also stand together in a
    document with a smaller ``doc_id``; windows are judged on the texts as given. Returns
    ``doc_id, kept_text`` (kept words joined by one space), ``n_words``, ``n_removed`` and
    ``removed``, the maximal repeats as ``[first word, words]``. A NULL text has no words. A row
    without ``doc_id`` comes before and after no other, so nothing is removed from it or for it.
    Repeated rows get the same result.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    runs = settled(repeated_windows(rows.where("doc_id is not null and text is not null"), length), "passage-runs")

    @F.pandas_udf("kept_text string, n_words long, n_removed long, removed array<struct<first: long, words: long>>")
    def cut(texts: pd.Series, firsts: pd.Series, sizes: pd.Series) -> pd.DataFrame:
        found = []
        for text, first, size in zip(texts, firsts, sizes):
            words = text_words(text)
            if first is None:
                found.append((b" ".join(words).decode("utf-8", "surrogatepass"), len(words), 0, []))
                continue
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, first, 1)
            np.add.at(change, first + size + length - 1, -1)
            gone = np.cumsum(change)[:-1] > 0
            edges = np.flatnonzero(np.diff(np.concatenate(([0], gone, [0]))))
            kept = b" ".join([w for w, g in zip(words, gone.tolist()) if not g])
            spans = [{"first": int(a), "words": int(b - a)} for a, b in zip(edges[::2], edges[1::2])]
            found.append((kept.decode("utf-8", "surrogatepass"), len(words), int(gone.sum()), spans))
        return pd.DataFrame(found, columns=["kept_text", "n_words", "n_removed", "removed"])

    placed = rows.join(sized(runs, "runs"), ["doc_id", "text_hash"], "left")
    return placed.select("doc_id", cut("text", "runs.first", "runs.size").alias("cut")).select("doc_id", "cut.*")
