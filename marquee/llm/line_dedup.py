"""Removal of lines that repeat across documents, exactly or with one word changed.

The edit distance counts words. All variants of a line that lack one word are hashed;
two lines are one edit apart exactly if they share such a variant (a word exchanged at
the same place) or if one line is a variant of the other (a word added). Lines meet on
these hashes and the distance is verified on the words themselves.

Variants are only made for lines that can have a partner: one edit leaves the first or
the last half of a line as it was, so a line whose halves no other line has is done.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.shared import settled, sized

# Bits kept of a word's hash, so that the sum over a line of eight million words fits a long.
HASH_BITS = 40
# How a variant came about: a word was left out for an exchange, or to match a shorter line
# that stands whole. Exchanges meet each other; the other two meet across.
EXCHANGE, SHORTER, WHOLE = 0, 1, 2

PLACE = ["doc_id", "text_hash", "line_no"]


def _plain(line: Column | str) -> Column:
    """A line in lower case without white space at its ends."""
    return F.trim(F.lower(line), F.lit(" \t\r"))


def _halves(line: Column, n: Column) -> Column:
    """The halves a line of ``n`` words shares with any line one edit away: ``side, words, hash``.

    Lines of ``n`` and ``n + 1`` words are compared on the half length of the shorter one.
    """
    longer, shorter = F.floor(n / 2).cast("int"), F.floor((n - 1) / 2).cast("int")

    def half(side: int, k: Column) -> Column:
        part = F.call_function("substring_index", line, F.lit(" "), k if side == 0 else -k)
        return F.struct(F.lit(side).alias("side"), k.alias("words"), F.xxhash64(F.lit(side), k, part).alias("hash"))

    return F.array_distinct(F.array(half(0, longer), half(1, longer), half(0, shorter), half(1, shorter)))


def _variants(lines: DataFrame) -> DataFrame:
    """Hashed variants of ``lines (line, low, high, words)`` as ``variant, kind, line, at``.

    Words are left out from place ``low`` up to ``high``. The hash of a variant is put together
    from running sums over the words before and after the gap, so a line of n words costs n
    steps, not n times its length.
    """
    word = lines.select("line", "low", "high", F.size("words").alias("n"), F.posexplode("words").alias("at", "word"))
    mixed = lambda at: F.shiftrightunsigned(F.xxhash64("word", at), 64 - HASH_BITS)
    word = word.select("line", "low", "high", "n", "at", mixed(F.col("at")).alias("here"), mixed(F.col("at") - 1).alias("moved"))
    line = Window.partitionBy("line")
    so_far = line.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    word = word.select(
        "line", "low", "high", "n", "at",
        (F.sum("here").over(so_far) - F.col("here")).alias("head"),
        (F.sum("here").over(line) - F.sum("here").over(so_far)).alias("tail"),
        (F.sum("moved").over(line) - F.sum("moved").over(so_far)).alias("moved_tail"),
        F.sum("here").over(line).alias("all"),
    )
    made = lambda kind, variant: F.struct(variant.alias("variant"), F.lit(kind).cast("tinyint").alias("kind"))
    inside = (F.col("at") >= F.col("low")) & (F.col("at") < F.col("high"))
    found = F.array(
        F.when(inside, made(EXCHANGE, F.xxhash64("n", "at", F.col("head") + F.col("tail")))),
        F.when(inside, made(SHORTER, F.xxhash64(F.col("n") - 1, F.col("head") + F.col("moved_tail")))),
        F.when(F.col("at") == 0, made(WHOLE, F.xxhash64("n", "all"))),
    )
    return word.select("line", "at", F.explode(F.array_compact(found)).alias("v")).select("v.*", "line", "at")


def _one_edit(a: Column, b: Column, at: Column) -> Column:
    """Whether word lists ``a`` and ``b`` differ by exactly the word at ``at`` of the longer one."""
    cut = lambda w: F.concat(F.slice(w, F.lit(1), at), F.slice(w, at + 2, F.greatest(F.size(w) - at - 1, F.lit(0))))
    return (
        F.when(F.size(a) == F.size(b), cut(a) == cut(b)).when(F.size(a) > F.size(b), cut(a) == b).otherwise(a == cut(b))
    )


def _partnered(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``line, place, low, high, words`` of each distinct line that has a half in common with another."""
    halves = places.where("halves is not null").select("line", *PLACE, "n", F.explode("halves").alias("half"))
    common = halves.groupBy("half.hash").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a <> b")
    common = settled(common.select("hash"), "line-halves")
    # With the first half in common, the edit lies behind it; with the last one, before it.
    first = F.col("half.side") == 0
    low = F.min(F.when(first, F.col("half.words")).otherwise(0)).alias("low")
    high = F.max(F.when(first, F.col("n")).otherwise(F.col("n") - F.col("half.words"))).alias("high")
    found = halves.withColumn("hash", F.col("half.hash")).join(sized(common), "hash")
    found = settled(found.groupBy("line").agg(F.min(F.struct(*PLACE)).alias("place"), low, high), "line-partners")
    # The words are read again where each line stands first.
    wanted = found.groupBy(F.col("place.doc_id").alias("own_id"), F.col("place.text_hash").alias("own_hash"))
    wanted = sized(settled(wanted.agg(F.collect_list(F.struct("line", "place", "low", "high")).alias("wanted")), "line-wanted"), "wanted")
    held = docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["own_id"]) & (docs["text_hash"] == wanted["own_hash"]))
    held = held.select(F.split("text", "\n").alias("lines"), F.explode("wanted").alias("w"))
    words = F.split(_plain(F.element_at("lines", F.col("w.place.line_no") + 1)), " ").alias("words")
    return settled(held.select("w.*", words).dropDuplicates(["line"]), "line-words")


def _near_lines(lines: DataFrame) -> DataFrame:
    """``line`` of those ``lines (line, place, low, high, words)`` that are one word from an earlier one."""
    variants = settled(_variants(lines), "line-variants")
    common = variants.groupBy("variant").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a <> b")
    common = variants.join(sized(settled(common.select("variant"), "line-common")), "variant")
    met = settled(common.join(lines.select("line", "place"), "line"), "line-met")
    first = met.groupBy("variant", "kind").agg(F.min(F.struct("place", "line", "at")).alias("first"))
    partner = F.when(F.col("kind") == SHORTER, WHOLE).when(F.col("kind") == WHOLE, SHORTER).otherwise(EXCHANGE).cast("tinyint")
    pairs = met.join(first.select("variant", partner.alias("kind"), "first"), ["variant", "kind"]).where("first.place < place")
    gap = F.when(F.col("kind") == WHOLE, F.col("first.at")).otherwise(F.col("at"))
    pairs = pairs.select("line", F.col("first.line").alias("earlier"), gap.alias("at")).distinct()
    earlier = lines.select(F.col("line").alias("earlier"), F.col("words").alias("earlier_words"))
    verified = pairs.join(lines.select("line", "words"), "line").join(earlier, "earlier")
    return verified.where(_one_edit(F.col("words"), F.col("earlier_words"), F.col("at"))).select("line").distinct()


def repeated_lines(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """``doc_id, text_hash, gone``: per document the sorted numbers (from 0) of its repeated lines."""
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    lines = docs.select("doc_id", "text_hash", F.posexplode(F.split("text", "\n")).alias("line_no", "text"))
    lines = lines.withColumn("text", _plain("text")).where("text <> ''")
    lines = lines.withColumn("n", F.octet_length("text") - F.octet_length(F.replace("text", F.lit(" "), F.lit(""))) + 1)
    halves = F.when(F.col("n") >= min_words, _halves(F.col("text"), F.col("n"))).alias("halves")
    hashes = [F.xxhash64("text").alias("line"), F.xxhash64(F.lit(1), "text").alias("check")]
    places = settled(lines.select(*PLACE, *hashes, "n", halves), "line-places")

    place = F.struct(*PLACE)
    first = places.groupBy("line", "check").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    first = settled(first.drop("n"), "line-firsts")
    exact = places.select(*PLACE, "line", "check").join(sized(first), ["line", "check"]).where(F.col("first") < place)
    near = sized(settled(_near_lines(_partnered(docs, places)), "line-near"))
    repeats = exact.select(*PLACE).union(places.join(near, "line", "left_semi").select(*PLACE)).distinct()
    return repeats.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_list("line_no")).alias("gone"))


def without_repeated_lines(docs: DataFrame, min_words: int = 5, counts: bool = True) -> DataFrame:
    """``docs`` with every line gone from ``text`` that an earlier line repeats.

    Earlier means a smaller ``doc_id``, then a smaller line number. Lines are compared in lower case
    and without white space at their ends; words are what single spaces separate. A line repeats
    another if they are equal or, from ``min_words`` words on (a similarity of 0.8 at five words), if one
    word is exchanged, added or missing. Lines are judged on the texts as given, so a line also goes if
    the earlier line goes itself. Lines without a word stay, and so does every row: a text whose lines
    all go is left empty, a NULL text stays NULL. Rows without ``doc_id`` come first in order. Rows
    repeated whole count as one and get the same result. With ``counts``, two columns are
    added, ``n_lines`` and ``n_removed``, in place of any that ``docs`` has under these names.
    """
    gone = settled(repeated_lines(docs, min_words), "line-repeats")
    gone = sized(gone.select(F.col("doc_id").alias("_gone_id"), F.col("text_hash").alias("_gone_hash"), F.col("gone").alias("_gone")), "_gone")
    same = docs["doc_id"].eqNullSafe(gone["_gone_id"]) & (F.xxhash64(docs["text"]) == gone["_gone_hash"])
    lines = F.split(docs["text"], "\n")
    ends = F.concat(F.array(F.lit(-1)), gone["_gone"], F.array(F.size(lines)))
    between = F.transform(
        F.sequence(F.lit(1), F.size(gone["_gone"]) + 1),
        lambda k: F.slice(lines, F.element_at(ends, k) + 2, F.element_at(ends, k + 1) - F.element_at(ends, k) - 1),
    )
    text = F.when(gone["_gone"].isNull(), docs["text"]).otherwise(F.array_join(F.flatten(between), "\n"))
    added = [F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"), F.coalesce(F.size(gone["_gone"]), F.lit(0)).alias("n_removed")] if counts else []
    kept = [text.alias(c) if c == "text" else docs[c] for c in docs.columns if not counts or c not in ("n_lines", "n_removed")]
    return docs.join(gone, same, "left").select(*kept, *added)
