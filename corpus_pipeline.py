"""From raw documents to token ids: the corpus operators applied one after another.

Each stage takes ``(spark, docs, folder)`` and returns what it keeps. :func:`run` writes every
stage's result to the shared checkpoint folder and gives it to the next, so a later stage
never computes an earlier one again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import bpe, language_id, line_dedup, mixing, simhash
from marquee.llm.shared import expect_long_texts, held_out, read_table, settled


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language; ``lang`` becomes the one found."""
    expect_long_texts(spark)
    model = language_id.train(docs.where(~held_out(F.col("doc_id"))))
    # A filter can't move below explode, so every text is classified once, not a second time for the filter.
    found = docs.withColumn("lang", F.explode(F.array(language_id.predict(model, F.col("text"))["lang_pred"])))
    return found.where(F.col("lang") != language_id.UNDETERMINED)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that an earlier line repeats; every document stays."""
    kept = line_dedup.without_repeated_lines(docs, counts=False)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    expect_long_texts(spark)
    return simhash.drop_near_copies(docs, shingle=4, radius=4)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents to the target shares of sources, languages and topics."""
    expect_long_texts(spark)
    return mixing.mixture(docs)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again."""
    expect_long_texts(spark)
    both = bpe.encode_and_decode(spark, F.col("text"), bpe.default_ranks_path())
    coded = docs.select("doc_id", "text", both.alias("c")).select("doc_id", "text", "c.*")
    n_tokens = (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens")
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "token_ids", n_tokens, same.alias("decodes_to_text"))


STAGES = [
    ("language", identify_language),
    ("lines", drop_repeated_lines),
    ("near_copies", drop_near_copies),
    ("mixture", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = settled(stage(spark, docs, folder), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, folder)
