"""The corpus operators over a folder of tables, ready to run.

Each function takes ``(spark, folder)``, where the folder holds the Parquet tables ``documents``,
``embeddings``, ``pages`` and ``labels``, and covers the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import bpe, embedding_dedup, language_id, line_dedup, mixing, neighbours, passages, simhash, toxicity, url_rules
from marquee.llm.shared import held_out, read_table

# Addresses to keep and to drop: action and host/path.
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def _hex_digest(data: Column | str) -> Column:
    return F.sha2(data, 256)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest vectors of every fiftieth vector, by cosine."""
    vectors = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = neighbours.nearest(vectors, F.col("id") % 50 == 0, k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of embeddings of the same label at a cosine of 0.93."""
    table = read_table(spark, folder, "embeddings")
    vectors = table.select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"))
    found = embedding_dedup.near_duplicate_vectors(vectors, threshold=0.93)
    return found.withColumnRenamed("id", "vec_id")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's chance to be kept in the target mix, and the draw."""
    return mixing.mixed(read_table(spark, folder, "documents"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that an earlier line repeats."""
    return line_dedup.without_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def byte_pair_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of what they decode to."""
    docs = read_table(spark, folder, "documents")
    coded = docs.select("doc_id", bpe.encode_and_decode(spark, F.col("text"), bpe.default_ranks_path()).alias("c")).select("doc_id", "c.*")
    n_tokens = (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens")
    return coded.select("doc_id", n_tokens, _hex_digest("token_ids").alias("ids_sha256"), _hex_digest("decoded").alias("decoded_sha256"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    learnable = lambda df: df.where(~held_out(F.col("doc_id")))
    model = toxicity.train(learnable(docs), learnable(read_table(spark, folder, "labels")))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and component of every document."""
    found = simhash.simhash_groups(read_table(spark, folder, "documents"), shingle=4, radius=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def filtered_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The rule that decides on every page's address, and its verdict."""
    return url_rules.judged_urls(read_table(spark, folder, "pages"), URL_RULES).drop("url")


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that every document loses because an earlier one has the same passage of 50 words."""
    cut = passages.without_repeats(read_table(spark, folder, "documents"), length=50)
    return cut.select("doc_id", "n_words", "n_removed", _hex_digest("kept_text").alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    model = language_id.train(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language_id.predict(model, F.col("text")).alias("p"))
    return found.select("doc_id", "held_out", "p.*")
