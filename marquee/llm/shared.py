"""Steps that several corpus operators share."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import fresh_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def settled(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there.

    The rows are then fixed for every later use, survive the loss of executors,
    and have a size that Spark knows when it plans a join.
    """
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def expect_long_texts(spark: SparkSession) -> None:
    """Hand texts to Python a thousand at a time; ten thousand whole texts, Spark's default, fill a small worker."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def kept_in_worker(shared: dict, name: str, build: Callable[[], object]) -> object:
    """``build()``, made once for each Python worker and kept in ``shared``, a broadcast dictionary of plain values."""
    if name not in shared:
        shared[name] = build()
    return shared[name]


# What a broadcast join side may hold: rows, and values in the array column of those rows.
BROADCAST_ROWS = 200_000
BROADCAST_VALUES = 4_000_000


def sized(df: DataFrame, array: str | None = None) -> DataFrame:
    """``df``, marked for a broadcast join if its counted rows and ``array`` values are few.

    A larger one is shuffled as usual, so the join works at any size.
    """
    rows, values = df.agg(F.count("*"), F.sum(F.size(array)) if array else F.lit(0)).first()
    return F.broadcast(df) if rows <= BROADCAST_ROWS and (values or 0) <= BROADCAST_VALUES else df


def in_parts(df: DataFrame, keys: list[str], most: int) -> DataFrame:
    """``df`` with ``parts``, into how many parts each group of ``keys`` must be cut to hold ``most`` rows."""
    large = df.groupBy(*keys).count().where(F.col("count") > most)
    parts = large.select(*keys, F.ceil(F.col("count") / most).alias("parts"))
    return df.join(parts, keys, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))


def joined_digests(df: DataFrame, keys: list[str], piece: Column, separator: str) -> DataFrame:
    """SHA-256 of every group's pieces of text, joined by ``separator``: ``keys`` and ``sha256``.

    The rows of a group must follow each other in one partition, in order. They stream through
    the task, so a group may be of any size. Keys are integers and never NULL.
    """
    types = ", ".join(f"{key} {df.schema[key].dataType.simpleString()}" for key in keys)
    between = separator.encode()

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, digest = None, None
        for batch in batches:
            done = []
            for *key, text in batch.itertuples(index=False, name=None):
                if key != current:
                    if digest:
                        done.append((*current, digest.hexdigest()))
                    current, digest = key, hashlib.sha256()
                else:
                    digest.update(between)
                digest.update(text.encode())
            yield pd.DataFrame(done, columns=[*keys, "sha256"])
        if digest:
            yield pd.DataFrame([(*current, digest.hexdigest())], columns=[*keys, "sha256"])

    return df.select(*keys, piece.alias("piece")).mapInPandas(digests, f"{types}, sha256 string")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def _all_stars(links: DataFrame) -> bool:
    """Whether every node points to one smaller node that points no further."""
    forks = links.groupBy("u").count().where("count > 1").select("u")
    chains = links.join(links.select(F.col("u").alias("v")), "v", "left_semi").select("u")
    return forks.union(chains).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges (a, b)``; root is the smallest node reachable.

    Alternating star contraction: each round ties every node's larger
    neighbours, then its smaller ones, to the smallest node known, so the number of
    rounds grows with the logarithm of a component's diameter. The joins run
    on node pairs, never on neighbour lists, so a node with very many links is
    split like any skewed join key. Links to NULL are ignored.
    """
    links = settled(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "components",
    )
    while not _all_stars(links):
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = settled(smaller.union(lowest).distinct(), "components")
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)
