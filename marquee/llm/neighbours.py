"""Nearest neighbours by cosine: a forest of random-projection trees, then exact ranking.

Trees are fitted on a bounded sample and index every vector. A query puts the leaves of all trees
into one queue, so those it came closest to are searched first, whichever tree they are in.
In each leaf the query is compared exactly, in double precision, with the vectors there. The leaves
are searched in a few rounds, each several times larger than the one before; a later round only
returns vectors nearer than the nearest ones so far, so what a query returns hardly grows with the table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.shared import settled

# Vectors that the trees are fitted on, at most, and how many a leaf is meant to hold.
SAMPLE = 20_000
LEAF = 400
# Vectors of one leaf that one comparison takes; a fuller leaf is cut into blocks.
BLOCK = 1000
# Leaves that a query searches before its nearest vectors are first compared, and how many times as many by the next time.
FIRST_LEAVES = 8
MORE_LEAVES = 4


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no NULL, no non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def directions(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of unit length, in double precision."""
    return unit_rows(np.stack(vectors.to_list()))


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """``rows`` at unit length, in double precision."""
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that no square overflows or vanishes
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@dataclass
class Forest:
    """``trees`` complete binary trees of ``depth`` splits; node k has the children 2k+1 and 2k+2."""

    normals: np.ndarray  # (trees, nodes, dimensions)
    cuts: np.ndarray  # (trees, nodes)
    depth: int

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row in every tree, as (trees, rows)."""
        found = []
        for normals, cuts in zip(self.normals, self.cuts):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (np.einsum("ij,ij->i", rows, normals[node]) > cuts[node])
            found.append(node - (2**self.depth - 1))
        return np.array(found).reshape(len(self.normals), len(rows))

    def nearest_leaves(self, row: np.ndarray, count: int) -> np.ndarray:
        """The first ``count`` leaves of all trees, in the order of one queue that the trees share.

        The queue is ordered by how far on the wrong side of a split the path to a leaf has been at
        most, then by tree and leaf. Leaves are numbered through all trees.
        """
        sides = self.normals @ row - self.cuts
        wrong = np.zeros((len(sides), 1))
        for level in range(self.depth):
            side = sides[:, 2**level - 1 : 2 ** (level + 1) - 1]
            wrong = np.stack([np.maximum(wrong, side), np.maximum(wrong, -side)], axis=2).reshape(len(sides), -1)
        return np.argsort(wrong, axis=None, kind="stable")[:count]


def fit_forest(sample: np.ndarray, rows: int, trees: int, seed: int = 11) -> Forest:
    """Split a sample at medians along lines between random pairs, to leaves of about LEAF of ``rows``."""
    rng = np.random.default_rng(seed)
    most = max(0, int(math.log2(max(1, len(sample) / 4))))
    depth = min(most, max(0, math.ceil(math.log2(max(1, rows / LEAF)))))
    size = sample.shape[1]
    normals, cuts = np.zeros((trees, 2**depth - 1, size)), np.zeros((trees, 2**depth - 1))
    for tree in range(trees):
        members = {0: np.arange(len(sample))}
        for node in range(2**depth - 1):
            own = members.pop(node)
            pair = sample[rng.choice(own, 2)] if len(own) else sample[:2]
            normal = pair[0] - pair[-1]
            if not normal.any():
                normal = rng.standard_normal(size)
            normal /= np.linalg.norm(normal)
            place = sample[own] @ normal
            cut = float(np.median(place)) if len(own) else 0.0
            normals[tree, node], cuts[tree, node] = normal, cut
            members[2 * node + 1], members[2 * node + 2] = own[place <= cut], own[place > cut]
    return Forest(normals, cuts, depth)


def sampled_vectors(vectors: DataFrame, rows: int, bound: int = SAMPLE) -> np.ndarray:
    """Directions of about ``bound`` rows of ``vectors (id, vector)``, chosen by the hash of the id."""
    place = F.pmod(F.xxhash64("id", F.lit("forest sample")), F.lit(1_000_000)) / 1e6
    chosen = vectors.where(place < bound / max(1, rows)).toPandas().sort_values("id", ignore_index=True)
    return directions(chosen["vector"]) if len(chosen) else np.zeros((0, 1))


def nearest(
    vectors: DataFrame, queries: Column, k: int = 5, trees: int = 4, searched: float = 0.3
) -> DataFrame:
    """The ``k`` nearest other rows of every row of ``vectors (id, vector)`` for which ``queries`` holds.

    ``searched`` is the share of all leaves that a query visits: vectors without structure
    need about 0.3 for a recall over 0.95, clustered ones far less. Returns ``query_id, rank, id, score``, nearest
    first and ties by smaller id; ``score`` is the exact cosine. Vectors that are NULL, zero, or hold NULL or
    non-finite components take no part. Vectors are compared with others of the same
    length; repeated ids count once.
    """
    spark = vectors.sparkSession
    usual = settled(vectors.where(usable(F.col("vector"))).where("id is not null").select("id", "vector", queries.alias("asks")), "vectors")
    sizes = usual.groupBy(F.size("vector").alias("size")).count().orderBy("size").collect()
    found = None
    for size, rows in sizes:
        own = usual.where(F.size("vector") == size)
        part = _nearest_of_one_length(own, rows, k, trees, searched)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], f"query_id {vectors.schema['id'].dataType.simpleString()}, rank int, id long, score double")
    return found


def _nearest_of_one_length(vectors: DataFrame, rows: int, k: int, trees: int, searched: float) -> DataFrame:
    spark = vectors.sparkSession
    sample = sampled_vectors(vectors.select("id", "vector"), rows)
    if len(sample) < 2:
        sample = np.eye(2, len(vectors.first()["vector"]))
    forest = fit_forest(sample, rows, trees)
    shared = spark.sparkContext.broadcast((forest.normals, forest.cuts, forest.depth))
    visits = math.ceil(searched * trees * 2**forest.depth) if forest.depth else 1

    @F.pandas_udf("array<int>")
    def leaves(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            own = Forest(*shared.value).leaves(directions(batch)) if len(batch) else np.zeros((trees, 0))
            yield pd.Series(list((own + np.arange(trees)[:, None] * 2**shared.value[2]).T.astype(np.int32)))

    @F.pandas_udf("array<int>")
    def visited(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            walked = [Forest(*shared.value).nearest_leaves(v, visits) for v in directions(batch)] if len(batch) else []
            yield pd.Series([near.astype(np.int32) for near in walked], dtype=object)

    # A single leaf holds everything, so one tree's is enough.
    at = (leaves("vector") if forest.depth else F.array(F.lit(0))).alias("leaves")
    base = settled(vectors.select("id", "vector", at), "leaves").select("id", "vector", F.explode("leaves").alias("leaf"))
    # The sample bounds the number of leaves, so this table stays small whatever the number of vectors.
    blocks = F.broadcast(settled(base.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "leaf-blocks"))
    own_block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block")
    base = base.join(blocks, "leaf").select("leaf", own_block, "id", "vector")
    asked = settled(vectors.where("asks").select("id", "vector", visited("vector").alias("leaves")), "leaf-queries")
    found, start, stop = None, 0, FIRST_LEAVES
    while start < visits:
        found = settled(_ranked(_searched(asked, base, blocks, found, start, stop, k), found, k), "neighbours")
        start, stop = stop, stop * MORE_LEAVES
    return found.select("query_id", "rank", "id", "score")


def _searched(asked: DataFrame, base: DataFrame, blocks: DataFrame, found: DataFrame | None, start: int, stop: int, k: int) -> DataFrame:
    """``query_id, id, score`` of the nearest vectors in the queries' leaves from ``start`` to ``stop``.

    Of each block only the ``k`` nearest are returned, and none that is farther than the ``k`` that a query has already.
    """
    queries = asked.select("id", "vector", F.explode(F.slice("leaves", start + 1, stop - start)).alias("leaf"))
    if found:
        bars = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("bar"))
        queries = queries.join(bars, "id", "left")
    else:
        queries = queries.withColumn("bar", F.lit(None).cast("double"))
    queries = queries.join(blocks, "leaf").select("leaf", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "id", "vector", F.coalesce("bar", F.lit(-2.0)).alias("bar"))

    def vectors_of(table: pa.Table) -> np.ndarray:
        return unit_rows(pc.list_flatten(table["vector"]).to_numpy().reshape(table.num_rows, -1))

    def best(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        result = pa.schema({"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()})
        if not queries.num_rows or not candidates.num_rows:
            return result.empty_table()
        ids, first = np.unique(candidates["id"].to_numpy(), return_index=True)
        asking = queries["id"].to_numpy()
        scores = vectors_of(queries) @ vectors_of(candidates)[first].T
        scores[asking[:, None] == ids[None, :]] = -np.inf
        order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        nearest = np.take_along_axis(scores, order, axis=1)
        # Room for the last digit, which may differ with the block a score was computed in.
        near = nearest >= queries["bar"].to_numpy()[:, None] - 1e-12
        return pa.table([np.repeat(asking, near.sum(axis=1)), ids[order[near]], nearest[near]], schema=result)

    return queries.groupBy("leaf", "block").cogroup(base.groupBy("leaf", "block")).applyInArrow(best, "query_id long, id long, score double")


def _ranked(scored: DataFrame, found: DataFrame | None, k: int) -> DataFrame:
    """The ``k`` nearest of both tables for every query."""
    both = scored.union(found.select("query_id", "id", "score")) if found else scored
    single = both.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", 13)), "id")
    return single.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
