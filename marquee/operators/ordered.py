"""Scans in key order within an era: numbering and the jobs' carried state.

Job 1 as originally written carries its extrema from one language to the next
within an era, and job 2 carries each deviation into the next language's
sums. Both are prefix scans in language byte order. A window partitioned by
era alone would scan each era in a single task, so these scans run in two
levels instead: the rows are range-partitioned into contiguous chunks of the
key order, each chunk is scanned locally in parallel, and a small table with
one row per chunk carries the state from earlier chunks into later ones.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.layout import RUNNING_MAX_SEED, RUNNING_MIN_SEED
from marquee.session import materialize

CHUNK = "_chunk"

# Functions of this module run inside Python tasks; they are shipped by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def ordered_chunks(df: DataFrame, by: Sequence[str], order: Sequence[str], n_chunks: int | None = None) -> DataFrame:
    """Range-partition ``df`` on ``by`` then ``order`` and tag each row's chunk.

    Chunks are contiguous in (by, order) order and hold about the same number
    of rows, so no chunk grows with one key. Without ``n_chunks``, adaptive
    execution sizes the chunks by data volume (merging neighbouring ranges
    keeps them contiguous). The tagged rows are materialised once (see
    :func:`marquee.session.materialize`): the scans read them in two branches,
    which must see the same chunks, and the input is then computed only once.
    """
    keys = [F.col(c).asc_nulls_first() for c in [*by, *order]]
    ranged = df.repartitionByRange(*keys) if n_chunks is None else df.repartitionByRange(max(1, n_chunks), *keys)
    return materialize(ranged.withColumn(CHUNK, F.spark_partition_id()))


def before_chunk(by: Sequence[str]) -> Window:
    return Window.partitionBy(*by).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)


def with_neighbour(
    df: DataFrame, by: Sequence[str], order: Sequence[str], column: str, name: str, step: int, n_chunks: int | None = None
) -> DataFrame:
    """Add ``name``: ``column`` of the row before (``step`` -1) or after (1) in the same ``by`` group; NULL at its end.

    Each chunk looks among its own rows; for its outermost row a table of one row per
    chunk holds what the next chunk ends with. So one group may hold any share of the rows.
    Rows that :func:`ordered_chunks` has put in this order stay in their chunks, which the result keeps.
    """
    chunks = df if CHUNK in df.columns else ordered_chunks(df, by, order, n_chunks)
    row = F.struct(*by, *order, F.col(column).alias("_value"))
    shift, outermost = (F.lag, F.max) if step < 0 else (F.lead, F.min)
    edges = chunks.groupBy(CHUNK).agg(outermost(row).alias("_edge"))
    edges = edges.select(CHUNK, shift("_edge").over(Window.orderBy(CHUNK)).alias("_edge"))
    near = chunks.withColumn("_near", shift(row).over(Window.partitionBy(CHUNK).orderBy(*by, *order)))
    near = near.join(F.broadcast(edges), CHUNK).withColumn("_near", F.coalesce("_near", "_edge"))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col("_near")[c]) for c in by])
    return near.select(*df.columns, F.when(same, F.col("_near._value")).alias(name))


def number_within(
    df: DataFrame, by: Sequence[str], order: Sequence[str], name: str = "line_no", n_chunks: int | None = None
) -> DataFrame:
    """Add ``name`` = 1, 2, ... per ``by`` group, in ``order`` (ascending, bytes for text)."""
    chunks = ordered_chunks(df, by, order, n_chunks)
    local = Window.partitionBy(*by, CHUNK).orderBy(*order)
    numbered = chunks.withColumn("_local", F.row_number().over(local))
    offsets = (
        chunks.groupBy(*by, CHUNK)
        .agg(F.count(F.lit(1)).alias("_size"))
        .select(*by, CHUNK, F.coalesce(F.sum("_size").over(before_chunk(by)), F.lit(0)).alias("_offset"))
    )
    joined = numbered.join(offsets, [*by, CHUNK])
    return joined.select(*df.columns, (F.col("_local") + F.col("_offset")).cast("int").alias(name))


def running_extrema(stats: DataFrame, n_chunks: int | None = None) -> DataFrame:
    """Job 1's output as originally written: extrema carried across languages.

    Within each era, in language byte order, a language's ``vote_min`` is the
    least of 1.7976931348623157E308 and every vote of it and the era's earlier
    languages; ``vote_max`` the greatest of 4.9E-324 and those votes; revenue
    likewise. ``year_avg`` stays the group's own.
    """
    columns = ("vote_min", "vote_max", "revenue_min", "revenue_max")
    pick = {"vote_min": F.min, "vote_max": F.max, "revenue_min": F.min, "revenue_max": F.max}
    chunks = ordered_chunks(stats, ["era"], ["language"], n_chunks)
    upto = Window.partitionBy("era", CHUNK).orderBy("language").rowsBetween(Window.unboundedPreceding, 0)
    local = chunks.select(
        "era", CHUNK, "language", "year_avg", *[pick[c](c).over(upto).alias(c) for c in columns]
    )
    totals = chunks.groupBy("era", CHUNK).agg(*[pick[c](c).alias(c) for c in columns])
    carried = totals.select(
        "era", CHUNK, *[pick[c](c).over(before_chunk(["era"])).alias(f"_in_{c}") for c in columns]
    )
    joined = local.join(carried, ["era", CHUNK])

    def seeded(c: str) -> Column:
        if c.endswith("_min"):
            return F.least(F.col(c), F.col(f"_in_{c}"), F.lit(RUNNING_MIN_SEED))
        return F.greatest(F.col(c), F.col(f"_in_{c}"), F.lit(RUNNING_MAX_SEED))

    return joined.select("era", "language", "year_avg", *[seeded(c).alias(c) for c in columns])


# Each language of an era maps the carried squared deviation q to
# a + b * q, with a = s * s and b = 1 / (n * n); the maps compose in key order.
_COMPOSE = """aggregate(
    array_sort({arr}), named_struct('a', CAST(0.0 AS DOUBLE), 'b', CAST(1.0 AS DOUBLE)),
    (acc, x) -> named_struct('a', x.a + x.b * acc.a, 'b', x.b * acc.b))"""


def _carried_chunk(pdf: pd.DataFrame) -> pd.DataFrame:
    """Scan one chunk in key order, starting from its carried squared deviation."""
    pdf = pdf.sort_values("language", key=lambda s: s.map(lambda v: v.encode("utf-8")), kind="stable")
    n = pdf["n"].to_numpy(dtype=np.float64)
    mean = pdf["m"].to_numpy(dtype=np.float64)
    dev = pdf["s"].to_numpy(dtype=np.float64)
    previous = float(np.sqrt(pdf["q_in"].iloc[0])) if len(pdf) else 0.0
    out_mean = np.empty(len(pdf))
    out_dev = np.empty(len(pdf))
    for i in range(len(pdf)):
        carry = previous / n[i]
        out_mean[i] = mean[i] + carry
        previous = float(np.hypot(dev[i], carry))
        out_dev[i] = previous
    return pd.DataFrame(
        {
            "era": pdf["era"].to_numpy(),
            "language": pdf["language"].to_numpy(),
            "title_len_avg": out_mean,
            "title_len_stddev": out_dev,
        }
    )


def carried_title_stats(counted: DataFrame, n_chunks: int | None = None) -> DataFrame:
    """Job 2's reducer as originally written: deviations carried into the next sum.

    ``counted`` holds per (era, language) the line count ``n``, mean length
    ``m`` and population deviation ``s``. In language byte order within an
    era, with ``p`` the previous language's output deviation (0 first):
    mean = m + p / n and deviation = sqrt(s^2 + (p / n)^2).

    The carried squared deviation follows an affine map per language, so
    chunks reduce to one composed map each (a built-in ``aggregate``), the
    maps of earlier chunks give each chunk its starting value, and only the
    final in-chunk scan, which is sequential by nature, runs as a grouped
    pandas function over one bounded chunk at a time.
    """
    chunks = ordered_chunks(counted.select("era", "language", "n", "m", "s"), ["era"], ["language"], n_chunks)
    maps = chunks.select(
        "era",
        CHUNK,
        F.struct(
            F.col("language").alias("k"),
            (F.col("s") * F.col("s")).alias("a"),
            (F.lit(1.0) / (F.col("n").cast("double") * F.col("n"))).alias("b"),
        ).alias("f"),
    )
    per_chunk = maps.groupBy("era", CHUNK).agg(
        F.expr(_COMPOSE.format(arr="collect_list(f)")).alias("g")
    )
    earlier = per_chunk.select(
        "era",
        CHUNK,
        F.collect_list(F.struct(F.col(CHUNK).alias("k"), F.col("g.a").alias("a"), F.col("g.b").alias("b")))
        .over(before_chunk(["era"]))
        .alias("_earlier"),
    )
    starts = earlier.select("era", CHUNK, F.expr(_COMPOSE.format(arr="_earlier")).getField("a").alias("q_in"))
    seeded = chunks.join(starts, ["era", CHUNK])
    return seeded.groupBy("era", CHUNK).applyInPandas(
        _carried_chunk,
        schema="era int, language string, title_len_avg double, title_len_stddev double",
    )
