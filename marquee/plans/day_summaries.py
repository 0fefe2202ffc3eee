"""Small stored summaries of each load day, from which any span of days is answered.

A summary holds, per day and era, the number of titles, a HyperLogLog sketch of the movie ids and a
KLL sketch of the title lengths. Both merge, so a span costs as many sketches as it has days, and the lines
of old days are not read again. Days are logged like those of :mod:`marquee.plans.incremental`: a day that
is summarised again replaces its old summary.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.eras import era_of
from marquee.functions.text import utf16_length
from marquee.functions.time import day_of
from marquee.layout import JOB2
from marquee.operators.validate import kept_lines
from marquee.plans.incremental import apply_pending_days, current_state

# log2 of the HyperLogLog registers: a standard error below 1 %.
HLL_REGISTERS = 14
# Size of the KLL sketch: a rank error of about 0.2 %, exact for as many values as a small group has.
KLL_SIZE = 1600


def day_sketches(lines: DataFrame) -> DataFrame:
    """One summary per load day and era of the lines that job 2 keeps."""
    kept = kept_lines(lines, JOB2).select(
        day_of("loaded_at").alias("day"), era_of("year").alias("era"), F.substring_index("value", "\t", 1).alias("id"), utf16_length("title").cast("long").alias("length")
    )
    return kept.groupBy("day", "era").agg(
        F.count("*").alias("n_titles"), F.hll_sketch_agg("id", HLL_REGISTERS).alias("ids"), F.kll_sketch_agg_bigint("length", KLL_SIZE).alias("lengths")
    )


def summarise_pending_days(lines: DataFrame, root: str, days_per_run: int = 1) -> list[dt.date]:
    """Store the summaries of new and changed days under ``root``; returns those days."""
    return apply_pending_days(lines, root, days_per_run, day_sketches)


def span_report(spark: SparkSession, root: str, days: int) -> DataFrame:
    """Titles, movies and title lengths in the ``days`` days up to every summarised day, per era.

    Reads summaries only. Counts of titles are exact, the rest are estimates.
    """
    stored = current_state(spark, root)
    if stored is None:
        return spark.createDataFrame([], "last_day date, era int, n_titles bigint, n_movies_est bigint, title_len_p50 int, title_len_p90 int")
    ends = stored.select(F.col("day").alias("last_day")).distinct()
    reached = stored.withColumn("last_day", F.explode(F.expr(f"sequence(day, date_add(day, {int(days) - 1}))"))).join(ends, "last_day")
    merged = reached.groupBy("last_day", "era").agg(
        F.sum("n_titles").alias("n_titles"), F.hll_union_agg("ids").alias("ids"), F.kll_merge_agg_bigint("lengths", KLL_SIZE).alias("lengths")
    )
    quantile = [F.kll_sketch_get_quantile_bigint("lengths", F.lit(q)).cast("int").alias(f"title_len_p{int(q * 100)}") for q in (0.5, 0.9)]
    return merged.select("last_day", "era", "n_titles", F.hll_sketch_estimate("ids").alias("n_movies_est"), *quantile)
