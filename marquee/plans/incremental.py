"""Both jobs' per-group statistics kept current day by day.

The catalogue grows by the day (UTC day of ``loaded_at``). The state keeps mergeable partials
per day, era and language: line counts, the sum of years, the extrema, and the
title-length count, sum and sum of squares. All sums are exact, so the state gives the same
numbers as one pass over every line. A log holds each day's line count. A run
counts the lines of every day, reads only days whose count has changed, writes their partials as a
new version and logs them; a day's newest logged version is its part of the state. So
lines that arrive late, or on a day still filling, are never missed, and a rerun changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.time import day_of
from marquee.operators.stats import both_jobs_lines, mean_and_deviation
from marquee.session import new_version
from marquee.sources.catalog import visible_lines

DAYS_LOG = "_days"
STATE = "state"
DAYS_SCHEMA = "day date, n_lines bigint, version bigint, applied_at timestamp"
KEYS = ["era", "language"]

Summary = Callable[[DataFrame], DataFrame]


def partial_state(lines: DataFrame) -> DataFrame:
    """Mergeable partials per day, era and language over ``lines``."""
    return partials(both_jobs_lines(visible_lines(lines).withColumn("day", day_of("loaded_at")), "day"), "day")


def partials(kept: DataFrame, *by: str) -> DataFrame:
    """Mergeable partials per ``by``, era and language over lines from :func:`both_jobs_lines`."""
    keep = F.col("job1")
    length = F.col("title_length")

    def masked(name: str) -> Column:
        return F.when(keep & ~F.isnan(name), F.col(name))

    return (
        kept.groupBy(*by, *KEYS)
        .agg(
            F.count(F.when(keep, F.lit(1))).alias("n_movies"),
            F.sum(F.when(keep, F.col("year").cast("bigint"))).alias("sum_year"),
            F.min(masked("vote")).alias("vote_min"),
            F.max(masked("vote")).alias("vote_max"),
            F.min(masked("revenue")).alias("revenue_min"),
            F.max(masked("revenue")).alias("revenue_max"),
            F.count(F.lit(1)).alias("n_titles"),
            F.sum(length.cast("bigint")).alias("len_sum"),
            F.sum(length.cast("bigint") * length.cast("bigint")).alias("len_sq_sum"),
        )
    )


def applied_days(spark: SparkSession, root: str) -> DataFrame:
    """The newest log row of every day in the state at ``root``."""
    try:
        log = spark.read.schema(DAYS_SCHEMA).parquet(f"{root}/{DAYS_LOG}")
    except AnalysisException:
        return spark.createDataFrame([], DAYS_SCHEMA)
    newest = F.max(F.struct("version", "n_lines", "applied_at")).alias("l")
    return log.groupBy("day").agg(newest).select("day", "l.n_lines", "l.version", "l.applied_at")


def current_state(spark: SparkSession, root: str) -> DataFrame | None:
    """The partials of every applied day at ``root``, or None before the first day."""
    days = applied_days(spark, root).select("day", "version")
    if days.isEmpty():
        return None
    return spark.read.parquet(f"{root}/{STATE}").join(days, ["day", "version"], "left_semi")


def pending_days(lines: DataFrame, root: str) -> dict[dt.date, int]:
    """Line counts of the days whose count differs from the applied one, oldest first (one row per day).

    Reads only ``loaded_at``. A day counts as changed if lines were added or taken away.
    """
    done = applied_days(lines.sparkSession, root).select("day", F.col("n_lines").alias("applied"))
    counts = lines.groupBy(day_of("loaded_at").alias("day")).agg(F.count("*").alias("n"))
    changed = counts.join(done, "day", "left").where(~F.col("n").eqNullSafe(F.col("applied")))
    return {r.day: r.n for r in changed.orderBy("day").collect()}


def apply_days(lines: DataFrame, root: str, days: dict[dt.date, int], summary: Summary | None = None) -> int:
    """Compute the partials of ``days`` anew, replacing what the state had of them; returns the version."""
    spark = lines.sparkSession
    start = dt.datetime.combine(min(days), dt.time(), dt.timezone.utc)
    end = dt.datetime.combine(max(days) + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    window = (F.col("loaded_at") >= F.lit(start)) & (F.col("loaded_at") < F.lit(end))
    partial = (summary or partial_state)(lines.where(window & day_of("loaded_at").isin(list(days))))
    version = new_version()
    partial.write.mode("errorifexists").parquet(f"{root}/{STATE}/version={version}")
    now = dt.datetime.now(dt.timezone.utc)
    log = spark.createDataFrame([(d, n, version, now) for d, n in days.items()], DAYS_SCHEMA)
    log.coalesce(1).write.mode("append").parquet(f"{root}/{DAYS_LOG}")
    return version


def apply_pending_days(lines: DataFrame, root: str, days_per_run: int = 1, summary: Summary | None = None) -> list[dt.date]:
    """Apply every new or changed day, ``days_per_run`` days per Spark job; returns those days.

    ``summary`` turns lines into what is stored of their days, :func:`partial_state` unless given.
    """
    pending = list(pending_days(lines, root).items())
    for i in range(0, len(pending), max(1, days_per_run)):
        apply_days(lines, root, dict(pending[i : i + days_per_run]), summary)
    return [day for day, _ in pending]


def state_profile(state: DataFrame) -> DataFrame:
    """Final statistics from a state, in the columns of the era and language profile."""
    sums = ("n_movies", "sum_year", "n_titles", "len_sum", "len_sq_sum")
    extrema = [F.min("vote_min"), F.max("vote_max"), F.min("revenue_min"), F.max("revenue_max")]
    names = ("vote_min", "vote_max", "revenue_min", "revenue_max")
    state = state.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in sums], *[e.alias(c) for e, c in zip(extrema, names)])
    n = F.col("n_movies")
    mean, deviation = mean_and_deviation(F.col("n_titles"), F.col("len_sum"), F.col("len_sq_sum"))
    return state.select(
        *KEYS,
        F.when(n > 0, n).alias("n_movies"),
        F.when(n > 0, F.col("sum_year") / n).alias("year_avg"),
        "vote_min",
        "vote_max",
        "revenue_min",
        "revenue_max",
        "n_titles",
        mean.alias("title_len_avg"),
        deviation.alias("title_len_stddev"),
    )


def incremental_profile(spark: SparkSession, root: str) -> DataFrame:
    """The profile from the current state at ``root`` (empty before the first day)."""
    state = current_state(spark, root)
    if state is None:
        empty = partial_state(spark.createDataFrame([], "file_name string, byte_offset bigint, value string, loaded_at timestamp"))
        return state_profile(empty)
    return state_profile(state)
