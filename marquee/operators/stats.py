"""Per-group statistics of both jobs.

Job 1 gives, per release era and language, the mean year and the vote and
revenue ranges; job 2 the mean and population deviation of title length.
Every aggregate here is mergeable, so Spark pre-aggregates on the map side and
shuffles one row per group and task: a language holding a third of the lines
costs no more shuffle than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.eras import era_of, folded_era
from marquee.functions.text import utf16_length
from marquee.layout import ERA_BOUNDS, JOB1, JOB2
from marquee.operators.validate import kept_lines, typed_lines

STATS_COLUMNS = ("year_avg", "vote_min", "vote_max", "revenue_min", "revenue_max")
TITLE_STATS_COLUMNS = ("title_len_avg", "title_len_stddev")


def _number(name: str, keep: Column | None = None) -> Column:
    """The column ``name`` with NaN (and rows outside ``keep``) masked to NULL."""
    value = F.col(name)
    valid = ~F.isnan(value) if keep is None else keep & ~F.isnan(value)
    return F.when(valid, value)


def movie_stats_aggregates(keep: Column | None = None) -> list[Column]:
    """Job 1's aggregates; with ``keep``, over the rows where it holds only.

    Extrema ignore NaN and are NULL when nothing is left; Infinity counts.
    """
    year = F.col("year") if keep is None else F.when(keep, F.col("year"))
    return [
        F.avg(year).alias("year_avg"),
        F.min(_number("vote", keep)).alias("vote_min"),
        F.max(_number("vote", keep)).alias("vote_max"),
        F.min(_number("revenue", keep)).alias("revenue_min"),
        F.max(_number("revenue", keep)).alias("revenue_max"),
    ]


def length_sums(length: Column) -> tuple[Column, Column, Column]:
    """Count, sum and sum of squares of an int column: exact, mergeable by addition.

    For title lengths up to thousands of characters the square sums stay within
    64 bits for hundreds of billions of lines.
    """
    value = length.cast("bigint")
    return F.count(value), F.sum(value), F.sum(value * value)


def mean_and_deviation(n: Column, total: Column, squares: Column) -> tuple[Column, Column]:
    """Mean and population deviation from exact count, sum and sum of squares.

    n * squares - total^2 is formed exactly in decimal arithmetic and rounded
    once, so the result does not depend on how rows were partitioned or merged.
    """
    wide = "decimal(38,0)"
    spread = squares.cast(wide) * n.cast(wide) - total.cast(wide) * total.cast(wide)
    n_double = n.cast("double")
    mean = total.cast("double") / n_double
    deviation = F.sqrt(spread.cast("double") / (n_double * n_double))
    return mean, deviation


def title_stats_aggregates() -> list[Column]:
    """Job 2's aggregates over the ``title_length`` column: mean and population deviation."""
    mean, deviation = mean_and_deviation(*length_sums(F.col("title_length")))
    return [mean.alias("title_len_avg"), deviation.alias("title_len_stddev")]


def vote_range(measures: DataFrame) -> DataFrame:
    """Lowest and highest vote per (era, language), NaN ignored."""
    return measures.groupBy("era", "language").agg(
        F.min(_number("vote")).alias("vote_min"), F.max(_number("vote")).alias("vote_max")
    )


def revenue_range(measures: DataFrame) -> DataFrame:
    """Lowest and highest revenue per (era, language), NaN ignored; zero is a value."""
    return measures.groupBy("era", "language").agg(
        F.min(_number("revenue")).alias("revenue_min"), F.max(_number("revenue")).alias("revenue_max")
    )


def mean_year(measures: DataFrame) -> DataFrame:
    """Unrounded mean release year per (era, language)."""
    return measures.groupBy("era", "language").agg(F.avg("year").alias("year_avg"))


def mean_title_length(titles: DataFrame) -> DataFrame:
    """Mean UTF-16 title length per (era, language); an empty title counts 0."""
    mean, _ = mean_and_deviation(*length_sums(F.col("title_length")))
    return titles.groupBy("era", "language").agg(mean.alias("title_len_avg"))


def stddev_title_length(titles: DataFrame) -> DataFrame:
    """Population deviation of UTF-16 title length per (era, language); 0.0 for one line."""
    _, deviation = mean_and_deviation(*length_sums(F.col("title_length")))
    return titles.groupBy("era", "language").agg(deviation.alias("title_len_stddev"))


def movie_measures(lines: DataFrame, bounds: Sequence[int] = ERA_BOUNDS) -> DataFrame:
    """Job 1's kept lines as ``era, language, revenue, vote, year``."""
    kept = kept_lines(lines, JOB1)
    return kept.select(era_of("year", bounds).alias("era"), "language", "revenue", "vote", "year")


def movie_titles(lines: DataFrame, bounds: Sequence[int] = ERA_BOUNDS) -> DataFrame:
    """Job 2's kept lines as ``era, language, title, year, title_length``.

    The UTF-16 length is computed once here, ahead of the aggregates that use it.
    """
    kept = kept_lines(lines, JOB2)
    return kept.select(
        era_of("year", bounds).alias("era"), "language", "title", "year", utf16_length("title").alias("title_length")
    )


def era_language_stats(measures: DataFrame, era_column: str = "era") -> DataFrame:
    """Job 1's result: one row per (era, language) of ``measures``."""
    return measures.groupBy(era_column, "language").agg(*movie_stats_aggregates())


def era_title_stats(titles: DataFrame) -> DataFrame:
    """Job 2's result: one row per (era, language) of ``titles``."""
    return titles.groupBy("era", "language").agg(*title_stats_aggregates())


def movie_stats(lines: DataFrame, bounds: Sequence[int] = ERA_BOUNDS) -> DataFrame:
    """Job 1 from catalogue lines: validate, assign eras, aggregate."""
    return era_language_stats(movie_measures(lines, bounds))


def title_stats(lines: DataFrame, bounds: Sequence[int] = ERA_BOUNDS) -> DataFrame:
    """Job 2 from catalogue lines: validate, assign eras, aggregate."""
    return era_title_stats(movie_titles(lines, bounds))


def movie_stats_by_file(lines: DataFrame) -> DataFrame:
    """Job 1's statistics per catalogue file, era and language.

    Traces an odd extremum back to the file that holds it. A file holding a
    third of all lines is pre-aggregated like any language.
    """
    kept = kept_lines(lines, JOB1)
    measures = kept.select("file_name", era_of("year").alias("era"), "language", "revenue", "vote", "year")
    return measures.groupBy("file_name", "era", "language").agg(*movie_stats_aggregates())


def folded_era_stats(lines: DataFrame, n: int) -> DataFrame:
    """Job 1 with era numbers folded modulo ``n``; merged eras share one group."""
    measures = movie_measures(lines).withColumn("era_folded", folded_era("era", n))
    return era_language_stats(measures, "era_folded")


def group_counts(lines: DataFrame) -> DataFrame:
    """Number of lines job 1 keeps per (era, language); repeated lines all count."""
    return (
        movie_measures(lines)
        .groupBy("era", "language")
        .agg(F.count(F.lit(1)).alias("n_movies"))
    )


def both_jobs_lines(lines: DataFrame, *keep: str) -> DataFrame:
    """Lines job 2 keeps, flagged ``job1`` where job 1 keeps them as well, with the ``keep`` columns."""
    typed = typed_lines(lines).where(F.col("reason_job2").isNull())
    return typed.select(
        *keep,
        era_of("year").alias("era"),
        "language",
        "title",
        utf16_length("title").alias("title_length"),
        "revenue",
        "vote",
        "year",
        F.col("reason_job1").isNull().alias("job1"),
    )


def both_jobs_aggregates() -> list[Column]:
    keep = F.col("job1")
    return [
        F.count(F.when(keep, F.lit(1))).alias("n_movies"),
        *movie_stats_aggregates(keep),
        F.count(F.lit(1)).alias("n_titles"),
        *title_stats_aggregates(),
    ]


PROFILE_COLUMNS = (
    "n_movies",
    *STATS_COLUMNS,
    "n_titles",
    *TITLE_STATS_COLUMNS,
)


def era_language_profile(lines: DataFrame) -> DataFrame:
    """Both jobs' results per (era, language) from one read and one shuffle.

    Groups come from job 2, whose lines include job 1's. Job 1's columns,
    ``n_movies`` included, are NULL where job 1 keeps no line of the group.
    """
    agg = both_jobs_lines(lines).groupBy("era", "language").agg(*both_jobs_aggregates())
    return agg.withColumn("n_movies", F.when(F.col("n_movies") > 0, F.col("n_movies")))


def language_stats_all_eras(lines: DataFrame) -> DataFrame:
    """Both jobs' statistics per original language over all release years.

    Job 1's columns, ``n_movies`` included, are NULL for a language whose lines
    job 1 drops entirely.
    """
    agg = both_jobs_lines(lines).groupBy("language").agg(*both_jobs_aggregates())
    return agg.withColumn("n_movies", F.when(F.col("n_movies") > 0, F.col("n_movies")))


def era_totals(lines: DataFrame) -> DataFrame:
    """Both jobs' statistics per era over all languages, with distinct languages."""
    keep = F.col("job1")
    return (
        both_jobs_lines(lines)
        .groupBy("era")
        .agg(
            F.count(F.when(keep, F.lit(1))).alias("n_movies"),
            F.count_distinct(F.when(keep, F.col("language"))).alias("n_languages"),
            *movie_stats_aggregates(keep),
            F.count(F.lit(1)).alias("n_titles"),
            *title_stats_aggregates(),
        )
    )
