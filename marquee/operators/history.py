"""The movie table through time: every movie's versions, and job 1's statistics as of each load day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.eras import era_of
from marquee.functions.time import day_of
from marquee.layout import JOB2
from marquee.operators.movies import MOVIE_FIELDS, movie_columns
from marquee.operators.ordered import CHUNK, ordered_chunks, with_neighbour
from marquee.operators.stats import STATS_COLUMNS
from marquee.operators.validate import kept_lines

PLACE = ("loaded_at", "file_name", "byte_offset")


def _digest(columns: list[str]) -> Column:
    """128-bit digest of typed values; NULL differs from every value, NaN equals NaN."""
    gaps = F.concat(*[F.isnull(c).cast("int").cast("string") for c in columns])
    return F.struct(*[F.xxhash64(F.lit(seed), gaps, *columns).alias(f"h{seed}") for seed in (1, 2)])


def movie_history(lines: DataFrame) -> DataFrame:
    """Every set of values a movie has had, from ``valid_from`` until ``valid_to`` (NULL while it holds).

    The rows without ``valid_to`` are the current movies. A line that repeats the values before it
    continues their span; a line read late corrects the spans around it. Only digests are compared
    and sorted; the texts of the lines that start a version are joined to them at the end. An id
    with very many lines is spread over ranges of load times.
    """
    kept = kept_lines(lines, JOB2, with_fields=True)
    marks = movie_columns(kept, *PLACE).select("id", *PLACE, _digest(list(MOVIE_FIELDS)).alias("digest"))
    last = F.max(F.struct("file_name", "byte_offset", "digest")).alias("l")
    marks = marks.groupBy("id", "loaded_at").agg(last).select("id", "loaded_at", "l.*")
    marks = with_neighbour(ordered_chunks(marks, ["id"], ["loaded_at"]), ["id"], ["loaded_at"], "digest", "before", -1)
    starts = marks.where(~F.col("digest").eqNullSafe(F.col("before"))).select("id", *PLACE, CHUNK)
    spans = with_neighbour(starts, ["id"], ["loaded_at"], "loaded_at", "valid_to", 1)
    values = kept.select(*PLACE, "value").join(spans.select(*PLACE, "valid_to"), list(PLACE))
    return movie_columns(values, F.col("loaded_at").alias("valid_from"), "valid_to")


def _covering(first: Column, end: Column, levels: int) -> Column:
    """The fewest blocks of 1, 2, 4, ... days that make up the days from ``first`` up to ``end``, excluded."""
    blocks = []
    for level in range(levels + 1):
        low, high = F.shiftright(first + (2**level - 1), level), F.shiftright(end, level)
        for block, edge in ((low, low), (high - 1, high)):
            blocks.append(F.when((low < high) & (edge % 2 == 1), F.struct(F.lit(level).alias("level"), block.alias("block"))))
    return F.array_compact(F.array(*blocks))


def stats_by_load_day(lines: DataFrame) -> DataFrame:
    """Job 1's statistics at the end of every load day, each movie counted once with its values of then.

    A movie counts from a day on until a newer line replaces it. Its days are cut into
    blocks of 1, 2, 4, ... days; statistics are summed per block, and a day adds up the blocks it lies in. So a
    value that is replaced leaves the statistics, extrema included, though nothing is ever taken out, and the work grows
    with the lines, not with lines times days. Movies whose revenue or vote is no number are left out.
    """
    first, last = lines.agg(F.min("loaded_at"), F.max("loaded_at")).select(*[day_of(F.col(c)) for c in ("min(loaded_at)", "max(loaded_at)")]).first()
    levels = (last - first).days.bit_length() if last else 0
    kept = kept_lines(lines, JOB2).withColumn("id", F.substring_index("value", "\t", 1))
    kept = kept.withColumn("day", F.datediff(day_of("loaded_at"), F.lit(first)))
    values = F.struct(era_of("year").alias("era"), "language", "year", "vote", "revenue", F.isnull("reason_job1").alias("counts"))
    daily = kept.groupBy("id", "day").agg(F.max_by(values, F.struct(*PLACE)).alias("v"))
    # A movie has one row a day at most here, so the window holds no more rows than there are days.
    until = F.coalesce(F.lead("day").over(Window.partitionBy("id").orderBy("day")), F.lit(2**levels))
    spans = daily.select("day", until.alias("until"), "v.*").where("counts")
    cells = spans.select("era", "language", "year", "vote", "revenue", F.inline(_covering(F.col("day"), F.col("until"), levels)))
    measure = {c: F.when(~F.isnan(c), F.col(c)) for c in ("vote", "revenue")}
    extrema = {f"{c}_{end}": getattr(F, end) for c in measure for end in ("min", "max")}
    cells = cells.groupBy("level", "block", "era", "language").agg(
        F.count("*").alias("n"), F.sum("year").alias("years"), *[pick(measure[name.split("_")[0]]).alias(name) for name, pick in extrema.items()]
    )
    blocks = F.array(*[F.struct(F.lit(k).alias("level"), F.shiftright("day", k).alias("block")) for k in range(levels + 1)])
    days = kept.select("day").distinct().select(F.date_add(F.lit(first), F.col("day")).alias("load_day"), F.inline(blocks))
    sums = days.join(cells, ["level", "block"]).groupBy("load_day", "era", "language").agg(
        F.sum("n").alias("n_movies"), (F.sum("years") / F.sum("n")).alias("year_avg"), *[pick(name).alias(name) for name, pick in extrema.items()]
    )
    return sums.select("load_day", "era", "language", "n_movies", *STATS_COLUMNS)
