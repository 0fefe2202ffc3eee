"""Tables about single movies, lines and files: current movies, holders of extrema, late and lost lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.eras import era_of
from marquee.functions.parsing import java_double
from marquee.functions.text import split_tabs
from marquee.functions.time import day_of
from marquee.layout import JOB1, JOB2
from marquee.operators.ordered import CHUNK, before_chunk, ordered_chunks, with_neighbour
from marquee.operators.validate import FIELDS, kept_lines
from marquee.session import materialize

# The 23 fields of a catalogue line, in order, and those read as numbers.
MOVIE_FIELDS = (
    "id", "ref", "status", "original_language", "title", "original_title", "overview", "budget", "revenue", "runtime",
    "popularity", "vote_count", "vote_average", "genres", "production_companies", "production_countries", "release_date",
    "spoken_languages", "release_year", "tagline", "homepage", "keywords", "adult",
)
NUMBER_FIELDS = ("budget", "revenue", "runtime", "popularity", "vote_count", "vote_average")


def movie_columns(lines: DataFrame, *keep: Column | str) -> DataFrame:
    """The fields of ``lines (value)`` as the movie table's typed columns, then the ``keep`` columns.

    Lines that still have their :data:`FIELDS` are not split again.
    """
    kept = [F.col(c) if isinstance(c, str) else c for c in keep]
    split = F.col(FIELDS) if FIELDS in lines.columns else F.explode(F.array(split_tabs("value")))
    fields = lines.select(split.alias("_f"), *[c.alias(f"_{i}") for i, c in enumerate(kept)])

    def typed(at: int, name: str) -> Column:
        text = F.get("_f", F.lit(at))
        if name == "release_year":
            return text.try_cast("int").alias(name)
        return (java_double(text) if name in NUMBER_FIELDS else text).alias(name)

    names = lines.select(*kept).columns
    return fields.select(*[typed(i, n) for i, n in enumerate(MOVIE_FIELDS)], *[F.col(f"_{i}").alias(n) for i, n in enumerate(names)])


def current_movies(lines: DataFrame) -> DataFrame:
    """One typed row per movie id, whole from its newest line among those job 2 keeps.

    Newest is the latest ``loaded_at``, then the greatest ``file_name``, then ``byte_offset``.
    """
    kept = kept_lines(lines, JOB2).select("loaded_at", "file_name", "byte_offset", "value")
    ids = kept.withColumn("id", F.substring_index("value", "\t", 1))
    newest = ids.groupBy("id").agg(F.max_by("value", F.struct("loaded_at", "file_name", "byte_offset")).alias("value"))
    return movie_columns(newest)


def extremum_holders(lines: DataFrame) -> DataFrame:
    """The first catalogue line that holds each extremum of job 1, and how many hold it.

    The extrema come first. They are one small row per group, so only lines that hold one are shuffled.
    """
    numbers = F.explode(F.create_map(F.lit("vote"), "vote", F.lit("revenue"), "revenue")).alias("measure", "number")
    group = ["era", "language", "measure"]
    bounds = kept_lines(lines, JOB1).select(era_of("year").alias("era"), "language", numbers).where("not isnan(number)")
    bounds = bounds.groupBy(*group).agg(F.min("number").alias("_min"), F.max("number").alias("_max"))
    bounds = materialize(bounds.select(*group, F.explode(F.create_map(F.lit("_min"), "_min", F.lit("_max"), "_max")).alias("end", "number")))
    place = F.struct("file_name", "byte_offset", F.substring_index("value", "\t", 1).alias("id"), "title").alias("place")
    kept = kept_lines(lines, JOB1).select(era_of("year").alias("era"), "language", place, numbers)
    held = kept.join(bounds, [*group, "number"]).groupBy(*group, "end").agg(
        F.first("number").alias("value"), F.count("*").alias("n_holders"), F.min("place").alias("first")
    )
    return held.select("era", "language", F.concat("measure", "end").alias("measure"), "value", "n_holders", "first.*")


def late_line_summary(lines: DataFrame) -> DataFrame:
    """Lines per file and UTC day, and how many came earlier than the line before them in the file."""
    near = with_neighbour(lines.select("file_name", "byte_offset", "loaded_at"), ["file_name"], ["byte_offset", "loaded_at"], "loaded_at", "before", -1)
    late = F.coalesce(F.col("loaded_at") < F.col("before"), F.lit(False))
    counted = near.select("file_name", day_of("loaded_at").alias("day"), late.alias("late"))
    return counted.groupBy("file_name", "day").agg(F.count("*").alias("n_lines"), F.count_if("late").alias("n_late"))


def file_completeness(lines: DataFrame) -> DataFrame:
    """Per file, the stretches of bytes before its last line that no line covers: lines lost on the way.

    A line covers its UTF-8 bytes and one for its ending. Files are read in ranges of bytes, each knowing
    how far the ranges before it reach, so one very large file is spread like many small ones.
    """
    end = F.col("byte_offset") + F.octet_length("value") + 1
    chunks = ordered_chunks(lines.select("file_name", "byte_offset", end.alias("end")), ["file_name"], ["byte_offset"])
    reach = chunks.groupBy("file_name", CHUNK).agg(F.max("end").alias("end"))
    earlier = reach.select("file_name", CHUNK, F.max("end").over(before_chunk(["file_name"])).alias("reached"))
    within = Window.partitionBy("file_name", CHUNK).orderBy("byte_offset").rowsBetween(Window.unboundedPreceding, -1)
    covered = chunks.withColumn("covered", F.max("end").over(within)).join(earlier, ["file_name", CHUNK])
    covered = covered.withColumn("covered", F.greatest("covered", "reached", F.lit(0)))
    gap = F.when(F.col("byte_offset") > F.col("covered"), F.col("byte_offset") - F.col("covered"))
    return covered.withColumn("gap", gap).groupBy("file_name").agg(
        F.count("*").alias("n_lines"), F.max("end").alias("end_offset"), F.count("gap").alias("n_gaps"),
        F.coalesce(F.sum("gap"), F.lit(0)).alias("missing_bytes"), F.min(F.when(F.col("gap").isNotNull(), F.col("covered"))).alias("first_gap"),
    )
