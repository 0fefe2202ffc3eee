"""What an export changes against the previous export of the same target."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import split_tabs
from marquee.layout import JOB2
from marquee.operators.movies import MOVIE_FIELDS
from marquee.operators.validate import kept_lines
from marquee.session import materialize
from marquee.sources.uploads import loadable_uploads, upload_lines


def upload_file_diff(uploads: DataFrame) -> DataFrame:
    """Movies that each export file adds, removes or changes, with the names of the changed fields.

    Files of a target follow each other by ``modified_at``, ties by ``file_name``; the first is compared with an empty file.
    A movie is an id's last valid line in a file, wherever it stands. Every file is decoded once: its movies count as
    the new ones of their file and as the old ones of the next.
    """
    loadable = loadable_uploads(uploads)
    order = Window.partitionBy("target").orderBy("modified_at", "file_name")
    files = loadable.select("file_name", "target", F.lag("file_name").over(order).alias("previous_file"), F.lead("file_name").over(order).alias("next_file"))
    files = materialize(files)
    lines = upload_lines(loadable, "file_name").withColumnRenamed("line", "value")
    kept = kept_lines(lines, JOB2).select("file_name", F.struct("line_no", "value").alias("line")).join(files.select("file_name", "next_file"), "file_name")
    none = F.lit(None).cast("struct<line_no: bigint, value: string>")
    roles = F.array(F.struct(F.col("file_name").alias("at"), F.col("line").alias("new"), none.alias("old")), F.struct(F.col("next_file").alias("at"), none.alias("new"), F.col("line").alias("old")))
    sides = kept.select(F.inline(roles)).where("at is not null").withColumn("id", F.substring_index(F.coalesce("new.value", "old.value"), "\t", 1))
    sides = sides.groupBy(F.col("at").alias("file_name"), "id").agg(F.max("new").alias("new"), F.max("old").alias("old"))
    differing = sides.where(~F.col("new.value").eqNullSafe(F.col("old.value")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    names = F.array(*map(F.lit, MOVIE_FIELDS))
    changed = F.zip_with(names, F.zip_with(split_tabs("new.value"), split_tabs("old.value"), lambda a, b: a != b), lambda name, differs: F.when(differs, name))
    fields = F.when(F.col("change") == "changed", F.array_compact(changed)).otherwise(F.array().cast("array<string>"))
    return differing.withColumn("change", change).join(files, "file_name").select(
        "target", "file_name", "previous_file", "id", "change", fields.alias("changed_fields")
    )
