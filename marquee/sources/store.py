"""The catalogue store: loaded export files as UTF-8 text, one file per target.

Layout under the store folder::

    lines/batch=B/target=T/source=F/part-*.txt   lines of export file F, LF endings, in order
    _loads/                                       one row per loaded file (Parquet, append only)

A load writes its files under a new batch and then appends one ``_loads`` row
per file. A target holds the last modified of the files logged for it, so a load
that stops before logging leaves nothing visible, a rerun writes a fresh
batch, and no file is ever deleted or rewritten in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import fresh_path, new_version
from marquee.sources.catalog import is_visible
from marquee.sources.uploads import first_file_per_target, is_decodable, last_file_per_target, loadable_uploads, upload_lines

LOADS = "_loads"
LINES = "lines"
LOADS_SCHEMA = "target string, file_name string, modified_at timestamp, batch bigint, loaded_at timestamp"
STORED_LINES_SCHEMA = "value string, batch bigint, target string, source string"


def loads(spark: SparkSession, store: str) -> DataFrame:
    """Every logged target load of ``store`` (empty before the first)."""
    try:
        return spark.read.schema(LOADS_SCHEMA).parquet(f"{store}/{LOADS}")
    except AnalysisException:
        return spark.createDataFrame([], LOADS_SCHEMA)


def current_loads(spark: SparkSession, store: str) -> DataFrame:
    """Per target, the load of its last modified file: ``target, file_name, batch``."""
    newest = F.max(F.struct("modified_at", "file_name", "batch"))
    return (
        loads(spark, store)
        .groupBy("target")
        .agg(newest.alias("_l"))
        .select("target", "_l.file_name", "_l.batch")
    )


def write_loads(files: DataFrame, store: str) -> int:
    """Write the lines of every export file in ``files`` as a new batch, then log them.

    Each file goes to its own folder under its target, written by the task
    that decoded it, in line order; an empty file gets a log row and no
    folder. Files are decoded once, by the write. Returns the batch number.
    """
    batch = new_version()
    lines = upload_lines(files, "target", "file_name").withColumnRenamed("file_name", "source")
    (
        # A file is one input row, so its lines are already in one task and need
        # no shuffle. They are sorted locally on the output's own partition
        # columns, so the writer adds no sort of its own and lines keep their order.
        lines.sortWithinPartitions("target", "source", "line_no")
        .select("target", "source", "line")
        .write.mode("errorifexists")
        .partitionBy("target", "source")
        .text(f"{store}/{LINES}/batch={batch}")
    )
    logged = files.select(
        "target",
        "file_name",
        "modified_at",
        F.lit(batch).cast("bigint").alias("batch"),
        F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp").alias("loaded_at"),
    )
    logged.write.mode("append").parquet(f"{store}/{LOADS}")
    return batch


def _load_chosen(uploads: DataFrame, chosen: DataFrame, store: str) -> None:
    """Load the ``chosen (target, file_name)`` files.

    The choice is written first: Spark then knows its size and sends it to the files
    wherever it is small, so file contents stay out of the shuffle.
    """
    spark = uploads.sparkSession
    path = fresh_path(spark, "chosen-files")
    chosen.select("target", "file_name").write.parquet(path)
    chosen = spark.read.schema("target string, file_name string").parquet(path)
    write_loads(uploads.join(chosen, ["target", "file_name"], "left_semi"), store)


def load_once(uploads: DataFrame, store: str, elsewhere: DataFrame | None = None) -> None:
    """Load each target once: the first visible, decodable file offered for it, in time order.

    Targets already in the store are skipped, so reruns and later files change
    nothing, and a load that stopped half way is finished by the next run. So are the
    targets in ``elsewhere (target)``, which another store holds.
    """
    done = loads(uploads.sparkSession, store).select("target")
    done = done.union(elsewhere) if elsewhere else done
    _load_chosen(uploads, first_file_per_target(uploads).join(done, "target", "left_anti"), store)


def load_replacing(uploads: DataFrame, store: str) -> None:
    """Load every target from its newest visible file, replacing what it held."""
    _load_chosen(uploads, last_file_per_target(uploads), store)


def load_new_files(uploads: DataFrame, store: str) -> None:
    """Load every loadable file that the store has not logged yet.

    A target holds the last modified of its files. Offering a file again changes nothing.
    """
    logged = loads(uploads.sparkSession, store).select("file_name").distinct()
    new = loadable_uploads(uploads).join(logged, "file_name", "left_anti")
    _load_chosen(uploads, new, store)


def _stored_files(spark: SparkSession, store: str, files: DataFrame) -> DataFrame:
    """``target, source, line_no, line`` of the stored ``files (target, file_name, batch)``.

    Only the batches in use are opened. Each stored file is read whole, so its lines keep
    their numbers.
    """
    batches = [r.batch for r in files.select("batch").distinct().collect()]
    files = files.select("batch", "target", F.col("file_name").alias("source"))
    try:
        text = spark.read.schema(STORED_LINES_SCHEMA).text(f"{store}/{LINES}", wholetext=True)
    except AnalysisException:
        text = spark.createDataFrame([], STORED_LINES_SCHEMA)
    held = text.where(F.col("batch").isin(batches)).join(files, ["batch", "target", "source"], "left_semi")
    lines = held.select("target", "source", F.posexplode(F.split(F.regexp_replace("value", r"\n\z", ""), "\n")).alias("_at", "line"))
    return lines.select("target", "source", (F.col("_at") + 1).cast("bigint").alias("line_no"), "line")


def stored_lines(spark: SparkSession, store: str) -> DataFrame:
    """Numbered lines that every target holds now: ``target, line_no, line``."""
    return _stored_files(spark, store, current_loads(spark, store)).drop("source")


def store_lines(spark: SparkSession, store: str) -> DataFrame:
    """Current lines of every target as ``file_name`` (the target), ``line_no`` and ``value``."""
    return stored_lines(spark, store).select(F.col("target").alias("file_name"), "line_no", F.col("line").alias("value"))


def loaded_file_lines(spark: SparkSession, store: str) -> DataFrame:
    """Numbered lines of every file the store has loaded: ``file_name, line_no, line``."""
    last = loads(spark, store).groupBy("target", "file_name").agg(F.max("batch").alias("batch"))
    return _stored_files(spark, store, last).select(F.col("source").alias("file_name"), "line_no", "line")


def load_report(uploads: DataFrame, store: str) -> DataFrame:
    """What became of every offered file: ``file_name, target, status, n_lines``.

    ``status`` is ``hidden``, ``skipped`` (its target was loaded before it came), ``undecodable`` or
    ``loaded``; ``n_lines`` counts the lines loaded.
    """
    spark = uploads.sparkSession
    held = current_loads(spark, store).select("target", F.col("file_name").alias("held"))
    log = loads(spark, store).select("target", F.col("file_name").alias("held"), F.col("modified_at").alias("held_at")).distinct()
    counts = stored_lines(spark, store).groupBy("target").count()
    known = held.join(log, ["target", "held"]).join(counts, "target", "left")
    offered = uploads.select("file_name", "target", "charset", "modified_at").join(known, "target", "left")
    own = F.col("held") == F.col("file_name")
    earlier = F.struct("held_at", "held") < F.struct("modified_at", "file_name")
    status = (
        F.when(~is_visible("file_name"), "hidden")
        .when(F.col("held").isNotNull() & ~own & earlier, "skipped")
        .when(~is_decodable("charset"), "undecodable")
        .when(own, "loaded")
        .otherwise("skipped")
    )
    n_lines = F.when(F.col("status") == "loaded", F.coalesce("count", F.lit(0)))
    return offered.withColumn("status", status).select("file_name", "target", "status", n_lines.cast("bigint").alias("n_lines"))
