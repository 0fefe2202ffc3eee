"""Streaming versions of the jobs, for a store that keeps receiving lines.

Every query keeps its progress in a checkpoint folder, so after a stop it
resumes where it left off: source files already read are not read again, and
aggregation state is restored from the checkpoint.

* The statistics streams aggregate per (era, language) in Spark's state store
  and, after each micro-batch, publish the complete result table as a new
  version with a version log (see :mod:`marquee.sources.results`). Lines count
  whenever they arrive: there is no watermark, so late lines are never dropped,
  and the state holds one row per group, not per line.
* The quarantine stream appends rejected lines with Spark's file sink, whose
  commit log makes each line appear once across restarts.
* The upload stream loads every new visible export file into the store; the
  store's load log records each file once it is written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.layout import JOB1
from marquee.operators import stats, validate
from marquee.session import new_version
from marquee.sources import store
from marquee.sources.catalog import visible_lines

UPLOAD_FILES_SCHEMA = (
    "file_name string, target string, charset string, modified_at timestamp, content binary"
)
TABLE_LOG = "_versions"


def publish_table(df: DataFrame, root: str, epoch: int) -> None:
    """Write a micro-batch's complete result as a new version of ``root``, then log it.

    A replayed epoch writes a fresh folder of the same content; readers take the
    entry published last, since epochs start again with a new checkpoint.
    """
    folder = f"{root}/epoch={int(epoch)}/attempt={new_version()}"
    df.write.mode("errorifexists").parquet(folder)
    log = df.sparkSession.createDataFrame(
        [(int(epoch), folder, dt.datetime.now(dt.timezone.utc))],
        "epoch bigint, path string, published_at timestamp",
    )
    log.coalesce(1).write.mode("append").parquet(f"{root}/{TABLE_LOG}")


def read_published(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest published result table of ``root`` (empty before the first)."""
    try:
        log = spark.read.parquet(f"{root}/{TABLE_LOG}")
    except AnalysisException:
        return spark.createDataFrame([], schema)
    newest = log.orderBy(F.col("published_at").desc(), F.col("epoch").desc()).select("path").first()
    if newest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(newest.path)


STATS_SCHEMA = (
    "era int, language string, year_avg double, vote_min double, vote_max double, "
    "revenue_min double, revenue_max double"
)
TITLE_STATS_SCHEMA = "era int, language string, title_len_avg double, title_len_stddev double"


def _start_complete(result: DataFrame, output: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = (
        result.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, epoch: publish_table(batch, output, epoch))
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_movie_stats_stream(
    lines: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep job 1's per-era, per-language table at ``output`` current."""
    result = stats.movie_stats(visible_lines(lines))
    return _start_complete(result, output, checkpoint, trigger)


def start_title_stats_stream(
    lines: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep job 2's per-era, per-language table at ``output`` current."""
    result = stats.title_stats(visible_lines(lines))
    return _start_complete(result, output, checkpoint, trigger)


def start_rejected_lines_stream(
    lines: DataFrame, quarantine: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append job 1's rejected lines, with reasons, to the Parquet table ``quarantine``."""
    rejected = validate.rejected_lines(visible_lines(lines), JOB1)
    writer = (
        rejected.writeStream.outputMode("append")
        .format("parquet")
        .option("path", quarantine)
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def upload_file_stream(spark: SparkSession, path: str, file_glob: str = "*.parquet") -> DataFrame:
    """Export files as a stream of new Parquet files of ``upload_files`` rows at ``path``."""
    return spark.readStream.schema(UPLOAD_FILES_SCHEMA).option("pathGlobFilter", file_glob).parquet(path)


REJECTED_SCHEMA = "file_name string, byte_offset bigint, value string, reason string"


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """The quarantine table written by :func:`start_rejected_lines_stream` (empty before any line)."""
    try:
        return spark.read.schema(REJECTED_SCHEMA).parquet(quarantine)
    except AnalysisException:
        return spark.createDataFrame([], REJECTED_SCHEMA)


def start_upload_stream(
    uploads: DataFrame, store_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Load every new visible export file into the store, once, as UTF-8 lines."""
    writer = uploads.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, epoch: store.load_new_files(batch, store_path)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
