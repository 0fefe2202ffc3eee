"""Both jobs' per-group statistics, kept current from the data files that are new since the last run.

The stream's checkpoint remembers every data file it has read, so each line is read once, however large the
catalogue has grown. A batch of new lines adds its own partials per load day, era and language to the
state and logs its days. All partials are exact sums and extrema, so merged they equal one pass over every line.
Lines that arrive late for a day are simply a further partial of that day.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.time import day_of
from marquee.plans.incremental import partial_state, state_profile
from marquee.session import new_version
from marquee.sources.catalog import CATALOG_LINES_SCHEMA

BATCH_LOG = "_batches"
STATE = "state"
CHECKPOINT = "_checkpoint"
BATCH_SCHEMA = "day date, n_lines bigint, epoch bigint, version bigint"


def add_batch(lines: DataFrame, root: str, epoch: int) -> None:
    """Add the partials of new ``lines`` to the state at ``root``, then log their days.

    A batch that is repeated after a failure gets a new version, which takes the place of its first one.
    """
    version = new_version()
    partial_state(lines).write.mode("errorifexists").parquet(f"{root}/{STATE}/version={version}")
    days = lines.groupBy(day_of("loaded_at").alias("day")).agg(F.count("*").alias("n_lines"))
    logged = days.select("day", "n_lines", F.lit(epoch).cast("long").alias("epoch"), F.lit(version).alias("version"))
    logged.coalesce(1).write.mode("append").parquet(f"{root}/{BATCH_LOG}")


def start_daily_state(lines: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Fold a stream of catalogue lines into the state at ``root``, which also holds the checkpoint."""
    writer = lines.writeStream.option("checkpointLocation", f"{root}/{CHECKPOINT}").foreachBatch(
        lambda batch, epoch: add_batch(batch, root, epoch)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def applied_batches(spark: SparkSession, root: str) -> DataFrame:
    """``day, n_lines, epoch, version``: what every batch added, by day (empty before the first)."""
    try:
        log = spark.read.schema(BATCH_SCHEMA).parquet(f"{root}/{BATCH_LOG}")
    except AnalysisException:
        return spark.createDataFrame([], BATCH_SCHEMA)
    newest = log.groupBy("epoch").agg(F.max("version").alias("version"))
    return log.join(newest, ["epoch", "version"], "left_semi")


def daily_state_profile(spark: SparkSession, root: str) -> DataFrame:
    """The era and language profile over all lines folded in so far."""
    batches = applied_batches(spark, root)
    if batches.isEmpty():
        return state_profile(partial_state(spark.createDataFrame([], CATALOG_LINES_SCHEMA)))
    return state_profile(spark.read.parquet(f"{root}/{STATE}").join(batches, "version", "left_semi"))
