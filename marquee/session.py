"""Session settings and shared locations for the catalogue jobs."""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: ANSI casts, UTC timestamps, adaptive execution
# for partition coalescing and skew handling at run time. The batch jobs need
# no web UI, so none is started.
JOB_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# Settings for catalogues of many terabytes on a large cluster: fewer, larger
# input splits, a generous initial shuffle width that adaptive execution
# coalesces to the data, and larger advisory shuffle partitions.
LARGE_INPUT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": str(512 * 1024 * 1024),
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
}


def build_session(
    master: str | None = None, app_name: str = "marquee", large_input: bool = False, **conf: str
) -> SparkSession:
    """Create or reuse a session with :data:`JOB_SETTINGS` plus ``conf``.

    With ``large_input``, :data:`LARGE_INPUT_SETTINGS` apply as well (``conf``
    still wins).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**JOB_SETTINGS, **(LARGE_INPUT_SETTINGS if large_input else {}), **conf}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job state.

    Taken from ``spark.checkpoint.dir``. Raises if the cluster names none, since
    a machine-local folder would not survive the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
    return path.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder, for one run's outputs."""
    stamp = time.strftime("%Y%m%d-%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/marquee/{label}/{stamp}-{os.getpid()}-{uuid.uuid4().hex[:12]}"


def new_version() -> int:
    """An increasing version number for a published result: microseconds since 1970."""
    return time.time_ns() // 1000


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    Used where a plan reads the same rows in several branches and they must
    agree row for row. The checkpoint survives the loss of executors, unlike a
    cache, and it cuts the lineage so the input is not computed again.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(f"{shared_dir(df.sparkSession)}/marquee-checkpoints")
    return df.checkpoint(eager=True)
