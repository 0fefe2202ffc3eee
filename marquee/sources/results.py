"""Result folders of the jobs: writing them as per-era text, reading them back.

A job's output is a folder with one subfolder per era holding
``language<TAB>record`` lines in language byte order. Each run publishes a new
version of the folder and then appends the version to a small log; readers
take the newest logged version. So a run replaces the previous output as a
whole, stale eras included, a run that stops half way is never seen, and no
earlier file is deleted.

Earlier runs' result files are also kept as a table of lines
(``output_lines``); the functions here split and type those lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.text import TAB
from marquee.layout import ERA_HEADINGS, JOB1, JOB2, RESULT_FILE_PREFIX
from marquee.session import new_version

VERSION_LOG = "_versions"

# A number as the jobs print it: decimal with optional exponent, NaN or Infinity.
_NUMBER = r"([+-]?(?:NaN|Infinity|(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?))"
# The same, or null for a statistic with no value (all its inputs NaN).
_NUMBER_OR_NULL = r"(null|[+-]?(?:NaN|Infinity|(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?))"


def _stats_pattern(number: str) -> str:
    return (
        r"\ACustomTuple\{year=" + number + ", voteMin=" + number + ", voteMax=" + number
        + ", revenueMax=" + number + ", revenueMin=" + number + r"\}\z"
    )


def _title_pattern(number: str) -> str:
    return r"\ACustomTuple1\{ media longuitud titulo=" + number + ", desviacion tipica=" + number + r"\}\z"


# Whole records of job 1 and job 2, numbers captured in printed order.
STATS_RECORD_PATTERN = _stats_pattern(_NUMBER)
TITLE_RECORD_PATTERN = _title_pattern(_NUMBER)


def result_file_era(file_name: Column | str) -> Column:
    """Era N of a result file named ``.../part-r-0000N``; NULL for other names."""
    file_name = F.col(file_name) if isinstance(file_name, str) else file_name
    digit = F.regexp_extract(file_name, RESULT_FILE_PREFIX + r"([0-9])\z", 1)
    return F.when(digit != "", digit.cast("int"))


def split_result_line(value: Column | str) -> tuple[Column, Column]:
    """(language, record) of a result line: text before and after its first tab.

    A line without a tab is all language, with a NULL record.
    """
    value = F.col(value) if isinstance(value, str) else value
    parts = F.split(value, TAB, 2)
    return F.get(parts, 0), F.get(parts, 1)


def _captured(record: Column, pattern: str, group: int) -> Column:
    return F.when(record.rlike(pattern), F.regexp_extract(record, pattern, group).try_cast("double"))


def parse_stats_record(record: Column | str, allow_null: bool = False) -> dict[str, Column]:
    """Job 1's numbers from a record, all NULL when it is not a whole record.

    With ``allow_null``, a ``null`` in place of a number reads as NULL.
    """
    record = F.col(record) if isinstance(record, str) else record
    pattern = _stats_pattern(_NUMBER_OR_NULL) if allow_null else STATS_RECORD_PATTERN
    names = ("year_avg", "vote_min", "vote_max", "revenue_max", "revenue_min")
    return {name: _captured(record, pattern, i) for i, name in enumerate(names, start=1)}


def parse_title_record(record: Column | str, allow_null: bool = False) -> dict[str, Column]:
    """Job 2's numbers from a record, both NULL when it is not a whole record."""
    record = F.col(record) if isinstance(record, str) else record
    pattern = _title_pattern(_NUMBER_OR_NULL) if allow_null else TITLE_RECORD_PATTERN
    names = ("title_len_avg", "title_len_stddev")
    return {name: _captured(record, pattern, i) for i, name in enumerate(names, start=1)}


def era_result_lines(output_lines: DataFrame, era: int) -> DataFrame:
    """One era's lines of earlier runs, split into language and record."""
    language, record = split_result_line("value")
    return output_lines.where(F.col("file_name").endswith(f"{RESULT_FILE_PREFIX}{era}")).select(
        "run_id", "line_no", language.alias("language"), record.alias("record")
    )


def parsed_result_records(output_lines: DataFrame) -> DataFrame:
    """Earlier runs' result lines typed back into statistics, per run, era and line."""
    language, record = split_result_line("value")
    split = output_lines.select(
        "run_id",
        result_file_era("file_name").alias("era"),
        "line_no",
        "job",
        language.alias("language"),
        record.alias("record"),
    )
    job1 = parse_stats_record("record")
    job2 = parse_title_record("record")
    is1 = F.col("job") == JOB1
    is2 = F.col("job") == JOB2
    return split.select(
        "run_id",
        "era",
        "line_no",
        "job",
        "language",
        *[F.when(is1, job1[c]).alias(c) for c in ("year_avg", "vote_min", "vote_max", "revenue_min", "revenue_max")],
        *[F.when(is2, job2[c]).alias(c) for c in ("title_len_avg", "title_len_stddev")],
    )


def result_changes(output_lines: DataFrame) -> DataFrame:
    """What each run changed against the job's previous run, per era and language.

    Groups are ``added``, ``removed`` or ``changed``; lines whose record is not whole count as missing.
    """
    language, record = split_result_line("value")
    whole = F.when(F.col("job") == JOB1, record.rlike(STATS_RECORD_PATTERN)).when(F.col("job") == JOB2, record.rlike(TITLE_RECORD_PATTERN))
    order = Window.partitionBy("job").orderBy("began", "run_id")
    # One row per run, so a job's runs fit one window.
    runs = output_lines.groupBy("job", "run_id").agg(F.min("written_at").alias("began"))
    runs = runs.select("job", "run_id", F.lag("run_id").over(order).alias("previous_run_id"), F.lead("run_id").over(order).alias("next_run_id"))
    group = ["job", "run_id", "era", "language"]
    lines = output_lines.where(whole).withColumns({"era": result_file_era("file_name"), "language": language, "record": record})
    held = lines.groupBy(*group).agg(F.max_by("record", F.struct("file_name", "line_no")).alias("record"))
    new = held.join(runs, ["job", "run_id"]).select(*group, F.col("record").alias("new_record"))
    old = held.join(runs, ["job", "run_id"]).where("next_run_id is not null")
    old = old.select("job", F.col("next_run_id").alias("run_id"), "era", "language", F.col("record").alias("old_record"))
    change = (
        F.when(F.col("old_record").isNull(), "added").when(F.col("new_record").isNull(), "removed").when(F.col("old_record") != F.col("new_record"), "changed")
    )
    both = new.join(old, group, "full").withColumn("change", change).where("change is not null")
    return both.join(runs, ["job", "run_id"]).select(
        "job", "run_id", "previous_run_id", "era", "language", "change", "old_record", "new_record"
    )


def _write_by_era(records: DataFrame, path: str) -> None:
    """Write ``records`` (era, language, record) under ``path``: one text file per era, in language byte order."""
    lines = (
        records.repartition("era")
        .sortWithinPartitions("era", "language")
        .select("era", F.concat(F.col("language"), F.lit(TAB), F.col("record")).alias("value"))
    )
    lines.write.mode("errorifexists").option("maxRecordsPerFile", 0).partitionBy("era").text(path)


def publish_era_text(records: DataFrame, root: str, version: int | None = None) -> int:
    """Write ``records`` (era, language, record) as a new version of ``root``.

    One text file per era under ``version=V/era=N``, lines sorted by language
    bytes. Returns the version, which becomes current once logged.
    """
    version = new_version() if version is None else int(version)
    _write_by_era(records, f"{root}/version={version}")
    _log_version(records.sparkSession, root, version)
    return version


def _log_version(spark: SparkSession, root: str, version: int) -> None:
    now = dt.datetime.now(dt.timezone.utc)
    log = spark.createDataFrame([(version, now)], "version bigint, published_at timestamp")
    log.coalesce(1).write.mode("append").parquet(f"{root}/{VERSION_LOG}")


def current_version(spark: SparkSession, root: str) -> int | None:
    """The newest logged version of ``root``, or None before the first publish."""
    try:
        log = spark.read.parquet(f"{root}/{VERSION_LOG}")
    except AnalysisException:
        return None
    return log.agg(F.max("version")).first()[0]


def current_result_path(spark: SparkSession, root: str) -> str | None:
    """Plain path of the newest published version, for programs that open files by name."""
    version = current_version(spark, root)
    return None if version is None else f"{root}/version={version}"


def publish_era_files(records: DataFrame, root: str) -> str:
    """Publish ``records`` as the files ``part-r-00000`` to ``part-r-00005``, one per era, empty ones too.

    Tasks write the eras' text; afterwards each finished file only gets its plain name. Any program
    finds the current folder without this library: the last file by name in ``root/current`` holds its
    path. Publishing adds a file there and changes no older one. Returns the path of the new folder.
    """
    spark = records.sparkSession
    version = new_version()
    folder, written = f"{root}/version={version}", f"{root}/_written/version={version}"
    _write_by_era(records, written)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    system = path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def renamed(old: str, new: str) -> None:
        if not system.rename(path(old), path(new)):
            raise OSError(f"{old} could not be renamed to {new}")

    system.mkdirs(path(folder))
    for era in range(len(ERA_HEADINGS)):
        name = f"{folder}/{RESULT_FILE_PREFIX}{era}"
        parts = system.globStatus(path(f"{written}/era={era}/part-*"))
        if parts:
            renamed(parts[0].getPath().toString(), name)
        else:
            system.create(path(name), False).close()
    _log_version(spark, root, version)
    system.mkdirs(path(f"{root}/current"))
    out = system.create(path(f"{root}/current/.{version}"), False)
    out.write(bytearray(folder.encode("utf-8")))
    out.close()
    renamed(f"{root}/current/.{version}", f"{root}/current/{version}")
    return folder


def read_result_files(spark: SparkSession, folder: str) -> DataFrame:
    """The era files of a published folder as ``file_name, content``."""
    text = spark.read.text(folder, wholetext=True)
    held = text.select(F.substring_index("_metadata.file_path", "/", -1).alias("file_name"), F.col("value").alias("content"))
    # Spark's text source gives no row for an empty file.
    names = spark.range(len(ERA_HEADINGS)).select(F.concat(F.lit(RESULT_FILE_PREFIX), F.col("id").cast("string")).alias("file_name"))
    return names.join(held, "file_name", "left").select("file_name", F.coalesce("content", F.lit("")).alias("content"))


def read_era_text(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The current (or given) version of a result folder as era, language, record."""
    version = current_version(spark, root) if version is None else version
    empty = spark.createDataFrame([], "era int, language string, record string")
    if version is None:
        return empty
    path = f"{root}/version={version}"
    try:
        # Only LF ends a line: a language may hold a carriage return.
        text = spark.read.text(path, lineSep="\n")
    except AnalysisException:
        return empty
    if "era" not in text.columns:
        return empty
    language, record = split_result_line("value")
    return text.select(F.col("era").cast("int").alias("era"), language.alias("language"), record.alias("record"))


def read_era_results(spark: SparkSession, root: str, era: int) -> DataFrame:
    """One era of the current result folder; only that era's folder is read."""
    return read_era_text(spark, root).where(F.col("era") == era)


def read_stats_output(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """Job 1's current (or given) result folder typed back into its statistics."""
    records = read_era_text(spark, root, version)
    parsed = parse_stats_record("record", allow_null=True)
    return records.select(
        "era", "language", *[parsed[c].alias(c) for c in ("year_avg", "vote_min", "vote_max", "revenue_min", "revenue_max")]
    )


def read_title_stats_output(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """Job 2's current (or given) result folder typed back into its statistics."""
    records = read_era_text(spark, root, version)
    parsed = parse_title_record("record", allow_null=True)
    return records.select("era", "language", *[parsed[c].alias(c) for c in ("title_len_avg", "title_len_stddev")])
