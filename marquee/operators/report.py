"""The jobs' text output: result records, their sort order and the era reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.eras import era_heading, era_numbers
from marquee.functions.text import TAB, java_double_text
from marquee.layout import ERA_HEADINGS, REPORT_LINE_PREFIX, STATS_RECORD, TITLE_STATS_RECORD
from marquee.operators.ordered import number_within
from marquee.sources.results import result_file_era


def _record(template: str, columns: Sequence[str]) -> F.Column:
    """Fill the ``{}`` places of ``template`` with the Java renderings of ``columns``."""
    parts = template.split("{}")
    pieces = [F.lit(parts[0])]
    for column, text in zip(columns, parts[1:]):
        pieces += [java_double_text(column), F.lit(text)]
    return F.concat(*pieces)


def format_stats_records(stats: DataFrame) -> DataFrame:
    """Job 1's record per (era, language); revenueMax comes before revenueMin."""
    order = ("year_avg", "vote_min", "vote_max", "revenue_max", "revenue_min")
    return stats.select(
        "era", "language", _record(STATS_RECORD.format(*["{}"] * 5), order).alias("record")
    )


def format_title_records(title_stats: DataFrame) -> DataFrame:
    """Job 2's record per (era, language)."""
    order = ("title_len_avg", "title_len_stddev")
    return title_stats.select(
        "era", "language", _record(TITLE_STATS_RECORD.format(*["{}"] * 2), order).alias("record")
    )


def keyed_line(records: DataFrame) -> F.Column:
    """The result file line of a record: language, a tab, the record."""
    return F.concat(F.col("language"), F.lit(TAB), F.col("record"))


def sort_within_era(df: DataFrame) -> DataFrame:
    """Rows in output order: era, then language by UTF-8 bytes (Spark's string order)."""
    return df.orderBy(F.col("era").asc_nulls_first(), F.col("language").asc_nulls_first())


def number_lines(records: DataFrame) -> DataFrame:
    """``Linea N: language<TAB>record`` lines, N restarting at 1 in each era."""
    numbered = number_within(records, ["era"], ["language"])
    text = F.concat(
        F.lit(REPORT_LINE_PREFIX), F.col("line_no").cast("string"), F.lit(": "), keyed_line(records)
    )
    return numbered.select("era", "line_no", text.alias("text"))


def era_headings(spark) -> DataFrame:
    """Line 0 of every era: its heading, for eras with or without results."""
    eras = spark.range(len(ERA_HEADINGS)).select(F.col("id").cast("int").alias("era"))
    return eras.select("era", F.lit(0).alias("line_no"), era_heading("era").alias("text"))


def era_report(records: DataFrame) -> DataFrame:
    """The jobs' closing display: each era's heading, then its numbered lines."""
    lines = number_lines(records)
    report = era_headings(records.sparkSession).unionByName(lines)
    return report.orderBy("era", "line_no")


def results_folder_report(output_lines: DataFrame) -> DataFrame:
    """Earlier runs' result folders as displayed: per run, six era headings, each
    followed by the numbered lines of that era's file in line order.

    Lines print unchanged, truncated ones included; eras whose file is empty
    keep their heading.
    """
    runs = output_lines.select("run_id").distinct()
    headings = runs.select("run_id", F.explode(era_numbers()).alias("era")).select(
        "run_id", "era", F.lit(0).alias("line_no"), era_heading("era").alias("text")
    )
    lines = output_lines.select(
        "run_id", result_file_era("file_name").alias("era"), F.col("line_no").alias("_file_line"), "value"
    ).where(F.col("era").isNotNull())
    numbered = number_within(lines, ["run_id", "era"], ["_file_line"])
    text = F.concat(F.lit(REPORT_LINE_PREFIX), F.col("line_no").cast("string"), F.lit(": "), F.col("value"))
    body = numbered.select("run_id", "era", "line_no", text.alias("text"))
    return headings.unionByName(body).orderBy("run_id", "era", "line_no")
