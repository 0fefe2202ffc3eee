"""Line validation of both jobs: splitting, the 23-field rule, headers, typed fields.

Job 1 keeps a line when it has exactly 23 fields, is not a header, and its
revenue (field 8) and vote (field 12) are numbers and its year (field 18) an
int. Job 2 checks the same except revenue and vote, so it keeps a superset of
job 1's lines. A rejected line carries the first check it fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.eras import era_heading, era_of
from marquee.functions.parsing import JAVA_INT_PATTERN, is_java_double
from marquee.functions.text import split_tabs, utf16_length
from marquee.layout import (
    HEADER_LANGUAGE,
    JOB1,
    JOB2,
    KEPT,
    LANGUAGE_FIELD,
    N_FIELDS,
    REASON_ARITY,
    REASON_HEADER,
    REASON_REVENUE,
    REASON_VOTE,
    REASON_YEAR,
    REVENUE_FIELD,
    TITLE_FIELD,
    VOTE_FIELD,
    YEAR_FIELD,
)

# A line's fields, split at its tabs.
FIELDS = "_fields"


def _place(lines: DataFrame) -> list[str]:
    """The columns that say where a line stands: text folders have no byte offsets."""
    return [c for c in ("file_name", "byte_offset", "line_no") if c in lines.columns]


def split_fields(lines: DataFrame) -> DataFrame:
    """Each line's tab-separated ``fields`` and their count ``n_fields``."""
    fields = split_tabs("value")
    return lines.select(
        *_place(lines), fields.alias("fields"), F.size(fields).alias("n_fields")
    )


def lines_with_arity(lines: DataFrame, n_fields: int = N_FIELDS) -> DataFrame:
    """Lines with exactly ``n_fields`` fields; headers are still among them."""
    return lines.where(F.size(split_tabs("value")) == n_fields)


def data_lines(lines: DataFrame) -> DataFrame:
    """23-field lines that are not headers, wherever a header occurs in a file."""
    columns = [c for c in lines.columns if c != FIELDS]
    split = lines.select(*columns, F.explode(F.array(split_tabs("value"))).alias(FIELDS))
    is_data = (F.size(FIELDS) == N_FIELDS) & ~F.coalesce(_field(LANGUAGE_FIELD) == HEADER_LANGUAGE, F.lit(False))
    return split.where(is_data).select(*columns)


def _field(i: int) -> Column:
    return F.get(F.col(FIELDS), i)


def typed_lines(lines: DataFrame, with_fields: bool = False) -> DataFrame:
    """Add the typed fields and both jobs' verdicts to every line.

    Adds ``language``, ``title``, ``revenue``, ``vote`` and ``year``, and
    ``reason_job1`` and ``reason_job2``, each NULL when the job keeps the line.
    The typed numbers are exact where the job that reads them keeps the line;
    elsewhere they are unspecified, so callers mask them with the verdict.

    Each line is split once: the split is the input of a one-element
    ``explode``, which Catalyst cannot push a verdict filter below, and the
    pattern checks run once in the verdicts rather than again in the values.
    ``with_fields`` keeps the split as :data:`FIELDS`, for callers that read more of it.
    """
    passthrough = [c for c in lines.columns if c != FIELDS]
    split = lines.select(*passthrough, F.explode(F.array(split_tabs("value"))).alias(FIELDS))
    raw_revenue, raw_vote, raw_year = _field(REVENUE_FIELD), _field(VOTE_FIELD), _field(YEAR_FIELD)
    year_ok = F.coalesce(raw_year.rlike(JAVA_INT_PATTERN) & raw_year.try_cast("int").isNotNull(), F.lit(False))
    arity_bad = F.coalesce(F.size(FIELDS) != N_FIELDS, F.lit(True))
    header = _field(LANGUAGE_FIELD) == HEADER_LANGUAGE
    reason_job1 = (
        F.when(arity_bad, F.lit(REASON_ARITY))
        .when(header, F.lit(REASON_HEADER))
        .when(~is_java_double(raw_revenue), F.lit(REASON_REVENUE))
        .when(~is_java_double(raw_vote), F.lit(REASON_VOTE))
        .when(~year_ok, F.lit(REASON_YEAR))
    )
    reason_job2 = (
        F.when(arity_bad, F.lit(REASON_ARITY))
        .when(header, F.lit(REASON_HEADER))
        .when(~year_ok, F.lit(REASON_YEAR))
    )
    return split.select(
        *passthrough,
        *([FIELDS] if with_fields else []),
        _field(LANGUAGE_FIELD).alias("language"),
        _field(TITLE_FIELD).alias("title"),
        raw_revenue.try_cast("double").alias("revenue"),
        raw_vote.try_cast("double").alias("vote"),
        raw_year.try_cast("int").alias("year"),
        reason_job1.alias("reason_job1"),
        reason_job2.alias("reason_job2"),
    )


def _reason_column(job: str) -> str:
    if job == JOB1:
        return "reason_job1"
    if job == JOB2:
        return "reason_job2"
    raise ValueError(f"unknown job {job!r}; expected {JOB1!r} or {JOB2!r}")


def kept_lines(lines: DataFrame, job: str, with_fields: bool = False) -> DataFrame:
    """Typed lines that ``job`` keeps (see :func:`typed_lines`)."""
    reason = _reason_column(job)
    return typed_lines(lines, with_fields).where(F.col(reason).isNull())


def parsed_measures(lines: DataFrame) -> DataFrame:
    """Job 1's typed fields for every line it keeps."""
    return kept_lines(lines, JOB1).select(
        *_place(lines), "language", "revenue", "vote", "year"
    )


def parsed_titles(lines: DataFrame) -> DataFrame:
    """Job 2's typed fields for every line it keeps."""
    return kept_lines(lines, JOB2).select(*_place(lines), "language", "title", "year")


def rejected_lines(lines: DataFrame, job: str) -> DataFrame:
    """Every line ``job`` drops, with the first check it fails as ``reason``."""
    reason = _reason_column(job)
    return (
        typed_lines(lines)
        .where(F.col(reason).isNotNull())
        .select(*_place(lines), "value", F.col(reason).alias("reason"))
    )


def rejection_summary(lines: DataFrame) -> DataFrame:
    """Per file and job, the number of lines kept and rejected for each reason.

    One pass over the lines: each line yields one verdict per job, and the
    counts are pre-aggregated before the shuffle on (file, job, reason).
    """
    typed = typed_lines(lines).select(
        "file_name",
        F.coalesce("reason_job1", F.lit(KEPT)).alias("r1"),
        F.coalesce("reason_job2", F.lit(KEPT)).alias("r2"),
    )
    verdicts = typed.select(
        "file_name",
        F.inline(
            F.array(
                F.struct(F.lit(JOB1).alias("job"), F.col("r1").alias("reason")),
                F.struct(F.lit(JOB2).alias("job"), F.col("r2").alias("reason")),
            )
        ),
    )
    return verdicts.groupBy("file_name", "job", "reason").agg(F.count(F.lit(1)).alias("n_lines"))


def movie_eras(lines: DataFrame) -> DataFrame:
    """Each line job 2 keeps with its year, era and the era's heading."""
    kept = kept_lines(lines, JOB2).select(*_place(lines), "year")
    era = era_of("year")
    return kept.select(*_place(lines), "year", era.alias("era"), era_heading(era).alias("era_label"))


def title_lengths(lines: DataFrame) -> DataFrame:
    """Each kept title's length in UTF-16 code units, with its era and language."""
    kept = kept_lines(lines, JOB2)
    return kept.select(
        *_place(lines),
        "language",
        era_of("year").alias("era"),
        utf16_length("title").alias("title_length"),
    )
