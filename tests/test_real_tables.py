"""Queries without reference SQL, checked on the stored tables against plain Python."""

from __future__ import annotations

import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marquee.functions.text import java_double_str
from marquee.operators import report, stats
from marquee.plans import catalog_queries as q
from marquee.plans import jobs
from marquee.sources import results
from marquee.sources.catalog import read_table, visible_lines
from marquee.sources.uploads import catalog_upload_lines
from rowcompare import assert_same_rows

FOLDERS = ["sf0.01", "sf0.1", "odd"]
LATIN1 = {"ISO-8859-1", "LATIN1", "ISO8859-1"}


def _visible(name: str) -> bool:
    last = name.rsplit("/", 1)[-1]
    return not (last.startswith("_") or last.startswith("."))


def python_lines(content: bytes, charset) -> list[str]:
    """Decode and cut one export file the plain way."""
    if charset and charset.upper() in LATIN1:
        text = content.decode("latin-1")
    else:
        text = content.decode("utf-8", errors="replace")
        if text.startswith("﻿"):
            text = text[1:]
    parts = re.split(r"\r\n|\r|\n", text)
    if parts and parts[-1] == "":
        parts = parts[:-1]
    return parts


def _folder(data_dir, sub):
    folder = os.path.join(data_dir, sub)
    if not os.path.isdir(folder):
        pytest.skip(f"no table folder {sub}")
    return folder


@pytest.mark.parametrize("sub", FOLDERS)
def test_upload_lines_match_plain_decoding(spark, data_dir, sub):
    folder = _folder(data_dir, sub)
    files = pd.read_parquet(os.path.join(folder, "upload_files.parquet"))
    expected = [
        (r.file_name, i + 1, line)
        for r in files.itertuples()
        if _visible(r.file_name)
        for i, line in enumerate(python_lines(bytes(r.content), r.charset))
    ]
    got = catalog_upload_lines(read_table(spark, folder, "upload_files")).collect()
    assert_same_rows(got, expected)


@pytest.mark.parametrize("sub", FOLDERS)
def test_staged_stats_match_job_over_first_files(spark, data_dir, sub, scratch):
    folder = _folder(data_dir, sub)
    files = pd.read_parquet(os.path.join(folder, "upload_files.parquet"))
    files = files[files.file_name.map(_visible)].sort_values(["modified_at", "file_name"])
    first = files.drop_duplicates("target", keep="first")
    rows = [
        (r.target, i, line, None)
        for r in first.itertuples()
        for i, line in enumerate(python_lines(bytes(r.content), r.charset))
    ]
    lines = spark.createDataFrame(rows, "file_name string, byte_offset bigint, value string, loaded_at timestamp")
    expected = stats.movie_stats(lines).collect()
    got = jobs.staged_movie_stats(read_table(spark, folder, "upload_files"), f"{scratch}/store", f"{scratch}/out")
    assert_same_rows(got.collect(), expected, rel=0)
    got2 = jobs.staged_title_stats(read_table(spark, folder, "upload_files"), f"{scratch}/store", f"{scratch}/out2")
    assert_same_rows(got2.collect(), stats.title_stats(lines).collect())


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_formatted_records_render_each_number(spark, data_dir, sub):
    folder = _folder(data_dir, sub)
    rows = {(r.era, r.language): r for r in q.era_language_stats(spark, folder).collect()}
    for r in q.formatted_stats_lines(spark, folder).collect():
        s = rows[(r.era, r.language)]
        expected = "CustomTuple{year=%s, voteMin=%s, voteMax=%s, revenueMax=%s, revenueMin=%s}" % tuple(
            java_double_str(v) for v in (s.year_avg, s.vote_min, s.vote_max, s.revenue_max, s.revenue_min)
        )
        assert r.record == expected
    trows = {(r.era, r.language): r for r in q.era_title_stats(spark, folder).collect()}
    for r in q.formatted_title_stats_lines(spark, folder).collect():
        s = trows[(r.era, r.language)]
        assert r.record == "CustomTuple1{ media longuitud titulo=%s, desviacion tipica=%s}" % (
            java_double_str(s.title_len_avg),
            java_double_str(s.title_len_stddev),
        )


def test_records_read_back_exactly(spark, data_dir):
    folder = _folder(data_dir, "sf0.01")
    lines = read_table(spark, folder, "movie_lines")
    records = report.format_stats_records(stats.movie_stats(visible_lines(lines)))
    parsed = results.parse_stats_record("record", allow_null=True)
    back = records.select("era", "language", *[parsed[c] for c in ("year_avg", "vote_min", "vote_max", "revenue_min", "revenue_max")])
    assert_same_rows(back.collect(), stats.movie_stats(visible_lines(lines)).collect(), rel=0)


def test_report_numbers_every_group_in_byte_order(spark, data_dir):
    folder = _folder(data_dir, "sf0.01")
    rows = q.movie_stats_report(spark, folder).collect()
    groups = sorted((r.era, r.language.encode("utf-8")) for r in q.era_language_stats(spark, folder).collect())
    assert len(rows) == len(groups) + 6
    assert [(r.era, r.line_no) for r in rows] == sorted((r.era, r.line_no) for r in rows)
    body = [(r.era, r.line_no, r.text) for r in rows if r.line_no > 0]
    for (era, lang), (e, n, text) in zip(groups, body):
        assert e == era and text.startswith(f"Linea {n}: " + lang.decode("utf-8") + "\t")


def test_single_aggregates_agree_with_job1(spark, data_dir):
    folder = _folder(data_dir, "sf0.01")
    measures = stats.movie_measures(visible_lines(read_table(spark, folder, "movie_lines")))
    joined = (
        stats.mean_year(measures)
        .join(stats.vote_range(measures), ["era", "language"])
        .join(stats.revenue_range(measures), ["era", "language"])
        .select("era", "language", "year_avg", "vote_min", "vote_max", "revenue_min", "revenue_max")
    )
    assert_same_rows(joined.collect(), stats.era_language_stats(measures).collect(), rel=0)
    titles = stats.movie_titles(visible_lines(read_table(spark, folder, "movie_lines")))
    both = stats.mean_title_length(titles).join(stats.stddev_title_length(titles), ["era", "language"])
    assert_same_rows(both.collect(), stats.era_title_stats(titles).collect())


def test_one_era_read_back_prunes_other_eras(spark, data_dir, scratch):
    folder = _folder(data_dir, "sf0.01")
    out = f"{scratch}/out"
    jobs.movie_stats_job(read_table(spark, folder, "movie_lines"), out)
    era5 = results.read_era_results(spark, out, 5)
    assert {r.era for r in era5.collect()} == {5}
    plan = era5._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(era" in plan and "(era" in plan
    assert era5.count() == q.era_language_stats(spark, folder).where(F.col("era") == 5).count()


@pytest.mark.parametrize("n_chunks", [2, 9])
def test_carried_scans_do_not_depend_on_chunking(spark, data_dir, n_chunks):
    from marquee.operators import ordered

    folder = _folder(data_dir, "sf0.01")
    lines = visible_lines(read_table(spark, folder, "movie_lines"))
    base = stats.movie_stats(lines)
    assert_same_rows(
        ordered.running_extrema(base, n_chunks).collect(), ordered.running_extrema(base, 1).collect(), rel=0
    )
    counted = jobs.counted_title_stats(lines)
    assert_same_rows(
        ordered.carried_title_stats(counted, n_chunks).collect(), ordered.carried_title_stats(counted, 1).collect(), rel=1e-12
    )
