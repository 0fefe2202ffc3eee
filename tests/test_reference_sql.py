"""Each query with a reference SQL statement returns the rows DuckDB computes."""

from __future__ import annotations

import os

import duckdb
import pytest

from marquee.plans import catalog_queries as q
from marquee.plans import reference_sql as sql
from rowcompare import assert_same_rows

CASES = [
    (q.scan_visible_lines, sql.SCAN_VISIBLE_LINES, False),
    (q.split_fields, sql.SPLIT_FIELDS, False),
    (q.lines_with_23_fields, sql.LINES_WITH_23_FIELDS, False),
    (q.data_lines, sql.DATA_LINES, False),
    (q.parsed_measures, sql.PARSED_MEASURES, False),
    (q.parsed_titles, sql.PARSED_TITLES, False),
    (q.rejected_lines_job1, sql.REJECTED_LINES_JOB1, False),
    (q.rejected_lines_job2, sql.REJECTED_LINES_JOB2, False),
    (q.rejection_summary, sql.REJECTION_SUMMARY, False),
    (q.movie_eras, sql.MOVIE_ERAS, False),
    (q.title_lengths, sql.TITLE_LENGTHS, False),
    (q.group_counts, sql.GROUP_COUNTS, False),
    (q.movie_stats_job, sql.JOB1_STATS, False),
    (q.title_stats_job, sql.JOB2_STATS, False),
    (q.movie_stats_by_file, sql.JOB1_STATS_BY_FILE, False),
    (q.folded_era_stats, sql.FOLDED_ERA_STATS, False),
    (q.custom_era_stats, sql.CUSTOM_ERA_STATS, False),
    (q.sorted_era_stats, sql.SORTED_JOB1_STATS, True),
    (q.era_language_profile, sql.ERA_LANGUAGE_PROFILE, False),
    (q.language_stats_all_eras, sql.LANGUAGE_STATS_ALL_ERAS, False),
    (q.era_totals, sql.ERA_TOTALS, False),
    (q.movie_stats_as_written, sql.JOB1_RUNNING_EXTREMA, False),
    (q.title_stats_as_written, sql.JOB2_CARRIED_DEVIATION, False),
    (q.era_results_readback, sql.ERA_RESULTS_READBACK, False),
    (q.parsed_result_records, sql.PARSED_RESULT_RECORDS, False),
    (q.results_folder_report, sql.RESULTS_FOLDER_REPORT, True),
    (q.movie_stats_stream, sql.JOB1_STATS, False),
    (q.title_stats_stream, sql.JOB2_STATS, False),
    (q.rejected_lines_stream, sql.REJECTED_LINES_JOB1, False),
    (q.era_language_stats_incremental, sql.ERA_LANGUAGE_PROFILE, False),
    (q.formatted_stats_lines, sql.FORMATTED_JOB1_RECORDS, False),
    (q.movie_stats_report, sql.JOB1_REPORT, True),
    (q.movie_stats_as_written_report, sql.JOB1_AS_WRITTEN_REPORT, True),
    (q.formatted_title_stats_lines, sql.FORMATTED_JOB2_RECORDS, False),
    (q.title_stats_report, sql.JOB2_REPORT, True),
    (q.catalog_upload, sql.CATALOG_UPLOAD_LINES, False),
    (q.upload_folder_stream, sql.CATALOG_UPLOAD_LINES, False),
    (q.catalog_load_once, sql.CATALOG_LOAD_ONCE_LINES, False),
    (q.staged_movie_stats, sql.STAGED_JOB1_STATS, False),
    (q.staged_title_stats, sql.STAGED_JOB2_STATS, False),
    (q.upload_rejections, sql.UPLOAD_REJECTED_LINES, False),
]

FOLDERS = ["sf0.01", "odd"]


def _duck(folder: str):
    con = duckdb.connect()
    for table in ("movie_lines", "output_lines", "upload_files"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


@pytest.mark.parametrize("sub", FOLDERS)
@pytest.mark.parametrize("query,statement,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, data_dir, sub, query, statement, ordered):
    folder = os.path.join(data_dir, sub)
    if not os.path.isdir(folder):
        pytest.skip(f"no table folder {sub}")
    got = [tuple(r) for r in query(spark, folder).collect()]
    expected = _duck(folder).sql(statement).fetchall()
    assert_same_rows(got, expected, ordered=ordered)
