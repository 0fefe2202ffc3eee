"""Shapes of the physical plans the jobs are meant to have."""

from __future__ import annotations

import os
import re

import pytest

from marquee.operators import report, stats, validate
from marquee.sources.catalog import read_table, visible_lines


@pytest.fixture(scope="module")
def lines(spark, data_dir):
    return visible_lines(read_table(spark, os.path.join(data_dir, "sf0.001"), "movie_lines"))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _count(pattern: str, plan: str) -> int:
    return len(re.findall(pattern, plan))


@pytest.mark.parametrize("build", [stats.movie_stats, stats.title_stats, stats.era_language_profile, stats.group_counts])
def test_statistics_shuffle_once_without_python(lines, build):
    plan = _plan(build(lines))
    assert _count(r"Exchange hashpartitioning", plan) == 1
    assert "partial_" in plan
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_rejections_and_summary_stay_in_the_jvm(lines):
    for df in (validate.rejected_lines(lines, "job1"), validate.rejection_summary(lines)):
        assert "EvalPython" not in _plan(df)


def test_scan_reads_only_the_needed_columns(lines):
    plan = _plan(stats.movie_stats(lines))
    assert re.search(r"ReadSchema: struct<file_name:string,value:string>", plan)


def test_records_run_python_only_after_the_final_aggregate(lines):
    plan = _plan(report.format_stats_records(stats.movie_stats(lines)))
    python_at = plan.index("ArrowEvalPython")
    assert python_at < plan.index("HashAggregate")
    assert _count(r"ArrowEvalPython", plan) == 1
