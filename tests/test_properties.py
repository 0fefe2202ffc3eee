"""Properties over generated catalogue lines, including dirty ones.

All lines here are generated for the test.
"""

from __future__ import annotations

import duckdb
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lines import catalog_line, lines_frame
from marquee.operators import ordered, report, stats, validate
from marquee.plans import jobs
from marquee.plans import reference_sql as sql
from rowcompare import assert_same_rows

LANGUAGES = st.sampled_from(["en", "EN", "", " en", "fr", "ja", "é", "original_language", "Original_Language"])
# Negative zero is left out: min and max treat -0.0 and 0.0 as equal, so a
# group holding both may print either sign in any engine.
NUMBERS = st.one_of(
    st.sampled_from(["", "NaN", "nan", "inf", "Infinity", "-Infinity", "1,5", " 12 ", "1e3", ".5", "0", "n/a"]),
    st.floats(allow_nan=False, allow_infinity=False, width=32).filter(lambda x: x != 0 or str(x) == "0.0").map(repr),
    st.integers(-10**6, 10**9).map(str),
)
YEARS = st.one_of(
    st.integers(1900, 2030).map(str),
    st.sampled_from(["", "1999.0", "+1999", "01999", " 1999", "-5", "2147483648", "3000"]),
)
TITLES = st.text(alphabet=st.sampled_from(list("abcAB \"'é七🎬")), max_size=12)
LINE = st.one_of(
    st.builds(catalog_line, LANGUAGES, TITLES, NUMBERS, NUMBERS, YEARS),
    st.builds(lambda n: catalog_line(n_fields=n), st.sampled_from([1, 22, 24])),
)
# Fixed examples, so every run checks the same generated catalogues.
SETTINGS = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow],
)


def _duck(lines_df) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    movie_lines = lines_df.toPandas()
    con.register("movie_lines", movie_lines)
    return con


@SETTINGS
@given(st.lists(LINE, min_size=1, max_size=40))
def test_kept_plus_rejected_is_the_input(spark, values):
    lines = lines_frame(spark, values)
    for job in ("job1", "job2"):
        kept = validate.kept_lines(lines, job).select("byte_offset")
        rejected = validate.rejected_lines(lines, job).select("byte_offset")
        offsets = sorted(r[0] for r in kept.unionByName(rejected).collect())
        assert offsets == sorted(r[0] for r in lines.select("byte_offset").collect())


@SETTINGS
@given(st.lists(LINE, min_size=1, max_size=40))
def test_statistics_match_reference_sql(spark, values):
    lines = lines_frame(spark, values)
    con = _duck(lines)
    assert_same_rows(stats.movie_stats(lines).collect(), con.sql(sql.JOB1_STATS).fetchall())
    assert_same_rows(stats.title_stats(lines).collect(), con.sql(sql.JOB2_STATS).fetchall())
    assert_same_rows(
        validate.rejected_lines(lines, "job1").collect(), con.sql(sql.REJECTED_LINES_JOB1).fetchall()
    )
    assert_same_rows(
        ordered.running_extrema(stats.movie_stats(lines), 3).collect(),
        con.sql(sql.JOB1_RUNNING_EXTREMA).fetchall(),
        rel=0,
    )
    assert_same_rows(
        report.format_stats_records(stats.movie_stats(lines)).collect(), con.sql(sql.FORMATTED_JOB1_RECORDS).fetchall()
    )
    assert_same_rows(jobs.movie_stats_as_written_report(lines).collect(), con.sql(sql.JOB1_AS_WRITTEN_REPORT).fetchall(), ordered=True)


@SETTINGS
@given(st.lists(LINE, min_size=1, max_size=40), st.integers(1, 7))
def test_partitioning_does_not_matter(spark, values, parts):
    lines = lines_frame(spark, values)
    shuffled = lines.repartition(parts, F.rand(seed=parts))
    assert_same_rows(stats.era_language_profile(shuffled).collect(), stats.era_language_profile(lines).collect(), rel=0)


@SETTINGS
@given(st.lists(LINE, min_size=1, max_size=40))
def test_carried_state_laws(spark, values):
    lines = lines_frame(spark, values)
    running = pd.DataFrame(
        [r.asDict() for r in ordered.running_extrema(stats.movie_stats(lines), 2).collect()],
        columns=["era", "language", "year_avg", "vote_min", "vote_max", "revenue_min", "revenue_max"],
    )
    running["key"] = running.language.map(lambda s: s.encode("utf-8"))
    for _, era in running.sort_values(["era", "key"]).groupby("era"):
        assert era.vote_min.is_monotonic_decreasing and era.revenue_min.is_monotonic_decreasing
        assert era.vote_max.is_monotonic_increasing and era.revenue_max.is_monotonic_increasing

    counted = jobs.counted_title_stats(lines)
    carried = {(r.era, r.language): r for r in ordered.carried_title_stats(counted, 2).collect()}
    plain = {(r.era, r.language): r for r in stats.title_stats(lines).collect()}
    assert carried.keys() == plain.keys()
    firsts = {}
    for era, language in plain:
        if era not in firsts or language.encode("utf-8") < firsts[era].encode("utf-8"):
            firsts[era] = language
    for era, language in firsts.items():
        a, b = carried[(era, language)], plain[(era, language)]
        assert abs(a.title_len_avg - b.title_len_avg) < 1e-9
        assert abs(a.title_len_stddev - b.title_len_stddev) < 1e-9
