"""Hand-derived results over fourteen small catalogue lines.

The rows are made up for the test. They cover both sides of every era
boundary, a repeated line, single-line groups, zero and negative measures, an
empty title and language, keys that differ only by case, a leading quote and
a character outside the Basic Multilingual Plane.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lines import catalog_line, lines_frame
from marquee.operators import ordered, report, stats
from marquee.plans import jobs
from rowcompare import assert_same_rows

# [language, title, revenue, vote, year]
GOLDEN = [
    ["de", "Ab", 100, 6.0, 1930],
    ["de", "Abcdef", 900, 9.0, 1949],
    ["en", "Abc", 300, 7.0, 1940],
    ["en", "Abc", 300, 7.0, 1940],
    ["fr", "Été", 50, 9.5, 1945],
    ["en", "", 0, 0.0, 1950],
    ["en", "Abcd", 0, 0.0, 1964],
    ["es", "A🎬", 10000000, 5.5, 1965],
    ["es", '"Abcd', 2500000000, 7.5, 1974],
    ["", "Abcde", -5, 4.0, 1975],
    ["en", "Ab", 20, 3.0, 1989],
    ["EN", "A", 1, 1.0, 1990],
    ["en", "Abc", 2, 2.0, 1999],
    ["ja", "七人", 7, 8.0, 2000],
]

STATS = [
    (0, "de", 1939.5, 6.0, 9.0, 100, 900),
    (0, "en", 1940.0, 7.0, 7.0, 300, 300),
    (0, "fr", 1945.0, 9.5, 9.5, 50, 50),
    (1, "en", 1957.0, 0.0, 0.0, 0, 0),
    (2, "es", 1969.5, 5.5, 7.5, 1e7, 2.5e9),
    (3, "", 1975.0, 4.0, 4.0, -5, -5),
    (3, "en", 1989.0, 3.0, 3.0, 20, 20),
    (4, "EN", 1990.0, 1.0, 1.0, 1, 1),
    (4, "en", 1999.0, 2.0, 2.0, 2, 2),
    (5, "ja", 2000.0, 8.0, 8.0, 7, 7),
]

RUNNING = [
    (0, "de", 1939.5, 6.0, 9.0, 100, 900),
    (0, "en", 1940.0, 6.0, 9.0, 100, 900),
    (0, "fr", 1945.0, 6.0, 9.5, 50, 900),
    (1, "en", 1957.0, 0.0, 4.9e-324, 0, 4.9e-324),
    (2, "es", 1969.5, 5.5, 7.5, 1e7, 2.5e9),
    (3, "", 1975.0, 4.0, 4.0, -5, 4.9e-324),
    (3, "en", 1989.0, 3.0, 4.0, -5, 20),
    (4, "EN", 1990.0, 1.0, 1.0, 1, 1),
    (4, "en", 1999.0, 1.0, 2.0, 1, 2),
    (5, "ja", 2000.0, 8.0, 8.0, 7, 7),
]

# era, language, count, mean, deviation, carried mean, carried deviation
TITLES = [
    (0, "de", 2, 4.0, 2.0, 4.0, 2.0),
    (0, "en", 2, 3.0, 0.0, 4.0, 1.0),
    (0, "fr", 1, 3.0, 0.0, 4.0, 1.0),
    (1, "en", 2, 2.0, 2.0, 2.0, 2.0),
    (2, "es", 2, 4.0, 1.0, 4.0, 1.0),
    (3, "", 1, 5.0, 0.0, 5.0, 0.0),
    (3, "en", 1, 2.0, 0.0, 2.0, 0.0),
    (4, "EN", 1, 1.0, 0.0, 1.0, 0.0),
    (4, "en", 1, 3.0, 0.0, 3.0, 0.0),
    (5, "ja", 1, 2.0, 0.0, 2.0, 0.0),
]


@pytest.fixture(scope="module")
def golden(spark):
    values = [catalog_line(lang, title, rev, vote, year) for lang, title, rev, vote, year in GOLDEN]
    return lines_frame(spark, values)


def test_job1_statistics(golden):
    assert_same_rows(stats.movie_stats(golden).collect(), STATS)


def test_running_extrema_exact(golden):
    got = ordered.running_extrema(stats.movie_stats(golden)).collect()
    assert_same_rows(got, RUNNING, rel=0)


@pytest.mark.parametrize("n_chunks", [1, 3, 16])
def test_running_extrema_any_chunking(golden, n_chunks):
    got = ordered.running_extrema(stats.movie_stats(golden), n_chunks).collect()
    assert_same_rows(got, RUNNING, rel=0)


@pytest.mark.parametrize("n_chunks", [1, 4, 16])
def test_carried_title_statistics_any_chunking(golden, n_chunks):
    got = ordered.carried_title_stats(jobs.counted_title_stats(golden), n_chunks).collect()
    assert_same_rows(got, [(e, lang, cm, cs) for e, lang, _, _, _, cm, cs in TITLES])


def test_counts_and_title_statistics(golden):
    counts = stats.group_counts(golden).collect()
    assert_same_rows(counts, [(e, lang, n) for e, lang, n, *_ in TITLES])
    titles = stats.title_stats(golden).collect()
    assert_same_rows(titles, [(e, lang, m, s) for e, lang, _, m, s, _, _ in TITLES])


def test_carried_title_statistics(golden):
    got = ordered.carried_title_stats(jobs.counted_title_stats(golden)).collect()
    assert_same_rows(got, [(e, lang, cm, cs) for e, lang, _, _, _, cm, cs in TITLES])


def test_era_two_text_lines(golden):
    job1 = report.format_stats_records(stats.movie_stats(golden)).where("era = 2")
    job2 = report.format_title_records(stats.title_stats(golden)).where("era = 2")
    line = F.concat("language", F.lit("\t"), "record")
    assert [r[0] for r in job1.select(line).collect()] == [
        "es\tCustomTuple{year=1969.5, voteMin=5.5, voteMax=7.5, revenueMax=2.5E9, revenueMin=1.0E7}"
    ]
    assert [r[0] for r in job2.select(line).collect()] == [
        "es\tCustomTuple1{ media longuitud titulo=4.0, desviacion tipica=1.0}"
    ]


def test_report_has_headings_and_numbered_lines_in_order(golden):
    rows = jobs.movie_stats_report(golden).collect()
    assert len(rows) == 16
    assert [(r.era, r.line_no) for r in rows] == sorted((r.era, r.line_no) for r in rows)
    assert [r.text for r in rows if r.line_no == 0] == [
        "anio < 1950",
        "anio >=1950 && anio < 1965",
        "anio >= 1965 && anio < 1975",
        "anio >= 1975 && anio < 1990",
        "anio >= 1990 && anio < 2000",
        "anio >= 2000",
    ]
    era0 = [r.text for r in rows if r.era == 0 and r.line_no > 0]
    assert era0[0].startswith("Linea 1: de\tCustomTuple{year=1939.5,")
    assert [t.split(":")[0] for t in era0] == ["Linea 1", "Linea 2", "Linea 3"]


def test_report_keeps_heading_of_empty_era(golden):
    without_ja = golden.where(~F.col("value").contains("\tja\t"))
    assert len(jobs.movie_stats_report(without_ja).collect()) == 15


def test_sorted_output_orders_language_by_bytes(golden):
    rows = report.sort_within_era(stats.movie_stats(golden)).collect()
    assert [(r.era, r.language) for r in rows] == [(e, lang) for e, lang, *_ in STATS]


def test_job_output_round_trip(spark, golden, scratch):
    got = jobs.movie_stats_job(golden, f"{scratch}/out").collect()
    assert_same_rows(got, STATS, rel=0)
    got = jobs.title_stats_job(golden, f"{scratch}/out2").collect()
    assert_same_rows(got, [(e, lang, m, s) for e, lang, _, m, s, _, _ in TITLES])


def test_as_written_report_prints_the_seeds(golden):
    rows = jobs.movie_stats_as_written_report(golden).collect()
    assert len(rows) == 16
    era1 = [r.text for r in rows if r.era == 1 and r.line_no == 1]
    assert era1 == [
        "Linea 1: en\tCustomTuple{year=1957.0, voteMin=0.0, voteMax=4.9E-324, revenueMax=4.9E-324, revenueMin=0.0}"
    ]
    titles = jobs.title_stats_as_written_report(golden).collect()
    era0 = [r.text for r in titles if r.era == 0 and r.line_no > 0]
    assert era0 == [
        "Linea 1: de\tCustomTuple1{ media longuitud titulo=4.0, desviacion tipica=2.0}",
        "Linea 2: en\tCustomTuple1{ media longuitud titulo=4.0, desviacion tipica=1.0}",
        "Linea 3: fr\tCustomTuple1{ media longuitud titulo=4.0, desviacion tipica=1.0}",
    ]
