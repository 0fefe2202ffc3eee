"""Movie tables, their history and reports against plain Python over whole tables."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from lines import LINES_SCHEMA, catalog_line, lines_frame
from marquee.operators import cubes, history, movies, ordered
from marquee.operators.movies import MOVIE_FIELDS, NUMBER_FIELDS
from marquee.operators.ordered import with_neighbour
from marquee.plans import catalog_queries as q
from marquee.session import materialize
from rowcompare import assert_same_rows

NUMBER = re.compile(r"[\x00-\x20]*([+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?))[fFdD]?[\x00-\x20]*")
BOUNDS = (1950, 1965, 1975, 1990, 2000)


def number(text):
    found = NUMBER.fullmatch(text)
    return float(found[1]) if found else None


def same(a, b):
    return len(a) == len(b) and all(x == y or isinstance(x, float) and isinstance(y, float) and math.isnan(x) and math.isnan(y) for x, y in zip(a, b))


def era(year):
    return sum(year >= bound for bound in BOUNDS)


class Catalogue:
    """The visible lines of a table folder, and those that job 2 keeps, typed."""

    def __init__(self, folder):
        rows = pq.read_table(f"{folder}/movie_lines.parquet").to_pylist()
        self.lines = [r for r in rows if r["file_name"].rpartition("/")[2][:1] not in ("_", ".")]
        self.kept = []
        for r in self.lines:
            fields = r["value"].split("\t")
            if len(fields) == 23 and fields[3] != "original_language" and re.fullmatch("[+-]?[0-9]+", fields[18]) and abs(int(fields[18])) < 2**31:
                typed = [number(f) if n in NUMBER_FIELDS else int(f) if n == "release_year" else f for n, f in zip(MOVIE_FIELDS, fields)]
                time = r["loaded_at"].replace(tzinfo=dt.timezone.utc)
                self.kept.append((time, r["file_name"].encode(), r["byte_offset"], tuple(typed)))
        self.kept.sort(key=lambda r: r[:3])
        self.job1 = [r for r in self.kept if r[3][8] is not None and r[3][12] is not None]


def stats(movies_):
    """Job 1's statistics of typed movies."""
    found = [sum(m[18] for m in movies_) / len(movies_)]
    for at in (12, 8):
        values = [m[at] for m in movies_ if not math.isnan(m[at])]
        found += [min(values, default=None), max(values, default=None)]
    return tuple(found)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no table folder {request.param}")
    return path


@pytest.fixture(scope="module")
def catalogue(folder):
    return Catalogue(folder)


def test_movie_history_and_current_movies(spark, folder, catalogue):
    versions = collections.defaultdict(list)
    newest = {(r[3][0], r[0]): r for r in catalogue.kept}
    for (movie, time), row in sorted(newest.items(), key=lambda item: item[0][1]):
        if not versions[movie] or not same(versions[movie][-1][1], row[3]):
            versions[movie].append((time, row[3]))
    expected = [(*values, start, spans[k + 1][0] if k + 1 < len(spans) else None) for spans in versions.values() for k, (start, values) in enumerate(spans)]
    got = q.movie_history(spark, folder)
    utc = [f"unix_micros({c}) as {c}" for c in ("valid_from", "valid_to")]
    micros = lambda t: None if t is None else round((t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    assert_same_rows(got.selectExpr(*MOVIE_FIELDS, *utc).collect(), [(*r[:-2], micros(r[-2]), micros(r[-1])) for r in expected], rel=0)
    assert_same_rows(q.current_movies(spark, folder).collect(), [r[:-2] for r in expected if r[-1] is None], rel=0)


def test_statistics_at_the_end_of_every_load_day(spark, folder, catalogue):
    expected, current = [], {}
    days = sorted({r[0].date() for r in catalogue.kept})
    for day in days:
        current |= {r[3][0]: r[3] for r in catalogue.kept if r[0].date() == day}
        groups = collections.defaultdict(list)
        for movie in current.values():
            if movie[8] is not None and movie[12] is not None:
                groups[era(movie[18]), movie[3]].append(movie)
        expected += [(day, *group, len(held), *stats(held)) for group, held in groups.items()]
    assert_same_rows(q.stats_by_load_day(spark, folder).collect(), expected)


def test_spans_of_stored_day_sketches(spark, folder, catalogue):
    got = {(r.last_day, r.era): r for r in q.day_sketches(spark, folder).collect()}
    expected = collections.defaultdict(list)
    for end in {r[0].date() for r in catalogue.kept}:
        for r in catalogue.kept:
            if 0 <= (end - r[0].date()).days < 30:
                expected[end, era(r[3][18])].append(r[3])
    assert set(got) == set(expected)
    for key, held in expected.items():
        ids, lengths = len({m[0] for m in held}), sorted(len(m[4].encode("utf-16-be")) // 2 for m in held)
        row = got[key]
        assert row.n_titles == len(held) and abs(row.n_movies_est - ids) <= max(1, 0.05 * ids)
        for share, length in ((0.5, row.title_len_p50), (0.9, row.title_len_p90)):
            rank, below = math.ceil(share * len(held)), sum(x < length for x in lengths)
            assert length in lengths and below + 1 - 0.01 * len(held) <= rank <= below + lengths.count(length) + 0.01 * len(held)


def test_cube_of_era_language_and_genre(spark, folder, catalogue):
    groups = collections.defaultdict(list)
    for r in catalogue.job1:
        for genre in {g for g in r[3][13].split("|") if g} or {""}:
            for e in (era(r[3][18]), None):
                for language in (r[3][3], None):
                    groups[e, language, genre].append(r[3])
        for e in (era(r[3][18]), None):
            for language in (r[3][3], None):
                groups[e, language, None].append(r[3])
    assert_same_rows(q.era_genre_cube(spark, folder).collect(), [(*key, len(held), *stats(held)) for key, held in groups.items()])


def test_frequent_trait_sets_level_by_level(spark, folder, catalogue):
    table = {r[3][0]: r[3] for r in catalogue.kept}
    baskets = []
    for m in table.values():
        parts = [("genre", 13), ("company", 14), ("country", 15)]
        baskets.append({f"era:{era(m[18])}", f"language:{m[3]}"} | {f"{name}:{part}" for name, at in parts for part in m[at].split("|") if part})
    counts = collections.Counter(frozenset([t]) for b in baskets for t in b)
    frequent = level = {s: n for s, n in counts.items() if n * 200 >= len(table)}
    while level:
        larger = {a | b for a in level for b in level if len(a | b) == len(a) + 1}
        level = {s: n for s in larger if (n := sum(s <= b for b in baskets)) * 200 >= len(table)}
        frequent = frequent | level
    expected = []
    for traits, n in frequent.items():
        if len(traits) > 1:
            chance = math.prod(counts[frozenset([t])] / len(table) for t in traits)
            expected.append((sorted(traits, key=str.encode), n, n / len(table) / chance))
    assert_same_rows(q.frequent_trait_sets(spark, folder).collect(), expected)


def test_holders_of_extrema(spark, folder, catalogue):
    groups = collections.defaultdict(list)
    for r in catalogue.job1:
        for name, at in (("vote", 12), ("revenue", 8)):
            if not math.isnan(r[3][at]):
                groups[era(r[3][18]), r[3][3], name].append((r[3][at], r[1], r[2], r[3][0], r[3][4]))
    expected = []
    for (e, language, name), held in groups.items():
        for end in (min, max):
            value = end(h[0] for h in held)
            same_ = [h for h in held if h[0] == value]
            first = min(same_, key=lambda h: h[1:3])
            expected.append((e, language, f"{name}_{end.__name__}", value, len(same_), first[1].decode(), *first[2:]))
    assert_same_rows(q.extremum_holders(spark, folder).collect(), expected)


def test_late_and_lost_lines(spark, folder, catalogue):
    files = collections.defaultdict(list)
    for r in catalogue.lines:
        files[r["file_name"]].append((r["byte_offset"], r["loaded_at"], len(r["value"].encode())))
    days, whole = collections.defaultdict(lambda: [0, 0]), []
    for name, held in files.items():
        held.sort()
        covered, gaps = 0, []
        for k, (at, time, size) in enumerate(held):
            days[name, time.date()][0] += 1
            days[name, time.date()][1] += k > 0 and time < held[k - 1][1]
            gaps += [(covered, at - covered)] if at > covered else []
            covered = max(covered, at + size + 1)
        whole.append((name, len(held), covered, len(gaps), sum(g for _, g in gaps), gaps[0][0] if gaps else None))
    assert_same_rows(q.late_line_summary(spark, folder).collect(), [(*key, *n) for key, n in days.items()])
    assert_same_rows(q.file_completeness(spark, folder).collect(), whole)


def test_lost_lines_are_found_across_ranges(spark):
    rows = [("f", k * 10, "x" * 9, dt.datetime(2024, 1, 1)) for k in range(200) if k % 50 not in (7, 8) and k > 2] + [("g", 0, "long" * 30, dt.datetime(2024, 1, 1)), ("g", 20, "", dt.datetime(2024, 1, 1))]
    got = {tuple(r) for r in movies.file_completeness(spark.createDataFrame(rows, LINES_SCHEMA)).collect()}
    assert got == {("f", 189, 2000, 5, 110, 0), ("g", 2, 121, 0, 0, None)}


@pytest.mark.parametrize("n_chunks", [1, 3, 40])
def test_neighbours_do_not_depend_on_the_ranges(spark, n_chunks):
    rows = [("hot", k) for k in range(60)] + [(None, 1), (None, 2), ("a", 5)]
    df = spark.createDataFrame(rows, "k string, n int")
    for step in (-1, 1):
        got = {(r.k, r.n): r.near for r in with_neighbour(df, ["k"], ["n"], "n", "near", step, n_chunks).collect()}
        assert got == {(k, n): n + step if (k, n + step) in rows else None for k, n in rows}


@pytest.mark.parametrize("n_chunks", [1, 3, 40])
def test_rows_in_chunks_find_their_neighbours_after_a_filter(spark, monkeypatch, n_chunks):
    rows = [("hot", k) for k in range(60)] + [(None, 0), (None, 20), ("a", 5)]
    chunks = ordered.ordered_chunks(spark.createDataFrame(rows, "k string, n int"), ["k"], ["n"], n_chunks).where("n % 20 = 0")
    monkeypatch.setattr(ordered, "ordered_chunks", None)  # the rows must not be partitioned again
    for step in (-1, 1):
        near = with_neighbour(chunks, ["k"], ["n"], "n", "near", step)
        got = {(r.k, r.n): r.near for r in near.collect()}
        kept = {(k, n) for k, n in rows if n % 20 == 0}
        assert near.columns == [*chunks.columns, "near"] and got == {(k, n): n + 20 * step if (k, n + 20 * step) in kept else None for k, n in kept}


def test_history_orders_and_splits_the_lines_once(spark, monkeypatch):
    ordered_rows = []
    monkeypatch.setattr(ordered, "materialize", lambda df: ordered_rows.append(df) or materialize(df))
    history.movie_history(lines_frame(spark, [catalog_line()]))
    assert len(ordered_rows) == 1
    plan = ordered_rows[0]._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(value") == 1


def test_history_of_a_movie_that_returns_to_old_values(spark):
    days = [dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc) for d in range(1, 6)]
    values = [catalog_line(title=t, revenue=r) for t, r in (("A", "5"), ("A", "5.0"), ("B", "x"), ("A", "5"), ("A", "5"))]
    lines = [lines_frame(spark, [v], file_name=f"catalog/{d.day}.tsv", day=d) for v, d in zip(values, days)]
    whole = lines[3].union(lines[0]).union(lines[4]).union(lines[2]).union(lines[1])
    got = history.movie_history(whole).selectExpr("title", "revenue", "day(valid_from)", "day(valid_to)").collect()
    assert sorted(tuple(r) for r in got) == [("A", 5.0, 1, 3), ("A", 5.0, 4, None), ("B", None, 3, 4)]
    assert {(r.load_day.day, r.n_movies) for r in history.stats_by_load_day(whole).collect()} == {(1, 1), (2, 1), (4, 1), (5, 1)}


def test_empty_catalogue(spark):
    none = spark.createDataFrame([], LINES_SCHEMA)
    built = [history.movie_history, history.stats_by_load_day, cubes.era_genre_cube, movies.extremum_holders, movies.late_line_summary, movies.file_completeness]
    assert [build(none).count() for build in built] == [0] * len(built)
    assert cubes.frequent_trait_sets(movies.current_movies(none)).count() == 0
