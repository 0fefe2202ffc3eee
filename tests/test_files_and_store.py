"""Export file decoding, the load-once store and versioned result folders.

The export files here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from lines import catalog_line, lines_frame
from marquee.operators import report, stats, validate
from marquee.operators.file_diff import upload_file_diff
from marquee.plans import jobs
from marquee.sources import results, store
from marquee.sources.catalog import read_text_folder, scan_visible_lines
from marquee.sources.uploads import catalog_upload_lines

UPLOAD_SCHEMA = "file_name string, target string, charset string, modified_at timestamp, content binary"
T0 = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def uploads(spark, rows):
    """rows: (file_name, target, charset, minutes after T0, bytes)."""
    return spark.createDataFrame(
        [(f, t, c, T0 + dt.timedelta(minutes=m), bytearray(b)) for f, t, c, m, b in rows], UPLOAD_SCHEMA
    )


def lines_of(df, key="file_name"):
    return [tuple(r) for r in df.orderBy(key, "line_no").collect()]


def test_line_endings_bom_charsets_and_hidden_files(spark):
    files = uploads(
        spark,
        [
            ("exports/a.tsv", "store/a.tsv", None, 0, b"a\r\nb\rc\n\nd"),
            ("exports/b.tsv", "store/b.tsv", "ISO-8859-1", 0, b"Am\xe9lie\n"),
            ("exports/c.tsv", "store/c.tsv", "UTF-8", 0, b"\xef\xbb\xbfx\xff\n\xef\xbb\xbfy"),
            ("exports/d.tsv", "store/d.tsv", "UTF-8", 0, b""),
            ("exports/_draft.tsv", "store/a.tsv", None, 0, b"draft"),
            ("exports/.swap.tsv", "store/a.tsv", None, 0, b"swap"),
        ],
    )
    got = lines_of(catalog_upload_lines(files))
    assert got == [
        ("exports/a.tsv", 1, "a"),
        ("exports/a.tsv", 2, "b"),
        ("exports/a.tsv", 3, "c"),
        ("exports/a.tsv", 4, ""),
        ("exports/a.tsv", 5, "d"),
        ("exports/b.tsv", 1, "Amélie"),
        ("exports/c.tsv", 1, "x�"),
        ("exports/c.tsv", 2, "﻿y"),
    ]


def test_load_once_keeps_the_first_file_and_reruns_change_nothing(spark, scratch):
    path = f"{scratch}/store"
    first = uploads(
        spark,
        [
            ("exports/late.tsv", "store/m.tsv", None, 5, b"late\n"),
            ("exports/early.tsv", "store/m.tsv", None, 1, b"early-1\nearly-2\n"),
            ("exports/empty.tsv", "store/e.tsv", None, 1, b""),
            ("exports/full.tsv", "store/e.tsv", None, 2, b"full\n"),
        ],
    )
    once = lines_of(jobs.catalog_load_once(first, path), "target")
    assert once == [("store/m.tsv", 1, "early-1"), ("store/m.tsv", 2, "early-2")]
    again = jobs.catalog_load_once(first, path)
    assert lines_of(again, "target") == once
    later = first.unionByName(uploads(spark, [("exports/new.tsv", "store/m.tsv", None, 0, b"replace?\n")]))
    assert lines_of(jobs.catalog_load_once(later, path), "target") == once
    assert store.loads(spark, path).count() == 2
    stored = sorted(r.value for r in store.store_lines(spark, path).collect())
    assert stored == ["early-1", "early-2"]


def test_upload_replaces_with_newest_file(spark, scratch):
    path = f"{scratch}/store"
    files = uploads(
        spark,
        [
            ("exports/old.tsv", "store/m.tsv", None, 1, b"old\n"),
            ("exports/new.tsv", "store/m.tsv", None, 2, b"new-1\r\nnew-2"),
        ],
    )
    got = lines_of(jobs.catalog_upload(files, path))
    assert got == [("exports/new.tsv", 1, "new-1"), ("exports/new.tsv", 2, "new-2"), ("exports/old.tsv", 1, "old")]
    assert sorted(r.value for r in store.store_lines(spark, path).collect()) == ["new-1", "new-2"]


def test_staged_run_matches_job_over_the_same_lines(spark, scratch):
    header = catalog_line("original_language", "title", "revenue", "vote_average", "release_year")
    body = [catalog_line("en", "Abc", "10", "5.0", "1999"), catalog_line("fr", "Été", "20", "6.0", "1950")]
    text = ("\n".join([header, *body]) + "\n").encode("utf-8")
    files = uploads(spark, [("exports/x.tsv", "store/x.tsv", None, 0, text)])
    staged = jobs.staged_movie_stats(files, f"{scratch}/store", f"{scratch}/out").collect()
    direct = stats.movie_stats(lines_frame(spark, [header, *body])).collect()
    assert sorted(staged) == sorted(direct)


def test_upload_rejections_are_numbered_by_file_line(spark, scratch):
    header = catalog_line("original_language", "title", "revenue", "vote_average", "release_year")
    text = "\n".join([header, catalog_line(vote="n/a"), catalog_line(), ""]).encode("utf-8")
    files = uploads(spark, [("exports/x.tsv", "store/x.tsv", None, 0, text)])
    got = [(r.line_no, r.reason) for r in jobs.upload_rejections(files, f"{scratch}/q").orderBy("line_no").collect()]
    assert got == [(1, "header"), (2, "vote")]


def test_published_output_replaces_stale_eras(spark, scratch):
    root = f"{scratch}/results"
    rows = [(0, "en", "r0"), (2, "en", "r2"), (4, "en", "r4")]
    results.publish_era_text(spark.createDataFrame(rows, "era int, language string, record string"), root)
    results.publish_era_text(spark.createDataFrame(rows[:1], "era int, language string, record string"), root)
    got = [tuple(r) for r in results.read_era_text(spark, root).collect()]
    assert got == [(0, "en", "r0")]


def test_empty_result_reads_back_with_schema(spark, scratch):
    header = catalog_line("original_language", "title", "revenue", "vote_average", "release_year")
    out = jobs.movie_stats_job(lines_frame(spark, [header]), f"{scratch}/out")
    assert out.count() == 0
    assert out.columns == ["era", "language", "year_avg", "vote_min", "vote_max", "revenue_min", "revenue_max"]


def test_written_era_files_are_sorted_by_language_bytes(spark, scratch):
    root = f"{scratch}/results"
    langs = ["en", "", "EN", "é", "de"]
    records = spark.createDataFrame([(1, lang, "r") for lang in langs], "era int, language string, record string")
    version = results.publish_era_text(records, root)
    folder = f"{root}/version={version}/era=1"
    files = [f for f in os.listdir(folder) if f.startswith("part-")]
    assert len(files) == 1
    with open(os.path.join(folder, files[0]), encoding="utf-8") as handle:
        assert [line.split("\t")[0] for line in handle.read().split("\n") if line] == ["", "EN", "de", "en", "é"]


def test_text_folder_scan_skips_hidden_files(spark, scratch):
    folder = f"{scratch}/catalog"
    os.makedirs(folder)
    for name, text in [("a.tsv", "a1\na2\n"), ("b.tsv", "b1\r\nb2"), ("_hidden.tsv", "h\n"), (".tmp.tsv", "t\n")]:
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as handle:
            handle.write(text)
    got = sorted(r.value for r in read_text_folder(spark, folder).collect())
    assert got == ["a1", "a2", "b1", "b2"]


def test_result_line_split_and_record_parse(spark):
    from marquee.sources.results import parsed_result_records

    rows = [
        (1, "job1", "results/run=1/part-r-00002", 1, "es\tCustomTuple{year=1969.5, voteMin=5.5, voteMax=7.5, revenueMax=2.5E9, revenueMin=1.0E7}"),
        (1, "job1", "results/run=1/part-r-00002", 2, "qi\tCustomTuple{year=199"),
        (1, "job2", "results/run=1/part-r-00003", 1, "en\tCustomTuple1{ media longuitud titulo=4.0, desviacion tipica=NaN}"),
        (1, "job2", "results/run=1/part-r-00003", 2, "ma"),
        (1, "job2", "results/run=1/part-r-00003", 3, "\tCustomTuple1{ media longuitud titulo=1.0, desviacion tipica=0.0}\tx"),
    ]
    df = spark.createDataFrame(rows, "run_id bigint, job string, file_name string, line_no int, value string")
    got = parsed_result_records(df).orderBy("era", "line_no").collect()
    assert (got[0].era, got[0].language, got[0].year_avg, got[0].revenue_max, got[0].revenue_min) == (2, "es", 1969.5, 2.5e9, 1e7)
    assert got[0].title_len_avg is None
    assert got[1].language == "qi" and got[1].year_avg is None
    assert got[2].title_len_avg == 4.0 and got[2].title_len_stddev != got[2].title_len_stddev
    assert got[3].language == "ma" and got[3].title_len_avg is None
    assert got[4].language == "" and got[4].title_len_avg is None


def test_folder_report_numbers_lines_per_file(spark):
    rows = [
        (7, "job1", "results/run=7/part-r-00001", 3, "b"),
        (7, "job1", "results/run=7/part-r-00001", 1, "a"),
        (7, "job1", "results/run=7/part-r-00005", 2, "z"),
    ]
    df = spark.createDataFrame(rows, "run_id bigint, job string, file_name string, line_no int, value string")
    got = [(r.era, r.line_no, r.text) for r in report.results_folder_report(df).collect()]
    assert len(got) == 9
    assert (1, 1, "Linea 1: a") in got and (1, 2, "Linea 2: b") in got and (5, 1, "Linea 1: z") in got
    assert got == sorted(got, key=lambda t: (t[0], t[1]))


def test_number_within_matches_row_number(spark):
    from pyspark.sql import Window

    from marquee.operators.ordered import number_within

    df = spark.range(0, 5000).select((F.col("id") % 3).alias("g"), F.sha2(F.col("id").cast("string"), 256).alias("k"))
    expected = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("k")))
    got = number_within(df, ["g"], ["k"], "n", n_chunks=7)
    assert sorted(got.collect()) == sorted(expected.collect())


def test_one_hot_group_spreads_over_chunks(spark):
    from marquee.operators.ordered import CHUNK, ordered_chunks

    df = spark.range(0, 20000).select(F.lit(5).alias("era"), F.sha2(F.col("id").cast("string"), 256).alias("language"))
    chunks = ordered_chunks(df, ["era"], ["language"], n_chunks=8)
    sizes = [r["count"] for r in chunks.groupBy(CHUNK).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 20000 / 4


def test_command_line_lists_every_registered_query():
    from marquee.__main__ import available_queries

    names = set(available_queries())
    assert {"movie_stats_job", "title_stats_job", "movie_stats_stream", "catalog_load_once"} <= names


def test_unlogged_writes_of_a_stopped_run_stay_invisible(spark, scratch):
    # A run that stopped after writing data but before logging it leaves an
    # orphan folder; readers and later runs must ignore it.
    records = spark.createDataFrame([(1, "en", "kept")], "era int, language string, record string")
    root = f"{scratch}/results"
    results.publish_era_text(records, root)
    orphan = spark.createDataFrame([(1, "xx", "orphan")], "era int, language string, record string")
    orphan.select("era", F.concat("language", F.lit("\t"), "record").alias("value")).write.partitionBy("era").text(
        f"{root}/version=99999999999999999"
    )
    assert [tuple(r) for r in results.read_era_text(spark, root).collect()] == [(1, "en", "kept")]

    path = f"{scratch}/store"
    stray = spark.createDataFrame([("store/m.tsv", "exports/stray.tsv", "stray")], "target string, source string, line string")
    stray.write.partitionBy("target", "source").text(f"{path}/lines/batch=1")
    files = uploads(spark, [("exports/a.tsv", "store/m.tsv", None, 0, b"a-1\n")])
    assert lines_of(jobs.catalog_load_once(files, path), "target") == [("store/m.tsv", 1, "a-1")]
    assert [r.value for r in store.store_lines(spark, path).collect()] == ["a-1"]


def test_unlogged_incremental_state_is_ignored(spark, scratch):
    from marquee.plans import incremental

    lines = lines_frame(spark, [catalog_line(year="1990"), catalog_line(year="1994")])
    root = f"{scratch}/state"
    incremental.apply_pending_days(lines, root)
    before = sorted(incremental.incremental_profile(spark, root).collect())
    stray = incremental.partial_state(lines_frame(spark, [catalog_line(year="2001")]))
    stray.write.parquet(f"{root}/state/version=99999999999999999")
    assert sorted(incremental.incremental_profile(spark, root).collect()) == before
    assert incremental.apply_pending_days(lines, root) == []


def test_store_keeps_targets_that_look_like_numbers(spark, scratch):
    path = f"{scratch}/store"
    files = uploads(spark, [("exports/a.tsv", "007", None, 0, b"seven\n"), ("exports/b.tsv", "1.50", None, 0, b"one\n")])
    store.load_once(files, path)
    got = sorted((r.file_name, r.value) for r in store.store_lines(spark, path).collect())
    assert got == [("007", "seven"), ("1.50", "one")]


def test_stored_file_keeps_line_order(spark, scratch):
    path = f"{scratch}/store"
    text = "\n".join(f"line-{i:06d}" for i in range(50000)).encode("utf-8")
    store.load_once(uploads(spark, [("exports/big.tsv", "store/big.tsv", None, 0, text)]), path)
    written = []
    for root, _, names in os.walk(f"{path}/lines"):
        for name in sorted(names):
            if name.startswith("part-"):
                with open(os.path.join(root, name), encoding="utf-8") as handle:
                    written.extend(handle.read().split("\n")[:-1])
    assert written == [f"line-{i:06d}" for i in range(50000)]


def test_job_runs_on_a_folder_of_text_files(spark, scratch):
    folder = f"{scratch}/catalog"
    os.makedirs(folder)
    header = catalog_line("original_language", "title", "revenue", "vote_average", "release_year")
    good = [catalog_line("en", "Abc", "10", "5.0", "1999"), catalog_line("en", "Ab", "30", "7.0", "1995")]
    with open(os.path.join(folder, "part-0.tsv"), "w", encoding="utf-8", newline="") as handle:
        handle.write("\r\n".join([header, *good]) + "\r\n")
    with open(os.path.join(folder, "_staging.tsv"), "w", encoding="utf-8") as handle:
        handle.write(catalog_line("en", "Zzz", "99", "9.0", "1999") + "\n")
    got = jobs.movie_stats_job(read_text_folder(spark, folder), f"{scratch}/out").collect()
    assert [tuple(r) for r in got] == [(4, "en", 1997.0, 5.0, 7.0, 10.0, 30.0)]


def test_charsets_are_decoded_or_reported(spark, scratch):
    path = f"{scratch}/store"
    # Made-up files with deliberately broken bytes.
    files = uploads(
        spark,
        [
            ("exports/a.tsv", "store/a.tsv", "us-ascii", 0, b"a\xffb\n"),
            ("exports/b.tsv", "store/b.tsv", "windows-1252", 0, b"\x80\xe9\n"),
            ("exports/c.tsv", "store/c.tsv", "UTF-16", 0, "\ufeffc\n".encode("utf-16-le") + b"\x00"),
            ("exports/d0.tsv", "store/d.tsv", "KOI8-R", 0, b"lost?\n"),
            ("exports/d1.tsv", "store/d.tsv", None, 1, b"d\n"),
            ("exports/d2.tsv", "store/d.tsv", None, 2, b"late\n"),
            ("exports/_e.tsv", "store/e.tsv", None, 0, b"draft\n"),
            ("exports/f.tsv", "store/f.tsv", "EBCDIC", 0, b"x\n"),
        ],
    )
    store.load_once(files, path)
    report = {r.file_name.split("/")[1]: (r.status, r.n_lines) for r in store.load_report(files, path).collect()}
    assert report == {
        "a.tsv": ("loaded", 1), "b.tsv": ("loaded", 1), "c.tsv": ("loaded", 2), "d0.tsv": ("undecodable", None),
        "d1.tsv": ("loaded", 1), "d2.tsv": ("skipped", None), "_e.tsv": ("hidden", None), "f.tsv": ("undecodable", None),
    }
    held = {(r.target, r.line) for r in store.stored_lines(spark, path).collect()}
    assert {("store/a.tsv", "a\ufffdb"), ("store/b.tsv", "€é"), ("store/c.tsv", "c"), ("store/d.tsv", "d")} <= held
    later = uploads(spark, [("exports/g.tsv", "store/f.tsv", None, 3, b"good\n")])
    assert ("store/f.tsv", 1, "good") in lines_of(jobs.catalog_load_once(later, path), "target")


def test_a_replayed_upload_batch_loads_nothing_again_and_the_newest_file_stays(spark, scratch):
    path = f"{scratch}/store"
    files = uploads(spark, [("exports/z-old.tsv", "store/m.tsv", None, 1, b"old\n"), ("exports/a-new.tsv", "store/m.tsv", None, 2, b"new\n")])
    for _ in range(2):
        store.load_new_files(files, path)
    assert store.loads(spark, path).count() == 2
    assert [r.value for r in store.store_lines(spark, path).collect()] == ["new"]


def test_a_carriage_return_in_a_language_survives_the_jobs(spark, scratch):
    lines = lines_frame(spark, [catalog_line("e\rn", "Abc", "10", "5.0", "1999")])
    assert [r.language for r in jobs.movie_stats_job(lines, f"{scratch}/one").collect()] == ["e\rn"]
    assert [r.language for r in jobs.title_stats_job(lines, f"{scratch}/two").collect()] == ["e\rn"]


def test_published_files_have_plain_names_and_hold_no_older_lines(spark, scratch):
    record = lambda *rows: spark.createDataFrame(rows, "era int, language string, record string")
    results.publish_era_files(record((0, "xx", "old"), (2, "en", "old")), scratch)
    folder = results.publish_era_files(record((2, "fr", "b"), (2, "en", "a")), scratch)
    assert folder == results.current_result_path(spark, scratch)
    # Other programs need no Spark to find and read the current files.
    pointers = glob.glob(f"{scratch}/current/*")
    assert len(pointers) == 2 and open(max(pointers)).read() == folder
    assert sorted(f for f in os.listdir(folder) if f[0] not in "._") == [f"part-r-0000{era}" for era in range(6)]
    assert open(f"{folder}/part-r-00002").read() == "en\ta\nfr\tb\n"
    files = {r.file_name: r.content for r in results.read_result_files(spark, folder).collect()}
    assert files == {f"part-r-0000{era}": "en\ta\nfr\tb\n" if era == 2 else "" for era in range(6)}


def test_text_folders_serve_every_step(spark, scratch):
    folder = f"{scratch}/catalog"
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.tsv"), "w", encoding="utf-8") as handle:
        handle.write(catalog_line("en", "Abc", "10", "5.0", "1999") + "\nbroken\n")
    lines = read_text_folder(spark, folder)
    assert [r.reason for r in jobs.quarantine_rejected(lines, "job1", f"{scratch}/q").collect()] == ["arity"]
    for step in (scan_visible_lines, validate.split_fields, validate.parsed_measures, validate.parsed_titles, validate.movie_eras, validate.title_lengths):
        assert "byte_offset" not in step(lines).columns and step(lines).count() >= 1


def test_command_line_runs_a_query(spark, data_dir, capsys):
    from marquee.__main__ import main

    main(["group_counts", "--tables", os.path.join(data_dir, "sf0.001")])
    printed = capsys.readouterr().out.strip().splitlines()[-1]
    expected = stats.group_counts(read_table_lines(spark, data_dir)).count()
    assert int(printed) == expected


def read_table_lines(spark, data_dir):
    from marquee.sources.catalog import catalog_lines, visible_lines

    return visible_lines(catalog_lines(spark, os.path.join(data_dir, "sf0.001")))


def test_export_differences_against_the_file_before(spark):
    def movie(movie_id, **fields):
        return movie_id + catalog_line(**fields)

    first = "\r\n".join([movie("1"), movie("2"), movie("2", title="Later"), "no movie", movie("3")])
    second = "\n".join([movie("3"), movie("4", year="none"), movie("2", title="Newer", vote="8"), movie("5")])
    day = lambda d: dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc)
    rows = [
        ("b/new", "t", None, day(2), second.encode()), ("a/old", "t", "ISO-8859-1", day(1), first.encode("latin-1")), ("c/empty", "t", "UTF-8", day(3), b""),
        ("d/_draft", "t", "UTF-8", day(2), b"x"), ("e/odd", "t", "KOI8-R", day(2), b"x"), ("f/other", "u", "UTF-8", day(1), movie("1").encode()),
    ]
    uploads = spark.createDataFrame(rows, "file_name string, target string, charset string, modified_at timestamp, content binary")
    got = {(r.file_name, r.id): (r.target, r.previous_file, r.change, r.changed_fields) for r in upload_file_diff(uploads).collect()}
    assert got == {
        ("a/old", "1"): ("t", None, "added", []), ("a/old", "2"): ("t", None, "added", []), ("a/old", "3"): ("t", None, "added", []),
        ("b/new", "1"): ("t", "a/old", "removed", []), ("b/new", "2"): ("t", "a/old", "changed", ["title", "vote_average"]), ("b/new", "5"): ("t", "a/old", "added", []),
        ("c/empty", "2"): ("t", "b/new", "removed", []), ("c/empty", "3"): ("t", "b/new", "removed", []), ("c/empty", "5"): ("t", "b/new", "removed", []),
        ("f/other", "1"): ("u", None, "added", []),
    }
    assert upload_file_diff(uploads.limit(0)).count() == 0


def test_refresh_adds_only_new_targets_and_shows_before_and_after(spark, scratch):
    old = [catalog_line("en", "Abc", "10", "5.0", "1999"), catalog_line("fr", "Ab", "30", "7.0", "2005")]
    new = [catalog_line("en", "Abcde", "90", "1.0", "1999"), catalog_line("de", "A", "none", "2.0", "1999"), "broken"]
    files = uploads(
        spark,
        [
            ("exports/a.tsv", "catalog/part-0.tsv", None, 0, catalog_line("en", "Held", "1", "1", "1999").encode()),
            ("exports/b.tsv", "_store/b.tsv", None, 0, "\n".join(new).encode()),
            ("exports/c.tsv", "_store/b.tsv", None, 1, b"late\n"),
        ],
    )
    refresh = lambda offered: sorted(map(tuple, jobs.catalog_refresh(lines_frame(spark, old), offered, f"{scratch}/store", f"{scratch}/out").collect()))
    nothing = (None,) * 6
    assert refresh(files) == [
        (4, "de", 1, *nothing, None, None, None, *nothing, 1, 1.0, 0.0),
        (4, "en", 1, 1, 1999.0, 5.0, 5.0, 10.0, 10.0, 1, 3.0, 0.0, 2, 1999.0, 1.0, 5.0, 10.0, 90.0, 2, 4.0, 1.0),
    ]
    published = results.read_stats_output(spark, f"{scratch}/out/movie-stats").collect()
    assert sorted((r.era, r.language, r.revenue_max) for r in published) == [(4, "en", 90.0), (5, "fr", 30.0)]
    assert results.read_title_stats_output(spark, f"{scratch}/out/title-stats").count() == 3
    reasons = [sorted(r.reason for r in spark.read.parquet(f"{scratch}/out/rejected-{job}").collect()) for job in ("job1", "job2")]
    assert reasons == [["arity", "revenue"], ["arity"]]
    assert refresh(files) == []
    # What an earlier run loaded counts as the past of the next one.
    later = uploads(spark, [("exports/d.tsv", "_store/d.tsv", None, 2, catalog_line("de", "Abc", "7", "3.0", "1999").encode())])
    assert refresh(later) == [(4, "de", 1, *nothing, 1, 1.0, 0.0, 1, 1999.0, 3.0, 3.0, 7.0, 7.0, 2, 2.0, 1.0)]


def test_refresh_of_whole_tables_equals_the_jobs(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.01")
    lines = spark.read.parquet(f"{folder}/movie_lines.parquet")
    waiting = spark.read.parquet(f"{folder}/upload_files.parquet")
    got = {(r.era, r.language): r for r in jobs.catalog_refresh(lines, waiting, f"{scratch}/store", f"{scratch}/out").collect()}
    loaded = store.store_lines(spark, f"{scratch}/store").select(F.lit("loaded").alias("file_name"), "value")
    profile = lambda df: {(r.era, r.language): tuple(r)[2:] for r in stats.era_language_profile(df).collect()}
    visible = lines.where(r"not file_name rlike '(^|/)[_.][^/]*$'").select("file_name", "value")
    past, now, gained = profile(visible), profile(visible.union(loaded)), profile(loaded)
    assert gained and set(got) == set(gained)
    for group, row in got.items():
        assert tuple(row)[2:] == (gained[group][6], *past.get(group, (None,) * 9), *now[group])
