"""Streams that stop and restart, the day-by-day state, and sketch error bounds."""

from __future__ import annotations

import math
import os

import pandas as pd
from pyspark.sql import functions as F

from marquee.operators import approx, stats, validate
from marquee.plans import incremental
from marquee.sources import store
from marquee.sources.catalog import table_glob, CATALOG_LINES_SCHEMA, catalog_line_stream, read_table, visible_lines
from marquee.sources.uploads import catalog_upload_lines
from marquee.streaming import catalog_streams as streams
from marquee.streaming import daily_state
from rowcompare import assert_same_rows

UNTIL_CAUGHT_UP = {"availableNow": True}


def _lines(spark, data_dir):
    return read_table(spark, os.path.join(data_dir, "sf0.001"), "movie_lines")


def _arrive(df, folder, name):
    df.coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, name))


def test_stats_stream_survives_restart_without_double_counting(spark, data_dir, scratch):
    lines = _lines(spark, data_dir)
    landing, out, checkpoint = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/cp"
    late_first = lines.where(F.col("byte_offset") % 2 == 1)
    _arrive(late_first, landing, "part-a")
    source = catalog_line_stream(spark, landing + "/*", "*.parquet")
    streams.start_movie_stats_stream(source, out, checkpoint, UNTIL_CAUGHT_UP).awaitTermination()
    partial = streams.read_published(spark, out, streams.STATS_SCHEMA)
    assert_same_rows(partial.collect(), stats.movie_stats(visible_lines(late_first)).collect())

    _arrive(lines.where(F.col("byte_offset") % 2 == 0), landing, "part-b")
    source = catalog_line_stream(spark, landing + "/*", "*.parquet")
    streams.start_movie_stats_stream(source, out, checkpoint, UNTIL_CAUGHT_UP).awaitTermination()
    streams.start_movie_stats_stream(source, out, checkpoint, UNTIL_CAUGHT_UP).awaitTermination()
    final = streams.read_published(spark, out, streams.STATS_SCHEMA)
    assert_same_rows(final.collect(), stats.movie_stats(visible_lines(lines)).collect(), rel=0)


def test_title_stream_matches_batch(spark, data_dir, scratch):
    lines = _lines(spark, data_dir)
    landing = f"{scratch}/landing"
    _arrive(lines, landing, "part-a")
    source = catalog_line_stream(spark, landing + "/*", "*.parquet")
    streams.start_title_stats_stream(source, f"{scratch}/out", f"{scratch}/cp", UNTIL_CAUGHT_UP).awaitTermination()
    got = streams.read_published(spark, f"{scratch}/out", streams.TITLE_STATS_SCHEMA)
    assert_same_rows(got.collect(), stats.title_stats(visible_lines(lines)).collect(), rel=0)


def test_quarantine_stream_writes_each_line_once(spark, data_dir, scratch):
    lines = _lines(spark, data_dir)
    landing, quarantine, checkpoint = f"{scratch}/landing", f"{scratch}/q", f"{scratch}/cp"
    _arrive(lines.where("byte_offset % 3 = 0"), landing, "part-a")
    source = catalog_line_stream(spark, landing + "/*", "*.parquet")
    streams.start_rejected_lines_stream(source, quarantine, checkpoint, UNTIL_CAUGHT_UP).awaitTermination()
    _arrive(lines.where("byte_offset % 3 <> 0"), landing, "part-b")
    for _ in range(2):
        source = catalog_line_stream(spark, landing + "/*", "*.parquet")
        streams.start_rejected_lines_stream(source, quarantine, checkpoint, UNTIL_CAUGHT_UP).awaitTermination()
    got = spark.read.parquet(quarantine)
    expected = validate.rejected_lines(visible_lines(lines), "job1")
    assert_same_rows(got.collect(), expected.collect())
    assert got.groupBy("file_name", "byte_offset").count().where("count > 1").count() == 0


def test_upload_stream_loads_each_file_once(spark, data_dir, scratch):
    uploads = read_table(spark, os.path.join(data_dir, "sf0.01"), "upload_files")
    landing, store_path, checkpoint = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/cp"
    names = sorted(r.file_name for r in uploads.select("file_name").collect())
    _arrive(uploads.where(F.col("file_name") == names[-1]), landing, "part-a")
    source = streams.upload_file_stream(spark, landing + "/*")
    streams.start_upload_stream(source, store_path, checkpoint, UNTIL_CAUGHT_UP).awaitTermination()
    _arrive(uploads.where(F.col("file_name") != names[-1]), landing, "part-b")
    for _ in range(2):
        source = streams.upload_file_stream(spark, landing + "/*")
        streams.start_upload_stream(source, store_path, checkpoint, UNTIL_CAUGHT_UP).awaitTermination()
    assert store.loads(spark, store_path).count() == len(names)
    got = store.loaded_file_lines(spark, store_path)
    assert_same_rows(got.collect(), catalog_upload_lines(uploads).collect())


def test_incremental_state_equals_full_profile_and_reruns_change_nothing(spark, data_dir, scratch):
    lines = _lines(spark, data_dir)
    root = f"{scratch}/state"
    days = list(incremental.pending_days(lines, root))
    assert len(days) > 2
    cut = days[len(days) // 2]
    early = lines.where(incremental.day_of("loaded_at") < F.lit(cut))
    incremental.apply_pending_days(early, root, days_per_run=5)
    applied = incremental.apply_pending_days(lines, root, days_per_run=3)
    assert applied and min(applied) == cut
    assert incremental.apply_pending_days(lines, root) == []
    got = incremental.incremental_profile(spark, root).collect()
    assert_same_rows(got, stats.era_language_profile(visible_lines(lines)).collect(), rel=0)
    assert incremental.applied_days(spark, root).count() == len(days)


def test_daily_state_reads_only_new_files_and_counts_each_line_once(spark, data_dir, scratch):
    lines = _lines(spark, data_dir)
    landing, root = f"{scratch}/landing", f"{scratch}/state"
    fold = lambda: daily_state.start_daily_state(catalog_line_stream(spark, landing + "/*"), root, UNTIL_CAUGHT_UP).awaitTermination()
    profile = lambda: daily_state.daily_state_profile(spark, root).collect()
    assert profile() == []
    first, second = lines.where("byte_offset % 3 = 0"), lines.where("byte_offset % 3 <> 0")  # both hold lines of the same days
    _arrive(first, landing, "part-a")
    fold()
    assert_same_rows(profile(), stats.era_language_profile(visible_lines(first)).collect(), rel=0)
    _arrive(second, landing, "part-b")
    fold()
    fold()
    assert_same_rows(profile(), stats.era_language_profile(visible_lines(lines)).collect(), rel=0)
    added = {r.epoch: r.n for r in daily_state.applied_batches(spark, root).groupBy("epoch").agg(F.sum("n_lines").alias("n")).collect()}
    assert added == {0: first.count(), 1: second.count()}


def test_a_repeated_batch_replaces_its_first_try(spark, data_dir, scratch):
    lines = _lines(spark, data_dir)
    for _ in range(2):
        daily_state.add_batch(lines, scratch, 0)
    daily_state.partial_state(lines).write.parquet(f"{scratch}/state/version=99999999999999999")  # stopped before its log entry
    assert_same_rows(daily_state.daily_state_profile(spark, scratch).collect(), stats.era_language_profile(visible_lines(lines)).collect(), rel=0)


def _rank_ok(values: pd.Series, estimate, q: float, tol: float = 0.01) -> bool:
    values = values.dropna()
    n = len(values)
    if n == 0:
        return estimate is None
    below = int((values < estimate).sum())
    upto = int((values <= estimate).sum())
    if upto == below:
        return False
    target = math.ceil(q * n - 1e-9)
    return below + 1 - tol * n <= target <= upto + tol * n


def test_sketches_stay_within_their_bounds(spark, data_dir):
    lines = visible_lines(read_table(spark, os.path.join(data_dir, "sf0.01"), "movie_lines"))
    measures = stats.movie_measures(lines)
    exact = {r.era: r.n for r in measures.groupBy("era").agg(F.count_distinct("language").alias("n")).collect()}
    for r in approx.languages_per_era(measures).collect():
        assert abs(r.n_languages_est - exact[r.era]) <= max(1, 0.05 * exact[r.era])

    lengths = validate.title_lengths(lines).toPandas()
    groups = dict(tuple(lengths.groupby(["era", "language"])))
    for r in approx.title_length_quantiles(validate.title_lengths(lines)).collect():
        values = groups[(r.era, r.language)]["title_length"]
        assert _rank_ok(values, r.title_len_p50, 0.5) and _rank_ok(values, r.title_len_p90, 0.9)

    m = measures.toPandas()
    mgroups = dict(tuple(m.groupby(["era", "language"])))
    for r in approx.measure_medians(measures).collect():
        g = mgroups[(r.era, r.language)]
        assert _rank_ok(g["vote"], r.vote_median, 0.5)
        assert _rank_ok(g["revenue"], r.revenue_median, 0.5)


def test_catalog_stream_schema_is_the_table_schema(spark, data_dir):
    table = _lines(spark, data_dir)
    assert [f.name for f in table.schema] == [c.split()[0] for c in CATALOG_LINES_SCHEMA.split(", ")]


def test_stats_stream_over_a_folder_of_text_files(spark, scratch):
    from lines import catalog_line
    from marquee.sources.catalog import catalog_text_stream, read_text_folder

    landing, out, checkpoint = f"{scratch}/text", f"{scratch}/out", f"{scratch}/cp"
    os.makedirs(landing)
    header = catalog_line("original_language", "title", "revenue", "vote_average", "release_year")
    first = [header, catalog_line("en", "Abc", "10", "5.0", "1999"), catalog_line("fr", "Été", "20", "6.0", "1950")]
    second = [header, catalog_line("en", "Ab", "30", "7.0", "1995"), catalog_line("ja", "七人", "7", "NaN", "2001")]
    for name, rows in (("part-0.tsv", first), ("_staging.tsv", second)):
        with open(os.path.join(landing, name), "w", encoding="utf-8") as handle:
            handle.write("\n".join(rows) + "\n")
    streams.start_movie_stats_stream(catalog_text_stream(spark, landing), out, checkpoint, UNTIL_CAUGHT_UP).awaitTermination()
    with open(os.path.join(landing, "part-1.tsv"), "w", encoding="utf-8") as handle:
        handle.write("\n".join(second) + "\n")
    streams.start_movie_stats_stream(catalog_text_stream(spark, landing), out, checkpoint, UNTIL_CAUGHT_UP).awaitTermination()
    got = streams.read_published(spark, out, streams.STATS_SCHEMA).collect()
    expected = stats.movie_stats(read_text_folder(spark, landing)).collect()
    assert_same_rows(got, expected, rel=0)
    assert {(r.era, r.language) for r in got} == {(4, "en"), (1, "fr"), (5, "ja")}


def test_lines_that_arrive_for_an_applied_day_are_counted(spark, data_dir, scratch):
    lines = _lines(spark, data_dir)
    root = f"{scratch}/state"
    incremental.apply_pending_days(lines.where("byte_offset % 4 <> 0"), root, 40)
    assert incremental.apply_pending_days(lines, root, 40)
    got = incremental.incremental_profile(spark, root).collect()
    assert_same_rows(got, stats.era_language_profile(visible_lines(lines)).collect(), rel=0)
    assert incremental.apply_pending_days(lines, root, 40) == []


def test_a_result_published_after_a_new_checkpoint_is_the_current_one(spark, scratch):
    table = lambda language: spark.createDataFrame([(1, language, 1.0, 0.0)], streams.TITLE_STATS_SCHEMA)
    streams.publish_table(table("old"), scratch, epoch=7)
    streams.publish_table(table("new"), scratch, epoch=0)
    assert [r.language for r in streams.read_published(spark, scratch, streams.TITLE_STATS_SCHEMA).collect()] == ["new"]


def test_stream_reads_only_the_table_of_that_name(spark, data_dir, scratch):
    lines = _lines(spark, data_dir).limit(5)
    lines.write.parquet(f"{scratch}/movie_lines.parquet")
    lines.write.parquet(f"{scratch}/movie_lines.parquet.bak")
    source = catalog_line_stream(spark, table_glob(scratch, "movie_lines"))
    query = source.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/cp").trigger(**UNTIL_CAUGHT_UP)
    query.start(f"{scratch}/out").awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == 5
