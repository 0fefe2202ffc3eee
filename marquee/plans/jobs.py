"""The two batch jobs end to end, their staged runs and their closing reports.

Job 1: validate catalogue lines, then per release era and language give the
mean year and the vote and revenue ranges. Job 2: the same grouping with the
mean and population deviation of title length. Each run publishes its result
as per-era text (see :mod:`marquee.sources.results`) and returns the result
read back from that text, so the returned frame is exactly what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.layout import JOB1, JOB2
from marquee.operators import ordered, report, stats, validate
from marquee.plans import incremental
from marquee.session import materialize, new_version
from marquee.sources import results, store
from marquee.sources.catalog import visible_lines
from marquee.sources.uploads import catalog_upload_lines


def movie_stats_job(lines: DataFrame, output: str, skip_hidden: bool = True) -> DataFrame:
    """Job 1 over catalogue lines; writes the result folder ``output``.

    Lines of hidden files are skipped unless ``skip_hidden`` is false.
    """
    lines = visible_lines(lines) if skip_hidden else lines
    records = report.format_stats_records(stats.movie_stats(lines))
    version = results.publish_era_text(records, output)
    return results.read_stats_output(lines.sparkSession, output, version)


def title_stats_job(lines: DataFrame, output: str, skip_hidden: bool = True) -> DataFrame:
    """Job 2 over catalogue lines; writes the result folder ``output``.

    Lines of hidden files are skipped unless ``skip_hidden`` is false.
    """
    lines = visible_lines(lines) if skip_hidden else lines
    records = report.format_title_records(stats.title_stats(lines))
    version = results.publish_era_text(records, output)
    return results.read_title_stats_output(lines.sparkSession, output, version)


def movie_stats_as_written(lines: DataFrame, output: str) -> DataFrame:
    """Job 1 with its original carried extrema; writes ``output``."""
    carried = ordered.running_extrema(stats.movie_stats(visible_lines(lines)))
    version = results.publish_era_text(report.format_stats_records(carried), output)
    return results.read_stats_output(lines.sparkSession, output, version)


def counted_title_stats(lines: DataFrame) -> DataFrame:
    """Job 2's groups with line count ``n``, mean length ``m`` and deviation ``s``."""
    titles = stats.movie_titles(visible_lines(lines))
    n, total, squares = stats.length_sums(F.col("title_length"))
    mean, deviation = stats.mean_and_deviation(n, total, squares)
    return titles.groupBy("era", "language").agg(n.alias("n"), mean.alias("m"), deviation.alias("s"))


def title_stats_as_written(lines: DataFrame, output: str) -> DataFrame:
    """Job 2 with each deviation carried into the next language; writes ``output``."""
    carried = ordered.carried_title_stats(counted_title_stats(lines))
    version = results.publish_era_text(report.format_title_records(carried), output)
    return results.read_title_stats_output(lines.sparkSession, output, version)


def movie_stats_report(lines: DataFrame) -> DataFrame:
    """Job 1's closing display: six era headings, each with its numbered lines."""
    records = report.format_stats_records(stats.movie_stats(visible_lines(lines)))
    return report.era_report(records)


def title_stats_report(lines: DataFrame) -> DataFrame:
    """Job 2's closing display: six era headings, each with its numbered lines."""
    records = report.format_title_records(stats.title_stats(visible_lines(lines)))
    return report.era_report(records)


def movie_stats_as_written_report(lines: DataFrame) -> DataFrame:
    """The display job 1 printed as originally written: carried extrema under era headings."""
    carried = ordered.running_extrema(stats.movie_stats(visible_lines(lines)))
    return report.era_report(report.format_stats_records(carried))


def title_stats_as_written_report(lines: DataFrame) -> DataFrame:
    """Job 2's display over its carried deviations, under era headings."""
    carried = ordered.carried_title_stats(counted_title_stats(lines))
    return report.era_report(report.format_title_records(carried))


def write_quarantine(rejected: DataFrame, path: str) -> DataFrame:
    """Write rejected lines with their reasons as a Parquet table at ``path``; read it back."""
    rejected.write.mode("errorifexists").parquet(path)
    return rejected.sparkSession.read.parquet(path)


def quarantine_rejected(lines: DataFrame, job: str, path: str) -> DataFrame:
    """Quarantine every visible line ``job`` drops, with its first failing check."""
    return write_quarantine(validate.rejected_lines(visible_lines(lines), job), path)


def upload_rejections(uploads: DataFrame, path: str) -> DataFrame:
    """Check export files before loading: quarantine the lines job 1 would drop."""
    decoded = catalog_upload_lines(uploads).withColumnRenamed("line", "value")
    typed = validate.typed_lines(decoded).where(F.col("reason_job1").isNotNull())
    rejected = typed.select("file_name", "line_no", F.col("value").alias("line"), F.col("reason_job1").alias("reason"))
    return write_quarantine(rejected, path)


def catalog_upload(uploads: DataFrame, store_path: str) -> DataFrame:
    """Load every visible export file into the store, newer files replacing older.

    Returns every visible file's decoded lines as ``file_name, line_no, line``.
    """
    store.load_replacing(uploads, store_path)
    return catalog_upload_lines(uploads)


def catalog_load_once(uploads: DataFrame, store_path: str) -> DataFrame:
    """Load each target once; returns every target's lines as ``target, line_no, line``."""
    store.load_once(uploads, store_path)
    return store.stored_lines(uploads.sparkSession, store_path)


def staged_movie_stats(uploads: DataFrame, store_path: str, output: str) -> DataFrame:
    """The full job 1 run: load export files once, then job 1 over the whole store."""
    store.load_once(uploads, store_path)
    return movie_stats_job(store.store_lines(uploads.sparkSession, store_path), output, skip_hidden=False)


def staged_title_stats(uploads: DataFrame, store_path: str, output: str) -> DataFrame:
    """The full job 2 run: load export files once, then job 2 over the whole store."""
    store.load_once(uploads, store_path)
    return title_stats_job(store.store_lines(uploads.sparkSession, store_path), output, skip_hidden=False)


def catalog_refresh(lines: DataFrame, uploads: DataFrame, store_path: str, output: str) -> DataFrame:
    """Bring waiting export files into the catalogue ``lines`` and rerun both jobs over everything.

    Only targets that neither the catalogue nor the store holds are loaded. Under ``output``, the results of
    both jobs are replaced and the loaded lines that a job drops are quarantined. Returns one row per
    era and language that gained a title: ``n_added``, then both jobs' results before and after.
    The catalogue's lines are read once: everything comes from mergeable partials. A second
    run loads nothing, so it returns no row.
    """
    spark = lines.sparkSession
    before = materialize(store.loads(spark, store_path).select("target").distinct())
    store.load_once(uploads, store_path, lines.select(F.col("file_name").alias("target")).distinct())
    stored = store.store_lines(spark, store_path).withColumnRenamed("file_name", "target")
    loaded = materialize(stored.join(before, "target", "left_anti").withColumnRenamed("target", "file_name"))
    version = new_version()
    for job in (JOB1, JOB2):
        write_quarantine(validate.rejected_lines(loaded, job), f"{output}/rejected-{job}/version={version}")

    old = stats.both_jobs_lines(visible_lines(lines)).union(stats.both_jobs_lines(stored.join(before, "target", "left_semi")))
    every = old.withColumn("added", F.lit(False)).union(stats.both_jobs_lines(loaded).withColumn("added", F.lit(True)))
    state = materialize(incremental.partials(every, "added"))
    now = incremental.state_profile(state)
    results.publish_era_text(report.format_stats_records(now.where("n_movies is not null")), f"{output}/movie-stats")
    results.publish_era_text(report.format_title_records(now), f"{output}/title-stats")

    def named(profile: DataFrame, prefix: str) -> DataFrame:
        return profile.select("era", "language", *[F.col(c).alias(prefix + c) for c in stats.PROFILE_COLUMNS])

    gained = state.where("added").select("era", "language", F.col("n_titles").alias("n_added"))
    past = incremental.state_profile(state.where("not added"))
    return gained.join(named(past, "old_"), ["era", "language"], "left").join(named(now, "new_"), ["era", "language"])
