"""Catalogue queries over a folder of stored tables.

Each function takes a session and the folder holding the ``movie_lines``,
``upload_files`` and ``output_lines`` Parquet tables, and returns a DataFrame.
They are thin: reading the table and handing it to the operators that do the
work, so the same operators serve other sources (text folders, streams).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import approx, cubes, file_diff, history, movies, report, stats, validate
from marquee.plans import day_summaries, jobs
from marquee.session import fresh_path, shared_dir
from marquee.sources import results, store
from marquee.sources import catalog
from marquee.sources.catalog import catalog_line_stream, catalog_lines, read_table, table_glob, visible_lines
from marquee.streaming import catalog_streams as streams
from marquee.streaming import daily_state

# Year bounds of the custom era split offered as an example of caller-given eras.
CUSTOM_ERA_BOUNDS = (1960, 1980, 2000, 2010, 2020)
# Fold of the era numbers offered as an example of merged eras.
ERA_FOLD = 3
# Era whose result lines are read back from earlier runs.
READBACK_ERA = 5
# Days of new catalogue lines summarised per Spark job.
DAYS_PER_RUN = 31
# Runs every stream until the data present at its start is processed, then stops.
UNTIL_CAUGHT_UP = {"availableNow": True}


def _visible(spark: SparkSession, folder: str) -> DataFrame:
    return visible_lines(catalog_lines(spark, folder))


def scan_visible_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the visible catalogue files, unchanged."""
    return catalog.scan_visible_lines(catalog_lines(spark, folder))


def split_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Visible lines split at every tab."""
    return validate.split_fields(_visible(spark, folder))


def lines_with_23_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Visible lines with exactly the 23 fields of the movie layout."""
    return validate.lines_with_arity(_visible(spark, folder)).select("file_name", "byte_offset", "value")


def data_lines(spark: SparkSession, folder: str) -> DataFrame:
    """23-field visible lines that are not headers."""
    return validate.data_lines(_visible(spark, folder)).select("file_name", "byte_offset", "value")


def parsed_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Job 1's typed fields for the lines it keeps."""
    return validate.parsed_measures(_visible(spark, folder))


def parsed_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Job 2's typed fields for the lines it keeps."""
    return validate.parsed_titles(_visible(spark, folder))


def job1_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Visible lines job 1 drops, with their first failing check; nothing is written."""
    return validate.rejected_lines(_visible(spark, folder), "job1")


def job2_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Visible lines job 2 drops, with their first failing check; nothing is written."""
    return validate.rejected_lines(_visible(spark, folder), "job2")


def rejection_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Kept and rejected line counts per visible file, job and reason."""
    return validate.rejection_summary(_visible(spark, folder))


def movie_eras(spark: SparkSession, folder: str) -> DataFrame:
    """Era and heading of each line job 2 keeps."""
    return validate.movie_eras(_visible(spark, folder))


def title_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """UTF-16 title length of each line job 2 keeps."""
    return validate.title_lengths(_visible(spark, folder))


def era_language_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Job 1's statistics per era and language, without writing them."""
    return stats.movie_stats(_visible(spark, folder))


def era_title_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Job 2's statistics per era and language, without writing them."""
    return stats.title_stats(_visible(spark, folder))


def group_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines job 1 keeps per era and language."""
    return stats.group_counts(_visible(spark, folder))


def movie_stats_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Job 1's statistics per visible catalogue file, era and language."""
    return stats.movie_stats_by_file(_visible(spark, folder))


def folded_era_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Job 1's statistics with eras folded modulo :data:`ERA_FOLD`."""
    return stats.folded_era_stats(_visible(spark, folder), ERA_FOLD)


def custom_era_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Job 1's statistics over :data:`CUSTOM_ERA_BOUNDS` instead of the six eras."""
    return stats.movie_stats(_visible(spark, folder), CUSTOM_ERA_BOUNDS)


def era_language_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Both jobs' results and counts per era and language."""
    return stats.era_language_profile(_visible(spark, folder))


def language_stats_all_eras(spark: SparkSession, folder: str) -> DataFrame:
    """Both jobs' statistics per language over all years."""
    return stats.language_stats_all_eras(_visible(spark, folder))


def era_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Both jobs' statistics per era over all languages."""
    return stats.era_totals(_visible(spark, folder))


def formatted_stats_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Job 1's result rows rendered as the records it writes."""
    return report.format_stats_records(stats.movie_stats(_visible(spark, folder)))


def formatted_title_stats_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Job 2's result rows rendered as the records it writes."""
    return report.format_title_records(stats.title_stats(_visible(spark, folder)))


def sorted_era_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Job 1's result rows in output order: era, then language bytes."""
    return report.sort_within_era(stats.movie_stats(_visible(spark, folder)))


def movie_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Job 1 end to end, writing its per-era text to a new shared folder."""
    return jobs.movie_stats_job(catalog_lines(spark, folder), fresh_path(spark, "movie-stats"))


def title_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Job 2 end to end, writing its per-era text to a new shared folder."""
    return jobs.title_stats_job(catalog_lines(spark, folder), fresh_path(spark, "title-stats"))


def movie_stats_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Job 1 with its original carried extrema, written to a new shared folder."""
    return jobs.movie_stats_as_written(catalog_lines(spark, folder), fresh_path(spark, "movie-stats-as-written"))


def title_stats_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Job 2 with its original carried deviations, written to a new shared folder."""
    return jobs.title_stats_as_written(catalog_lines(spark, folder), fresh_path(spark, "title-stats-as-written"))


def movie_stats_report(spark: SparkSession, folder: str) -> DataFrame:
    """Job 1's closing display of headings and numbered lines."""
    return jobs.movie_stats_report(catalog_lines(spark, folder))


def title_stats_report(spark: SparkSession, folder: str) -> DataFrame:
    """Job 2's closing display of headings and numbered lines."""
    return jobs.title_stats_report(catalog_lines(spark, folder))


def movie_stats_as_written_report(spark: SparkSession, folder: str) -> DataFrame:
    """Job 1's display as originally written, with carried extrema."""
    return jobs.movie_stats_as_written_report(catalog_lines(spark, folder))


def title_stats_as_written_report(spark: SparkSession, folder: str) -> DataFrame:
    """Job 2's display over its carried deviations."""
    return jobs.title_stats_as_written_report(catalog_lines(spark, folder))


def rejected_lines_job1(spark: SparkSession, folder: str) -> DataFrame:
    """Job 1's rejected lines, written as a quarantine table."""
    return jobs.quarantine_rejected(catalog_lines(spark, folder), "job1", fresh_path(spark, "quarantine-job1"))


def rejected_lines_job2(spark: SparkSession, folder: str) -> DataFrame:
    """Job 2's rejected lines, written as a quarantine table."""
    return jobs.quarantine_rejected(catalog_lines(spark, folder), "job2", fresh_path(spark, "quarantine-job2"))


def _uploads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "upload_files")


def upload_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the export files that job 1 would drop, written as a quarantine table."""
    return jobs.upload_rejections(_uploads(spark, folder), fresh_path(spark, "upload-quarantine"))


def catalog_upload(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded lines of every visible export file, loaded into a new store."""
    return jobs.catalog_upload(_uploads(spark, folder), fresh_path(spark, "store"))


def catalog_load_once(spark: SparkSession, folder: str) -> DataFrame:
    """Each target's lines after loading the export files once into a new store."""
    return jobs.catalog_load_once(_uploads(spark, folder), fresh_path(spark, "store"))


def staged_movie_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The full job 1 run from export files to per-era text."""
    return jobs.staged_movie_stats(
        _uploads(spark, folder), fresh_path(spark, "store"), fresh_path(spark, "movie-stats")
    )


def staged_title_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The full job 2 run from export files to per-era text."""
    return jobs.staged_title_stats(
        _uploads(spark, folder), fresh_path(spark, "store"), fresh_path(spark, "title-stats")
    )


def _output_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "output_lines")


def era_results_readback(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier runs' result lines of era :data:`READBACK_ERA`, split."""
    return results.era_result_lines(_output_lines(spark, folder), READBACK_ERA)


def parsed_result_records(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier runs' result lines typed back into statistics."""
    return results.parsed_result_records(_output_lines(spark, folder))


def results_folder_report(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier runs' result folders printed with era headings and numbered lines."""
    return report.results_folder_report(_output_lines(spark, folder))


def approx_languages_per_era(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct languages per era among job 1's lines."""
    return approx.languages_per_era(stats.movie_measures(_visible(spark, folder)))


def approx_title_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th percentile title length per era and language."""
    return approx.title_length_quantiles(validate.title_lengths(_visible(spark, folder)))


def approx_vote_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median vote and revenue per era and language."""
    return approx.measure_medians(stats.movie_measures(_visible(spark, folder)))


def era_language_stats_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Both jobs' statistics from stored partials per load day, to which new data files add theirs."""
    root = fresh_path(spark, "incremental")
    daily_state.start_daily_state(_line_stream(spark, folder), root, UNTIL_CAUGHT_UP).awaitTermination()
    return daily_state.daily_state_profile(spark, root)


def _line_stream(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_line_stream(spark, table_glob(folder, "movie_lines"))


def movie_stats_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Job 1 kept current by a stream over the catalogue lines, run until caught up."""
    output = fresh_path(spark, "movie-stats-stream")
    query = streams.start_movie_stats_stream(
        _line_stream(spark, folder), output, fresh_path(spark, "checkpoint"), UNTIL_CAUGHT_UP
    )
    query.awaitTermination()
    return streams.read_published(spark, output, streams.STATS_SCHEMA)


def title_stats_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Job 2 kept current by a stream over the catalogue lines, run until caught up."""
    output = fresh_path(spark, "title-stats-stream")
    query = streams.start_title_stats_stream(
        _line_stream(spark, folder), output, fresh_path(spark, "checkpoint"), UNTIL_CAUGHT_UP
    )
    query.awaitTermination()
    return streams.read_published(spark, output, streams.TITLE_STATS_SCHEMA)


def rejected_lines_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Job 1's rejected lines quarantined by a stream, run until caught up."""
    quarantine = fresh_path(spark, "quarantine-stream")
    query = streams.start_rejected_lines_stream(
        _line_stream(spark, folder), quarantine, fresh_path(spark, "checkpoint"), UNTIL_CAUGHT_UP
    )
    query.awaitTermination()
    return streams.read_quarantine(spark, quarantine)


def upload_folder_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Export files loaded by a stream watching the export folder, run until caught up."""
    store_path = fresh_path(spark, "store")
    query = streams.start_upload_stream(
        streams.upload_file_stream(spark, table_glob(folder, "upload_files")),
        store_path,
        fresh_path(spark, "checkpoint"),
        UNTIL_CAUGHT_UP,
    )
    query.awaitTermination()
    return store.loaded_file_lines(spark, store_path)


def current_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The movie table: each id's newest valid line, typed and written to a new shared folder."""
    path = fresh_path(spark, "movies")
    movies.current_movies(_visible(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def extremum_holders(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue lines behind job 1's lowest and highest votes and revenues."""
    return movies.extremum_holders(_visible(spark, folder))


def late_line_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per visible file and day, and how many of them arrived out of order."""
    return movies.late_line_summary(_visible(spark, folder))


def result_changes_between_runs(spark: SparkSession, folder: str) -> DataFrame:
    """What every earlier run changed against the one before it."""
    return results.result_changes(_output_lines(spark, folder))


def upload_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every export file when all are offered to a new store."""
    store_path = fresh_path(spark, "store")
    store.load_once(_uploads(spark, folder), store_path)
    return store.load_report(_uploads(spark, folder), store_path)


def catalog_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Groups that change when the waiting export files join the catalogue, before and after."""
    lines, output = catalog_lines(spark, folder), fresh_path(spark, "refresh")
    return jobs.catalog_refresh(lines, _uploads(spark, folder), fresh_path(spark, "store"), output)


def published_movie_results(spark: SparkSession, folder: str) -> DataFrame:
    """Job 1's results as six era files in a folder with a plain path, over any earlier ones."""
    root = f"{shared_dir(spark)}/marquee/published-movie-stats"
    return results.read_result_files(spark, results.publish_era_files(formatted_stats_lines(spark, folder), root))


# Days that a span of the day summaries covers.
SPAN_DAYS = 30


def movie_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every movie with the time it held, written to a new shared folder."""
    path = fresh_path(spark, "movie-history")
    history.movie_history(_visible(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def stats_by_load_day(spark: SparkSession, folder: str) -> DataFrame:
    """Job 1's statistics over the movies as they stood at the end of each load day."""
    return history.stats_by_load_day(_visible(spark, folder))


def day_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Titles, movies and title lengths of every span of :data:`SPAN_DAYS` days, from stored summaries."""
    root = fresh_path(spark, "day-sketches")
    day_summaries.summarise_pending_days(_visible(spark, folder), root, DAYS_PER_RUN)
    return day_summaries.span_report(spark, root, SPAN_DAYS)


def upload_file_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Movies that each export file adds, removes or changes against the one before it."""
    return file_diff.upload_file_diff(_uploads(spark, folder))


def file_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that visible catalogue files lost on their way into the store."""
    return movies.file_completeness(_visible(spark, folder))


def era_genre_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Job 1's statistics by era, language and genre, with every subtotal."""
    return cubes.era_genre_cube(_visible(spark, folder))


def frequent_trait_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Eras, languages, genres, companies and countries that one movie in 200 or more have together."""
    return cubes.frequent_trait_sets(movies.current_movies(_visible(spark, folder)))
