"""Run a catalogue query from the command line.

    python -m marquee movie_stats_job --tables /data/catalog --show 20
    python -m marquee title_stats_job --text /data/catalog-files --show 20
    spark-submit --py-files marquee.zip marquee/__main__.py title_stats_report --tables /data/catalog

The table folder holds ``movie_lines``, ``upload_files`` and ``output_lines``
as Parquet. Queries that write output put it under the session's
``spark.checkpoint.dir``. Without ``--show`` the result is computed in full and
only its row count is printed.
"""

from __future__ import annotations

import argparse
import inspect

from marquee.plans import catalog_queries, jobs
from marquee.session import build_session, fresh_path
from marquee.sources.catalog import read_text_folder

# Queries that also run on a plain folder of text files, given its lines and an output folder.
TEXT_QUERIES = {
    "movie_stats_job": jobs.movie_stats_job,
    "title_stats_job": jobs.title_stats_job,
    "rejected_lines_job1": lambda lines, output: jobs.quarantine_rejected(lines, "job1", output),
    "rejected_lines_job2": lambda lines, output: jobs.quarantine_rejected(lines, "job2", output),
}


def available_queries() -> dict:
    """Every ready-made query function of (spark, folder), by name."""
    return {
        name: fn
        for name, fn in inspect.getmembers(catalog_queries, inspect.isfunction)
        if fn.__module__ == catalog_queries.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "folder"]
    }


def main(argv: list[str] | None = None) -> None:
    queries = available_queries()
    parser = argparse.ArgumentParser(prog="marquee", description=__doc__.split("\n")[0])
    parser.add_argument("query", choices=sorted(queries))
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder holding the catalogue tables")
    source.add_argument("--text", help=f"folder of catalogue text files, for {', '.join(TEXT_QUERIES)}")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--large-input", action="store_true", help="use the settings for multi-terabyte catalogues")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"marquee-{args.query}", large_input=args.large_input)
    if args.text:
        if args.query not in TEXT_QUERIES:
            parser.error(f"{args.query} needs --tables")
        result = TEXT_QUERIES[args.query](read_text_folder(spark, args.text), fresh_path(spark, args.query))
    else:
        result = queries[args.query](spark, args.tables)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        print(result.count())


if __name__ == "__main__":
    main()
