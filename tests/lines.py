"""Builders of catalogue lines for tests: values placed at the layout's positions."""

from __future__ import annotations

import datetime as dt

from marquee.layout import LANGUAGE_FIELD, N_FIELDS, REVENUE_FIELD, TITLE_FIELD, VOTE_FIELD, YEAR_FIELD

LINES_SCHEMA = "file_name string, byte_offset bigint, value string, loaded_at timestamp"


def catalog_line(language="en", title="Abc", revenue="100", vote="7.0", year="1999", n_fields=N_FIELDS) -> str:
    """A tab-separated line with the given fields and every other field empty."""
    fields = [""] * n_fields
    for pos, text in ((LANGUAGE_FIELD, language), (TITLE_FIELD, title), (REVENUE_FIELD, revenue), (VOTE_FIELD, vote), (YEAR_FIELD, year)):
        if pos < n_fields:
            fields[pos] = str(text)
    return "\t".join(fields)


def lines_frame(spark, values, file_name="catalog/part-0.tsv", day=dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)):
    """A catalogue lines DataFrame with one row per value, offsets in order."""
    rows = []
    offset = 0
    for i, value in enumerate(values):
        rows.append((file_name, offset, value, day + dt.timedelta(minutes=i)))
        offset += len(value.encode("utf-8")) + 1
    return spark.createDataFrame(rows, LINES_SCHEMA)
