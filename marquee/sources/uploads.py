"""Export files waiting to be loaded: decoding them into catalogue lines.

An export file arrives as one row holding its bytes (``upload_files``). It is
decoded by its declared charset (UTF-8 when none is declared) and cut into lines at
LF, CR or CRLF, so every loaded line is UTF-8 text with no line ending.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.sources.catalog import is_visible

# Charsets the store decodes. ASCII text is read as UTF-8, so a stray byte above 0x7F
# becomes U+FFFD instead of failing the load.
UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"
WINDOWS = "WINDOWS-1252"
UTF16_NAMES = ("UTF-16", "UTF-16BE", "UTF-16LE")
DECODABLE = (UTF8, "US-ASCII", LATIN1, WINDOWS, *UTF16_NAMES)

# What the bytes 0x80 to 0x9F mean in windows-1252; five of them mean nothing.
WINDOWS_EXTRAS = "\u20ac\ufffd\u201a\u0192\u201e\u2026\u2020\u2021\u02c6\u2030\u0160\u2039\u0152\ufffd\u017d\ufffd\ufffd\u2018\u2019\u201c\u201d\u2022\u2013\u2014\u02dc\u2122\u0161\u203a\u0153\ufffd\u017e\u0178"

# Any of the three line endings.
LINE_BREAK = "\r\n|\r|\n"


def _charset_name(charset: Column) -> Column:
    return F.upper(F.coalesce(charset, F.lit(UTF8)))


def is_decodable(charset: Column | str) -> Column:
    """Whether a file of this declared charset can be loaded; NULL means UTF-8."""
    return _charset_name(F.col(charset) if isinstance(charset, str) else charset).isin(*DECODABLE)


def _utf16_text(content: Column, name: Column) -> Column:
    """UTF-16 bytes as text; the function is defined here so that it travels with the job."""

    @F.pandas_udf("string")
    def decoded(contents: pd.Series, names: pd.Series) -> pd.Series:
        def text(data, charset):
            if data is None:
                return None
            # Without a byte-order mark, UTF-16 is big-endian.
            codec = "utf-16-be" if charset == "UTF-16" and data[:2] not in (b"\xff\xfe", b"\xfe\xff") else charset
            return data.decode(codec, "replace").removeprefix("\ufeff")

        return pd.Series([text(c, n) for c, n in zip(contents, names)], dtype=object)

    return decoded(content, name)


def decoded_text(content: Column | str, charset: Column | str) -> Column:
    """Bytes decoded by ``charset``, NULL meaning UTF-8.

    Invalid bytes become U+FFFD and a byte-order mark at the very start is dropped, so no
    content can fail. A charset outside :data:`DECODABLE` gives NULL.
    """
    content = F.col(content) if isinstance(content, str) else content
    name = _charset_name(F.col(charset) if isinstance(charset, str) else charset)
    utf8 = F.regexp_replace(F.make_valid_utf8(content.cast("string")), r"\A\x{FEFF}", "")
    latin1 = F.decode(content, LATIN1)
    windows = F.translate(latin1, "".join(map(chr, range(0x80, 0xA0))), WINDOWS_EXTRAS)
    # Only UTF-16 content is handed to Python.
    utf16 = _utf16_text(F.when(name.isin(*UTF16_NAMES), content), name)
    return (
        F.when(name.isin(UTF8, "US-ASCII"), utf8).when(name == LATIN1, latin1).when(name == WINDOWS, windows).otherwise(utf16)
    )


def text_lines(text: Column) -> Column:
    """Lines of ``text``: a final line ending adds no empty line; others stay."""
    parts = F.split(text, LINE_BREAK, -1)
    return F.when(
        F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)
    ).otherwise(parts)


def visible_uploads(uploads: DataFrame) -> DataFrame:
    """Export files that are not drafts or editor files (names start with ``_`` or ``.``)."""
    return uploads.where(is_visible("file_name"))


def upload_lines(uploads: DataFrame, *keep: str) -> DataFrame:
    """One row per decoded line: the ``keep`` columns, ``line_no`` (from 1) and ``line``.

    An empty file gives no rows. Each file is one row of the input, so its
    lines are cut within one task; nothing is gathered across files.
    """
    decoded = uploads.select(*keep, decoded_text("content", "charset").alias("_text"))
    exploded = decoded.select(*keep, F.posexplode(text_lines(F.col("_text"))).alias("_pos", "line"))
    return exploded.select(*keep, (F.col("_pos") + 1).cast("bigint").alias("line_no"), "line")


def loadable_uploads(uploads: DataFrame) -> DataFrame:
    """Visible export files that can be decoded; the others leave their target free."""
    return visible_uploads(uploads).where(is_decodable("charset"))


def catalog_upload_lines(uploads: DataFrame) -> DataFrame:
    """Lines of every visible export file as ``file_name, line_no, line``."""
    return upload_lines(visible_uploads(uploads), "file_name")


def first_file_per_target(uploads: DataFrame) -> DataFrame:
    """The file loaded into each target when files are offered in time order.

    Files are offered by ``modified_at``, ties by ``file_name``; the first one
    offered for a target wins, even when empty. Only the small metadata
    columns are shuffled: one row per target, ``target, file_name``.
    """
    first = F.min(F.struct("modified_at", "file_name"))
    return (
        loadable_uploads(uploads)
        .groupBy("target")
        .agg(first.getField("file_name").alias("file_name"))
    )


def last_file_per_target(uploads: DataFrame) -> DataFrame:
    """The file whose content a target holds when every file replaces it in time order."""
    last = F.max(F.struct("modified_at", "file_name"))
    return (
        loadable_uploads(uploads)
        .groupBy("target")
        .agg(last.getField("file_name").alias("file_name"))
    )
