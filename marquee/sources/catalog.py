"""Reading the movie catalogue: stored text lines, raw folders and streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of the stored catalogue: one row per text line of a catalogue file.
CATALOG_LINES_SCHEMA = "file_name string, byte_offset bigint, value string, loaded_at timestamp"


def is_visible(path: Column | str) -> Column:
    """False for staging and temporary files: last path part starts with ``_`` or ``.``."""
    path = F.col(path) if isinstance(path, str) else path
    name = F.substring_index(path, "/", -1)
    return ~(name.startswith("_") | name.startswith("."))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def catalog_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All stored catalogue lines (``movie_lines``) under ``folder``."""
    return read_table(spark, folder, "movie_lines")


def visible_lines(lines: DataFrame) -> DataFrame:
    """Keep lines of visible files; every line of them stays, malformed ones too."""
    return lines.where(is_visible("file_name"))


def scan_visible_lines(lines: DataFrame) -> DataFrame:
    """Visible catalogue lines as ``file_name, byte_offset, value``; text folders have no offsets."""
    return visible_lines(lines).select(*[c for c in ("file_name", "byte_offset", "value") if c in lines.columns])


def read_text_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of catalogue text files as lines with their file names.

    Spark's file listing skips names starting with ``_`` or ``.``, and LF, CR and
    CRLF all end a line. The text source keeps no byte offsets.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value")
    )


def catalog_line_stream(spark: SparkSession, path: str, file_glob: str = "*.parquet") -> DataFrame:
    """Catalogue lines as a stream of new Parquet files found at ``path``.

    ``path`` may be a folder or a glob; only files matching ``file_glob`` are read.
    """
    return (
        spark.readStream.schema(CATALOG_LINES_SCHEMA)
        .option("pathGlobFilter", file_glob)
        .parquet(path)
    )


def catalog_text_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue lines as a stream of new text files arriving in ``folder``.

    Gives ``file_name`` and ``value`` like :func:`read_text_folder`; the stream
    source, like the batch one, skips names starting with ``_`` or ``.``.
    """
    return spark.readStream.text(folder).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value")
    )


def table_glob(folder: str, name: str) -> str:
    """Glob of exactly the Parquet table ``name`` in ``folder``, one file or a folder of parts.

    A stream takes a single file only by a glob; the bracket makes one that fits no other name.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"
