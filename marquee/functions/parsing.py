"""Typing of catalogue text fields with the rules of Java's number parsers.

The catalogue was produced for jobs that parse numbers with
``Double.parseDouble`` and ``Integer.parseInt``. Spark's own casts are close
but looser: they accept ``inf`` and ``nan`` as doubles and trim padding around
integers. Each function here guards a ``try_cast`` with a pattern of the
accepted grammar, so the result is a plain JVM expression that stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Java's String.trim removes around a number: U+0000 to U+0020.
_PAD = r"[\x00-\x20]*"
# Decimal or scientific literal with an optional float-type suffix.
_DECIMAL = r"(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?"
# Hexadecimal floating literal; the binary exponent is required.
_HEX = r"0[xX](?:[0-9a-fA-F]+(?:\.[0-9a-fA-F]*)?|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?"

# Whole-text pattern of a double the Java parser accepts.
JAVA_DOUBLE_PATTERN = rf"\A{_PAD}[+-]?(?:NaN|Infinity|{_DECIMAL}|{_HEX}){_PAD}\z"
# Whole-text pattern of an int the Java parser accepts, before the range check.
JAVA_INT_PATTERN = r"\A[+-]?[0-9]+\z"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_java_double(text: Column | str) -> Column:
    """True where ``text`` is a number by the Java grammar; NULL input gives false."""
    text = _as_column(text)
    return F.coalesce(text.rlike(JAVA_DOUBLE_PATTERN), F.lit(False))


def java_double(text: Column | str) -> Column:
    """Parse ``text`` as a double, or NULL where Java's parser would reject it.

    NaN, Infinity, hex floats and ``d``/``f`` suffixes are read by value; padding
    is ignored; ``inf``, ``nan``, ``1,5`` and empty text give NULL.
    """
    text = _as_column(text)
    return F.when(is_java_double(text), text.try_cast("double"))
