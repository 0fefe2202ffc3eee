"""Text measures and renderings used by the jobs' results."""

from __future__ import annotations

import math
import sys
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

TAB = "\t"

# Functions of this module run inside Python tasks; they are shipped by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tabs(text: Column | str) -> Column:
    """Split at every tab, keeping empty and trailing fields; quotes are plain text."""
    return F.split(_as_column(text), TAB, -1)


def utf16_length(text: Column | str) -> Column:
    """Length in UTF-16 code units: a character outside the BMP counts 2."""
    text = _as_column(text)
    return F.shiftright(F.octet_length(F.encode(text, "UTF-16BE")), 1).cast("int")


def _shortest_digits(x: float) -> tuple[str, int]:
    """Digits and decimal exponent of the shortest text that reads back as ``x`` > 0.

    The result ``(d, e)`` means ``0.d × 10**(e + 1)``, i.e. ``d[0].d[1:] × 10**e``.
    """
    mantissa, _, exp = repr(x).partition("e")
    whole, _, frac = mantissa.partition(".")
    digits = (whole + frac).lstrip("0")
    scale = (int(exp) if exp else 0) - len(frac)
    stripped = digits.rstrip("0")
    scale += len(digits) - len(stripped)
    return stripped, scale + len(stripped) - 1


def java_double_str(x: float | None) -> str:
    """Render a double as Java's ``Double.toString`` does: shortest round trip.

    Magnitudes from 0.001 up to but not including 10**7 print plainly with at
    least one digit after the point; others print as ``d.dddE<exp>``. Where a
    single digit would do, the closer of the one- and two-digit renderings is
    used, so the smallest double prints ``4.9E-324``.
    """
    if x is None:
        return "null"
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    sign = "-" if math.copysign(1.0, x) < 0 else ""
    ax = abs(x)
    if ax == 0.0:
        return sign + "0.0"
    digits, exp = _shortest_digits(ax)
    if len(digits) == 1:
        two = f"{ax:.1e}"
        exact = Decimal(ax)
        if float(two) == ax and abs(Decimal(two) - exact) < abs(Decimal(f"{digits}e{exp}") - exact):
            digits, exp = two[0] + two[2], int(two[4:])
            digits = digits.rstrip("0") or "0"
    if 1e-3 <= ax < 1e7:
        if exp >= 0:
            whole = digits[: exp + 1].ljust(exp + 1, "0")
            frac = digits[exp + 1 :] or "0"
        else:
            whole = "0"
            frac = "0" * (-exp - 1) + digits
        return f"{sign}{whole}.{frac}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exp}"


@F.pandas_udf(StringType())
def _java_double_text_batch(values: pd.Series) -> pd.Series:
    return values.map(java_double_str)


def java_double_text(value: Column | str) -> Column:
    """Column form of :func:`java_double_str`; NULL renders as ``null``.

    The jobs apply it to their aggregated result rows only, one per group, so
    the Arrow-batched Python step never sees the raw catalogue.
    """
    value = _as_column(value).cast("double")
    return F.when(value.isNull(), F.lit("null")).otherwise(_java_double_text_batch(value))
