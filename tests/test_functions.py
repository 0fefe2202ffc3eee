"""Column functions: Java number rules, Java double text, era bounds."""

from __future__ import annotations

import time

import math
import random
import struct

import pytest
from pyspark.sql import functions as F

from marquee.functions.eras import era_of
from marquee.functions.parsing import JAVA_INT_PATTERN, java_double
from marquee.functions.text import java_double_str, java_double_text

DOUBLES = [
    ("1e3", 1000.0), (".5", 0.5), ("1.", 1.0), ("1.5d", 1.5), ("12F", 12.0), ("0x1p3", 8.0),
    ("0X1.8P1", 3.0), ("Infinity", math.inf), ("-Infinity", -math.inf), ("+NaN", math.nan),
    (" 12 ", 12.0), ("1e400", math.inf), ("1e-400", 0.0), ("-0", -0.0),
    ("inf", None), ("nan", None), ("1,5", None), ("", None), ("n/a", None), ("1e", None),
    ("e3", None), (".", None), ("1_000", None), ("0x1", None), ("infinity", None), ("NAN", None),
]
INTS = [
    ("+1999", 1999), ("01999", 1999), ("-5", -5), ("-0", 0), ("2147483647", 2147483647),
    ("-2147483648", -2147483648), ("2147483648", None), (" 1999", None), ("1999 ", None),
    ("1999.0", None), ("", None), ("+", None), ("1e3", None), ("١٢", None),
]


def test_java_double(spark):
    df = spark.createDataFrame([(t,) for t, _ in DOUBLES], "t string")
    got = [r.v for r in df.select(java_double("t").alias("v")).collect()]
    for (text, want), value in zip(DOUBLES, got):
        if want is None:
            assert value is None, text
        elif math.isnan(want):
            assert value is not None and math.isnan(value), text
        else:
            assert value == want and math.copysign(1, value) == math.copysign(1, want), text


def test_java_int(spark):
    df = spark.createDataFrame([(t,) for t, _ in INTS], "t string")
    got = [r.v for r in df.select(F.when(F.col("t").rlike(JAVA_INT_PATTERN), F.col("t").try_cast("int")).alias("v")).collect()]
    assert got == [want for _, want in INTS]


@pytest.mark.parametrize(
    "value,text",
    [
        (0.002, "0.002"), (1e7, "1.0E7"), (9999999.0, "9999999.0"), (9.999e-4, "9.999E-4"),
        (2.5e9, "2.5E9"), (5e-324, "4.9E-324"), (1.7976931348623157e308, "1.7976931348623157E308"),
        (-5.0, "-5.0"), (0.0, "0.0"), (-0.0, "-0.0"), (1957.5, "1957.5"), (1e23, "1.0E23"),
        (2e23, "2.0E23"), (0.001, "0.001"), (100.0, "100.0"), (1e-5, "1.0E-5"),
        (math.nan, "NaN"), (math.inf, "Infinity"), (-math.inf, "-Infinity"), (None, "null"),
    ],
)
def test_java_double_str(value, text):
    assert java_double_str(value) == text


def test_java_double_str_reads_back_and_is_short():
    rng = random.Random(7)
    for _ in range(20000):
        x = struct.unpack("<d", struct.pack("<Q", rng.getrandbits(64)))[0]
        if math.isnan(x) or math.isinf(x):
            continue
        text = java_double_str(x)
        assert float(text) == x, (x, text)
        mantissa = text.lstrip("-").split("E")[0].replace(".", "").strip("0")
        assert len(mantissa) <= max(2, len(repr(abs(x)).split("e")[0].replace(".", "").strip("0"))), (x, text)


def test_java_double_text_column(spark):
    df = spark.createDataFrame([(2.5e9,), (None,), (float("nan"),), (1969.5,)], "x double")
    assert [r.t for r in df.select(java_double_text("x").alias("t")).collect()] == ["2.5E9", "null", "NaN", "1969.5"]


def test_era_bounds_validation():
    with pytest.raises(ValueError):
        era_of("year", [2000, 1990])
    with pytest.raises(ValueError):
        era_of("year", [])


def test_era_of_null_year(spark):
    df = spark.createDataFrame([(None,), (1960,)], "year int")
    assert [r.e for r in df.select(era_of("year").alias("e")).collect()] == [None, 1]


def test_unknown_job_rejected():
    from marquee.operators.validate import kept_lines

    with pytest.raises(ValueError):
        kept_lines(None, "job3")


def test_lines_of_text_column(spark):
    from marquee.sources.uploads import text_lines

    texts = ["a\r\nb\rc\n\nd", "a\n", "", "\n", "x", "a\r\n\r\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.l for r in df.select(text_lines(F.col("t")).alias("l")).collect()]
    assert got == [["a", "b", "c", "", "d"], ["a"], [], [""], ["x"], ["a", ""]]


def test_a_long_malformed_number_is_rejected_quickly(spark):
    start = time.monotonic()
    assert spark.range(1).select(java_double(F.lit("9" * 100_000 + "x")).alias("v")).first().v is None
    assert time.monotonic() - start < 20
