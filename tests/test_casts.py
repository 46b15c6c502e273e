"""Conversion rules on made-up edge values, under both ANSI settings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdmlake.functions import casts

# Made-up source texts and the int each gives under the lenient rule.
TEXT_TO_INT = [
    (" 42 ", 42), ("0012345", 12345), ("", None), ("abc", None), ("2147483648", None),
    ("8507.0", 8507), ("12.9", 12), (".5", None), ("1e3", None), ("+7", 7), ("-3", -3),
    ("\t9001\n", 9001), ("9001.", None), ("１２", None), ("99999999999", None), (None, None),
    ("12\u0085", None), ("12\u2028", None), ("12\u2029", None),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_text_to_int_lenient_and_strict(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(t,) for t, _ in TEXT_TO_INT], "v string")
        stype = df.schema["v"].dataType
        got = df.select(casts.to_int(F.col("v"), stype).alias("i"),
                        casts.int_fault(F.col("v"), stype).alias("bad")).collect()
        assert [r.i for r in got] == [e for _, e in TEXT_TO_INT]
        strict_ok = {" 42 ", "0012345", "+7", "-3", "\t9001\n"}
        assert [r.bad for r in got] == [t is not None and t not in strict_ok for t, _ in TEXT_TO_INT]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_long_to_int_never_wraps(spark):
    df = spark.createDataFrame([(4294967297,), (2147483647,), (-2147483648,), (-2147483649,), (None,)], "v bigint")
    got = df.select(casts.to_int(F.col("v"), T.LongType()).alias("i"),
                    casts.int_fault(F.col("v"), T.LongType()).alias("bad")).collect()
    assert [r.i for r in got] == [None, 2147483647, -2147483648, None, None]
    assert [r.bad for r in got] == [True, False, False, True, False]


def test_double_to_int_truncates_and_drops_nan(spark):
    df = spark.createDataFrame([(12.9,), (float("nan"),), (-1.5,), (1e12,)], "v double")
    got = [r.i for r in df.select(casts.to_int(F.col("v"), T.DoubleType()).alias("i")).collect()]
    assert got == [12, None, -1, None]


def test_dates_keep_the_wall_clock_day(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 3, 4, 23, 59),), (None,)], "v timestamp_ntz")
    got = [r.d for r in df.select(casts.to_date(F.col("v"), T.TimestampNTZType()).alias("d")).collect()]
    assert got == [dt.date(2021, 3, 4), None]
    text = spark.createDataFrame([("2021-3-4",), ("04/03/2021",), ("2021-02-30",), ("junk",)], "v string")
    got = [r.d for r in text.select(casts.to_date(F.col("v"), T.StringType()).alias("d")).collect()]
    assert got == [dt.date(2021, 3, 4), None, None, None]


def test_truncate_counts_code_points(spark):
    # Made-up texts: accents, full-width letters, outer spaces.
    df = spark.createDataFrame([("São Paulo",), ("  estado",), ("ｐａｒｄａ",), ("",), (None,)], "v string")
    got = [r.t for r in df.select(casts.truncate(F.col("v"), 2).alias("t")).collect()]
    assert got == ["Sã", "  ", "ｐａ", "", None]


def test_unconvertible_types_are_rejected():
    with pytest.raises(TypeError):
        casts.to_int(F.col("x"), T.DateType())
    assert casts.convertible(T.LongType(), "int") and not casts.convertible(T.DoubleType(), "int")
    assert casts.convertible(T.TimestampNTZType(), "date") and not casts.convertible(T.LongType(), "date")
