"""Properties of loads: partitioning never changes a result, conversions follow their rule."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cdmlake.functions import casts
from cdmlake.jobs import load as L
from cdmlake.plans.tables import LOAD_ORDER
from cdmlake.sources.readers import source_paths
from tests.conftest import data_dir, rows_of

LENIENT = re.compile(r"[ \t\n\r\f\v]*([+-]?[0-9]+)(?:\.[0-9]+)?[ \t\n\r\f\v]*")


def lenient_int(text):
    """The lenient rule, stated directly in Python."""
    if text is None:
        return None
    m = LENIENT.fullmatch(text)
    if not m:
        return None
    v = int(m.group(1))
    return v if -2**31 <= v <= 2**31 - 1 else None


def test_partitioning_does_not_change_any_load(spark):
    paths = source_paths(data_dir("odd"))
    for c in LOAD_ORDER:
        base = L.conformed(spark, c, paths[c.table])
        assert rows_of(base.repartition(1)) == rows_of(base.repartition(7, c.key)), c.table
        assert rows_of(base) == rows_of(base.coalesce(1))


# Made-up code texts built from digits, signs, points, white space and junk letters.
texts = st.lists(st.one_of(st.none(), st.text(alphabet="0123456789+-. \t\nxé", max_size=14),
                           st.integers(-2**40, 2**40).map(str)), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(texts)
def test_text_conversion_matches_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.i for r in df.select(casts.to_int(F.col("v"), df.schema["v"].dataType).alias("i")).collect()]
    assert got == [lenient_int(v) for v in values]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=30)), min_size=1, max_size=40), st.integers(1, 12))
def test_cut_text_never_exceeds_its_width(spark, values, width):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.t for r in df.select(casts.truncate(F.col("v"), width).alias("t")).collect()]
    assert got == [None if v is None else v[:width] for v in values]
