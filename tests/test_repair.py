"""Repair of target tables: afterwards each holds every row as often as its load returns it."""

from __future__ import annotations

from tests.conftest import data_dir, rows_of

from cdmlake import runs
from cdmlake.jobs.recovery import ID_RANGE
from cdmlake.jobs.repair import fill, repair_table, target_table
from cdmlake.plans.tables import CONTRACTS, LOAD_ORDER

PLACES = CONTRACTS["location"]


def test_rows_are_counted_and_only_differing_parts_written(spark, tmp_path):
    row = lambda i, city: (i, city, None, None, None)
    schema = ", ".join(f"{f.name} {f.dtype}" for f in PLACES.fields)
    far, further = ID_RANGE + 1, 2 * ID_RANGE + 1
    # Made-up places: one missing, one too often, one unknown to the load, one range of unknown rows only.
    expected = spark.createDataFrame([row(1, "a"), row(1, "a"), row(2, None), row(3, "b"), row(far, "c")], schema)
    held = spark.createDataFrame([row(1, "a"), row(2, None), row(2, None), row(2, None), row(3, "B"), row(far, "c"), row(further, "d")], schema)
    table = target_table(spark, str(tmp_path), PLACES)
    fill(table, held, PLACES)
    untouched = table.parts()[1]
    assert repair_table(table, expected, PLACES) == ("location", 5, 7, 2, 4)
    assert rows_of(table.read()) == rows_of(expected)
    assert table.parts()[1] == untouched and 2 not in table.parts()
    version = table.version()
    assert repair_table(table, expected, PLACES) == ("location", 5, 5, 0, 0)
    assert table.version() == version
    assert repair_table(table, expected.limit(0), PLACES) == ("location", 0, 5, 0, 5)
    assert table.read().count() == 0


def test_missing_targets_are_filled_from_the_loads(spark, tmp_path):
    first = runs.repair_tables(spark, data_dir("odd"), str(tmp_path)).collect()
    assert all(r.rows_found == r.rows_surplus == 0 and r.rows_missing == r.rows_expected for r in first)
    for c in LOAD_ORDER:
        assert rows_of(target_table(spark, str(tmp_path), c).read()) == rows_of(runs.conformed_table(spark, data_dir("odd"), c.table))
    assert all(r.rows_missing == r.rows_surplus == 0 for r in runs.repair_tables(spark, data_dir("odd"), str(tmp_path)).collect())
