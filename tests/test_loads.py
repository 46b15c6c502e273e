"""The eight table loads against hand-written reference SQL, plus audits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cdmlake import runs
from cdmlake.sources.sinks import FolderTarget
from cdmlake.jobs.conformed_sql import CONFORMED_SQL
from cdmlake.plans.tables import LOAD_ORDER
from tests.conftest import assert_same_rows, data_dir, duck

TABLES = [c.table for c in LOAD_ORDER]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("table", TABLES)
def test_load_matches_reference_sql(spark, folder, table):
    src = data_dir(folder)
    out = runs.load_one(spark, src, table)
    assert_same_rows(out, duck(src), CONFORMED_SQL[table])


def test_load_audit_adds_up(spark):
    src = data_dir("odd")
    audit = {r.table_name: r for r in runs.load_audit(spark, src).collect()}
    counts = {r.table_name: r.row_count for r in runs.source_row_counts(spark, src).collect()}
    con = duck(src)
    for c in LOAD_ORDER:
        a = audit[c.table]
        assert a.rows_read == a.rows_kept + a.rows_dropped
        assert a.rows_read == counts[c.source_table]
        assert a.rows_kept == con.execute(f"SELECT count(*) FROM ({CONFORMED_SQL[c.table]})").fetchone()[0]


def test_load_all_tables_matches_audit(spark):
    src = data_dir("sf0.001")
    loaded = {r.table_name: r for r in runs.load_all_tables(spark, src).collect()}
    audit = {r.table_name: r for r in runs.load_audit(spark, src).collect()}
    assert list(loaded) == TABLES
    for t in TABLES:
        assert loaded[t].status == "loaded"
        assert (loaded[t].rows_read, loaded[t].rows_kept, loaded[t].rows_dropped) == (
            audit[t].rows_read, audit[t].rows_kept, audit[t].rows_dropped)


def test_continue_on_error_reports_and_goes_on(spark):
    src = data_dir("sf0.001")
    rows = runs.load_continue_on_error(spark, src).collect()
    assert [r.status for r in rows] == ["loaded", "failed", "loaded"]
    assert rows[1].error and rows[1].rows_read is None
    assert rows[0].error is None


def test_required_columns_never_null_and_widths_hold(spark):
    src = data_dir("odd")
    out = runs.load_one(spark, src, "location")
    bad = out.where(F.col("location_id").isNull() | (F.length("state") > 2) | (F.length("county") > 20)).count()
    assert bad == 0


def test_loading_all_tables_twice_appends_them_twice(spark, tmp_path):
    target = FolderTarget(str(tmp_path))
    for times in (1, 2):
        for r in runs.load_all_tables(spark, data_dir("odd"), target=target).collect():
            assert target.read(spark, r.table_name).count() == times * r.rows_kept
