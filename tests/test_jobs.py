"""Jobs that write: strict loads, quarantine, restarts, incremental windows, upserts, exports."""

from __future__ import annotations

import re
import os
import tempfile
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cdmlake import runs
from cdmlake.jobs import load as L
from cdmlake.jobs import recovery
from cdmlake.jobs.conformed_sql import CONFORMED_SQL
from cdmlake.jobs.parted import PartedTable
from cdmlake.operators.conform import ContractError
from cdmlake.plans.tables import CONTRACTS, LOAD_ORDER
from cdmlake.sources import sinks
from cdmlake.sources.readers import source_paths
from tests.conftest import data_dir, duck, rows_of

STRICT_TEXT = re.compile(r"[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*")


def _strict_faults(pdf: pd.DataFrame, contract) -> int:
    bad = 0
    for f in contract.fields:
        if f.dtype != "int" or not f.convert:
            continue
        col = pdf[f.source_name].dropna()
        if pd.api.types.is_numeric_dtype(col):
            bad += int(((col < -2**31) | (col > 2**31 - 1)).sum())
        else:
            for v in col:
                if not STRICT_TEXT.fullmatch(v) or not -2**31 <= int(v.strip()) <= 2**31 - 1:
                    bad += 1
    return bad


def test_strict_counts_every_bad_value_and_writes_only_clean_tables(spark):
    src = data_dir("odd")
    root = tempfile.mkdtemp(prefix="strict-", dir="/tmp")
    target = sinks.FolderTarget(root)
    out = {r.table_name: r for r in L.load_tables_strict(spark, source_paths(src), target).collect()}
    assert list(out) == [c.table for c in LOAD_ORDER]
    for c in LOAD_ORDER:
        pdf = pd.read_parquet(f"{src}/{c.source_table}.parquet", dtype_backend="numpy_nullable")
        expected = _strict_faults(pdf, c)
        assert out[c.table].bad_values == expected, c.table
        assert out[c.table].status == ("loaded" if expected == 0 else "failed")
        written = spark.read.parquet(target.path(c.table)).count() if expected == 0 else None
        if expected == 0:
            assert written == duck(src).execute(f"SELECT count(*) FROM ({CONFORMED_SQL[c.table]})").fetchone()[0]


def test_quarantine_holds_exactly_the_dropped_rows(spark):
    src = data_dir("odd")
    q = runs.quarantine_rejected_rows(spark, src)
    audit = {r.table_name: r.rows_dropped for r in runs.load_audit(spark, src).collect()}
    counts = {r.table_name: r.n for r in q.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    for c in LOAD_ORDER:
        assert counts.get(c.table, 0) == audit[c.table]
    assert q.where(F.size("missing") == 0).count() == 0
    # Missing names follow the table's column order.
    for r in q.limit(200).collect():
        order = CONTRACTS[r.table_name].required
        assert list(r.missing) == [m for m in order if m in r.missing]


class Stop(Exception):
    """Raised by a test hook to imitate a job being stopped."""


def test_resume_after_stop_mid_table_loads_every_kept_row_once(spark):
    src = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="resume-", dir="/tmp")

    def stop_at_drugs(table):
        if table == "drug_exposure":
            raise Stop()

    with pytest.raises(Stop):
        recovery.resume_interrupted_load(spark, src, target_root=root, before_commit=stop_at_drugs)
    store = recovery.CommittedFolders(spark, root)
    before = store.committed_path("location")
    out = {r.table_name: r.rows_in_target for r in recovery.resume_interrupted_load(spark, src, target_root=root).collect()}
    audit = {r.table_name: r.rows_kept for r in runs.load_audit(spark, src).collect()}
    assert out == audit
    assert store.committed_path("location") == before
    # A third run writes nothing new and reports the same.
    again = {r.table_name: r.rows_in_target for r in recovery.resume_interrupted_load(spark, src, target_root=root).collect()}
    assert again == audit


def test_incremental_windows_survive_a_stop_and_add_nothing_twice(spark):
    src = f"{data_dir('odd')}/tb_measurement.parquet"
    cutoffs = recovery.yearly_cutoffs(spark, src)
    root = tempfile.mkdtemp(prefix="incr-", dir="/tmp")

    def stop(cutoff):
        raise Stop()

    recovery.incremental_load(spark, src, cutoffs[:2], root)
    with pytest.raises(Stop):
        recovery.incremental_load(spark, src, cutoffs, root, before_commit=stop)
    first = recovery.incremental_load(spark, src, cutoffs, root)
    second = recovery.incremental_load(spark, src, cutoffs, root)
    expected = rows_of(runs.conformed_table(spark, data_dir("odd"), "measurement"))
    assert rows_of(first) == expected
    assert rows_of(second) == expected


def test_incremental_partial_cutoffs_load_only_rows_extracted_by_then(spark):
    folder = data_dir("sf0.001")
    src = f"{folder}/tb_measurement.parquet"
    cutoffs = recovery.yearly_cutoffs(spark, src)[:3]
    out = recovery.incremental_load(spark, src, cutoffs, tempfile.mkdtemp(prefix="incr-", dir="/tmp"))
    raw = spark.read.parquet(src).where(F.col("extracted_at") <= F.lit(cutoffs[-1]).cast("timestamp_ntz"))
    expected = rows_of(L.project(raw, CONTRACTS["measurement"]).where(L.required_present(CONTRACTS["measurement"])))
    assert rows_of(out) == expected


def _latest_by_pandas(pdf: pd.DataFrame) -> dict:
    keys = list(recovery.LATEST_ORDER)
    best = {}
    for row in pdf.drop_duplicates().itertuples(index=False):
        r = row._asdict()
        rank = tuple((r[k] is not None and not pd.isna(r[k]), r[k] if not pd.isna(r[k]) else 0) for k in keys)
        if r["measurement_id"] not in best or rank > best[r["measurement_id"]][0]:
            best[r["measurement_id"]] = (rank, r)
    return {k: v[1] for k, v in best.items()}


def test_upsert_keeps_latest_version_in_any_batch_order(spark):
    raw = spark.read.parquet(f"{data_dir('odd')}/tb_measurement.parquet")
    rows = recovery.conformed_with_extract_time(raw)
    parts = [rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(3)) == i) for i in range(3)]
    forward, backward = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp")
    for p in parts:
        a = recovery.upsert(spark, forward, p)
    for p in reversed(parts + parts):
        b = recovery.upsert(spark, backward, p)
    assert rows_of(a) == rows_of(b)
    assert a.count() == a.select("measurement_id").distinct().count()
    expected = _latest_by_pandas(rows.toPandas())
    got = {r.measurement_id: r for r in a.collect()}
    assert set(got) == set(expected)
    for mid, r in expected.items():
        g = got[mid]
        assert g.extracted_at == r["extracted_at"].to_pydatetime()
        v = r["value_as_concept_id"]
        assert g.value_as_concept_id == (None if pd.isna(v) else int(v))


def test_upsert_rewrites_only_the_id_ranges_it_touches(spark, monkeypatch):
    monkeypatch.setattr(recovery, "ID_RANGE", 1000)
    root = tempfile.mkdtemp(prefix="ranges-", dir="/tmp")
    rows = recovery.conformed_with_extract_time(spark.read.parquet(f"{data_dir('sf0.001')}/tb_measurement.parquet"))
    recovery.upsert(spark, root, rows)
    table = PartedTable(spark, root, "measurement_id int", "id_range")
    before, one = table.parts(), rows.where("measurement_id between 1000 and 1999")
    later = one.withColumn("extracted_at", F.col("extracted_at") + F.expr("interval 9 years")).withColumn("person_id", F.lit(-5))
    out = recovery.upsert(spark, root, later)
    after = table.parts()
    assert len(before) > 2 and {part for part in after if after[part] != before[part]} == {1}
    assert rows_of(out.where("person_id <> -5")) == rows_of(recovery.merge_latest(None, rows).where("measurement_id not between 1000 and 1999"))
    assert out.where("person_id = -5").count() == one.select("measurement_id").distinct().count() > 0
    assert table.version() == 2 and rows_of(recovery.upsert(spark, root, rows.limit(0))) == rows_of(out) and table.version() == 2


def test_export_csv_round_trips_text_exactly(spark):
    # Made-up values for the test: commas, quotes, line breaks, outer spaces, accents.
    rows = [(1, "a, \"quoted\"\nsecond line", "  São  ", None), (2, "", "x", 5), (3, "plain", None, -7)]
    df = spark.createDataFrame(rows, "id bigint, text string, name string, n int")
    dest = tempfile.mkdtemp(prefix="csv-", dir="/tmp") + "/out"
    sinks.write_csv(df, dest)
    back = {r.id: r for r in sinks.read_csv_export(spark, dest).collect()}
    assert back["1"].text == "a, \"quoted\"\nsecond line" and back["1"].name == "  São  " and back["1"].n is None
    assert back["2"].text is None and back["2"].n == "5"
    assert back["3"].n == "-7" and back["3"].name is None
    with pytest.raises(Exception):
        sinks.write_csv(df, dest)
    sinks.write_csv(df, dest, overwrite=True)


def test_export_csv_batch_reports_rows_and_columns(spark):
    src = data_dir("sf0.001")
    out = {r.dataset: r for r in runs.export_csv_batch(spark, src).collect()}
    for c in LOAD_ORDER:
        pdf = pd.read_parquet(f"{src}/{c.source_table}.parquet")
        assert (out[c.source_table].rows_written, out[c.source_table].columns_written) == (len(pdf), pdf.shape[1])


def test_export_csv_values_are_plain_text(spark):
    src = data_dir("sf0.001")
    back = runs.export_csv(spark, src)
    pdf = pd.read_parquet(f"{src}/tb_drug_exposure.parquet")
    assert back.columns == list(pdf.columns) and back.count() == len(pdf)
    ids = {r.drug_exposure_id for r in back.select("drug_exposure_id").collect()}
    assert ids == {str(int(v)) if not pd.isna(v) else None for v in pdf["drug_exposure_id"]}
    ts = back.where(F.col("extracted_at").isNotNull()).first().extracted_at
    assert re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{6}", ts)


def test_write_cdm_parquet_pads_to_full_width(spark):
    out = {r.table_name: r for r in runs.write_cdm_parquet(spark, data_dir("sf0.001")).collect()}
    audit = {r.table_name: r.rows_kept for r in runs.load_audit(spark, data_dir("sf0.001")).collect()}
    widths = {"person": 10, "observation_period": 5, "visit_occurrence": 17, "condition_occurrence": 16,
              "drug_exposure": 23, "care_site": 6, "location": 8, "measurement": 20}
    padded = {"person": 0, "observation_period": 0, "visit_occurrence": 10, "condition_occurrence": 10,
              "drug_exposure": 15, "care_site": 1, "location": 3, "measurement": 13}
    for t, r in out.items():
        assert (r.rows_written, r.columns_written, r.null_only_columns) == (audit[t], widths[t], padded[t])


def test_pad_keeps_source_end_date_out_of_the_padded_datetime(spark):
    out = runs.pad_cdm_columns(spark, data_dir("sf0.001"))
    assert len(out.columns) == 23
    assert out.where(F.col("drug_exposure_end_datetime").isNotNull()).count() == 0
    assert dict(out.dtypes)["quantity"] == "decimal(38,10)"
    full = CONTRACTS["drug_exposure"].full_schema()
    assert [(f.name, f.dataType) for f in out.schema.fields] == [(f.name, f.dataType) for f in full.fields]


def test_describe_schema_lists_53_columns_34_required(spark):
    rows = runs.describe_schema(spark, data_dir("sf0.001")).collect()
    assert len(rows) == 53 and sum(r.required for r in rows) == 34
    per = Counter(r.table_name for r in rows if r.required)
    assert per == {"person": 5, "observation_period": 5, "visit_occurrence": 6, "condition_occurrence": 5,
                   "drug_exposure": 6, "care_site": 1, "location": 1, "measurement": 5}
    types = {(r.table_name, r.column_name): r.data_type for r in rows}
    assert types[("person", "gender_source_value")] == "string"
    assert types[("person", "birth_datetime")] == "timestamp"


def test_validation_fails_a_load_before_reading_data(spark):
    rows = runs.validate_source_schemas(spark, data_dir("sf0.001")).collect()
    assert len(rows) == 53 and all(r.found and r.convertible for r in rows)
    broken = tempfile.mkdtemp(dir="/tmp") + "/tb_location.parquet"
    spark.createDataFrame([(1.5, "x")], "location_id double, city string").write.parquet(broken)
    with pytest.raises(ContractError):
        L.load_table(spark, CONTRACTS["location"], broken, sinks.FolderTarget(tempfile.mkdtemp(dir="/tmp")))
    checked = L.validate_source_schemas(spark, {**source_paths(data_dir("sf0.001")), "location": broken})
    loc = {r.column_name: r for r in checked.where("table_name = 'tb_location'").collect()}
    assert loc["location_id"].found and not loc["location_id"].convertible
    assert not loc["state"].found and loc["state"].source_type is None


def test_preview_is_repeatable_top_five(spark):
    src = data_dir("odd")
    a = [tuple(r) for r in runs.preview_rows(spark, src).collect()]
    con = duck(src)
    cols = ", ".join(f"{c} ASC NULLS FIRST" for c in CONTRACTS["measurement"].columns)
    expected = con.execute(f"SELECT * FROM ({CONFORMED_SQL['measurement']}) ORDER BY {cols} LIMIT 5").fetchall()
    assert a == [tuple(r) for r in expected]


def test_continue_on_error_keeps_going_after_a_bad_table(spark):
    src = data_dir("sf0.001")
    pairs = [("location", source_paths(src)["location"]), ("person", "/nonexistent/tb_person.parquet"),
             ("measurement", source_paths(src)["measurement"])]
    out = L.load_tables(spark, pairs, sinks.FolderTarget(tempfile.mkdtemp(dir="/tmp")), on_error="continue")
    assert [r.status for r in out.collect()] == ["loaded", "failed", "loaded"]
    with pytest.raises(Exception):
        L.load_tables(spark, pairs, sinks.FolderTarget(tempfile.mkdtemp(dir="/tmp")))


def test_reports_over_loaded_tables_match_reports_over_raw_extracts(spark):
    from cdmlake.analytics import conditions, drugs
    src = data_dir("odd")
    root = tempfile.mkdtemp(prefix="cdm-", dir="/tmp") + "/cdm"
    L.write_cdm_parquet(spark, source_paths(src), root)
    loaded, raw = runs.Loaded(spark, root), runs.Conformed(spark, src)
    assert rows_of(drugs.drug_era(loaded.drug_exposure)) == rows_of(drugs.drug_era(raw.drug_exposure))
    assert rows_of(conditions.condition_prevalence_by_year(loaded.condition_occurrence, loaded.observation_period)) \
        == rows_of(conditions.condition_prevalence_by_year(raw.condition_occurrence, raw.observation_period))


def test_audit_of_empty_and_all_failing_sources(spark):
    src = data_dir("sf0.001")
    schema = spark.read.parquet(f"{src}/tb_location.parquet").schema
    empty = tempfile.mkdtemp(dir="/tmp") + "/tb_location.parquet"
    spark.createDataFrame([], schema).write.parquet(empty)
    failing = tempfile.mkdtemp(dir="/tmp") + "/tb_location.parquet"
    spark.read.parquet(f"{src}/tb_location.parquet").withColumn(
        "location_id", F.lit(None).cast("bigint")).write.parquet(failing)
    n = spark.read.parquet(failing).count()
    for path, expected in ((empty, (0, 0, 0)), (failing, (n, 0, n))):
        audit = L.audit_loads(spark, {**source_paths(src), "location": path}, (CONTRACTS["location"],)).first()
        assert (audit.rows_read, audit.rows_kept, audit.rows_dropped) == expected
        result = L.load_table(spark, CONTRACTS["location"], path, sinks.FolderTarget(tempfile.mkdtemp(dir="/tmp")))
        assert (result.rows_read, result.rows_kept, result.rows_dropped) == expected


@pytest.mark.parametrize("left", ["unfinished", "finished"])
def test_resume_after_a_stop_while_a_marker_is_written(spark, left):
    src, root = data_dir("sf0.001"), tempfile.mkdtemp(prefix="resume-", dir="/tmp")
    markers = f"{root}/_committed/location"
    if left == "unfinished":
        os.makedirs(f"{markers}/_temporary/0")
        os.makedirs(f"{markers}/stopped/_temporary/0")
    else:
        recovery.resume_interrupted_load(spark, src, target_root=root)
        for folder, _, files in os.walk(markers):
            for name in files:
                if "_SUCCESS" in name:
                    os.remove(f"{folder}/{name}")
    out = {r.table_name: r.rows_in_target for r in recovery.resume_interrupted_load(spark, src, target_root=root).collect()}
    assert out == {r.table_name: r.rows_kept for r in runs.load_audit(spark, src).collect()}


def test_upsert_after_a_stop_while_its_first_marker_is_written(spark):
    root = tempfile.mkdtemp(prefix="upsert-", dir="/tmp")
    os.makedirs(f"{root}/_versions/stopped/_temporary/0")
    rows = recovery.conformed_with_extract_time(spark.read.parquet(f"{data_dir('sf0.001')}/tb_measurement.parquet"))
    assert recovery.upsert(spark, root, rows).count() == rows.select("measurement_id").distinct().count()


def test_incremental_load_remembers_cutoffs_by_value(spark):
    src = f"{data_dir('sf0.001')}/tb_measurement.parquet"
    root = tempfile.mkdtemp(prefix="incr-", dir="/tmp")
    expected = rows_of(runs.conformed_table(spark, data_dir("sf0.001"), "measurement"))
    early = recovery.incremental_load(spark, src, ["2018-01-01 00:00:00"], root).count()
    assert 0 < early < sum(expected.values())
    assert rows_of(recovery.incremental_load(spark, src, ["2030-01-01 00:00:00"], root)) == expected
    for cutoff in ("2018-01-01 00:00:00", "2030-01-01 00:00:00"):
        assert rows_of(recovery.incremental_load(spark, src, [cutoff], root)) == expected
