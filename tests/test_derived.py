"""Records and signals derived from others, and loads into a target of the caller's choice."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pytest
from tests.conftest import data_dir, rows_of

from cdmlake import runs
from cdmlake.jobs.derived import conditions_from_measurements
from cdmlake.sources import sinks


def test_only_mapped_results_become_conditions(spark):
    day = dt.date(2020, 1, 2)
    latest = spark.createDataFrame(
        [(1, 7, 30, 45, day, 34, None), (2, 7, 30, 46, day, 34, 5), (3, 8, 30, None, day, 34, 5), (4, 8, 31, 45, day, 34, 5)],
        "measurement_id int, person_id int, measurement_concept_id int, value_as_concept_id int, measurement_date date, "
        "measurement_type_concept_id int, visit_occurrence_id int")
    mapping = spark.createDataFrame([(30, 45, 200), (30, 45, 200), (30, 45, 201), (30, None, 202), (31, 45, 2**40), (None, 46, 203)],
                                    "measurement_concept_id long, value_as_concept_id long, condition_concept_id long")
    existing = spark.createDataFrame([(5,), (-3,)], "condition_occurrence_id int")
    rows = conditions_from_measurements(latest, mapping, existing).collect()
    assert sorted((r.measurement_id, r.condition_concept_id, r.person_id, r.condition_start_date) for r in rows) == [
        (1, 200, 7, day), (1, 201, 7, day)]
    assert len({r.condition_occurrence_id for r in rows}) == 2 and all(r.condition_occurrence_id < -3 for r in rows)


def test_corrected_results_count_once(spark):
    found = runs.load_condition_from_measurement(spark, data_dir("odd"))
    assert found.count() == found.select("measurement_id", "condition_concept_id").distinct().count() > 0
    ids = runs.conformed_table(spark, data_dir("odd"), "condition_occurrence").select("condition_occurrence_id")
    assert found.join(ids, "condition_occurrence_id").count() == 0
    assert found.select("condition_occurrence_id").distinct().count() == found.count()


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_recovered_drugs_follow_equal_texts(spark, folder):
    raw = spark.read.parquet(f"{data_dir(folder)}/tb_drug_exposure.parquet").collect()
    key = lambda r: re.sub(r"[ \t-\r]+", " ", (r.drug_source_value or "").lower()).strip(" ")
    coded = defaultdict(Counter)
    for r in raw:
        if r.drug_concept_id is not None and abs(r.drug_concept_id) < 2**31:
            coded[key(r)][r.drug_concept_id] += 1
    meant = {k: c.most_common(1)[0][0] for k, c in coded.items() if k and 100 * max(c.values()) >= 95 * sum(c.values())}
    fits = lambda v: v is not None and abs(v) < 2**31
    possible = Counter((r.drug_exposure_id, meant[key(r)]) for r in raw
                       if r.drug_concept_id is None and key(r) in meant and fits(r.drug_exposure_id) and fits(r.person_id)
                       and r.drug_exposure_start_date and r.drug_exposure_end_datetime
                       and re.fullmatch(r"[ \t-\r]*\d+(\.\d*)?[ \t-\r]*", r.drug_type_concept_id or ""))
    found = runs.recover_uncoded_drugs(spark, data_dir(folder))
    assert found.columns == runs.conformed_table(spark, data_dir(folder), "drug_exposure").columns
    got = Counter((r.drug_exposure_id, r.drug_concept_id) for r in found.collect())
    assert got and got == possible


def test_safety_signals_equal_a_plain_count(spark):
    t = runs.Conformed(spark, data_dir("sf0.001"))
    onset, starts = {}, defaultdict(set)
    for r in t.condition_occurrence.collect():
        k = r.person_id, r.condition_concept_id
        onset[k] = min(onset.get(k, r.condition_start_date), r.condition_start_date)
    for r in t.drug_exposure.collect():
        starts[r.person_id].add((r.drug_concept_id, r.drug_exposure_start_date))
    reports = {(p, d, c) for (p, c), day in onset.items() for d, start in starts[p] if 1 <= (day - start).days <= 30}
    both, drug, condition = (Counter(x) for x in (((d, c) for _, d, c in reports), (d for _, d, _ in reports), (c for *_, c in reports)))
    expected = Counter()
    for (d, c), a in both.items():
        prr = low = None
        if condition[c] > a:
            rest, others = condition[c] - a, len(reports) - drug[d]
            prr = a / drug[d] / (rest / others)
            low = round(math.exp(math.log(prr) - 1.96 * math.sqrt(1 / a - 1 / drug[d] + 1 / rest - 1 / others)), 6)
            prr = round(prr, 6)
        expected[d, c, a, drug[d], condition[c], prr, low] += 1
    assert expected and rows_of(runs.drug_condition_safety_signals(spark, data_dir("sf0.001"))) == expected


def test_selected_tables_add_to_the_target(spark, tmp_path):
    rows = {(r.run, r.table_name): r for r in runs.load_selected_tables(spark, data_dir("odd")).collect()}
    assert list(rows) == [(1, "person"), (1, "measurement"), (2, "measurement")]
    kept = runs.conformed_table(spark, data_dir("odd"), "measurement").count()
    assert [rows[k].target_rows for k in rows] == [rows[1, "person"].rows_kept, kept, 2 * kept]
    with pytest.raises(ValueError):
        runs.load_selected(spark, data_dir("odd"), sinks.FolderTarget(str(tmp_path / "none")), ["person", "people"])
    assert not (tmp_path / "none").exists()
