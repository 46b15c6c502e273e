"""The consistent copy of all tables, against repairing them row by row."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tests.conftest import data_dir, rows_of

from cdmlake import runs
from cdmlake.jobs.recovery import LATEST_ORDER
from cdmlake.jobs.snapshot import REFERENCES, consistent_snapshot
from cdmlake.operators.conform import field_column, required_present
from cdmlake.plans.tables import LOAD_ORDER
from cdmlake.quality import integrity
from cdmlake.sources.sinks import FolderTarget


def repaired(raw):
    """The rows of every table after repair, and its counts, by going through rows in plain Python."""
    lowest = lambda values: tuple((v is not None, v.encode() if isinstance(v, str) else v) if v is not None else (False,) for v in values)
    kept, counts = {}, {}
    for c in LOAD_ORDER:
        df = raw[c.table]
        time = [F.col("extracted_at")] if "extracted_at" in df.columns else []
        rows = df.select(*(field_column(df, f) for f in c.fields), *time).where(required_present(c)).collect()
        order = LATEST_ORDER if c.table == "measurement" else ["extracted_at"] * len(time) + c.columns
        groups = defaultdict(list)
        for r in rows:
            groups[r[c.key]].append(r)
        table = [{k: v for k, v in max(g, key=lambda r: lowest(r[x] for x in order)).asDict().items() if k in c.columns} for g in groups.values()]
        unique = len(table)
        if c.table != "person" and "person_id" in c.columns:
            persons = {r["person_id"] for r in kept["person"]}
            table = [r for r in table if r["person_id"] in persons]
        cleared = 0
        if c.table in REFERENCES:
            column, parent = REFERENCES[c.table]
            keys = (column, "person_id") if parent == "visit_occurrence" else (column,)
            parents = {tuple(r[k] for k in keys) for r in kept[parent]}
            for r in table:
                if r[column] is not None and tuple(r[k] for k in keys) not in parents:
                    r[column], cleared = None, cleared + 1
        kept[c.table] = table
        counts[c.table] = (len(rows), len(rows) - unique, unique - len(table), cleared, len(table))
    return kept, counts


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_tables_equal_a_repair_row_by_row(spark, folder, tmp_path):
    raw = {c.table: spark.read.parquet(f"{data_dir(folder)}/{c.source_table}.parquet") for c in LOAD_ORDER}
    target = FolderTarget(str(tmp_path))
    counts = consistent_snapshot(spark, raw, target)
    kept, expected = repaired(raw)
    assert {r.table_name: tuple(r)[1:] for r in counts.collect()} == expected
    for c in LOAD_ORDER:
        written = target.read(spark, c.table)
        assert written.columns == c.columns
        assert rows_of(written) == Counter(tuple(r[k] for k in c.columns) for r in kept[c.table])


def test_checks_find_nothing_in_the_copy(spark, tmp_path):
    raw = {c.table: spark.read.parquet(f"{data_dir('sf0.01')}/{c.source_table}.parquet") for c in LOAD_ORDER}
    consistent_snapshot(spark, raw, FolderTarget(str(tmp_path)))
    t = runs.Loaded(spark, str(tmp_path))
    events = {name: getattr(t, name) for name in ("condition_occurrence", "drug_exposure", "measurement")}
    assert integrity.duplicate_ids({c.table: getattr(t, c.table) for c in LOAD_ORDER}).count() == 0
    assert integrity.care_site_unknown_location(t.care_site, t.location).count() == 0
    assert integrity.visit_unknown_care_site(t.visit_occurrence, t.care_site).count() == 0
    persons = integrity.orphan_person_refs(t.person, {"observation_period": t.observation_period, "visit_occurrence": t.visit_occurrence, **events})
    for found in (persons, integrity.orphan_visit_refs(t.visit_occurrence, events)):
        assert not any(value for row in found.collect() for name, value in row.asDict().items() if name.startswith(("orphan", "missing", "other")))
