"""Visits assigned to records that name none, against going through every visit of the person."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tests.conftest import data_dir, rows_of

from cdmlake import runs
from cdmlake.jobs.missing_visits import assign_visits
from cdmlake.operators.time_index import day_blocks, interval_blocks
from cdmlake.plans.tables import EVENT_DATES
from cdmlake.sources.sinks import FolderTarget

EPOCH = dt.date(1970, 1, 1)
TABLES = ("condition_occurrence", "drug_exposure", "measurement")


def expected(tables, visits):
    own = defaultdict(set)
    for v in visits:
        own[v.person_id].add((v.visit_start_date, v.visit_end_date, v.visit_occurrence_id))
    out = Counter()
    for name, rows in tables.items():
        for r in (r for r in rows if r.visit_occurrence_id is None):
            day = r[EVENT_DATES[name]]
            fits = [((end - start).days, -start.toordinal(), visit) for start, end, visit in own[r.person_id] if start <= day <= end]
            out[name, r[0], r.person_id, day, min(fits)[2] if fits else None, len({f[2] for f in fits})] += 1
    return out


def test_every_interval_meets_each_of_its_days_once(spark):
    rng, rows = random.Random(5), []
    for _ in range(300):
        start = EPOCH + dt.timedelta(days=rng.randint(-900, 900))
        rows.append((start, start + dt.timedelta(days=rng.choice([0, 1, 5, 40, 700, -3]))))
    out = spark.createDataFrame(rows, "a date, b date").select("a", "b", interval_blocks("a", "b").alias("blocks")).collect()
    for r in out:
        days = [d for level, block in r.blocks for d in range(block << level, (block + 1) << level)]
        assert sorted(days) == list(range((r.a - EPOCH).days, (r.b - EPOCH).days + 1))
    levels = spark.createDataFrame(rows[:1], "a date, b date").select(day_blocks("a", [0, 3]).alias("at")).first()
    day = (rows[0][0] - EPOCH).days
    assert [tuple(x) for x in levels["at"]] == [(0, day), (3, day >> 3)]


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_assigned_visits_equal_going_through_all(spark, folder):
    t = runs.Conformed(spark, data_dir(folder))
    tables = {name: getattr(t, name).collect() for name in TABLES}
    assert rows_of(runs.assign_missing_visits(spark, data_dir(folder))) == expected(tables, t.visit_occurrence.collect())


def test_a_busy_person_with_overlapping_stays(spark, tmp_path):
    t, rng = runs.Conformed(spark, data_dir("sf0.001")), random.Random(1)
    visits = []
    for i in range(3000):
        start = dt.date(2019, 1, 1) + dt.timedelta(days=rng.randint(0, 400))
        visits.append((i // 2, 1, start, start + dt.timedelta(days=rng.choice([0, 0, 2, 30, 300, -1]))))
    visits = spark.createDataFrame(visits, "visit_occurrence_id int, person_id int, visit_start_date date, visit_end_date date")
    measurements = t.measurement.withColumn("person_id", F.lit(1)).withColumn("visit_occurrence_id", F.when(F.col("measurement_id") % 3 == 0, 7)) \
        .withColumn("measurement_date", F.date_add(F.lit(dt.date(2019, 1, 1)), (F.col("measurement_id") % 800).cast("int")))
    target = FolderTarget(str(tmp_path))
    found = assign_visits({"measurement": measurements}, visits, target)
    answers = rows_of(found)
    assert answers == expected({"measurement": measurements.collect()}, visits.collect())
    written = target.read(spark, "measurement")
    assert written.columns == measurements.columns
    assert rows_of(written.drop("visit_occurrence_id")) == rows_of(measurements.drop("visit_occurrence_id"))
    named = Counter(r.visit_occurrence_id for r in measurements.collect() if r.visit_occurrence_id is not None)
    named.update(visit for (*_, visit, _n), times in answers.items() for _ in range(times))
    assert Counter(r.visit_occurrence_id for r in written.collect()) == named
    assert assign_visits({"measurement": measurements}, visits.limit(0), FolderTarget(str(tmp_path / "none"))) \
        .where("visit_occurrence_id is not null or candidates > 0").count() == 0
