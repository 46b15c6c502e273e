"""Matched controls: every control fits, none is used twice, and cases are short only when nobody is left."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from tests.conftest import data_dir, rows_of

from cdmlake import runs
from cdmlake.analytics.matching import matched_controls

DAY = dt.date(2020, 1, 1)


def check(cases, person, conditions, periods, condition, wanted):
    kinds, spans, first = defaultdict(set), defaultdict(list), {}
    for r in person:
        kinds[r.person_id].add((r.gender_concept_id, r.year_of_birth))
    for r in periods:
        spans[r.person_id].append((r.observation_period_start_date, r.observation_period_end_date))
    for r in conditions:
        if r.condition_concept_id == condition:
            first[r.person_id] = min(first.get(r.person_id, r.condition_start_date), r.condition_start_date)
    kind = {p: next(iter(k)) for p, k in kinds.items() if len(k) == 1 and None not in next(iter(k))}
    seen = lambda p, day: any(a <= day <= b for a, b in spans[p])
    assert {(r.case_id, r.index_date, (r.gender_concept_id, r.year_of_birth)) for r in cases} == \
        {(p, day, kind[p]) for p, day in first.items() if p in kind and seen(p, day)}
    assert len(cases) == len({r.case_id for r in cases})
    used = [p for r in cases for p in r.controls]
    assert len(used) == len(set(used))
    free = defaultdict(list)
    for p, k in kind.items():
        if p not in set(used):
            free[k].append(p)
    for r in cases:
        fits = lambda p: p != r.case_id and seen(p, r.index_date) and not (p in first and first[p] <= r.index_date)
        assert r.controls == sorted(r.controls) and len(r.controls) <= wanted
        assert all(kind[p] == kind[r.case_id] and fits(p) for p in r.controls)
        assert len(r.controls) == wanted or not any(fits(p) for p in free[kind[r.case_id]])


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_controls_of_the_test_data(spark, folder):
    t = runs.Conformed(spark, data_dir(folder))
    cases = runs.matched_controls(spark, data_dir(folder))
    check(cases.collect(), t.person.collect(), t.condition_occurrence.collect(), t.observation_period.collect(), 2000005, 4)


@pytest.mark.parametrize("share_of_cases", [0.02, 0.3])
def test_one_crowded_year_of_birth(spark, share_of_cases):
    rng = random.Random(9)
    person = [(i, 1, 1900 if i % 3 else rng.randint(1940, 1950)) for i in range(2000)] + [(5, 1, 1901), (7, 1, 1900)]
    periods = []
    for i in range(2000):
        for _ in range(rng.randint(0, 3)):
            start = DAY + dt.timedelta(days=rng.randint(0, 300))
            periods.append((i, start, start + dt.timedelta(days=rng.choice([0, 20, 200, -5]))))
    sick = [(i, 8 if rng.random() < 0.9 else 9, DAY + dt.timedelta(days=rng.randint(0, 400))) for i in range(2000) if rng.random() < share_of_cases]
    frames = (spark.createDataFrame(person, "person_id int, gender_concept_id int, year_of_birth int"),
              spark.createDataFrame(sick + sick[:20], "person_id int, condition_concept_id int, condition_start_date date"),
              spark.createDataFrame(periods, "person_id int, observation_period_start_date date, observation_period_end_date date"))
    found = matched_controls(*frames, condition=8, controls=3)
    check(found.collect(), *(f.collect() for f in frames), 8, 3)
    assert rows_of(found) == rows_of(matched_controls(*frames, condition=8, controls=3))
    assert matched_controls(*frames, condition=10, controls=3).count() == 0
