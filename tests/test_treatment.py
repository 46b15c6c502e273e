"""Pathways, persistence and self-controlled risks against plain Python, person by person."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from tests.conftest import data_dir

from cdmlake import runs


def tables(spark, folder):
    """Observed days, diagnoses by (person, condition) and drug starts by (person, drug)."""
    t = runs.Conformed(spark, data_dir(folder))
    observed, diagnosed, started = defaultdict(set), defaultdict(set), defaultdict(set)
    for r in t.observation_period.collect():
        first, last = r.observation_period_start_date.toordinal(), r.observation_period_end_date.toordinal()
        observed[r.person_id].update(range(first, last + 1))
    for r in t.condition_occurrence.collect():
        diagnosed[r.person_id, r.condition_concept_id].add(r.condition_start_date.toordinal())
    for r in t.drug_exposure.collect():
        started[r.person_id, r.drug_concept_id].add(r.drug_exposure_start_date.toordinal())
    return observed, diagnosed, started


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_pathways(spark, folder):
    observed, diagnosed, started = tables(spark, folder)
    drugs_of, expected, everyone = defaultdict(list), Counter(), Counter()
    for (person, drug), days in started.items():
        drugs_of[person].append((drug, days))
    for (person, condition), days in diagnosed.items():
        year = range(min(days), min(days) + 366)
        if not observed[person].issuperset(year):
            continue
        by_day = defaultdict(list)
        for drug, starts in drugs_of[person]:
            if inside := [d for d in starts if d in year]:
                by_day[min(inside)].append(drug)
        expected[condition, ">".join("+".join(map(str, sorted(by_day[d]))) for d in sorted(by_day))] += 1
        everyone[condition] += 1
    out = runs.treatment_pathways(spark, data_dir(folder)).collect()
    assert {(r.condition_concept_id, r.pathway): r.persons for r in out} == expected and len(out) == len(expected)
    assert all(r.share == pytest.approx(r.persons / everyone[r.condition_concept_id]) for r in out)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_persistence(spark, folder):
    eras, users = {}, defaultdict(list)
    for r in runs.drug_era(spark, data_dir(folder)).collect():
        key = r.person_id, r.drug_concept_id
        eras[key] = min(eras.get(key, (dt.date.max, None)), (r.drug_era_start_date, r.drug_era_end_date))
    periods = defaultdict(list)
    for r in runs.merge_observation_periods(spark, data_dir(folder)).collect():
        periods[r.person_id].append((r.period_start, r.period_end))
    for (person, drug), (start, end) in eras.items():
        for first, last in periods[person]:
            if first <= start <= last:
                users[drug].append(((min(end, last) - start).days + 1, end < last))
    expected = {}
    for drug, own in users.items():
        share = 1.0
        for day in sorted({t for t, stopped in own if stopped}):
            at_risk, stops = sum(t >= day for t, _ in own), own.count((day, True))
            share *= 1 - stops / at_risk
            expected[drug, day] = (at_risk, stops, pytest.approx(share))
    out = runs.drug_persistence_curves(spark, data_dir(folder)).collect()
    assert {(r.drug_concept_id, r.day): (r.at_risk, r.stopped, r.still_on) for r in out} == expected and len(out) == len(expected)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_self_controlled_risk(spark, folder):
    observed, diagnosed, started = tables(spark, folder)
    drugs_of, cases = defaultdict(list), defaultdict(list)
    for (person, drug), starts in started.items():
        risk = {s + i for s in starts for i in range(1, 31)} & observed[person]
        if 0 < len(risk) < len(observed[person]):
            drugs_of[person].append((drug, risk))
    for (person, condition), days in diagnosed.items():
        if events := days & observed[person]:
            for drug, risk in drugs_of[person]:
                cases[drug, condition].append((len(events), len(events & risk), len(risk) / (len(observed[person]) - len(risk))))
    out = {(r.drug_concept_id, r.condition_concept_id): r for r in runs.self_controlled_drug_risk(spark, data_dir(folder)).collect()}
    assert out.keys() == {pair for pair, own in cases.items() if any(e for _, e, _ in own)}
    for pair, r in out.items():
        own = cases[pair]
        assert (r.persons, r.events, r.risk_events) == (len(own), sum(n for n, _, _ in own), sum(e for _, e, _ in own))
        if r.events == r.risk_events:
            assert r.rate_ratio is None and r.rate_ratio_lower is None
            continue
        low, high = -50.0, 50.0
        for _ in range(100):
            middle = (low + high) / 2
            chances = [(n, 1 / (1 + math.exp(-middle) / odds)) for n, _, odds in own]
            low, high = (middle, high) if sum(n * p for n, p in chances) < r.risk_events else (low, middle)
        bound = low - 1.96 / math.sqrt(sum(n * p * (1 - p) for n, p in chances))
        assert (r.rate_ratio, r.rate_ratio_lower) == (pytest.approx(math.exp(low), rel=1e-8), pytest.approx(math.exp(bound), rel=1e-8))
