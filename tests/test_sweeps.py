"""Interval sweeps against plain-Python versions, on rows with one hot person."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from cdmlake.analytics import conditions, drugs, observation, visits

DAY0 = dt.date(2020, 1, 1)


def _spans(seed: int, hot_share: float = 1 / 3, n: int = 3000):
    """Made-up (person, concept, start, end) spans; person 1 holds about a third of them."""
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        person = 1 if rnd.random() < hot_share else rnd.randint(2, 60)
        concept = rnd.randint(1, 5)
        start = DAY0 + dt.timedelta(days=rnd.randint(0, 700))
        length = rnd.choice([0, 0, 1, 3, 10, 40, -2])  # -2: an end before its start
        rows.append((person, concept, start, start + dt.timedelta(days=length)))
    rows += rows[:50]  # exact repeats
    return rows


def _chain(spans, max_gap):
    """Group (start, end) spans, sorted by start, joining while start <= latest end + max_gap."""
    groups = []
    for s, e in sorted(spans):
        if groups and (s - groups[-1]["end"]).days <= max_gap:
            g = groups[-1]
            g["end"] = max(g["end"], e)
            g["spans"].append((s, e))
        else:
            groups.append({"start": s, "end": e, "spans": [(s, e)]})
    return groups


def brute_drug_era(rows):
    by_key = {}
    for p, c, s, e in rows:
        by_key.setdefault((p, c), []).append((s, max(s, e)))
    out = Counter()
    for (p, c), spans in by_key.items():
        for g in _chain(spans, 30):
            covered = set()
            for s, e in g["spans"]:
                covered.update(s + dt.timedelta(days=i) for i in range((e - s).days + 1))
            gap = (g["end"] - g["start"]).days + 1 - len(covered)
            out[(p, c, g["start"], g["end"], len(g["spans"]), gap)] += 1
    return out


def test_drug_era_matches_plain_python(spark):
    rows = _spans(1)
    df = spark.createDataFrame(rows, "person_id int, drug_concept_id int, drug_exposure_start_date date, "
                                     "drug_exposure_end_date date")
    got = Counter(tuple(r) for r in drugs.drug_era(df).collect())
    assert got == brute_drug_era(rows)


def test_condition_era_matches_plain_python(spark):
    rows = [(p, c, s) for p, c, s, _ in _spans(2)]
    df = spark.createDataFrame(rows, "person_id int, condition_concept_id int, condition_start_date date")
    by_key = {}
    for p, c, s in rows:
        by_key.setdefault((p, c), []).append((s, s))
    expected = Counter((p, c, g["start"], g["end"], len(g["spans"]))
                       for (p, c), spans in by_key.items() for g in _chain(spans, 30))
    assert Counter(tuple(r) for r in conditions.condition_era(df).collect()) == expected


def test_merged_stays_and_periods_match_plain_python(spark):
    rows = [(i, p, s, e) for i, (p, _, s, e) in enumerate(_spans(3))]
    vdf = spark.createDataFrame(rows, "visit_occurrence_id int, person_id int, visit_start_date date, "
                                      "visit_end_date date")
    by_person = {}
    for i, p, s, e in rows:
        if e >= s:
            by_person.setdefault(p, []).append((s, e, i))
    expected = Counter()
    for p, spans in by_person.items():
        groups = _chain([(s, e) for s, e, _ in spans], 1)
        for g in groups:
            ids = {i for s, e, i in spans if g["start"] <= s <= g["end"]}
            expected[(p, g["start"], g["end"], len(ids), len(g["spans"]))] += 1
    assert Counter(tuple(r) for r in visits.merge_overlapping_visits(vdf).collect()) == expected

    pdf = vdf.selectExpr("visit_occurrence_id AS observation_period_id", "person_id",
                         "visit_start_date AS observation_period_start_date",
                         "visit_end_date AS observation_period_end_date")
    merged = Counter(tuple(r) for r in observation.merged_periods(pdf).collect())
    assert merged == Counter((p, s, e, n) for p, s, e, _, n in expected.elements())


def test_concurrent_drugs_match_day_by_day_count(spark):
    rows = _spans(4)
    df = spark.createDataFrame(rows, "person_id int, drug_concept_id int, drug_exposure_start_date date, "
                                     "drug_exposure_end_date date")
    per_day = {}
    for p, c, s, e in rows:
        for i in range((max(s, e) - s).days + 1):
            per_day.setdefault((p, s + dt.timedelta(days=i)), set()).add(c)
    best = {}
    for (p, d), cs in per_day.items():
        if p not in best or (len(cs), -d.toordinal()) > (best[p][0], -best[p][1].toordinal()):
            best[p] = (len(cs), d)
    got = {r.person_id: (r.max_concurrent, r.first_day) for r in drugs.concurrent_drugs_per_person(df).collect()}
    assert got == best
