"""Matched controls for a case-control study.

Matching runs in rounds of proposals and refusals. Every free person proposes to one open
place of a case that it fits; a place takes one of the persons who propose to it. Places are
numbered by date, so those that a person fits are ranges of numbers, found from counts per
day: no list of all pairs of cases and controls is ever made. Each round fills a place as long as any
free person fits one, and the number of rounds grows slowly with the number of persons.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdmlake.analytics.observation import merged_periods
from cdmlake.operators.frames import union_all
from cdmlake.session import checkpoint_root, ship_with_tasks

ship_with_tasks(__name__)

LIKE = ["gender_concept_id", "year_of_birth"]  # what a control shares with its case


def consistent_persons(person: DataFrame) -> DataFrame:
    """One row per person whose rows all agree on what is matched."""
    bounds = [f(c).alias(f"{f.__name__}_{c}") for c in LIKE for f in (F.min, F.max)]
    return person.groupBy("person_id").agg(*bounds) \
        .where(" and ".join(f"min_{c} = max_{c}" for c in LIKE)).select("person_id", *(F.col(f"min_{c}").alias(c) for c in LIKE))


def open_before(days: pd.DataFrame) -> pd.DataFrame:
    """Places open before each day, from the first open day to the day after the last, for one group of like persons."""
    first = int(days["day"].min())
    counts = np.zeros(int(days["day"].max()) - first + 1, np.int64)
    counts[days["day"].to_numpy() - first] = days["n"]
    return days[LIKE].head(1).assign(first=first, before=[np.concatenate([[0], counts.cumsum()])])


def proposals(people: DataFrame, places: DataFrame, turn: int) -> DataFrame:
    """Persons who fit an open place, each with the number of one that it fits.

    ``people`` has spans, disjoint ranges of days [since, until) in which the person can be a control.
    """
    def upto(day):
        return F.get("before", F.least(F.greatest(day - F.col("first"), F.lit(0)), F.size("before") - 1))

    fits = F.transform("spans", lambda s: F.struct(upto(s["since"]).alias("low"), (upto(s["until"]) - upto(s["since"])).alias("n")))
    known = people.join(places, LIKE).select(*people.columns, fits.alias("fits")) \
        .withColumn("total", F.aggregate("fits", F.lit(0).cast("long"), lambda n, f: n + f["n"])).where("total > 0")
    # Of all the places in reach, in order, the one at a place drawn by hash.
    start = F.struct(F.pmod(F.xxhash64("person_id", F.lit(turn)), F.col("total")).alias("left"), F.lit(None).cast("long").alias("number"))
    drawn = F.aggregate("fits", start, lambda at, f: F.struct(
        (at["left"] - f["n"]).alias("left"),
        F.coalesce(at["number"], F.when(at["left"] < f["n"], f["low"] + at["left"])).alias("number")))
    return known.select(*people.columns, drawn["number"].alias("number"))


def match(slots: DataFrame, people: DataFrame) -> DataFrame:
    """Fill slots (case_id, place, day and LIKE) with people (person_id, spans and LIKE), until no free person fits an open one.

    Returns case_id and person_id; nobody fills two slots.
    """
    found, turn = [], 0
    slots, people = slots.checkpoint(), people.checkpoint()
    while True:
        places = slots.groupBy(*LIKE, "day").agg(F.count("*").alias("n")).groupBy(*LIKE).applyInPandas(
            open_before, "gender_concept_id int, year_of_birth int, first int, before array<long>").checkpoint()
        proposed = proposals(people, places, turn).checkpoint()
        if proposed.isEmpty():
            return union_all(found) if found else slots.select("case_id", F.col("case_id").alias("person_id")).limit(0)
        taken = proposed.groupBy(*LIKE, "number").agg(F.min_by("person_id", F.xxhash64("person_id", F.lit(-1 - turn))).alias("person_id"))
        order = F.row_number().over(Window.partitionBy(*LIKE, "day").orderBy("case_id", "place")) - 1
        numbered = slots.withColumn("order", order).join(places, LIKE) \
            .select(*LIKE, "case_id", "place", (F.get("before", F.col("day") - F.col("first")) + F.col("order")).alias("number"))
        filled = numbered.join(taken, [*LIKE, "number"]).select("case_id", "place", "person_id").checkpoint()
        found.append(filled.select("case_id", "person_id"))
        slots = slots.join(filled, ["case_id", "place"], "left_anti").checkpoint()
        people = proposed.drop("number").join(filled, "person_id", "left_anti").checkpoint()
        turn += 1


def matched_controls(person: DataFrame, conditions: DataFrame, periods: DataFrame, condition: int, controls: int) -> DataFrame:
    """Persons newly diagnosed with ``condition``, each with up to ``controls`` like persons who did not have it by then.

    A case is a person under observation on its index date, the day of its first diagnosis. Its controls share its gender and
    year of birth, are under observation on that day and have no diagnosis of the condition up to it; later cases can be
    controls. Nobody is a control of two cases, and a case gets fewer only if everybody else who fits is taken. Persons
    whose rows disagree on gender or year of birth are left out. Equal input gives equal matches.

    Returns case_id, index_date, gender_concept_id, year_of_birth and controls, person ids in order.
    """
    checkpoint_root(person.sparkSession)
    people = consistent_persons(person)
    first = conditions.where(F.col("condition_concept_id") == condition).groupBy("person_id").agg(F.min("condition_start_date").alias("index_date"))
    observed = merged_periods(periods).join(first, "person_id", "left").checkpoint()
    cases = observed.where("index_date between period_start and period_end").join(people, "person_id") \
        .select(F.col("person_id").alias("case_id"), "index_date", *LIKE).checkpoint()
    span = F.struct(F.unix_date("period_start").alias("since"), F.unix_date(F.least(F.date_add("period_end", 1), "index_date")).alias("until"))
    free = observed.select("person_id", span.alias("span")).where("span.since < span.until") \
        .groupBy("person_id").agg(F.collect_list("span").alias("spans")).join(people, "person_id")
    slots = cases.select("case_id", F.unix_date("index_date").alias("day"), *LIKE, F.explode(F.sequence(F.lit(1), F.lit(controls))).alias("place"))
    chosen = match(slots, free).groupBy("case_id").agg(F.array_sort(F.collect_list("person_id")).alias("controls"))
    return cases.join(chosen, "case_id", "left").withColumn("controls", F.coalesce("controls", F.array().cast("array<int>")))
