"""Diagnoses: prevalence, incidence, top concepts, co-occurrence, cohorts and eras."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdmlake.analytics.observation import merged_periods, observed_persons_by_year
from cdmlake.operators.intervals import GROUP, chain
from cdmlake.operators.joins import broadcast_if_small, year_dimension
from cdmlake.operators.pairs import pair_counts


def _per_1000(num: str) -> F.Column:
    return F.when(F.col("observed_persons") > 0, 1000.0 * F.col(num) / F.col("observed_persons"))


def condition_prevalence_by_year(conditions: DataFrame, periods: DataFrame) -> DataFrame:
    """Records and persons per concept and year, per 1000 persons observed that year."""
    records = conditions.groupBy("condition_concept_id", F.year("condition_start_date").alias("year")).agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("person_id").alias("persons"))
    observed = year_dimension(observed_persons_by_year(periods))
    return records.join(observed, "year", "left").select(
        "condition_concept_id", "year", "records", "persons",
        F.coalesce("observed_persons", F.lit(0)).alias("observed_persons"),
    ).withColumn("per_1000", _per_1000("persons"))


def condition_incidence_by_year(conditions: DataFrame, periods: DataFrame) -> DataFrame:
    """New cases per concept and year: persons whose first diagnosis falls in the year.

    A first diagnosis counts as observed when a merged period of the person
    covers its date; merged periods are disjoint, so it matches at most one.
    """
    first = conditions.groupBy("person_id", "condition_concept_id").agg(
        F.min("condition_start_date").alias("first_date"))
    merged = merged_periods(periods)
    covered = first.join(merged, "person_id").where(
        F.col("first_date").between(F.col("period_start"), F.col("period_end"))
    ).select("person_id", "condition_concept_id", F.lit(True).alias("observed"))
    flagged = first.join(covered, ["person_id", "condition_concept_id"], "left")
    cases = flagged.groupBy("condition_concept_id", F.year("first_date").alias("year")).agg(
        F.count(F.lit(1)).alias("new_cases"), F.count_if(F.col("observed")).alias("new_cases_observed"))
    observed = year_dimension(observed_persons_by_year(periods))
    return cases.join(observed, "year", "left").select(
        "condition_concept_id", "year", "new_cases", "new_cases_observed",
        F.coalesce("observed_persons", F.lit(0)).alias("observed_persons"),
    ).withColumn("per_1000", _per_1000("new_cases_observed"))


def top_conditions(conditions: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` concepts diagnosed in the most persons; ties by records, then concept id."""
    per = conditions.groupBy("condition_concept_id").agg(
        F.countDistinct("person_id").alias("persons"), F.count(F.lit(1)).alias("records"))
    order = [F.col("persons").desc(), F.col("records").desc(), F.col("condition_concept_id").asc()]
    top = per.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "condition_concept_id", "persons", "records")


def condition_cooccurrence(conditions: DataFrame, min_persons: int = 5) -> DataFrame:
    """Pairs of concepts held by at least ``min_persons`` of the same persons."""
    pairs = pair_counts(conditions, "person_id", "condition_concept_id", min_persons)
    per_concept = conditions.groupBy("condition_concept_id").agg(
        F.countDistinct("person_id").alias("n"))
    dim = broadcast_if_small(per_concept)
    a = dim.select(F.col("condition_concept_id").cast("long").alias("item_a"), F.col("n").alias("persons_a"))
    b = dim.select(F.col("condition_concept_id").cast("long").alias("item_b"), F.col("n").alias("persons_b"))
    return pairs.join(a, "item_a").join(b, "item_b").select(
        F.col("item_a").cast("int").alias("concept_a"), F.col("item_b").cast("int").alias("concept_b"),
        F.col("together").alias("persons"), "persons_a", "persons_b")


def condition_then_drug_cohort(conditions: DataFrame, drugs: DataFrame, concept: int = 2000001,
                               window_days: int = 30) -> DataFrame:
    """Persons whose first diagnosis of ``concept`` is followed by a drug start within the window.

    Drug records are reduced to distinct (person, concept, start day) before
    the join, so even a person holding a large share of all records brings at
    most one row per concept and day; the other side has one row per person.
    """
    index = conditions.where(F.col("condition_concept_id") == concept).groupBy("person_id").agg(
        F.min("condition_start_date").alias("index_date"))
    starts = drugs.select("person_id", "drug_concept_id", "drug_exposure_start_date").distinct()
    hits = starts.join(index, "person_id").where(
        (F.col("drug_exposure_start_date") >= F.col("index_date"))
        & (F.col("drug_exposure_start_date") <= F.date_add("index_date", window_days)))
    return hits.groupBy("person_id", "index_date").agg(
        F.min("drug_exposure_start_date").alias("first_drug_date"),
        F.countDistinct("drug_concept_id").alias("drug_concepts"))


def condition_era(conditions: DataFrame, persistence_days: int = 30) -> DataFrame:
    """Eras of one concept per person: diagnoses chained while within ``persistence_days``."""
    days = conditions.select("person_id", "condition_concept_id",
                             F.col("condition_start_date").alias("start"),
                             F.col("condition_start_date").alias("end"))
    chained = chain(days, ["person_id", "condition_concept_id"], "start", "end", persistence_days,
                    [F.count(F.lit(1)).alias("n")])
    return chained.groupBy("person_id", "condition_concept_id", GROUP).agg(
        F.min("start").alias("condition_era_start_date"), F.max("end").alias("condition_era_end_date"),
        F.sum("n").alias("condition_occurrence_count")).drop(GROUP)
