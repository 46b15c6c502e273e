"""Who is in the data: demographics, per-person profiles and record volumes.

Every function takes conformed tables (the rows the loads keep) and returns an
aggregate. Counts of distinct persons use Spark's two-phase distinct
aggregation, which first combines by (group, person) across all tasks, so a
person or group holding a large share of the rows is spread, not gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def floor_to(col, step: int):
    """Round an int down to a multiple of ``step`` (-3 gives -10 for step 10)."""
    return (col - F.pmod(col, F.lit(step))).cast("int")


def person_demographics(person: DataFrame) -> DataFrame:
    """Persons and rows per gender concept and decade of birth."""
    return person.groupBy(
        "gender_concept_id", floor_to(F.col("year_of_birth"), 10).alias("birth_decade")
    ).agg(F.countDistinct("person_id").alias("persons"), F.count(F.lit(1)).alias("rows"))


def person_domain_summary(person: DataFrame, visits: DataFrame, conditions: DataFrame,
                          drugs: DataFrame, measurements: DataFrame) -> DataFrame:
    """One profile row per person found in any table.

    The five tables are stacked into one narrow frame and aggregated once: a
    single shuffle, with map-side combining, instead of four outer joins.
    """
    none = F.lit(None).cast("date")

    def part(df, in_person, v, c, d, m, first, last):
        return df.select(
            "person_id", F.lit(in_person).alias("in_person"),
            F.lit(v).alias("visits"), F.lit(c).alias("conditions"),
            F.lit(d).alias("drugs"), F.lit(m).alias("measurements"),
            first.alias("first_event_date"), last.alias("last_event_date"))

    stacked = (
        part(person, True, 0, 0, 0, 0, none, none)
        .unionByName(part(visits, False, 1, 0, 0, 0,
                          F.least("visit_start_date", "visit_end_date"),
                          F.greatest("visit_start_date", "visit_end_date")))
        .unionByName(part(conditions, False, 0, 1, 0, 0,
                          F.col("condition_start_date"), F.col("condition_start_date")))
        .unionByName(part(drugs, False, 0, 0, 1, 0,
                          F.least("drug_exposure_start_date", "drug_exposure_end_date"),
                          F.greatest("drug_exposure_start_date", "drug_exposure_end_date")))
        .unionByName(part(measurements, False, 0, 0, 0, 1,
                          F.col("measurement_date"), F.col("measurement_date")))
    )
    return stacked.groupBy("person_id").agg(
        F.bool_or("in_person").alias("in_person"),
        F.sum("visits").cast("bigint").alias("visits"),
        F.sum("conditions").cast("bigint").alias("conditions"),
        F.sum("drugs").cast("bigint").alias("drugs"),
        F.sum("measurements").cast("bigint").alias("measurements"),
        F.min("first_event_date").alias("first_event_date"),
        F.max("last_event_date").alias("last_event_date"),
    )


def monthly_record_counts(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Records and persons per table and event month.

    ``tables`` maps a target table name to (conformed frame, event date column).
    """
    stacked = None
    for name, (df, date_col) in tables.items():
        part = df.select(F.lit(name).alias("table_name"),
                         F.trunc(F.col(date_col), "month").alias("month"), "person_id")
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.groupBy("table_name", "month").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("person_id").alias("persons"))


def age_at_first_visit(person: DataFrame, visits: DataFrame) -> DataFrame:
    """Persons per ten-year band of age at their first visit.

    Both sides are reduced to one row per person before they meet; the join
    then reuses the aggregations' hash partitioning on person_id.
    """
    birth = person.groupBy("person_id").agg(F.min("year_of_birth").alias("birth_year"))
    first = visits.groupBy("person_id").agg(F.min("visit_start_date").alias("first_visit"))
    age = F.year("first_visit") - F.col("birth_year")
    return birth.join(first, "person_id").groupBy(floor_to(age, 10).alias("band")).agg(
        F.count(F.lit(1)).alias("persons"))


def measurement_value_distribution(measurements: DataFrame) -> DataFrame:
    """Rows and persons per (measurement concept, result code), with the code's share."""
    per_code = measurements.groupBy("measurement_concept_id", "value_as_concept_id").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("person_id").alias("persons"))
    # The window runs over the aggregate: a handful of result codes per concept.
    total = F.sum("rows").over(Window.partitionBy("measurement_concept_id"))
    return per_code.withColumn("share", F.col("rows") / total)


def measurements_per_person_top(measurements: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` persons with the most measurement rows, with their share of all rows.

    The total is a scalar subquery over the per-person counts; the top-n is a
    bounded top-k, not a sort.
    """
    per = measurements.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("measurements"),
        F.countDistinct("measurement_concept_id").alias("concepts"))
    # Summed from the per-person aggregate, so the subquery reuses its shuffle.
    total = per.select(F.sum("measurements")).scalar()
    order = [F.col("measurements").desc(), F.col("person_id").asc()]
    top = per.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "person_id", "measurements", "concepts",
        (F.col("measurements") / total).alias("share"))
