"""Records derived from others: conditions from test results, drug concepts from product texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdmlake.functions.casts import to_int
from cdmlake.operators.conform import project, required_present
from cdmlake.plans.tables import DRUG_EXPOSURE

NUMBERED_TOGETHER = 100_000  # rows that one task numbers


def numbered(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Number rows from 0 without gaps, in runs spread over tasks by a hash of ``keys``, which are unique."""
    runs = max(1, rows.count() // NUMBERED_TOGETHER)
    placed = rows.withColumn("run", F.pmod(F.xxhash64(*keys), F.lit(runs)))
    starts = placed.groupBy("run").agg(F.count("*").alias("n")).select(
        "run", (F.sum("n").over(Window.orderBy("run")) - F.col("n")).alias("before"))
    place = F.row_number().over(Window.partitionBy("run").orderBy(*keys)) - 1
    return placed.withColumn("within", place).join(starts, "run").withColumn(name, F.col("within") + F.col("before")) \
        .drop("run", "within", "before")


def conditions_from_measurements(latest: DataFrame, mapping: DataFrame, existing: DataFrame) -> DataFrame:
    """One condition for each measurement and condition concept that its result maps to.

    ``latest`` has one conformed row per measurement_id. ``mapping`` lists condition
    concepts by measurement concept and result code; repeated entries count once, and
    those with a NULL or with a condition outside 32 bits are ignored. New ids lie below
    every id in ``existing``.
    """
    known = mapping.select("measurement_concept_id", "value_as_concept_id",
                           F.col("condition_concept_id").try_cast("int").alias("condition_concept_id")).dropna().distinct()
    found = latest.join(known, ["measurement_concept_id", "value_as_concept_id"]).select(
        "measurement_id", "person_id", "condition_concept_id", F.col("measurement_date").alias("condition_start_date"),
        F.col("measurement_type_concept_id").alias("condition_type_concept_id"), "visit_occurrence_id")
    lowest = existing.agg(F.least(F.coalesce(F.min("condition_occurrence_id"), F.lit(1)), F.lit(1))).first()[0]
    return numbered(found, ["measurement_id", "condition_concept_id"], "place").select(
        "measurement_id", (F.lit(lowest) - 1 - F.col("place")).cast("int").alias("condition_occurrence_id"), "person_id",
        "condition_concept_id", "condition_start_date", "condition_type_concept_id", "visit_occurrence_id")


def recovered_drugs(raw: DataFrame, agreement: int = 95) -> DataFrame:
    """Drug records that lack only a drug concept, with the concept that their product text means.

    Texts are equal when they differ only in letter case and white space. A text means a
    concept that at least ``agreement`` per cent of the coded records with it have.
    """
    product = F.btrim(F.regexp_replace(F.lower("drug_source_value"), r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    raw = raw.withColumn("product", product).where("product != ''")
    coded = raw.select("product", to_int(F.col("drug_concept_id"), raw.schema["drug_concept_id"].dataType).alias("concept")).dropna()
    meanings = coded.groupBy("product", "concept").agg(F.count("*").alias("n")) \
        .groupBy("product").agg(F.sum("n").alias("records"), F.max(F.struct("n", "concept")).alias("most")) \
        .where(100 * F.col("most.n") >= agreement * F.col("records")).select("product", F.col("most.concept").alias("meant"))
    filled = raw.where("drug_concept_id is null").join(meanings, "product").withColumn("drug_concept_id", F.col("meant").cast("long"))
    return project(filled, DRUG_EXPOSURE).where(required_present(DRUG_EXPOSURE))
