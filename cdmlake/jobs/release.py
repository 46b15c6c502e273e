"""Clinical records for outside researchers: ids replaced, dates shifted per person, free text left out.

Keys are HMAC-SHA-256 codes of the ids, built from Spark's own hash functions. Without the
secret nobody can compute a key from an id, and nobody can try out all ids either. Dates
move by a number of days that follows from the secret and the person, so the days
between a person's records stay true.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmlake.operators.frames import union_all

FARTHEST = 365  # days that a person's dates are moved by, at most
# The concept, start and end date released from each table.
RELEASED = {
    "person": ("gender_concept_id", None, None),
    "visit_occurrence": ("visit_concept_id", "visit_start_date", "visit_end_date"),
    "condition_occurrence": ("condition_concept_id", "condition_start_date", None),
    "drug_exposure": ("drug_concept_id", "drug_exposure_start_date", "drug_exposure_end_date"),
    "measurement": ("measurement_concept_id", "measurement_date", None),
}


class Keys:
    """Keyed hashes of ids.

    The two padded keys of the HMAC stand in a one-row table. Query plans and event logs show its
    column names, whereas they would show the values of literals.
    """

    def __init__(self, spark: SparkSession, secret: bytes):
        if not secret:
            raise ValueError("the secret must not be empty")
        key = _block(secret)
        pads = spark.createDataFrame([(bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key))], "inner_pad binary, outer_pad binary")
        self.inner, self.outer = pads.select("inner_pad").scalar(), pads.select("outer_pad").scalar()

    def of(self, kind: str, column: str) -> Column:
        """The hash of ``kind:value`` in lowercase hex; NULL for NULL."""
        message = F.encode(F.concat(F.lit(f"{kind}:"), F.col(column).cast("string")), "UTF-8")
        return F.sha2(F.concat(self.outer, F.unhex(F.sha2(F.concat(self.inner, message), 256))), 256)


def _block(secret: bytes) -> bytes:
    """The secret as one block of the hash function, as HMAC defines it."""
    import hashlib

    return (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")


def days_moved(person_hash: Column) -> Column:
    """A number of days from -FARTHEST to FARTHEST, never 0, drawn by a keyed hash of the person."""
    drawn = (F.conv(F.substring(person_hash, 1, 15), 16, 10).cast("long") % (2 * FARTHEST)).cast("int")
    return drawn - F.when(drawn < FARTHEST, FARTHEST).otherwise(FARTHEST - 1)


def released(tables: dict[str, DataFrame], keys: Keys) -> DataFrame:
    """One row per record: table_name, person_key, visit_key, concept_id, year_of_birth, start_date and end_date."""
    frames = []
    for name, df in tables.items():
        concept, start, end = RELEASED[name]
        df = df.withColumn("moved", days_moved(keys.of("days", "person_id")))
        date = lambda c: F.date_add(F.col(c), F.col("moved")) if c else F.lit(None).cast("date")
        frames.append(df.select(
            F.lit(name).alias("table_name"), keys.of("person", "person_id").alias("person_key"),
            (keys.of("visit", "visit_occurrence_id") if "visit_occurrence_id" in df.columns else F.lit(None).cast("string")).alias("visit_key"),
            F.col(concept).alias("concept_id"),
            (F.col("year_of_birth") if name == "person" else F.lit(None).cast("int")).alias("year_of_birth"),
            date(start).alias("start_date"), date(end).alias("end_date")))
    return union_all(frames)


def release(tables: dict[str, DataFrame], secret: bytes, target) -> None:
    """Append the released records of ``tables`` to the table ``release`` of ``target``.

    They are written in order of their keys, so that neither files nor rows keep the order of the source, which
    could be laid beside it.
    """
    rows = released(tables, Keys(next(iter(tables.values())).sparkSession, secret))
    order = ["person_key", "table_name", "start_date", "visit_key", "concept_id"]
    target.append(rows.repartitionByRange(*order).sortWithinPartitions(*order), "release")
