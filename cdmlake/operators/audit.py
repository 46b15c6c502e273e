"""Inspection of conformed tables: repeatable previews and audits as data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmlake.operators.conform import KEPT, flag_kept
from cdmlake.plans.contracts import Contract


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows ordered by every column, NULL first.

    Ordering by all columns makes the sample repeatable even when ids repeat;
    Spark plans it as a top-k (TakeOrderedAndProject), never a full sort.
    """
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)


def drop_audit(raw: DataFrame, contract: Contract) -> DataFrame:
    """Rows read, kept and dropped by a contract's load, in one pass."""
    return flag_kept(raw, contract).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col(KEPT)).alias("rows_kept"),
    ).withColumn("rows_dropped", F.col("rows_read") - F.col("rows_kept"))
