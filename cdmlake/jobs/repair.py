"""Bring target tables that repeated or half-failed runs have filled back to what the loads return.

Target and load are compared as bags of rows: what counts is how often each row occurs. Targets
are kept in parts by ranges of their first column, and only parts that differ are written anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmlake.jobs.parted import PartedTable
from cdmlake.jobs.recovery import ID_RANGE
from cdmlake.plans.contracts import Contract

PART = "id_range"


def target_table(spark: SparkSession, root: str, contract: Contract) -> PartedTable:
    """The target of one load below ``root``."""
    return PartedTable(spark, f"{root.rstrip('/')}/{contract.table}", ", ".join(f"{f.name} {f.dtype}" for f in contract.fields), PART)


def id_range(contract: Contract) -> Column:
    """The part that a row belongs to; ids are ints, so a table has about a thousand parts at most."""
    return F.coalesce(F.floor(F.col(contract.columns[0]) / ID_RANGE), F.lit(-1)).cast("long")


def fill(table: PartedTable, rows: DataFrame, contract: Contract) -> None:
    """Replace the parts that ``rows`` fall into by these rows."""
    placed = rows.select(*contract.columns, id_range(contract).alias(PART))
    touched = [r[0] for r in placed.select(PART).distinct().collect()]
    if touched:
        table.replace(placed, touched)


def repair_table(table: PartedTable, expected: DataFrame, contract: Contract) -> tuple[str, int, int, int, int]:
    """Make a target hold every row exactly as often as ``expected`` does; returns its name and what was found.

    Equal rows are counted before they are shuffled, so a row repeated by many runs costs no more than
    any other. A target without differences gets no new version.
    """
    wanted = expected.select(*contract.columns, F.lit(1).alias("wanted"), F.lit(0).alias("found"))
    found = table.read().select(*contract.columns, F.lit(0).alias("wanted"), F.lit(1).alias("found"))
    copies = wanted.unionByName(found).groupBy(*contract.columns).agg(F.sum("wanted").alias("wanted"), F.sum("found").alias("found"))
    lacking = F.col("wanted") - F.col("found")
    parts = copies.groupBy(id_range(contract).alias(PART)).agg(
        F.sum("wanted").alias("wanted"), F.sum("found").alias("found"),
        F.sum(F.greatest(lacking, F.lit(0))).alias("missing"), F.sum(F.greatest(-lacking, F.lit(0))).alias("surplus")).collect()
    differing = [p for p in parts if p.missing or p.surplus]
    if differing:
        rewritten = [p[PART] for p in differing if p.wanted]
        rows = expected.select(*contract.columns, id_range(contract).alias(PART)).where(F.col(PART).isin(rewritten))
        table.replace(rows, rewritten, emptied=[p[PART] for p in differing if not p.wanted])
    return (contract.table, *(sum(p[c] for p in parts) for c in ("wanted", "found", "missing", "surplus")))
