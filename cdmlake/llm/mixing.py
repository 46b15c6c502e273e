"""Mixing groups of documents to token targets by entropy balancing.

Of all ways to repeat or leave out documents that meet the targets, entropy balancing
takes the one closest to the corpus as it is. Its dual has one variable for each
targeted group, and a document's rate is the exponential of the sum of its groups'
variables. Newton steps on the dual run over token totals of the combinations of
groups, which Spark keeps and updates as a table.

Rates become whole copies from the longest documents to the shortest: what rounding
adds or leaves out among long ones is made up for among shorter ones.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdmlake.session import checkpoint_root, ship_with_tasks

ship_with_tasks(__name__)

PRECISION = 1e-12  # of the dual variables
STEPS = 200  # at most; targets that contradict each other are met as far as they go
NUMBERED_TOGETHER = 50_000  # documents of equal size and group that one task numbers, about


def shares(groups: DataFrame, weights: list[float], most: float) -> DataFrame:
    """Add target: all tokens shared out by weight, no group above ``most`` times its own.

    ``groups`` has group and tokens. Groups take the weights in turn, in order of code point, null last.
    What a capped group leaves is shared among the others until none is above its cap.
    """
    placed = groups.withColumn("absent", F.col("group").isNull().cast("int")) \
        .repartitionByRange("absent", "group").sortWithinPartitions("absent", "group") \
        .withColumn("at", F.monotonically_increasing_id()).checkpoint()
    part, within = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    starts = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    turn = ((F.col("before") + within) % len(weights)).cast("int")
    weighed = placed.join(starts, part == F.col("part")).select(
        "group", "tokens", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double").alias("weight")).checkpoint()
    total = weighed.agg(F.sum("tokens")).first()[0] or 0
    level, cap = 0.0, F.lit(float(most)) * F.col("tokens")
    while True:  # tokens for each unit of weight; it only rises, so a capped group stays capped
        full = F.col("weight") * level > cap
        taken, weight = weighed.agg(F.sum(F.when(full, cap).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        after = max(level, (total - taken) / weight) if weight else level
        if after == level:
            return weighed.select("group", "tokens", F.least(F.col("weight") * level, cap).alias("target"))
        level = after


def rates(cells: DataFrame, names: list[str]) -> DataFrame:
    """Add rate, by which each cell's documents are repeated so that all groups meet their targets.

    ``cells`` has a cell's tokens and, for every name, the group it belongs to and that group's target
    (``<name>_target``). A Newton step solves for the variables of one name at a time, in which the dual is
    separable. Cells of a group with target 0 get rate 0.
    """
    wanted = F.least(F.lit(float("inf")), *(F.col(f"{name}_target") for name in names)) > 0
    cells = cells.withColumn("dual", F.lit(0.0)).withColumn("live", F.when(wanted, F.col("tokens")).otherwise(0)).checkpoint()
    for _ in range(STEPS):
        for name in names:
            now = F.sum(F.col("live") * F.exp("dual")).over(Window.partitionBy(name))
            step = F.when(now > 0, F.least(F.col(f"{name}_target") / now - 1, F.lit(1.0))).otherwise(0.0)
            cells = cells.withColumn(f"{name} step", step).withColumn("dual", F.col("dual") + F.col(f"{name} step"))
        cells = cells.checkpoint()
        moved = F.greatest(F.lit(0.0), *(F.abs(f"{name} step") for name in names))
        if (cells.agg(F.max(moved)).first()[0] or 0.0) <= PRECISION:
            break
    return cells.withColumn("rate", F.when(wanted, F.exp("dual")).otherwise(0.0)).drop("dual", "live", *(f"{name} step" for name in names))


def whole_copies(classes: pd.DataFrame, most: int) -> pd.DataFrame:
    """Add copies, how many all documents of one size get together, for the sizes of one cell, longest first."""
    classes = classes.sort_values(["size", "run"], ascending=[False, True], ignore_index=True)
    left, copies = int(classes["tokens"].iloc[0]), []
    wanted = float(classes["rate"].iloc[0]) * left
    for size, n in zip(classes["size"].tolist(), classes["n"].tolist()):
        rate = min(max(wanted / left, 0.0), most) if left else 1.0
        copies.append(min(int(rate * n + 0.5), most * n))
        wanted -= copies[-1] * size
        left -= n * size
    return classes.assign(copies=copies)


def balance(docs: DataFrame, targets: dict[str, DataFrame], most: int = 3) -> DataFrame:
    """Give every document a number of copies so that each group's tokens come near their target.

    ``docs`` has doc_id, size (tokens, never null) and a column for every name in ``targets``, for example source and
    language; each target table has group, tokens and target. No document gets more than ``most`` copies, so
    a target above that share of its group is missed. Otherwise a group differs from its target by about half the size
    of its shortest documents, as long as these suffice to make up for the longer ones. Documents of size 0
    count for nothing and stay once. Equal input gives equal copies; of repeated rows, any may get the extra one.

    Returns doc_id, size, copies and, for every name, the group, <name>_size and <name>_target.
    """
    names = list(targets)
    docs = docs.select("doc_id", "size", *names, F.to_json(F.struct(*names)).alias("cell"))
    cells = docs.groupBy("cell", *names).agg(F.sum("size").alias("tokens"))
    for name in names:
        aims = targets[name].select(F.col("group").alias("aim"), F.col("tokens").alias(f"{name}_size"), F.col("target").alias(f"{name}_target"))
        cells = cells.join(aims, F.col(name).eqNullSafe(F.col("aim"))).drop("aim")
    # Documents are numbered within their cell and size; where very many are alike, in runs of bounded length.
    crowded = docs.groupBy("cell", "size").agg(F.ceil(F.count("*") / NUMBERED_TOGETHER).alias("runs")).where("runs > 1")
    placed = docs.drop(*names).join(crowded, ["cell", "size"], "left") \
        .withColumn("run", F.pmod(F.xxhash64("doc_id"), F.coalesce("runs", F.lit(1)))).drop("runs")
    classes = placed.groupBy("cell", "size", "run").agg(F.count("*").alias("n")).join(rates(cells, names), "cell")
    decided = classes.groupBy("cell").applyInPandas(
        lambda pdf: whole_copies(pdf, most), T.StructType([*classes.schema, T.StructField("copies", T.LongType())]))
    place = F.row_number().over(Window.partitionBy("cell", "size", "run").orderBy("doc_id"))
    upto = F.floor(F.col("place") * F.col("copies") / F.col("n"))
    before = F.floor((F.col("place") - 1) * F.col("copies") / F.col("n"))
    return placed.withColumn("place", place).join(decided, ["cell", "size", "run"]).select(
        "doc_id", "size", (upto - before).alias("copies"), *(f"{name}{of}" for name in names for of in ("", "_size", "_target")))


def mix(docs: DataFrame, size: Column, source: Column, weights: list[float], most: int = 3) -> DataFrame:
    """Repeat or leave out documents so that sources share all tokens by weight.

    Sources take the weights in turn (see :func:`shares`); none gets more than ``most`` times its own tokens. ``size``
    counts a document's tokens; null is 0. A null source is a source of its own. An empty table gives an empty one.
    Returns doc_id, size, copies, source, source_size and source_target (see :func:`balance`).
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select("doc_id", F.coalesce(size, F.lit(0)).cast("long").alias("size"), source.alias("source")).checkpoint()
    groups = sized.groupBy(F.col("source").alias("group")).agg(F.sum("size").alias("tokens"))
    return balance(sized, {"source": shares(groups, weights, most)}, most)
