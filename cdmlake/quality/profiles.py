"""Profiles of the raw sources: what a load will convert, cut, lose or see twice.

Each profile reads every row of its sources, before any row is dropped, in one
aggregation pass per table; the per-column results are unpivoted afterwards
from the single aggregate row, so the width of a table never multiplies its
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdmlake.functions import casts
from cdmlake.operators.frames import union_all
from cdmlake.plans.contracts import Contract
from cdmlake.plans.tables import LOAD_ORDER

_INTEGRAL_OR_TEXT = (T.ByteType, T.ShortType, T.LongType, T.StringType)



def _unpivot(agg_row: DataFrame, entries: list[tuple], schema: str) -> DataFrame:
    """Turn one wide aggregate row into one row per entry.

    ``schema`` names and types the output columns. Each entry gives a value per
    column: a 1-tuple ``(name,)`` refers to a column of ``agg_row``; anything
    else is a literal.
    """
    cols = [tuple(x.split(" ")) for x in schema.split(", ")]
    structs = []
    for e in entries:
        fields = []
        for (name, dtype), v in zip(cols, e):
            value = F.col(v[0]) if isinstance(v, tuple) else F.lit(v)
            fields.append(value.cast(dtype).alias(name))
        structs.append(F.struct(*fields))
    return agg_row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def cast_failure_profile(sources: dict[str, DataFrame], contracts: tuple[Contract, ...] = LOAD_ORDER) -> DataFrame:
    """Per int output column fed by bigint or text: values present, and those lost converting.

    ``sources`` maps target table name to its raw frame.
    """
    frames = []
    for c in contracts:
        raw = sources[c.table]
        aggs, entries = [], []
        for i, f in enumerate(c.fields):
            if f.dtype != "int" or not f.convert:
                continue
            stype = raw.schema[f.source_name].dataType
            if not isinstance(stype, _INTEGRAL_OR_TEXT):
                continue
            src = F.col(f.source_name)
            aggs += [F.count(src).alias(f"nn{i}"),
                     F.count_if(src.isNotNull() & casts.to_int(src, stype).isNull()).alias(f"bad{i}")]
            entries.append((c.table, f.name, (f"nn{i}",), (f"bad{i}",)))
        if entries:
            frames.append(_unpivot(raw.agg(*aggs), entries,
                                   "table_name string, column_name string, source_non_null bigint, failed bigint"))
    return union_all(frames)


def truncation_profile(sources: dict[str, DataFrame], contracts: tuple[Contract, ...] = LOAD_ORDER) -> DataFrame:
    """Per width-limited text column: values present, values cut, longest value in code points."""
    frames = []
    for c in contracts:
        cut = [f for f in c.fields if f.width is not None]
        if not cut:
            continue
        raw = sources[c.table]
        aggs, entries = [], []
        for i, f in enumerate(cut):
            n = F.char_length(F.col(f.source_name))
            aggs += [F.count(f.source_name).alias(f"nn{i}"), F.count_if(n > f.width).alias(f"cut{i}"),
                     F.max(n).alias(f"max{i}")]
            entries.append((c.table, f.name, f.width, (f"nn{i}",), (f"cut{i}",), (f"max{i}",)))
        frames.append(_unpivot(
            raw.agg(*aggs), entries,
            "table_name string, column_name string, width int, source_non_null bigint, cut bigint, max_length int"))
    return union_all(frames)


def column_completeness(sources: dict[str, DataFrame]) -> DataFrame:
    """Per source column: rows, NULLs, NULL fraction, and blank text values.

    ``sources`` maps source table name to its raw frame; every column counts.
    """
    frames = []
    for table, raw in sources.items():
        aggs = [F.count(F.lit(1)).alias("rows")]
        entries = []
        for i, f in enumerate(raw.schema.fields):
            col = F.col(f"`{f.name}`")
            aggs.append(F.count_if(col.isNull()).alias(f"null{i}"))
            if isinstance(f.dataType, T.StringType):
                aggs.append(F.count_if(col.isNotNull() & casts.is_blank(col)).alias(f"blank{i}"))
                blank = (f"blank{i}",)
            else:
                blank = None
            entries.append((table, f.name, ("rows",), (f"null{i}",), blank))
        wide = raw.agg(*aggs)
        out = _unpivot(wide, entries,
                       "table_name string, column_name string, rows bigint, null_count bigint, blank_count bigint")
        frames.append(out.select(
            "table_name", "column_name", "rows", "null_count",
            F.try_divide(F.col("null_count"), F.col("rows")).alias("null_fraction"), "blank_count"))
    return union_all(frames)


def exact_duplicate_rows(sources: dict[str, DataFrame]) -> DataFrame:
    """Per source table: rows, distinct rows, repeats, and rows that occur twice or more.

    Rows are grouped on every column (NULL equal to NULL, text compared
    exactly); partial aggregation combines repeats before the shuffle.
    """
    frames = []
    for table, raw in sources.items():
        groups = raw.groupBy(*[F.col(f"`{c}`") for c in raw.columns]).agg(F.count(F.lit(1)).alias("n"))
        frames.append(groups.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_if(F.col("n") >= 2).alias("repeated_groups"),
        ).select(F.lit(table).alias("table_name"), "rows", "distinct_rows",
                 (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "repeated_groups"))
    return union_all(frames)


def late_arriving_rows(events: dict[str, tuple[DataFrame, str]], late_days: int = 90) -> DataFrame:
    """Per source table and extract month: rows, late rows, and the largest delay in days.

    ``events`` maps source table name to (raw frame, event date column). A row
    is late when extracted_at is more than ``late_days`` days after the start
    of its event date.
    """
    frames = []
    for table, (raw, date_col) in events.items():
        event = F.col(date_col).cast("date")
        extracted = F.col("extracted_at")
        late = event.isNotNull() & (extracted > F.timestamp_add(
            "DAY", F.lit(late_days), event.cast(raw.schema["extracted_at"].dataType)))
        delay = F.datediff(extracted.cast("date"), event)
        frames.append(raw.groupBy(F.trunc(extracted.cast("date"), "month").alias("extract_month")).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"),
            F.max(delay).cast("int").alias("max_delay_days"),
        ).select(F.lit(table).alias("table_name"), "extract_month", "rows", "late_rows", "max_delay_days"))
    return union_all(frames)
