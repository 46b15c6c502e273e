"""Declarative table contracts.

A contract says, for one target table of the data model, which source column
feeds each output column, what type it becomes, how many code points a text
column keeps, and whether a NULL drops the row. One generic conformer
(:mod:`cdmlake.operators.conform`) turns any contract into a ``select`` and a
``where``; no table needs code of its own.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Spark types for the type names a contract uses.
SPARK_TYPES: dict[str, T.DataType] = {
    "int": T.IntegerType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "string": T.StringType(),
    "decimal(38,10)": T.DecimalType(38, 10),
}


@dataclass(frozen=True)
class Field:
    """One output column of a target table.

    ``source`` names the source column when it differs from ``name``.
    ``width`` cuts text to that many code points. ``convert=False`` passes the
    source value through unchanged (the person table's free-text values).
    """

    name: str
    dtype: str
    required: bool = False
    source: str | None = None
    width: int | None = None
    convert: bool = True

    @property
    def source_name(self) -> str:
        return self.source or self.name


@dataclass(frozen=True)
class Contract:
    """A target table: its name, its source extract and its columns.

    ``unsourced`` lists the target columns that the source does not fill, with
    their types; they are NULL when the table is padded to full width.
    """

    table: str
    source_table: str
    fields: tuple[Field, ...]
    unsourced: tuple[tuple[str, str], ...] = field(default=())

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def required(self) -> list[str]:
        return [f.name for f in self.fields if f.required]

    @property
    def key(self) -> str:
        """The table's id column: its first output column."""
        return self.fields[0].name

    def output_schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, SPARK_TYPES[f.dtype]) for f in self.fields])

    def full_schema(self) -> T.StructType:
        padded = [T.StructField(n, SPARK_TYPES[t]) for n, t in self.unsourced]
        return T.StructType(list(self.output_schema().fields) + padded)
