"""The generic conformer: contract in, ``select`` + ``where`` out.

Conforming is a narrow transformation: a projection of casts and cuts, then a
conjunction of ``isNotNull`` checks. It never shuffles, runs no Python per
row, and Catalyst prunes the scan to the columns the contract reads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdmlake.functions import casts
from cdmlake.plans.contracts import SPARK_TYPES, Contract, Field

KEPT = "_kept"


class ContractError(ValueError):
    """A source lacks a column its load reads, or has a type it cannot convert."""


def _source_type(df: DataFrame, name: str):
    try:
        return df.schema[name].dataType
    except KeyError as exc:
        raise ContractError(f"source has no column {name!r}") from exc


def field_column(df: DataFrame, f: Field) -> Column:
    """The converted value of one output column, named as the output."""
    src = F.col(f.source_name)
    stype = _source_type(df, f.source_name)
    if not f.convert:
        out = src
    elif f.dtype == "int":
        out = casts.to_int(src, stype)
    elif f.dtype == "date":
        out = casts.to_date(src, stype)
    elif f.dtype == "timestamp":
        out = casts.to_timestamp(src, stype)
    elif f.dtype == "string":
        out = src.cast("string")
    else:
        raise ContractError(f"unknown target type {f.dtype!r}")
    if f.width is not None:
        out = casts.truncate(out, f.width)
    return out.alias(f.name)


def project(df: DataFrame, contract: Contract) -> DataFrame:
    """Select, rename, convert and cut the contract's columns, in order.

    Extra source columns are ignored; a missing one raises ContractError.
    """
    return df.select(*[field_column(df, f) for f in contract.fields])


def required_present(contract: Contract) -> Column:
    """True when every required output column is non-NULL."""
    checks = [F.col(c).isNotNull() for c in contract.required]
    return reduce(lambda a, b: a & b, checks) if checks else F.lit(True)


def keep_valid(df: DataFrame, contract: Contract) -> DataFrame:
    """Drop rows where any required column is NULL after conversion.

    A conjunction of ``isNotNull`` rather than ``na.drop``: it pushes through
    the casts to the Parquet scan as ``IsNotNull`` filters.
    """
    return df.where(required_present(contract))


def conform(df: DataFrame, contract: Contract) -> DataFrame:
    """The rows a load keeps, in the target's column order."""
    return keep_valid(project(df, contract), contract)


def flag_kept(df: DataFrame, contract: Contract) -> DataFrame:
    """All converted rows with a boolean ``_kept`` column, for audits."""
    return project(df, contract).withColumn(KEPT, required_present(contract))


def pad(df: DataFrame, contract: Contract) -> DataFrame:
    """Append the target columns the source does not fill, as typed NULLs."""
    padded = [F.lit(None).cast(SPARK_TYPES[t]).alias(n) for n, t in contract.unsourced]
    return df.select(*[F.col(c) for c in contract.columns], *padded)


def missing_required(contract: Contract) -> Column:
    """Names of the required columns that are NULL, in the table's column order."""
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in contract.required])
    return F.filter(names, lambda x: x.isNotNull())


def check_source(df: DataFrame, contract: Contract) -> None:
    """Fail before any data is read when a source cannot feed its contract."""
    for f in contract.fields:
        stype = _source_type(df, f.source_name)
        if f.convert and not casts.convertible(stype, f.dtype):
            raise ContractError(
                f"{contract.source_table}.{f.source_name} is {stype.simpleString()}, "
                f"which cannot become {f.dtype}"
            )
