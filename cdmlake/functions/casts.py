"""Column conversions used when conforming raw extracts to the data model.

Every function returns a ``Column`` built from Spark's own expressions, so a
conversion stays inside whole-stage code generation and Catalyst can push
``isnotnull`` checks on its input down to the Parquet scan.

Two policies exist for values that do not convert:

* ``lenient`` (the default) turns them into NULL; the load then drops the row
  when the column is required.
* ``strict`` counts them as faults (see :func:`int_fault`); a strict load
  refuses to write a table that has any.

Overflow never wraps: a 64-bit id above 2147483647 becomes NULL instead of
attaching a record to the wrong person.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT_MIN = -2147483648
INT_MAX = 2147483647

# ASCII white space accepted around a number written as text.
_WS = r"[ \t\n\r\f\u000B]*"

# Text that converts to an int under the lenient rule: optional white space,
# optional sign, digits, optionally a point and digits, optional white space.
# Group 1 holds the digits before the point, which give the value.
LENIENT_INT_PATTERN = "^" + _WS + r"([+-]?[0-9]+)(?:\.[0-9]+)?" + _WS + r"\z"

# Text that is an exact integer under the strict rule: no fractional part.
STRICT_INT_PATTERN = "^" + _WS + r"([+-]?[0-9]+)" + _WS + r"\z"

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def _int_text(col: Column, pattern: str) -> Column:
    # regexp_extract yields '' when nothing matches; try_cast('') is NULL.
    return F.regexp_extract(col, pattern, 1).try_cast("int")


def to_int(col: Column, source_type: T.DataType) -> Column:
    """Convert a column to a 32-bit integer under the lenient rule.

    int passes unchanged; bigint outside 32 bits becomes NULL; text such as
    ``' 12 '``, ``'00012'``, ``'9001.0'`` or ``'12.9'`` gives the digits before
    the point; any other text, ``''`` included, becomes NULL.
    """
    if isinstance(source_type, T.IntegerType):
        return col
    if isinstance(source_type, _INTEGRAL):
        return col.try_cast("int")
    if isinstance(source_type, T.StringType):
        return _int_text(col, LENIENT_INT_PATTERN)
    if isinstance(source_type, _FRACTIONAL):
        # NaN and infinities have no integer value.
        d = col.cast("double")
        return F.when(~F.isnan(d), d.try_cast("int"))
    raise TypeError(f"cannot convert {source_type.simpleString()} to int")


def int_fault(col: Column, source_type: T.DataType) -> Column:
    """True when a non-NULL value does not convert exactly to an int.

    A fault is an integer outside 32 bits, or text that is not optional white
    space, optional sign, digits and optional white space ('3301.0', '12.9',
    '', 'x' are faults; ' 12 ' and '00012' are not). NULL is never a fault.
    """
    if isinstance(source_type, T.IntegerType):
        return F.lit(False)
    if isinstance(source_type, _INTEGRAL):
        return col.isNotNull() & ~col.between(INT_MIN, INT_MAX)
    if isinstance(source_type, T.StringType):
        return col.isNotNull() & _int_text(col, STRICT_INT_PATTERN).isNull()
    if isinstance(source_type, _FRACTIONAL):
        d = col.cast("double")
        return col.isNotNull() & (F.isnan(d) | (d != F.floor(d)) | ~d.between(INT_MIN, INT_MAX))
    raise TypeError(f"cannot convert {source_type.simpleString()} to int")


def to_date(col: Column, source_type: T.DataType) -> Column:
    """Convert to a date, dropping any time of day.

    A zone-less timestamp keeps its calendar date; a zoned one takes its date in
    the session time zone; text that is not a date becomes NULL.
    """
    if isinstance(source_type, T.DateType):
        return col
    if isinstance(source_type, (T.TimestampNTZType, T.TimestampType)):
        return col.cast("date")
    if isinstance(source_type, T.StringType):
        return col.try_cast("date")
    raise TypeError(f"cannot convert {source_type.simpleString()} to date")


def to_timestamp(col: Column, source_type: T.DataType) -> Column:
    """Convert to a timestamp in the session time zone."""
    if isinstance(source_type, T.TimestampType):
        return col
    if isinstance(source_type, (T.TimestampNTZType, T.DateType)):
        return col.cast("timestamp")
    if isinstance(source_type, T.StringType):
        return col.try_cast("timestamp")
    raise TypeError(f"cannot convert {source_type.simpleString()} to timestamp")


def truncate(col: Column, width: int) -> Column:
    """Keep the first ``width`` Unicode code points; NULL stays NULL.

    No trimming, padding or case change: ``'  estado'`` cut to 2 is ``'  '``.
    """
    return F.substring(col, 1, width)


def is_blank(col: Column) -> Column:
    """True for '' or text made only of ASCII spaces, tabs and line breaks."""
    return col.rlike(r"^[ \t\r\n]*\z")


def convertible(source_type: T.DataType, target: str) -> bool:
    """Whether a source type can feed a target of type ``target``."""
    if target == "int":
        return isinstance(source_type, (*_INTEGRAL, T.StringType))
    if target in ("date", "timestamp"):
        return isinstance(
            source_type, (T.DateType, T.TimestampType, T.TimestampNTZType, T.StringType)
        )
    if target == "string":
        return isinstance(source_type, T.StringType)
    return False
