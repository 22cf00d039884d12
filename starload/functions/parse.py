"""Strict parsing of extract text into typed values.

A value that is missing (null or a token) becomes null.  A value that is present
but cannot be parsed fails the job with a message naming the column, whatever the
session's ANSI setting: silently loading a wrong date or amount is worse than
stopping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.functions.missing import is_missing


# The order system's dates: a day, mostly with a time and parts of a second, never a zone.
TIMESTAMP_TEXT = r"^ *\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)? *$"


def _fail(message: str, value: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), value.cast("string")))


def parse_timestamp(col: Column | str, name: str) -> Column:
    """Text such as '2021-06-01 00:00:00.0000000' as TIMESTAMP_NTZ.

    The extract carries seven fractional digits; Spark keeps microseconds, so the
    seventh digit is dropped.  No time zone is applied, so the result does not
    depend on the session time zone; text that names a zone fails the job, like any
    other text of another form.
    """
    c = F.col(col) if isinstance(col, str) else col
    parsed = F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))
    return (
        F.when(is_missing(c), F.lit(None).cast("timestamp_ntz"))
        .when(parsed.isNull(), _fail(f"cannot parse {name} as a timestamp: ", c).cast("timestamp_ntz"))
        .otherwise(parsed)
    )


def parse_decimal(col: Column | str, name: str, precision: int = 28, scale: int = 10) -> Column:
    """Amount text as an exact decimal; text with more places is rounded half-up."""
    c = F.col(col) if isinstance(col, str) else col
    dtype = f"decimal({precision},{scale})"
    parsed = c.try_cast(dtype)
    return (
        F.when(is_missing(c), F.lit(None).cast(dtype))
        .when(parsed.isNull(), _fail(f"cannot parse {name} as {dtype}: ", c).cast(dtype))
        .otherwise(parsed)
    )


def to_smallint(col: Column | str, name: str) -> Column:
    """An integer quantity narrowed to SMALLINT; a value outside its range fails the job."""
    c = F.col(col) if isinstance(col, str) else col
    return (
        F.when(c.isNull(), F.lit(None).cast("smallint"))
        .when(c.between(-32768, 32767), c.cast("smallint"))
        .otherwise(_fail(f"{name} outside the SMALLINT range: ", c).cast("smallint"))
    )


def strict_cast(col: Column | str, dtype: str, name: str) -> Column:
    """Text (as a CSV extract delivers it) cast to dtype; unparseable text fails the job."""
    c = F.col(col) if isinstance(col, str) else col
    parsed = c.try_cast(dtype)
    return (
        F.when(is_missing(c), F.lit(None).cast(dtype))
        .when(parsed.isNull(), _fail(f"cannot parse {name} as {dtype}: ", c).cast(dtype))
        .otherwise(parsed)
    )
