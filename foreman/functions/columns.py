"""Scalar column expressions.

Everything here composes built-in functions, so it stays inside whole-stage
code generation.  Timestamps are wall-clock values without a time zone
(``TIMESTAMP_NTZ``); arithmetic on them goes through exact microsecond counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DataType, DoubleType, IntegerType, LongType,
                               StringType, TimestampNTZType)

# The scheduler's "no date" value: a NULL date read through an empty string.
SENTINEL_TEXT = "1900-01-01 00:00:00"
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sentinel() -> Column:
    """The 1900-01-01 00:00:00 date as a ``TIMESTAMP_NTZ`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{SENTINEL_TEXT}'")


def ntz(text: str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal from ``yyyy-MM-dd HH:mm:ss[.ffffff]`` text."""
    return F.expr(f"TIMESTAMP_NTZ '{text}'")


def typed_default(dtype: DataType) -> Column | None:
    """The value a NULL becomes in the scheduler's feeds: '', 0 or 1900-01-01."""
    if isinstance(dtype, StringType):
        return F.lit("")
    if isinstance(dtype, DoubleType):
        return F.lit(0.0)
    if isinstance(dtype, (IntegerType, LongType)):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, TimestampNTZType):
        return sentinel()
    if isinstance(dtype, BooleanType):
        return F.lit(False)
    return None


def fill_defaults(df: DataFrame, columns: list[str] | None = None,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Replace NULL by the typed default in ``columns`` (all but ``keep`` by default).

    One projection driven by the schema; column order and types are unchanged.
    """
    chosen = set(columns) if columns is not None else {f.name for f in df.schema.fields}
    out = []
    for field in df.schema.fields:
        default = typed_default(field.dataType)
        if field.name in chosen and field.name not in keep and default is not None:
            out.append(F.coalesce(F.col(field.name), default).alias(field.name))
        else:
            out.append(F.col(field.name))
    return df.select(*out)


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a wall-clock timestamp."""
    return F.timestamp_diff("MICROSECOND", ntz("1970-01-01 00:00:00"), col(ts))


def minutes_crossed(start: str | Column, end: str | Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``.

    Both ends are truncated to the minute before subtracting, so 10:00:59 to
    10:01:00 is 1 and 10:00:00 to 10:00:59 is 0.  NULL when either is NULL.
    """
    m = F.lit(MICROS_PER_MINUTE)
    a, b = epoch_micros(start), epoch_micros(end)
    return (((b - F.pmod(b, m)) - (a - F.pmod(a, m))) / m).cast("long")


def hours_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in hours, with microsecond precision."""
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(float(MICROS_PER_HOUR))


def minutes_between(start: str | Column, end: str | Column) -> Column:
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(float(MICROS_PER_MINUTE))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(1_000_000.0)


def add_hours(ts: str | Column, hours: float | Column) -> Column:
    """``ts`` plus a (possibly fractional) number of hours, exact to the microsecond."""
    if isinstance(hours, Column):
        micros = F.round(hours * F.lit(float(MICROS_PER_HOUR))).cast("long")
    else:
        micros = F.lit(int(round(hours * MICROS_PER_HOUR)))
    return F.timestamp_add("MICROSECOND", micros, col(ts))


def add_days(ts: str | Column, days: float) -> Column:
    return add_hours(ts, days * 24)


def cut(c: str | Column, length: int = 50) -> Column:
    """The first ``length`` characters, as a ``nvarchar(50)`` parameter stores them."""
    return F.substring(col(c), 1, length)


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space (Unicode aware)."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def decimal_number(c: str | Column) -> Column:
    """A text value read as a plain decimal number; NULL when it is not one."""
    text = strip_space(c)
    return F.when(text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), text.cast("double"))


def days_from_duration(value: str | Column, unit: str | Column, split_divisors: bool = False) -> Column:
    """A duration converted to days by its unit, compared exactly.

    ``s`` is divided by 86400, ``min`` by 1440, ``day`` stays; any other unit,
    NULL included, counts as hours.  With ``split_divisors`` the division runs
    step by step (60, 60, 24), as the order feed's unit arithmetic writes it.
    A NULL value gives NULL.
    """
    v, u = col(value), col(unit)
    if split_divisors:
        seconds = v / 60 / 60 / 24
        minutes = v / 60 / 24
    else:
        seconds = v / 86400
        minutes = v / 1440
    return (F.when(u == "s", seconds).when(u == "min", minutes)
            .when(u == "day", v).otherwise(v / 24))


def impute_end(start: str | Column, end: str | Column, hours: float,
               missing: str = "null") -> Column:
    """An end time, set to ``start + hours`` when missing.

    ``missing`` selects what counts as missing: ``null`` or the 1900-01-01
    ``sentinel`` left by default filling.
    """
    e = col(end)
    is_missing = e.isNull() if missing == "null" else (e == sentinel())
    return F.when(is_missing, add_hours(start, hours)).otherwise(e)
