"""Ordered scans that stay parallel when one key holds most of the rows.

A window partitioned by a machine puts all of that machine's rows into one
task.  Status data is skewed (one shared machine can report a large share of
all samples), so the scans here work in two levels:

1. rows are partitioned by (key, slice), where a slice is a range of the
   ordering (an hour of observation time, say), and a window runs inside
   each slice;
2. each slice is summarised to one row, a small window over the summaries of
   a key carries the value across slices, and the result is joined back on
   (key, slice), which reuses the first level's partitioning.

The answer is the same as one window per key.  Only the slice width decides
how finely a hot key is split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foreman.functions.columns import epoch_micros

_SLICE = "__slice"
_VALUE = "__value"
_INNER = "__inner"
_BEFORE = "__before"


def time_slice(ts: str | Column, seconds: int = 3600) -> Column:
    """Slice number of a timestamp: whole ``seconds``-long ranges since 1970."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = epoch_micros(c)
    width = F.lit(seconds * 1_000_000)
    return ((micros - F.pmod(micros, width)) / width).cast("long")


def carry(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, slice_: Column,
          name: str, how: str = "last", reverse: bool = False, inclusive: bool = False) -> DataFrame:
    """Add ``name``: an aggregate of ``value`` over the earlier rows of each key.

    Rows of a key are ordered by ``order`` (ascending, or descending with
    ``reverse``); ``slice_`` must not decrease along that ascending order.
    Keys and ``slice_`` must not be NULL.
    ``how`` is ``last`` (the nearest non-NULL value) or ``max``.  With
    ``inclusive`` the current row takes part, else only rows strictly before.

    A non-NULL struct as ``value`` with ``how='last'`` gives the previous row
    (``lag``); with ``reverse`` the next row (``lead``).
    """
    if how not in ("last", "max"):
        raise ValueError(f"unknown aggregate {how!r}")
    keys = list(keys)
    sort = [F.col(c).desc() if reverse else F.col(c).asc() for c in order]
    d = df.withColumn(_SLICE, slice_).withColumn(_VALUE, value)

    end = Window.currentRow if inclusive else -1
    inside = Window.partitionBy(*keys, _SLICE).orderBy(*sort).rowsBetween(Window.unboundedPreceding, end)
    if how == "last":
        d = d.withColumn(_INNER, F.last(_VALUE, ignorenulls=True).over(inside))
        positioned = F.when(F.col(_VALUE).isNotNull(),
                            F.struct(*[F.col(c) for c in order], F.col(_VALUE).alias("v")))
        summary = (F.min(positioned) if reverse else F.max(positioned))["v"]
    else:
        d = d.withColumn(_INNER, F.max(_VALUE).over(inside))
        summary = F.max(_VALUE)

    slices = d.groupBy(*keys, _SLICE).agg(summary.alias(_VALUE))
    across = (Window.partitionBy(*keys)
              .orderBy(F.col(_SLICE).desc() if reverse else F.col(_SLICE).asc())
              .rowsBetween(Window.unboundedPreceding, -1))
    before = F.last(_VALUE, ignorenulls=True) if how == "last" else F.max(_VALUE)
    slices = slices.select(*[F.col(k).alias(f"__k_{k}") for k in keys],
                           F.col(_SLICE).alias("__k_slice"), before.over(across).alias(_BEFORE))

    cond = F.col(_SLICE) == F.col("__k_slice")
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"__k_{k}"))
    joined = d.join(slices, cond, "left")
    if how == "last":
        result = F.coalesce(F.col(_INNER), F.col(_BEFORE))
    else:
        result = F.greatest(F.col(_INNER), F.col(_BEFORE))
    return (joined.withColumn(name, result)
            .drop(_SLICE, _VALUE, _INNER, _BEFORE, "__k_slice", *[f"__k_{k}" for k in keys]))
