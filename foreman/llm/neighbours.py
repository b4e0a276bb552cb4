"""Meeting each row with the next one in a global order, without one task seeing all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGE_ROWS = 512
MAX_RANGES = 10_000
LOWEST = -(1 << 63)


def descending_ranges(df: DataFrame, key: str) -> DataFrame:
    """Add ``range`` and ``guest`` so that each range, sorted, ends with its follower.

    Rows are cut into ranges of ``key``.  Each cut is a key that occurs, so the
    largest key of a range is known beforehand, and its rows are also sent, as
    guests, to the next higher range, whose last row they follow.  The
    largest key of all is a guest of the lowest range, which closes the circle.
    Sort a range by ``guest``, then by ``key`` descending.  NULL keys count as
    the lowest.
    """
    df = df.withColumn("order_key", F.coalesce(F.col(key).cast("long"), F.lit(LOWEST)))
    rows, top = df.agg(F.count("*"), F.max("order_key")).first()
    ranges = max(1, min(MAX_RANGES, rows // RANGE_ROWS))
    cuts: list[int] = []
    if ranges > 1:
        shares = [k / ranges for k in range(1, ranges)]
        cuts = df.agg(F.percentile_approx("order_key", shares, 10 * ranges)).first()[0]
    uppers = sorted({*cuts, top} - {None})
    limits = F.array(*[F.lit(u).cast("long") for u in uppers]) if uppers else F.array(F.lit(0).cast("long"))
    # array_position is 0 for a key that is no cut; a cut's range is the one it closes.
    own = F.size(F.filter(limits, lambda upper: upper < F.col("order_key")))
    next_range = F.when(F.col("order_key") == F.lit(top), F.lit(0)).when(
        F.array_contains(limits, F.col("order_key")), own + 1)
    places = F.array(F.struct(own.alias("range"), F.lit(0).alias("guest")),
                     F.struct(next_range.alias("range"), F.lit(1).alias("guest")))
    return (df.withColumn("place", F.explode(F.filter(places, lambda p: p["range"].isNotNull())))
            .select("*", "place.range", "place.guest").drop("place"))
