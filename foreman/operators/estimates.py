"""Approximate summaries of the status data: sketches instead of exact counts.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), quantiles the
Greenwald-Khanna summary behind ``percentile_approx``, and frequent items a
mergeable Misra-Gries summary built per partition.  All of them aggregate
partially, so their cost does not depend on how skewed the keys are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreman.functions.columns import minutes_between
from foreman.session import ship_package


def distinct_reason_combos(samples: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct (level1..level4) tuples per time category.

    A tuple is encoded as JSON so that a NULL in one position never
    collides with a NULL in another.
    """
    combo = F.to_json(F.struct(*[F.col(f"level{i}") for i in range(1, 5)]))
    return samples.groupBy("time_category").agg(
        F.approx_count_distinct(combo, rsd).cast("double").alias("Combos"))


def machines_per_reason(samples: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated number of distinct machines per first-level reason."""
    return (samples.where(F.col("level1").isNotNull()).groupBy("level1")
            .agg(F.approx_count_distinct("equipment_id", rsd).cast("double").alias("Machines")))


def period_length_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of closed period lengths (minutes) per category.

    ``percentile_approx`` returns lengths that occur in the data, with a
    rank error of at most 1/``accuracy`` of the count.
    """
    closed = history.where(F.col("ToDate").isNotNull()).withColumn(
        "__len", minutes_between("FromDate", "ToDate"))
    q = F.percentile_approx("__len", [0.5, 0.9, 0.99], accuracy)
    return (closed.groupBy("TimeCategory").agg(F.count(F.lit(1)).alias("Periods"), q.alias("__q"))
            .select("TimeCategory", "Periods", F.col("__q")[0].alias("P50"),
                    F.col("__q")[1].alias("P90"), F.col("__q")[2].alias("P99")))


def _misra_gries(counters: dict, capacity: int) -> dict:
    """Shrink a counter map to ``capacity`` entries, Misra-Gries style.

    Subtracting the (capacity+1)-th largest count from every counter keeps
    each estimate within N/(capacity+1) below the true count.
    """
    if len(counters) <= capacity:
        return counters
    cut_at = sorted(counters.values(), reverse=True)[capacity]
    return {k: v - cut_at for k, v in counters.items() if v > cut_at}


def _heavy_hitter_summary(capacity: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict = {}
        total = 0
        for batch in batches:
            total += len(batch)
            counts = batch.groupby(["time_category", "level1"], dropna=False, sort=False).size()
            for key, n in counts.items():
                key = tuple(None if (isinstance(v, float) and v != v) else v for v in key)
                counters[key] = counters.get(key, 0) + int(n)
            counters = _misra_gries(counters, capacity)
        rows = [(k[0], k[1], v, 0) for k, v in counters.items()]
        rows.append((None, None, 0, total))
        yield pd.DataFrame(rows, columns=["time_category", "level1", "count", "total"])
    return summarise


def top_reasons(samples: DataFrame, k: int = 20, capacity: int = 2000) -> DataFrame:
    """The ``k`` most frequent (time_category, level1) pairs, from mergeable summaries.

    Each partition keeps at most ``capacity`` counters (Misra-Gries); the
    summaries are summed per pair by an ordinary aggregation.  Estimates are
    low by at most N/(capacity+1), so with the default capacity they are
    within 0.05% of N.  ``Rank`` orders rows by estimated count.
    """
    ship_package(samples.sparkSession)
    schema = "time_category string, level1 string, count long, total long"
    summary = samples.select("time_category", "level1").mapInPandas(_heavy_hitter_summary(capacity), schema)
    pairs = (summary.where(F.col("total") == 0).groupBy("time_category", "level1")
             .agg(F.sum("count").alias("Samples")))
    top = pairs.orderBy(F.desc("Samples"), F.asc_nulls_first("time_category"), F.asc_nulls_first("level1")).limit(k)
    packed = F.struct((-F.col("Samples")).alias("neg"), F.col("time_category").alias("c"),
                      F.col("level1").alias("l"), F.col("Samples").alias("n"))
    return (top.agg(F.sort_array(F.collect_list(packed)).alias("__rows"))
            .select(F.posexplode("__rows").alias("__pos", "__row"))
            .select(F.col("__row.c").alias("time_category"), F.col("__row.l").alias("level1"),
                    F.col("__row.n").alias("Samples"), (F.col("__pos") + 1).cast("int").alias("Rank")))
