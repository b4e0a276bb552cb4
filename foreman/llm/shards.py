"""Putting documents into shards of nearly equal size.

Documents are laid out by a hash of their text.  The layout is cut into small
units; the units' total sizes give each unit its place in the global order,
and targets over that order cut it into contiguous shards.  Large groups of
equal texts are placed first, each whole in the emptiest shard, and the targets
are what room they leave.  Only the units' totals pass through the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foreman.session import checkpointed

UNITS = 4_096
ROW_OVERHEAD = 8


def _shards_of(sizes: np.ndarray, large: np.ndarray, shards: int) -> np.ndarray:
    """A shard for each unit: the large ones to the emptiest, largest first, the others in order into the room left."""
    chosen, load = np.zeros(len(sizes), np.int64), np.zeros(shards)
    for unit in sorted(np.flatnonzero(large), key=lambda k: -sizes[k]):
        chosen[unit] = load.argmin()
        load[chosen[unit]] += sizes[unit]
    small = sizes[~large]
    room = np.maximum(sizes.sum() / shards - load, 0)
    targets = np.cumsum(room) * (small.sum() / max(room.sum(), 1e-9))
    chosen[~large] = np.minimum(np.searchsorted(targets, np.cumsum(small) - small / 2), shards - 1)
    return chosen


def shard_documents(documents: DataFrame, shards: int = 24) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard`` of every document.

    A document's size is its text's UTF-8 bytes plus ROW_OVERHEAD.  Shard sizes
    differ by about 1 / UNITS of the corpus, or by one document where that is
    larger.  Equal texts share a shard, unless they make up more than a shard.
    Shards are uneven where whole groups leave no other way.  Slots number a shard's documents from 0.
    A NULL text has no bytes and counts as the empty text.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = checkpointed(documents.select(
        "doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash")))
    total = rows.agg(F.sum("size")).first()[0] or 0
    # At most UNITS groups can each hold more than 1 / UNITS of all bytes.
    large = (rows.groupBy("text_hash").agg(F.sum("size").alias("group_size"))
             .where(F.col("group_size") > total / UNITS))
    parts = F.ceil(F.col("group_size") * shards / F.lit(max(total, 1)))
    group = F.when(F.col("group_size").isNotNull(), F.col("text_hash")).otherwise(0)
    rows = (rows.join(F.broadcast(large), "text_hash", "left")
            .withColumn("unit", F.pmod("text_hash", F.lit(UNITS)))
            .withColumn("large_group", group)
            .withColumn("part", F.coalesce(F.pmod(F.xxhash64("doc_id"), parts), F.lit(0))))
    place = ["unit", "large_group", "part"]
    units = rows.groupBy(*place).agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).toPandas()
    units = units.sort_values(place, ignore_index=True)
    units["shard"] = _shards_of(units["bytes"].to_numpy(), units["large_group"].to_numpy() != 0, shards)
    units["first_slot"] = units.groupby("shard")["n"].cumsum() - units["n"]
    places = spark.createDataFrame(
        [tuple(map(int, row)) for row in units[[*place, "shard", "first_slot"]].itertuples(index=False)],
        "unit long, large_group long, part long, shard int, first_slot long")
    number = F.row_number().over(Window.partitionBy(*place).orderBy("text_hash", "doc_id"))
    return (rows.join(F.broadcast(places), place)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("first_slot") + number - 1).cast("long").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))
