"""Mixing a corpus's sources to target weights.

The mix is dealt in blocks of equally many words.  Sainte-Laguë apportionment
(the next block goes to the highest quotient target / (2 * blocks + 1)) gives
each source a whole number of blocks, and each shard of a source its share of
them.  A shard puts its documents in a seeded order and takes that many blocks
from the start, going round again when it owes more than it holds.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foreman.llm.tables import with_text
from foreman.session import checkpointed, ship_package

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 64
SHARD_DOCS = 1_024
# One task deals a source's blocks to its shards, so their number is bounded; beyond it, shards grow.
MAX_SHARDS = 100_000
MAX_REPEATS = 2


def sainte_lague(weights: np.ndarray, seats: int) -> np.ndarray:
    """Whole numbers adding up to ``seats``, dealt one by one to the highest quotient.

    Rounding by a common divisor gives a start that is never above the result,
    so at most one seat per party is dealt singly.  Ties go to the earlier party.
    """
    weights = np.asarray(weights, dtype=float)
    dealt = np.zeros(len(weights), np.int64)
    if seats <= 0 or weights.sum() <= 0:
        return dealt
    divisor = max(0.0, seats - len(weights) / 2) / weights.sum()
    dealt = np.floor(weights * divisor + 0.5).astype(np.int64)
    heap = [(-w / (2 * int(n) + 1), k) for k, (w, n) in enumerate(zip(weights, dealt, strict=True)) if w > 0]
    heapq.heapify(heap)
    for _ in range(seats - int(dealt.sum())):
        _, k = heap[0]
        dealt[k] += 1
        heapq.heapreplace(heap, (-weights[k] / (2 * int(dealt[k]) + 1), k))
    return dealt


def source_targets(sizes: list[int], weights: list[int], share: Fraction) -> list[Fraction]:
    """Words wanted from each source: ``share`` of all words, split by weight.

    No source is asked for more than MAX_REPEATS times its size; what that
    leaves over is split again among the others by their weights.
    """
    left, targets = share * sum(sizes), [Fraction(0)] * len(sizes)
    open_ = [k for k, size in enumerate(sizes) if size]
    while open_:
        unit = left / sum(weights[k] for k in open_)
        full = [k for k in open_ if unit * weights[k] > MAX_REPEATS * sizes[k]]
        if not full:
            for k in open_:
                targets[k] = unit * weights[k]
            break
        for k in full:
            targets[k] = Fraction(MAX_REPEATS * sizes[k])
            left -= targets[k]
        open_ = [k for k in open_ if k not in full]
    return targets


def _shard_quotas(shards: pd.DataFrame) -> pd.DataFrame:
    shards = shards.sort_values("shard")
    quota = sainte_lague(shards["words"].to_numpy(), int(shards["source_blocks"].iloc[0]))
    return pd.DataFrame({"source_key": shards["source_key"], "shard": shards["shard"], "blocks": quota})


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: Fraction = Fraction(3, 2),
                block_words: int = BLOCK_WORDS, seed: int = 1) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` of every document.

    Sources in code-point order, NULL last, take the weights in turn; the mix
    holds ``share`` times the words of the corpus.  ``taken`` counts the words
    that the mix takes from the document, repeats included: all but the
    documents at a shard's cut are taken whole.  A source ends within about
    half a block per shard of its target.  The result depends on the rows and
    the seed alone.  A NULL text has no words and is never taken.  The list of
    sources is read by the driver, as a mix states a weight for each.
    """
    spark = documents.sparkSession
    ship_package(spark)
    # A leading mark keeps a NULL source apart from any name and sorts it last.
    key = F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1"))
    sized = checkpointed(documents.select(
        "doc_id", key.alias("source_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col("doc_id")).alias("draw")))
    sources = sorted(sized.groupBy("source_key").agg(F.sum("size"), F.count("*")).collect())
    targets = source_targets([s[1] for s in sources], [weights[k % len(weights)] for k in range(len(sources))], share)
    blocks = sainte_lague(np.array([float(t) for t in targets]), round(sum(targets) / block_words))
    plan = spark.createDataFrame(
        [(s[0], s[1], float(t), int(b), min(MAX_SHARDS, max(1, s[2] // SHARD_DOCS)))
         for s, t, b in zip(sources, targets, blocks, strict=True)],
        "source_key string, source_size long, target double, source_blocks long, shards long")
    sized = (sized.join(F.broadcast(plan), "source_key")
             .withColumn("shard", F.pmod(F.xxhash64("draw"), F.col("shards"))))
    quotas = (sized.groupBy("source_key", "shard", "source_blocks").agg(F.sum("size").alias("words"))
              .groupBy("source_key").applyInPandas(_shard_quotas, "source_key string, shard long, blocks long"))
    shard = Window.partitionBy("source_key", "shard")
    laid = (sized.withColumn("end", F.sum("size").over(shard.orderBy("draw", "doc_id", "size")
                                                       .rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("held", F.greatest(F.lit(1), F.ceil(F.sum("size").over(shard) / block_words)))
            .join(quotas, ["source_key", "shard"]))
    owed = F.least(F.col("blocks"), MAX_REPEATS * F.col("held"))
    rounds = F.floor(owed / F.col("held"))
    cut = (owed - rounds * F.col("held")) * block_words
    part = F.greatest(F.lit(0), F.least(F.col("size"), cut - (F.col("end") - F.col("size"))))
    return laid.select("doc_id", "size", "source_size", "target",
                       (rounds * F.col("size") + part).cast("long").alias("taken"))


def mixed_texts(documents: DataFrame, taken: DataFrame) -> DataFrame:
    """The documents of the mix: each text repeated, and cut after its last word taken.

    Documents of which nothing is taken go.  Rows that repeat a ``doc_id`` are
    all treated as one of them is.
    """
    ship_package(documents.sparkSession)
    amounts = (taken.where("taken > 0").groupBy("doc_id")
               .agg(F.max_by("size", "taken").alias("size"), F.max("taken").alias("taken")))
    # The documents travel as one column, as theirs may have any name.
    joined = documents.select("doc_id", "text", F.struct("*").alias("document")).join(amounts, "doc_id")

    @F.pandas_udf("string")
    def first_words(texts: pd.Series, counts: pd.Series) -> pd.Series:
        import re
        return pd.Series([re.match(rf"(?:[ \t-\r]*{WORD}){{{n}}}", text)[0]
                          for text, n in zip(texts, counts, strict=True)], dtype=object)

    rest = F.col("taken") % F.col("size")
    whole = F.array_repeat(F.col("text"), F.floor(F.col("taken") / F.col("size")).cast("int"))
    cut = joined.where(rest > 0).withColumn("text", F.concat_ws("\n", whole, first_words("text", rest)))
    uncut = joined.where(rest == 0).withColumn("text", F.concat_ws("\n", whole))
    return with_text(uncut.unionByName(cut), documents)
