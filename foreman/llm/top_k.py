"""Exact top-k search by inner product with Fagin's threshold algorithm.

Vectors are dealt into blocks.  A block keeps one list per dimension, sorted by
value.  A query reads all lists from their best ends in step, scores each
vector it meets in full, and stops once no unseen vector can reach its k-th
best score: the bound is the query's product with the values last read.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foreman.session import ship_package

VECTOR_BLOCK = 2_048
QUERY_BLOCK = 1_024
FIRST_DEPTH = 16


def threshold_search(ids: np.ndarray, vectors: np.ndarray, order: np.ndarray, query: np.ndarray,
                     own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and scores of the k best vectors of a block, ties to smaller ids, ``own_id`` left out.

    order: per dimension, the vectors' positions by rising value.
    """
    rising, falling = np.flatnonzero(query < 0), np.flatnonzero(query > 0)
    count = len(ids)
    seen = ids == own_id
    best_ids, best = ids[:0], (vectors[:0] @ query)
    low, high = 0, min(FIRST_DEPTH, count)
    if not len(rising) and not len(falling):
        high = count
        fresh = np.flatnonzero(~seen)
        return _best(ids[fresh], vectors[fresh] @ query, k)
    while low < count:
        met = np.zeros(count, bool)
        met[order[low:high, rising]] = True
        met[order[count - high:count - low, falling]] = True
        fresh = np.flatnonzero(met & ~seen)
        seen |= met
        best_ids, best = _best(np.concatenate([best_ids, ids[fresh]]),
                               np.concatenate([best, vectors[fresh] @ query]), k)
        bound = (vectors[order[high - 1, rising], rising] @ query[rising]
                 + vectors[order[count - high, falling], falling] @ query[falling])
        if seen.all() or len(best) == k and best[-1] > bound:
            break
        low, high = high, min(2 * high, count)
    return best_ids, best


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    first = np.lexsort((ids, -scores))[:k]
    return ids[first], scores[first]


def _matrix(rows: pd.Series, width: int, kind: type) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(rows), width), kind)
    for k, row in enumerate(rows):
        out[k, :len(row)] = row
    return out


def top_k(embeddings: DataFrame, is_query, k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's k best vectors by integer inner product.

    embeddings: ``vec_id``, ``embedding``; a component x counts as
    floor(scale * x).  is_query: which rows are queries; their own ids are no
    candidates.  Rows without an id, and vectors that are NULL or hold a NULL
    or non-finite component, take no part.  Equal scores go to the smaller id.
    Queries and vectors meet block by block, and each block returns k rows a
    query, so no task holds more than two blocks.
    """
    ship_package(embeddings.sparkSession)
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = (embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select(F.col("vec_id").cast("long"), is_query.alias("is_query"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
                    .alias("parts")))
    total, queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    vector_blocks = max(1, math.ceil(total / VECTOR_BLOCK))
    query_blocks = max(1, math.ceil(queries / QUERY_BLOCK))
    deal = F.xxhash64("vec_id")
    vectors = rows.select(
        "vec_id", "parts", F.pmod(deal, F.lit(vector_blocks)).alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))).alias("query_block"))
    asked = rows.where("is_query").select(
        F.col("vec_id").alias("query_id"), "parts", F.pmod(deal, F.lit(query_blocks)).alias("query_block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(vector_blocks - 1).cast("long"))).alias("block"))

    def search(block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(queries):
            width = max(block["parts"].map(len).max(), queries["parts"].map(len).max())
            matrix, wanted = _matrix(block["parts"], width, np.int64), _matrix(queries["parts"], width, np.int64)
            # Floating point is faster, and exact as long as no sum can pass 2 ** 53.
            largest = float(np.abs(matrix).max(initial=0)) * float(np.abs(wanted).max(initial=0)) * width
            if largest < 2 ** 53:
                matrix, wanted = matrix.astype(float), wanted.astype(float)
            ids, order = block["vec_id"].to_numpy(), np.argsort(matrix, axis=0)
            for query_id, query in zip(queries["query_id"], wanted, strict=True):
                best_ids, scores = threshold_search(ids, matrix, order, query, query_id, k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": best_ids,
                                           "score": scores.astype(np.int64)}))
        if not found:
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query_id", "vec_id", "score")})
        return pd.concat(found)

    best = (vectors.groupBy("block", "query_block").cogroup(asked.groupBy("block", "query_block"))
            .applyInPandas(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
