"""A quality classifier trained on few labels by co-training.

One classifier sees the text, the other the page's metadata (source, language,
length).  Over several rounds each labels the unlabelled documents it is surest
of and hands them to the other as training data.  Both are then calibrated on
labels they have not seen, and their odds are combined.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreman.llm.arrow_text import text_pieces, utf8
from foreman.llm.shingles import word_hashes
from foreman.session import ship_package

NAME_BUCKETS = 32
LENGTH_BUCKETS = 24


def text_features(column: pa.Array) -> np.ndarray:
    """Per text: shares of the ASCII characters, and how its words and lines repeat."""
    raw, starts, ends = utf8(column)
    rows, lengths = len(starts), np.maximum(ends - starts, 1)[:, None]
    owner = np.repeat(np.arange(rows), ends - starts)
    counts = np.bincount(owner * 128 + np.minimum(raw, 127), minlength=rows * 128).reshape(rows, 128)
    words, first, last = word_hashes(column)
    holder = np.repeat(np.arange(rows), last - first)
    total = np.maximum(last - first, 1)
    same = np.concatenate([[False], (words[1:] == words[:-1]) & (holder[1:] == holder[:-1])])[:len(words)]
    order = np.lexsort((words, holder))
    new = np.ones(len(words), bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (holder[order][1:] != holder[order][:-1])
    distinct = np.bincount(holder[order][new], minlength=rows)
    styles = np.column_stack([np.bincount(holder[same], minlength=rows) / total, distinct / total,
                              np.log1p(lengths[:, 0] / total), np.log1p(distinct), np.log1p(total)])
    return np.column_stack([np.sqrt(counts / lengths), styles]).astype(np.float32)


def page_features(piece: pa.RecordBatch) -> np.ndarray:
    """Per page: its source and language, each as one of NAME_BUCKETS, and its length on a log scale."""
    rows = np.arange(piece.num_rows)
    out = np.zeros((len(rows), 2 * NAME_BUCKETS + LENGTH_BUCKETS), np.float32)
    for k, name in enumerate(("source", "lang")):
        values = [zlib.crc32(str(v).encode()) % NAME_BUCKETS for v in piece.column(name).to_pylist()]
        out[rows, k * NAME_BUCKETS + np.array(values, int)] = 1
    length = np.maximum(piece.column("n_chars").fill_null(0).to_numpy(zero_copy_only=False).astype(float), 0)
    out[rows, 2 * NAME_BUCKETS + np.minimum(np.log2(length + 1).astype(int), LENGTH_BUCKETS - 1)] = 1
    return out


@dataclass(frozen=True)
class View:
    """A logistic regression over standardised features, with its calibration (slope, shift)."""
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def logit(self, features: np.ndarray) -> np.ndarray:
        return self.slope * (((features - self.mean) / self.spread) @ self.weights[1:] + self.weights[0]) + self.shift


def _newton(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 12) -> np.ndarray:
    """Logistic regression with an L2 penalty on all but the first column."""
    ridge = np.full(x.shape[1], penalty)
    ridge[0] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        weight = np.maximum(p * (1 - p), 1e-4)
        w -= np.linalg.solve((x * weight[:, None]).T @ x + np.diag(ridge), x.T @ (p - y) + ridge * w)
    return w


def fit_view(features: np.ndarray, labels: np.ndarray, penalty: float = 10.0) -> View:
    mean, spread = features.mean(axis=0), features.std(axis=0) + 1e-3
    x = np.column_stack([np.ones(len(features)), (features - mean) / spread])
    return View(mean, spread, _newton(x, labels, penalty))


def _calibrated(view: View, features: np.ndarray, labels: np.ndarray) -> View:
    raw = view.logit(features)
    shift, slope = _newton(np.column_stack([np.ones(len(raw)), raw]), labels, 1.0)
    return View(view.mean, view.spread, view.weights, max(float(slope), 0.0), float(shift))


def co_train(views: list[np.ndarray], labels: np.ndarray, pool: list[np.ndarray],
             rounds: int = 4, share: float = 0.1, sure: float = 0.97) -> tuple[list[View], float]:
    """The two calibrated views and the log-odds of a good document.

    In each round a view hands over at most ``share`` of the pool, the rows it
    is surest of, and of these only the ones whose calibrated probability
    reaches ``sure``: a view that knows little passes on little.  Every fourth
    label is kept for the calibration.
    """
    held = np.arange(len(labels)) % 4 == 3
    good = (labels.sum() + 1) / (len(labels) + 2)
    sets = [(v[~held], labels[~held]) for v in views]
    left = np.arange(len(pool[0]))

    def fitted(k: int) -> View:
        return _calibrated(fit_view(*sets[k]), views[k][held], labels[held])

    for _ in range(rounds):
        handed = []
        for k in (0, 1):
            chance = 1 / (1 + np.exp(-np.clip(fitted(k).logit(pool[k][left]), -30, 30)))
            confidence = np.maximum(chance, 1 - chance)
            best = np.argsort(-confidence)[:int(share * len(pool[0]))]
            best = best[confidence[best] >= sure]
            handed.append((left[best], (chance[best] > 0.5).astype(float)))
        for k in (0, 1):
            rows, marks = handed[1 - k]
            sets[k] = (np.concatenate([sets[k][0], pool[k][rows]]), np.concatenate([sets[k][1], marks]))
        left = np.setdiff1d(left, np.concatenate([h[0] for h in handed]))
    return [fitted(0), fitted(1)], float(np.log(good / (1 - good)))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in text_pieces(batches):
        text, page = text_features(piece.column("text")), page_features(piece)
        yield pa.record_batch({"doc_id": piece.column("doc_id"), "quality": piece.column("quality"),
                               "text_view": pa.array([r.tobytes() for r in text], pa.binary()),
                               "page_view": pa.array([r.tobytes() for r in page], pa.binary())})


def learn_quality(documents: DataFrame, labels: DataFrame, sample_labels: int = 8_000,
                  sample_pool: int = 8_000) -> tuple[list[View], float] | None:
    """Train on about ``sample_labels`` labelled and ``sample_pool`` other documents, drawn by a hash of the id.

    labels: ``doc_id``, ``quality`` 0 or 1.  Without both a good and a bad
    example in training and calibration there is nothing to learn: None.
    """
    ship_package(documents.sparkSession)
    documents = documents.select(F.col("doc_id").cast("long"), "text", F.col("source").cast("string"),
                                 F.col("lang").cast("string"), F.col("n_chars").cast("long"))
    known = (labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long"))
             .agg(F.max("quality").cast("int").alias("quality")))

    def drawn(df: DataFrame, size: int) -> DataFrame:
        share = size / max(df.count(), 1)
        return df.where(F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1 << 30)) < F.lit(share * (1 << 30)))

    marked = documents.join(F.broadcast(drawn(known, sample_labels)), "doc_id")
    others = drawn(documents, sample_pool).join(known.select("doc_id"), "doc_id", "left_anti")
    columns = ["doc_id", "text", "source", "lang", "n_chars", "quality"]
    sample = (marked.select(columns).unionByName(others.withColumn("quality", F.lit(None).cast("int")).select(columns))
              .mapInArrow(_features, "doc_id long, quality int, text_view binary, page_view binary")
              .toPandas().sort_values("doc_id", ignore_index=True))
    is_known = sample["quality"].notna().to_numpy()
    truth = sample.loc[is_known, "quality"].to_numpy(float)
    held = np.arange(len(truth)) % 4 == 3
    if not all(len(set(part)) == 2 for part in (truth[held], truth[~held])):
        return None

    def matrix(column: str, rows: np.ndarray) -> np.ndarray:
        own = sample.loc[rows, column]
        width = len(sample[column].iloc[0]) // 4
        return np.frombuffer(b"".join(own), np.float32).reshape(-1, width).astype(float)

    names = ("text_view", "page_view")
    return co_train([matrix(n, is_known) for n in names], truth, [matrix(n, ~is_known) for n in names])


def score_quality(documents: DataFrame, labels: DataFrame, keep_from: float = 0.5) -> DataFrame:
    """``doc_id, score, keep, text_score, page_score`` of every document, from its whole text.

    score is the probability that the document is good, by both views; keep
    says whether it reaches ``keep_from``.  A NULL text counts as empty.  If
    the labels teach nothing, every score is 0.5.
    """
    model = learn_quality(documents, labels)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chance = lambda logit: 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        for piece in text_pieces(batches):
            logits, prior = [np.zeros(piece.num_rows)] * 2, 0.0
            if shared.value:
                views, prior = shared.value
                logits = [views[0].logit(text_features(piece.column("text"))), views[1].logit(page_features(piece))]
            both = chance(logits[0] + logits[1] - prior)
            yield pa.record_batch({"doc_id": piece.column("doc_id"), "score": both, "keep": both >= keep_from,
                                   "text_score": chance(logits[0]), "page_score": chance(logits[1])})

    return (documents.select(F.col("doc_id").cast("long"), "text", F.col("source").cast("string"),
                             F.col("lang").cast("string"), F.col("n_chars").cast("long"))
            .mapInArrow(score, "doc_id long, score double, keep boolean, text_score double, page_score double"))
