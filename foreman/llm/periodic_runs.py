"""Finding passages in which a text repeats itself, with a dictionary of basic factors.

For each power of two, all factors (stretches of so many words) of a document
get names, equal for equal factors; a factor's name follows from the names of
its halves.  Where a factor of 2^k words comes again after 2^k to 2^(k+1) - 1
words, that distance is a possible period.  In a run of three periods or more
some factor of that length occurs once a period, so no period is missed.
Comparing the names of longer and shorter factors in turn extends each proposal
to both sides in a logarithmic number of steps.  Only factors that occur more
than once are sorted and named, which are few in most texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreman.llm.arrow_text import text_pieces, utf8
from foreman.llm.shingles import mix, word_hashes
from foreman.session import ship_package

# A run has at least so many words, and at least so many periods: with fewer than 3, runs could be missed.
MIN_WORDS = 24
MIN_PERIODS = 3

_EVERY_BYTE = np.arange(256, dtype=np.uint8)
_RUNS = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


class BasicFactors:
    """names[k]: for each position the name of the factor of 2^k words there, -1 if it occurs once only."""

    def __init__(self, words: np.ndarray):
        self.count = len(words)
        self.names: list[np.ndarray] = []
        starts, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        at, keys, size = np.arange(self.count), words, 1
        while len(at):
            order = np.argsort(keys, kind="stable")
            keys, at = keys[order], at[order]
            same = keys[1:] == keys[:-1]
            repeated = np.append(same, False) | np.append(False, same)
            names = np.full(self.count + 1, -1, np.int64)
            names[at[repeated]] = np.append(0, np.cumsum(~same))[repeated]
            step = np.diff(at)
            near = same & (step >= size) & (step < 2 * size)
            starts.append(at[:-1][near])
            periods.append(step[near])
            self.names.append(names)
            at = np.flatnonzero((names[:-size - 1] >= 0) & (names[size:-1] >= 0)) if size < self.count else at[:0]
            keys = names[at] * self.count + names[at + size]
            size *= 2
        self.starts, self.periods = np.concatenate(starts), np.concatenate(periods)

    def _equal(self, level: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        inside = (left >= 0) & (right < self.count)
        name = self.names[level][np.where(inside, left, self.count)]
        return (name >= 0) & (name == self.names[level][np.where(inside, right, self.count)])

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``start, length, period`` of all runs, by start, then period."""
        # Successive starts with one period lie in the same run; the first of them is enough.
        proposals = np.sort(self.periods * (self.count + 1) + self.starts)
        proposals = proposals[np.diff(proposals, prepend=-2) != 1]
        period, start = np.divmod(proposals, self.count + 1)
        after, before = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        for level in reversed(range(len(self.names))):
            size = 1 << level
            after += size * self._equal(level, start + after, start + period + after)
            before += size * self._equal(level, start - before - size, start + period - before - size)
        first, length = start - before, before + after + period
        long = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
        found = np.unique(np.stack([first[long], period[long], length[long]]), axis=1)
        return found[0], found[2], found[1]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in text_pieces(batches):
        hashes, first, last = word_hashes(piece.column("text"), alike=_EVERY_BYTE)
        # Words are equal within a document only, so that no run crosses its end.
        document = np.repeat(np.arange(len(first)), last - first)
        start, length, period = BasicFactors(mix(hashes ^ mix(document.astype(np.uint64) + np.uint64(1)))).runs()
        change = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        kept = np.cumsum(change)[:-1] == 0
        raw, begins, ends = utf8(piece.column("text"))
        raw, texts = raw.tobytes(), []
        for a, b, low, high in zip(first.tolist(), last.tolist(), begins.tolist(), ends.tolist(), strict=True):
            words = raw[low:high].split()
            if not kept[a:b].all():
                words = [words[k] for k in np.flatnonzero(kept[a:b])]
            texts.append(b" ".join(words))
        owner = document[start]
        runs = pa.StructArray.from_arrays([start - first[owner], length, period], ["start", "length", "period"])
        offsets = np.searchsorted(owner, np.arange(len(first) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_pydict({
            "doc_id": piece.column("doc_id"), "n_words": last - first,
            "runs": pa.ListArray.from_arrays(offsets, runs), "collapsed": pa.array(texts, pa.binary()).cast(pa.string())})


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` of every whole text, one row for each row of ``documents``.

    Words are what ASCII white space parts, numbered from 0.  A run is a longest
    stretch of words in which each equals the word one period before it, of at
    least MIN_WORDS words and MIN_PERIODS periods; period is the smallest that
    holds.  collapsed joins the words by single spaces and keeps only the first
    period of each run.  A NULL text has no words and collapses to ''.
    """
    ship_package(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_collapse, _RUNS)


def _strongest(runs: Column) -> Column:
    """The run with the most periods, ties to the first in order; fractions are compared exactly."""
    return F.aggregate(runs, F.element_at(runs, 1), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))


def run_report(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    found = collapse_runs(documents).withColumn("best", F.when(F.size("runs") > 0, _strongest(F.col("runs"))))
    listed = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
