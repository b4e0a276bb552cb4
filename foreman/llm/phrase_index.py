"""Finding the texts of a benchmark in training documents, with a positional inverted index.

The index is a stored table of segments.  A segment covers a few megabytes of
documents and holds, for each of its words, the sorted positions at which the
word occurs.  A phrase is looked up in every segment: the positions of its
rarest word there propose where the phrase may start, and the lists of its
other words, from the next rarest, are intersected with those starts after
taking off each word's place in the phrase.  Words are A-Z lower-cased runs of
letters, digits and characters outside ASCII.

As every segment answers for its own documents, no word's list is ever gathered
in one place, however common the word is.  The searched texts are sent to all
tasks in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foreman.llm.arrow_text import packed, text_pieces, unpacked
from foreman.llm.shingles import word_hashes
from foreman.session import run_dir, ship_package

WINDOW = 10
SEGMENT_BYTES = 4 << 20
# Text of the benchmark that is searched at once.
BLOCK_BYTES = 1 << 20

_SEPARATORS = np.ones(128, bool)
_SEPARATORS[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = False
_SEPARATORS = np.concatenate([_SEPARATORS, np.zeros(128, bool)])

_INDEX = "segment long, doc_ids array<long>, n_words array<long>, terms binary, counts binary, positions binary"
_INDEX_TYPES = pa.schema([("segment", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_words", pa.list_(pa.int64())),
                          ("terms", pa.binary()), ("counts", pa.binary()), ("positions", pa.binary())])
_HITS = "segment long, row int, item int, start long, end long"


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return word_hashes(texts, _SEPARATORS)


def _segment_maker(limit: int) -> Callable:
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        for piece in text_pieces(batches, limit=limit):
            hashes, first, last = _words(piece.column("text"))
            order = np.argsort(hashes, kind="stable")
            terms, counts = np.unique(hashes[order], return_counts=True)
            yield pa.RecordBatch.from_pylist([{
                "segment": segment, "doc_ids": piece.column("doc_id").to_pylist(), "n_words": (last - first).tolist(),
                "terms": packed(terms), "counts": packed(counts.astype(np.uint32)),
                "positions": packed(order.astype(np.uint32))}], _INDEX_TYPES)
            segment += 1
    return segments


def store_index(documents: DataFrame, folder: str | None = None, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Index whole texts and write the segments to ``folder``, by default a new one in the shared work folder.

    Later searches may read the same folder.  A NULL text has no words.
    """
    spark = documents.sparkSession
    ship_package(spark)
    folder = folder or run_dir(spark, "phrase_index")
    make = _segment_maker(segment_bytes)
    documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(make, _INDEX).write.parquet(folder)
    return spark.read.parquet(folder)


class Postings:
    """A segment's lists: where each word occurs, in words from the segment's first."""

    def __init__(self, terms: np.ndarray, counts: np.ndarray, positions: np.ndarray, n_words: np.ndarray):
        self.terms, self.positions, self.size = terms, positions.astype(np.int64), len(positions)
        # The last list is empty and stands for words that do not occur.
        self.counts = np.append(counts.astype(np.int64), 0)
        self.starts = np.cumsum(self.counts) - self.counts
        self.ends = np.cumsum(n_words)
        # By list, then position: one binary search finds a position in a given list.
        self.places = np.repeat(np.arange(len(terms)), counts) * (self.size + 1) + self.positions

    def lists(self, words: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.terms, words)
        found = at < len(self.terms)
        found[found] = self.terms[at[found]] == words[found]
        return np.where(found, at, len(self.terms))

    def expand(self, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All positions of the given lists, and which of the lists each comes from."""
        counts = self.counts[lists]
        which = np.repeat(np.arange(len(lists)), counts)
        inside = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
        return which, self.positions[self.starts[lists][which] + inside]

    def following(self, lists: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """The first position in each list that is not before the given one; far beyond all if there is none."""
        wanted = lists * (self.size + 1) + positions
        at = np.searchsorted(self.places, wanted)
        found = self.places[np.minimum(at, self.size - 1)] - lists * (self.size + 1)
        return np.where((at < self.size) & (found >= positions) & (found < self.size), found, 4 * self.size)

    def document(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ends, positions, side="right")


class PhraseWindows:
    """All runs of WINDOW consecutive words of some texts; a shorter text is one window."""

    def __init__(self, hashes: np.ndarray, first: np.ndarray, last: np.ndarray):
        words = last - first
        count = np.where(words >= WINDOW, words - WINDOW + 1, np.minimum(words, 1))
        self.item = np.repeat(np.arange(len(words)), count)
        begin = np.arange(len(self.item)) - (np.cumsum(count) - count)[self.item] + first[self.item]
        self.length = np.minimum(words[self.item], WINDOW)
        self.within = np.arange(WINDOW) < self.length[:, None]
        padded = np.append(hashes, np.zeros(WINDOW, np.uint64))
        self.words = padded[begin[:, None] + np.arange(WINDOW)]

    def search(self, index: Postings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``item, start, end`` of the stretches that windows cover, in words from the segment's first."""
        lists = index.lists(self.words)
        counts = np.where(self.within, index.counts[lists], index.size + 1)
        possible = np.flatnonzero(counts.min(axis=1, initial=index.size + 1) > 0)
        rarest_first = np.argsort(counts[possible], axis=1, kind="stable")
        lists = lists[possible]
        anchor = rarest_first[:, 0]
        which, start = index.expand(lists[np.arange(len(possible)), anchor])
        start = start - anchor[which]
        length = self.length[possible]
        fits = (start >= 0) & (start + length[which] <= index.size)
        which, start = which[fits], start[fits]
        for k in range(1, WINDOW):
            place = rarest_first[which, k]
            held = index.following(lists[which, place], start + place) == start + place
            held |= place >= length[which]
            which, start = which[held], start[held]
        end, document = start + length[which], index.document(start)
        whole = index.document(end - 1) == document
        item, start, end, document = self.item[possible][which][whole], start[whole], end[whole], document[whole]
        order = np.lexsort((start, item))
        item, start, end, document = item[order], start[order], end[order], document[order]
        if not len(item):
            return item, start, end
        # An item's windows have one length, so its stretches end in the order in which they start.
        new = np.concatenate([[True], (item[1:] != item[:-1]) | (document[1:] != document[:-1]) | (start[1:] > end[:-1])])
        heads = np.flatnonzero(new)
        return item[heads], start[heads], end[np.append(heads[1:], len(item)) - 1]


class NearbyWords:
    """The distinct words of some texts, to be found in any order within a number of words."""

    def __init__(self, hashes: np.ndarray, first: np.ndarray, last: np.ndarray, within: int):
        self.texts = [(k, np.unique(hashes[a:b])) for k, (a, b) in enumerate(zip(first, last, strict=True)) if a < b]
        self.within = within

    def search(self, index: Postings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``item, start, end``: per occurrence of an item's rarest word, the first stretch that holds all its words."""
        found = [(np.zeros(0, np.int64),) * 3]
        for item, words in self.texts:
            lists = index.lists(words)
            lists = lists[np.argsort(index.counts[lists], kind="stable")]
            if len(lists) > self.within or not index.counts[lists[0]]:
                continue
            anchor = index.expand(lists[:1])[1]
            for other in lists[1:]:
                near = index.following(np.full(len(anchor), other), np.maximum(anchor - self.within + 1, 0))
                anchor = anchor[near < anchor + self.within]
            low = index.document(anchor)
            start = np.maximum(anchor - self.within + 1, np.append(0, index.ends)[low])
            while len(anchor):
                # All words have to follow the start; if the last comes too late, the stretch starts later.
                nexts = np.stack([index.following(np.full(len(start), other), start) for other in lists])
                end = nexts.max(axis=0) + 1
                done = (end - start <= self.within) & (end <= index.ends[index.document(anchor)])
                found.append((np.full(done.sum(), item), nexts.min(axis=0)[done], end[done]))
                start = np.maximum(end - self.within, start + 1)
                going = ~done & (start <= anchor)
                anchor, start = anchor[going], start[going]
        item, start, end = map(np.concatenate, zip(*found, strict=True))
        return tuple(np.unique(np.stack([item, start, end]), axis=1))


def _search(index: DataFrame, texts: pa.Array, plan: Callable) -> DataFrame:
    shared = index.sparkSession.sparkContext.broadcast(_words(texts))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = plan(*shared.value)
        for batch in batches:
            for row in batch.to_pylist():
                lists = Postings(unpacked(row["terms"], np.uint64), unpacked(row["counts"], np.uint32),
                                 unpacked(row["positions"], np.uint32), np.array(row["n_words"], np.int64))
                if not lists.size:
                    continue
                item, start, end = queries.search(lists)
                document = lists.document(start)
                before = np.append(0, lists.ends)[document]
                yield pa.RecordBatch.from_pydict({
                    "segment": np.full(len(item), row["segment"]), "row": document.astype(np.int32),
                    "item": item.astype(np.int32), "start": start - before, "end": end - before})

    return index.drop("doc_ids").mapInArrow(search, _HITS)


def _search_in_blocks(index: DataFrame, items: DataFrame, plan: Callable) -> DataFrame:
    """``segment, row, item_id, start, end``; the items pass through the driver block by block."""
    spark = index.sparkSession
    ship_package(spark)
    ids: list[str | None] = []
    texts: list[str | None] = []
    found = [spark.createDataFrame([], "segment long, row int, item_id string, start long, end long")]

    def search_block() -> None:
        names = spark.createDataFrame(list(enumerate(ids)), "item int, item_id string")
        hits = _search(index, pa.array(texts, pa.string()), plan)
        found.append(hits.join(names, "item").select("segment", "row", "item_id", "start", "end"))
        ids.clear()
        texts.clear()

    size = 0
    for item_id, text in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        size += len(text or "")
        if size >= BLOCK_BYTES:
            search_block()
            size = 0
    if ids:
        search_block()
    return reduce(DataFrame.unionByName, found)


def find_phrases(index: DataFrame, items: DataFrame) -> DataFrame:
    """``segment, row, item_id, start, end``: the stretches of documents that runs of WINDOW item words cover.

    ``segment`` and ``row`` (the place in the segment's arrays) name a document;
    start and end count its words from 0.  Items of fewer than WINDOW words are
    found as a whole, items without words not at all.
    """
    return _search_in_blocks(index, items, PhraseWindows)


def find_nearby(index: DataFrame, items: DataFrame, within: int) -> DataFrame:
    """As find_phrases, for stretches of at most ``within`` words that hold all distinct words of an item in any order."""
    return _search_in_blocks(index, items, lambda *words: NearbyWords(*words, within))


def _covered(start: Column, end: Column, place: Window) -> Column:
    """How many words a stretch adds to those of the stretches before it."""
    reached = F.coalesce(F.max(end).over(place.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return F.greatest(end - F.greatest(start, reached), F.lit(0))


def contamination(index: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_hit, item_ids`` of every indexed document, one row each, rows that share an id included.

    n_hit counts the words inside any found stretch; item_ids lists the items
    found, each once, sorted as strings.  An item without an id counts as ''.
    """
    place = Window.partitionBy("segment", "row").orderBy("start", "end")
    hits = (find_phrases(index, items).withColumn("added", _covered(F.col("start"), F.col("end"), place))
            .groupBy("segment", "row")
            .agg(F.sum("added").alias("n_hit"),
                 F.sort_array(F.collect_set(F.coalesce("item_id", F.lit("")))).alias("item_ids")))
    rows = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("row", "document"))
    return rows.join(hits, ["segment", "row"], "left").select(
        "document.doc_ids", "document.n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")).withColumnRenamed("doc_ids", "doc_id")


def contamination_report(documents: DataFrame, items: DataFrame) -> DataFrame:
    """What contamination finds in the documents, with the item ids counted and digested."""
    found = contamination(store_index(documents), items)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "item_ids")
