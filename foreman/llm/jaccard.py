"""Exact Jaccard self-join of documents on word shingles, by T-occurrence search.

Two documents can only be linked if they share at least T of their shingles.

1. Count in how many documents each shingle occurs.  Of a document's shingles,
   rarest first, any partner shares one of the first size - T + 1.  Shingles
   that no other document has need no look-up, which settles most documents.
2. Documents that share such a shingle form cells; partners are always in the
   same cell.
3. Within a cell, inverted lists say which documents hold a shingle.  A search
   merges the document's shorter lists, keeps the documents that can still
   reach T, and probes the longer lists for those alone (DivideSkip).  Large
   cells are searched block against block.

Links are not listed pair by pair: each search returns one row per document,
and connected components join the searches' results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreman.llm.arrow_text import packed, text_pieces, unpacked
from foreman.llm.components import connected_components
from foreman.llm.shingles import shingle_sets
from foreman.session import checkpointed, ship_package

PERCENT = 80
BLOCK_DOCS = 1_000
# The text whose shingles one task counts; it takes about ten times that in memory.
PART_BYTES = 64 << 20
# How much dearer a probe of a long list is than reading on in a short one.
PROBE_COST = 0.5

_COUNTED = ("part long, chunk long, shingles binary, holders binary, rows binary, "
            "doc_ids binary, sizes binary, digests binary")
_SETS = "doc_id long, n_shingles long, digest_a long, digest_b long, needed int, shared array<long>"


def least_overlap(size: np.ndarray) -> np.ndarray:
    """The fewest shingles that a set of this size shares with any partner."""
    return -(-PERCENT * size // 100)


def _sorted_blob(values: np.ndarray) -> bytes:
    return packed(np.diff(values, prepend=values[:1] * 0))


def _sorted_values(blob: bytes) -> np.ndarray:
    return np.cumsum(unpacked(blob, np.uint64), dtype=np.uint64)


def _table(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.Table:
    return pa.table({n: pa.array([r[k] for r in rows], t)
                     for k, (n, t) in enumerate(zip(names, kinds, strict=True))})


_COUNTED_NAMES = [c.split()[0] for c in _COUNTED.split(", ")]
_COUNTED_KINDS = [pa.int64()] * 2 + [pa.binary()] * 6


def _split_by_shingle(parts: int):
    """Per chunk of texts: its shingles, split by value into parts, once each with their number of holders.

    A shingle with one holder carries that row.  The holders of the others stay
    in one more record, addressed to the chunk itself, so that a very common
    shingle is one entry per chunk and not one per document.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for piece in text_pieces(batches):
            sets = shingle_sets(piece.column("text"))
            heads = np.flatnonzero(np.concatenate(
                [[True], sets.shingles[1:] != sets.shingles[:-1]])[:len(sets.shingles)])
            holders = np.diff(np.append(heads, len(sets.shingles))).astype(np.uint32)
            distinct, rows = sets.shingles[heads], sets.rows[heads].astype(np.uint32)
            common = np.repeat(holders > 1, holders)
            ids = piece.column("doc_id").fill_null(-1).to_numpy(zero_copy_only=False)
            out = [(-1 - chunk, chunk, _sorted_blob(sets.shingles[common]), b"", packed(sets.rows[common].astype(np.uint32)),
                    packed(ids), packed(sets.sizes), packed(sets.digests.ravel()))]
            edges = np.searchsorted(distinct >> np.uint64(32),
                                    (np.arange(1, parts, dtype=np.uint64) << np.uint64(32)) // np.uint64(parts))
            for part, (a, b) in enumerate(zip([0, *edges], [*edges, len(distinct)], strict=True)):
                if a < b:
                    out.append((part, chunk, _sorted_blob(distinct[a:b]), packed(holders[a:b]), packed(rows[a:b]),
                                None, None, None))
            yield from _table(out, _COUNTED_NAMES, _COUNTED_KINDS).to_batches()
            chunk += 1
    return split


def _count_holders(part: pa.Table) -> pa.Table:
    """Replace each chunk's holder counts by the corpus's; shingles with one holder in all go."""
    rows = part.to_pylist()
    if rows[0]["doc_ids"] is not None:
        return part
    shingles = [_sorted_values(r["shingles"]) for r in rows]
    _, which = np.unique(np.concatenate(shingles), return_inverse=True)
    holders = np.concatenate([unpacked(r["holders"], np.uint32) for r in rows])
    total = np.bincount(which, weights=holders)[which].astype(np.int64)
    out, low = [], 0
    for row, own in zip(rows, shingles, strict=True):
        high = low + len(own)
        kept = total[low:high] > 1
        # The row is kept where the chunk has one holder; elsewhere the chunk's own record names them.
        single = np.where(holders[low:high] == 1, unpacked(row["rows"], np.uint32).astype(np.int64), -1)
        if kept.any():
            out.append((row["part"], row["chunk"], _sorted_blob(own[kept]), packed(total[low:high][kept]),
                        packed(single[kept]), None, None, None))
        low = high
    return _table(out, _COUNTED_NAMES, _COUNTED_KINDS)


def _rare_first(chunk: pa.Table) -> pa.Table:
    """One row per document; those that may have partners keep their shared shingles, rarest first."""
    rows = chunk.to_pylist()
    own = next(r for r in rows if r["doc_ids"] is not None)
    parts = [r for r in rows if r["doc_ids"] is None]
    empty = np.zeros(0, np.int64)
    shingles = np.concatenate([empty.astype(np.uint64)] + [_sorted_values(r["shingles"]) for r in parts])
    total = np.concatenate([empty] + [unpacked(r["holders"], np.int64) for r in parts])
    holder = np.concatenate([empty] + [unpacked(r["rows"], np.int64) for r in parts])
    single = holder >= 0
    common, common_total = shingles[~single], total[~single]
    order = np.argsort(common)
    held = _sorted_values(own["shingles"])
    held_total = common_total[order][np.searchsorted(common[order], held)] if len(held) else empty
    shingles = np.concatenate([shingles[single], held])
    total = np.concatenate([total[single], held_total])
    holder = np.concatenate([holder[single], unpacked(own["rows"], np.uint32).astype(np.int64)])
    order = np.lexsort((shingles, total, holder))
    shingles, holder = shingles[order].view(np.int64), holder[order]
    sizes = unpacked(own["sizes"], np.int64)
    shared = np.bincount(holder, minlength=len(sizes))
    # Shingles without another holder come first and find nobody.
    needed = np.where(sizes > 0, shared - least_overlap(sizes) + 1, 0)
    wanted = (needed > 0)[holder]
    ends = np.cumsum(np.where(needed > 0, shared, 0))
    digests = unpacked(own["digests"], np.int64).reshape(-1, 2)
    return pa.table({
        "doc_id": unpacked(own["doc_ids"], np.int64), "n_shingles": sizes,
        "digest_a": digests[:, 0], "digest_b": digests[:, 1], "needed": np.maximum(needed, 0).astype(np.int32),
        "shared": pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)),
                                           pa.array(shingles[wanted]))})


def candidate_sets(documents: DataFrame) -> DataFrame:
    """Per document: set size, set digest, and for those that may have partners their shared shingles.

    ``needed`` is how many of the shared shingles, from the rarest, have to be
    looked up to meet every partner.  The shingles are counted in parts, whose
    number grows with the corpus.
    """
    spark = documents.sparkSession
    ship_package(spark)
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // PART_BYTES))
    counted = (documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_split_by_shingle(parts), _COUNTED)
               .groupBy("part").applyInArrow(_count_holders, _COUNTED))
    return counted.groupBy("chunk").applyInArrow(_rare_first, _SETS)


class InvertedLists:
    """Which of some sets hold a shingle; ``search`` finds those similar to a given set."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        self.sizes = sizes
        self.count = max(1, len(sets))
        shingles = np.concatenate(sets) if sets else np.zeros(0, np.int64)
        holders = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        order = np.lexsort((holders, shingles))
        self.holders = holders[order]
        self.distinct, self.starts, self.lengths = np.unique(shingles[order], return_index=True, return_counts=True)
        # Sorted by list, then holder: one binary search finds a holder in a given list.
        self.places = np.repeat(np.arange(len(self.distinct)), self.lengths) * self.count + self.holders
        self.skip_unit = PROBE_COST * math.log2(int(self.lengths.max(initial=1)) + 1) + 1

    def search(self, shingles: np.ndarray, size: int, below: int) -> np.ndarray:
        """Positions under ``below`` of the sets similar to this one."""
        at = np.searchsorted(self.distinct, shingles)
        inside = at < len(self.distinct)
        lists, wanted = at[inside], shingles[inside]
        lists = lists[self.distinct[lists] == wanted]
        least = int(least_overlap(np.int64(size)))
        if len(lists) < least:
            return lists[:0]
        lists = lists[np.argsort(self.lengths[lists], kind="stable")]
        long_count = min(least - 1, int(least / self.skip_unit))
        short, long = lists[:len(lists) - long_count], lists[len(lists) - long_count:]
        lengths = self.lengths[short]
        reads = np.arange(lengths.sum()) + np.repeat(self.starts[short] - np.cumsum(lengths) + lengths, lengths)
        overlap = np.bincount(self.holders[reads], minlength=self.count)
        found = np.flatnonzero(overlap[:below] >= least - long_count)
        probes = long[:, None] * self.count + found[None, :]
        hit = np.searchsorted(self.places, probes)
        held = self.places[np.minimum(hit, len(self.places) - 1)] == probes
        shared = overlap[found] + held.sum(axis=0)
        return found[100 * shared >= PERCENT * (size + self.sizes[found] - shared)]


def _link_block(group: pa.Table) -> pa.Table:
    """Search a block's sets in another's, or in its own; one row per document with links.

    ``root`` is the smallest document that it is linked with within the group,
    over any number of steps; ``links`` counts the documents linked directly.
    """
    first = group.column("first_block").to_numpy()
    block = group.column("block").to_numpy()
    nodes = group.column("node").to_numpy()
    order = np.lexsort((nodes, block != first))
    nodes, block = nodes[order], block[order]
    sizes = group.column("n_shingles").to_numpy()[order]
    copies = group.column("copies").to_numpy()[order]
    column = group.column("shared").combine_chunks()
    values, edges = column.values.to_numpy(), column.offsets.to_numpy()
    sets = [values[edges[k]:edges[k + 1]] for k in order]
    indexed = int((block == first[0]).sum())
    index = InvertedLists(sets[:indexed], sizes[:indexed])
    label, links = np.arange(len(nodes)), np.zeros(len(nodes), np.int64)
    within = indexed == len(nodes)
    for k in range(0 if within else indexed, len(nodes)):
        found = index.search(sets[k], int(sizes[k]), k if within else indexed)
        if len(found):
            links[k] += copies[found].sum()
            links[found] += copies[k]
            joined = np.unique(np.append(label[found], label[k]))
            label[np.isin(label, joined)] = joined[0]
    smallest = np.full(len(nodes), np.iinfo(np.int64).max)
    np.minimum.at(smallest, label, nodes)
    linked = links > 0
    return pa.table({"node": nodes[linked], "root": smallest[label[linked]], "links": links[linked]})


def link_similar(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, n_links`` of every document.

    Two documents are linked when their sets of distinct WORDS-word shingles,
    A-Z lower-cased, have a Jaccard similarity of at least PERCENT / 100.
    component_id is the smallest doc_id reachable over links; n_links counts
    the documents linked directly.  Documents without a text or words are
    linked with nothing.  Equal sets are searched once, whatever their number.
    """
    sets = checkpointed(candidate_sets(documents))
    digest = ["digest_a", "digest_b"]
    distinct = (sets.where("n_shingles > 0").groupBy(*digest)
                .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")))
    searched = (sets.where("needed > 0").join(distinct, digest).where("doc_id = node")
                .select("node", "copies", "n_shingles", "needed", "shared"))
    lookups = searched.select("node", F.explode(F.slice("shared", F.lit(1), F.col("needed"))).alias("shingle"))
    hubs = lookups.groupBy("shingle").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    cells = connected_components(lookups.join(hubs, "shingle").where("node <> hub").select("node", "hub"),
                                 "node", "hub")
    cells = checkpointed(cells.withColumnRenamed("component", "cell"))
    sizes = cells.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("long").alias("blocks"))
    # Small cells are searched together, about BLOCK_DOCS documents at a time.
    bundles = max(1, cells.count() // BLOCK_DOCS)
    own_block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    placed = (searched.join(cells, "node").join(sizes, "cell").withColumn("block", own_block)
              .withColumn("large", F.col("blocks") > 1)
              .withColumn("cell", F.when(F.col("large"), F.col("cell"))
                          .otherwise(F.pmod(F.xxhash64("cell"), F.lit(bundles))))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .withColumn("first_block", F.least("block", "other"))
              .withColumn("second_block", F.greatest("block", "other")))
    found = checkpointed(
        placed.select("large", "cell", "first_block", "second_block", "block", "node", "n_shingles", "copies", "shared")
        .groupBy("large", "cell", "first_block", "second_block")
        .applyInArrow(_link_block, "node long, root long, links long"))
    components = connected_components(found, "node", "root")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    linked = distinct.join(components, "node", "left").join(links, "node", "left").select(
        *digest, F.coalesce("component", "node").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    # A set of no shingles has the digest 0, 0, which matches no row of linked.
    return sets.join(linked, digest, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"))
