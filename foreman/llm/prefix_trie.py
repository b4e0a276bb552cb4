"""A trie of conversations by their turns: which beginnings are shared, and how much text that saves.

Distinct conversations are sorted by their turns and cut into shards of
neighbours.  A shard writes its part of the trie as balanced parentheses, one
pair per node in depth-first order.  The excess of opening over closing
parentheses is kept in a tree of block minima; the first place after a node's
opening where the excess falls below its own closes the node, which delimits
its subtree.  Counts over a subtree are then differences of running sums: of
"()" pairs for leaves, of conversations, of saved text.

A beginning that goes on in the next shard has a node in both.  Only such nodes,
at most two paths a shard, are merged afterwards by their summed counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foreman.session import checkpointed, ship_package

# Turns of distinct conversations in one shard, about; a task needs some hundred bytes for each.
SHARD_TURNS = 1_000_000

_KEY = ["key_a", "key_b"]
_NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved long, "
          "ends string, node binary, parent binary")
_MOST = np.iinfo(np.int64).max


class BlockMinima:
    """The minima of all aligned blocks of a sequence whose lengths are powers of two."""

    def __init__(self, values: np.ndarray):
        self.size = 1 << max(1, int(len(values) - 1).bit_length())
        self.tree = np.full(2 * self.size, _MOST)
        self.tree[self.size:self.size + len(values)] = values
        low = self.size
        while low > 1:
            self.tree[low // 2:low] = self.tree[low:2 * low].reshape(-1, 2).min(axis=1)
            low //= 2

    def next_below(self, start: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """The first position from ``start`` on with a value under ``limit``; there has to be one."""
        block = start + self.size
        while len(on := np.flatnonzero(self.tree[block] >= limit)):
            # To the next block on the right: the parent's neighbour, or the sibling.
            block[on] = np.where(block[on] % 2 == 1, (block[on] + 1) // 2, block[on] + 1)
        while len(on := np.flatnonzero(block < self.size)):
            left = 2 * block[on]
            block[on] = left + (self.tree[left] >= limit[on])
        return block - self.size

    def minimum(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The least value from ``start`` to before ``end``."""
        low, high, least = start + self.size, end + self.size, np.full(len(start), _MOST)
        while (going := low < high).any():
            odd = going & (low % 2 == 1)
            least[odd] = np.minimum(least[odd], self.tree[low[odd]])
            low = (low + odd) // 2
            odd = going & (high % 2 == 1)
            least[odd] = np.minimum(least[odd], self.tree[high[odd] - 1])
            high //= 2
        return least


def _prefix_digests(turns: np.ndarray, depth: int) -> list[bytes]:
    """A digest of the first 0, 1, ... ``depth`` turns."""
    state, found = hashlib.blake2b(digest_size=16), []
    for k in range(depth + 1):
        found.append(state.digest())
        if k < depth:
            state.update(turns[k].tobytes())
    return found


def _running(values: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(values))


def _shard_nodes(shard: pa.Table) -> pa.Table:
    """The shard's nodes; ``node`` is set for those that other shards have too, ``parent`` if that holds for the parent."""
    shard = shard.take(np.argsort(shard.column("place").to_numpy()))
    before, after = (shard.column(c)[0].as_py() for c in ("before", "after"))
    path = shard.column("path").combine_chunks()
    first, last = path.offsets.to_numpy()[:-1], path.offsets.to_numpy()[1:]
    turns = np.stack([path.values.field(c).to_numpy() for c in ("a", "b")], axis=1)
    length = (last - first).astype(np.int64)
    row = np.repeat(np.arange(len(length)), length)
    place = np.arange(len(row)) - (np.cumsum(length) - length)[row]
    turns, sizes = turns[first[0]:last[-1]], path.values.field("size").to_numpy()[first[0]:last[-1]]

    # A row shares nodes with the row above as far as their turns agree.
    above = np.append(0, length[:-1])[row]
    same = place < above
    index = np.arange(len(row))
    same[same] = (turns[index[same]] == turns[(index - above)[same]]).all(axis=1)
    shared = length.copy()
    np.minimum.at(shared, row[~same], place[~same])
    fresh = place >= shared[row]
    depth, size = np.append(0, place[fresh] + 1), np.append(0, sizes[fresh])
    ends = np.cumsum(length - shared)
    count = len(depth)

    closed = np.append(0, length[:-1] - shared[1:])
    steps = np.repeat(np.tile([-1, 1], len(length)), np.stack([closed, length - shared], axis=1).ravel())
    steps = np.concatenate([[1], steps, np.full(length[-1] + 1, -1)])
    opening = np.flatnonzero(steps == 1)
    excess = np.cumsum(steps)
    closing = BlockMinima(excess).next_below(opening.copy(), excess[opening])
    node = np.arange(count)
    beyond = node + (closing - opening + 1) // 2

    pairs = (steps[:-1] == 1) & (steps[1:] == -1)
    if after == length[-1]:
        # The next shard goes on from this shard's last conversation.
        pairs[opening[-1]] = False
    leaves = _running(pairs)
    copies, smallest = np.zeros(count, np.int64), np.full(count, _MOST)
    copies[ends], smallest[ends] = shard.column("copies").to_numpy(), shard.column("conv_id").to_numpy()
    members = _running(copies)
    members = members[beyond] - members[node]
    # What an earlier shard has too is counted there: the text once, the child once.
    known = node <= before
    saved = _running((members - ~known) * size)
    levels = np.sort(depth * count + node)
    parent = levels[np.searchsorted(levels, (depth - 1) * count + node) - 1] % count
    parent[0] = 0
    children = np.bincount(parent[1:][~known[1:]], minlength=count)
    conv_id = BlockMinima(smallest).minimum(node, beyond)

    keys = np.full(count, None, object)
    keys[:before + 1] = _prefix_digests(turns[:length[0]], before) if before >= 0 else []
    going_on = np.flatnonzero((beyond == count) & (depth <= after))
    if after >= 0:
        keys[going_on] = _prefix_digests(turns[len(turns) - length[-1]:], after)
    texts = np.full(count, None, object)
    texts[ends] = shard.column("ends").to_pylist()
    parents, parent_ids = keys[parent], conv_id[parent]
    parents[0] = None
    return pa.table({
        "conv_id": conv_id, "depth": depth, "parent_conv_id": pa.array(parent_ids, mask=depth == 0), "n_convs": members,
        "n_children": children, "n_leaves": leaves[closing] - leaves[opening], "saved": saved[beyond] - saved[node],
        "ends": pa.array(texts, pa.string()), "node": pa.array(keys, pa.binary()), "parent": pa.array(parents, pa.binary())})


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch and key, the ids as one text."""
    for batch in batches:
        a, b, ids = (batch.column(c).to_numpy() for c in (*_KEY, "conv_id"))
        heads = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))[:len(a)])
        texts = [",".join(map(str, part.tolist())) for part in np.split(ids, heads[1:])] if len(heads) else []
        yield pa.RecordBatch.from_pydict({"key_a": a[heads], "key_b": b[heads], "conv_id": ids[heads],
                                          "ids": pa.array(texts, pa.string())})


def _digested_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per key over its texts, which follow each other; only one text is held at a time."""
    key, state = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in (*_KEY, "ids")), strict=True):
            if key == (a, b):
                state.update(b"," + ids.encode())
                continue
            if key is not None:
                done.append((*key, state.hexdigest()))
            key, state = (a, b), hashlib.sha256(ids.encode())
        yield _digest_batch(done)
    if key is not None:
        yield _digest_batch([(*key, state.hexdigest())])


def _digest_batch(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                       pa.array(columns[2], pa.string())], [*_KEY, "ends"])


def digest_ids(members: DataFrame) -> DataFrame:
    """``key_a, key_b, ends``: the SHA-256 of each key's ids in rising order, joined by commas.

    A key may hold any share of all ids.  They are sorted and joined in parts by
    many tasks; only the finished texts of a key pass through one task, in turn.
    """
    order = [*_KEY, "conv_id"]
    parts = (members.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInArrow(_joined_ids, "key_a long, key_b long, conv_id long, ids string"))
    return (parts.repartition(*_KEY).sortWithinPartitions(*order)
            .mapInArrow(_digested_ids, "key_a long, key_b long, ends string"))


def _common_turns(left: Column, right: Column) -> Column:
    different = F.array_position(F.zip_with(left, right, lambda x, y: x.eqNullSafe(y)), F.lit(False))
    return F.when(different == 0, F.size(left)).otherwise(different - 1).cast("long")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """All beginnings of conversations, one row per distinct sequence of first turns, the empty one included.

    turns: ``conv_id, turn, role, text``; a conversation's turns are ordered by
    ``turn``, NULL first, equal ones in a fixed order of their content.  A NULL
    role or text counts as empty; turns without a conv_id take no part.
    conversations: every ``conv_id``, where some may have no turns.

    conv_id: the smallest conversation that begins so; parent_conv_id: that of the beginning one turn shorter
    depth: number of turns; n_convs: conversations that begin so; n_children: different next turns
    n_leaves: beginnings under this one, or itself, after which no conversation goes on
    saved: UTF-8 bytes of text that need not be stored again, over this beginning and all longer ones
    ends: SHA-256 of the ids, joined by commas, of the conversations that end here, NULL if none does
    """
    ship_package(turns.sparkSession)
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
                    F.octet_length(text).cast("long").alias("size"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long"), F.lit(None).alias("turn")))
    path = F.transform(F.sort_array(F.collect_list("turn")), lambda t: F.struct(t["a"], t["b"], t["size"]))
    members = checkpointed(rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(path.alias("path"))
                           .select("conv_id", "path", F.xxhash64("path").alias("key_a"),
                                   F.xxhash64(F.lit(1), "path").alias("key_b")))
    distinct = checkpointed(members.groupBy(*_KEY)
                            .agg(F.first("path").alias("path"), F.count("*").alias("copies"), F.min("conv_id").alias("conv_id"))
                            .join(digest_ids(members), _KEY).drop(*_KEY))
    total = distinct.agg(F.sum(F.size("path"))).first()[0] or 0
    shards = checkpointed(distinct.repartitionByRange(1 + total // shard_turns, "path").sortWithinPartitions("path")
                          .withColumn("shard", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()))
    # One row per shard.
    order = Window.orderBy("shard")
    borders = (shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
               .select("shard", F.coalesce(_common_turns(F.lag("last").over(order), F.col("first")), F.lit(-1)).alias("before"),
                       F.coalesce(_common_turns(F.col("last"), F.lead("first").over(order)), F.lit(-1)).alias("after")))
    nodes = checkpointed(shards.join(borders, "shard").groupBy("shard").applyInArrow(_shard_nodes, _NODES))

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")]
    merged = checkpointed(nodes.where("node IS NOT NULL").groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("ends").alias("ends"), *sums))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends"]
    under_merged = nodes.where("node IS NULL AND parent IS NOT NULL").drop("parent_conv_id", "node").unionByName(
        merged.where("parent IS NOT NULL").drop("node"))
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.where("node IS NULL AND parent IS NULL").select(columns)
            .unionByName(under_merged.join(parents, "parent").select(columns))
            .unionByName(merged.where("parent IS NULL").withColumn("parent_conv_id", F.lit(None).cast("long")).select(columns)))


def prefix_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """prefix_trie with a byte as a token, and the digest of no ids where no conversation ends."""
    return prefix_trie(turns, conversations).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
