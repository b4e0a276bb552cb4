"""Byte-pair encoding of long texts by tree concatenation.

A long text is halved until its parts are short.  The parts are encoded
independently, in parallel threads, and neighbours are then joined pair by
pair.  At each join a window over both sides is encoded
again and grown until its first tokens are those the left part has there and
its last tokens those the right part has.  Byte-pair merges on either side of a
shared token do not depend on each other, so the joined tokens are exactly
those of the whole text.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreman.llm.arrow_text import text_pieces
from foreman.session import ship_package

PART_BYTES = 8_192
THREADS = 2
# The first window reaches further than any special token is long.
FIRST_REACH = 64
AGREEING_TOKENS = 2
# How byte-level BPE splits a text before merging, and the one special token of the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


class TreeEncoder:
    """Encodes with a byte-level BPE vocabulary given as lines of base64 token and rank."""

    def __init__(self, ranks: bytes, part_bytes: int = PART_BYTES):
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        special = {END_OF_TEXT: max(tokens.values()) + 1}
        self.tokenizer = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens=special)
        self.part_bytes = part_bytes
        self.threads = ThreadPoolExecutor(THREADS)
        self.lengths = np.zeros(len(tokens) + 1, np.int64)
        for token, rank in (tokens | {k.encode(): v for k, v in special.items()}).items():
            self.lengths[rank] = len(token)

    def _encode(self, part: bytes) -> np.ndarray:
        return self.tokenizer.encode_to_numpy(part.decode(), allowed_special="all").astype(np.uint32, copy=False)

    def _halves(self, data: bytes) -> list[bytes]:
        if len(data) <= self.part_bytes:
            return [data]
        middle = len(data) // 2
        while middle < len(data) and data[middle] & 0xC0 == 0x80:
            middle += 1
        if middle == len(data):
            return [data]
        return self._halves(data[:middle]) + self._halves(data[middle:])

    def _reach(self, ids: np.ndarray, data: bytes, reach: int, from_end: bool) -> tuple[int, int]:
        """The fewest tokens, and their bytes, that span ``reach`` bytes and end between characters."""
        near = ids[::-1][:reach + 8] if from_end else ids[:reach + 8]
        spans = np.cumsum(self.lengths[near])
        for k in range(int(np.searchsorted(spans, reach)), len(spans)):
            at = len(data) - int(spans[k]) if from_end else int(spans[k])
            if at in (0, len(data)) or data[at] & 0xC0 != 0x80:
                return k + 1, int(spans[k])
        return len(ids), len(data)

    def join(self, left: tuple[bytes, np.ndarray], right: tuple[bytes, np.ndarray]) -> tuple[bytes, np.ndarray]:
        """The tokens of two neighbouring parts, as if they had been encoded as one text."""
        reach = FIRST_REACH
        while True:
            before, before_bytes = self._reach(left[1], left[0], reach, from_end=True)
            after, after_bytes = self._reach(right[1], right[0], reach, from_end=False)
            window = self._encode(left[0][len(left[0]) - before_bytes:] + right[0][:after_bytes])
            kept = len(left[1]) - before
            left_agrees = kept == 0 or np.array_equal(
                window[:AGREEING_TOKENS], left[1][kept:kept + AGREEING_TOKENS])
            right_agrees = after == len(right[1]) or np.array_equal(
                window[-AGREEING_TOKENS:], right[1][max(0, after - AGREEING_TOKENS):after])
            if left_agrees and right_agrees:
                return left[0] + right[0], np.concatenate([left[1][:kept], window, right[1][after:]])
            reach *= 2

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a whole text."""
        parts = self._halves(text.encode())
        if len(parts) == 1:
            return self._encode(parts[0])
        level = list(zip(parts, self.threads.map(self._encode, parts), strict=True))
        while len(level) > 1:
            odd = level[len(level) // 2 * 2:]
            level = [self.join(a, b) for a, b in zip(level[::2], level[1::2], strict=False)] + odd
        return level[0][1]

    def decode(self, ids: np.ndarray) -> str:
        return self.tokenizer.decode(ids.tolist())


@lru_cache(maxsize=1)
def _encoder(ranks: bytes) -> TreeEncoder:
    return TreeEncoder(ranks)


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A vocabulary's rank file from ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_documents(documents: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id, token_ids, decoded`` of every whole text; NULL counts as empty.

    ``decoded`` is the text that the ids give back.
    """
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for piece in text_pieces(batches):
            ids = [encoder.encode(t or "") for t in piece.column("text").to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
            values = pa.array(np.concatenate(ids).astype(np.int32))
            yield pa.record_batch({"doc_id": piece.column("doc_id"),
                                   "token_ids": pa.ListArray.from_arrays(pa.array(offsets), values),
                                   "decoded": pa.array([encoder.decode(i) for i in ids], pa.string())})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, token_ids array<int>, decoded string")


def encoding_digests(documents: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: encodings small enough to compare and store."""
    encoded = encode_documents(documents, ranks)
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return encoded.mapInArrow(_digest, schema)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("token_ids")
        flat, edges = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "n_tokens": np.diff(edges).astype(np.int64),
            "ids_sha256": [hashlib.sha256(flat[a:b].tobytes()).hexdigest()
                           for a, b in zip(edges[:-1], edges[1:], strict=True)],
            "decoded_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in batch.column("decoded").to_pylist()]})
