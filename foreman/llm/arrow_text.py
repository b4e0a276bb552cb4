"""Text columns of Arrow batches as NumPy arrays, in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20


def text_pieces(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a piece holds one row, or rows of at most ``limit`` bytes of text."""
    for batch in batches:
        _, starts, ends = utf8(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(ends, starts[first] + limit, side="right"))
            last = max(last, first + 1)
            yield batch.slice(first, last - first)
            first = last


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, with each row's start and end; NULL rows are empty."""
    rows = len(column)
    if rows == 0:
        return np.zeros(0, np.uint8), np.zeros(0, np.int64), np.zeros(0, np.int64)
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + rows + 1]
    ends = ends.astype(np.int64)
    low, high = int(ends[0]), int(ends[-1])
    raw = np.frombuffer(data, np.uint8)[low:high] if data is not None and high > low else np.zeros(0, np.uint8)
    ends = ends - low
    return raw, ends[:-1], ends[1:]


def code_points(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same in Unicode code points."""
    raw, starts, ends = utf8(column)
    codes = np.frombuffer(raw.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    before = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    return codes, before[starts], before[ends]


def packed(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second bytes and so on, which compresses well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpacked(blob: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(blob, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()
