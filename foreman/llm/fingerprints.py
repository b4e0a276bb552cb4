"""Context-triggered piecewise hashing of documents.

A rolling hash over the last few characters decides where a text is cut, so an
edit moves only the cuts beside it.  Each piece is hashed to one character of a
signature.  The mean piece length (the block size, a power of two) follows from
the text's length; the fingerprint holds the signatures at the block size and
at twice it, so that texts of somewhat different length can be compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreman.llm.arrow_text import text_pieces
from foreman.llm.neighbours import descending_ranges
from foreman.session import ship_package

WINDOW = 7
SIGNATURE_LENGTH = 64
SEGMENT = 1 << 20
# Signature characters come from 16,384 CJK ideographs: unrelated pieces then practically never agree.
FIRST_MARK, MARKS = 0x4E00, 1 << 14
_ODD = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _mix(values: np.ndarray) -> np.ndarray:
    values = values * _ODD
    values ^= values >> np.uint64(32)
    values *= _STEP
    values ^= values >> np.uint64(29)
    return values


def _block_bits(length: int) -> int:
    return max(0, (length // SIGNATURE_LENGTH).bit_length() - 1)


def fingerprint(text: str) -> str:
    """``block size:signature:signature at twice the block size`` of a whole text.

    Equal texts have equal fingerprints; the empty text has ``1::``.  Long texts
    are hashed in segments, so the working memory does not grow with them.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    bits = _block_bits(len(codes))
    signatures: list[list[np.ndarray]] = [[], []]
    open_sum, open_start = [np.uint64(0), np.uint64(0)], [0, 0]
    for low in range(0, len(codes), SEGMENT):
        high = min(low + SEGMENT, len(codes))
        seen = max(0, low - WINDOW + 1)
        chars = codes[seen:high].astype(np.uint64)
        rolling = chars.copy()
        for back in range(1, WINDOW):
            rolling[back:] += chars[:-back] * np.uint64(2 * back * back + 1) << np.uint64(back)
        rolling = _mix(rolling[low - seen:])
        chars = chars[low - seen:]
        for level in (0, 1):
            mask = np.uint64((1 << (bits + level)) - 1)
            cuts = np.flatnonzero((rolling & mask) == 0) + 1
            edges = np.concatenate([[0], cuts[cuts < len(chars)]])
            starts = edges + low
            starts[0] = open_start[level]
            lengths = np.diff(np.append(edges, len(chars)))
            offsets = np.arange(low, high) - np.repeat(starts, lengths)
            sums = np.add.reduceat(_mix((chars + np.uint64(1)) * _STEP + offsets.astype(np.uint64)), edges)
            sums[:1] += open_sum[level]
            ended = len(cuts) and cuts[-1] == len(chars)
            signatures[level].append(sums if ended else sums[:-1])
            open_sum[level] = np.uint64(0) if ended else sums[-1]
            open_start[level] = high if ended else int(starts[-1])
    for level in (0, 1):
        if open_start[level] < len(codes):
            signatures[level].append(np.array([open_sum[level]]))
    marks = ["".join(map(chr, (_mix(np.concatenate(s)) % np.uint64(MARKS)).astype(np.int64) + FIRST_MARK)) if s else ""
             for s in signatures]
    return f"{1 << bits}:{marks[0]}:{marks[1]}"


def likeness(left: Column, right: Column) -> Column:
    """0 to 1: one minus the edit distance of the signatures, as a share of the longer one.

    Fingerprints compare at a block size that both have; with none in common
    the likeness is 0.  Equal fingerprints have likeness 1.
    """
    a, b = F.split(left, ":"), F.split(right, ":")
    size_a, size_b = a[0].cast("long"), b[0].cast("long")

    def near(x: Column, y: Column) -> Column:
        longer = F.greatest(F.length(x), F.length(y), F.lit(1))
        return 1.0 - F.levenshtein(x, y) / longer

    return (F.when(left == right, F.lit(1.0))
            .when(size_a == size_b, F.greatest(near(a[1], b[1]), near(a[2], b[2])))
            .when(size_a == 2 * size_b, near(a[1], b[2]))
            .when(size_b == 2 * size_a, near(a[2], b[1]))
            .otherwise(0.0))


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` of every whole text; NULL counts as empty."""
    ship_package(documents.sparkSession)

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            marks = [fingerprint(t or "") for t in piece.column("text").to_pylist()]
            yield pa.record_batch({"doc_id": piece.column("doc_id"), "fingerprint": pa.array(marks, pa.string())})

    return documents.select("doc_id", "text").mapInArrow(
        prints, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, fingerprint string")


def _with_edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each row, its follower and its edited text; rows come sorted by range."""
    held = None  # the last row, until its follower is seen: range, guest, doc_id, text, fingerprint
    for piece in text_pieces(batches):
        out = []
        columns = [piece.column(c).to_pylist() for c in ("range", "guest", "doc_id", "text")]
        for area, guest, doc_id, text in zip(*columns, strict=True):
            if guest and (held is None or held[0] != area or held[1]):
                continue
            text = text or ""
            mark = fingerprint(text)
            if held is not None and held[0] == area:
                kept = held[3][:len(held[3]) - len(held[3]) // 2]
                edited = kept + text[:len(held[3]) // 2]
                out.append((held[2], len(held[3]), hashlib.sha256(edited.encode()).hexdigest(), held[4],
                            fingerprint(edited), mark))
            held = (area, guest, doc_id, text, mark)
        names = ("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "next_fingerprint")
        kinds = (pa.int64(), pa.int64(), *[pa.string()] * 4)
        yield pa.record_batch({n: pa.array([r[k] for r in out], t)
                               for k, (n, t) in enumerate(zip(names, kinds, strict=True))})


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """How well fingerprints tell an edited copy from another document.

    Each document is compared with a copy whose last half is replaced by the
    start of the next document, and with that next document itself.  Documents
    follow each other by descending id, the first after the last; rows with
    equal ids follow each other in the order of a hash of their texts.
    """
    ship_package(documents.sparkSession)
    placed = descending_ranges(documents.select(F.col("doc_id").cast("long"), "text"), "doc_id")
    ordered = (placed.repartition(F.col("range"))
               .sortWithinPartitions("range", "guest", F.desc("order_key"), F.xxhash64("text"))
               .select("range", "guest", "doc_id", "text"))
    compared = ordered.mapInArrow(
        _with_edited, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                      "edited_fingerprint string, next_fingerprint string")
    return compared.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
