"""Distinct word shingles of many texts at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from foreman.llm.arrow_text import utf8

WORDS = 5
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_random = np.random.default_rng(20240229)
_BYTE_HASH = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_WORD_FACTORS = _random.integers(1, 1 << 63, WORDS, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(column: pa.Array, separators: np.ndarray = _SPACE,
                alike: np.ndarray = _LOWER) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, A-Z lower-cased, and where each row's words start and end.

    ``separators`` tells for each byte value whether it parts words; ``alike``
    names the byte that each byte counts as within a word.
    """
    raw, starts, ends = utf8(column)
    if not len(raw):
        return np.zeros(0, np.uint64), starts * 0, starts * 0
    space = separators[raw]
    after_space = np.concatenate([[True], space[:-1]])
    after_space[starts[starts < len(raw)]] = True
    heads = np.flatnonzero(after_space & ~space)
    if not len(heads):
        return np.zeros(0, np.uint64), starts * 0, starts * 0
    lengths = np.diff(np.append(heads, len(raw)))
    offsets = np.arange(heads[0], len(raw)) - np.repeat(heads, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE))
    values = _BYTE_HASH[alike[raw[heads[0]:]]] * powers[offsets]
    values[space[heads[0]:]] = 0
    hashes = mix(np.add.reduceat(values, heads - heads[0]))
    return hashes, np.searchsorted(heads, starts), np.searchsorted(heads, ends)


@dataclass(frozen=True)
class ShingleSets:
    """All rows' distinct shingles, sorted by shingle, with the row each belongs to.

    digests holds 128 bits per row that are equal for equal sets.
    """
    shingles: np.ndarray
    rows: np.ndarray
    sizes: np.ndarray
    digests: np.ndarray


def shingle_sets(column: pa.Array) -> ShingleSets:
    """A text of fewer than WORDS words has its whole word sequence as its one shingle."""
    hashes, first, last = word_hashes(column)
    words = last - first
    counts = np.where(words >= WORDS, words - WORDS + 1, np.minimum(words, 1))
    rows = np.repeat(np.arange(len(words)), counts)
    begins = np.cumsum(counts) - counts
    at = np.arange(len(rows)) - begins[rows] + first[rows]
    padded = np.concatenate([hashes, np.zeros(WORDS, np.uint64)])
    short = words[rows] < WORDS
    values = np.zeros(len(rows), np.uint64)
    for k in range(WORDS):
        part = padded[at + k] * _WORD_FACTORS[k]
        part[short & (k >= words[rows])] = 0
        values += part
    values = mix(values)
    order = np.argsort(values, kind="stable")
    shingles, rows = values[order], rows[order]
    if len(shingles):
        new = np.concatenate([[True], (shingles[1:] != shingles[:-1]) | (rows[1:] != rows[:-1])])
        shingles, rows = shingles[new], rows[new]
    sizes = np.bincount(rows, minlength=len(words)).astype(np.int64)
    digests = np.zeros((len(words), 2), np.uint64)
    np.add.at(digests[:, 0], rows, mix(shingles + np.uint64(1)))
    np.add.at(digests[:, 1], rows, mix(shingles * _BASE))
    return ShingleSets(shingles, rows, sizes, digests)
