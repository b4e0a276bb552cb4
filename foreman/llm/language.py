"""Language identification with one Bloom filter slot array for all languages.

Every slot holds a bit mask with one bit per language, so a look-up of an
n-gram's few slots and an AND of their masks tells at once which languages know
it.  A text's n-grams are counted per language, the counts are corrected for
the filter's false positives, and the language with the largest count wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foreman.llm.arrow_text import code_points, text_pieces
from foreman.session import ship_package

UNKNOWN = "und"
SLOT_BITS = 20
_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


@dataclass(frozen=True)
class LanguageFilter:
    """Slot masks (one column per 64 languages), language names by bit, false-positive rates."""
    languages: tuple[str, ...]
    masks: np.ndarray
    false_rates: np.ndarray


@lru_cache(maxsize=1)
def _folded_letters() -> np.ndarray:
    """By code point: the lower-case letter, or 0 for anything that is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def letter_trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One trigram per letter: the letter between its neighbours, blanks where those are no letters.

    Returns the trigrams, and where each row's trigrams start and end.
    """
    codes, starts, ends = code_points(column)
    if not len(codes):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
    letters = _folded_letters()[codes].astype(np.uint64)
    left = np.concatenate([letters[:1] * 0, letters[:-1]])
    right = np.concatenate([letters[1:], letters[:1] * 0])
    full = starts < ends
    left[starts[full]] = 0
    right[ends[full] - 1] = 0
    grams = (left << np.uint64(42)) | (letters << np.uint64(21)) | right
    there = letters > 0
    before = np.concatenate([[0], np.cumsum(there)])
    return grams[there], before[starts], before[ends]


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    mixed = grams ^ (grams >> np.uint64(29))
    return [(mixed * np.uint64(m)) >> np.uint64(64 - SLOT_BITS) for m in _MULTIPLIERS]


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in text_pieces(batches):
        grams, starts, ends = letter_trigrams(piece.column("text"))
        langs = piece.column("lang").to_pylist()
        for lang in sorted(set(langs)):
            own = [grams[s:e] for s, e, one in zip(starts, ends, langs, strict=True) if one == lang]
            found, counts = np.unique(np.concatenate(own), return_counts=True)
            yield pa.record_batch({"lang": pa.array([lang] * len(found), pa.string()),
                                   "gram": found.astype(np.int64), "n": counts.astype(np.int64)})


def learn_languages(labelled: DataFrame, sample_docs: int = 2_000, min_share: float = 5e-5) -> LanguageFilter:
    """Build the filter from texts with a known ``lang``.

    labelled: ``doc_id``, ``text``, ``lang``; rows without a text or language
    teach nothing.  About ``sample_docs`` documents per language are read,
    chosen by a hash of their id, which bounds the work at any corpus size.  A
    language keeps the trigrams that make up at least ``min_share`` of its own,
    so it keeps at most ``1 / min_share`` of them.  Without any labelled text
    the filter knows no language.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    labelled = labelled.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = labelled.groupBy("lang").agg((F.lit(float(sample_docs)) / F.count("*")).alias("share"))
    draw = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = labelled.join(F.broadcast(sizes), "lang").where(draw < F.col("share"))
    grams = (sample.select("lang", "text").mapInArrow(_count_trigrams, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    grams = grams.persist()
    totals = grams.groupBy("lang").agg(F.sum("n").alias("total"))
    known = (grams.join(F.broadcast(totals), "lang").where(F.col("n") >= F.col("total") * min_share)
             .select("lang", "gram").toPandas())
    grams.unpersist()
    languages = tuple(sorted(known["lang"].unique()))
    masks = np.zeros((1 << SLOT_BITS, max(1, -(-len(languages) // 64))), np.uint64)
    rates = []
    for k, lang in enumerate(languages):
        own = known.loc[known["lang"] == lang, "gram"].to_numpy().astype(np.uint64)
        bit = np.uint64(1 << (k % 64))
        for slots in _slots(own):
            masks[slots, k // 64] |= bit
        rates.append(float(((masks[:, k // 64] & bit) > 0).mean()) ** len(_MULTIPLIERS))
    return LanguageFilter(languages, masks, np.array(rates))


def knowledge(model: LanguageFilter, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text: its number of trigrams, and the share of them that each language knows."""
    grams, starts, ends = letter_trigrams(column)
    count = ends - starts
    shares = np.zeros((len(starts), len(model.languages)))
    for word in range(model.masks.shape[1]):
        known = np.full(len(grams), ~np.uint64(0))
        for slots in _slots(grams):
            known &= model.masks[slots, word]
        for k in range(64 * word, min(64 * word + 64, len(model.languages))):
            hits = np.concatenate([[0], np.cumsum((known >> np.uint64(k % 64)) & np.uint64(1), dtype=np.int64)])
            seen = hits[ends] - hits[starts]
            real = (seen - count * model.false_rates[k]) / (1 - model.false_rates[k])
            shares[:, k] = np.clip(real / np.maximum(count, 1), 0, 1)
    return count, shares


def language_of(model: LanguageFilter, text: str = "text") -> Column:
    """``lang, score`` of a whole text, from that text alone.

    The score is the share of the text's trigrams that the language knows.  A
    text that is NULL or has no letters is ``und`` with score 0; between equal
    languages the first name wins.
    """
    spark = SparkSession.getActiveSession()
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        names = np.array([*shared.value.languages, UNKNOWN], dtype=object)
        langs, scores = [names[:0]], [np.zeros(0)]
        for piece in text_pieces([pa.record_batch({"text": texts})]):
            count, shares = knowledge(shared.value, piece.column("text"))
            padded = np.column_stack([shares, np.full(len(count), -1.0)])
            best = np.where(count > 0, padded.argmax(axis=1), len(names) - 1)
            langs.append(names[best])
            scores.append(np.maximum(padded[np.arange(len(best)), best], 0.0))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(langs), pa.string()),
                                           pa.array(np.concatenate(scores))], ["lang", "score"])

    return F.arrow_udf(predict, "lang string, score double")(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, by their id, on which the filter is judged."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def identify_languages(documents: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score``; held-out documents teach the filter nothing."""
    model = learn_languages(documents.where(~held_out()))
    found = documents.select("doc_id", held_out().alias("held_out"), language_of(model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
