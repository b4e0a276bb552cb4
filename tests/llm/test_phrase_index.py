"""Phrase and proximity search against plain scans over small made-up texts."""

import random
import re

import pytest

from foreman.llm import phrase_index

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _texts(seed, count, most, vocabulary):
    draw = random.Random(seed)
    return [" ".join(draw.choices(vocabulary, k=draw.randint(0, most))) for _ in range(count)]


@pytest.fixture
def corpus(spark):
    vocabulary = ["a", "b", "É", "x1"]
    items = [*_texts(1, 60, 14, vocabulary), None, "", "...", "A, b! a-B"]
    documents = [*_texts(2, 90, 60, vocabulary), None, "", "?!", items[3], "a " * 3_000, items[0] + ". " + items[1]]
    documents += [f"w{k} {items[k]} w{k}".upper() for k in range(20)]
    return documents, items


def _frames(spark, documents, items):
    return (spark.createDataFrame([(k // 2 * 2, t, "n") for k, t in enumerate(documents)],
                                  "doc_id long, text string, segment string").repartition(3),
            spark.createDataFrame([(k, t, 0) for k, t in enumerate(items)], "item_id long, text string, item int"))


@pytest.mark.parametrize("segment_bytes, block_bytes", [(4 << 20, 1 << 20), (300, 200)])
def test_contamination_equals_a_scan(spark, corpus, monkeypatch, segment_bytes, block_bytes):
    """Small segments and blocks give the same; two rows share each id."""
    monkeypatch.setattr(phrase_index, "BLOCK_BYTES", block_bytes)
    documents, items = corpus
    expected = []
    for k, text in enumerate(documents):
        words, hit, found = _words(text), set(), set()
        for item, wanted in enumerate(map(_words, items)):
            size = min(len(wanted), 10)
            windows = {tuple(wanted[j:j + size]) for j in range(len(wanted) - size + 1)} if size else set()
            for j in range(len(words) - size + 1):
                if tuple(words[j:j + size]) in windows:
                    hit.update(range(j, j + size))
                    found.add(str(item))
        expected.append((k // 2 * 2, len(words), len(hit), sorted(found)))
    documents, items = _frames(spark, documents, items)
    index = phrase_index.store_index(documents, segment_bytes=segment_bytes)
    rows = phrase_index.contamination(index, items).collect()
    assert sorted(map(tuple, rows)) == sorted(expected)


def test_nearby_words_equal_a_scan(spark):
    vocabulary = [f"w{k}" for k in range(12)]
    items, documents = _texts(3, 40, 6, vocabulary), _texts(4, 60, 50, vocabulary)
    within, expected = 7, set()
    for k, text in enumerate(documents):
        words = text.split()
        for item, wanted in enumerate(items):
            wanted = set(wanted.split())
            if wanted and any(wanted <= set(words[j:j + within]) for j in range(len(words))):
                expected.add((k, str(item)))
    frames = _frames(spark, documents, items)
    index = phrase_index.store_index(frames[0].selectExpr("monotonically_increasing_id() AS doc_id", "text"))
    texts = {(r.segment, n): i for r in index.collect() for n, i in enumerate(r.doc_ids)}
    by_id = {r.doc_id: r.text for r in frames[0].selectExpr("monotonically_increasing_id() AS doc_id", "text").collect()}
    found = set()
    for hit in phrase_index.find_nearby(index, frames[1], within).collect():
        text = by_id[texts[hit.segment, hit.row]]
        assert hit.end - hit.start <= within
        assert set(items[int(hit.item_id)].split()) <= set(text.split()[hit.start:hit.end])
        found |= {(k, hit.item_id) for k, other in enumerate(documents) if other == text}
    assert found == expected


def test_empty_tables(spark, corpus):
    documents, items = _frames(spark, *corpus)
    assert phrase_index.contamination_report(documents.limit(0), items).collect() == []
    assert {r.n_hit for r in phrase_index.contamination_report(documents, items.limit(0)).collect()} == {0}
