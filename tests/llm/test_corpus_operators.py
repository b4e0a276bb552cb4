"""Each corpus operator against a plain version of what it computes, and over odd and empty tables."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from foreman.llm import (byte_pairs, components, fingerprints, jaccard, language, line_dedup, mixing, personal_data,
                         quality, shards, top_k)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _labels(spark):
    return spark.createDataFrame([(k, k % 2) for k in range(12)], "doc_id long, quality int")


OPERATORS = {
    "mixing": mixing.mix_sources, "language": language.identify_languages,
    "fingerprints": fingerprints.compare_with_edits, "plain fingerprints": fingerprints.fingerprint_documents,
    "shards": shards.shard_documents, "jaccard": jaccard.link_similar,
    "encoding": lambda d: byte_pairs.encoding_digests(d, byte_pairs.read_ranks()),
    "quality": lambda d: quality.score_quality(d, _labels(d.sparkSession)),
    "personal data": personal_data.personal_data_report, "lines": line_dedup.drop_repeated_lines,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(name, odd_documents, no_documents):
    ids = sorted(r.doc_id for r in OPERATORS[name](odd_documents).collect())
    assert ids == list(range(12))
    assert OPERATORS[name](no_documents).collect() == []


def test_top_k_equals_full_scan(spark):
    draw = np.random.default_rng(7)
    rows = [(k, [float(x) for x in draw.normal(size=6).round(1)]) for k in range(300)]
    rows += [(300, None), (301, [1.0, None]), (302, [float("nan")]), (303, [float("inf")]), (304, []), (None, [1.0]),
             (305, rows[0][1])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in top_k.top_k(frame, F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    whole = {k: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for k, v in rows
             if k is not None and v and None not in v and np.isfinite(v).all()}
    whole[304] = np.zeros(6, int)
    for query in (k for k in whole if k % 50 == 0):
        scores = sorted((-int(whole[query] @ v), k) for k, v in whole.items() if k != query)[:5]
        assert sorted(got[query]) == [(n + 1, k, -s) for n, (s, k) in enumerate(scores)]


def test_sainte_lague_deals_to_the_highest_quotient():
    draw = random.Random(3)
    for _ in range(60):
        weights, seats = [draw.randint(0, 50) for _ in range(draw.randint(1, 9))], draw.randint(0, 200)
        dealt = [0] * len(weights)
        for _ in range(seats if sum(weights) else 0):
            best = max(range(len(weights)), key=lambda k: (Fraction(weights[k], 2 * dealt[k] + 1), -k))
            dealt[best] += 1
        assert mixing.sainte_lague(np.array(weights), seats).tolist() == dealt


def test_mix_meets_its_targets(documents):
    rows = mixing.mix_sources(documents).join(documents.select("doc_id", "source", "text"), "doc_id").toPandas()
    assert (rows["size"] == rows["text"].map(lambda t: len(WORD.findall(t or "")))).all()
    assert (rows["taken"] <= 2 * rows["size"]).all()
    by_source = rows.groupby("source").agg(taken=("taken", "sum"), target=("target", "first"))
    assert ((by_source["taken"] - by_source["target"]).abs() <= 2 * mixing.BLOCK_WORDS).all()
    mixed = mixing.mixed_texts(documents, mixing.mix_sources(documents)).toPandas()
    assert mixed["text"].map(lambda t: len(WORD.findall(t))).sum() == rows["taken"].sum()


def test_languages_of_held_out_texts(documents):
    truth = {r.doc_id: r.lang for r in documents.select("doc_id", "lang").collect()}
    rows = [r for r in language.identify_languages(documents).collect() if r.held_out]
    assert np.mean([truth[r.doc_id] == r.lang_pred for r in rows]) > 0.97


def test_text_without_letters_has_no_language(odd_documents):
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(odd_documents).collect()}
    assert [found[k] for k in range(4)] == [language.UNKNOWN] * 4 and found[8] != language.UNKNOWN


def test_fingerprints_meet_the_next_document(documents):
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    order = sorted(texts, reverse=True)
    rows = {r.doc_id: r for r in fingerprints.compare_with_edits(documents).collect()}
    for doc_id, follower in zip(order, order[1:] + order[:1], strict=True):
        text, half = texts[doc_id], len(texts[doc_id]) // 2
        edited = text[:len(text) - half] + texts[follower][:half]
        assert rows[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[doc_id].fingerprint == fingerprints.fingerprint(text)
    assert np.mean([r.near_edited > r.near_next + 0.2 for r in rows.values()]) > 0.95


def test_fingerprint_does_not_depend_on_segments(monkeypatch):
    text = "".join(random.Random(5).choices("abcdef ghi", k=5_000))
    whole = fingerprints.fingerprint(text)
    monkeypatch.setattr(fingerprints, "SEGMENT", 97)
    assert fingerprints.fingerprint(text) == whole


def test_shards_are_equal_and_gapless(documents):
    rows = shards.shard_documents(documents).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 24 and sizes.max() - sizes.min() <= 2 * rows["size"].max()
    assert all(sorted(part) == list(range(len(part))) for _, part in rows.groupby("shard")["slot"])


def test_equal_texts_share_a_shard(spark, documents):
    """A made-up text takes two fifths of a shard, another more than a whole one."""
    total = documents.selectExpr("sum(octet_length(text) + 8)").first()[0]
    extra = [(10**6 + k, "a" * 992) for k in range(total // 24 * 2 // 5 // 1000)]
    extra += [(2 * 10**6 + k, "b" * 992) for k in range(total // 16 // 1000)]
    both = documents.select("doc_id", "text").unionByName(spark.createDataFrame(extra, "doc_id long, text string"))
    rows = shards.shard_documents(both).join(both, "doc_id").toPandas()
    spread = rows.groupby(rows["text"].fillna("")).agg(shards=("shard", "nunique"), size=("size", "sum"))
    target = rows["size"].sum() / 24
    assert (spread.loc[spread["size"] <= target, "shards"] == 1).all() and spread.loc["b" * 992, "shards"] == 2
    assert (rows["size"] == rows["text"].map(lambda t: len((t or "").encode()) + 8)).all()
    assert (rows["text_crc32"] == rows["text"].map(lambda t: zlib.crc32((t or "").encode()))).all()
    sizes = rows.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 2 * rows["size"].max()


def test_tree_encoding_equals_the_tokenizer():
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tree = byte_pairs.TreeEncoder(byte_pairs.read_ranks(), part_bytes=96)
    draw = random.Random(5)
    pieces = ["a", "b", " ", "  ", "\n", "'s", "'", "!", "é", "1", "23", "<|endoftext|>", "the", "漢", "😀", "\t", "'ll"]
    for _ in range(400):
        text = "".join(draw.choices(draw.sample(pieces, draw.randint(1, len(pieces))), k=draw.randint(0, 900)))
        ids = plain.encode(text, add_special_tokens=False).ids
        assert tree.encode(text).tolist() == ids
        assert tree.decode(np.array(ids)) == plain.decode(ids, skip_special_tokens=False) == text


def test_components_of_a_path_and_a_star(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 160)] + [(7, 7)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert sorted(map(tuple, found)) == [(k, 1) for k in range(1, 41)] + [(k, 100) for k in range(100, 160)]


@pytest.mark.parametrize("block, part_bytes", [(1_000, 1 << 26), (5, 500)])
def test_similar_documents_equal_all_pairs(spark, monkeypatch, block, part_bytes):
    """Small blocks search the same cells block against block; small parts count the same shingles in more tasks."""
    monkeypatch.setattr(jaccard, "BLOCK_DOCS", block)
    monkeypatch.setattr(jaccard, "PART_BYTES", part_bytes)
    draw, texts = random.Random(9), [None, "", "one two", "ONE two", "three"]
    for _ in range(12):
        base = draw.choices([f"w{k}" for k in range(400)], k=draw.randint(5, 90))
        for _ in range(draw.randint(1, 9)):
            copy = list(base)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    rows = jaccard.link_similar(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    near = {k: {j for j, other in enumerate(sets) if j != k and own & other
                and 100 * len(own & other) >= 80 * len(own | other)} for k, own in enumerate(sets)}
    for row in rows:
        reached, todo = {row.doc_id}, [row.doc_id]
        while todo:
            new = near[todo.pop()] - reached
            reached |= new
            todo += new
        assert (row.n_shingles, row.component_id, row.n_links) == (
            len(sets[row.doc_id]), min(reached), len(near[row.doc_id]))


def test_personal_data_equals_plain_matching(spark, documents):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind: str, span: str) -> bool:
        digits = re.sub("[^0-9]", "", span)
        if kind == "ip":
            return all(int(part) < 256 for part in span.split("."))
        if kind == "card":
            doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
            return 13 <= len(digits) <= 19 and sum(v - 9 * (v > 9) for v in doubled) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    # Made-up personal data for the test.
    invented = ["é a@b.co_x@d.org, x@y@z.com 1.2.3.4.5.6.7.8 300.1.1.1 0010.1.2.3", "4111 1111-1111 1111 +1 (555) 123-4567.",
                "7" * 30_000, "a." * 20_000, "iban GB82WEST12345698765432, ssn 078-05-1120, 078-05-1120",
                " ".join(["17, 4"] * 60_000), "4111 1111 1111 1111 " * 3, "1234567890 4111111111111111, 4111111111111111-1-1-1-1",
                "ping 8.8.8.8", "+1 2 3 4 5 6 7 8 9", "4 1 1 1 1 1 1 1 1 1 1 1 1 1 1 1"]
    extra = spark.createDataFrame([(-1 - k, t) for k, t in enumerate(invented)], "doc_id long, text string")
    both = documents.select("doc_id", "text").unionByName(extra)
    texts = {r.doc_id: r.text or "" for r in both.collect()}
    for row in personal_data.personal_data_report(both).collect():
        spans = [f"{kind}:{m.start()}:{m.end()}" for kind, p in patterns.items()
                 for m in re.finditer(p, texts[row.doc_id]) if valid(kind, m[0])]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.spans.startswith(",".join(spans))
        if row.doc_id == -5:
            assert "iban:5:27" in row.spans and row.spans.count("ssn:") == 2


def test_edit_distance_and_segment_keys(spark):
    draw, rows = random.Random(3), []
    for _ in range(800):
        left = "".join(draw.choices("abcé", k=draw.randint(0, 14)))
        right = list(left)
        for _ in range(draw.randint(0, 4)):
            k = draw.randint(0, len(right))
            right[k:k + draw.randint(0, 1)] = draw.choices("abx", k=draw.randint(0, 1))
        rows.append((left, "".join(right)))
    frame = spark.createDataFrame(rows, "a string, b string")
    keys = F.arrays_overlap(line_dedup.segment_keys(F.col("a")), line_dedup.probe_keys(F.col("b")))
    narrow = F.arrays_overlap(*[F.transform(line_dedup.narrow_keys(F.col(c)), lambda key: key["cell"]) for c in "ab"])
    for near, expected, *met in frame.select(line_dedup.within_edits(F.col("a"), F.col("b")),
                                             F.levenshtein("a", "b") <= line_dedup.MAX_EDITS, keys, narrow).collect():
        assert near == expected and (all(met) or not expected)


def test_repeated_lines_stay_once(spark):
    line = "Read more about this on our site."
    texts = [f"Text {k}, all its own.\n{line}\n\nyes" for k in range(8)] + [line.replace("more", "mor"), f"{line}\n{line}", None]
    rows = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: r.text for r in rows}
    assert found[0] == texts[0] and found[10] is None and found[8] == found[9] == ""
    assert all(found[k] == f"Text {k}, all its own.\n" for k in range(1, 8))
    left = Counter(part for t in found.values() if t for part in t.split("\n"))
    assert left[line] == left["yes"] == 1


def test_long_lines_repeat_from_the_second_time(spark):
    passage = "A passage of some length that two documents share."
    texts = [f"One.\n{passage}\nshort", f"Two.\n{passage}\nshort"]
    rows = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in rows} == {0: texts[0], 1: "Two.\nshort"}


@pytest.mark.parametrize("part_lines", [200, 4, 3])
def test_one_line_of_each_group_of_variants_stays(spark, monkeypatch, part_lines):
    """With small parts, the same lines meet in narrower cells."""
    monkeypatch.setattr(line_dedup, "PART_LINES", part_lines)
    draw, lines = random.Random(4), [f"You are visitor number {k:03} of this page." for k in range(0, 120)]
    for _ in range(25):
        base = "".join(draw.choices("abcdé ", k=draw.randint(24, 40))) + "."
        for _ in range(draw.randint(1, 4)):
            k = draw.randrange(len(base))
            base = base[:k] + draw.choice(["", "x", "yz"]) + base[k + draw.randint(0, 2):]
            lines.append(base)
    # Made-up near copies of one line: some changed words are variants, most are not.
    words = [f"{''.join(draw.choices('aeinst', k=4))}" for _ in range(20)]
    for k in range(80):
        changed = list(words)
        for place in draw.sample(range(20), draw.randint(1, 3)):
            changed[place] = draw.choice([changed[place][:-1] + draw.choice("xyz"), "".join(draw.choices("bcdfg", k=5))])
        lines.append(" ".join(changed))
    lines += [" ".join(words)] if part_lines > 3 else []
    lines = [line for line in dict.fromkeys(lines) if len(line) >= line_dedup.MIN_CHARS]
    draw.shuffle(lines)
    pairs = spark.createDataFrame(list(enumerate(lines)), "k long, line string")
    near = (pairs.alias("a").crossJoin(pairs.alias("b")).where("a.k < b.k AND levenshtein(a.line, b.line) <= 2")
            .selectExpr("a.k", "b.k").collect())
    group = list(range(len(lines)))
    for a, b in near:
        group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    rows = line_dedup.drop_repeated_lines(pairs.selectExpr("k AS doc_id", "line AS text")).collect()
    assert {r.doc_id for r in rows if r.text} == set(group)


def test_near_copies_are_not_compared_pair_by_pair(spark, monkeypatch):
    """Made-up near copies of one line, each with another word in one place; two are variants of each other."""
    compared, linked = [], line_dedup._linked
    monkeypatch.setattr(line_dedup, "_linked", lambda pairs, texts: compared.append(pairs.distinct().count()) or linked(pairs, texts))
    draw = random.Random(5)
    words = ["".join(draw.choices("aeinst", k=5)) for _ in range(50)]
    lines = [" ".join(words[:k % 50] + ["".join(draw.choices("bcdfgklm", k=9))] + words[k % 50 + 1:]) for k in range(400)]
    lines.append(lines[7][:-1] + "x")
    rows = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in rows if not r.text} == {400}
    assert sum(compared) < 20 * len(lines)


def test_near_copies_changed_in_the_same_places_are_not_compared_pair_by_pair(spark, monkeypatch):
    """Made-up near copies of one line, each with a word put in at one of four places; two are variants of each other."""
    compared, pairs_of = [], line_dedup._pairs
    monkeypatch.setattr(line_dedup, "_pairs", lambda cells: compared.append(pairs_of(cells).count()) or pairs_of(cells))
    draw = random.Random(6)
    words = ["".join(draw.choices("aeinst", k=5)) for _ in range(50)]
    lines = [" ".join(words[:k % 4 * 12 + 5] + ["".join(draw.choices("bcdfgklmpqrvwxz", k=12))] + words[k % 4 * 12 + 5:]) for k in range(400)]
    lines.append(lines[7][:-1] + "x")
    rows = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in rows if not r.text} == {400}
    assert sum(compared) < 13 * len(lines)


def test_quality_of_unseen_labels(spark, documents):
    labels = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "labels.parquet"))
    half = labels.where("doc_id % 2 = 0")
    rows = quality.score_quality(documents, half).join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    assert np.mean([r.keep == bool(r.quality) for r in rows]) > 0.95


def test_one_document_of_each_group_stays(spark):
    """Made-up rows: a part loaded twice, copies without an id, and an id that two texts share."""
    import corpus_pipeline
    one, two = (" ".join(f"{word}{k}" for k in range(30)) for word in ("red", "blue"))
    rows = [(1, one), (1, one), (None, one), (2, two), (2, "a text of its own"), (3, two)]
    kept = corpus_pipeline.one_per_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(r.text for r in kept) == sorted([one, two, "a text of its own"])


def test_pipeline_over_odd_documents(spark, odd_documents, tmp_path):
    import corpus_pipeline
    odd_documents.write.parquet(str(tmp_path / "documents.parquet"))
    tokens = {r.doc_id: r.token_ids for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert tokens and set(tokens) <= {4, 5, 7, 8, 9, 11} and all(tokens.values())
