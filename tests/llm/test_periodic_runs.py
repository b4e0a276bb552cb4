"""Runs found through named factors against a plain search over every period."""

import random

from foreman.llm import periodic_runs


def _plain_runs(words):
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            length = end - start
            if length >= max(24, 3 * period) and not any(
                    s <= start and end <= s + n and period % q == 0 for s, n, q in found):
                found.append((start, length, period))
            start = max(start + 1, end - period + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def _texts():
    """Made-up texts: loops of random loops, alone, side by side and cut off anywhere."""
    draw, texts = random.Random(11), [None, "", " \n", "a", "a " * 23, "a " * 24, "A a " * 12, "x" * 40_000]
    for _ in range(250):
        words = []
        for _ in range(draw.randint(1, 4)):
            unit = draw.choices("ab" if draw.random() < 0.5 else "abcdefgh", k=draw.randint(1, 13))
            if draw.random() < 0.3:
                unit = unit * draw.randint(2, 4) + draw.choices("ab", k=1)
            words += (unit * 40)[:draw.randint(1, 90)]
        texts.append(draw.choice([" ", "\n", "\t "]).join(words))
    return texts


def test_runs_equal_a_search_over_all_periods(spark):
    texts = _texts()
    frame = spark.createDataFrame([(k // 2 * 2, t, k) for k, t in enumerate(texts)], "doc_id long, text string, runs long")
    rows = periodic_runs.collapse_runs(frame.coalesce(1)).collect()
    assert len(rows) == len(texts) and sum(len(r.runs) for r in rows) > 100
    for row, text in zip(rows, texts, strict=True):
        words = (text or "").split()
        runs = _plain_runs(words)
        assert [tuple(r) for r in row.runs] == runs
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert row.n_words == len(words)


def test_report_of_the_strongest_run(spark):
    text = " ".join("abc" * 8 + "x" + "de" * 12 + "y" + "fg" * 12)
    frame = spark.createDataFrame([(1, text), (2, "nothing"), (3, None)], "doc_id long, text string")
    first, *others = sorted(periodic_runs.run_report(frame).collect())
    assert first[1:6] == (3, 25, 24, 2, 12_000)
    assert [tuple(r[1:6]) for r in others] == [(0, None, None, None, None)] * 2
    assert periodic_runs.run_report(frame.limit(0)).collect() == []
