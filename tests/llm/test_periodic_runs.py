"""Periodic runs against a search of every period in plain Python."""

import random

import numpy as np
import pytest

from sensorlake.llm.periodic_runs import collapse_runs, find_runs
from sensorlake.llm.rows import hashed_words


def by_hand(words, shortest=12):
    """``(start, length, period)`` of all runs, straight from the definition."""
    found, n = [], len(words)
    for period in range(1, n // 2 + 1):
        start = None
        for i in range(n - period + 1):
            if i < n - period and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                end, first, start = i + period, start, None
                smaller = any(words[first : end - d] == words[first + d : end] for d in range(1, period))
                if end - first >= max(shortest, 2 * period) and not smaller:
                    found.append((first, end - first, period))
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up(rng):
    """Words of few letters: random ones, Fibonacci words, joined repeats, and repeats of a repeat."""
    letters = "abcdefghij"[: rng.choice([1, 2, 2, 3, 10])]
    kind = rng.randrange(4)
    if kind == 0:
        return [rng.choice(letters) for _ in range(rng.randint(0, 300))]
    if kind == 1:
        one, other = "a", "ab"
        for _ in range(rng.randint(3, 11)):
            one, other = other, other + one
        return list(other[:400])
    if kind == 2:
        out = []
        for _ in range(rng.randint(1, 12)):
            root = [rng.choice(letters) for _ in range(rng.choice([1, 2, 3, 7, 40, 100]))]
            out += [root[i % len(root)] for i in range(rng.randint(1, 3 * len(root)))]
        return out[:500]
    small = [rng.choice("ab") for _ in range(rng.randint(1, 5))]
    block = [small[i % len(small)] for i in range(rng.randint(30, 140))]
    return ["x"] * rng.randint(0, 9) + [block[i % len(block)] for i in range(int(len(block) * rng.uniform(1.8, 3.5)))]


def test_all_runs_are_found():
    rng = random.Random(11)
    for _ in range(120):
        texts = [made_up(rng) for _ in range(4)]
        words, _, ends = hashed_words([" ".join(t).encode() for t in texts])
        assert find_runs(words, ends).tolist() == [[k, *r] for k, t in enumerate(texts) for r in by_hand(t)]


def test_long_periods_in_long_texts():
    rng = np.random.default_rng(2)
    root = [str(x) for x in rng.integers(0, 500, 30_000)]
    text = ["start"] + root * 2 + root[:99] + ["end"]
    words, _, ends = hashed_words([" ".join(text).encode(), b"very long " * 300_000])
    runs = find_runs(words, ends).tolist()
    assert [0, 1, 60_099, 30_000] in runs and [1, 0, 600_000, 2] in runs


@pytest.fixture(scope="module")
def texts():
    return ["a b " * 10 + "c", "once only", None, "", " \n", "a b " * 10 + "c", "x " * 11, "x\n" * 12 + "é", "ab " * 50_000]


def test_collapsed_texts(spark, texts):
    rows = [(k, t, "clash", "clash") for k, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string, other string").repartition(3)
    for row in collapse_runs(table).collect():
        words = (texts[row.doc_id] or "").split()
        if len(words) < 1000:
            runs = by_hand(words)
            gone = {i for s, n, p in runs for i in range(s + p, s + n)}
            assert [tuple(r) for r in row.runs] == runs
            assert row.collapsed_text == " ".join(w for i, w in enumerate(words) if i not in gone)
        else:
            assert row.collapsed_text == "ab"
        assert row.n_words == len(words) and row.other == "clash"
    assert collapse_runs(table.limit(0)).isEmpty()


def test_shorter_runs_on_request(spark):
    table = spark.createDataFrame([(1, "go go go stop a b a b")], "doc_id long, text string")
    row = collapse_runs(table, shortest=3).first()
    assert [tuple(r) for r in row.runs] == [(0, 3, 1), (4, 4, 2)] and row.collapsed_text == "go stop a b"
