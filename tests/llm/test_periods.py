"""Periodic runs against a plain search; all texts are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from churnspark.llm import periods
from churnspark.llm.words import mix


def plain_runs(words):
    """All runs (start, length, period) by looking at every period and stretch."""
    found = {}
    for p in range(1, len(words) // 3 + 1):
        start = 0
        while start + p < len(words):
            end = start + p
            while end < len(words) and words[end] == words[end - p]:
                end += 1
            if end - start >= max(24, 3 * p):
                found.setdefault((start, end), p)
            start = max(start + 1, end - p + 1)
    return sorted((s, e - s, p) for (s, e), p in found.items())


def plain_rest(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def texts():
    dice, made = random.Random(11), [[], ["a"], ["a"] * 23, ["a"] * 24, ["a", "b"] * 40 + ["a"], list("abcabd" * 12)]
    for size in (30, 60, 150, 400, 900):
        for letters in (1, 2, 3, 40):
            words = [f"w{dice.randrange(letters)}" for _ in range(size)]
            for _ in range(dice.randrange(4)):  # repeat a stretch from some place on
                a, p = dice.randrange(size), dice.randrange(1, 60)
                stop = dice.randrange(a, size + 1)
                for i in range(a + p, stop):
                    words[i] = words[i - p]
            made.append(words)
    return made


def test_every_distance_meets_in_the_cover():
    assert {(b - a) % periods.PERIOD for a in periods.COVER for b in periods.COVER} == set(range(periods.PERIOD))


@pytest.mark.parametrize("letters", [1, 2, 5000])
def test_extensions_equal_a_plain_comparison(letters):
    dice = np.random.default_rng(letters)
    words = mix(dice.integers(letters, size=700).astype(np.uint64) + np.uint64(1))
    words[350:600] = words[50:300]
    words[-1] = 7
    one, other = dice.integers(699, size=(2, 4000))
    one, other = one[one != other], other[one != other]
    found = periods.Extensions(words).common(one, other)
    for a, b, n in zip(one.tolist(), other.tolist(), found.tolist()):
        assert (words[a:a + n] == words[b:b + n]).all() and words[a + n] != words[b + n]


def test_runs_equal_a_plain_search(spark):
    made = texts()
    rows = [(k, "\n ".join(x), "clash") for k, x in enumerate(made)] + [(900, None, ""), (900, "", ""), (None, " a ", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = {r.doc_id: r for r in periods.periodic_runs(docs).collect()}
    assert len(found) == len(made) + 2 and found[900].n_words == 0 and found[None].collapsed == "a"
    for k, words in enumerate(made):
        want = plain_runs(words)
        assert [tuple(x) for x in found[k].runs] == want, k
        assert found[k].collapsed == plain_rest(words, want)
    assert periods.periodic_runs(docs.limit(0)).count() == 0


def test_digests(spark):
    text = " ".join(["x"] * 30 + ["y"] + ["a", "b"] * 30 + ["c"])
    rows = {r.doc_id: r for r in periods.digests(periods.periodic_runs(
        spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"))).collect()}
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert tuple(rows[1])[1:6] == (2, 0, 30, 1, 30000)  # 30 / 1 and 60 / 2 are equal: the first one counts
    assert rows[1].runs_sha256 == sha("0,30,1\n31,60,2\n") and rows[1].collapsed_sha256 == sha("x y a b c")
    assert tuple(rows[2])[1:6] == (0, None, None, None, None) and rows[2].runs_sha256 == rows[2].collapsed_sha256 == sha("")


def test_a_long_text_with_a_long_period(spark):
    """Texts over a megabyte are read whole: a period of a third of the text is found."""
    part = [f"w{i}" for i in range(60_000)]
    doc = spark.createDataFrame([(1, " ".join(["head"] + part * 3 + ["tail"]))], "doc_id long, text string")
    row = periods.periodic_runs(doc).first()
    assert [tuple(x) for x in row.runs] == [(1, 180_000, 60_000)] and row.collapsed == " ".join(["head", *part, "tail"])
