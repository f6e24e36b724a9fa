"""Periodic runs against trying every period at every word."""

import random

import numpy as np

from repopulse.llm.repetition import find_runs, periodic_runs


def slow_runs(words):
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(6, 4 * q):
                found.setdefault((i, j - i + q), q)  # the smallest period comes first
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def slow_collapsed(words, runs):
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts():
    rnd = random.Random(8)
    texts = [[], ["a"], ["a"] * 5, ["a"] * 6, list("ab" * 3 + "a"), list("ab" * 4), ["x"] * 300, list("aab" * 40 + "aabaab" * 9)]
    for _ in range(250):
        words = []
        for _ in range(rnd.randint(1, 6)):
            root = rnd.choices("abc", k=rnd.choice([1, 2, 3, 5, 9, 21]))
            words += (root * rnd.randint(1, 9))[: rnd.randint(1, 150)]
        texts.append(words)
    return texts


def test_runs_match_every_period():
    texts = made_up_texts()
    words = np.array([ord(w) for t in texts for w in t])
    bounds = np.cumsum([0, *map(len, texts)])
    want = [(start + bounds[i], length, q) for i, t in enumerate(texts) for start, length, q in slow_runs(t)]
    assert len(want) > 300
    assert find_runs(words, bounds).tolist() == [list(r) for r in want]


def test_documents(spark):
    texts = made_up_texts()[:80]
    rows = [(i, random.Random(i).choice([" ", "\n", " \t "]).join(t), 0) for i, t in enumerate(texts)]
    rows += [(500, None, 0), (501, "", 0), (2, "a b", 0), (None, "Ä ä " * 9, 0), (502, "Ä\xa0ä " * 9, 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs int")
    want = []
    for i, t, _ in rows:
        words = [w.decode() for w in (t or "").encode().split()]
        want.append((i, slow_runs(words), slow_collapsed(words, slow_runs(words))))
    found = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs(docs).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert periodic_runs(docs.limit(0)).count() == 0
