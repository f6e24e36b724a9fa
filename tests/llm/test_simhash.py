"""Fingerprints bit by bit, and their links against comparing all pairs."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from repopulse.llm import golay, simhash


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = min(3, len(words))
    hashes = [xxh64_intdigest(" ".join(words[i : i + n]).encode(), 42) for i in range(len(words) - n + 1)] if n else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def slow_components(prints):
    label = {p: p for p in prints}
    for a in label:
        for b in label:
            if (a ^ b).bit_count() <= 3 and label[a] != label[b]:
                old, new = label[b], label[a]
                label = {k: new if v == old else v for k, v in label.items()}
    return label


def test_neighbours_share_a_codeword():
    words = np.arange(0, 1 << golay.BITS, 97)
    near, used = golay.near_indices(words)
    for bit in range(golay.BITS):
        own = golay.near_indices(words ^ (1 << bit))[0][:, :1]
        assert ((near == own) & used).any(axis=1).all()


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_keys_find_every_close_fingerprint(bits):
    rnd = np.random.default_rng(bits)
    a = rnd.integers(0, 2**64, 20000, dtype=np.uint64)
    b = a.copy()
    for _ in range(bits):
        b ^= np.uint64(1) << rnd.integers(0, 64, len(b)).astype(np.uint64)
    _, near, used = simhash.search_keys(a)
    own = simhash.search_keys(b)[0]
    assert ((near[:, :, None] == own[:, None, :]) & used[:, :, None]).any(axis=(1, 2)).all()


def test_links_match_all_pairs(spark):
    rnd = random.Random(5)
    prints = {rnd.getrandbits(64) for _ in range(150)} | {0, 2**64 - 1}
    for base in list(prints)[:60]:  # close ones, chains, and a crowd around a few
        for _ in range(rnd.choice([1, 3, 12])):
            base ^= sum({1 << rnd.randrange(64) for _ in range(rnd.randint(1, 5))})
            prints.add(base)
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    want = {tuple(sorted((signed(a), signed(b)))) for a in prints for b in prints if a != b and (a ^ b).bit_count() <= 3}
    table = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint bigint")
    found = [tuple(r) for r in simhash.fingerprint_links(table).collect()]
    assert len(want) > 100 and set(found) == want and len(found) == len(want)


def test_documents(spark):
    rnd = random.Random(2)
    words = [f"Wörd{i}" if i % 3 else f"w{i}" for i in range(400)]
    texts = [None, "", " \n\t", "One", "one", "two words", "Two\x0bWORDS ", "a\xa0b c", "same " * 500, "same " * 90]
    for _ in range(25):
        base = rnd.choices(words, k=rnd.choice([3, 40, 300]))
        for _ in range(rnd.choice([1, 2, 6])):
            copy = list(base)
            copy[rnd.randrange(len(copy))] = "changed"
            texts.append(rnd.choice([" ", "\n", "  "]).join(copy))
    rows = [(i, t, 0) for i, t in enumerate(texts, 3)] + [(7, "two words", 1), (None, texts[-1], 2), (None, "alone " + texts[-1][:9], 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint int")
    prints = [slow_fingerprint(t) for _, t, _ in rows]
    label = slow_components(prints)
    smallest = {}
    for (i, _, _), p in zip(rows, prints):
        if i is not None:
            smallest[label[p]] = min(i, smallest.get(label[p], i))
    want = [(i, p, smallest.get(label[p])) for (i, _, _), p in zip(rows, prints)]
    out = simhash.fingerprint_components(docs)
    found = [(r[0], r[1] % (1 << 64), r[2]) for r in out.collect()]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert out.columns == ["doc_id", "fingerprint", "component_id"]
    assert simhash.fingerprint_components(docs.limit(0)).count() == 0
