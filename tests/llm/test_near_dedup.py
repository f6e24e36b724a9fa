"""Near-duplicate classes against comparing all pairs, and dart signatures against exact similarity."""

import random
from collections import Counter

import numpy as np
import pytest

from repopulse.llm.components import connected_components
from repopulse.llm.darts import dart_signatures
from repopulse.llm.near_dedup import _ordered, _possible_pairs, near_duplicate_classes


def test_signatures_estimate_weighted_similarity():
    rnd = np.random.default_rng(4)
    elements = rnd.integers(1, 2**63, 400).astype(np.uint64)
    a, b = rnd.uniform(0.1, 5, 300), rnd.uniform(0.1, 5, 300)
    values = dart_signatures(np.concatenate([elements[:300], elements[100:]]), np.concatenate([a, b]), np.array([0, 300, 600]), 4096)
    x, y = np.concatenate([a, np.zeros(100)]), np.concatenate([np.zeros(100), b])
    exact = np.minimum(x, y).sum() / np.maximum(x, y).sum()
    assert abs((values[0] == values[1]).mean() - exact) < 0.03
    # An element's darts don't depend on the sets it is in, nor on how many are handled together.
    alone = dart_signatures(elements[:300], a, np.array([0, 300]), 4096)
    assert (alone[0] == values[0]).all()
    assert (dart_signatures(elements[:1], np.ones(1), np.array([0, 0, 1]), 64)[1] < 2**64 - 1).all()


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (102, 101), (7, 7)] + [(200, i) for i in range(201, 230)]
    found = {r[0]: r[1] for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 103)} | {i: 200 for i in range(200, 230)}


def by_pairs(docs, weighted=True):
    """Classes from the similarity of every pair of documents, repeated shingles counted as often as they occur."""
    sets = {}
    for i, text, _ in docs:
        words = (text or "").lower().split()
        n = min(5, len(words))
        sets[i] = Counter(tuple(words[j : j + n]) for j in range(len(words) - n + 1)) if n else Counter([text or ""])
        if not weighted:
            sets[i] = Counter(set(sets[i]))
    label = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and (sets[a] & sets[b]).total() >= 0.8 * (sets[a] | sets[b]).total() and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


@pytest.mark.parametrize("weighted", [True, False])
def test_classes_match_all_pairs(spark, weighted):
    rnd = random.Random(9)
    some = lambda n: [f"w{rnd.randint(0, 3000)}" for _ in range(n)]
    docs = []
    for group in range(25):
        base = some(rnd.choice([60, 200, 500]))
        for _ in range(rnd.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rnd.choice([0, 0, 1, 2, 30])):
                copy[rnd.randrange(len(copy))] = "changed"
            docs.append((len(docs), " ".join(copy), "x"))
    docs += [(500, None, "x"), (501, "", "x"), (502, "Two words", "x"), (503, "two WORDS", "x"), (504, "two", "x"), (505, "again " * 300, "x"), (506, "again " * 900, "x"), (507, "again " * 330, "x")]
    verse, refrain = some(60), some(25)
    docs += [(510 + i, " ".join(verse + refrain * i), "x") for i in range(1, 8)]  # the same shingles, more and more often
    out = near_duplicate_classes(spark.createDataFrame(docs, "doc_id bigint, text string, class_id string"), weighted=weighted)
    found = {r["doc_id"]: r["class_id"] for r in out.collect()}
    want = by_pairs(docs, weighted)
    # Pairs right at the threshold may hinge on one missed band; everything else must agree.
    assert sum(found[i] != want[i] for i in want) <= 1
    assert found[501] == 500 and found[503] == 502 and found[504] == 504 and found[507] == 505 and (found[506] == 505) != weighted


def test_odd_rows(spark):
    schema = "doc_id bigint, text string"
    text = "one two three four five six seven eight"
    docs = spark.createDataFrame([(3, text), (3, text), (None, text), (None, "only here"), (1, "!!!"), (2, "???")], schema)
    rows = sorted(map(tuple, near_duplicate_classes(docs).collect()), key=str)
    assert rows == sorted([(3, 3), (3, 3), (None, 3), (None, None), (1, 1), (2, 2)], key=str)
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_possible_pairs_hold_every_similar_pair(spark):
    """Texts that share a long common passage: some pairs are similar through it alone, some through rare shingles too."""
    rnd = random.Random(3)
    fresh = iter(range(1000, 10**6))
    passage = list(range(60))
    sets = {}
    for i in range(90):  # around the threshold with the passage as the shared part
        sets[i] = passage[: rnd.randint(52, 60)] + [next(fresh) for _ in range(rnd.randint(1, 25))]
    for i in range(90, 130, 2):
        shared = passage[:20] + [next(fresh) for _ in range(40)]
        sets[i], sets[i + 1] = shared + [next(fresh) for _ in range(5)], shared + [next(fresh) for _ in range(rnd.randint(1, 12))]
    groups = spark.createDataFrame([(7, i, i) for i in sets], "band bigint, node bigint, component bigint")
    table = spark.createDataFrame(list(sets.items()), "node bigint, shingles array<bigint>")
    found = {tuple(sorted(r)) for r in _possible_pairs(groups, _ordered(groups, table, 0.8)).select("a", "b").collect()}
    similar = {(a, b) for a in sets for b in sets if a < b and len({*sets[a]} & {*sets[b]}) >= 0.8 * len({*sets[a]} | {*sets[b]})}
    assert len(similar) > 100 and similar <= found
    assert len(found) < len(sets) * (len(sets) - 1) / 4


def test_most_typical_text_is_the_one_that_copies_were_made_from(spark):
    """Each copy is close to the original, but not to the other copies."""
    original = list(range(100))
    fresh = iter(range(1000, 10**6))
    rnd = random.Random(5)
    sets = {50: original}
    for i in [*range(50), *range(51, 80)]:
        edited = set(rnd.sample(original, 10))
        sets[i] = [next(fresh) if x in edited else x for x in original]
    groups = spark.createDataFrame([(7, i, i) for i in sets], "band bigint, node bigint, component bigint")
    table = spark.createDataFrame(list(sets.items()), "node bigint, shingles array<bigint>")
    assert _ordered(groups, table, 0.8).orderBy("typical", ascending=False).first()["node"] == 50
