"""Winnowing against a search for every window."""

import random
import re

from repopulse.llm.decontamination import WINDOW, contaminated_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def searched(text, items):
    doc, hit, found = words(text), set(), set()
    for item, other in items:
        other = words(other)
        size = min(WINDOW, len(other))
        windows = {tuple(other[i : i + size]) for i in range(len(other) - size + 1)} if size else set()
        for i in range(len(doc) - size + 1):
            if size and tuple(doc[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(item)
    return len(doc), len(hit), sorted(found)


def test_finds_exactly_the_shared_windows(spark):
    rnd = random.Random(2)
    some = lambda n, letters: " ".join(rnd.choice(letters) for _ in range(n))
    few, many = ["a", "B", "é"], [f"w{i}" for i in range(300)]
    items = [(i, some(rnd.choice([12, 30, 60]), many)) for i in range(20)] + [(20, some(14, few)), (21, some(40, few)), (22, "Rare-word, indeed!"), (23, "w1 w2"), (24, None), (25, "..."), (26, "a " * 15), (22, "w3 w4 w5 w6 w7")]
    docs = []
    for i in range(120):
        passage = rnd.choice(items)[1] or ""
        cut = passage.split()[rnd.randint(0, 4) : rnd.randint(8, 60)]
        docs.append((i, f"{some(rnd.randint(0, 30), many)}\n{' '.join(cut).upper()} {some(rnd.randint(0, 30), rnd.choice([few, many]))}", "x"))
    docs += [(200, None, "x"), (201, "", "x"), (202, "w1", "x"), (203, "w1, W2", "x"), (204, "a " * 500, "x"), (205, items[0][1], "x"), (205, items[0][1], "x")]
    out = contaminated_documents(
        spark.createDataFrame(docs, "doc_id bigint, text string, n_words string"), spark.createDataFrame(items, "item_id bigint, text string")
    )
    got = sorted((r["doc_id"], r["n_words"], r["n_hit"], sorted(r["item_ids"])) for r in out.collect())
    want = sorted((i, *searched(t, items)) for i, t, _ in docs)
    assert got == want
    assert sum(r[2] > 0 for r in got) > 50


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id bigint, text string")
    assert contaminated_documents(docs.limit(0), items).count() == 0
    assert [tuple(r)[:3] for r in contaminated_documents(docs, items.limit(0)).collect()] == [(1, 2, 0)]


def test_very_long_words_stay_apart(spark):
    """Two words whose letters balance each other out in every power of two."""
    parity = [i.bit_count() % 2 for i in range(1024)]
    one, other = ("".join(letters[p] for p in parity) for letters in ("ab", "ba"))
    docs = spark.createDataFrame([(1, f"x {one} y"), (2, f"x {other} y")], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, other)], "item_id bigint, text string")
    assert {r["doc_id"]: r["n_hit"] for r in contaminated_documents(docs, items).collect()} == {1: 0, 2: 1}
