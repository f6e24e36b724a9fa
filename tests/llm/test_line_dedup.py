"""Line removal against a plain search, and insertion and deletion against a fresh index."""

import hashlib
import random
import re

import numpy as np
import pytest

from repopulse.llm import cuckoo
from repopulse.llm.line_dedup import LineIndex

SCHEMA = "doc_id bigint, text string, key string, n_lines int"


def key(line):
    line = re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    return line if len(line) >= 10 else None


def searched(docs, indexed=None):
    first = {}
    for i, text, *_ in indexed or docs:
        for line in (text or "").split("\n"):
            if i is not None and key(line):
                first[key(line)] = min(i, first.get(key(line), i))
    out = []
    for i, text, *_ in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or not key(x) or first[key(x)] == i]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def rows(df):
    return sorted(((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in df.collect()), key=str)


def made_up(spark):
    rnd = random.Random(5)
    lines = [f"  Shared line number {i} \t" for i in range(30)] + ["short", "}", "", "ünïcödé ", "ééééééééé", "ÀÉÎÕÜàéîõü", "àÉÎÕÜàéîõü"]
    docs = [(i, "\n".join(rnd.choice(lines).upper() if rnd.random() < 0.3 else rnd.choice(lines + [f"own line of {i}"]) for _ in range(rnd.randint(0, 12))), "x", 1) for i in range(80)]
    return docs + [(90, None, "x", 1), (91, "", "x", 1), (92, "shared line number 1\n" * 3, "x", 1), (None, "shared line number 1", "x", 1), (93, docs[0][1], None, None), (93, docs[0][1], None, None)]


def test_keeps_lines_in_their_first_document(spark):
    docs = made_up(spark)
    df = spark.createDataFrame(docs, SCHEMA)
    out = LineIndex.empty(df).insert(df).deduplicate(df)
    assert out.columns == ["doc_id", "text", "key", "n_lines", "n_dropped"]
    assert rows(out) == searched(docs)
    assert LineIndex.empty(df).insert(df.limit(0)).deduplicate(df.limit(0)).count() == 0


def test_documents_come_and_go(spark):
    docs = [d for d in made_up(spark) if d[0] is not None]
    df = spark.createDataFrame(docs, SCHEMA)
    part = lambda n: df.where(f"doc_id % 3 = {n}")
    index = LineIndex.empty(df, shards=4).insert(part(1)).insert(part(0)).insert(part(2))
    assert rows(index.deduplicate(df)) == searched(docs)
    index = index.delete(part(0).select("doc_id"))
    left = [d for d in docs if d[0] % 3]
    assert rows(index.deduplicate(df.where("doc_id % 3 > 0"))) == searched(left)
    fresh = LineIndex.empty(df, shards=4).insert(df.where("doc_id % 3 > 0"))
    assert sorted(map(str, index.counts.collect())) == sorted(map(str, fresh.counts.collect()))
    index = index.insert(part(0))  # and back again
    assert rows(index.deduplicate(df)) == searched(docs)


@pytest.mark.parametrize("gone", [1, 2])
def test_lines_that_a_filter_confuses(spark, gone):
    made_up = [f"made-up line {i}" for i in range(300_000)]
    hashes = np.array([int.from_bytes(hashlib.md5(x.encode()).digest()[:8], "little") for x in made_up], np.uint64)
    alike = np.flatnonzero(cuckoo.contains(cuckoo.build(hashes[:1]), hashes))[:2]
    lines = {i + 1: made_up[at] for i, at in enumerate(alike)}
    assert len(lines) == 2
    left = 3 - gone
    docs = [(1, lines[1], "x", 1), (2, lines[2], "x", 1), (3, lines[left], "x", 1)]
    one = lambda i: spark.createDataFrame([docs[i - 1]], SCHEMA)
    index = LineIndex.empty(one(1), shards=1).insert(one(1)).insert(one(2)).delete(one(gone)).insert(one(3))
    assert [tuple(r)[1:] for r in index.counts.collect()] == [(2, left, 3)]
    assert rows(index.deduplicate(one(left).union(one(3)))) == [(left, lines[left], 1, 0), (3, "", 1, 1)]


def test_cuckoo_filters():
    keys = np.random.default_rng(1).integers(0, 2**63, 60_000).astype(np.uint64)
    table = cuckoo.build(keys[:50_000])
    assert cuckoo.contains(table, keys[:50_000]).all()
    assert cuckoo.contains(table, keys[50_000:]).mean() < 0.001
    assert cuckoo.remove(table, keys[:20_000]).all()
    assert cuckoo.contains(table, keys[20_000:50_000]).all()
    assert cuckoo.contains(table, keys[:20_000]).mean() < 0.001


def test_batches_ask_the_filters_of_those_before(spark):
    lines = [f"line number {i}" for i in range(40)]
    rows = [(i, "\n".join(lines[i % 30 : i % 30 + 5])) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    once, often = LineIndex.empty(docs, 3).insert(docs), LineIndex.empty(docs, 3).insert_in_batches(docs, 4)
    assert often.batches == 4
    assert sorted(once.counts.collect()) == sorted(often.counts.collect())
    assert sorted(once.deduplicate(docs).collect()) == sorted(often.deduplicate(docs).collect())
    brought = often.keys.where("batch IS NOT NULL").groupBy("key").count()
    assert brought.where("count > 1").count() == 0  # only one batch's filter holds a key
    assert often.keys.where("batch IS NULL").count() > 20  # found by a filter
