"""Chunked ordered operators against a brute-force computation.

The input has one dominant key (half of all rows), keys spread over many
chunks, ties in value and a key with a single row.
"""

import random

import pytest
from pyspark.sql import functions as F

from repopulse.operators.ordered import max_before_in_order, previous_in_order


def _rows(seed=7):
    rnd = random.Random(seed)
    rows = []
    offset = 0
    for _ in range(2000):
        offset += rnd.randint(1, 50)
        key = 1 if rnd.random() < 0.5 else rnd.randint(2, 40)
        rows.append((key, offset, rnd.randint(0, 1), rnd.choice(["Go", "Rust", "C"]), rnd.randint(0, 10_000)))
    rows.append((999, 5, 0, "Go", 3))
    return rows


def _brute_previous(rows):
    out = {}
    last = {}
    for key, off, part, lang, _ in sorted(rows, key=lambda r: (r[1], r[2])):
        out[(part, off)] = last.get(key)
        last[key] = lang
    return out


def _brute_max_before(rows):
    out = {}
    best = {}
    for key, off, _, _, val in sorted(rows, key=lambda r: r[1]):
        out[off] = best.get(key)
        best[key] = val if best.get(key) is None else max(best[key], val)
    return out


@pytest.mark.parametrize("chunk_rows", [1, 40, 1000, 10**6])
def test_previous_in_order(spark, chunk_rows):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, offset long, partition int, language string, v long")
    got = previous_in_order(df, "id", "language", ["offset", "partition"], chunk_rows)
    result = {(r["partition"], r["offset"]): r["previous"] for r in got.collect()}
    assert result == _brute_previous(rows)


@pytest.mark.parametrize("chunk_rows", [7, 1000, 10**6])
def test_max_before_in_order(spark, chunk_rows):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "id long, offset long, partition int, language string, v long")
    got = max_before_in_order(df, "id", "v", chunk_rows)
    result = {r["offset"]: r["max_before"] for r in got.collect()}
    assert result == _brute_max_before(rows)


def test_chunks_split_the_dominant_key(spark):
    from repopulse.operators.ordered import with_offset_chunks

    rows = _rows()
    df = spark.createDataFrame(rows, "id long, offset long, partition int, language string, v long")
    sizes = with_offset_chunks(df, 100).where(F.col("id") == 1).groupBy("_chunk").count().collect()
    assert len(sizes) > 100
    assert max(r["count"] for r in sizes) <= 100
