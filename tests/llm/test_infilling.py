"""Rearranged documents against cutting them line by line."""

import hashlib
import random
import re
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from repopulse.llm import chunks
from repopulse.llm.infilling import fill_in_middle, restored


def slow(key, text, percent, suffix_first):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    form, out = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h[3] % 100 < suffix_first else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return len(lines), form, len(prefix), len(middle), out


def made_up_texts():
    rnd = random.Random(3)
    parts = ["word ", "é", "😀\n", "\n", "\r", "< ", "P", "a longer line of text\n", "x"]
    texts = ["".join(rnd.choices(parts, k=rnd.choice([0, 1, 5, 80, 3000]))) for _ in range(60)]
    shared = "".join(rnd.choices(parts[:4], k=4000))
    texts += [f"{i}{shared}{i}" for i in range(5)]
    texts += [None, "", "\n", "no end", "a" * 100_000, "\n" * 50_000, "x<P>", "<S", "<M>", "<" * 70_000 + "<S>" + ">" * 70_000]
    # The mark may fall on any border between chunks.
    return texts + ["a" * (chunks.LONGEST - i) + "<M>" + "a\n" * 40_000 for i in range(-1, 5)]


@pytest.mark.parametrize("percent, suffix_first", [(100, 50), (60, 20)])
def test_output_and_way_back(spark, percent, suffix_first):
    rows = [(i, t, "x") for i, t in enumerate(made_up_texts())] + [(3, "same id\nother text", "x"), (None, "no\nid\nat\nall", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, output string")
    out = fill_in_middle(docs, percent=percent, suffix_first_percent=suffix_first)
    found = out.withColumn("text", restored(F.col("form"), F.col("output"))).collect()
    want = [(i, *slow("" if i is None else i, t, percent, suffix_first), t or "") for i, t, _ in rows]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_chunks_are_bounded_and_shared():
    rnd = np.random.default_rng(1)
    passage = rnd.integers(0, 256, 60_000).astype(np.uint8)
    for data in (passage, np.full(200_000, 65, np.uint8), np.tile(passage[:40], 3000), passage[:3]):
        sizes = np.diff([0, *chunks.chunk_ends(data)])
        assert sizes.sum() == len(data) and sizes.max() <= chunks.LONGEST + chunks.WINDOW and (sizes[:-1] >= chunks.WINDOW).all()
    cut = lambda data: {data[a:b].tobytes() for a, b in pairwise([0, *chunks.chunk_ends(data)])}
    shifted = np.concatenate([rnd.integers(0, 256, 777).astype(np.uint8), passage])
    assert len(cut(passage) & cut(shifted)) > 0.8 * len(cut(passage)) > 20
