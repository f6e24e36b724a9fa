"""Encoding, joining of encoded leaves, and cached token counts against the tokenizer itself."""

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from repopulse.llm.bpe import encode_documents, join_leaves
from repopulse.llm.encoding import PieceEncoder
from repopulse.llm.token_counts import count_tokens

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
PLAIN = ["it", "'S", "'ve", " ", "(", "),", "_", "12", "Ñandú", "the", "-", "÷", "\n", "İ", "<|ENDOFTEXT|>", "<|endoftext|>", "\x0b", "<|"]
PARTS = ["a", "B", "é", "É", " ", "  ", "\n", "'s", "'", "!!", "1", "Σ", "é", "́", "\xa0", "İ", "中", "😀", "the", "inter", "'LL", "tion", "<|endoftext|>"]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_texts(n: int, parts: list[str], longest: int) -> list[str]:
    rnd = random.Random(7)
    return ["".join(rnd.choice(rnd.sample(parts, 5)) for _ in range(rnd.randint(0, longest))) for _ in range(n)]


@pytest.mark.parametrize("name", FILES)
def test_pieces_encode_like_whole_texts(name):
    ours, theirs = PieceEncoder(path(name)), Tokenizer.from_file(path(name))
    texts = made_up_texts(3000, PARTS, 30) + made_up_texts(3000, PLAIN, 30)
    want = [e.ids for e in theirs.encode_batch(texts, add_special_tokens=False)]
    assert ours.encode_batch(texts) == want
    assert ours.count_batch(texts) == [len(ids) for ids in want]
    assert ours.decode_batch(want) == theirs.decode_batch(want, skip_special_tokens=False)
    assert ours.encode_batch([None, ""]) == [[], []]
    column = ours.encode_column(pa.array(texts))
    assert column.to_pylist() == want
    assert ours.decode_column(column).to_pylist() == theirs.decode_batch(want, skip_special_tokens=False)
    assert ours.encode_column(pa.array([None, "", " \n"])).to_pylist() == [[], [], ours.encode(" \n")]


def test_words_with_punctuation_are_merged_directly(monkeypatch):
    known, text = PieceEncoder(path("byte_bpe_50k.json")), "It's (naïve), isn't it?\n\n Word12!!! don't've***  end."
    want = known.tokenizer.encode(text, add_special_tokens=False).ids
    monkeypatch.setattr(known, "_whole", None)  # the general preparation of a text takes several times as long
    assert known.encode(text) == want


@pytest.mark.parametrize("name", FILES)
def test_joined_leaves_equal_the_whole_text(name):
    known = PieceEncoder(path(name))
    rnd = random.Random(3)
    for text in made_up_texts(1500, PARTS[:-1], 90):
        cuts = sorted(rnd.randint(0, len(text)) for _ in range(rnd.randint(0, 7)))
        leaves = [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]
        joined = join_leaves([(x, known.encode(x)) for x in leaves], known.encode, window=rnd.choice([1, 4, 16]))
        assert joined == known.tokenizer.encode(text, add_special_tokens=False).ids, ascii(leaves)


def test_documents_of_any_length(spark):
    rnd = random.Random(1)
    long = "".join(rnd.choice(PARTS) for _ in range(3000))
    unsplit = "".join(rnd.choice("abcdefghij") for _ in range(5000))
    rows = [(1, long, 0), (1, long, 0), (2, unsplit, 1), (3, None, 2), (4, "", 3), (None, "no id", 4), (5, "short text", 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, token_ids int")
    theirs = Tokenizer.from_file(path(FILES[0]))
    want = [(i, theirs.encode(t or "", add_special_tokens=False).ids) for i, t, _ in rows]
    out = encode_documents(docs, path(FILES[0]), leaf_chars=300)
    assert out.columns == ["doc_id", "token_ids", "decoded"]
    key = lambda r: (r[0] or 0, r[1])
    assert sorted(((r[0], r[1]) for r in out.collect()), key=key) == sorted(want, key=key)
    assert {(r[0], r[2]) for r in out.collect()} == {(i, theirs.decode(ids, skip_special_tokens=False)) for i, ids in want}
    assert encode_documents(docs.limit(0), path(FILES[0])).count() == 0


def test_counts_come_from_the_cache(spark, scratch):
    texts = ["one text", "one text", None, "", "naïve 😀 <|endoftext|>"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, content string")
    theirs = Tokenizer.from_file(path(FILES[1]))
    want = {(i, len((t or "").encode()), len(theirs.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}
    cache = f"{scratch}/counts"
    assert {tuple(r) for r in count_tokens(docs, path(FILES[1]), cache).collect()} == want
    assert spark.read.parquet(cache).count() == 3  # distinct texts
    more = docs.unionByName(spark.createDataFrame([(9, "new", "x")], docs.schema))
    assert count_tokens(more, path(FILES[1]), cache).count() == 6
    assert spark.read.parquet(cache).count() == 4
    count_tokens(docs, path(FILES[0]), cache).collect()  # another version counts anew
    assert spark.read.parquet(cache).count() == 7
