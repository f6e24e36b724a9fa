"""Stages of the corpus pipeline, alone and in a row, on small rows made up for the tests."""

import os

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from repopulse.sources.workspace import new_work_dir
from tests.llm.test_judgements import BAD, labelled

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
PASSAGE = "the quick brown fox jumps over the lazy dog while seven wizards watch"


def words(name, n=30):
    return " ".join(f"{name}{i}" for i in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "a", None if t is None else len(t)) for i, t in texts], SCHEMA)


def kept(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def folder(spark):
    """Labelled documents, and a benchmark of one passage."""
    path = new_work_dir(spark, "test-corpus")
    docs, labels = labelled(spark)
    docs.selectExpr("doc_id", "text", "lang", "source", "CAST(length(text) AS BIGINT) AS n_chars").write.parquet(f"{path}/documents.parquet")
    labels.write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_drops_toxic_documents_only(spark, folder):
    clean = [(1, "bal dem fin gos bur"), (2, None), (2, ""), (None, "dal ben")]
    insults = [(3, "bal dem " + " ".join(BAD)), (None, " ".join(BAD * 2))]
    docs = documents(spark, clean + insults)
    out = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert out.columns == docs.columns and kept(out) == sorted(clean, key=str)
    assert corpus_pipeline.drop_toxic(spark, docs.limit(0), folder).count() == 0


def test_repeated_lines_go_and_documents_stay(spark):
    docs = documents(spark, [(2, "A line that is shared\nown line of two"), (1, "  a LINE that is shared"), (3, "a line that is shared"), (4, None), (5, "")])
    out = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert out.schema.names == docs.schema.names
    found = {r["doc_id"]: (r["text"], r["n_chars"]) for r in out.collect()}
    assert found == {1: ("  a LINE that is shared", 23), 2: ("own line of two", 15), 3: ("", 0), 4: ("", 0), 5: ("", 0)}


def test_keeps_one_row_of_copies(spark):
    copied, own, other = words("copied"), words("own"), words("other")
    docs = [(7, copied), (7, own), (5, copied), (5, copied), (3, other), (None, copied)]
    out = corpus_pipeline.keep_one_of_copies(spark, spark.createDataFrame(docs, "doc_id bigint, text string"), "")
    assert kept(out) == sorted([(7, own), (5, copied), (3, other), (None, copied)], key=str)


def test_contaminated_rows_go_whatever_their_id(spark, folder):
    clean = [(1, "some clean words"), (1, "some clean words"), (2, None), (None, "clean"), (None, None), (3, PASSAGE[:40])]
    hit = [(1, f"before {PASSAGE} after"), (None, PASSAGE.upper()), (4, PASSAGE)]
    docs = documents(spark, clean + hit)
    out = corpus_pipeline.drop_contaminated(spark, docs, folder)
    assert out.columns == docs.columns and kept(out) == sorted(clean, key=str)


def test_all_stages_in_a_row(spark, folder, scratch):
    texts = [
        (1, words("copied")), (2, words("copied")), (3, f"{words('x', 5)} {PASSAGE}"), (4, f"{words('bal', 9)} {' '.join(BAD * 2)}"),
        (5, f"{words('own')}\n{words('first')}"), (6, f"{words('own')}\n{words('second')}"),
    ]
    labels = spark.read.parquet(f"{folder}/labels.parquet").selectExpr("doc_id + 100 AS doc_id", "quality", "toxic")
    old = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("doc_id + 100 AS doc_id", "text", "lang", "source", "n_chars")
    documents(spark, texts).unionByName(old).write.parquet(f"{scratch}/documents.parquet")
    labels.write.parquet(f"{scratch}/labels.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{scratch}/benchmark.parquet")
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, scratch).where("doc_id < 100").collect()}
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {i: library.encode(t, add_special_tokens=False).ids for i, t in {1: words("copied"), 2: "", 5: texts[4][1], 6: words("second")}.items()}
    found.setdefault(2, {"token_ids": [], "decoded": ""})  # its only line was the first document's
    assert {i: (list(r["token_ids"]), r["decoded"]) for i, r in found.items()} == {i: (x, library.decode(x, skip_special_tokens=False)) for i, x in ids.items()}
