"""Subword encoding and decoding of documents of any length.

A long text is halved until its leaves are short, the leaves are encoded in
parallel tasks, and neighbours are joined pairwise up the tree. Around each join
a window is encoded again and grown until it agrees with the tokens on both
sides; since subword merges are valid or not per pair of neighbouring tokens,
a few shared tokens on either side make the joined result equal to encoding
the whole text at once.
"""

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.llm.encoding import encoder
from repopulse.llm.texts import slices

Encode = Callable[[str], list[int]]

#: Tokens in a row that a window must share with either side. One is enough for the merges
#: themselves; more let the splitting into words fall in step after a window that starts mid-word.
SHARED = 4


def _common_prefix(a: list[int], b: list[int]) -> int:
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def join_encodings(left: str, left_ids: list[int], right: str, right_ids: list[int], encode: Encode, window: int = 64) -> list[int]:
    """Tokens of ``left + right``, given the tokens of each."""
    while True:
        head, tail = left[-window:], right[:window]
        before, after, both = encode(head), encode(tail), encode(head + tail)
        # How many tokens at the end of `left` and at the start of `right` the window's halves repeat.
        kept_left = _common_prefix(left_ids[::-1], before[::-1])
        kept_right = _common_prefix(right_ids, after)
        start, end = len(before) - kept_left, len(both) - (len(after) - kept_right)
        left_agrees = kept_left >= SHARED and both[: start + SHARED] == before[: start + SHARED]
        right_agrees = kept_right >= SHARED and end >= SHARED and both[end - SHARED :] == after[kept_right - SHARED :]
        whole_left, whole_right = window >= len(left), window >= len(right)
        if whole_left:
            start, kept_left = 0, len(left_ids)
        if whole_right:
            end, kept_right = len(both), len(right_ids)
        if (left_agrees or whole_left) and (right_agrees or whole_right) and (start < end or whole_left and whole_right):
            return left_ids[: len(left_ids) - kept_left] + both[start:end] + right_ids[kept_right:]
        window *= 2


def join_leaves(leaves: list[tuple[str, list[int]]], encode: Encode, window: int = 64) -> list[int]:
    """Tokens of the whole text, from its encoded leaves in order."""
    while len(leaves) > 1:
        pairs = zip(leaves[::2], leaves[1::2])
        joined = [(a + b, join_encodings(a, x, b, y, encode, window)) for (a, x), (b, y) in pairs]
        leaves = joined + leaves[len(joined) * 2 :]
    return leaves[0][1]


def encode_documents(
    docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text", leaf_chars: int = 1 << 14
) -> DataFrame:
    """One row per document: its id, ``token_ids`` and ``decoded`` (the tokens turned back into text).

    ``vocabulary`` is a tokenizer file that every executor can open. Special
    strings inside a text count as special tokens; none are added. A null text
    counts as empty and has no tokens. Repeated rows and ids give one row each,
    null ids stay null, and other columns are left out.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    size = F.length("text")

    def encode_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(vocabulary)
        for batch in slices(batches, "text"):
            ids = known.encode_column(batch.column("text"))
            yield pa.record_batch([batch.column("id"), ids, known.decode_column(ids)], ["id", "token_ids", "decoded"])

    def encode_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(vocabulary)
        for batch in slices(batches, "text"):
            yield batch.append_column("token_ids", known.encode_column(batch.column("text")))

    def join_document(rows: pd.DataFrame) -> pd.DataFrame:
        known = encoder(vocabulary)
        rows = rows.sort_values("leaf")
        copies = int((rows["leaf"] == 0).sum())  # a repeated row brings each leaf again
        rows = rows.drop_duplicates("leaf")
        leaves = [(text, ids.tolist()) for text, ids in zip(rows["text"], rows["token_ids"])]
        ids = join_leaves(leaves, known.encode)
        out = pd.DataFrame({"id": [rows["id"].iloc[0]], "token_ids": [ids], "decoded": known.decode_batch([ids])})
        return pd.concat([out] * copies, ignore_index=True).astype({"id": rows["id"].dtype})

    result = f"id {id_type}, token_ids array<int>, decoded string"
    short = docs.where(size <= leaf_chars).mapInArrow(encode_whole, result)
    # Halving until no leaf is longer than leaf_chars makes a power of two of equal leaves.
    n = F.pow(F.lit(2.0), F.ceil(F.log2(size / F.lit(leaf_chars)))).cast("long")
    first = lambda leaf: F.floor(leaf * F.col("size") / F.col("leaves")).cast("int")
    leaves = (
        docs.where(size > leaf_chars)
        .select("id", "text", size.alias("size"), n.alias("leaves"), F.md5("text").alias("digest"))
        .withColumn("leaf", F.explode(F.sequence(F.lit(0), F.col("leaves") - 1)))
        .select("id", "digest", "leaf", F.substring("text", first(F.col("leaf")) + 1, first(F.col("leaf") + 1) - first(F.col("leaf"))).alias("text"))
        .repartition("id", "digest", "leaf")
        .mapInArrow(encode_leaves, f"id {id_type}, digest string, leaf bigint, text string, token_ids array<int>")
    )
    long = leaves.groupBy("id", "digest").applyInPandas(join_document, result)
    return short.unionByName(long).withColumnRenamed("id", id_column)
