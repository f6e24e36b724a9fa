"""Token counts of documents through a cache of digests.

Counting tokens is the costly part and texts repeat, within a crawl and between
runs. Counts are therefore stored per (tokenizer version, content) digest; only
distinct texts without a stored count are encoded, and their counts are appended.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.llm.encoding import encoder
from repopulse.llm.storage import saved
from repopulse.llm.texts import slices

CACHE_SCHEMA = "content binary, n_tokens bigint, tokenizer string"


def tokenizer_version(vocabulary: str) -> str:
    """Digest of the vocabulary file: any change to it starts a new part of the cache."""
    with open(vocabulary, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def _stored(cache: str, df: DataFrame, version: str) -> DataFrame:
    stored = df.sparkSession.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    return stored.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))  # two runs may have added the same text


def count_tokens(
    docs: DataFrame, vocabulary: str, cache: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``cache`` is a folder in shared storage that this function creates on first
    use and appends to. Special strings inside texts count as special tokens.
    Every character matters to the count, so the only normalisation of content is
    that null counts as empty. Repeated rows and ids give one row each; other
    columns are left out.
    """
    version = tokenizer_version(vocabulary)
    text = F.coalesce(text_column, F.lit(""))
    docs = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.unhex(F.md5(text)).alias("content"))
    # An empty write creates the folder, so that the first run reads it like any other.
    docs.sparkSession.createDataFrame([], CACHE_SCHEMA).write.mode("append").partitionBy("tokenizer").parquet(cache)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(vocabulary)
        for batch in slices(batches, "text"):
            counts = known.count_batch(batch.column("text").to_pylist())
            yield pa.record_batch([batch.column("content"), pa.array(counts, pa.int64())], ["content", "n_tokens"])

    misses = docs.select("content", "text").join(_stored(cache, docs, version), "content", "left_anti").dropDuplicates(["content"])
    (
        misses.mapInArrow(count, "content binary, n_tokens bigint")
        .withColumn("tokenizer", F.lit(version))
        .write.mode("append").partitionBy("tokenizer").parquet(cache)
    )
    counted = docs.select("id", "content", F.octet_length("text").cast("long").alias("n_bytes"))
    # As a table of its own, so that Spark can split the many documents that share one text.
    stored = saved(_stored(cache, docs, version), "stored-counts")
    return counted.join(stored, "content").select(F.col("id").alias(id_column), "n_bytes", "n_tokens")
