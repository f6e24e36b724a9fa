"""Removal of lines that repeat across documents, kept up to date both ways.

A ``LineIndex`` knows for every line key which documents hold it. It consists of

* ``references``: one row per document and distinct key, the exact record;
* ``keys``: per key the exact number of references, first and last document, and the
  batch of documents that brought it; every batch adds its own rows, which are summed up
  when they are read;
* ``filters``: cuckoo filters over the keys, one per shard and batch.

When documents come in, the filters tell which of their lines are new for certain;
only the others are looked up among the keys. All that prove new enter the batch's
own filters, also those that an older filter took for another key. When documents
leave, their references go, the affected keys are counted again, and keys without a
reference leave the filter of their batch. Both return a new index and leave the old
one as it was.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from repopulse.llm import cuckoo
from repopulse.llm.storage import saved
from repopulse.llm.texts import slices

#: Shorter keys, such as a closing bracket, repeat by nature and are left alone.
MIN_KEY_CHARS = 10
_BLANK = b" \t\n\x0b\x0c\r"


def _keys(text: bytes) -> list[bytes | None]:
    """The key of each line: stripped, A-Z lower-cased; None if it is too short to count."""
    keys = [line.strip(_BLANK).lower() for line in text.split(b"\n")]
    return [k if len(k) >= MIN_KEY_CHARS and (len(k) >= 4 * MIN_KEY_CHARS or len(k.decode()) >= MIN_KEY_CHARS) else None for k in keys]


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]


def _digest(key: bytes) -> bytes:
    return hashlib.md5(key).digest()


def _references(docs: DataFrame) -> DataFrame:
    """doc and the digest of each distinct line key."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [{_digest(k) for k in _keys(text) if k is not None} for text in _texts(batch)]
            at = np.repeat(np.arange(len(found)), [len(x) for x in found])
            keys = pa.array([k for x in found for k in x], pa.binary())
            yield pa.record_batch([batch.column("doc").take(pa.array(at)), keys], ["doc", "key"])

    return docs.where("doc IS NOT NULL").mapInArrow(extract, "doc bigint, key binary")


def _counted(references: DataFrame) -> DataFrame:
    return references.groupBy("key").agg(F.count("*").alias("n"), F.min("doc").alias("first"), F.max("doc").alias("last"))


def _summed(keys: DataFrame) -> DataFrame:
    return keys.groupBy("key").agg(
        F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"), F.min("batch").alias("batch")
    )


def _hashes(keys: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(k[:8] for k in keys), np.uint64)


def _table(filter: bytes) -> np.ndarray:
    return np.frombuffer(filter, np.uint16).reshape(-1, cuckoo.SLOTS)


def _probed(keys: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    """The keys of one shard, each with whether a filter may hold it."""
    hashes = _hashes(keys["key"])
    known = np.zeros(len(keys), bool)
    for table in filters["filter"]:
        known |= cuckoo.contains(_table(table), hashes)
    return keys.drop(columns="shard").assign(known=known)


def _built(keys: pd.DataFrame) -> pd.DataFrame:
    """The filter of one shard's keys of one batch."""
    return keys[["shard", "batch"]].head(1).assign(filter=cuckoo.build(_hashes(keys["key"])).tobytes())


def _removed(filters: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
    """The filter of one shard and batch without the given keys, which it holds."""
    table = _table(filters["filter"].iloc[0]).copy()
    cuckoo.remove(table, _hashes(keys["key"]))
    return filters.assign(filter=table.tobytes())


@dataclass(frozen=True)
class LineIndex:
    references: DataFrame  # doc bigint, key binary
    keys: DataFrame  # key binary, n bigint, first bigint, last bigint, batch int
    filters: DataFrame  # shard int, batch int, filter binary
    shards: int
    batches: int = 0  # inserted so far

    @property
    def counts(self) -> DataFrame:
        """Per key the number of documents that hold it, the first and the last of them."""
        return _summed(self.keys).drop("batch")

    @classmethod
    def empty(cls, docs: DataFrame, shards: int | None = None) -> "LineIndex":
        """An index without lines. ``shards`` bounds the keys one task handles to their total over ``shards``;
        by default as many as the session's shuffle partitions."""
        spark = docs.sparkSession
        table = lambda schema: spark.createDataFrame([], schema)
        return cls(
            table("doc bigint, key binary"),
            table("key binary, n bigint, first bigint, last bigint, batch int"),
            table("shard int, batch int, filter binary"),
            shards or int(spark.conf.get("spark.sql.shuffle.partitions")),
        )

    def _shard(self):
        return F.pmod(F.hash("key"), F.lit(self.shards)).alias("shard")

    def insert(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> "LineIndex":
        """The index with the lines of ``docs`` added; documents without an id add nothing."""
        docs = docs.select(F.col(id_column).cast("bigint").alias("doc"), F.col(text_column).alias("text"))
        added = saved(_references(docs), "line-references")
        # Each shard's keys go through its filters; what they don't hold is new.
        probed = saved(
            _counted(added).select(self._shard(), "key", "n", "first", "last")
            .groupBy("shard")
            .cogroup(self.filters.groupBy("shard"))
            .applyInPandas(_probed, "key binary, n bigint, first bigint, last bigint, known boolean"),
            "line-probes",
        )
        batch = F.lit(self.batches)
        new = probed.where("NOT known").drop("known").withColumn("batch", batch)
        # A filter may be mistaken: keys that no earlier batch brought belong to this one, too.
        brought = self.keys.where("batch IS NOT NULL").select("key", F.lit(True).alias("brought"))
        known = probed.where("known").drop("known").join(brought, "key", "left")
        known = known.withColumn("batch", F.when(F.col("brought").isNull(), batch)).drop("brought")
        changes = saved(new.unionByName(known), "line-counts")
        filters = (
            changes.where("batch IS NOT NULL").select(self._shard(), "batch", "key")
            .groupBy("shard", "batch").applyInPandas(_built, "shard int, batch int, filter binary")
        )
        return LineIndex(
            self.references.unionByName(added),
            self.keys.unionByName(changes),
            self.filters.unionByName(saved(filters, "line-filters")),
            self.shards,
            self.batches + 1,
        )

    def insert_in_batches(self, docs: DataFrame, batches: int = 2, id_column: str = "doc_id", text_column: str = "text") -> "LineIndex":
        """The index with ``docs`` added in several batches, so that each meets the filters of those before it."""
        index, part = self, F.pmod(F.xxhash64(id_column), F.lit(batches))
        for number in range(batches):
            index = index.insert(docs.where(part == number), id_column, text_column)
        return index

    def delete(self, doc_ids: DataFrame) -> "LineIndex":
        """The index without the documents whose ids are in the first column of ``doc_ids``."""
        gone = doc_ids.select(F.col(doc_ids.columns[0]).cast("bigint").alias("doc")).distinct()
        affected = saved(self.references.join(gone, "doc", "left_semi").select("key").distinct(), "line-keys")
        references = saved(self.references.join(gone, "doc", "left_anti"), "line-references")
        counted = saved(_summed(self.keys), "line-counts")
        batches = counted.select("key", "batch")
        again = saved(_counted(references.join(affected, "key", "left_semi")).join(batches, "key"), "line-counts")
        unused = batches.join(affected.join(again, "key", "left_anti"), "key").select(self._shard(), "batch", "key")
        filters = (
            self.filters.groupBy("shard", "batch").cogroup(unused.groupBy("shard", "batch"))
            .applyInPandas(_removed, "shard int, batch int, filter binary")
        )
        keys = counted.join(affected, "key", "left_anti").unionByName(again)
        return LineIndex(references, saved(keys, "line-counts"), saved(filters, "line-filters"), self.shards, self.batches)

    def deduplicate(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """``docs`` with the lines removed that an indexed document of smaller id holds too.

        Keeps all columns and rows, replaces the text, and adds ``n_lines`` (before)
        and ``n_dropped``. A line stays in the first document that holds it, however
        often it stands there. A null or empty text is one empty line and becomes
        empty; documents without an id keep all lines.
        """
        repeated = self.counts.where("first < last").select("key", "first")
        drops = (
            self.references.join(repeated, "key").where("doc > first")
            .groupBy("doc").agg(F.collect_set("key").alias("__drop"))
        )
        joined = docs.join(drops.withColumnRenamed("doc", "__doc"), F.col(id_column).cast("bigint") == F.col("__doc"), "left").drop("__doc")
        kept = joined.withColumn("__text", F.col(text_column)).select(*docs.columns, "__text", "__drop")
        added = [c for c in ("n_lines", "n_dropped") if c in docs.columns]
        columns = [c for c in docs.columns if c not in added]
        schema = kept.select(*columns).schema.add("n_lines", LongType()).add("n_dropped", LongType())

        def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "__text"):
                texts, sizes, dropped = [], [], []
                for text, drop in zip(batch.column("__text").cast(pa.binary()).to_pylist(), batch.column("__drop").to_pylist()):
                    lines = (text or b"").split(b"\n")
                    if drop:
                        drop = set(drop)
                        left = [line for line, key in zip(lines, _keys(text)) if key is None or _digest(key) not in drop]
                    else:
                        left = lines
                    texts.append(b"\n".join(left).decode())
                    sizes.append(len(lines))
                    dropped.append(len(lines) - len(left))
                own = {text_column: pa.array(texts, pa.string())}
                yield pa.record_batch(
                    [*(own.get(c, batch.column(c)) for c in columns), pa.array(sizes, pa.int64()), pa.array(dropped, pa.int64())],
                    [*columns, "n_lines", "n_dropped"],
                )

        return kept.mapInArrow(strip, schema)
