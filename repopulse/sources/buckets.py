"""A keyed table in hash buckets, of which an update rewrites only those it touches.

    <path>/layout                      number of buckets and key column
    <path>/schema                      an empty table with the columns
    <path>/rows/run=<id>/bucket=<n>    rows, as written by one update
    <path>/versions/version=<n>        which run holds each bucket

A version's list is one small file, written last, so a version is there whole or not at
all. Older versions stay: who reads one can finish. The table has one writer at a time.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 64


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.hash(key), F.lit(buckets)).alias("bucket")


def _write(rows: DataFrame, path: str, key: str, buckets: int) -> dict[int, str]:
    """Write rows as a new run; returns the run by bucket, for buckets with rows."""
    run = uuid.uuid4().hex
    rows.select("*", _bucket(key, buckets)).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{path}/rows/run={run}")
    written = rows.sparkSession.read.schema("bucket INT").parquet(f"{path}/rows/run={run}")
    return {r["bucket"]: run for r in written.distinct().collect()}  # a number per bucket at most


def _publish(spark: SparkSession, path: str, version: int, runs: dict[int, str]) -> None:
    listed = spark.createDataFrame(sorted(runs.items()), "bucket INT, run STRING")
    listed.coalesce(1).write.mode("errorifexists").parquet(f"{path}/versions/version={version}")


def _runs(spark: SparkSession, path: str) -> tuple[int, dict[int, str]]:
    """The newest version and its run by bucket; an empty table has a version without buckets."""
    listed = spark.read.schema("bucket INT, run STRING, version INT").parquet(f"{path}/versions")
    version = listed.agg(F.max("version")).first()[0]
    rows = listed.where(F.col("version") == version).collect()
    return version, {r["bucket"]: r["run"] for r in rows if r["run"]}


def _rows(spark: SparkSession, path: str, runs: dict[int, str]) -> DataFrame:
    schema = spark.read.parquet(f"{path}/schema").schema
    folders = [f"{path}/rows/run={run}/bucket={bucket}" for bucket, run in sorted(runs.items())]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def create_table(rows: DataFrame, path: str, key: str = "id", buckets: int = BUCKETS) -> None:
    """Store ``rows``, one per key, as a new table. About 256 MB a bucket keep updates and tasks small."""
    spark, path = rows.sparkSession, path.rstrip("/")
    spark.range(1).select(F.lit(buckets).alias("buckets"), F.lit(key).alias("key")).coalesce(1).write.parquet(f"{path}/layout")
    rows.limit(0).write.parquet(f"{path}/schema")
    _publish(spark, path, 1, _write(rows, path, key, buckets) or {-1: ""})


def read_buckets(spark: SparkSession, path: str) -> DataFrame:
    """The table's newest version. The result stays at that version while updates go on."""
    path = path.rstrip("/")
    return _rows(spark, path, _runs(spark, path)[1])


def update_table(changes: DataFrame, path: str) -> int:
    """Apply ``changes`` (the table's columns and ``change``) as a new version; returns how many buckets were rewritten.

    A key whose ``change`` is ``delete`` goes; any other row replaces the key's row or is added.
    """
    spark, path = changes.sparkSession, path.rstrip("/")
    layout = spark.read.parquet(f"{path}/layout").first()
    key, buckets = layout["key"], layout["buckets"]
    touched = {r["bucket"] for r in changes.select(_bucket(key, buckets)).distinct().collect()}  # a number per bucket at most
    if not touched:
        return 0
    version, runs = _runs(spark, path)
    old = _rows(spark, path, {b: run for b, run in runs.items() if b in touched})
    rows = old.join(changes.select(key), key, "left_anti").unionByName(changes.where("change <> 'delete'").select(*old.columns))
    runs = {b: run for b, run in runs.items() if b not in touched} | _write(rows.select(*old.columns), path, key, buckets)
    _publish(spark, path, version + 1, runs or {-1: ""})
    return len(touched)
