"""Writers: topic folders, table snapshots and the console."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.functions.dates import wall_clock
from repopulse.schema import DEFAULT_TOPIC, TOPIC_FIELDS


def append_to_topic(
    messages: DataFrame,
    path: str,
    sequence: Column,
    topic: str = DEFAULT_TOPIC,
    partitions: int = 1,
    fmt: str = "parquet",
    **options,
) -> DataFrame:
    """Append keyed messages to a topic and return what was written, with its ``sequence``.

    ``messages`` carries ``key`` and ``value`` (binary); ``sequence`` is a
    non-negative BIGINT that grows in publish order. Offsets continue after
    the highest offset already in the topic folder, so successive appends keep
    arrival order. The partition is a hash of the key, so all messages of one
    repository share a partition. ``fmt="kafka"`` sends key and value to a
    Kafka topic instead (options carry ``kafka.bootstrap.servers``), each key's
    messages in publish order; the broker then assigns offsets.
    """
    if fmt == "kafka":
        # One task sends all messages of a key, in publish order, so the broker
        # keeps each repository's messages in that order.
        ordered = messages.repartition("key").sortWithinPartitions(sequence)
        ordered.select("key", "value").write.format("kafka").option("topic", topic).options(**options).save()
        return messages.withColumn("sequence", sequence)
    base, now = _next_offset(messages, path, fmt), dt.datetime.now(dt.UTC)
    published = messages.select(
        "*",
        F.lit(topic).alias("topic"),
        F.pmod(F.hash("key"), F.lit(partitions)).cast("int").alias("partition"),
        (F.lit(base) + sequence).cast("long").alias("offset"),
        wall_clock(now).alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    # Few files per topic partition, rows in offset order; adaptive execution
    # splits a partition too large for one writer.
    (
        published.select(*TOPIC_FIELDS)
        .hint("rebalance", "partition")
        .sortWithinPartitions("partition", "offset")
        .write.mode("append")
        .format(fmt)
        .options(**options)
        .save(path)
    )
    # Later appends start at a higher offset and carry another time.
    written = messages.sparkSession.read.schema(published.select(*TOPIC_FIELDS).schema).format(fmt).load(path)
    return written.where((F.col("offset") >= base) & (F.col("timestamp") == wall_clock(now))).withColumn(
        "sequence", F.col("offset") - base
    )


def _next_offset(messages: DataFrame, path: str, fmt: str) -> int:
    """First free offset of a file topic (0 for a new topic)."""
    spark = messages.sparkSession
    try:
        existing = spark.read.format(fmt).load(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return 0
        raise
    top = existing.agg(F.max("offset")).first()[0]
    return 0 if top is None else int(top) + 1


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as a new table snapshot at ``path`` and return the written table."""
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.format(fmt).load(path)


def print_rows(df: DataFrame) -> None:
    """Print every row, each by the task that holds it; nothing passes through the driver."""

    def show(rows) -> None:
        for row in rows:
            print(row, flush=True)

    df.foreachPartition(show)
