"""Publishing to a topic folder with several publishers at once, any of which may fail and be run again.

Each publisher owns some of the topic's partitions, so no two ever give out the same
offset. It works in two steps:

1. *reserve*: number its messages once and write them down as a plan;
2. *commit*: append those messages of the plan that the topic doesn't hold yet.

A publisher that stopped midway finds its plan again and adds only what is missing. One
that had finished adds nothing.
"""

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.schema import DEFAULT_TOPIC, TOPIC_FIELDS, TOPIC_SCHEMA

PARTITIONS = 12


def read_published(spark: SparkSession, topic_path: str) -> DataFrame:
    """All messages of a topic folder that several publishers share; empty before the first one."""
    try:
        return spark.read.schema(TOPIC_SCHEMA).parquet(topic_path).select(*TOPIC_FIELDS)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], TOPIC_SCHEMA)
        raise


def _plan(spark: SparkSession, plan_path: str, publisher: int) -> str | None:
    """Folder of the publisher's plan, if it is complete."""
    try:
        made = spark.read.schema("publisher INT, run STRING").parquet(f"{plan_path}/publisher={publisher}/made")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise
    first = made.orderBy("run").first()
    return first and f"{plan_path}/publisher={publisher}/messages/run={first['run']}"


def reserve(messages: DataFrame, topic_path: str, plan_path: str, publisher: int, publishers: int, topic: str = DEFAULT_TOPIC, partitions: int = PARTITIONS) -> str:
    """Give every message of the publisher's partitions its offset, once; returns the plan's folder.

    ``messages`` has ``key``, ``value`` and ``timestamp``. Messages of one key share a
    partition, where offsets rise with the timestamp and follow those already in the topic.
    """
    spark, plan_path = messages.sparkSession, plan_path.rstrip("/")
    found = _plan(spark, plan_path, publisher)
    if found:
        return found
    run = uuid.uuid4().hex
    path = f"{plan_path}/publisher={publisher}/messages/run={run}"
    partition = F.pmod(F.hash("key"), F.lit(partitions))
    own = messages.withColumn("partition", partition.cast("int")).where(F.pmod("partition", F.lit(publishers)) == publisher)
    held = read_published(spark, topic_path).where(F.pmod("partition", F.lit(publishers)) == publisher)
    base = held.agg(F.coalesce(F.max("offset") + 1, F.lit(0)).alias("base")).first()["base"]
    # Range partitions follow each other in order, so numbering rows by task and place keeps that order
    # without gathering a partition, or even a day of it, in one task.
    numbered = (
        own.repartitionByRange("partition", "timestamp", "key").sortWithinPartitions("partition", "timestamp", "key")
        .withColumn("offset", F.monotonically_increasing_id() + base)
        .withColumn("topic", F.lit(topic)).withColumn("timestampType", F.lit(0))
    )
    numbered.select(*TOPIC_FIELDS).write.parquet(path)
    line = spark.range(1).select(F.lit(publisher).alias("publisher"), F.lit(run).alias("run"))
    line.coalesce(1).write.mode("append").parquet(f"{plan_path}/publisher={publisher}/made")
    return _plan(spark, plan_path, publisher)


def commit(spark: SparkSession, plan: str, topic_path: str, publisher: int, publishers: int) -> None:
    """Append the messages of a plan that the topic lacks."""
    held = read_published(spark, topic_path).where(F.pmod("partition", F.lit(publishers)) == publisher).select("partition", "offset")
    missing = spark.read.schema(TOPIC_SCHEMA).parquet(plan).join(held, ["partition", "offset"], "left_anti")
    # Writers in one folder would remove each other's unfinished files, so each has its own.
    missing.select(*TOPIC_FIELDS).write.mode("append").parquet(f"{topic_path.rstrip('/')}/publisher={publisher}")


def publish(messages: DataFrame, topic_path: str, plan_path: str, publisher: int = 0, publishers: int = 1, **options) -> None:
    """Publish one publisher's share of ``messages``, each exactly once. Run it again after a failure.

    A publisher runs once at a time; different ones may run together. All publishers of a
    topic must agree on their number and on the number of partitions.
    """
    plan = reserve(messages, topic_path, plan_path, publisher, publishers, **options)
    commit(messages.sparkSession, plan, topic_path, publisher, publishers)


def publish_together(messages: DataFrame, topic_path: str, plan_path: str, publishers: int, attempts: int = 2, **options) -> DataFrame:
    """Run all publishers at the same time, failed ones again, and return the topic."""

    def one(publisher: int) -> None:
        for attempt in range(attempts):
            try:
                return publish(messages, topic_path, plan_path, publisher, publishers, **options)
            except Exception:
                if attempt == attempts - 1:
                    raise

    with ThreadPoolExecutor(publishers) as pool:
        list(pool.map(one, range(publishers)))
    return read_published(messages.sparkSession, topic_path)
