"""Stream the topic onward with producer retries removed.

Two messages are repeats when their key bytes and value bytes are identical
(NULL equals NULL). A streaming aggregation keeps, for the digest of each
distinct message, the first position in (offset, partition) order that has been
seen; every micro-batch writes the positions it changed. Reduced to the smallest
position per digest, they say which messages pass on, however the topic was split
into batches.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from repopulse.functions.codec import message_digest
from repopulse.schema import TOPIC_FIELDS
from repopulse.sources.tables import read_topic, read_topic_stream


def start_dedup(
    spark: SparkSession, topic_path: str | None, positions_path: str, checkpoint: str, glob: str | None = None,
    available_now: bool = False, source_format: str = "parquet", source_options: dict | None = None,
) -> StreamingQuery:
    """Keep the first position of every distinct message current under ``positions_path``."""
    topic = read_topic_stream(spark, topic_path, source_format, glob, **(source_options or {}))
    firsts = topic.groupBy(message_digest(F.col("key"), F.col("value")).alias("digest")).agg(
        F.min(F.struct("offset", "partition")).alias("first")
    )

    def keep(batch: DataFrame, batch_id: int) -> None:
        # A repeated attempt writes the same positions again, which changes nothing.
        batch.write.parquet(f"{positions_path}/batch={batch_id}/attempt={uuid.uuid4().hex}")

    writer = firsts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(keep)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def first_copies(spark: SparkSession, topic: DataFrame, positions_path: str) -> DataFrame:
    """The messages of ``topic`` at the positions kept so far: each distinct message once."""
    changes = spark.read.schema("digest STRING, first STRUCT<offset: BIGINT, partition: INT>").option("recursiveFileLookup", "true")
    firsts = changes.parquet(positions_path).groupBy("digest").agg(F.min("first").alias("first")).select("first.*")
    return topic.join(firsts, ["partition", "offset"], "left_semi").select(*TOPIC_FIELDS)


def run_dedup(
    spark: SparkSession, topic_path: str, out_topic: str, checkpoint: str, glob: str | None = None,
    source_format: str = "parquet", source_options: dict | None = None,
) -> DataFrame:
    """Write each distinct message that the topic holds now to a new topic folder, and return these messages."""
    positions = f"{checkpoint.rstrip('/')}-positions"
    query = start_dedup(spark, topic_path, positions, checkpoint, glob, True, source_format, source_options)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    options = dict(source_options or {}) | ({"pathGlobFilter": glob} if glob else {})
    first_copies(spark, read_topic(spark, topic_path, source_format, **options), positions).write.parquet(out_topic)
    return read_topic(spark, out_topic)


# --- Reference SQL (DuckDB, over views named after the tables) ---------------

# For each distinct (key, value), its first message in (offset, partition) order.
FIRST_OF_EACH_MESSAGE_SQL = """SELECT "partition", "offset", key, value, "timestamp" FROM topic_messages
QUALIFY row_number() OVER (PARTITION BY key, value ORDER BY "offset", "partition") = 1"""
