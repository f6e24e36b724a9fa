"""Alerts for repositories that the live topic shows to be both popular and new.

A streaming aggregation keeps each such repository's first qualifying time and most
stars. Its first appearance is an alert. Alerts are written once per repository: a
micro-batch leaves out those already written, also its own from an attempt before a
failure.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from repopulse.functions.dates import creation_date
from repopulse.operators.records import decode_messages, is_accepted
from repopulse.plans.ingest import DECODED_MESSAGES_CTE
from repopulse.sources.tables import read_topic_stream
from repopulse.streaming.reports import newest_rows

_COLUMNS = "id BIGINT, name STRING, popular_since TIMESTAMP_NTZ, peak_stars INT"


def breakout_stream(topic: DataFrame, min_stars: int = 500, days: int = 30) -> DataFrame:
    """Per repository that was popular and new in some accepted message: since when, and its most stars in these."""
    messages = decode_messages(topic, keep=("timestamp",)).where(is_accepted())
    new = creation_date(F.col("created_at")) > F.date_sub(F.to_date("timestamp"), days)
    return messages.where((F.col("stars") > min_stars) & new).groupBy("id").agg(
        F.max("name").alias("name"), F.min("timestamp").alias("popular_since"), F.max("stars").alias("peak_stars")
    )


def alerts(spark: SparkSession, out_path: str) -> DataFrame:
    """Each repository's alert, as it was when it was raised; empty before the first one."""
    try:
        return spark.read.schema(_COLUMNS).parquet(f"{out_path.rstrip('/')}/alerts").select("id", "name", "popular_since", "peak_stars")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], _COLUMNS)
        raise


def breakouts(spark: SparkSession, out_path: str) -> DataFrame:
    """All repositories that broke out so far, late messages included."""
    return newest_rows(spark, f"{out_path.rstrip('/')}/report", _COLUMNS, ["id"], ["name", "popular_since", "peak_stars"])


def start_breakouts(
    spark: SparkSession, topic_path: str | None, out_path: str, checkpoint: str, glob: str | None = None, source_format: str = "parquet",
    source_options: dict | None = None, available_now: bool = False, min_stars: int = 500, days: int = 30,
) -> StreamingQuery:
    """Start watching the topic; alerts and the report are written under ``out_path``."""
    topic = read_topic_stream(spark, topic_path, source_format, glob, **(source_options or {}))
    out_path = out_path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{out_path}/report/batch={batch_id}/attempt={uuid.uuid4().hex}"
        batch.write.parquet(path)
        changed = batch.sparkSession.read.schema(_COLUMNS).parquet(path)
        raised = alerts(batch.sparkSession, out_path).select("id")
        changed.join(raised, "id", "left_anti").write.mode("append").parquet(f"{out_path}/alerts")

    writer = breakout_stream(topic, min_stars, days).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def run_breakouts(spark: SparkSession, topic_path: str | None, out_path: str, checkpoint: str, **kwargs) -> DataFrame:
    """Process what the topic holds now and return the report."""
    query = start_breakouts(spark, topic_path, out_path, checkpoint, available_now=True, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return breakouts(spark, out_path)


# --- Reference SQL (DuckDB, over views named after the tables) ---------------

BREAKOUTS_SQL = f"""WITH {DECODED_MESSAGES_CTE}
SELECT id, max(name) AS name, min("timestamp") AS popular_since, max(stars) AS peak_stars FROM accepted
WHERE stars > 500 AND CASE WHEN regexp_matches(created_at, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
      THEN TRY_CAST(substr(created_at, 1, 10) AS DATE) END > CAST("timestamp" AS DATE) - 30
GROUP BY id"""
