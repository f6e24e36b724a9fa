"""Reports kept current while the topic streams in.

Every report is a built-in streaming aggregation in update mode: each task reduces
its rows before the shuffle, so a dominant repository costs one row per task. The
language reports need the *current* winner of every id, hence the aggregation keeps
the last accepted message per id and the languages are counted when the report is
read. The result does not depend on how the topic is split into micro-batches.

Each micro-batch writes the groups it changed to a fresh folder
``<report_path>/batch=<id>/attempt=<uuid>``. A batch that is run again after a
failure writes another attempt with the same rows; readers take the newest row per
group from all of them, so an attempt that was cut short hides nothing. Nothing is
ever overwritten or deleted.

``start_report`` starts a report and returns its query, to run until it is stopped;
the functions named after a report read its current state at any time after the
first batch. ``run_*`` process what the topic holds now and return the report.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from repopulse.functions.dates import hour_start
from repopulse.operators.latest import latest_per_key
from repopulse.operators.records import decode_messages, is_accepted
from repopulse.plans import reports
from repopulse.plans.ingest import DECODED_MESSAGES_CTE, OUTCOME_COUNTS_SQL, REBUILT_STATE_SQL, with_outcome
from repopulse.sources.tables import read_topic_stream
from repopulse.streaming.ingest import accepted_stream


def winner_stream(topic: DataFrame) -> DataFrame:
    """The last accepted message of every id, by (offset, partition)."""
    last = F.max(F.struct("offset", "partition", "language", "created_at")).alias("last")
    return accepted_stream(topic).groupBy("id").agg(last)


def outcome_stream(topic: DataFrame) -> DataFrame:
    """Messages per ingest outcome: accepted, or the rejection reason."""
    return with_outcome(topic, keep=()).groupBy("outcome").agg(F.count(F.lit(1)).alias("messages"))


def hourly_stream(topic: DataFrame) -> DataFrame:
    """Accepted messages per producer hour and language.

    No watermark: a late message still counts in its own hour.
    """
    acc = decode_messages(topic, keep=("timestamp",)).where(is_accepted())
    return acc.groupBy(hour_start(F.col("timestamp")).alias("hour"), "language").agg(F.count(F.lit(1)).alias("messages"))


def start_report(
    spark: SparkSession, stream_of: Callable[[DataFrame], DataFrame], topic_path: str | None, report_path: str, checkpoint: str,
    glob: str | None = None, source_format: str = "parquet", source_options: dict | None = None, available_now: bool = False,
) -> StreamingQuery:
    """Start keeping the report ``stream_of`` (one of the streams above) current under ``report_path``."""
    topic = read_topic_stream(spark, topic_path, source_format, glob, **(source_options or {}))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{report_path.rstrip('/')}/batch={batch_id}/attempt={uuid.uuid4().hex}")

    writer = stream_of(topic).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _run(spark: SparkSession, stream_of: Callable[[DataFrame], DataFrame], *args, **kwargs) -> None:
    query = start_report(spark, stream_of, *args, available_now=True, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def newest_rows(spark: SparkSession, report_path: str, schema: str, keys: list[str], values: list[str]) -> DataFrame:
    """The newest row per group; attempts of one batch hold the same rows, or fewer."""
    written = spark.read.schema(f"{schema}, batch BIGINT, attempt STRING").parquet(report_path)
    return latest_per_key(written, keys, ["batch"], values)


def winners(spark: SparkSession, report_path: str) -> DataFrame:
    """Language and creation date of each repository's last accepted message so far."""
    last = "STRUCT<`offset`: BIGINT, `partition`: INT, language: STRING, created_at: STRING>"
    return newest_rows(spark, report_path, f"id BIGINT, last {last}", ["id"], ["last"]).select("id", "last.language", "last.created_at")


def top_languages(spark: SparkSession, report_path: str, k: int = 10) -> DataFrame:
    """The languages with the most repositories so far."""
    return reports.top_languages(winners(spark, report_path), k)


def language_trends(spark: SparkSession, report_path: str, as_of=None, days: int = 30) -> DataFrame:
    """Recently created repositories per language so far, judged by each repository's last message."""
    return reports.language_trends(winners(spark, report_path), as_of, days)


def outcome_counts(spark: SparkSession, report_path: str) -> DataFrame:
    """Messages per ingest outcome so far."""
    return newest_rows(spark, report_path, "outcome STRING, messages BIGINT", ["outcome"], ["messages"])


def hourly_volume(spark: SparkSession, report_path: str) -> DataFrame:
    """Accepted messages per producer hour and language so far."""
    schema = "hour TIMESTAMP_NTZ, language STRING, messages BIGINT"
    return newest_rows(spark, report_path, schema, ["hour", "language"], ["messages"])


def run_top_languages(spark: SparkSession, topic_path: str, report_path: str, checkpoint: str, k: int = 10, **kwargs) -> DataFrame:
    _run(spark, winner_stream, topic_path, report_path, checkpoint, **kwargs)
    return top_languages(spark, report_path, k)


def run_language_trends(
    spark: SparkSession, topic_path: str, report_path: str, checkpoint: str, as_of=None, days: int = 30, **kwargs
) -> DataFrame:
    _run(spark, winner_stream, topic_path, report_path, checkpoint, **kwargs)
    return language_trends(spark, report_path, as_of, days)


def run_outcome_counts(spark: SparkSession, topic_path: str, report_path: str, checkpoint: str, **kwargs) -> DataFrame:
    _run(spark, outcome_stream, topic_path, report_path, checkpoint, **kwargs)
    return outcome_counts(spark, report_path)


def run_hourly_volume(spark: SparkSession, topic_path: str, report_path: str, checkpoint: str, **kwargs) -> DataFrame:
    _run(spark, hourly_stream, topic_path, report_path, checkpoint, **kwargs)
    return hourly_volume(spark, report_path)


# --- Reference SQL (DuckDB, over views named after the tables) ---------------

# Top languages of the keyed table the ingest would hold after the whole topic.
STREAMED_TOP_LANGUAGES_SQL = f"""SELECT language, count(*) AS repo_count FROM ({REBUILT_STATE_SQL})
GROUP BY language ORDER BY repo_count DESC, language NULLS FIRST LIMIT 10"""

# Recent-repositories report over that keyed table (recency of each id's winner).
STREAMED_LANGUAGE_TRENDS_SQL = f"""SELECT language, count(*) AS repo_count FROM ({REBUILT_STATE_SQL})
WHERE CASE WHEN regexp_matches(created_at, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
      THEN TRY_CAST(substr(created_at, 1, 10) AS DATE) END >= DATE '2026-11-30' - 30
GROUP BY language ORDER BY repo_count DESC, language NULLS FIRST"""

# Both reports over that keyed table.
LIVE_REPORTS_SQL = f"""SELECT 'top_languages' AS report,
  CAST(row_number() OVER (ORDER BY repo_count DESC, language) AS INTEGER) AS position, language, repo_count
FROM ({STREAMED_TOP_LANGUAGES_SQL})
UNION ALL
SELECT 'language_trends' AS report,
  CAST(row_number() OVER (ORDER BY repo_count DESC, language) AS INTEGER) AS position, language, repo_count
FROM ({STREAMED_LANGUAGE_TRENDS_SQL})"""

STREAMED_OUTCOME_COUNTS_SQL = OUTCOME_COUNTS_SQL

HOURLY_ACCEPTED_SQL = f"""WITH {DECODED_MESSAGES_CTE}
SELECT date_trunc('hour', "timestamp") AS hour, language, count(*) AS messages FROM accepted GROUP BY 1, 2"""
