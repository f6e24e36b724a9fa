"""Audits and summaries of the message log.

Everything here is an aggregation with map-side partial results, or an
ordered operator from ``repopulse.operators.ordered`` that splits long
sequences into chunks, so a dominant repository or partition never lands
whole in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.functions.dates import text_instant
from repopulse.operators.ordered import CHUNK_ROWS, max_before_in_order
from repopulse.operators.records import accepted, decode_messages, is_accepted, readable
from repopulse.plans.ingest import DECODED_MESSAGES_CTE
from repopulse.schema import ARRIVAL_ORDER, RECORD_FIELDS


def partition_summary(topic: DataFrame) -> DataFrame:
    """Per (topic, partition): counts, offset range, keys and time range; payloads unread."""
    return topic.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_distinct("key").alias("distinct_keys"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def repeated_messages(topic: DataFrame) -> DataFrame:
    """Groups of messages with identical key and value bytes, with their number of copies.

    One read and one shuffle; copies are counted before it, so a message
    repeated very often does not gather in one task. NULL matches only NULL.
    """
    return topic.groupBy("key", "value").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def decode_audit(topic: DataFrame) -> DataFrame:
    """Per record field: how many readable messages decode it to NULL.

    One global aggregation (partial per task) then an unpivot to eight rows.
    """
    decoded = decode_messages(topic, keep=()).where(readable())
    counts = decoded.agg(
        F.count(F.lit(1)).alias("readable"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in RECORD_FIELDS],
    )
    stacked = ", ".join(f"'{c}', `{c}`" for c in RECORD_FIELDS)
    return counts.selectExpr(f"stack({len(RECORD_FIELDS)}, {stacked}) AS (field, null_count)", "readable")


def late_messages(topic: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Messages whose producer time is earlier than that of a message before them in their partition.

    ``lateness_ms`` is the latest timestamp among lower offsets of the
    partition minus the message's own, in whole milliseconds.
    """
    meta = topic.select("partition", "offset", "timestamp")
    scanned = max_before_in_order(meta, "partition", "timestamp", chunk_rows, "_before")
    return scanned.where(F.col("_before") > F.col("timestamp")).select(
        "partition",
        "offset",
        "timestamp",
        F.timestamp_diff("MILLISECOND", F.col("timestamp"), F.col("_before")).alias("lateness_ms"),
    )


def stale_winners(topic: DataFrame) -> DataFrame:
    """Ids whose stored row (last accepted in arrival order) is older than another accepted message.

    Both the winner and the newest message come out of one aggregation per id.
    """
    acc = accepted(decode_messages(topic)).select(
        "id", "offset", "partition", "updated_at", text_instant(F.col("updated_at")).alias("_instant")
    )
    per_id = acc.groupBy("id").agg(
        F.max_by(F.struct("updated_at", "_instant"), F.struct(*ARRIVAL_ORDER)).alias("_kept"),
        F.max_by(
            F.struct("updated_at", "_instant"),
            F.when(F.col("_instant").isNotNull(), F.struct("_instant", *ARRIVAL_ORDER)),
        ).alias("_newest"),
    )
    lag = F.unix_seconds(F.col("_newest._instant")) - F.unix_seconds(F.col("_kept._instant"))
    return per_id.where(
        F.col("_kept._instant").isNotNull() & (F.col("_kept._instant") < F.col("_newest._instant"))
    ).select(
        "id",
        F.col("_kept.updated_at").alias("kept_updated_at"),
        F.col("_newest.updated_at").alias("newest_updated_at"),
        lag.cast("long").alias("lag_seconds"),
    )


def repository_log_summary(topic: DataFrame) -> DataFrame:
    """Per decoded id: messages, accepted messages, first and last producer time, distinct languages."""
    decoded = decode_messages(topic, keep=("timestamp",)).where(F.col("id").isNotNull())
    ok = is_accepted()
    return decoded.groupBy("id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(ok).alias("accepted"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count_distinct(F.when(ok, F.col("language"))).alias("languages"),
    )


def distinct_repositories_per_day(topic: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct ids per calendar day of the producer timestamp.

    Each day keeps an HLL sketch (2^lg_config_k buckets, about 0.8% relative
    error at the default); sketches merge across tasks, and small days are
    counted exactly while the sketch is still in its exact list mode.
    """
    decoded = decode_messages(topic, keep=("timestamp",)).where(F.col("id").isNotNull())
    return decoded.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_config_k)).alias("repos")
    )


def hot_repositories(topic: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Repositories holding at least ``min_share`` of all messages with an id.

    Counts come from one aggregation with map-side partial counts, so the
    hottest id is pre-aggregated in every task; the total is a scalar
    subquery over the per-id counts.
    """
    per_id = (
        decode_messages(topic, keep=()).where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("messages"))
    )
    total = per_id.agg(F.sum("messages")).scalar()
    return per_id.where(F.col("messages") >= F.lit(min_share) * total).select(
        "id", "messages", (F.col("messages") / total).cast("double").alias("share")
    )


def star_history_daily(topic: DataFrame) -> DataFrame:
    """Per (id, day): the star count of the last readable observation that day, and how many there were."""
    decoded = decode_messages(topic, keep=("partition", "offset", "timestamp")).where(
        F.col("id").isNotNull() & F.col("stars").isNotNull()
    )
    return decoded.groupBy("id", F.to_date("timestamp").alias("day")).agg(
        F.max_by("stars", F.struct(*ARRIVAL_ORDER)).alias("stars"),
        F.count(F.lit(1)).alias("observations"),
    )


# --- Reference SQL (DuckDB, over views named after the tables) ---------------


PARTITION_SUMMARY_SQL = """SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset,
  max("offset") AS max_offset, count(*) FILTER (WHERE key IS NULL) AS null_keys, count(DISTINCT key) AS distinct_keys,
  min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM topic_messages GROUP BY topic, "partition\""""

REPEATED_MESSAGES_SQL = """SELECT key, value, count(*) AS copies FROM topic_messages
GROUP BY key, value HAVING count(*) > 1"""

DECODE_NULL_COUNTS_SQL = f"""WITH {DECODED_MESSAGES_CTE},
readable AS (
  SELECT * FROM decoded WHERE COALESCE(CAST(id AS VARCHAR), name, CAST(stars AS VARCHAR), CAST(forks AS VARCHAR),
    language, created_at, updated_at, url) IS NOT NULL),
n AS (SELECT count(*) AS readable FROM readable)
SELECT field, null_count, (SELECT readable FROM n) AS readable FROM (
  SELECT 'id' AS field, count(*) FILTER (WHERE id IS NULL) AS null_count FROM readable UNION ALL
  SELECT 'name', count(*) FILTER (WHERE name IS NULL) FROM readable UNION ALL
  SELECT 'stars', count(*) FILTER (WHERE stars IS NULL) FROM readable UNION ALL
  SELECT 'forks', count(*) FILTER (WHERE forks IS NULL) FROM readable UNION ALL
  SELECT 'language', count(*) FILTER (WHERE language IS NULL) FROM readable UNION ALL
  SELECT 'created_at', count(*) FILTER (WHERE created_at IS NULL) FROM readable UNION ALL
  SELECT 'updated_at', count(*) FILTER (WHERE updated_at IS NULL) FROM readable UNION ALL
  SELECT 'url', count(*) FILTER (WHERE url IS NULL) FROM readable)"""

LATE_MESSAGES_SQL = """SELECT "partition", "offset", "timestamp", epoch_ms(before) - epoch_ms("timestamp") AS lateness_ms
FROM (SELECT "partition", "offset", "timestamp",
        max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM topic_messages)
WHERE before > "timestamp\""""

# updated_at as epoch seconds: yyyy-MM-ddTHH:mm:ss then Z, +hh:mm, -hh:mm or nothing (UTC).
_UPDATED_EPOCH = """CASE
  WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN epoch(TRY_STRPTIME(updated_at || '+00:00', '%Y-%m-%dT%H:%M:%S%z'))
  WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})')
    THEN epoch(TRY_STRPTIME(replace(updated_at, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z'))
  END"""

STALE_WINNERS_SQL = f"""WITH {DECODED_MESSAGES_CTE},
timed AS (SELECT id, "offset", "partition", updated_at, {_UPDATED_EPOCH} AS instant FROM accepted),
winner AS (SELECT id, updated_at AS kept_updated_at, instant AS kept FROM timed
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY "offset" DESC, "partition" DESC) = 1),
newest AS (SELECT id, updated_at AS newest_updated_at, instant AS newest FROM timed WHERE instant IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY instant DESC, "offset" DESC, "partition" DESC) = 1)
SELECT id, kept_updated_at, newest_updated_at, CAST(newest - kept AS BIGINT) AS lag_seconds
FROM winner JOIN newest USING (id) WHERE kept IS NOT NULL AND kept < newest"""

REPOSITORY_LOG_SUMMARY_SQL = f"""WITH {DECODED_MESSAGES_CTE},
judged AS (SELECT *, (language IS NOT NULL AND language NOT IN ('Unknown', 'null')) AS ok
           FROM decoded WHERE id IS NOT NULL)
SELECT id, count(*) AS messages, count(*) FILTER (WHERE ok) AS accepted, min("timestamp") AS first_seen,
  max("timestamp") AS last_seen, count(DISTINCT language) FILTER (WHERE ok) AS languages
FROM judged GROUP BY id"""

STAR_HISTORY_DAILY_SQL = f"""WITH {DECODED_MESSAGES_CTE},
obs AS (SELECT id, CAST("timestamp" AS DATE) AS day, stars, "offset", "partition" FROM decoded
        WHERE id IS NOT NULL AND stars IS NOT NULL)
SELECT id, day, stars, observations FROM (
  SELECT *, count(*) OVER (PARTITION BY id, day) AS observations,
    row_number() OVER (PARTITION BY id, day ORDER BY "offset" DESC, "partition" DESC) AS rn FROM obs)
WHERE rn = 1"""

# Exact distinct ids per day and exact message counts per id: the targets the
# approximate queries are measured against.
EXACT_DISTINCT_PER_DAY_SQL = f"""WITH {DECODED_MESSAGES_CTE}
SELECT CAST("timestamp" AS DATE) AS day, count(DISTINCT id) AS repos FROM decoded WHERE id IS NOT NULL GROUP BY 1"""

EXACT_MESSAGES_PER_ID_SQL = f"""WITH {DECODED_MESSAGES_CTE}
SELECT id, count(*) AS messages FROM decoded WHERE id IS NOT NULL GROUP BY 1"""
