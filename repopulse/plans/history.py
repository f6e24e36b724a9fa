"""The keyed table's history: change feed, language moves and daily reports.

Per-message order (previous accepted message of the same id) comes from the
chunked operators in ``repopulse.operators.ordered``. The daily report reduces
messages to one winner per (id, day) by aggregation first, so its windows
see at most one row per id and day.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions.dates import as_date, day_start
from repopulse.operators.ordered import CHUNK_ROWS, previous_in_order
from repopulse.operators.ranking import language_report_order
from repopulse.operators.records import accepted, decode_messages
from repopulse.plans.ingest import DECODED_MESSAGES_CTE
from repopulse.schema import ARRIVAL_ORDER


def state_change_feed(topic: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Each accepted message labelled ``insert``, ``update`` or ``language_change``."""
    acc = accepted(decode_messages(topic)).select("partition", "offset", "id", "language")
    with_prev = previous_in_order(acc, "id", "language", ARRIVAL_ORDER, chunk_rows, "previous_language")
    change = (
        F.when(F.col("previous_language").isNull(), "insert")
        .when(F.col("previous_language") != F.col("language"), "language_change")
        .otherwise("update")
    )
    return with_prev.select("partition", "offset", "id", change.alias("change"), "previous_language", "language")


def language_moves(topic: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """How often repositories moved from one language to another, per (from, to) pair."""
    feed = state_change_feed(topic, chunk_rows).where(F.col("change") == "language_change")
    return feed.groupBy(F.col("previous_language").alias("from_language"), F.col("language").alias("to_language")).agg(
        F.count(F.lit(1)).alias("moves")
    )


def languages_by_day(topic: DataFrame, first_day, last_day) -> DataFrame:
    """Repositories per language in the keyed table as it read at the end of each day of a period.

    At the end of day D the table holds, per id, the last accepted message
    (arrival order) with a producer time before D+1. The plan:

    1. one winner per (id, day) by aggregation (messages before the period
       count on its first day);
    2. a running maximum over the id's days gives the state's winner on each
       day the id changed, and a change of language yields -1/+1 deltas;
    3. deltas summed per (language, day) and accumulated over days give the
       counts, spread over the days until the next change.

    Windows in step 2 hold at most one row per id and day, and step 3 works on
    languages x days rows, so no task gets a dominant id's messages. Returns
    ``day``, ``language`` and ``repo_count`` for every language with at least
    one repository that day.
    """
    first, last = as_date(first_day), as_date(last_day)
    acc = accepted(decode_messages(topic, keep=("partition", "offset", "timestamp")))
    day = F.greatest(F.to_date("timestamp"), F.lit(first))
    per_day = (
        acc.where(F.col("timestamp") < day_start(last + dt.timedelta(days=1)))
        .groupBy("id", day.alias("day"))
        .agg(F.max(F.struct(*ARRIVAL_ORDER, "language")).alias("_m"))
    )
    by_day = Window.partitionBy("id").orderBy("day")
    winners = per_day.withColumn("_w", F.max("_m").over(by_day.rowsBetween(Window.unboundedPreceding, 0))).select(
        "id", "day", F.col("_w.language").alias("language")
    )
    winners = winners.withColumn("_prev", F.lag("language").over(by_day))
    changes = winners.where(F.col("_prev").isNull() | (F.col("_prev") != F.col("language")))
    deltas = changes.select(
        "day",
        F.explode(
            F.array_compact(
                F.array(
                    F.struct(F.col("language").alias("language"), F.lit(1).alias("delta")),
                    F.when(F.col("_prev").isNotNull(), F.struct(F.col("_prev").alias("language"), F.lit(-1).alias("delta"))),
                )
            )
        ).alias("_d"),
    ).select("day", F.col("_d.language").alias("language"), F.col("_d.delta").alias("delta"))
    per_language_day = deltas.groupBy("language", "day").agg(F.sum("delta").alias("delta"))
    by_language = Window.partitionBy("language").orderBy("day")
    running = per_language_day.withColumn(
        "repo_count", F.sum("delta").over(by_language.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("_until", F.coalesce(F.date_sub(F.lead("day").over(by_language), 1), F.lit(last)))
    return running.select(
        F.explode(F.sequence(F.col("day"), F.col("_until"))).alias("day"), "language", F.col("repo_count").cast("long")
    ).where(F.col("repo_count") > 0)


def top_languages_daily(topic: DataFrame, first_day, last_day, k: int = 10) -> DataFrame:
    """The top-k language report as it read at the end of each day of a period."""
    counts = languages_by_day(topic, first_day, last_day)
    ranked = counts.withColumn(
        "position", F.row_number().over(Window.partitionBy("day").orderBy(*language_report_order())).cast("int")
    )
    return ranked.where(F.col("position") <= k).select("day", "position", "language", "repo_count")


def language_share_daily(topic: DataFrame, first_day, last_day) -> DataFrame:
    """Each language's share of the keyed table at the end of each day of a period.

    The per-day window holds one row per language present that day.
    """
    counts = languages_by_day(topic, first_day, last_day)
    total = F.sum("repo_count").over(Window.partitionBy("day"))
    return counts.select("day", "language", "repo_count", (F.col("repo_count") / total).cast("double").alias("share"))

# --- Reference SQL (DuckDB, over views named after the tables) ---------------


CHANGE_FEED_SQL = f"""WITH {DECODED_MESSAGES_CTE},
prev AS (SELECT "partition", "offset", id, language,
           lag(language) OVER (PARTITION BY id ORDER BY "offset", "partition") AS previous_language FROM accepted)
SELECT "partition", "offset", id,
  CASE WHEN previous_language IS NULL THEN 'insert'
       WHEN previous_language <> language THEN 'language_change' ELSE 'update' END AS change,
  previous_language, language
FROM prev"""

LANGUAGE_MOVES_SQL = f"""SELECT previous_language AS from_language, language AS to_language, count(*) AS moves
FROM ({CHANGE_FEED_SQL}) WHERE change = 'language_change' GROUP BY 1, 2"""

# Brute force: rebuild the table at every midnight of the period and rank.
DAILY_TOP_LANGUAGES_SQL = f"""WITH {DECODED_MESSAGES_CTE},
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-10-01', DATE '2026-11-30', INTERVAL 1 DAY) t(d)),
states AS (
  SELECT days.day, a.id, a.language FROM days JOIN accepted a ON a."timestamp" < days.day + 1
  QUALIFY row_number() OVER (PARTITION BY days.day, a.id ORDER BY a."offset" DESC, a."partition" DESC) = 1),
counts AS (SELECT day, language, count(*) AS repo_count FROM states GROUP BY 1, 2)
SELECT day, CAST(position AS INTEGER) AS position, language, repo_count FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY repo_count DESC, language NULLS FIRST) AS position FROM counts)
WHERE position <= 10"""

# Brute force as well: each language's share of the rebuilt table at every midnight.
DAILY_LANGUAGE_SHARE_SQL = f"""WITH {DECODED_MESSAGES_CTE},
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-10-01', DATE '2026-11-30', INTERVAL 1 DAY) t(d)),
states AS (
  SELECT days.day, a.id, a.language FROM days JOIN accepted a ON a."timestamp" < days.day + 1
  QUALIFY row_number() OVER (PARTITION BY days.day, a.id ORDER BY a."offset" DESC, a."partition" DESC) = 1),
counts AS (SELECT day, language, count(*) AS repo_count FROM states GROUP BY 1, 2)
SELECT day, language, repo_count, repo_count / sum(repo_count) OVER (PARTITION BY day) AS share FROM counts"""
