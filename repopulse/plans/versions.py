"""The keyed table's full version history, with the period in which each version held.

At a moment, an id's record is its last accepted message, in arrival order, among those
produced before that moment. A version therefore holds until the earliest producer time
among the messages that arrived after it. A message that arrives after a newer one takes
over at its own, earlier time, so some messages never hold at all.

The stored history is partitioned by the month in which versions ended; a report for a
past moment skips all versions that ended in earlier months.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions.dates import wall_clock
from repopulse.operators.ordered import CHUNK_ROWS, min_after_in_order
from repopulse.operators.records import accepted, decode_messages
from repopulse.plans.ingest import DECODED_MESSAGES_CTE
from repopulse.schema import ARRIVAL_ORDER, RECORD_FIELDS

HISTORY_FIELDS = ["id", "valid_from", "valid_to", *RECORD_FIELDS[1:]]


def state_history(topic: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """One row per accepted message that was its id's record at some moment.

    It holds after ``valid_from``, up to and including ``valid_to``; NULL marks the current record.
    """
    messages = accepted(decode_messages(topic, keep=("partition", "offset", "timestamp")))
    replaced = min_after_in_order(messages, "id", "timestamp", ARRIVAL_ORDER, chunk_rows, "valid_to")
    held = F.col("valid_to").isNull() | (F.col("timestamp") < F.col("valid_to"))
    return replaced.where(held).withColumnRenamed("timestamp", "valid_from").select(*HISTORY_FIELDS)


def write_history(history: DataFrame, path: str) -> DataFrame:
    """Store a history as a new table and return it as stored."""
    ended = F.trunc(F.to_date("valid_to"), "month").alias("ended")
    history.select("*", ended).hint("rebalance", "ended").write.mode("errorifexists").partitionBy("ended").parquet(path)
    return read_history(history.sparkSession, path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*HISTORY_FIELDS)


def stored_state_at(spark: SparkSession, path: str, moment: dt.datetime) -> DataFrame:
    """The keyed table as it stood at a producer time, from a stored history."""
    ended = F.col("ended").isNull() | (F.col("ended") >= F.lit(moment.date().replace(day=1)))
    holds = (F.col("valid_from") < wall_clock(moment)) & (F.col("valid_to").isNull() | (F.col("valid_to") >= wall_clock(moment)))
    return spark.read.parquet(path).where(ended & holds).select(*RECORD_FIELDS)


# --- Reference SQL (DuckDB, over views named after the tables) ---------------

STATE_HISTORY_SQL = f"""WITH {DECODED_MESSAGES_CTE},
replaced AS (
  SELECT *, min("timestamp") OVER (PARTITION BY id ORDER BY "offset", "partition"
                                   ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS valid_to FROM accepted)
SELECT id, "timestamp" AS valid_from, valid_to, name, stars, forks, language, created_at, updated_at, url
FROM replaced WHERE valid_to IS NULL OR "timestamp" < valid_to"""
