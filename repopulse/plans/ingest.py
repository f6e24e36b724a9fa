"""Batch ingest of the message log into the keyed repository table.

The keyed table holds, per repository id, the fields of its last accepted
message in arrival order (offset, then partition). Rejected messages are
filtered out *before* the upsert, so they never replace a stored row.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.functions.dates import wall_clock
from repopulse.operators.latest import latest_per_key
from repopulse.operators.records import accepted, decode_messages, outcome
from repopulse.schema import ARRIVAL_ORDER, RECORD_FIELDS


def known_language(topic: DataFrame) -> DataFrame:
    """Decoded messages that can be stored, with partition and offset; repeats stay."""
    return accepted(decode_messages(topic))


def rebuild_state(topic: DataFrame) -> DataFrame:
    """The keyed table rebuilt by replaying the whole topic: last accepted message per id."""
    return latest_per_key(known_language(topic), "id", ARRIVAL_ORDER, RECORD_FIELDS[1:]).select(*RECORD_FIELDS)


def state_at_time(topic: DataFrame, cutoff) -> DataFrame:
    """The keyed table as it stood at producer time ``cutoff`` (messages strictly before it)."""
    if isinstance(cutoff, str):
        cutoff = dt.datetime.fromisoformat(cutoff)
    if isinstance(cutoff, dt.datetime):
        cutoff = wall_clock(cutoff)
    return rebuild_state(topic.where(F.col("timestamp") < cutoff))


def upsert_state(state: DataFrame, topic: DataFrame) -> DataFrame:
    """Merge the topic's accepted messages into an existing keyed table.

    Every message is newer than every table row. Ids with accepted messages
    take their last one; other rows stay unchanged. Table rows and messages
    go through one aggregation (one shuffle on id) with the table ranked
    below any message.
    """
    existing = state.select(F.lit(0).alias("_src"), F.lit(None).cast("long").alias("offset"),
                            F.lit(None).cast("int").alias("partition"), *RECORD_FIELDS)
    incoming = known_language(topic).select(F.lit(1).alias("_src"), "offset", "partition", *RECORD_FIELDS)
    return latest_per_key(
        existing.unionByName(incoming), "id", ["_src", "offset", "partition"], RECORD_FIELDS[1:]
    ).select(*RECORD_FIELDS)


def with_outcome(topic: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Decoded messages with their ingest ``outcome``."""
    return decode_messages(topic, keep).withColumn("outcome", outcome())


def rejected_messages(topic: DataFrame) -> DataFrame:
    """Every message the ingest does not store, with the first reason that applies."""
    return (
        with_outcome(topic, ("partition", "offset", "key", "value"))
        .where(F.col("outcome") != "accepted")
        .select("partition", "offset", "key", "value", F.col("outcome").alias("reason"))
    )



# --- Reference SQL (DuckDB, over views named after the tables) ---------------
#
# The statements below state the same results in plain SQL, for tests that
# compare the Spark plans with an independent engine.


def _text_member(name: str) -> str:
    return (
        f"CASE json_type(_j, '$.{name}') WHEN 'VARCHAR' THEN json_extract_string(_j, '$.{name}') "
        f"WHEN 'NULL' THEN NULL ELSE json_extract(_j, '$.{name}')::VARCHAR END AS {name}"
    )


def _int_member(name: str, sql_type: str) -> str:
    return (
        f"CASE WHEN json_type(_j, '$.{name}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract_string(_j, '$.{name}') AS {sql_type}) END AS {name}"
    )


# Common table expressions `decoded` (every message with its eight decoded
# fields) and `accepted` (the messages the keyed table stores).
DECODED_MESSAGES_CTE = f"""
_src AS (
  SELECT "partition", "offset", "timestamp", "key", "value", TRY(decode("value")) AS _txt FROM topic_messages),
_obj AS (
  SELECT *, CASE WHEN json_valid(_txt) AND json_type(_txt) = 'OBJECT' THEN _txt::JSON END AS _j FROM _src),
decoded AS (
  SELECT "partition", "offset", "timestamp", "key", "value",
    {_int_member('id', 'BIGINT')}, {_text_member('name')}, {_int_member('stars', 'INTEGER')},
    {_int_member('forks', 'INTEGER')}, {_text_member('language')}, {_text_member('created_at')},
    {_text_member('updated_at')}, {_text_member('url')}
  FROM _obj),
accepted AS (
  SELECT * FROM decoded WHERE id IS NOT NULL AND language IS NOT NULL AND language NOT IN ('Unknown', 'null'))
"""

_RECORD = "id, name, stars, forks, language, created_at, updated_at, url"

DECODE_MESSAGES_SQL = f"WITH {DECODED_MESSAGES_CTE} SELECT \"partition\", \"offset\", {_RECORD} FROM decoded"

KNOWN_LANGUAGE_SQL = f"WITH {DECODED_MESSAGES_CTE} SELECT \"partition\", \"offset\", {_RECORD} FROM accepted"

REBUILT_STATE_SQL = f"""WITH {DECODED_MESSAGES_CTE}
SELECT {_RECORD} FROM accepted
QUALIFY row_number() OVER (PARTITION BY id ORDER BY "offset" DESC, "partition" DESC) = 1"""

STATE_AT_NOVEMBER_FIRST_SQL = f"""WITH {DECODED_MESSAGES_CTE}
SELECT {_RECORD} FROM accepted WHERE "timestamp" < TIMESTAMP '2026-11-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY "offset" DESC, "partition" DESC) = 1"""

MERGED_STATE_SQL = f"""WITH {DECODED_MESSAGES_CTE},
latest AS (
  SELECT {_RECORD} FROM accepted
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY "offset" DESC, "partition" DESC) = 1)
SELECT * FROM latest
UNION ALL
SELECT {_RECORD} FROM repo_state WHERE id NOT IN (SELECT id FROM latest)"""

OUTCOME_SQL = """CASE
    WHEN COALESCE(CAST(id AS VARCHAR), name, CAST(stars AS VARCHAR), CAST(forks AS VARCHAR), language,
                  created_at, updated_at, url) IS NULL THEN 'unreadable'
    WHEN id IS NULL THEN 'no_id'
    WHEN language IS NULL THEN 'no_language'
    WHEN language IN ('Unknown', 'null') THEN 'rejected_language'
    ELSE 'accepted' END"""

REJECTED_MESSAGES_SQL = f"""WITH {DECODED_MESSAGES_CTE},
judged AS (SELECT "partition", "offset", "key", "value", {OUTCOME_SQL} AS reason FROM decoded)
SELECT * FROM judged WHERE reason <> 'accepted'"""

OUTCOME_COUNTS_SQL = f"""WITH {DECODED_MESSAGES_CTE}
SELECT {OUTCOME_SQL} AS outcome, count(*) AS messages FROM decoded GROUP BY 1"""
