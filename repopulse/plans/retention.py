"""Trimming the log of accepted messages to what recent table states need.

The log grows with every message, but the keyed table as of any moment within the
last ``days`` days depends on few of the older ones: each id's last. The others
expire. A trimmed log is written as a table of its own, so that readers of the
full one finish undisturbed; its owner removes it once they have.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.functions.dates import date_cutoff
from repopulse.operators.latest import latest_per_key
from repopulse.operators.records import accepted, decode_messages
from repopulse.plans.ingest import DECODED_MESSAGES_CTE
from repopulse.schema import ARRIVAL_ORDER, RECORD_FIELDS

TIMED_LOG_COLUMNS = ["partition", "offset", "timestamp", *RECORD_FIELDS]


def timed_log(topic: DataFrame) -> DataFrame:
    """Every accepted message with its place in the topic and its producer time; repeats stay."""
    return accepted(decode_messages(topic, ("partition", "offset", "timestamp"))).select(*TIMED_LOG_COLUMNS)


def trimmed_log(log: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """The rows of ``log`` that table states since ``days`` days before ``as_of`` (today by default) need.

    Rows produced since then stay, and so do rows without a time. Of an id's earlier
    rows the last in arrival order stays. For every cutoff since then the keyed table
    is the same from the trimmed log as from the full one, and no id vanishes.
    Trimming a trimmed log again, for the same date or a later one, is safe.
    """
    boundary = F.date_sub(date_cutoff(as_of), days).cast("timestamp_ntz")
    recent = log.where((F.col("timestamp") >= boundary) | F.col("timestamp").isNull())
    columns = [c for c in TIMED_LOG_COLUMNS if c != "id"]
    last = latest_per_key(log.where(F.col("timestamp") < boundary), "id", ARRIVAL_ORDER, columns)
    return recent.select(*TIMED_LOG_COLUMNS).unionByName(last)


# --- Reference SQL (DuckDB, over views named after the tables) ---------------

_COLUMNS = ", ".join(f'"{c}"' for c in TIMED_LOG_COLUMNS)

# The log as of 2026-11-30, with thirty days of full history.
TRIMMED_LOG_SQL = f"""WITH {DECODED_MESSAGES_CTE}
SELECT {_COLUMNS} FROM accepted WHERE "timestamp" >= TIMESTAMP '2026-10-31 00:00:00' OR "timestamp" IS NULL
UNION ALL
(SELECT {_COLUMNS} FROM accepted WHERE "timestamp" < TIMESTAMP '2026-10-31 00:00:00'
 QUALIFY row_number() OVER (PARTITION BY id ORDER BY "offset" DESC, "partition" DESC) = 1)"""
