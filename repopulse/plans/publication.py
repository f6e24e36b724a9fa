"""Did each day's trending repositories reach the topic and the keyed table?

The producer should publish a few repositories per snapshot day. That set is small
whatever the size of the log (k rows a day), so it is sent to every task and cuts the
log down to its own messages before anything is counted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.operators.records import decode_messages, is_accepted
from repopulse.plans.ingest import DECODED_MESSAGES_CTE
from repopulse.plans.producer import TRENDING_PER_SNAPSHOT_SQL, trending_per_snapshot


def publication_audit(snapshots: DataFrame, topic: DataFrame, state: DataFrame, min_stars: int = 500, days: int = 30, k: int = 10) -> DataFrame:
    """One row per expected publication: its messages on that day, the accepted ones among them, and the outcome.

    Outcomes, the first that applies: ``missing`` (no message), ``rejected`` (none was
    accepted), ``not_stored`` (the keyed table lacks the id), ``stored``.
    """
    expected = trending_per_snapshot(snapshots, min_stars, days, k).select("snapshot_date", "rank", "id")
    ids = F.broadcast(expected.select("id").distinct())
    messages = decode_messages(topic, keep=("timestamp",)).select(
        F.to_date("timestamp").alias("snapshot_date"), "id", is_accepted().alias("accepted")
    )
    counts = (
        messages.join(F.broadcast(expected.select("snapshot_date", "id")), ["snapshot_date", "id"])
        .groupBy("snapshot_date", "id")
        .agg(F.count("*").alias("messages"), F.count_if("accepted").alias("accepted"))
    )
    stored = state.join(ids, "id", "left_semi").select("id").distinct().withColumn("stored", F.lit(True))
    found = expected.join(counts, ["snapshot_date", "id"], "left").join(stored, "id", "left").na.fill(0, ["messages", "accepted"])
    outcome = (
        F.when(F.col("messages") == 0, "missing").when(F.col("accepted") == 0, "rejected").when(F.col("stored").isNull(), "not_stored").otherwise("stored")
    )
    return found.select("snapshot_date", "rank", "id", "messages", "accepted", outcome.alias("outcome"))


# --- Reference SQL (DuckDB, over views named after the tables) ---------------

PUBLICATION_AUDIT_SQL = f"""WITH {DECODED_MESSAGES_CTE},
expected AS (SELECT snapshot_date, rank, id FROM ({TRENDING_PER_SNAPSHOT_SQL})),
counted AS (
  SELECT e.snapshot_date, e.rank, e.id, count(d."offset") AS messages,
    count(CASE WHEN d.language IS NOT NULL AND d.language NOT IN ('Unknown', 'null') THEN 1 END) AS accepted
  FROM expected e LEFT JOIN decoded d ON d.id = e.id AND CAST(d."timestamp" AS DATE) = e.snapshot_date
  GROUP BY ALL)
SELECT *, CASE WHEN messages = 0 THEN 'missing' WHEN accepted = 0 THEN 'rejected'
               WHEN id NOT IN (SELECT id FROM repo_state) THEN 'not_stored' ELSE 'stored' END AS outcome
FROM counted"""
