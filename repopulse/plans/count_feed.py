"""Repositories per language, kept current by what each message changes.

A new repository adds one to its language. One that changes its language takes one from
the old language and adds one to the new. Whoever follows these changes, or reads the
stored counts, never has to count the table again.

A store folder keeps what the next run continues from: every repository's language and
every language's count. A run writes a new version of both and, last, a line that makes
the version count; earlier versions stay.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.operators.latest import latest_per_key
from repopulse.operators.ordered import CHUNK_ROWS, previous_in_order, running_sum_in_order
from repopulse.operators.records import accepted, decode_messages
from repopulse.plans.ingest import DECODED_MESSAGES_CTE
from repopulse.schema import ARRIVAL_ORDER

#: Stands before every message: the place of what was known at the start.
_BEFORE = ["-1 AS `partition`", "-1L AS `offset`"]


def count_changes(topic: DataFrame, languages: DataFrame, counts: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """One row per message and language whose count it changes: ``delta`` (1 or -1) and the count afterwards.

    ``languages`` (id, language) and ``counts`` (language, repo_count) say what earlier
    messages have led to; both are empty at the topic's start.
    """
    messages = accepted(decode_messages(topic)).select("partition", "offset", "id", "language")
    known = languages.selectExpr(*_BEFORE, "id", "language")
    compared = previous_in_order(known.unionByName(messages), "id", "language", ARRIVAL_ORDER, chunk_rows, "previous")
    changed = compared.where("`offset` >= 0 AND (previous IS NULL OR previous <> language)")
    gain = F.struct("language", F.lit(1).alias("delta"))
    loss = F.when(F.col("previous").isNotNull(), F.struct(F.col("previous").alias("language"), F.lit(-1).alias("delta")))
    deltas = changed.select("partition", "offset", F.inline(F.array_compact(F.array(gain, loss))))
    start = counts.selectExpr(*_BEFORE, "language", "repo_count AS delta")
    summed = running_sum_in_order(start.unionByName(deltas), "language", "delta", ARRIVAL_ORDER, chunk_rows, "repo_count")
    return summed.where("`offset` >= 0").select("partition", "offset", "language", F.col("delta").cast("int"), F.col("repo_count").cast("long"))


def _stored(spark: SparkSession, store: str) -> tuple[int, DataFrame, DataFrame]:
    """Number of runs so far, languages by id, and counts."""
    try:
        last = spark.read.schema("number INT, run STRING").parquet(f"{store}/runs").orderBy(F.desc("number"), "run").first()
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return 0, spark.createDataFrame([], "id BIGINT, language STRING"), spark.createDataFrame([], "language STRING, repo_count BIGINT")
    return last["number"], *(spark.read.parquet(f"{store}/{name}/run={last['run']}") for name in ("languages", "counts"))


def advance_counts(topic: DataFrame, store: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Take in the messages of ``topic``, all later than those of earlier runs, and return the changes they make."""
    spark, store, run = topic.sparkSession, store.rstrip("/"), uuid.uuid4().hex
    number, languages, counts = _stored(spark, store)
    feed_path = f"{store}/feed/run={run}"
    count_changes(topic, languages, counts, chunk_rows).write.parquet(feed_path)
    feed = spark.read.parquet(feed_path)
    latest = languages.selectExpr(*_BEFORE, "id", "language").unionByName(accepted(decode_messages(topic)).select("partition", "offset", "id", "language"))
    latest_per_key(latest, "id", ARRIVAL_ORDER, ["language"]).write.parquet(f"{store}/languages/run={run}")
    changed = feed.select("language", F.col("delta").cast("long").alias("repo_count"))
    counts.unionByName(changed).groupBy("language").agg(F.sum("repo_count").alias("repo_count")).write.parquet(f"{store}/counts/run={run}")
    spark.range(1).select(F.lit(number + 1).alias("number"), F.lit(run).alias("run")).coalesce(1).write.mode("append").parquet(f"{store}/runs")
    return feed


def current_counts(spark: SparkSession, store: str) -> DataFrame:
    """Repositories per language after the last run, without reading any repository."""
    return _stored(spark, store.rstrip("/"))[2].where("repo_count > 0")


# --- Reference SQL (DuckDB, over views named after the tables) ---------------

LANGUAGE_COUNT_CHANGES_SQL = f"""WITH {DECODED_MESSAGES_CTE},
compared AS (
  SELECT "partition", "offset", language, lag(language) OVER (PARTITION BY id ORDER BY "offset", "partition") AS previous FROM accepted),
deltas AS (
  SELECT "partition", "offset", language, 1 AS delta FROM compared WHERE previous IS NULL OR previous <> language
  UNION ALL
  SELECT "partition", "offset", previous, -1 FROM compared WHERE previous <> language)
SELECT "partition", "offset", language, delta,
  CAST(sum(delta) OVER (PARTITION BY language ORDER BY "offset", "partition") AS BIGINT) AS repo_count
FROM deltas"""
