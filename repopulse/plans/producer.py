"""The producer: pick popular new repositories and publish them to the topic.

Instead of polling a search service, the producer reads the catalog (or its
daily snapshots) as a table, applies the popularity and age filter, ranks,
and appends the chosen records as keyed JSON messages to a topic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.operators.filters import new_on_snapshot_day, popular_and_new
from repopulse.operators.latest import one_snapshot_per_day
from repopulse.operators.ranking import top_k, top_k_per_group
from repopulse.operators.records import encode_messages, format_records
from repopulse.schema import CATALOG_FIELDS, DEFAULT_TOPIC
from repopulse.sources.sinks import append_to_topic

def _star_order():
    """Most stars first, ties by ascending id."""
    return [F.col("stargazers_count").desc(), F.col("id").asc()]


def trending_top_k(catalog: DataFrame, as_of=None, min_stars: int = 500, days: int = 30, k: int = 10) -> DataFrame:
    """The ``k`` most-starred popular new repositories, ranked 1..k (ties by id)."""
    candidates = popular_and_new(catalog.select(*CATALOG_FIELDS), as_of, min_stars, days)
    return top_k(candidates, _star_order(), k).select("rank", *CATALOG_FIELDS)


def trending_per_snapshot(snapshots: DataFrame, min_stars: int = 500, days: int = 30, k: int = 10) -> DataFrame:
    """For every snapshot day, its ``k`` most-starred repositories that are popular and new that day.

    Snapshots are first reduced to one version per (day, repository); the
    filter then uses each day's own date.
    """
    daily = one_snapshot_per_day(snapshots)
    candidates = new_on_snapshot_day(daily, min_stars, days)
    return top_k_per_group(candidates, ["snapshot_date"], _star_order(), k).select(
        "snapshot_date", "rank", *CATALOG_FIELDS
    )


def trending_messages(ranked: DataFrame) -> DataFrame:
    """Keyed JSON messages for ranked catalog rows, keeping ``snapshot_date`` and ``rank``."""
    carry = tuple(c for c in ("snapshot_date", "rank") if c in ranked.columns)
    return encode_messages(format_records(ranked, carry), carry)


def publish_trending(
    catalog: DataFrame,
    topic_path: str,
    as_of=None,
    min_stars: int = 500,
    days: int = 30,
    k: int = 10,
    topic: str = DEFAULT_TOPIC,
    partitions: int = 1,
    fmt: str = "parquet",
    **options,
) -> DataFrame:
    """Publish the top ``k`` popular new repositories as keyed messages, in rank order.

    Returns ``rank``, ``key`` and ``value`` of the published messages, read from the topic.
    """
    messages = trending_messages(trending_top_k(catalog, as_of, min_stars, days, k))
    published = append_to_topic(messages, topic_path, F.col("rank") - 1, topic, partitions, fmt, **options)
    return published.select((F.col("sequence") + 1).cast("int").alias("rank"), "key", "value")


def publish_trending_daily(
    snapshots: DataFrame,
    topic_path: str,
    min_stars: int = 500,
    days: int = 30,
    k: int = 10,
    topic: str = DEFAULT_TOPIC,
    partitions: int = 1,
    fmt: str = "parquet",
    **options,
) -> DataFrame:
    """Replay the producer over every snapshot day, appending in (day, rank) order.

    The publish sequence is computed per row (days since 1970 times k plus
    rank), so ordering the whole replay needs no global sort. Day and rank of
    the returned messages are read back from it.
    """
    messages = trending_messages(trending_per_snapshot(snapshots, min_stars, days, k))
    sequence = F.datediff(F.col("snapshot_date"), F.lit("1970-01-01").cast("date")).cast("long") * k + F.col("rank") - 1
    published = append_to_topic(messages, topic_path, sequence, topic, partitions, fmt, **options)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("sequence") / k).cast("int"))
    return published.select(day.alias("snapshot_date"), (F.col("sequence") % k + 1).cast("int").alias("rank"), "key", "value")


def history_messages(snapshots: DataFrame) -> DataFrame:
    """A keyed message for every repository and snapshot day, produced at the start of that day."""
    messages = encode_messages(format_records(one_snapshot_per_day(snapshots), ("snapshot_date",)), ("snapshot_date",))
    return messages.select("key", "value", F.col("snapshot_date").cast("timestamp_ntz").alias("timestamp"))


# --- Reference SQL (DuckDB, over views named after the tables) ---------------

CATALOG_ATTRIBUTES_SQL = """SELECT id, full_name, stargazers_count, forks_count, language, created_at, updated_at, html_url
FROM repo_catalog"""

CATALOG_RECORDS_SQL = """SELECT id, full_name AS name, stargazers_count AS stars, forks_count AS forks, language,
  strftime(created_at, '%Y-%m-%dT%H:%M:%S') || '+00:00' AS created_at,
  strftime(updated_at, '%Y-%m-%dT%H:%M:%S') || '+00:00' AS updated_at, html_url AS url
FROM repo_catalog"""

_JSON_VALUE = """encode(json_object('id', id, 'name', name, 'stars', stars, 'forks', forks, 'language', language,
  'created_at', created_at, 'updated_at', updated_at, 'url', url)::VARCHAR)"""

CATALOG_MESSAGES_SQL = f"""SELECT id, encode(CAST(id AS VARCHAR)) AS key, {_JSON_VALUE} AS value
FROM ({CATALOG_RECORDS_SQL})"""

POPULAR_AND_NEW_SQL = f"""SELECT * FROM ({CATALOG_ATTRIBUTES_SQL})
WHERE stargazers_count > 500 AND CAST(created_at AS DATE) > DATE '2026-11-30' - 30"""

TRENDING_TOP_K_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY stargazers_count DESC, id) AS INTEGER) AS rank, *
FROM ({POPULAR_AND_NEW_SQL}) QUALIFY rank <= 10"""

# One snapshot version per (day, id): latest update, most stars, most forks,
# then the greatest remaining values, NULL lowest.
DAILY_SNAPSHOTS_SQL = """SELECT snapshot_date, id, full_name, stargazers_count, forks_count, language, created_at,
  updated_at, html_url
FROM repo_snapshots
QUALIFY row_number() OVER (PARTITION BY snapshot_date, id ORDER BY updated_at DESC, stargazers_count DESC,
  forks_count DESC, language DESC NULLS LAST, full_name DESC NULLS LAST, created_at DESC NULLS LAST,
  html_url DESC NULLS LAST) = 1"""

TRENDING_PER_SNAPSHOT_SQL = f"""SELECT snapshot_date,
  CAST(row_number() OVER (PARTITION BY snapshot_date ORDER BY stargazers_count DESC, id) AS INTEGER) AS rank,
  id, full_name, stargazers_count, forks_count, language, created_at, updated_at, html_url
FROM ({DAILY_SNAPSHOTS_SQL})
WHERE stargazers_count > 500 AND CAST(created_at AS DATE) > snapshot_date - 30
QUALIFY rank <= 10"""

_RANKED_RECORDS = """id, full_name AS name, stargazers_count AS stars, forks_count AS forks, language,
  strftime(created_at, '%Y-%m-%dT%H:%M:%S') || '+00:00' AS created_at,
  strftime(updated_at, '%Y-%m-%dT%H:%M:%S') || '+00:00' AS updated_at, html_url AS url"""

PUBLISHED_TRENDING_SQL = f"""SELECT rank, encode(CAST(id AS VARCHAR)) AS key, {_JSON_VALUE} AS value
FROM (SELECT rank, {_RANKED_RECORDS} FROM ({TRENDING_TOP_K_SQL}))"""

PUBLISHED_DAILY_TRENDING_SQL = f"""SELECT snapshot_date, rank, encode(CAST(id AS VARCHAR)) AS key, {_JSON_VALUE} AS value
FROM (SELECT snapshot_date, rank, {_RANKED_RECORDS} FROM ({TRENDING_PER_SNAPSHOT_SQL}))"""

# Top languages of the keyed table fed by the daily replay: per id the last
# published message (day, then rank order) whose language is accepted.
DAILY_TRENDING_TOP_LANGUAGES_SQL = f"""WITH polls AS ({TRENDING_PER_SNAPSHOT_SQL}),
table_rows AS (
  SELECT * FROM polls WHERE language IS NOT NULL AND language NOT IN ('Unknown', 'null')
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC, rank DESC) = 1)
SELECT language, count(*) AS repo_count FROM table_rows GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 10"""
