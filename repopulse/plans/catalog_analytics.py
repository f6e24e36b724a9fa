"""Analytics over the catalog, its daily snapshots and the keyed table."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions.dates import as_date, date_cutoff, day_start
from repopulse.operators.latest import one_snapshot_per_day
from repopulse.operators.ranking import top_k
from repopulse.plans.producer import DAILY_SNAPSHOTS_SQL, TRENDING_PER_SNAPSHOT_SQL, trending_per_snapshot
from repopulse.schema import SNAPSHOT_FIELDS
from repopulse.sources.sinks import write_snapshot


def daily_language_counts(snapshots: DataFrame) -> DataFrame:
    """Distinct repositories per (snapshot day, language); NULL language is its own group."""
    return snapshots.groupBy("snapshot_date", "language").agg(F.count_distinct("id").alias("repos"))


def new_repositories_per_day(catalog: DataFrame) -> DataFrame:
    """Catalog repositories per (creation day, language), all dates included."""
    return catalog.groupBy(F.to_date("created_at").alias("created_date"), "language").agg(
        F.count(F.lit(1)).alias("repos")
    )


def date_anomalies(catalog: DataFrame, as_of=None) -> DataFrame:
    """Catalog rows whose dates cannot both be right, one row per (id, anomaly).

    ``updated_before_created``: updated before created.
    ``created_after_as_of``: created on a later calendar day than ``as_of``.
    One scan; each row expands to the anomalies that apply.
    """
    before = F.col("updated_at") < F.col("created_at")
    if as_of is None or hasattr(as_of, "_jc"):
        after = F.to_date("created_at") > date_cutoff(as_of)
    else:
        after = F.col("created_at") >= day_start(as_date(as_of) + dt.timedelta(days=1))
    flags = F.array_compact(
        F.array(F.when(before, F.lit("updated_before_created")), F.when(after, F.lit("created_after_as_of")))
    )
    return (
        catalog.select("id", "created_at", "updated_at")
        .where(before | after)
        .select("id", F.explode(flags).alias("anomaly"), "created_at", "updated_at")
    )


def star_growth_top(snapshots: DataFrame, as_of=None, days: int = 30, k: int = 10) -> DataFrame:
    """The ``k`` repositories that gained the most stars over the snapshot days before ``as_of``.

    Uses days ``as_of - days`` to ``as_of - 1``; growth is the star count of
    the latest such day minus that of the earliest.
    """
    cutoff = date_cutoff(as_of)
    window = snapshots.where(
        (F.col("snapshot_date") >= F.date_sub(cutoff, days)) & (F.col("snapshot_date") < cutoff)
    )
    daily = one_snapshot_per_day(window.select(*SNAPSHOT_FIELDS))
    per_id = daily.groupBy("id").agg(
        F.min_by("stargazers_count", "snapshot_date").alias("first_stars"),
        F.max_by(F.struct("stargazers_count", "full_name"), "snapshot_date").alias("_last"),
    )
    growth = per_id.select(
        "id",
        F.col("_last.full_name").alias("full_name"),
        "first_stars",
        F.col("_last.stargazers_count").alias("last_stars"),
        (F.col("_last.stargazers_count") - F.col("first_stars")).cast("int").alias("growth"),
    )
    return top_k(growth, [F.col("growth").desc(), F.col("id").asc()], k).select(
        "rank", "id", "full_name", "first_stars", "last_stars", "growth"
    )


def days_in_top10(snapshots: DataFrame, min_stars: int = 500, days: int = 30, k: int = 10) -> DataFrame:
    """For every repository that reached a daily top k: days in it, first and last day, best rank."""
    daily_top = trending_per_snapshot(snapshots, min_stars, days, k)
    return daily_top.groupBy("id").agg(
        F.count(F.lit(1)).alias("days"),
        F.min("snapshot_date").alias("first_day"),
        F.max("snapshot_date").alias("last_day"),
        F.min("rank").cast("int").alias("best_rank"),
    )


def trending_churn(snapshots: DataFrame, min_stars: int = 500, days: int = 30, k: int = 10) -> DataFrame:
    """Per snapshot day: repositories that entered, left and stayed in the daily top k.

    Each day's set is compared with the previous calendar day's (empty when
    that day has no snapshot rows). The sets hold at most k ids per day, so
    the comparison works on a table bounded by k times the number of days.
    """
    top = trending_per_snapshot(snapshots, min_stars, days, k).select("snapshot_date", "id")
    today = top.withColumn("_today", F.lit(True))
    yesterday = top.select(F.date_add("snapshot_date", 1).alias("snapshot_date"), "id").withColumn(
        "_yesterday", F.lit(True)
    )
    both = today.join(yesterday, ["snapshot_date", "id"], "full")
    per_day = both.groupBy("snapshot_date").agg(
        F.count_if(F.col("_today") & F.col("_yesterday").isNull()).alias("entered"),
        F.count_if(F.col("_yesterday") & F.col("_today").isNull()).alias("left"),
        F.count_if(F.col("_today") & F.col("_yesterday")).alias("kept"),
    )
    all_days = snapshots.select("snapshot_date").distinct()
    return all_days.join(per_day, "snapshot_date", "left").select(
        "snapshot_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in ("entered", "left", "kept")],
    )


def snapshot_dedup(snapshots: DataFrame, path: str) -> DataFrame:
    """One row per (snapshot_date, id), written partitioned by snapshot_date; returns the written table."""
    daily = one_snapshot_per_day(snapshots.select(*SNAPSHOT_FIELDS)).select(*SNAPSHOT_FIELDS)
    # Rebalance by day: each day's rows go to few writers (few files per day),
    # while adaptive execution splits a day too large for one task.
    written = write_snapshot(daily.hint("rebalance", "snapshot_date"), path, partition_by=["snapshot_date"])
    return written.select(*SNAPSHOT_FIELDS)


def snapshot_gaps(snapshots: DataFrame) -> DataFrame:
    """Repositories missing from snapshot days between two days on which they appear.

    Snapshot days are numbered in order over the days that have any snapshot
    rows (a table bounded by the number of days), so a day on which no
    snapshot was taken is not a gap. One row per gap: the last day seen before
    it, the next day seen, and how many snapshot days lie between.
    """
    seen = snapshots.select("id", "snapshot_date").distinct()
    days = seen.select("snapshot_date").distinct()
    numbered = days.withColumn("_n", F.row_number().over(Window.orderBy("snapshot_date")))
    per_id = Window.partitionBy("id").orderBy("snapshot_date")
    indexed = seen.join(numbered, "snapshot_date")
    steps = indexed.select(
        "id",
        F.col("snapshot_date").alias("last_seen"),
        F.lead("snapshot_date").over(per_id).alias("next_seen"),
        (F.lead("_n").over(per_id) - F.col("_n") - 1).alias("missing_days"),
    )
    return steps.where(F.col("missing_days") > 0).select(
        "id", "last_seen", "next_seen", F.col("missing_days").cast("int").alias("missing_days")
    )


def reconcile_state_catalog(state: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match the keyed table and the catalog by id: missing on a side, or disagreeing on language."""
    s = state.select("id", F.col("language").alias("state_language"), F.lit(True).alias("_in_state"))
    c = catalog.select("id", F.col("language").alias("catalog_language"), F.lit(True).alias("_in_catalog"))
    both = s.join(c, "id", "full")
    status = (
        F.when(F.col("_in_catalog").isNull(), "only_state")
        .when(F.col("_in_state").isNull(), "only_catalog")
        .when(F.col("state_language").eqNullSafe(F.col("catalog_language")), "same_language")
        .otherwise("language_differs")
    )
    return both.select("id", status.alias("status"), "state_language", "catalog_language")


def owner_portfolio(catalog: DataFrame) -> DataFrame:
    """Per catalog owner: repositories, total stars, and the most-starred repository's share.

    One owner may own a large part of the catalog; the aggregation reduces
    each owner in every task before the shuffle. ``top_share`` is the top
    repository's stars over the owner's total (NULL when the total is 0);
    star ties go to the smaller id.
    """
    owned = catalog.select(
        F.col("owner.id").alias("owner_id"), F.col("owner.login").alias("owner_login"), "id", "stargazers_count"
    )
    per_owner = owned.groupBy("owner_id").agg(
        F.max("owner_login").alias("owner_login"),
        F.count(F.lit(1)).alias("repos"),
        F.sum("stargazers_count").cast("long").alias("total_stars"),
        F.max(F.struct(F.col("stargazers_count"), (-F.col("id")).alias("neg_id"))).alias("_top"),
    )
    top_stars = F.col("_top.stargazers_count")
    return per_owner.select(
        "owner_id",
        "owner_login",
        "repos",
        "total_stars",
        (-F.col("_top.neg_id")).alias("top_repository_id"),
        F.when(F.col("total_stars") > 0, top_stars / F.col("total_stars")).cast("double").alias("top_share"),
    )


# --- Reference SQL (DuckDB, over views named after the tables) ---------------


DAILY_LANGUAGE_COUNTS_SQL = """SELECT snapshot_date, language, count(DISTINCT id) AS repos FROM repo_snapshots
GROUP BY 1, 2"""

NEW_REPOSITORIES_PER_DAY_SQL = """SELECT CAST(created_at AS DATE) AS created_date, language, count(*) AS repos
FROM repo_catalog GROUP BY 1, 2"""

DATE_ANOMALIES_SQL = """SELECT id, 'updated_before_created' AS anomaly, created_at, updated_at FROM repo_catalog
WHERE updated_at < created_at
UNION ALL
SELECT id, 'created_after_as_of', created_at, updated_at FROM repo_catalog
WHERE CAST(created_at AS DATE) > DATE '2026-11-30'"""

STAR_GROWTH_TOP_SQL = f"""WITH daily AS (
  SELECT * FROM ({DAILY_SNAPSHOTS_SQL})
  WHERE snapshot_date >= DATE '2026-11-30' - 30 AND snapshot_date < DATE '2026-11-30'),
firsts AS (SELECT id, stargazers_count AS first_stars FROM daily
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_date) = 1),
lasts AS (SELECT id, full_name, stargazers_count AS last_stars FROM daily
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC) = 1)
SELECT CAST(row_number() OVER (ORDER BY last_stars - first_stars DESC, id) AS INTEGER) AS rank, id, full_name,
  first_stars, last_stars, CAST(last_stars - first_stars AS INTEGER) AS growth
FROM firsts JOIN lasts USING (id) QUALIFY rank <= 10"""

DAYS_IN_TOP10_SQL = f"""SELECT id, count(*) AS days, min(snapshot_date) AS first_day, max(snapshot_date) AS last_day,
  CAST(min(rank) AS INTEGER) AS best_rank
FROM ({TRENDING_PER_SNAPSHOT_SQL}) GROUP BY id"""

TRENDING_CHURN_SQL = f"""WITH top AS (SELECT snapshot_date, id FROM ({TRENDING_PER_SNAPSHOT_SQL})),
days AS (SELECT DISTINCT snapshot_date FROM repo_snapshots)
SELECT d.snapshot_date,
  CAST((SELECT count(*) FROM top t WHERE t.snapshot_date = d.snapshot_date
          AND t.id NOT IN (SELECT id FROM top y WHERE y.snapshot_date = d.snapshot_date - 1)) AS INTEGER) AS entered,
  CAST((SELECT count(*) FROM top y WHERE y.snapshot_date = d.snapshot_date - 1
          AND y.id NOT IN (SELECT id FROM top t WHERE t.snapshot_date = d.snapshot_date)) AS INTEGER) AS "left",
  CAST((SELECT count(*) FROM top t WHERE t.snapshot_date = d.snapshot_date
          AND t.id IN (SELECT id FROM top y WHERE y.snapshot_date = d.snapshot_date - 1)) AS INTEGER) AS kept
FROM days d"""

SNAPSHOTS_BY_DAY_SQL = DAILY_SNAPSHOTS_SQL

STATE_CATALOG_RECONCILIATION_SQL = """SELECT COALESCE(s.id, c.id) AS id,
  CASE WHEN c.id IS NULL THEN 'only_state' WHEN s.id IS NULL THEN 'only_catalog'
       WHEN s.language IS NOT DISTINCT FROM c.language THEN 'same_language' ELSE 'language_differs' END AS status,
  s.language AS state_language, c.language AS catalog_language
FROM repo_state s FULL OUTER JOIN repo_catalog c ON s.id = c.id"""

OWNER_PORTFOLIO_SQL = """SELECT owner.id AS owner_id, max(owner.login) AS owner_login, count(*) AS repos,
  CAST(sum(stargazers_count) AS BIGINT) AS total_stars,
  arg_max(id, (stargazers_count, -id)) AS top_repository_id,
  CASE WHEN sum(stargazers_count) > 0 THEN max(stargazers_count) / sum(stargazers_count) END AS top_share
FROM repo_catalog GROUP BY owner.id"""

SNAPSHOT_GAPS_SQL = """WITH seen AS (SELECT DISTINCT id, snapshot_date FROM repo_snapshots),
days AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS n
         FROM (SELECT DISTINCT snapshot_date FROM repo_snapshots)),
steps AS (SELECT id, s.snapshot_date AS last_seen, lead(s.snapshot_date) OVER w AS next_seen,
                 lead(n) OVER w - n - 1 AS missing_days
          FROM seen s JOIN days USING (snapshot_date)
          WINDOW w AS (PARTITION BY id ORDER BY s.snapshot_date))
SELECT id, last_seen, next_seen, CAST(missing_days AS INTEGER) AS missing_days FROM steps WHERE missing_days > 0"""
