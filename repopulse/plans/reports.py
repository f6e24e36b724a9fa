"""Reports over the keyed repository table.

Each report is one aggregation with partial (map-side) counting, so skewed
languages cost nothing extra; the per-language result is tiny and sorted or
cut to the top k without a full sort.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions.dates import creation_date, date_cutoff
from repopulse.operators.filters import recent
from repopulse.operators.ranking import language_report_order, top_k_per_group
from repopulse.schema import RECORD_FIELDS


def count_by_language(records: DataFrame) -> DataFrame:
    """Rows per language; languages compare exactly and NULL is a group of its own."""
    return records.groupBy("language").agg(F.count(F.lit(1)).alias("repo_count"))


def top_languages(state: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` languages with the most repositories, most first, ties by language."""
    return count_by_language(state.select("language")).orderBy(*language_report_order()).limit(k)


def recent_repositories(state: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Rows created within ``days`` of ``as_of`` (future dates too), with date and age."""
    return recent(state.select(*RECORD_FIELDS), as_of, days)


def language_trends(state: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Every language's count of recently created repositories, largest first."""
    kept = recent(state.select("language", "created_at"), as_of, days)
    return count_by_language(kept).orderBy(*language_report_order())


def batch_reports(state: DataFrame, as_of=None, days: int = 30, k: int = 10) -> DataFrame:
    """Both language reports from one read of the keyed table.

    One aggregation counts every language and, alongside, its recent
    repositories, so both reports see the same state from a single scan.
    Rows carry ``report`` and a 1-based ``position`` in that report's order.
    """
    cutoff = F.date_sub(date_cutoff(as_of), days)
    is_recent = creation_date(F.col("created_at")) >= cutoff
    counts = state.groupBy("language").agg(
        F.count(F.lit(1)).alias("all_count"),
        F.count_if(F.coalesce(is_recent, F.lit(False))).alias("recent_count"),
    )
    both = counts.select(
        "language",
        F.explode(
            F.array(
                F.struct(F.lit("top_languages").alias("report"), F.col("all_count").alias("repo_count")),
                F.struct(F.lit("language_trends").alias("report"), F.col("recent_count").alias("repo_count")),
            )
        ).alias("_r"),
    ).select(F.col("_r.report").alias("report"), "language", F.col("_r.repo_count").alias("repo_count"))
    both = both.where(F.col("repo_count") > 0)
    ranked = both.withColumn(
        "position", F.row_number().over(Window.partitionBy("report").orderBy(*language_report_order())).cast("int")
    )
    keep = (F.col("report") == "language_trends") | (F.col("position") <= k)
    return ranked.where(keep).select("report", "position", "language", "repo_count")


def top_repositories_per_language(state: DataFrame, k: int = 10) -> DataFrame:
    """Within each language, the ``k`` repositories with the most stars (NULL stars last, ties by id)."""
    order = [F.col("stars").desc_nulls_last(), F.col("id").asc()]
    return top_k_per_group(state.select("language", "id", "name", "stars"), ["language"], order, k).select(
        "language", "rank", "id", "name", "stars"
    )


def star_percentiles_by_language(state: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of stars per language.

    ``percentile_approx`` keeps a bounded sketch per language and merges
    partial sketches across tasks; each returned value is a star count present
    in the group, with rank error at most ``repos / accuracy``.
    """
    stats = (
        state.where(F.col("stars").isNotNull())
        .groupBy("language")
        .agg(
            F.count(F.lit(1)).alias("repos"),
            F.percentile_approx("stars", [0.5, 0.9, 0.99], accuracy).alias("_p"),
        )
    )
    return stats.select(
        "language",
        "repos",
        F.col("_p")[0].cast("int").alias("p50"),
        F.col("_p")[1].cast("int").alias("p90"),
        F.col("_p")[2].cast("int").alias("p99"),
    )


# --- Reference SQL (DuckDB, over views named after the tables) ---------------

TOP_LANGUAGES_SQL = """SELECT language, count(*) AS repo_count FROM repo_state
GROUP BY language ORDER BY repo_count DESC, language NULLS FIRST LIMIT 10"""

# Leading yyyy-MM-dd of created_at, NULL when it is not a valid date.
_CREATED_DATE = """CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
  THEN TRY_CAST(substr(created_at, 1, 10) AS DATE) END"""

RECENT_REPOSITORIES_SQL = f"""SELECT *, CAST(date_diff('day', created_date, DATE '2026-11-30') AS INTEGER) AS age_days
FROM (SELECT id, name, stars, forks, language, created_at, updated_at, url, {_CREATED_DATE} AS created_date
      FROM repo_state)
WHERE created_date >= DATE '2026-11-30' - 30"""

LANGUAGE_TRENDS_SQL = f"""SELECT language, count(*) AS repo_count FROM ({RECENT_REPOSITORIES_SQL})
GROUP BY language ORDER BY repo_count DESC, language NULLS FIRST"""

BOTH_REPORTS_SQL = f"""SELECT 'top_languages' AS report,
  CAST(row_number() OVER (ORDER BY repo_count DESC, language NULLS FIRST) AS INTEGER) AS position, language, repo_count
FROM ({TOP_LANGUAGES_SQL})
UNION ALL
SELECT 'language_trends' AS report,
  CAST(row_number() OVER (ORDER BY repo_count DESC, language NULLS FIRST) AS INTEGER) AS position, language, repo_count
FROM ({LANGUAGE_TRENDS_SQL})"""

TOP_REPOSITORIES_PER_LANGUAGE_SQL = """SELECT language,
  CAST(row_number() OVER (PARTITION BY language ORDER BY stars DESC NULLS LAST, id) AS INTEGER) AS rank, id, name, stars
FROM repo_state QUALIFY rank <= 10"""
