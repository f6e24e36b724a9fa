"""Physical plans: pushdown, pruning, top-k planning, and no Python in batch jobs."""

import contextlib
import io

import pytest

from repopulse import jobs


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


BATCH_JOBS = [
    "catalog_scan", "format_records", "encode_messages", "popular_and_new", "trending_top_k",
    "trending_per_snapshot", "decode_messages", "known_language", "state_at_time", "top_languages",
    "language_trends", "recent_repositories", "batch_reports", "top_repositories_per_language",
    "approx_star_percentiles_by_language", "partition_summary", "repeated_messages", "decode_audit",
    "late_messages", "stale_winners", "repository_log_summary", "approx_distinct_repositories_per_day",
    "approx_hot_repositories", "star_history_daily", "state_change_feed", "language_moves",
    "top_languages_daily", "daily_language_counts", "new_repositories_per_day", "date_anomalies",
    "star_growth_top", "days_in_top10", "trending_churn", "reconcile_state_catalog", "owner_portfolio", "snapshot_gaps", "language_share_daily",
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_jobs_stay_in_the_jvm(spark, data_root, name):
    text = plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "EvalPython" not in text and "PythonUDF" not in text and "FlatMapGroupsInPandas" not in text


def test_popular_and_new_pushes_both_bounds(spark, data_root):
    text = plan(jobs.popular_and_new(spark, f"{data_root}/sf0.001"))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line][0]
    assert "GreaterThan(stargazers_count,500)" in pushed
    assert "GreaterThanOrEqual(created_at," in pushed


def test_reports_read_only_needed_columns(spark, data_root):
    text = plan(jobs.top_languages(spark, f"{data_root}/sf0.001"))
    schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert schema.strip().endswith("struct<language:string>")
    assert "TakeOrderedAndProject" in text


def test_catalog_scan_prunes_other_columns(spark, data_root):
    text = plan(jobs.catalog_scan(spark, f"{data_root}/sf0.001"))
    schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "owner" not in schema and "description" not in schema and "topics" not in schema


def test_daily_top_k_limits_before_the_shuffle(spark, data_root):
    text = plan(jobs.trending_per_snapshot(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in text


def test_batch_reports_scan_the_table_once(spark, data_root):
    text = plan(jobs.batch_reports(spark, f"{data_root}/sf0.001"))
    assert text.count("ReadSchema") == 1


def test_upsert_is_an_aggregation_not_a_window(spark, data_root):
    text = plan(jobs.state_at_time(spark, f"{data_root}/sf0.001"))
    assert "Window" not in text
    assert "PushedFilters: [IsNotNull(timestamp), LessThan(timestamp," in text


def test_change_feed_decodes_the_log_once(spark, data_root):
    df = jobs.state_change_feed(spark, f"{data_root}/sf0.01")
    df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    text = out.getvalue()
    assert "isFinalPlan=true" in text
    assert "ReusedExchange" in text
