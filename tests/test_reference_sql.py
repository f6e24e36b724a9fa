"""Every job compared with its reference SQL, run by DuckDB over the same tables."""

import pytest

from repopulse import jobs
from repopulse.plans import catalog_analytics, count_feed, history, ingest, log_audit, producer, publication, replay, reports, retention, sync, versions
from repopulse.streaming import breakouts as stream_breakouts
from repopulse.streaming import dedup as stream_dedup
from repopulse.streaming import ingest as stream_ingest
from repopulse.streaming import reports as stream_reports
from tests.support import diff_multisets, duck, spark_rows, sql_rows

CASES = {
    "catalog_scan": (jobs.catalog_scan, producer.CATALOG_ATTRIBUTES_SQL),
    "popular_and_new": (jobs.popular_and_new, producer.POPULAR_AND_NEW_SQL),
    "trending_top_k": (jobs.trending_top_k, producer.TRENDING_TOP_K_SQL),
    "trending_per_snapshot": (jobs.trending_per_snapshot, producer.TRENDING_PER_SNAPSHOT_SQL),
    "format_records": (jobs.format_records, producer.CATALOG_RECORDS_SQL),
    "encode_messages": (jobs.encode_messages, producer.CATALOG_MESSAGES_SQL),
    "publish_trending": (jobs.publish_trending, producer.PUBLISHED_TRENDING_SQL),
    "publish_trending_daily": (jobs.publish_trending_daily, producer.PUBLISHED_DAILY_TRENDING_SQL),
    "decode_messages": (jobs.decode_messages, ingest.DECODE_MESSAGES_SQL),
    "known_language": (jobs.known_language, ingest.KNOWN_LANGUAGE_SQL),
    "rebuild_state_from_topic": (jobs.rebuild_state_from_topic, ingest.REBUILT_STATE_SQL),
    "upsert_state": (jobs.upsert_state, ingest.MERGED_STATE_SQL),
    "state_at_time": (jobs.state_at_time, ingest.STATE_AT_NOVEMBER_FIRST_SQL),
    "rejected_messages": (jobs.rejected_messages, ingest.REJECTED_MESSAGES_SQL),
    "top_languages": (jobs.top_languages, reports.TOP_LANGUAGES_SQL),
    "language_trends": (jobs.language_trends, reports.LANGUAGE_TRENDS_SQL),
    "recent_repositories": (jobs.recent_repositories, reports.RECENT_REPOSITORIES_SQL),
    "batch_reports": (jobs.batch_reports, reports.BOTH_REPORTS_SQL),
    "top_repositories_per_language": (jobs.top_repositories_per_language, reports.TOP_REPOSITORIES_PER_LANGUAGE_SQL),
    "partition_summary": (jobs.partition_summary, log_audit.PARTITION_SUMMARY_SQL),
    "repeated_messages": (jobs.repeated_messages, log_audit.REPEATED_MESSAGES_SQL),
    "decode_audit": (jobs.decode_audit, log_audit.DECODE_NULL_COUNTS_SQL),
    "late_messages": (jobs.late_messages, log_audit.LATE_MESSAGES_SQL),
    "stale_winners": (jobs.stale_winners, log_audit.STALE_WINNERS_SQL),
    "repository_log_summary": (jobs.repository_log_summary, log_audit.REPOSITORY_LOG_SUMMARY_SQL),
    "star_history_daily": (jobs.star_history_daily, log_audit.STAR_HISTORY_DAILY_SQL),
    "state_history": (jobs.state_history, versions.STATE_HISTORY_SQL),
    "replay_rejected": (jobs.replay_rejected, replay.REPLAYED_STATE_SQL),
    "publication_audit": (jobs.publication_audit, publication.PUBLICATION_AUDIT_SQL),
    "language_count_feed": (jobs.language_count_feed, count_feed.LANGUAGE_COUNT_CHANGES_SQL),
    "expire_log": (jobs.expire_log, retention.TRIMMED_LOG_SQL),
    "sync_state": (jobs.sync_state, sync.STATE_DIFFERENCES_SQL),
    "stream_breakouts": (jobs.stream_breakouts, stream_breakouts.BREAKOUTS_SQL),
    "state_change_feed": (jobs.state_change_feed, history.CHANGE_FEED_SQL),
    "language_moves": (jobs.language_moves, history.LANGUAGE_MOVES_SQL),
    "top_languages_daily": (jobs.top_languages_daily, history.DAILY_TOP_LANGUAGES_SQL),
    "daily_language_counts": (jobs.daily_language_counts, catalog_analytics.DAILY_LANGUAGE_COUNTS_SQL),
    "new_repositories_per_day": (jobs.new_repositories_per_day, catalog_analytics.NEW_REPOSITORIES_PER_DAY_SQL),
    "date_anomalies": (jobs.date_anomalies, catalog_analytics.DATE_ANOMALIES_SQL),
    "star_growth_top": (jobs.star_growth_top, catalog_analytics.STAR_GROWTH_TOP_SQL),
    "days_in_top10": (jobs.days_in_top10, catalog_analytics.DAYS_IN_TOP10_SQL),
    "trending_churn": (jobs.trending_churn, catalog_analytics.TRENDING_CHURN_SQL),
    "snapshot_dedup": (jobs.snapshot_dedup, catalog_analytics.SNAPSHOTS_BY_DAY_SQL),
    "reconcile_state_catalog": (jobs.reconcile_state_catalog, catalog_analytics.STATE_CATALOG_RECONCILIATION_SQL),
    "owner_portfolio": (jobs.owner_portfolio, catalog_analytics.OWNER_PORTFOLIO_SQL),
    "snapshot_gaps": (jobs.snapshot_gaps, catalog_analytics.SNAPSHOT_GAPS_SQL),
    "language_share_daily": (jobs.language_share_daily, history.DAILY_LANGUAGE_SHARE_SQL),
    "stream_ingest": (jobs.stream_ingest, stream_ingest.INGESTED_STATE_SQL),
    "live_reports": (jobs.live_reports, stream_reports.LIVE_REPORTS_SQL),
    "stream_console": (jobs.stream_console, stream_ingest.ACCEPTED_RECORDS_SQL),
    "compact_state": (jobs.compact_state, stream_ingest.INGESTED_STATE_SQL),
    "stream_top_languages": (jobs.stream_top_languages, stream_reports.STREAMED_TOP_LANGUAGES_SQL),
    "stream_language_trends": (jobs.stream_language_trends, stream_reports.STREAMED_LANGUAGE_TRENDS_SQL),
    "stream_rejected_counts": (jobs.stream_rejected_counts, stream_reports.STREAMED_OUTCOME_COUNTS_SQL),
    "stream_hourly_volume": (jobs.stream_hourly_volume, stream_reports.HOURLY_ACCEPTED_SQL),
    "stream_dedup_retries": (jobs.stream_dedup_retries, stream_dedup.FIRST_OF_EACH_MESSAGE_SQL),
    "trending_to_reports": (jobs.trending_to_reports, producer.DAILY_TRENDING_TOP_LANGUAGES_SQL),
}

# Reports whose row order is part of the result.
ORDERED = {"top_languages", "language_trends", "stream_top_languages", "stream_language_trends", "trending_to_reports"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    source = f"{data_root}/{folder}"
    job, sql = CASES[name]
    df = job(spark, source)
    got = spark_rows(df)
    cols, want = sql_rows(duck(source), sql)
    assert df.columns == cols
    if name in ORDERED:
        assert got == want
    else:
        assert not diff_multisets(got, want), diff_multisets(got, want)
