"""Job entry points: each takes a SparkSession and a folder of tables.

A table folder holds ``repo_catalog.parquet``, ``repo_snapshots.parquet``,
``topic_messages.parquet`` and ``repo_state.parquet``. Every job reads the
tables it needs from there, runs its pipeline and returns the result as a
DataFrame. Jobs that write (topics, table snapshots, quarantine folders,
stream outputs) put their output in a fresh folder under the session's
``spark.checkpoint.dir`` unless the caller passes ``out_dir``.

Report dates default to the end of the observation period the tables cover.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from repopulse.plans import catalog_analytics, count_feed, forecast, history, ingest, log_audit, producer, publication, replay, reports, retention, sync, versions
from repopulse.sources.buckets import create_table, read_buckets, update_table
from repopulse.sources.publishing import publish_together
from repopulse.sources.sinks import write_snapshot
from repopulse.sources.tables import catalog_scan as _catalog_scan
from repopulse.sources.tables import read_table
from repopulse.sources.workspace import new_work_dir

# The report date: the day after the last observed day of the tables.
REPORT_DATE = dt.date(2026, 11, 30)
# The observed period of the message log, first and last day.
PERIOD = (dt.date(2026, 10, 1), dt.date(2026, 11, 29))
# First day to forecast: the last week of the period, so that forecasts can be compared.
FORECAST_FROM = dt.date(2026, 11, 23)
# Producer time of the point-in-time state report.
STATE_CUTOFF = dt.datetime(2026, 11, 1)


def _catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "repo_catalog")


def _snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "repo_snapshots")


def _topic(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "topic_messages")


def _state(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "repo_state")


# --- producer --------------------------------------------------------------


def catalog_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight catalog attributes the producer uses, as stored."""
    return _catalog_scan(_catalog(spark, source_dir))


def format_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog objects as message records."""
    from repopulse.operators.records import format_records as fmt

    return fmt(_catalog(spark, source_dir))


def encode_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every catalog record as a keyed JSON message."""
    from repopulse.operators.records import encode_messages as enc
    from repopulse.operators.records import format_records as fmt

    return enc(fmt(_catalog(spark, source_dir)))


def popular_and_new(spark: SparkSession, source_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Catalog rows with more than 500 stars created after the 30-day cutoff."""
    from repopulse.operators.filters import popular_and_new as pan

    return pan(_catalog_scan(_catalog(spark, source_dir)), as_of)


def trending_top_k(spark: SparkSession, source_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """The ten most-starred popular new repositories."""
    return producer.trending_top_k(_catalog(spark, source_dir), as_of)


def trending_per_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each snapshot day's ten most-starred popular new repositories."""
    return producer.trending_per_snapshot(_snapshots(spark, source_dir))


def publish_trending(spark: SparkSession, source_dir: str, out_dir: str | None = None, as_of=REPORT_DATE) -> DataFrame:
    """Publish the ten most-starred new repositories to a topic folder."""
    topic_path = out_dir or new_work_dir(spark, "trending-topic")
    return producer.publish_trending(_catalog(spark, source_dir), topic_path, as_of)


def publish_trending_daily(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the producer over every snapshot day into a topic folder."""
    topic_path = out_dir or new_work_dir(spark, "daily-trending-topic")
    return producer.publish_trending_daily(_snapshots(spark, source_dir), topic_path)


def load_history(spark: SparkSession, source_dir: str, out_dir: str | None = None, publishers: int = 3) -> DataFrame:
    """Publish every snapshot row to a new topic, with several publishers at once."""
    work = out_dir or new_work_dir(spark, "history-topic")
    messages = producer.history_messages(_snapshots(spark, source_dir))
    topic = publish_together(messages, f"{work}/topic", f"{work}/plans", publishers)
    return topic.select("partition", "offset", "key", "value", "timestamp")


# --- ingest ------------------------------------------------------------------


def decode_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every topic message decoded into the eight-field record."""
    from repopulse.operators.records import decode_messages as dec

    return dec(_topic(spark, source_dir))


def known_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded messages the keyed table accepts."""
    return ingest.known_language(_topic(spark, source_dir))


def rebuild_state_from_topic(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the keyed table from the whole topic and write it as a new snapshot."""
    path = out_dir or new_work_dir(spark, "state-snapshot")
    return write_snapshot(ingest.rebuild_state(_topic(spark, source_dir)), path)


def upsert_state(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the topic's accepted messages into the keyed table and write the result."""
    path = out_dir or new_work_dir(spark, "merged-state")
    merged = ingest.upsert_state(_state(spark, source_dir), _topic(spark, source_dir))
    return write_snapshot(merged, path)


def state_at_time(spark: SparkSession, source_dir: str, cutoff=STATE_CUTOFF) -> DataFrame:
    """The keyed table as it stood at a producer time."""
    return ingest.state_at_time(_topic(spark, source_dir), cutoff)


def rejected_messages(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine the messages the ingest does not store, with the reason."""
    path = out_dir or new_work_dir(spark, "quarantine")
    return write_snapshot(ingest.rejected_messages(_topic(spark, source_dir)), path)


def replay_rejected(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repair rejected messages and write the keyed table with them; the rest goes to quarantine, with its reason."""
    work = out_dir or new_work_dir(spark, "replay")
    topic, catalog = _topic(spark, source_dir), _catalog(spark, source_dir)
    write_snapshot(replay.still_rejected(topic, catalog), f"{work}/quarantine")
    return write_snapshot(replay.replayed_state(topic, catalog), f"{work}/repositories")


def sync_state(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring a copy of the keyed table in line with the topic, rewriting only buckets with differences."""
    work = out_dir or new_work_dir(spark, "state-sync")
    create_table(_state(spark, source_dir), f"{work}/copy")
    changes = sync.differences(read_buckets(spark, f"{work}/copy"), ingest.rebuild_state(_topic(spark, source_dir)))
    changes = write_snapshot(changes, f"{work}/changes")
    update_table(changes, f"{work}/copy")
    return changes


def expire_log(spark: SparkSession, source_dir: str, out_dir: str | None = None, as_of=REPORT_DATE) -> DataFrame:
    """Store the log of accepted messages, and beside it the log without rows that no table state of the last 30 days needs."""
    work = out_dir or new_work_dir(spark, "log-retention")
    log = write_snapshot(retention.timed_log(_topic(spark, source_dir)), f"{work}/full")
    return write_snapshot(retention.trimmed_log(log, as_of), f"{work}/trimmed")


# --- reports -------------------------------------------------------------


def top_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten languages with the most repositories in the keyed table."""
    return reports.top_languages(_state(spark, source_dir))


def language_trends(spark: SparkSession, source_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Every language's count of repositories created in the last 30 days."""
    return reports.language_trends(_state(spark, source_dir), as_of)


def recent_repositories(spark: SparkSession, source_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Keyed-table rows created in the last 30 days, with creation date and age."""
    return reports.recent_repositories(_state(spark, source_dir), as_of)


def batch_reports(spark: SparkSession, source_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Both language reports from one read of the keyed table."""
    return reports.batch_reports(_state(spark, source_dir), as_of)


def top_repositories_per_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per language, the ten repositories with the most stars."""
    return reports.top_repositories_per_language(_state(spark, source_dir))


def approx_star_percentiles_by_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate star percentiles per language."""
    return reports.star_percentiles_by_language(_state(spark, source_dir))


# --- message-log audits ------------------------------------------------------


def partition_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per topic partition: counts, offsets, keys and time range."""
    return log_audit.partition_summary(_topic(spark, source_dir))


def repeated_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages stored more than once with identical key and payload."""
    return log_audit.repeated_messages(_topic(spark, source_dir))


def decode_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per record field, how many readable messages decode it to NULL."""
    return log_audit.decode_audit(_topic(spark, source_dir))


def late_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages produced earlier than a message before them in their partition."""
    return log_audit.late_messages(_topic(spark, source_dir))


def stale_winners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids whose stored row is older than another accepted message of theirs."""
    return log_audit.stale_winners(_topic(spark, source_dir))


def repository_log_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per repository in the log: observations, acceptances, time range, languages."""
    return log_audit.repository_log_summary(_topic(spark, source_dir))


def approx_distinct_repositories_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct repositories per day of the log."""
    return log_audit.distinct_repositories_per_day(_topic(spark, source_dir))


def approx_hot_repositories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repositories that dominate the message log."""
    return log_audit.hot_repositories(_topic(spark, source_dir))


def star_history_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per repository and day, the star count of its last readable observation."""
    return log_audit.star_history_daily(_topic(spark, source_dir))


def publication_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each day's trending repositories reached the topic and the keyed table."""
    return publication.publication_audit(_snapshots(spark, source_dir), _topic(spark, source_dir), _state(spark, source_dir))


# --- history -------------------------------------------------------------------


def state_history(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of every record with the period in which it held, stored as a table."""
    return versions.write_history(versions.state_history(_topic(spark, source_dir)), out_dir or new_work_dir(spark, "state-history"))


def state_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted messages labelled as insert, update or language change."""
    return history.state_change_feed(_topic(spark, source_dir))


def language_count_feed(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every change of a language's repository count, message by message; the counts are stored for the next run."""
    return count_feed.advance_counts(_topic(spark, source_dir), out_dir or new_work_dir(spark, "language-counts"))


def language_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Moves of repositories between language groups."""
    return history.language_moves(_topic(spark, source_dir))


def top_languages_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """The top-ten language report at the end of each day of the period."""
    return history.top_languages_daily(_topic(spark, source_dir), *PERIOD)


def language_share_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each language's share of the keyed table at the end of each day of the period."""
    return history.language_share_daily(_topic(spark, source_dir), *PERIOD)


# --- catalog analytics -------------------------------------------------------


def daily_language_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct repositories per snapshot day and language."""
    return catalog_analytics.daily_language_counts(_snapshots(spark, source_dir))


def new_repositories_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog repositories created per day and language."""
    return catalog_analytics.new_repositories_per_day(_catalog(spark, source_dir))


def date_anomalies(spark: SparkSession, source_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Catalog repositories with impossible dates."""
    return catalog_analytics.date_anomalies(_catalog(spark, source_dir), as_of)


def star_growth_top(spark: SparkSession, source_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """The ten repositories that gained the most stars over the last 30 snapshot days."""
    return catalog_analytics.star_growth_top(_snapshots(spark, source_dir), as_of)


def days_in_top10(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days each repository spent in the daily top ten."""
    return catalog_analytics.days_in_top10(_snapshots(spark, source_dir))


def trending_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day-by-day entries to and exits from the daily top ten."""
    return catalog_analytics.trending_churn(_snapshots(spark, source_dir))


def snapshot_dedup(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """One snapshot row per day and repository, stored partitioned by day."""
    path = out_dir or new_work_dir(spark, "snapshots-by-day")
    return catalog_analytics.snapshot_dedup(_snapshots(spark, source_dir), path)


def owner_portfolio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per owner: repositories, total stars and the top repository's share."""
    return catalog_analytics.owner_portfolio(_catalog(spark, source_dir))


def star_forecast(spark: SparkSession, source_dir: str, cutoff=FORECAST_FROM) -> DataFrame:
    """Every repository's expected stars on each day of the week from the cutoff on."""
    return forecast.star_forecast(_snapshots(spark, source_dir), cutoff)


def snapshot_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repositories missing from snapshot days between two appearances."""
    return catalog_analytics.snapshot_gaps(_snapshots(spark, source_dir))


def reconcile_state_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repositories missing from, or disagreeing between, the keyed table and the catalog."""
    return catalog_analytics.reconcile_state_catalog(_state(spark, source_dir), _catalog(spark, source_dir))


# --- streaming -----------------------------------------------------------------

def _topic_files(source_dir: str) -> str:
    """The message log of a table folder as the path of a file stream.

    A stream takes no single file as its path, but it takes a pattern. This one finds
    the table as one file and as a folder of files.
    """
    return f"{source_dir.rstrip('/')}/{{topic_messages}}.parquet"


def stream_ingest(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the topic into the keyed table; returns the keyed table after the run."""
    from repopulse.streaming.ingest import keyed_table, run_ingest

    work = out_dir or new_work_dir(spark, "stream-ingest")
    table_path = f"{work}/repositories"
    run_ingest(spark, _topic_files(source_dir), table_path, f"{work}/checkpoint",
               table=f"repositories_{work.rsplit('-', 1)[-1]}", namespace_location=f"{work}/namespace")
    return keyed_table(spark, table_path)


def compact_state(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the topic, fold the log into a keyed snapshot, and read the table through it."""
    from repopulse.streaming.ingest import compact, keyed_table, run_ingest

    work = out_dir or new_work_dir(spark, "compact-state")
    table_path, snapshots = f"{work}/repositories", f"{work}/snapshots"
    run_ingest(spark, _topic_files(source_dir), table_path, f"{work}/checkpoint",
               table=f"repositories_{work.rsplit('-', 1)[-1]}", namespace_location=f"{work}/namespace")
    compact(spark, table_path, snapshots)
    return keyed_table(spark, table_path, snapshots)


def live_reports(spark: SparkSession, source_dir: str, out_dir: str | None = None, as_of=REPORT_DATE) -> DataFrame:
    """Run the live ingest until the topic is read, and return both reports as of then."""
    from repopulse.streaming import live

    running = live.start(spark, _topic_files(source_dir), out_dir or new_work_dir(spark, "live-reports"))
    try:
        running.catch_up()
        return running.reports(as_of)
    finally:
        running.stop()


def stream_console(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Print accepted records of the topic stream; returns the records the stream printed."""
    from repopulse.streaming.ingest import run_console

    return run_console(spark, _topic_files(source_dir), out_dir or new_work_dir(spark, "stream-console"))


def stream_top_languages(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The top-ten language report kept current over the topic stream."""
    from repopulse.streaming.reports import run_top_languages

    work = out_dir or new_work_dir(spark, "stream-top-languages")
    return run_top_languages(
        spark, _topic_files(source_dir), f"{work}/report", f"{work}/checkpoint"
    )


def stream_language_trends(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                           as_of=REPORT_DATE) -> DataFrame:
    """The recent-repositories language report kept current over the topic stream."""
    from repopulse.streaming.reports import run_language_trends

    work = out_dir or new_work_dir(spark, "stream-language-trends")
    return run_language_trends(
        spark, _topic_files(source_dir), f"{work}/report", f"{work}/checkpoint", as_of
    )


def stream_rejected_counts(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running counts of ingest outcomes over the topic stream."""
    from repopulse.streaming.reports import run_outcome_counts

    work = out_dir or new_work_dir(spark, "stream-outcomes")
    return run_outcome_counts(
        spark, _topic_files(source_dir), f"{work}/report", f"{work}/checkpoint"
    )


def stream_hourly_volume(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted messages per producer hour and language over the topic stream."""
    from repopulse.streaming.reports import run_hourly_volume

    work = out_dir or new_work_dir(spark, "stream-hourly")
    return run_hourly_volume(
        spark, _topic_files(source_dir), f"{work}/report", f"{work}/checkpoint"
    )


def stream_breakouts(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repositories that the topic stream shows to be popular and new, with an alert for each."""
    from repopulse.streaming.breakouts import run_breakouts

    work = out_dir or new_work_dir(spark, "stream-breakouts")
    return run_breakouts(spark, _topic_files(source_dir), work, f"{work}/checkpoint")


def stream_dedup_retries(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the topic into a new topic folder with producer retries removed."""
    from repopulse.streaming.dedup import run_dedup

    work = out_dir or new_work_dir(spark, "stream-dedup")
    run_dedup(spark, _topic_files(source_dir), f"{work}/topic", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/topic").select("partition", "offset", "key", "value", "timestamp")


def trending_to_reports(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish each day's top ten, ingest the messages into the keyed table, report top languages."""
    from repopulse.streaming.ingest import keyed_table, run_ingest

    work = out_dir or new_work_dir(spark, "trending-to-reports")
    producer.publish_trending_daily(_snapshots(spark, source_dir), f"{work}/topic")
    run_ingest(spark, f"{work}/topic", f"{work}/repositories", f"{work}/checkpoint",
               table=f"repositories_{work.rsplit('-', 1)[-1]}", namespace_location=f"{work}/namespace")
    return reports.top_languages(keyed_table(spark, f"{work}/repositories"))
