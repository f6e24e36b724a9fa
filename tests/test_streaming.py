"""Streaming jobs: micro-batch splits, restarts, reruns and report equality."""

import pytest
from pyspark.sql import functions as F

from repopulse import jobs
from repopulse.plans import ingest, reports
from repopulse.sources.tables import read_table
from repopulse.streaming.dedup import run_dedup
from repopulse.streaming.ingest import accepted_stream, compact, keyed_table, read_log, run_console, run_ingest
from repopulse.streaming.reports import run_top_languages


def _split_topic(spark, source, folder, parts):
    """Write the topic as several files so a stream reads it in several micro-batches."""
    topic = read_table(spark, source, "topic_messages")
    bucket = F.pmod(F.col("offset"), F.lit(parts))
    for i in range(parts):
        topic.where(bucket == i).write.parquet(f"{folder}/file={i}")
    return topic


def test_ingest_in_many_batches_equals_batch_rebuild(spark, data_root, scratch):
    source = f"{data_root}/odd"
    topic = _split_topic(spark, source, f"{scratch}/topic", 4)
    q = run_ingest(
        spark, f"{scratch}/topic", f"{scratch}/table", f"{scratch}/ckpt",
        table="t_many", namespace_location=f"{scratch}/ns", source_options={"maxFilesPerTrigger": "1"},
    )
    assert q.lastProgress is not None
    got = sorted(keyed_table(spark, f"{scratch}/table").collect())
    assert got == sorted(ingest.rebuild_state(topic).collect())


def test_restart_resumes_and_rerun_writes_nothing(spark, data_root, scratch):
    source = f"{data_root}/sf0.01"
    topic = read_table(spark, source, "topic_messages")
    args = (f"{scratch}/topic", f"{scratch}/table", f"{scratch}/ckpt")
    kw = {"table": "t_restart", "namespace_location": f"{scratch}/ns"}
    topic.where("offset < 500").write.parquet(f"{scratch}/topic/part=1")
    run_ingest(spark, *args, **kw)
    first = read_log(spark, f"{scratch}/table").count()
    topic.where("offset >= 500").write.parquet(f"{scratch}/topic/part=2")
    run_ingest(spark, *args, **kw)
    files_before = len(read_log(spark, f"{scratch}/table").inputFiles())
    run_ingest(spark, *args, **kw)
    assert len(read_log(spark, f"{scratch}/table").inputFiles()) == files_before
    log = read_log(spark, f"{scratch}/table")
    assert 0 < first < log.count()
    assert log.count() == log.select("partition", "offset").distinct().count()
    assert sorted(log.collect()) == sorted(ingest.known_language(topic).collect())


def test_ddl_is_idempotent_and_guards_location(spark, scratch):
    from repopulse.streaming.ingest import ensure_keyed_table

    ensure_keyed_table(spark, "ns_guard", "t", f"{scratch}/a", f"{scratch}/ns")
    ensure_keyed_table(spark, "ns_guard", "t", f"{scratch}/a", f"{scratch}/ns")
    with pytest.raises(ValueError):
        ensure_keyed_table(spark, "ns_guard", "t", f"{scratch}/b", f"{scratch}/ns")


def test_stream_report_same_for_any_split(spark, data_root, scratch):
    source = f"{data_root}/odd"
    topic = _split_topic(spark, source, f"{scratch}/topic", 3)
    got = run_top_languages(spark, f"{scratch}/topic", f"{scratch}/report", f"{scratch}/ckpt").collect()
    want = reports.top_languages(ingest.rebuild_state(topic)).collect()
    assert got == want


def test_dedup_keeps_first_copy_across_batches(spark, data_root, scratch):
    source = f"{data_root}/odd"
    topic = _split_topic(spark, source, f"{scratch}/topic", 3)
    out = run_dedup(spark, f"{scratch}/topic", f"{scratch}/out", f"{scratch}/ckpt")
    want = {}
    for row in topic.collect():
        key = (row["key"], row["value"])
        want[key] = min(row, want.get(key, row), key=lambda r: (r["offset"], r["partition"]))
    assert sorted(map(str, out.collect())) == sorted(map(str, want.values()))
    assert run_dedup(spark, f"{scratch}/topic", f"{scratch}/again", f"{scratch}/ckpt").count() == len(want)


def test_an_earlier_copy_that_arrives_later_wins(spark, data_root, scratch):
    message = read_table(spark, f"{data_root}/odd", "topic_messages").limit(1)
    at = lambda partition, offset: message.withColumn("partition", F.lit(partition)).withColumn("offset", F.lit(offset).cast("long"))
    at(1, 5).write.parquet(f"{scratch}/topic/part=1")
    first = run_dedup(spark, f"{scratch}/topic", f"{scratch}/out1", f"{scratch}/ckpt")
    assert [(r["partition"], r["offset"]) for r in first.collect()] == [(1, 5)]
    at(0, 3).write.parquet(f"{scratch}/topic/part=2")
    both = run_dedup(spark, f"{scratch}/topic", f"{scratch}/out2", f"{scratch}/ckpt")
    assert [(r["partition"], r["offset"]) for r in both.collect()] == [(0, 3)]


def test_console_prints_and_returns_every_accepted_record(spark, data_root, scratch):
    topic = _split_topic(spark, f"{data_root}/odd", f"{scratch}/topic", 3)
    shown = run_console(spark, f"{scratch}/topic", f"{scratch}/shown", source_options={"maxFilesPerTrigger": 1})
    want = accepted_stream(topic).select(*shown.columns)
    assert want.count() > 100
    assert sorted(map(str, shown.collect())) == sorted(map(str, want.collect()))


def test_a_log_row_stamped_before_the_snapshot_still_counts(spark, scratch):
    """A machine whose clock is behind writes after compaction; arrival order decides, not the clock."""
    row = lambda offset, language, time: spark.sql(
        f"SELECT 0 AS `partition`, {offset}L AS `offset`, 1L AS id, 'a/b' AS name, 1 AS stars, 1 AS forks, '{language}' AS language, "
        f"'' AS created_at, '' AS updated_at, '' AS url, TIMESTAMP '{time}' AS ingested_at"
    )
    row(1, "Go", "2026-11-01 00:00:02").write.parquet(f"{scratch}/log")
    compact(spark, f"{scratch}/log", f"{scratch}/snapshots")
    row(2, "Rust", "2026-11-01 00:00:00").write.mode("append").parquet(f"{scratch}/log")
    assert [r["language"] for r in keyed_table(spark, f"{scratch}/log", f"{scratch}/snapshots").collect()] == ["Rust"]


def test_compaction_folds_the_log_and_keeps_later_rows(spark, data_root, scratch):
    source = f"{data_root}/odd"
    topic = read_table(spark, source, "topic_messages")
    args = (f"{scratch}/topic", f"{scratch}/table", f"{scratch}/ckpt")
    kw = {"table": "t_compact", "namespace_location": f"{scratch}/ns"}
    snapshots = f"{scratch}/snapshots"
    topic.where("offset % 3 = 0").write.parquet(f"{scratch}/topic/part=1")
    run_ingest(spark, *args, **kw)
    first = compact(spark, f"{scratch}/table", snapshots)
    assert first is not None
    assert compact(spark, f"{scratch}/table", snapshots) == first
    topic.where("offset % 3 <> 0").write.parquet(f"{scratch}/topic/part=2")
    run_ingest(spark, *args, **kw)
    want = sorted(ingest.rebuild_state(topic).collect())
    assert sorted(keyed_table(spark, f"{scratch}/table", snapshots).collect()) == want
    second = compact(spark, f"{scratch}/table", snapshots)
    assert second != first
    assert sorted(keyed_table(spark, f"{scratch}/table", snapshots).collect()) == want
    assert sorted(keyed_table(spark, f"{scratch}/table").collect()) == want


def test_language_reports_resume_from_checkpoint(spark, data_root, scratch):
    from repopulse.streaming.reports import run_language_trends

    source = f"{data_root}/odd"
    topic = read_table(spark, source, "topic_messages")
    args = (f"{scratch}/topic", f"{scratch}/report", f"{scratch}/ckpt")
    topic.where("offset % 2 = 0").write.parquet(f"{scratch}/topic/part=1")
    first = run_top_languages(spark, *args).collect()
    assert first == reports.top_languages(ingest.rebuild_state(topic.where("offset % 2 = 0"))).collect()
    topic.where("offset % 2 = 1").write.parquet(f"{scratch}/topic/part=2")
    resumed = run_top_languages(spark, *args).collect()
    assert resumed == reports.top_languages(ingest.rebuild_state(topic)).collect()
    trends = run_language_trends(spark, f"{scratch}/topic", f"{scratch}/trends", f"{scratch}/ckpt2", "2026-11-30").collect()
    assert trends == reports.language_trends(ingest.rebuild_state(topic), "2026-11-30").collect()


def test_reports_run_until_stopped(spark, data_root, scratch):
    from repopulse.streaming import reports as live

    topic = _split_topic(spark, f"{data_root}/odd", f"{scratch}/topic", 2)
    query = live.start_report(
        spark, live.outcome_stream, f"{scratch}/topic", f"{scratch}/report", f"{scratch}/ckpt", source_options={"maxFilesPerTrigger": 1}
    )
    query.processAllAvailable()
    assert query.isActive
    assert sum(r["messages"] for r in live.outcome_counts(spark, f"{scratch}/report").collect()) == topic.count()
    query.stop()


READERS = [
    "stream_breakouts",
    "stream_ingest",
    "compact_state",
    "live_reports",
    "stream_console",
    "stream_dedup_retries",
    "stream_hourly_volume",
    "stream_language_trends",
    "stream_rejected_counts",
    "stream_top_languages",
]


@pytest.mark.parametrize("name", READERS)
def test_stream_jobs_read_a_topic_of_several_files(spark, data_root, scratch, name):
    source, job = f"{data_root}/odd", getattr(jobs, name)
    read_table(spark, source, "topic_messages").repartition(3).write.parquet(f"{scratch}/topic_messages.parquet")
    want = sorted(map(str, job(spark, source).collect()))
    assert want
    assert sorted(map(str, job(spark, scratch).collect())) == want
