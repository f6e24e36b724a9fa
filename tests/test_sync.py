"""Tables in buckets, synchronisation of copies, and alerts over a growing topic."""

import datetime as dt
import json

from repopulse import jobs
from repopulse.plans import ingest, sync
from repopulse.sources.buckets import create_table, read_buckets, update_table
from repopulse.sources.tables import read_table
from repopulse.streaming.breakouts import alerts, breakouts, run_breakouts

RECORD = "id bigint, name string, stars int, forks int, language string, created_at string, updated_at string, url string"


def test_differences(spark):
    row = lambda i, stars=1, language="Go": (i, f"o/{i}", stars, None, language, "", None, "u")
    copy = spark.createDataFrame([row(1), row(2), row(3), row(4, None), row(5)], RECORD)
    source = spark.createDataFrame([row(1), row(2, 2), row(4, None), row(5, 1, "go"), row(6)], RECORD)
    found = sorted((r["id"], r["change"], r["stars"], r["language"]) for r in sync.differences(copy, source).collect())
    assert found == [(2, "update", 2, "Go"), (3, "delete", None, None), (5, "update", 1, "go"), (6, "insert", 1, "Go")]


def test_an_update_rewrites_only_the_buckets_it_touches(spark, scratch):
    create_table(spark.range(1000).selectExpr("id", "id AS value", "'x' AS bucket_name"), scratch, buckets=16)
    before = read_buckets(spark, scratch)
    changes = spark.createDataFrame([(5, -5, "x", "update"), (2000, 1, "x", "insert"), (7, None, None, "delete")], "id bigint, value bigint, bucket_name string, change string")
    assert 1 <= update_table(changes, scratch) <= 3
    after = read_buckets(spark, scratch)
    assert len(set(before.inputFiles()) & set(after.inputFiles())) >= 13
    assert {r["id"]: r["value"] for r in after.collect()} == {i: i for i in range(1000) if i != 7} | {5: -5, 2000: 1}
    assert before.count() == 1000  # a reader that started earlier
    assert update_table(changes.limit(0), scratch) == 0
    update_table(after.selectExpr("*", "'delete' AS change"), scratch)
    assert read_buckets(spark, scratch).count() == 0
    update_table(changes, scratch)
    assert {r["id"] for r in read_buckets(spark, scratch).collect()} == {5, 2000}


def test_the_corrected_copy_equals_the_source(spark, data_root, scratch):
    source = f"{data_root}/odd"
    changes = jobs.sync_state(spark, source, scratch)
    rebuilt = ingest.rebuild_state(read_table(spark, source, "topic_messages"))
    copy = read_buckets(spark, f"{scratch}/copy")
    assert {r["change"] for r in changes.collect()} == {"insert", "update", "delete"}
    assert sorted(copy.collect()) == sorted(rebuilt.collect())
    assert sync.differences(copy, rebuilt).count() == 0


def test_one_alert_per_repository(spark, scratch):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp_ntz, timestampType int"

    def send(part, *messages):
        """Made-up messages given as (offset, day of October, id, stars, created)."""
        rows = [
            (None, json.dumps({"id": i, "name": f"o/{i}", "stars": stars, "language": "Go", "created_at": created}).encode(), "t", 0, offset, dt.datetime(2026, 10, day), 0)
            for offset, day, i, stars, created in messages
        ]
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/topic/part={part}")
        return run_breakouts(spark, f"{scratch}/topic", f"{scratch}/out", f"{scratch}/checkpoint")

    send(1, (0, 10, 1, 501, "2026-09-11"), (1, 10, 2, 500, "2026-10-01"), (2, 10, 3, 900, "2026-09-10"), (3, 10, 4, 900, "soon"))
    assert [(r["id"], r["popular_since"].day) for r in alerts(spark, f"{scratch}/out").collect()] == [(1, 10)]
    report = send(2, (4, 9, 1, 700, "2026-09-11"), (5, 20, 1, 9999, "2026-09-11"), (6, 12, 2, 600, "2026-12-01"))
    assert sorted((r["id"], r["name"], r["popular_since"].day, r["peak_stars"]) for r in report.collect()) == [(1, "o/1", 9, 700), (2, "o/2", 12, 600)]
    assert sorted((r["id"], r["popular_since"].day) for r in alerts(spark, f"{scratch}/out").collect()) == [(1, 10), (2, 12)]
    run_breakouts(spark, f"{scratch}/topic", f"{scratch}/out", f"{scratch}/checkpoint")
    assert alerts(spark, f"{scratch}/out").count() == breakouts(spark, f"{scratch}/out").count() == 2
