"""Readers and writers: topic appends, catalog dumps, day-partitioned snapshots."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from repopulse.plans import catalog_analytics
from repopulse.sources.sinks import append_to_topic
from repopulse.sources.tables import read_catalog_json, read_table, read_topic


def _messages(spark, ids):
    rows = [(i, bytearray(str(k).encode()), bytearray(f'{{"id":{k}}}'.encode())) for i, k in enumerate(ids)]
    return spark.createDataFrame(rows, "seq long, key binary, value binary")


def test_appends_continue_offsets_and_keep_keys_in_one_partition(spark, scratch):
    topic = f"{scratch}/topic"
    append_to_topic(_messages(spark, [5, 6, 5, 7]), topic, F.col("seq"), partitions=3)
    append_to_topic(_messages(spark, [6, 5]), topic, F.col("seq"), partitions=3)
    log = read_topic(spark, topic).orderBy("offset").collect()
    assert [r["offset"] for r in log] == [0, 1, 2, 3, 4, 5]
    assert [bytes(r["key"]) for r in log] == [b"5", b"6", b"5", b"7", b"6", b"5"]
    by_key = {}
    for r in log:
        by_key.setdefault(bytes(r["key"]), set()).add(r["partition"])
    assert all(len(p) == 1 for p in by_key.values())
    assert all(0 <= r["partition"] < 3 and r["timestampType"] == 0 for r in log)


def test_catalog_dumps_with_mixed_time_forms(spark, scratch):
    # Catalog objects made up for the test: three time forms, a mistyped and a missing member.
    objects = [
        {"id": 1, "full_name": "a/b", "stargazers_count": 5, "forks_count": 1, "language": "Go",
         "created_at": "2026-10-01T10:00:00Z", "updated_at": "2026-10-02T00:00:00.123456+00:00",
         "html_url": "u", "owner": {"login": "a", "id": 9}, "topics": ["x"]},
        {"id": 2, "full_name": "c/d", "stargazers_count": "many", "forks_count": 0, "language": None,
         "created_at": "2026-10-01T10:00:00", "updated_at": "soon", "html_url": "v"},
        {"id": 3, "full_name": "e/f"},
    ]
    os.makedirs(f"{scratch}/dumps")
    for i, obj in enumerate(objects):
        with open(f"{scratch}/dumps/part-{i}.json", "w") as out:
            out.write(json.dumps(obj) + "\n")
    rows = {r["id"]: r for r in read_catalog_json(spark, f"{scratch}/dumps").collect()}
    assert rows[1]["created_at"] == dt.datetime(2026, 10, 1, 10, 0)
    assert rows[1]["updated_at"] == dt.datetime(2026, 10, 2, 0, 0, 0, 123456)
    assert rows[2]["stargazers_count"] is None and rows[2]["created_at"] == dt.datetime(2026, 10, 1, 10, 0)
    assert rows[2]["updated_at"] is None and rows[2]["language"] is None
    assert rows[3]["full_name"] == "e/f" and rows[3]["html_url"] is None


def test_snapshot_dedup_is_stored_by_day(spark, data_root, scratch):
    snapshots = read_table(spark, f"{data_root}/odd", "repo_snapshots")
    written = catalog_analytics.snapshot_dedup(snapshots, f"{scratch}/by-day")
    folders = [d for d in os.listdir(f"{scratch}/by-day") if d.startswith("snapshot_date=")]
    assert len(folders) == snapshots.select("snapshot_date").distinct().count()
    assert written.count() == snapshots.select("snapshot_date", "id").distinct().count()


def test_publish_writes_a_topic_in_rank_order(spark, data_root, scratch):
    from repopulse import jobs
    from repopulse.schema import TOPIC_FIELDS

    published = jobs.publish_trending(spark, f"{data_root}/sf0.01", out_dir=f"{scratch}/topic")
    ranked = [bytes(r["key"]) for r in published.orderBy("rank").collect()]
    written = spark.read.parquet(f"{scratch}/topic")
    assert written.columns == TOPIC_FIELDS
    assert [bytes(r["key"]) for r in written.orderBy("offset").collect()] == ranked
    assert sorted(bytes(r["value"]) for r in written.collect()) == sorted(bytes(r["value"]) for r in published.collect())
