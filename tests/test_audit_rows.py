"""Audits and daily rankings on a few rows made up for the tests, with results worked out by hand."""

import datetime as dt
import json

import pytest

from repopulse.operators.latest import one_snapshot_per_day
from repopulse.operators.records import decode_messages
from repopulse.plans import log_audit, producer

NOON = dt.datetime(2026, 10, 5, 12)
TOPIC = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp_ntz"
SNAPSHOTS = (
    "snapshot_date date, id bigint, full_name string, stargazers_count int, forks_count int, language string, "
    "created_at timestamp_ntz, updated_at timestamp_ntz, html_url string"
)


def _topic(spark, messages):
    """Messages given as (partition, offset, minutes after noon, record or bytes)."""
    rows = []
    for partition, offset, minutes, value in messages:
        key = str(value["id"]).encode() if isinstance(value, dict) else None
        value = json.dumps(value).encode() if isinstance(value, dict) else value
        rows.append(("t", partition, offset, key, value, NOON + dt.timedelta(minutes=minutes)))
    return spark.createDataFrame(rows, TOPIC)


def _snapshot(day, number, stars, updated_hour=0, language="Go"):
    created = dt.datetime(2026, 9, 20)
    return (dt.date(2026, 10, day), number, f"o/{number}", stars, 1, language, created, created.replace(hour=updated_hour), None)


@pytest.mark.parametrize(
    ("language", "want"),
    [(True, None), (False, None), ({"a": 1}, None), (["Go"], None), (None, None), (7, "7"), ("true", "true"), ("{x", "{x"), ("", "")],
)
def test_text_members_take_texts_and_numbers(spark, language, want):
    row = decode_messages(_topic(spark, [(0, 0, 0, {"id": 1, "name": "o/1", "language": language})])).first()
    assert (row["id"], row["name"], row["language"]) == (1, "o/1", want)


def test_repeated_messages(spark):
    a, b = {"id": 1, "stars": 5}, {"id": 1, "stars": 6}
    topic = _topic(spark, [(0, 0, 0, a), (1, 0, 1, a), (0, 1, 2, b), (0, 2, 3, None), (0, 3, 4, None), (0, 4, 5, b"")])
    found = {(r["key"], r["value"]): r["copies"] for r in log_audit.repeated_messages(topic).collect()}
    assert found == {(b"1", json.dumps(a).encode()): 2, (None, None): 2}


@pytest.mark.parametrize("chunk_rows", [2, 1_000_000])
def test_late_messages(spark, chunk_rows):
    topic = _topic(spark, [(0, 0, 10, None), (0, 1, 3, None), (0, 4, 10, None), (0, 7, 9, None), (1, 0, 1, None), (1, 1, 2, None)])
    found = {(r["partition"], r["offset"], r["lateness_ms"]) for r in log_audit.late_messages(topic, chunk_rows).collect()}
    assert found == {(0, 1, 7 * 60_000), (0, 7, 60_000)}


def test_stale_winners(spark):
    def seen(number, hour):
        return {"id": number, "language": "Go", "updated_at": f"2026-10-01T{hour:02}:00:00Z"}

    # Repository 1 ends on an older state, 2 on its newest; partition breaks the tie of offsets for 3.
    topic = _topic(spark, [(0, 0, 0, seen(1, 5)), (0, 1, 0, seen(1, 3)), (0, 2, 0, seen(2, 1)), (0, 3, 0, seen(2, 2)),
                           (0, 9, 0, seen(3, 8)), (1, 9, 0, seen(3, 7))])
    found = {(r["id"], r["lag_seconds"]) for r in log_audit.stale_winners(topic).collect()}
    assert found == {(1, 7200), (3, 3600)}


def test_star_history_takes_the_last_observation_of_a_day(spark):
    topic = _topic(spark, [(0, 1, 0, {"id": 1, "stars": 9}), (1, 1, 5, {"id": 1, "stars": 4}), (0, 2, 5, {"id": 1, "stars": "x"}),
                           (0, 3, 24 * 60, {"id": 1, "stars": 2})])
    found = {(r["day"].day, r["stars"], r["observations"]) for r in log_audit.star_history_daily(topic).collect()}
    assert found == {(5, 4, 2), (6, 2, 1)}


def test_one_snapshot_per_day_prefers_the_latest_update(spark):
    rows = [_snapshot(1, 1, 900, 3), _snapshot(1, 1, 700, 4), _snapshot(1, 1, 700, 4, None), _snapshot(2, 1, 5), _snapshot(2, 1, 5)]
    found = sorted((r["snapshot_date"].day, r["stargazers_count"], r["language"]) for r in one_snapshot_per_day(spark.createDataFrame(rows, SNAPSHOTS)).collect())
    assert found == [(1, 700, "Go"), (2, 5, "Go")]


def test_daily_replay_returns_what_the_topic_holds(spark, tmp_path):
    rows = [_snapshot(1, 1, 900), _snapshot(1, 2, 900), _snapshot(1, 3, 950), _snapshot(2, 2, 800), _snapshot(2, 4, 500)]
    snapshots, topic = spark.createDataFrame(rows, SNAPSHOTS), f"{tmp_path}/topic"
    want = [(1, 1, b"3"), (1, 2, b"1"), (2, 1, b"2")]
    published = [producer.publish_trending_daily(snapshots, topic, k=2) for _ in range(2)]
    for one in published:  # the first still returns its own messages after the second
        assert sorted((r["snapshot_date"].day, r["rank"], bytes(r["key"])) for r in one.collect()) == want
    assert spark.read.parquet(topic).select("offset").distinct().count() == 6
