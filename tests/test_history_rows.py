"""Version history, repaired messages and the publication audit on rows made up for the tests, worked out by hand."""

import datetime as dt
import json
import random

import pytest

from repopulse import jobs
from repopulse.plans import ingest, publication, replay, versions
from repopulse.sources.tables import read_table
from tests.support import duck

NOON = dt.datetime(2026, 10, 5, 12)
TOPIC = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp_ntz"


def at(minutes):
    return None if minutes is None else NOON + dt.timedelta(minutes=minutes)


def topic_of(spark, messages):
    """Messages given as (partition, offset, minutes after noon, key, record or bytes)."""
    encoded = lambda v: json.dumps(v).encode() if isinstance(v, dict) else v
    return spark.createDataFrame([("t", p, o, k, encoded(v), at(m)) for p, o, m, k, v in messages], TOPIC)


def record(number, stars, language="Go"):
    return {"id": number, "name": f"o/{number}", "stars": stars, "language": language}


@pytest.mark.parametrize("chunk_rows", [1, 3, 1_000_000])
def test_versions_of_records(spark, chunk_rows):
    messages = [
        (0, 0, 0, None, record(1, 10)),
        (0, 1, 10, None, record(1, 11)),  # never holds: the next message was produced earlier
        (0, 2, 5, None, record(1, 12)),
        (0, 3, 20, None, record(1, 13, "Unknown")),  # rejected
        (0, 4, 30, None, record(1, 14)),
        (0, 5, 30, None, record(1, 15)),  # as old as the one before, and later in the topic
        (1, 5, 7, None, record(2, 20)),
    ]
    rows = versions.state_history(topic_of(spark, messages), chunk_rows).collect()
    found = sorted((r["id"], r["valid_from"], r["valid_to"] or "", r["stars"]) for r in rows)
    assert found == [(1, at(0), at(5), 10), (1, at(5), at(30), 12), (1, at(30), "", 15), (2, at(7), "", 20)]


def test_history_laws(spark, data_root, scratch):
    """Periods join up, and the stored history gives the table of any moment."""
    topic = read_table(spark, f"{data_root}/sf0.01", "topic_messages")
    history = versions.write_history(versions.state_history(topic, 100), scratch)
    periods = {}
    for r in history.collect():
        periods.setdefault(r["id"], []).append((r["valid_from"], r["valid_to"]))
    for own in periods.values():
        own.sort()
        assert [to for _, to in own[:-1]] == [start for start, _ in own[1:]] and own[-1][1] is None
    current = history.where("valid_to IS NULL").select(*ingest.RECORD_FIELDS)
    assert sorted(current.collect()) == sorted(ingest.rebuild_state(topic).collect())
    moments = [r["valid_from"] for r in history.where("id % 97 = 3").select("valid_from").limit(2).collect()]
    for moment in [*moments, dt.datetime(2026, 9, 30), dt.datetime(2026, 11, 1), dt.datetime(2027, 1, 1)]:
        found = versions.stored_state_at(spark, scratch, moment)
        assert sorted(found.collect(), key=str) == sorted(ingest.state_at_time(topic, moment).collect(), key=str)


def test_one_id_with_most_messages(spark):
    rnd = random.Random(1)
    times = [rnd.randint(0, 3000) for _ in range(2500)]
    topic = topic_of(spark, [(0, i, t, None, record(1 if i % 9 else i, i)) for i, t in enumerate(times)])
    found = {r["stars"]: r["valid_to"] for r in versions.state_history(topic, 64).where("id = 1").collect()}
    later, want = None, {}
    for i in reversed([i for i in range(2500) if i % 9]):
        if later is None or times[i] < later:
            want[i] = at(later)
            later = times[i]
    assert found == want


def test_repaired_messages_compete_at_their_place(spark):
    messages = [
        (0, 0, 0, b"1", record(None, 10)),  # gets its id from the key, then is replaced
        (0, 1, 0, b"1", record(1, 11)),
        (0, 2, 0, b"2", record(2, 20)),
        (0, 3, 0, b"2", record(2, 21, None)),  # gets its language from the catalog and wins
        (0, 4, 0, b"3", record(3, 30, "Unknown")),  # the catalog has no language either
        (0, 5, 0, b"4", record(4, 40, "null")),  # not in the catalog
        (0, 6, 0, b"2x", record(None, 50)),
        (0, 7, 0, b"99999999999999999999", record(None, 51)),
        (0, 8, 0, b"2", b"not json"),
        (0, 9, 0, b"5", record(None, 60, None)),  # lacks both
        (0, 10, 0, b"6", record(None, 70, "")),
        (0, 11, 0, b"1\n", record(None, 80)),
    ]
    catalog = spark.createDataFrame([(1, "C"), (2, "Rust"), (3, "Unknown"), (5, "Zig")], "id bigint, language string")
    topic = topic_of(spark, messages)
    found = sorted((r["id"], r["stars"], r["language"], r["repaired"]) for r in replay.replayed_state(topic, catalog).collect())
    assert found == [(1, 11, "Go", False), (2, 21, "Rust", True), (5, 60, "Zig", True), (6, 70, "", True)]
    rest = {r["offset"]: r["reason"] for r in replay.still_rejected(topic, catalog).collect()}
    assert rest == {4: "rejected_language", 5: "rejected_language", 6: "no_id", 7: "no_id", 8: "unreadable", 11: "no_id"}


def test_every_rejected_message_is_repaired_or_in_quarantine(spark, data_root, scratch):
    source = f"{data_root}/odd"
    state = jobs.replay_rejected(spark, source, scratch)
    assert {r["id"] for r in jobs.rebuild_state_from_topic(spark, source).collect()} <= {r["id"] for r in state.collect()}
    want = duck(source).execute(replay.STILL_REJECTED_COUNT_SQL).fetchone()[0]
    assert spark.read.parquet(f"{scratch}/quarantine").count() == want > 0


def test_publication_outcomes(spark):
    day = dt.date(2026, 10, 5)
    schema = (
        "snapshot_date date, id bigint, full_name string, stargazers_count int, forks_count int, language string, "
        "created_at timestamp_ntz, updated_at timestamp_ntz, html_url string"
    )
    created = dt.datetime(2026, 9, 20)
    snapshots = [(day, i, f"o/{i}", 1000 - i, 1, "Go", created, created, None) for i in range(1, 5)]
    messages = [
        (0, 0, 24 * 60, b"1", record(1, 1)),  # a day late
        (0, 1, 0, b"1", record(2, 1, None)),  # the key plays no part
        (0, 2, 0, b"3", record(3, 1)),
        (0, 3, 1, b"3", record(3, 1)),
        (0, 4, 0, b"4", record(4, 1)),
        (0, 5, 0, b"4", record(4, 1, "null")),
        (0, 6, 0, b"9", record(9, 1)),
    ]
    state = spark.createDataFrame([(1,), (2,), (4,), (4,)], "id bigint")
    found = publication.publication_audit(spark.createDataFrame(snapshots, schema), topic_of(spark, messages), state)
    assert sorted(tuple(r)[1:] for r in found.collect()) == [
        (1, 1, 0, 0, "missing"), (2, 2, 1, 0, "rejected"), (3, 3, 2, 2, "not_stored"), (4, 4, 2, 1, "stored"),
    ]
