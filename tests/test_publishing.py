"""Several publishers at once, failures in between, and counts carried from run to run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from repopulse import jobs
from repopulse.operators.latest import one_snapshot_per_day
from repopulse.operators.records import accepted
from repopulse.plans import count_feed, ingest, producer, reports
from repopulse.sources import publishing
from repopulse.sources.tables import read_table


def contents(topic):
    return sorted((bytes(r["key"]), bytes(r["value"]), r["timestamp"]) for r in topic.collect())


def check_topic(topic):
    rows = topic.orderBy("timestamp").collect()
    assert len({(r["partition"], r["offset"]) for r in rows}) == len(rows) == len({(bytes(r["key"]), r["timestamp"]) for r in rows})
    places = {}
    for r in rows:
        places.setdefault(bytes(r["key"]), []).append((r["partition"], r["offset"]))
    for own in places.values():
        assert len({p for p, _ in own}) == 1 and own == sorted(own)


def test_history_is_complete_whoever_publishes_it(spark, data_root, scratch):
    snapshots = read_table(spark, f"{data_root}/odd", "repo_snapshots")
    messages = producer.history_messages(snapshots)
    topic = jobs.load_history(spark, f"{data_root}/odd", f"{scratch}/three")
    assert contents(topic) == contents(messages)
    check_topic(topic)
    publishing.publish(messages, f"{scratch}/one/topic", f"{scratch}/one/plans")
    assert contents(publishing.read_published(spark, f"{scratch}/one/topic")) == contents(messages)

    state = ingest.rebuild_state(publishing.read_published(spark, f"{scratch}/three/topic"))
    last = accepted(one_snapshot_per_day(snapshots)).groupBy("id").agg(F.max_by("stargazers_count", "snapshot_date").alias("stars"))
    assert sorted(state.select("id", "stars").collect()) == sorted(last.collect())


def test_a_publisher_that_stopped_midway(spark, data_root, scratch):
    messages = producer.history_messages(read_table(spark, f"{data_root}/odd", "repo_snapshots"))
    topic, plans = f"{scratch}/topic", f"{scratch}/plans"
    plan = publishing.reserve(messages, topic, plans, 0, 2)
    # Some of its files have reached the topic, later days among them.
    spark.read.parquet(plan).where("`offset` % 3 = 1").write.parquet(f"{topic}/publisher=0")
    publishing.publish(messages, topic, plans, 1, 2)
    publishing.publish(messages, topic, plans, 0, 2)
    whole = publishing.read_published(spark, topic)
    check_topic(whole)
    assert contents(whole) == contents(messages)
    before = whole.count()
    for publisher in (0, 1):
        publishing.publish(messages, topic, plans, publisher, 2)
    assert publishing.read_published(spark, topic).count() == before


def test_failures_are_raised_after_the_last_attempt(spark, scratch):
    broken = spark.range(3).select(F.raise_error(F.lit("made-up failure")).cast("binary").alias("key"), F.lit(b"v").alias("value"),
                                   F.lit(dt.date(2026, 10, 1)).cast("timestamp_ntz").alias("timestamp"))
    with pytest.raises(Exception, match="made-up failure"):
        publishing.publish_together(broken, f"{scratch}/topic", f"{scratch}/plans", 2)


@pytest.mark.parametrize("chunk_rows", [50, 1_000_000])
def test_counts_continue_wherever_the_topic_is_cut(spark, data_root, scratch, chunk_rows):
    topic = read_table(spark, f"{data_root}/odd", "topic_messages")
    whole = sorted(count_feed.advance_counts(topic, f"{scratch}/whole", chunk_rows).collect())
    a, b = topic.approxQuantile("offset", [0.2, 0.7], 0.001)
    parts = [topic.where(F.col("offset") < a), topic.where(F.col("offset").between(a, b)), topic.where(F.col("offset") > b)]
    cut = [r for part in parts for r in count_feed.advance_counts(part, f"{scratch}/cut", chunk_rows).collect()]
    assert sorted(cut) == whole and len(whole) > 100
    want = sorted(reports.count_by_language(ingest.rebuild_state(topic)).collect())
    assert sorted(count_feed.current_counts(spark, f"{scratch}/cut").collect()) == want
