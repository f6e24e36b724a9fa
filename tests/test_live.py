"""Reports read while the ingest runs, stops and resumes."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from repopulse.plans import ingest, reports
from repopulse.sources.tables import read_table
from repopulse.streaming import live
from repopulse.streaming import reports as streamed

AS_OF = "2026-11-30"


def test_reports_follow_the_stream(spark, data_root, scratch):
    topic = read_table(spark, f"{data_root}/odd", "topic_messages")
    want = lambda part: sorted(reports.batch_reports(ingest.rebuild_state(part), AS_OF).collect())
    topic.limit(0).write.parquet(f"{scratch}/topic/part=0")
    running = live.start(spark, f"{scratch}/topic", f"{scratch}/work", source_options={"maxFilesPerTrigger": 1})
    assert running.reports(AS_OF).collect() == []
    running.catch_up()
    assert running.reports(AS_OF).collect() == []

    thirds = [topic.where(F.pmod("offset", F.lit(3)) == i) for i in range(3)]
    thirds[0].write.parquet(f"{scratch}/topic/part=1")
    running.catch_up()
    assert running.query.isActive
    first = running.state()
    assert sorted(running.reports(AS_OF).collect()) == want(thirds[0])
    running.compact()
    thirds[1].write.parquet(f"{scratch}/topic/part=2")
    running.catch_up()
    assert sorted(running.reports(AS_OF).collect()) == want(thirds[0].union(thirds[1]))
    # What was asked for earlier still shows the state of that time.
    assert sorted(first.collect()) == sorted(ingest.rebuild_state(thirds[0]).collect())
    running.stop()

    thirds[2].write.parquet(f"{scratch}/topic/part=3")
    resumed = live.start(spark, f"{scratch}/topic", f"{scratch}/work")
    resumed.catch_up()
    assert sorted(resumed.reports(AS_OF).collect()) == want(topic)
    assert spark.read.parquet(resumed.table_path).count() == ingest.known_language(topic).count()
    resumed.stop()


def test_errors_of_the_stream_reach_the_caller(spark, data_root, scratch):
    read_table(spark, f"{data_root}/odd", "topic_messages").limit(5).write.parquet(f"{scratch}/topic/part=1")
    spark.range(3).select(F.col("id").cast("string").alias("offset")).write.parquet(f"{scratch}/topic/part=2")  # made up: not a topic file
    running = live.start(spark, f"{scratch}/topic", f"{scratch}/work")
    with pytest.raises(StreamingQueryException):
        running.catch_up()
    with pytest.raises(StreamingQueryException):
        running.reports(AS_OF)


def test_an_attempt_cut_short_hides_nothing(spark, scratch):
    """The driver may end while a batch's files are moved into place; the batch then runs again."""
    rows = spark.createDataFrame([("accepted", 5), ("no_id", 2)], "outcome string, messages bigint")
    rows.limit(1).write.parquet(f"{scratch}/batch=0/attempt=z")
    rows.write.parquet(f"{scratch}/batch=0/attempt=a")
    assert sorted(map(tuple, streamed.outcome_counts(spark, scratch).collect())) == [("accepted", 5), ("no_id", 2)]
