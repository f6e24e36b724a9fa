"""The trimmed message log on rows made up for the test, worked out by hand, and the table states it must preserve."""

import datetime as dt

from repopulse.plans import ingest, retention
from tests.test_history_rows import record, topic_of

DAY = 24 * 60  # minutes; times count from noon of 2026-10-05


def test_trimmed_log_keeps_what_recent_states_need(spark):
    messages = [
        (0, 0, 0, None, record(1, 10)),  # replaced before the boundary
        (0, 1, 2 * DAY, None, record(1, 11)),  # replaced too, although produced last
        (0, 2, DAY, None, record(1, 12)),
        (0, 3, 12 * DAY, None, record(1, 13)),
        (0, 3, 12 * DAY, None, record(1, 13)),  # stored twice
        (0, 4, 0, None, record(2, 20)),  # the id's only message
        (0, 5, 0, None, record(2, 21, "Unknown")),  # never in the log
        (1, 4, 9 * DAY + 12 * 60, None, record(3, 30)),  # midnight of the boundary
        (1, 5, 9 * DAY + 12 * 60 - 1, None, record(3, 31)),  # a minute earlier, and later in the topic
        (1, 6, None, None, record(4, 40)),  # without a time
    ]
    topic = topic_of(spark, messages).coalesce(1)
    log = retention.timed_log(topic)
    trimmed = retention.trimmed_log(log, "2026-11-14", 30)
    assert trimmed.columns == retention.TIMED_LOG_COLUMNS
    stars = lambda df: sorted(r["stars"] for r in df.collect())
    assert stars(trimmed) == [12, 13, 13, 20, 30, 31, 40]
    assert stars(retention.trimmed_log(trimmed, "2026-11-14", 30)) == stars(trimmed)
    assert stars(retention.trimmed_log(retention.trimmed_log(log, "2026-11-06", 30), "2026-11-14", 30)) == stars(trimmed)
    assert stars(retention.trimmed_log(log.limit(0), "2026-11-14")) == []

    needed = topic.join(trimmed.select("partition", "offset").distinct(), ["partition", "offset"], "left_semi")
    assert sorted(ingest.rebuild_state(needed).collect()) == sorted(ingest.rebuild_state(topic).collect())
    for moment in (dt.datetime(2026, 10, 15), dt.datetime(2026, 10, 15, 0, 1), dt.datetime(2026, 10, 18)):
        assert sorted(ingest.state_at_time(needed, moment).collect()) == sorted(ingest.state_at_time(topic, moment).collect())
