"""Property tests: codec round trip and upsert invariants over generated rows."""

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from repopulse.functions.codec import decode_value
from repopulse.operators.latest import latest_per_key
from repopulse.operators.records import encode_messages, format_records
from repopulse.plans import ingest, reports
from repopulse.schema import CATALOG_SCHEMA, RECORD_FIELDS

texts = st.one_of(st.none(), st.text(max_size=30))
stamps = st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2099, 12, 31))
catalog_rows = st.lists(
    st.tuples(
        st.integers(min_value=0, max_value=2**62),
        texts,
        st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1)),
        st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1)),
        texts,
        stamps,
        stamps,
        texts,
    ),
    min_size=1,
    max_size=25,
    unique_by=lambda r: r[0],
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=catalog_rows)
def test_encoding_round_trips(spark, rows):
    catalog = spark.createDataFrame(rows, CATALOG_SCHEMA)
    records = format_records(catalog)
    decoded = encode_messages(records).select(decode_value(F.col("value")).alias("r")).select("r.*")
    assert sorted(decoded.collect(), key=repr) == sorted(records.collect(), key=repr)


languages = st.sampled_from(["Go", "Rust", "Unknown", "null", "unknown", "", None])
messages = st.lists(
    st.tuples(st.integers(min_value=1, max_value=6), languages, st.integers(min_value=0, max_value=3)),
    min_size=1,
    max_size=40,
)


def _topic(spark, msgs, seed):
    rows = []
    for offset, (id_, language, partition) in enumerate(msgs):
        lang = "null" if language is None else f'"{language}"'
        rows.append((partition, offset, bytearray(f'{{"id":{id_},"language":{lang}}}'.encode())))
    random.Random(seed).shuffle(rows)
    return spark.createDataFrame(rows, "partition int, offset long, value binary")


def _brute_state(msgs):
    state = {}
    for id_, language, _ in msgs:
        if language is not None and language not in ("Unknown", "null"):
            state[id_] = language
    return state


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(msgs=messages, seed=st.integers(min_value=0, max_value=1000))
def test_upsert_matches_replay_in_order(spark, msgs, seed):
    topic = _topic(spark, msgs, seed)
    state = ingest.rebuild_state(topic)
    got = {r["id"]: r["language"] for r in state.collect()}
    assert got == _brute_state(msgs)
    again = latest_per_key(
        state.withColumn("offset", F.lit(0)).withColumn("partition", F.lit(0)), "id", ["offset", "partition"], RECORD_FIELDS[1:]
    )
    assert sorted(again.select(*RECORD_FIELDS).collect()) == sorted(state.collect())
    counts = {r["language"]: r["repo_count"] for r in reports.count_by_language(state).collect()}
    assert sum(counts.values()) == len(got)


day_messages = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=5),
        st.sampled_from(["Go", "Rust", "C", "Unknown", None]),
        st.integers(min_value=-2, max_value=9),
        st.integers(min_value=0, max_value=23),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(msgs=day_messages)
def test_daily_top_languages_match_replay(spark, msgs):
    from repopulse.plans import history

    first, last, k = dt.date(2026, 10, 1), dt.date(2026, 10, 7), 2
    rows = []
    for offset, (id_, language, day, hour) in enumerate(msgs):
        lang = "null" if language is None else f'"{language}"'
        ts = dt.datetime.combine(first + dt.timedelta(days=day), dt.time(hour))
        rows.append((0, offset, ts, bytearray(f'{{"id":{id_},"language":{lang}}}'.encode())))
    topic = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp_ntz, value binary")
    got = sorted(tuple(r) for r in history.top_languages_daily(topic, first, last, k).collect())
    want = []
    for d in range(7):
        day = first + dt.timedelta(days=d)
        cutoff = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        state = {}
        for _, offset, ts, value in sorted(rows, key=lambda r: r[1]):
            body = bytes(value).decode()
            id_ = int(body.split('"id":')[1].split(",")[0])
            language = body.split('"language":')[1].rstrip("}")
            language = None if language == "null" else language.strip('"')
            if ts < cutoff and language is not None and language not in ("Unknown", "null"):
                state[id_] = language
        counts = {}
        for language in state.values():
            counts[language] = counts.get(language, 0) + 1
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        want += [(day, i + 1, language, n) for i, (language, n) in enumerate(ranked)]
    assert got == sorted(want)
