"""Upsert order, date bounds, limits and empty input, on rows the tests build."""

import datetime as dt

from pyspark.sql import functions as F

from repopulse.operators.filters import popular_and_new, recent
from repopulse.operators.latest import latest_per_key
from repopulse.plans import ingest, reports
from repopulse.schema import CATALOG_SCHEMA, RECORD_FIELDS

STATE_DDL = "id long, name string, stars int, forks int, language string, created_at string, updated_at string, url string"


def _message(seq, id_, stars, language, updated):
    lang = "null" if language is None else f'"{language}"'
    body = f'{{"id":{id_},"stars":{stars},"language":{lang},"updated_at":"{updated}"}}'
    return (seq % 2, seq, bytearray(body.encode()))


def _topic(spark, rows):
    return spark.createDataFrame(rows, "partition int, offset long, value binary")


UPSERT_ROWS = [
    _message(0, 1, 600, "Go", "2024-01-10"),
    _message(1, 1, 700, "Rust", "2024-01-11"),
    _message(2, 2, 800, "Go", "2024-01-10"),
    _message(3, 2, 900, None, "2024-01-11"),
    _message(4, 3, 950, "C", "2024-01-12"),
    _message(5, 3, 940, "C", "2024-01-09"),
]


def test_filter_before_upsert_and_arrival_order(spark):
    state = ingest.rebuild_state(_topic(spark, UPSERT_ROWS))
    got = {r["id"]: (r["stars"], r["language"]) for r in state.collect()}
    assert got == {1: (700, "Rust"), 2: (800, "Go"), 3: (940, "C")}
    assert [tuple(r) for r in reports.top_languages(state).collect()] == [("C", 1), ("Go", 1), ("Rust", 1)]


def test_upsert_ignores_input_order_and_replays(spark):
    shuffled = list(reversed(UPSERT_ROWS)) + UPSERT_ROWS[:3]
    a = sorted(ingest.rebuild_state(_topic(spark, UPSERT_ROWS)).collect())
    b = sorted(ingest.rebuild_state(_topic(spark, shuffled).repartition(3)).collect())
    assert a == b


def test_upsert_is_idempotent(spark):
    state = ingest.rebuild_state(_topic(spark, UPSERT_ROWS))
    seq = state.withColumn("offset", F.lit(0)).withColumn("partition", F.lit(0))
    again = latest_per_key(seq, "id", ["offset", "partition"], RECORD_FIELDS[1:]).select(*RECORD_FIELDS)
    assert sorted(again.collect()) == sorted(state.collect())


def test_upsert_into_existing_table(spark):
    state = spark.createDataFrame(
        [(1, "a", 1, 0, "Go", None, None, None), (9, "z", 5, 0, "Perl", None, None, None)], STATE_DDL
    )
    merged = {r["id"]: r["language"] for r in ingest.upsert_state(state, _topic(spark, UPSERT_ROWS)).collect()}
    assert merged == {1: "Rust", 2: "Go", 3: "C", 9: "Perl"}


def test_popular_and_new_bounds(spark):
    rows = [
        (1, "a", 501, 0, "Go", dt.datetime(2023, 12, 31, 23, 59, 59), dt.datetime(2024, 1, 1), "u"),
        (2, "b", 501, 0, "Go", dt.datetime(2024, 1, 1, 0, 0, 0), dt.datetime(2024, 1, 1), "u"),
        (3, "c", 501, 0, "Go", dt.datetime(2024, 1, 1, 23, 59, 59), dt.datetime(2024, 1, 1), "u"),
        (4, "d", 501, 0, "Go", dt.datetime(2024, 1, 2, 0, 0, 0), dt.datetime(2024, 1, 1), "u"),
        (5, "e", 501, 0, "Go", dt.datetime(2024, 2, 2, 0, 0, 0), dt.datetime(2024, 1, 1), "u"),
        (6, "f", 500, 0, "Go", dt.datetime(2024, 1, 20), dt.datetime(2024, 1, 1), "u"),
    ]
    catalog = spark.createDataFrame(rows, CATALOG_SCHEMA)
    fixed = sorted(r["id"] for r in popular_and_new(catalog, dt.date(2024, 1, 31)).collect())
    as_column = sorted(r["id"] for r in popular_and_new(catalog, F.lit(dt.date(2024, 1, 31))).collect())
    assert fixed == as_column == [4, 5]


def test_recent_bounds(spark):
    texts = [
        "2023-12-31T23:59:59+00:00",
        "2024-01-01T00:00:00+00:00",
        "2024-01-01T23:59:59+00:00",
        "2024-01-02T00:00:00",
        "2024-02-02T00:00:00+00:00",
        "2023-12-31T23:30:00-05:00",
        "soon",
    ]
    state = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, created_at string")
    kept = {r["id"]: r["age_days"] for r in recent(state, dt.date(2024, 1, 31)).collect()}
    assert kept == {1: 30, 2: 30, 3: 29, 4: -2}


def test_report_limits_and_ties(spark):
    eleven = [(i, f"L{i:02d}") for i in range(11)]
    state = spark.createDataFrame(eleven, "id long, language string")
    got = [r["language"] for r in reports.top_languages(state).collect()]
    assert got == [f"L{i:02d}" for i in range(10)]
    many = spark.createDataFrame([(i, f"L{i:02d}", "2024-01-20T00:00:00Z") for i in range(25)], "id long, language string, created_at string")
    assert reports.language_trends(many, dt.date(2024, 1, 31)).count() == 25


def test_exact_language_groups(spark):
    rows = [(1, "unknown"), (2, ""), (3, " Unknown"), (4, "Go"), (5, "Go"), (6, None)]
    state = spark.createDataFrame(rows, "id long, language string")
    got = [tuple(r) for r in reports.top_languages(state).collect()]
    assert got == [("Go", 2), (None, 1), ("", 1), (" Unknown", 1), ("unknown", 1)]


def test_empty_input_gives_empty_reports(spark):
    state = spark.createDataFrame([], STATE_DDL)
    assert reports.top_languages(state).collect() == []
    assert reports.language_trends(state, dt.date(2024, 1, 31)).collect() == []
    assert reports.top_languages(state).columns == ["language", "repo_count"]


def test_batch_reports_positions(spark):
    rows = [(i, "A" if i < 3 else "B", "2024-01-30T00:00:00Z" if i % 2 else "2020-01-01T00:00:00Z") for i in range(5)]
    state = spark.createDataFrame(rows, "id long, language string, created_at string")
    got = sorted(tuple(r) for r in reports.batch_reports(state, dt.date(2024, 1, 31)).collect())
    assert got == [
        ("language_trends", 1, "A", 1),
        ("language_trends", 2, "B", 1),
        ("top_languages", 1, "A", 3),
        ("top_languages", 2, "B", 2),
    ]


def test_trend_counts_sum_to_recent_rows(spark, data_root):
    from repopulse import jobs

    for folder in ("sf0.01", "odd"):
        source = f"{data_root}/{folder}"
        total = sum(r["repo_count"] for r in jobs.language_trends(spark, source).collect())
        assert total == jobs.recent_repositories(spark, source).count()
        reports_rows = jobs.batch_reports(spark, source).collect()
        assert sum(r["repo_count"] for r in reports_rows if r["report"] == "language_trends") == total
