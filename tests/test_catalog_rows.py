"""Catalog and history reports on rows made up for the tests, with results worked out by hand."""

import datetime as dt

import pytest

from repopulse.plans import catalog_analytics as analytics
from repopulse.plans import history
from tests.test_history_rows import record, topic_of

SNAPSHOTS = (
    "snapshot_date date, id bigint, full_name string, stargazers_count int, forks_count int, language string, "
    "created_at timestamp_ntz, updated_at timestamp_ntz, html_url string"
)


def october(day, hour=0):
    return dt.datetime(2026, 10, day, hour)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def snapshots(spark):
    """Stars by day; the 7th has no snapshot, repository 4 is old and 5 has too few stars to trend."""
    stars = {
        5: {1: 900, 2: 800, 3: 700, 4: 9999, 5: 400},
        6: {1: 900, 2: 800, 3: 1000},
        8: {1: 1000, 3: 1000, 5: 450},
    }
    created = {4: dt.datetime(2020, 1, 1)}
    found = [
        (october(day).date(), i, f"o/{i}", n, 0, "Go", created.get(i, october(1)), october(day), None)
        for day, of_day in stars.items() for i, n in of_day.items()
    ]
    return spark.createDataFrame(found, SNAPSHOTS).coalesce(1)


def test_days_in_the_daily_top(snapshots):
    day = lambda n: october(n).date()
    assert rows(analytics.days_in_top10(snapshots, k=2)) == [(1, 3, day(5), day(8), 1), (2, 1, day(5), day(5), 2), (3, 2, day(6), day(8), 1)]


def test_entries_and_exits_compare_calendar_days(snapshots):
    found = {r["snapshot_date"].day: tuple(r)[1:] for r in analytics.trending_churn(snapshots, k=2).collect()}
    assert found == {5: (2, 0, 0), 6: (1, 1, 1), 8: (2, 0, 0)}


def test_star_growth_ends_before_the_report_date(snapshots):
    assert rows(analytics.star_growth_top(snapshots, "2026-10-09", k=2)) == [(1, 3, "o/3", 700, 1000, 300), (2, 1, "o/1", 900, 1000, 100)]
    assert rows(analytics.star_growth_top(snapshots, "2026-10-08", k=2)) == [(1, 3, "o/3", 700, 1000, 300), (2, 1, "o/1", 900, 900, 0)]


def test_gaps_skip_days_without_snapshots(snapshots):
    assert rows(analytics.snapshot_gaps(snapshots)) == [(5, october(5).date(), october(8).date(), 1)]


def test_impossible_dates(spark):
    dates = [(1, october(2), october(1)), (2, october(8), october(8)), (3, october(9), october(1)), (4, october(7, 23), october(7, 23)), (5, october(1), None), (6, None, october(1))]
    catalog = spark.createDataFrame(dates, "id bigint, created_at timestamp_ntz, updated_at timestamp_ntz")
    found = sorted((r["id"], r["anomaly"]) for r in analytics.date_anomalies(catalog, "2026-10-07").collect())
    assert found == [(1, "updated_before_created"), (2, "created_after_as_of"), (3, "created_after_as_of"), (3, "updated_before_created")]


def test_owners(spark):
    owned = [(("ann", 1), 1, 30), (("ann", 1), 2, 30), (("ann", 1), 3, 0), (("bo", 2), 4, 0)]
    catalog = spark.createDataFrame(owned, "owner struct<login string, id bigint>, id bigint, stargazers_count int")
    assert rows(analytics.owner_portfolio(catalog)) == [(1, "ann", 3, 60, 1, 0.5), (2, "bo", 1, 0, 4, None)]


def test_table_against_catalog(spark):
    schema = "id bigint, language string"
    state = spark.createDataFrame([(1, "Go"), (2, "Go"), (3, None), (5, "C")], schema)
    catalog = spark.createDataFrame([(1, "Go"), (2, "C"), (3, None), (4, "Zig")], schema)
    assert [r[:2] for r in rows(analytics.reconcile_state_catalog(state, catalog))] == [
        (1, "same_language"), (2, "language_differs"), (3, "same_language"), (4, "only_catalog"), (5, "only_state"),
    ]


def test_moves_between_languages(spark):
    languages = [(1, "Go"), (2, "Go"), (1, "Unknown"), (1, "C"), (2, "C"), (2, "C"), (1, "Go")]
    topic = topic_of(spark, [(0, i, 0, None, record(n, 1, language)) for i, (n, language) in enumerate(languages)])
    assert rows(history.language_moves(topic)) == [("C", "Go", 1), ("Go", "C", 2)]
