"""Star forecasts on straight lines, and against what later snapshots show."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from repopulse.operators.latest import one_snapshot_per_day
from repopulse.plans.forecast import star_forecast
from repopulse.sources.tables import read_table

SCHEMA = (
    "snapshot_date date, id bigint, full_name string, stargazers_count int, forks_count int, language string, "
    "created_at timestamp_ntz, updated_at timestamp_ntz, html_url string"
)


def test_lines_go_on(spark):
    day = lambda n: dt.date(2026, 10, n)
    row = lambda n, i, stars, born=1: (day(n), i, f"o/{i}", stars, 0, None, dt.datetime(2026, 9, born), dt.datetime(2026, 10, n), "u")
    rows = [row(1, 1, 100), row(3, 1, 120), row(4, 1, 130), row(9, 1, 9999), row(2, 2, 50, 25), row(4, 2, 10, 25), row(4, 3, 260), row(4, 4, 7, 30), row(8, 5, 1)]
    found = star_forecast(spark.createDataFrame(rows, SCHEMA), day(8), 2).orderBy("id", "day").collect()
    assert [(r["day"].day, r["id"]) for r in found] == [(d, i) for i in (1, 2, 3, 4) for d in (8, 9)]
    values = [r["forecast"] for r in found]
    assert values[:4] == [170, 180, 0, 0]  # the second one falls, but not below zero
    assert values[4:6] == pytest.approx([340, 360])  # seen once: grows like the first, which is as old
    assert values[6:] == [7, 7]  # nothing is known of its age


@pytest.mark.parametrize("cutoff", ["2026-10-12", "2026-11-10", "2026-11-23"])
def test_at_most_half_the_error_of_the_last_count(spark, data_root, cutoff):
    snapshots = read_table(spark, f"{data_root}/sf0.01", "repo_snapshots")
    forecast = star_forecast(snapshots, cutoff)
    daily = one_snapshot_per_day(snapshots)
    last = daily.where(F.col("snapshot_date") < cutoff).groupBy("id").agg(F.max_by("stargazers_count", "snapshot_date").alias("last"))
    assert forecast.count() == 7 * last.count() and forecast.where("forecast IS NULL OR forecast < 0 OR isnan(forecast)").count() == 0
    actual = daily.select(F.col("snapshot_date").alias("day"), "id", F.col("stargazers_count").alias("actual"))
    off = lambda c: F.avg(F.abs(F.col(c) - F.col("actual")) / F.greatest("actual", F.lit(1)))
    error, repeated = forecast.join(actual, ["day", "id"]).join(last, "id").agg(off("forecast"), off("last")).first()
    print(cutoff, error, repeated)
    assert error <= repeated / 2
