"""Row filters of the producer and the reports."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.functions.dates import as_date, creation_date, date_cutoff, day_start


def popular_and_new(catalog: DataFrame, as_of=None, min_stars: int = 500, days: int = 30) -> DataFrame:
    """Catalog rows with more than ``min_stars`` stars created after the cutoff day.

    Both bounds are strict: the creation date must be after ``as_of - days``,
    so ages up to ``days - 1`` pass, as do creation dates after ``as_of``.
    With a fixed ``as_of`` the date bound is written as a timestamp
    comparison, which the Parquet scan can use.
    """
    stars = F.col("stargazers_count") > F.lit(min_stars)
    if as_of is None or isinstance(as_of, Column):
        created = F.to_date("created_at") > F.date_sub(date_cutoff(as_of), days)
    else:
        first_day = as_date(as_of) - dt.timedelta(days=days - 1)
        created = F.col("created_at") >= day_start(first_day)
    return catalog.where(stars & created)


def new_on_snapshot_day(snapshots: DataFrame, min_stars: int = 500, days: int = 30) -> DataFrame:
    """Snapshot rows that are popular and new on their own snapshot day."""
    created = F.to_date("created_at") > F.date_sub(F.col("snapshot_date"), days)
    return snapshots.where((F.col("stargazers_count") > F.lit(min_stars)) & created)


def with_creation_age(records: DataFrame, as_of=None) -> DataFrame:
    """Add ``created_date`` (from the text's leading date) and ``age_days``."""
    cutoff = date_cutoff(as_of)
    return records.withColumn("created_date", creation_date(F.col("created_at"))).withColumn(
        "age_days", F.datediff(cutoff, F.col("created_date")).cast("int")
    )


def recent(records: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Records created on or after ``as_of - days``; future dates pass, NULL dates drop.

    The bound is written as ``created_date >= as_of - days`` rather than as an
    age comparison, so it stays a plain range predicate.
    """
    cutoff = date_cutoff(as_of)
    return with_creation_age(records, as_of).where(F.col("created_date") >= F.date_sub(cutoff, days))
