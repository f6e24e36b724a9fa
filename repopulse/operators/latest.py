"""Keep the latest version of each key (the upsert of a keyed table).

Implemented as an aggregation (``max_by`` over a struct), not a window:
partial aggregation collapses each key to one row per task before the
shuffle, so a repository holding a large share of all messages never lands
whole in one task. The result does not depend on input order, works on
streaming input, and is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.schema import ARRIVAL_ORDER


def latest_per_key(
    df: DataFrame,
    key: str | list[str] = "id",
    order: list[str] | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """One row per key: the row that is greatest in ``order`` (arrival order by default).

    ``columns`` are the value columns returned (all non-key, non-order columns
    by default). Rows whose key is NULL are dropped: a keyed table cannot hold them.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = list(order or ARRIVAL_ORDER)
    if columns is None:
        columns = [c for c in df.columns if c not in keys and c not in order]
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return (
        df.where(cond)
        .groupBy(*keys)
        .agg(F.max_by(F.struct(*columns), F.struct(*order)).alias("_latest"))
        .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in columns])
    )


# Tie-break order for catalog snapshot versions of one (day, id): latest update,
# then most stars, most forks, then the greatest text values (NULL lowest).
SNAPSHOT_VERSION_ORDER = [
    "updated_at",
    "stargazers_count",
    "forks_count",
    "language",
    "full_name",
    "created_at",
    "html_url",
]


def one_snapshot_per_day(snapshots: DataFrame) -> DataFrame:
    """One catalog snapshot row per (snapshot_date, id); exact repeats collapse.

    Among the versions of one pair the latest ``updated_at`` wins, then the
    highest star count, then the rest of ``SNAPSHOT_VERSION_ORDER``.
    """
    values = ["full_name", "stargazers_count", "forks_count", "language", "created_at", "updated_at", "html_url"]
    return (
        snapshots.groupBy("snapshot_date", "id")
        .agg(F.max(F.struct(*SNAPSHOT_VERSION_ORDER)).alias("_best"))
        .select("snapshot_date", "id", *[F.col(f"_best.{c}").alias(c) for c in values])
    )
