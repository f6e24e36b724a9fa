"""What has to change in a copy of the keyed table to make it equal its source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.plans.ingest import REBUILT_STATE_SQL
from repopulse.schema import RECORD_FIELDS


def differences(copy: DataFrame, source: DataFrame) -> DataFrame:
    """One row per id on which two keyed tables differ: ``change`` and the source's fields.

    ``insert``: only the source has the id. ``delete``: only the copy has it; the fields
    are NULL. ``update``: both have it, but a field differs. Fields compare exactly, and
    NULL equals only NULL.
    """
    fields = RECORD_FIELDS[1:]
    old = copy.select("id", F.struct(*fields).alias("old"))
    new = source.select("id", F.struct(*fields).alias("new"))
    change = (
        F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").when(~F.col("old").eqNullSafe(F.col("new")), "update")
    )
    both = old.join(new, "id", "full").withColumn("change", change).where("change IS NOT NULL")
    return both.select("id", "change", *[F.col(f"new.{c}").alias(c) for c in fields])


# --- Reference SQL (DuckDB, over views named after the tables) ---------------

STATE_DIFFERENCES_SQL = f"""WITH source AS ({REBUILT_STATE_SQL})
SELECT coalesce(s.id, c.id) AS id, CASE WHEN c.id IS NULL THEN 'insert' WHEN s.id IS NULL THEN 'delete' ELSE 'update' END AS change,
  s.name, s.stars, s.forks, s.language, s.created_at, s.updated_at, s.url
FROM source s FULL JOIN repo_state c ON s.id = c.id
WHERE s.id IS NULL OR c.id IS NULL
   OR (s.name, s.stars, s.forks, s.language, s.created_at, s.updated_at, s.url)
      IS DISTINCT FROM (c.name, c.stars, c.forks, c.language, c.created_at, c.updated_at, c.url)"""
