"""Star counts for the coming days, from the catalog snapshots so far.

A repository gains stars at a rate of its own, which a line through its known counts
gives. One that was seen on a single day has no line yet; it is taken to grow, for its
size, like other repositories of about its age.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.functions.dates import as_date
from repopulse.operators.latest import one_snapshot_per_day


def star_forecast(snapshots: DataFrame, cutoff, days: int = 7) -> DataFrame:
    """Expected stars of every known repository on ``days`` days from ``cutoff`` on.

    Only snapshots dated before ``cutoff`` count. Forecasts are never negative.
    """
    cutoff = F.lit(as_date(cutoff))
    known = one_snapshot_per_day(snapshots.where(F.col("snapshot_date") < cutoff))
    day = F.datediff("snapshot_date", F.lit("1970-01-01").cast("date")).alias("day")
    lines = (
        known.select("id", day, F.col("stargazers_count").alias("stars"), F.to_date("created_at").alias("created"), "snapshot_date")
        .groupBy("id")
        .agg(
            F.count("*").alias("n"), F.regr_slope("stars", "day").alias("slope"),
            F.max(F.struct("day", "stars", "created", "snapshot_date")).alias("last"),
        )
        .select("id", "n", "slope", "last.*")
    )
    # Ages in powers of two: some twenty groups, whatever the number of repositories.
    age = F.floor(F.log2(F.greatest(F.lit(1), F.datediff("snapshot_date", "created")))).cast("int")
    lines = lines.withColumn("age", age)
    growth = F.percentile_approx(F.col("slope") / F.greatest("stars", F.lit(1)), 0.5)
    typical = lines.where("n > 1").groupBy("age").agg(growth.alias("growth"))
    rate = F.when(F.col("n") > 1, F.col("slope")).otherwise(F.coalesce(F.col("growth") * F.col("stars"), F.lit(0.0)))
    ahead = F.explode(F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda i: F.date_add(cutoff, i))).alias("on_day")
    forecast = F.greatest(F.lit(0.0), F.col("stars") + F.col("rate") * F.datediff("on_day", "snapshot_date"))
    return (
        lines.join(F.broadcast(typical), "age", "left")
        .select("id", "stars", "snapshot_date", rate.alias("rate"), ahead)
        .select(F.col("on_day").alias("day"), "id", forecast.cast("double").alias("forecast"))
    )
