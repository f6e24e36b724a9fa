"""Top-k, overall and per group.

Global top-k is ``orderBy`` + ``limit`` (planned as TakeOrderedAndProject,
no full sort). Per-group top-k compares ``row_number`` with a literal, which
Spark plans with a WindowGroupLimit before the shuffle, so each task ships at
most k rows per group however skewed the groups are.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, with a 1-based rank column if named."""
    limited = df.orderBy(*order).limit(k)
    if rank_col is None:
        return limited
    # Only k rows reach this window.
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, ranked 1..k."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def language_report_order() -> list[Column]:
    """Report order: most repositories first, then language by UTF-8 bytes (NULL first)."""
    return [F.col("repo_count").desc(), F.col("language").asc_nulls_first()]
