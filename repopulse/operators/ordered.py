"""Order-dependent operators that stay balanced when one key dominates.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task. In the message log one repository can hold a large share of all
messages, and one topic partition can hold far more than a task can sort.
These operators split each ordered sequence into *chunks* of the offset
range instead:

1. A chunk spans ``chunk_rows`` offsets, so it holds at most that many rows of
   one topic partition, whatever the size of the log.
2. The window runs per (key, chunk), so no task receives more than one chunk
   of one key.
3. A small per-(key, chunk) summary carries each chunk's result over to the
   next chunk of the same key; it is joined back on (key, chunk).

Chunks are monotone in offset, so they respect (offset, partition) order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK_ROWS = 1_000_000


def with_offset_chunks(df: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add ``_chunk``: which stretch of ``chunk_rows`` offsets each row falls in."""
    return df.withColumn("_chunk", F.floor(F.col("offset") / F.lit(chunk_rows)))


def previous_in_order(
    df: DataFrame,
    key: str,
    value: str,
    order: list[str],
    chunk_rows: int = CHUNK_ROWS,
    out: str = "previous",
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same ``key`` in ``order``.

    ``order`` must start with ``offset``. The first row of a key gets NULL;
    ``value`` itself must not be NULL (so a NULL means "first").
    """
    chunked = with_offset_chunks(df, chunk_rows)
    local_w = Window.partitionBy(key, "_chunk").orderBy(*order)
    whole_chunk = local_w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # One Window operator computes the local lag and each chunk's last value, so
    # the carry table below reads the same shuffle (Spark reuses the exchange)
    # instead of reading and decoding the input again.
    local = (
        chunked.withColumn("_local_prev", F.lag(value).over(local_w))
        .withColumn("_chunk_last", F.last(value).over(whole_chunk))
        .withColumn("_pos", F.row_number().over(local_w))
    )
    carry = (
        local.where(F.col("_pos") == 1)
        .select(key, "_chunk", F.lag("_chunk_last").over(Window.partitionBy(key).orderBy("_chunk")).alias("_carry"))
    )
    return (
        local.join(carry, [key, "_chunk"], "left")
        .withColumn(out, F.coalesce(F.col("_local_prev"), F.col("_carry")))
        .drop("_local_prev", "_carry", "_chunk", "_chunk_last", "_pos")
    )


def max_before_in_order(
    df: DataFrame,
    key: str,
    value: str,
    chunk_rows: int = CHUNK_ROWS,
    out: str = "max_before",
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same ``key`` with a lower offset.

    Rows are ordered by ``offset`` within ``key`` (offsets are unique within a
    key, as in a topic partition). NULL for each key's first row.
    """
    chunked = with_offset_chunks(df, chunk_rows)
    ordered_w = Window.partitionBy(key, "_chunk").orderBy("offset")
    local = chunked.withColumn("_local_max", F.max(value).over(ordered_w.rowsBetween(Window.unboundedPreceding, -1)))
    # Greatest value over all earlier chunks of the key. Chunk maxima come from an
    # aggregation, so the rows are sorted once; the carry table holds one row per
    # (key, chunk).
    carry = chunked.groupBy(key, "_chunk").agg(F.max(value).alias("_chunk_max")).select(
        key,
        "_chunk",
        F.max("_chunk_max")
        .over(Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"),
    )
    return (
        local.join(carry, [key, "_chunk"], "left")
        .withColumn(out, F.greatest(F.col("_local_max"), F.col("_carry")))
        .drop("_local_max", "_carry", "_chunk")
    )


def min_after_in_order(
    df: DataFrame,
    key: str,
    value: str,
    order: list[str],
    chunk_rows: int = CHUNK_ROWS,
    out: str = "min_after",
) -> DataFrame:
    """Add ``out``: the smallest ``value`` among later rows of the same ``key`` in ``order``.

    ``order`` must start with ``offset``. NULL for each key's last row. Each chunk
    is read backwards, so that the window's frame only ever grows.
    """
    chunked = with_offset_chunks(df, chunk_rows)
    backwards = Window.partitionBy(key, "_chunk").orderBy(*[F.col(c).desc() for c in order])
    whole_chunk = backwards.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = (
        chunked.withColumn("_local_min", F.min(value).over(backwards.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("_chunk_min", F.min(value).over(whole_chunk))
        .withColumn("_pos", F.row_number().over(backwards))
    )
    later_chunks = Window.partitionBy(key).orderBy(F.desc("_chunk")).rowsBetween(Window.unboundedPreceding, -1)
    carry = local.where(F.col("_pos") == 1).select(key, "_chunk", F.min("_chunk_min").over(later_chunks).alias("_carry"))
    return (
        local.join(carry, [key, "_chunk"], "left")
        .withColumn(out, F.least("_local_min", "_carry"))
        .drop("_local_min", "_carry", "_chunk", "_chunk_min", "_pos")
    )


def running_sum_in_order(
    df: DataFrame,
    key: str,
    value: str,
    order: list[str],
    chunk_rows: int = CHUNK_ROWS,
    out: str = "running_sum",
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``key`` up to and including this one in ``order``.

    ``order`` must start with ``offset`` and tell the rows of a key apart.
    """
    chunked = with_offset_chunks(df, chunk_rows)
    local_w = Window.partitionBy(key, "_chunk").orderBy(*order)
    local = (
        chunked.withColumn("_local_sum", F.sum(value).over(local_w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_chunk_sum", F.sum(value).over(local_w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .withColumn("_pos", F.row_number().over(local_w))
    )
    earlier_chunks = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = local.where(F.col("_pos") == 1).select(key, "_chunk", F.sum("_chunk_sum").over(earlier_chunks).alias("_carry"))
    return (
        local.join(carry, [key, "_chunk"], "left")
        .withColumn(out, F.col("_local_sum") + F.coalesce("_carry", F.lit(0)))
        .drop("_local_sum", "_carry", "_chunk", "_chunk_sum", "_pos")
    )
