"""Small summary operators: shares of a total, top-k values, scaling by the maximum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def share_of_total(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys..., n, share): rows per key value (null is a value) and their share of all rows.

    The total is a scalar subquery over the per-key counts, which Spark
    evaluates once and inlines (reusing the counts' shuffle), so no window
    over all groups and no join to a one-row table is needed.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return counts.select(*keys, "n", (F.col("n") / total).alias("share"))


def top_k_counts(
    df: DataFrame, key: str, k: int, count_name: str = "n", rank_name: str = "rank"
) -> DataFrame:
    """The k most frequent non-null values of ``key``, ties broken by the value ascending.

    Counting is a partial-then-final aggregate; the top k is taken with
    Spark's map-side ``TakeOrderedAndProject``, so only k rows per task reach
    the final step. A tie at place k does not extend the list.
    """
    top = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).cast("bigint").alias(count_name))
        .orderBy(F.col(count_name).desc(), F.col(key).asc())
        .limit(k)
    )
    # At most k rows: numbering them in one task is bounded work.
    w = Window.orderBy(F.col(count_name).desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias(rank_name), key, count_name)


def scaled_by_max(df: DataFrame, value: str) -> Column:
    """``value`` divided by the largest non-null ``value`` of ``df``; null when that is 0 or null."""
    peak = df.select(F.max(value)).scalar()
    return F.try_divide(F.col(value), peak)
