"""Order-dependent operators: first row per key and dense row numbers.

Spark rows carry no order, so callers pass the ordering columns explicitly.
Neither operator collects a group into one task or moves data through the
driver:

* ``first_per_key`` is ``row_number() = 1`` over a key window. Spark plans it
  with a partial ``WindowGroupLimit`` before the shuffle, so each map task
  forwards at most one row per key and a hot key costs one row per task.
* ``dense_row_numbers`` numbers rows 1..N in a global order without the
  single-partition window that ``row_number().over(Window.orderBy(...))``
  implies. Rows are numbered inside value-defined buckets (contiguous ranges
  of the order), and each bucket's offset is the running total of the sizes
  of the buckets before it, taken over periods of buckets and then within each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, for each key, the row that sorts first by ``order``.

    Rows whose key is null form one group, like any other key value.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "__first_rn"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of each key by ``order``, numbered 1..n in ``rank_col``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def dense_row_numbers(
    df: DataFrame,
    bucket: Sequence[Column],
    order_in_bucket: Sequence[Column],
    name: str = "row_key",
    period: Column | None = None,
) -> DataFrame:
    """Number all rows 1..N in ascending (bucket, order_in_bucket) order.

    ``bucket`` must be columns whose ascending order is the leading part of
    the global order, so that every bucket value covers a contiguous range of
    it; a null among them fails the job, as its place would be unknown; ``order_in_bucket`` orders rows inside a bucket. A bucket's
    size bounds the work of one window task, so callers choose buckets with a
    bounded number of rows (for example a file and a range of line numbers).

    ``period`` groups buckets that follow each other, such as those of a day: it
    never falls along the global order. Running totals are then taken over periods
    and within each, so no task orders all buckets. Without it one task does, which is
    cheap while there are few of them. Spark's adaptive execution broadcasts the table of buckets
    back when its measured size is under the broadcast threshold and falls back to a
    shuffle join otherwise.
    """
    names = [f"__b{i}" for i in range(len(bucket))]
    unknown = F.raise_error(F.lit("a row without a place in the source order cannot be numbered"))
    span = F.lit(0) if period is None else period
    keyed = df.select("*", *[F.coalesce(c, unknown).alias(n) for c, n in zip(bucket, names)], span.alias("__span"))
    sizes = keyed.groupBy("__span", *names).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy("__span").orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("__n").over(before), F.lit(0))
    if period is not None:
        earlier = Window.orderBy("__span").rowsBetween(Window.unboundedPreceding, -1)
        spans = sizes.groupBy("__span").agg(F.sum("__n").alias("__total"))
        spans = spans.select("__span", F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__start"))
        sizes, offset = sizes.join(spans, "__span"), offset + F.col("__start")
    offsets = sizes.select(*names, offset.cast("bigint").alias("__offset"))
    in_bucket = Window.partitionBy(*names).orderBy(*order_in_bucket)
    numbered = keyed.withColumn("__rn", F.row_number().over(in_bucket))
    out = numbered.join(offsets, names, "inner")
    return out.select(
        (F.col("__offset") + F.col("__rn")).cast("bigint").alias(name), *df.columns
    )
