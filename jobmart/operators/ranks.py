"""Exact order statistics per group without sorting a group in one task.

``value_ranks`` first collapses equal values (map-side), then cuts all distinct
values, in order of group and value, into ranges of about ``VALUES_PER_RANGE``.
Running counts are taken inside each (group, range) and offset by the sizes of
the group's ranges below it, which gives every distinct value its exact rank
interval ``[rank_lo, rank_hi]`` among the group's non-null values. The ranges
grow in number with the values, not in size, so a group holding a third of all
rows is spread over as many tasks as it needs, and a value repeated a million
times is one row.

On top of it:

* ``hazen_quantiles`` - the quantile at 1-based position h = n*p + 0.5,
  clamped to [1, n], interpolating linearly between neighbours (the
  convention of box plots; p = 0.5 gives the ordinary median).
* ``box_stats`` - quartiles, whiskers at the furthest values within 1.5 IQR
  of the box, and the number of values beyond them.
* ``rank_of_values`` - the rank of each row's value (1 + number of smaller
  values) and the group size, for percentile ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmart.operators.joins import join_null_safe
from jobmart.session import cut_lineage

VALUES_PER_RANGE = 1_000_000


def value_ranks(df: DataFrame, groups: Sequence[str], value: str, n_buckets: int | None = None) -> DataFrame:
    """Distinct (groups..., value) with cnt, rank_lo, rank_hi and the group size n.

    Null values are left out; null group keys form their own group. ``n_buckets``
    sets the number of ranges, which otherwise follows from that of distinct values.
    """
    groups = list(groups)
    if not groups:
        raise ValueError("value_ranks needs at least one group column; add a constant one")
    # The distinct values are read by several branches below; materialising
    # them once keeps the input's plan from being re-run in each branch.
    vals = cut_lineage(
        df.where(F.col(value).isNotNull())
        .groupBy(*groups, value)
        .agg(F.count(F.lit(1)).cast("bigint").alias("cnt"))
    )
    ranges = n_buckets or -(-vals.count() // VALUES_PER_RANGE)
    if ranges > 1:  # written, as another run might cut the ranges elsewhere
        placed = cut_lineage(vals.repartitionByRange(ranges, *groups, value).withColumn("__bucket", F.spark_partition_id()))
    else:
        placed = vals.withColumn("__bucket", F.lit(0))
    in_bucket = (
        Window.partitionBy(*groups, "__bucket")
        .orderBy(F.col(value).asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    placed = placed.withColumn("__cum", F.sum("cnt").over(in_bucket))
    sizes = placed.groupBy(*groups, "__bucket").agg(F.sum("cnt").alias("__bsize"))
    below = Window.partitionBy(*groups).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *groups,
        "__bucket",
        F.coalesce(F.sum("__bsize").over(below), F.lit(0)).alias("__off"),
        F.sum("__bsize").over(Window.partitionBy(*groups)).cast("bigint").alias("n"),
    )
    ranked = join_null_safe(placed, offsets, [*groups, "__bucket"])
    rank_hi = (F.col("__off") + F.col("__cum")).cast("bigint")
    return cut_lineage(ranked.select(
        *groups,
        value,
        "cnt",
        (rank_hi - F.col("cnt") + 1).alias("rank_lo"),
        rank_hi.alias("rank_hi"),
        "n",
    ))


def _position(n, p: float):
    """1-based position h = n*p + 0.5 clamped to [1, n]."""
    return F.least(F.greatest(n * F.lit(p) + F.lit(0.5), F.lit(1.0)), n.cast("double"))


def hazen_quantiles(
    ranks: DataFrame, groups: Sequence[str], value: str, probs: dict[str, float]
) -> DataFrame:
    """One row per group with n and one column per named probability."""
    groups = list(groups)
    stats = ranks.groupBy(*groups).agg(F.max("n").alias("n"))
    targets = []
    for name, p in probs.items():
        h = _position(F.col("n"), p)
        lo = F.floor(h).cast("bigint")
        hi = F.least(lo + 1, F.col("n"))
        frac = h - F.floor(h)
        targets.append(F.struct(F.lit(name).alias("q"), lo.alias("pos"), F.lit("lo").alias("side"), frac.alias("frac")))
        targets.append(F.struct(F.lit(name).alias("q"), hi.alias("pos"), F.lit("hi").alias("side"), frac.alias("frac")))
    wanted = stats.select(*groups, "n", F.explode(F.array(*targets)).alias("t")).select(
        *groups, "n", "t.*"
    )
    r = ranks.select(*groups, value, "rank_lo", "rank_hi")
    # Equi-join on the group keys, then keep the distinct value whose rank
    # interval covers the wanted position: a hash join with a range filter.
    renamed = r
    for g in groups:
        renamed = renamed.withColumnRenamed(g, f"__r_{g}")
    cond = wanted[groups[0]].eqNullSafe(renamed[f"__r_{groups[0]}"])
    for g in groups[1:]:
        cond = cond & wanted[g].eqNullSafe(renamed[f"__r_{g}"])
    cond = cond & (renamed["rank_lo"] <= wanted["pos"]) & (wanted["pos"] <= renamed["rank_hi"])
    hit = wanted.join(renamed, cond, "inner").drop(*[f"__r_{g}" for g in groups])
    aggs = [F.max("n").alias("n")]
    for name in probs:
        x_lo = F.max(F.when((F.col("q") == name) & (F.col("side") == "lo"), F.col(value)))
        x_hi = F.max(F.when((F.col("q") == name) & (F.col("side") == "hi"), F.col(value)))
        frac = F.max(F.when(F.col("q") == name, F.col("frac")))
        aggs.append((x_lo + frac * (x_hi - x_lo)).alias(name))
    return hit.groupBy(*groups).agg(*aggs)


def box_stats(
    df: DataFrame, groups: Sequence[str], value: str, n_buckets: int | None = None
) -> DataFrame:
    """(groups..., n, q1, median, q3, lower_whisker, upper_whisker, n_outliers).

    Groups without a non-null value give no row.
    """
    groups = list(groups)
    ranks = value_ranks(df, groups, value, n_buckets)
    q = hazen_quantiles(ranks, groups, value, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.withColumns(
        {
            "__lf": F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1")),
            "__uf": F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1")),
        }
    )
    fences = q.select(*groups, "__lf", "__uf")
    v = F.col(value)
    # A value below the lowest value inside the fence is below the fence itself,
    # so outliers are counted against the fences in the same pass.
    edges = join_null_safe(ranks, fences, groups)
    agg = [
        F.min(F.when(v >= F.col("__lf"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("__uf"), v)).alias("upper_whisker"),
        F.sum(F.when((v < F.col("__lf")) | (v > F.col("__uf")), F.col("cnt")).otherwise(0))
        .cast("bigint")
        .alias("n_outliers"),
    ]
    whiskers = edges.groupBy(*groups).agg(*agg)
    joined = join_null_safe(q, whiskers, groups)
    return joined.select(
        *groups,
        F.col("n").cast("bigint").alias("n"),
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        "n_outliers",
    )


def rank_of_values(
    df: DataFrame, groups: Sequence[str], value: str, n_buckets: int | None = None
) -> DataFrame:
    """``df`` rows with a non-null value, plus ``value_rank`` (1 + smaller values) and ``group_n``."""
    ranks = value_ranks(df, groups, value, n_buckets).select(
        *groups, value, F.col("rank_lo").alias("value_rank"), F.col("n").alias("group_n")
    )
    return join_null_safe(df.where(F.col(value).isNotNull()), ranks, [*groups, value])
