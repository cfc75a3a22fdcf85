"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null (SQL ``<=>``).

    Group keys of reports may be null (a null industry is a group), so joins
    between a group table and its rows must treat null as a value. Spark plans
    ``<=>`` keys as ordinary hash keys. The right side's copies of the keys
    are dropped.
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    if not keys:
        raise ValueError("join_null_safe needs at least one key")
    cond = reduce(
        lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    )
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])

