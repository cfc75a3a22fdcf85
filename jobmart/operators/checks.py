"""Key checks for tables that the storage layer cannot constrain.

Parquet tables carry no primary or foreign keys, so the load checks them
with queries before it writes anything.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys that one task counts. It holds them all in memory, as most occur once.
KEYS_PER_TASK = 250_000


def duplicate_keys(df: DataFrame, table_name: str, key: str, rows: int | None = None) -> DataFrame:
    """(table_name, key_value, n_rows) for repeated keys, plus one row for null keys.

    ``rows`` is the table's number of rows, if known, or a number above it. Keys
    are then dealt to as many tasks as that takes, so a task's memory doesn't grow with the table.
    """
    keys = df.select(F.col(key).alias("key_value"))
    if rows is not None:
        keys = keys.repartition(rows // KEYS_PER_TASK + 1, "key_value")
    return (
        keys.groupBy("key_value")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
        .where((F.col("n_rows") > 1) | F.col("key_value").isNull())
        .select(F.lit(table_name).alias("table_name"), F.col("key_value").cast("bigint"), "n_rows")
    )


def primary_key_violations(tables: Mapping[str, tuple[DataFrame, str]], rows: int | None = None) -> DataFrame:
    """Duplicate or null keys of several tables, given as name -> (frame, key); ``rows`` is as in ``duplicate_keys``."""
    out = None
    for name, (df, key) in tables.items():
        part = duplicate_keys(df, name, key, rows)
        out = part if out is None else out.unionByName(part)
    return out


def orphan_keys(fact: DataFrame, fk: str, dim: DataFrame, dim_key: str, id_col: str = "job_id") -> DataFrame:
    """(fk_column, job_id, key_value) for fact rows whose non-null key has no dimension row."""
    keys = dim.select(F.col(dim_key).alias("__k")).distinct()
    return (
        fact.where(F.col(fk).isNotNull())
        .join(keys, F.col(fk) == F.col("__k"), "left_anti")
        .select(F.lit(fk).alias("fk_column"), F.col(id_col).alias("job_id"), F.col(fk).cast("bigint").alias("key_value"))
    )


def foreign_key_violations(fact: DataFrame, refs: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Orphans of several fact columns, given as column -> (dimension frame, dimension key)."""
    out = None
    for fk, (dim, key) in refs.items():
        part = orphan_keys(fact, fk, dim, key)
        out = part if out is None else out.unionByName(part)
    return out
