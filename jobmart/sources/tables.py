"""Read the input tables with declared schemas.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Declaring the
schema keeps types fixed whatever the files say and lets the reader skip the
columns the warehouse never uses (titles, URLs, descriptions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobmart import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_postings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "postings", schemas.POSTINGS_RAW)


def read_companies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "companies", schemas.COMPANIES)


def read_company_industries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "company_industries", schemas.COMPANY_INDUSTRIES)


def read_dataset_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dataset_files", schemas.DATASET_FILES)


def read_etl_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "etl_log", schemas.ETL_LOG)
