"""Load the warehouse from CSV files: landing files at any depth and the two lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobmart import schemas
from jobmart.plans.star import Star, type_postings
from jobmart.sources.csv_files import path_below, read_csv_files, read_csv_landing, read_csv_typed
from jobmart.sources.listing import csv_tables, list_files

LOOKUPS = {"companies": schemas.COMPANIES, "company_industries": schemas.COMPANY_INDUSTRIES}


def find_lookups(spark: SparkSession, folder: str) -> dict[str, str]:
    """Paths of the two lookup files, at any depth under ``folder``."""
    found = csv_tables(list_files(spark, folder)).where(F.col("table_name").isin(list(LOOKUPS)))
    paths = {r.table_name: r.path for r in found.collect()}  # two rows at most
    if missing := LOOKUPS.keys() - paths.keys():
        raise FileNotFoundError(f"no CSV file for {sorted(missing)} under {folder}")
    return paths


def read_lookups(spark: SparkSession, folder: str, paths: dict[str, str] | None = None) -> list[DataFrame]:
    """Companies and their industries from the lookup files under ``folder``, or at the given paths."""
    paths = paths or find_lookups(spark, folder)
    return [read_csv_typed(spark, paths[x], schema) for x, schema in LOOKUPS.items()]


def read_posting_files(spark: SparkSession, folder: str, name: str = "postings.csv") -> DataFrame:
    """Typed posting lines of all CSV files called ``name`` under ``folder``, each read by its own header.

    ``src_file`` is the file's path below ``folder``; ``src_row`` is a column of the files.
    """
    given = StructType([f for f in schemas.POSTINGS_RAW.fields if f.name not in ("src_file", "ingested_at")])
    keep = {"src_file": path_below(folder), "ingested_at": F.lit(None).cast("timestamp")}
    lines = type_postings(read_csv_files(spark, folder, given, name, keep=keep))
    return lines.select("src_row", "src_file", *(x for x in lines.columns if x not in ("src_row", "src_file", "ingested_at")))


def star_from_csv(
    spark: SparkSession, folder: str, lookups: dict[str, str] | None = None, name: str = "postings.csv"
) -> Star:
    """The star over all landing files called ``name`` under ``folder`` and the lookups at the given paths."""
    tables = read_lookups(spark, folder, lookups)
    return Star(read_csv_landing(spark, folder, name), *tables)
