"""CSV exports of the star: the denormalised snapshot and the dimensions,
and the dashboard refresh that reads the snapshot export back.

Exports go to folders of part files (one per task), written with a header
and exact text. Reading an export back uses the declared schema by column
name; only the empty field is taken as missing, so text such as ``NA`` in a
company name survives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart import schemas
from jobmart.plans.charts import TOP_ROWS_CTES_SQL, write_chart_datasets
from jobmart.plans.star import STAR_CTES_SQL, Star, date_rows, salary_rows
from jobmart.session import new_run_dir
from jobmart.sources.csv_files import EMPTY_IS_NULL, read_csv_typed, write_csv

SNAPSHOT_FOLDER = "fact_table_snapshot"
DIMENSION_FOLDERS = ("DimCompany", "DimSalaries", "DimDates")


def export_snapshot(snapshot: DataFrame, path: str) -> None:
    write_csv(snapshot, path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The snapshot export read back with the 27-column schema.

    A date that is not a calendar date (such as 2024-02-30) reads as null.
    """
    return read_csv_typed(spark, path, schemas.SNAPSHOT, EMPTY_IS_NULL)


def export_dimensions(star: Star, out_dir: str) -> DataFrame:
    """Write DimCompany, DimSalaries and DimDates to their own CSV folders.

    The joined rows are materialised once, since all three dimensions are
    projections of them. Returns (table_name, rows_written), counted from
    the written files.
    """
    spark = star.postings.sparkSession
    star.with_stored_keys()
    dims = {
        "DimCompany": star.company_rows(keyed=False),
        "DimSalaries": salary_rows(star.enriched),
        "DimDates": date_rows(star.enriched),
    }
    out = None
    for name, df in dims.items():
        path = f"{out_dir}/{name}"
        write_csv(df, path)
        n = read_csv_typed(spark, path, schemas.STAR_TABLES[name], EMPTY_IS_NULL).agg(
            F.count(F.lit(1)).cast("bigint").alias("rows_written")
        )
        part = n.select(F.lit(name).alias("table_name"), "rows_written")
        out = part if out is None else out.unionByName(part)
    return out


def export_fact_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Export the snapshot built from the inputs as CSV and return it read back."""
    path = f"{new_run_dir(spark, 'export')}/{SNAPSHOT_FOLDER}"
    export_snapshot(Star.from_root(spark, root).fact_snapshot, path)
    return read_snapshot(spark, path)


def export_dimension_csv(spark: SparkSession, root: str) -> DataFrame:
    return export_dimensions(Star.from_root(spark, root), new_run_dir(spark, "dimensions"))


def dashboard_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Export the snapshot, read the export back and write the five chart datasets."""
    run = new_run_dir(spark, "dashboard")
    path = f"{run}/{SNAPSHOT_FOLDER}"
    export_snapshot(Star.from_root(spark, root).fact_snapshot, path)
    return write_chart_datasets(read_snapshot(spark, path), f"{run}/charts")


EXPORT_FACT_SNAPSHOT_SQL = STAR_CTES_SQL + "SELECT * FROM snapshot"

EXPORT_DIMENSION_CSV_SQL = STAR_CTES_SQL + """
SELECT 'DimCompany' AS table_name, (SELECT COUNT(*) FROM dim_company) AS rows_written
UNION ALL SELECT 'DimSalaries', (SELECT COUNT(*) FROM dim_salaries)
UNION ALL SELECT 'DimDates', (SELECT COUNT(*) FROM dim_dates)
"""

DASHBOARD_DATASETS_SQL = TOP_ROWS_CTES_SQL + """
SELECT 'top_industry_postings' AS dataset_name, (SELECT COUNT(*) FROM top_rows) AS n_rows
UNION ALL SELECT 'chart_views_vs_applies', (SELECT COUNT(*) FROM top_rows)
UNION ALL SELECT 'chart_salary_box',
  (SELECT COUNT(DISTINCT industry) FROM top_rows WHERE med_salary IS NOT NULL)
UNION ALL SELECT 'chart_company_size_share',
  (SELECT COUNT(DISTINCT company_size) + MAX(CASE WHEN company_size IS NULL THEN 1 ELSE 0 END) FROM snapshot)
UNION ALL SELECT 'chart_application_type_share',
  (SELECT COUNT(DISTINCT application_type) + MAX(CASE WHEN application_type IS NULL THEN 1 ELSE 0 END) FROM top_rows)
"""
