"""Chart datasets of the postings dashboard.

Each chart is the table a plotting library would draw; nothing is rendered.
Top-ten-industry slices come from the snapshot: the ten most frequent
industries over the whole snapshot, then their rows with a valid date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.functions.dates import year_month
from jobmart.operators.ranks import box_stats
from jobmart.operators.summaries import scaled_by_max, share_of_total, top_k_counts
from jobmart.plans.duck_sql import box_stats_sql
from jobmart.plans.star import STAR_CTES_SQL, Star
from jobmart.session import cut_lineage

TOP_INDUSTRIES_K = 10


def top_industries(facts: DataFrame, k: int = TOP_INDUSTRIES_K) -> DataFrame:
    """(rank, industry, n_jobs): the k industries with most snapshot rows."""
    return top_k_counts(facts, "industry", k, count_name="n_jobs", rank_name="rank")


def top_industry_rows(facts: DataFrame, k: int = TOP_INDUSTRIES_K) -> DataFrame:
    """Snapshot rows of the top-k industries with a valid date, plus the month label
    and the apply rate scaled by its maximum over these rows.

    The top-k table has at most k rows, so it is broadcast to a semi join.
    The snapshot is read three times (counts, rows, maximum), so it is
    materialised once first.
    """
    facts = cut_lineage(facts)
    top = top_industries(facts, k).select("industry")
    kept = facts.join(F.broadcast(top), "industry", "left_semi").where(F.col("Date").isNotNull())
    kept = kept.select(*facts.columns)
    return kept.select(
        "*",
        year_month("Date").alias("year_month"),
        scaled_by_max(kept, "apply_rate").alias("normalized_apply_rate"),
    )


def views_vs_applies(rows: DataFrame) -> DataFrame:
    return rows.select("job_id", "industry", "views", "applies")


def salary_box(rows: DataFrame) -> DataFrame:
    return box_stats(rows, ["industry"], "med_salary")


def company_size_share(facts: DataFrame) -> DataFrame:
    return share_of_total(facts, ["company_size"])


def application_type_share(rows: DataFrame) -> DataFrame:
    return share_of_total(rows, ["application_type"])


def top_industries_job(spark: SparkSession, root: str) -> DataFrame:
    return top_industries(Star.from_root(spark, root).facts)


def top_industry_postings(spark: SparkSession, root: str) -> DataFrame:
    return top_industry_rows(Star.from_root(spark, root).fact_snapshot)


def chart_views_vs_applies(spark: SparkSession, root: str) -> DataFrame:
    return views_vs_applies(top_industry_rows(Star.from_root(spark, root).facts))


def chart_salary_box(spark: SparkSession, root: str) -> DataFrame:
    return salary_box(top_industry_rows(Star.from_root(spark, root).facts))


def chart_company_size_share(spark: SparkSession, root: str) -> DataFrame:
    return company_size_share(Star.from_root(spark, root).facts)


def chart_application_type_share(spark: SparkSession, root: str) -> DataFrame:
    return application_type_share(top_industry_rows(Star.from_root(spark, root).facts))


CHART_DATASETS = {
    "top_industry_postings": lambda rows, facts: rows,
    "chart_views_vs_applies": lambda rows, facts: views_vs_applies(rows),
    "chart_salary_box": lambda rows, facts: salary_box(rows),
    "chart_company_size_share": lambda rows, facts: company_size_share(facts),
    "chart_application_type_share": lambda rows, facts: application_type_share(rows),
}


def write_chart_datasets(snapshot: DataFrame, out_dir: str) -> DataFrame:
    """Write the five chart datasets under ``out_dir/<name>`` and return
    (dataset_name, n_rows) read back from what was written."""
    spark = snapshot.sparkSession
    rows_path = f"{out_dir}/top_industry_postings"
    top_industry_rows(snapshot).write.mode("overwrite").parquet(rows_path)
    rows = spark.read.parquet(rows_path)
    out = None
    for name, build in CHART_DATASETS.items():
        path = f"{out_dir}/{name}"
        if name != "top_industry_postings":
            build(rows, snapshot).write.mode("overwrite").parquet(path)
        n = spark.read.parquet(path).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
        part = n.select(F.lit(name).alias("dataset_name"), "n_rows")
        out = part if out is None else out.unionByName(part)
    return out


# -- DuckDB statements of the chart datasets, used to test the Spark plans -------------

TOP_ROWS_CTES_SQL = STAR_CTES_SQL + """,
top AS (
  SELECT industry, COUNT(*) AS n_jobs FROM snapshot WHERE industry IS NOT NULL
  GROUP BY industry ORDER BY n_jobs DESC, industry LIMIT 10
),
kept AS (
  SELECT * FROM snapshot WHERE industry IN (SELECT industry FROM top) AND "Date" IS NOT NULL
),
top_rows AS (
  SELECT *, strftime("Date", '%Y-%m') AS year_month,
         apply_rate / NULLIF((SELECT MAX(apply_rate) FROM kept), 0) AS normalized_apply_rate
  FROM kept
)
"""

TOP_INDUSTRIES_SQL = STAR_CTES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY n_jobs DESC, industry) AS INTEGER) AS rank, industry, n_jobs
FROM (SELECT industry, COUNT(*) AS n_jobs FROM snapshot WHERE industry IS NOT NULL
      GROUP BY industry ORDER BY n_jobs DESC, industry LIMIT 10)
"""

TOP_INDUSTRY_POSTINGS_SQL = TOP_ROWS_CTES_SQL + "SELECT * FROM top_rows"

VIEWS_VS_APPLIES_SQL = TOP_ROWS_CTES_SQL + "SELECT job_id, industry, views, applies FROM top_rows"

COMPANY_SIZE_SHARE_SQL = STAR_CTES_SQL + """
SELECT company_size, COUNT(*) AS n, COUNT(*) / (SELECT COUNT(*) FROM snapshot) AS share
FROM snapshot GROUP BY company_size
"""

APPLICATION_TYPE_SHARE_SQL = TOP_ROWS_CTES_SQL + """
SELECT application_type, COUNT(*) AS n, COUNT(*) / (SELECT COUNT(*) FROM top_rows) AS share
FROM top_rows GROUP BY application_type
"""


SALARY_BOX_SQL = TOP_ROWS_CTES_SQL + box_stats_sql("top_rows", ["industry"], "med_salary")
