"""Approximate summaries for dashboards that tolerate a small error.

Distinct counts use HyperLogLog sketches, exact for small groups, and quantiles its
Greenwald-Khanna sketch; both merge map-side, so a hot group costs one
sketch per task rather than its rows. Frequent names are counted exactly
with a partial-then-final aggregate, which is cheaper than any sketch that
would still need a second pass to list the names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.functions.dates import epoch_ms_to_date, year_month
from jobmart.plans.star import STAR_CTES_SQL, Star
from jobmart.sources import tables

# Binary logarithm of the sketch's registers: 2^15 give a standard error below 1%.
DISTINCT_REGISTERS = 15
# Rank accuracy of the quantile sketch: error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Names at or above this share of lines are reported.
FREQUENT_SHARE = 0.01


def distinct_companies_per_industry(facts: DataFrame, registers: int = DISTINCT_REGISTERS) -> DataFrame:
    return facts.groupBy("industry").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("company_id", registers)).cast("bigint").alias("approx_companies")
    )


def salary_quantiles(facts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("med_salary", [0.5, 0.9], accuracy)
    return (
        facts.where(F.col("med_salary").isNotNull())
        .groupBy("industry", "pay_period")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("__q"))
        .select("industry", "pay_period", "n", F.col("__q")[0].alias("approx_median"), F.col("__q")[1].alias("approx_p90"))
    )


def frequent_names(postings: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """Names on at least ``share`` of the lines that carry a name, with their counts."""
    named = postings.where(F.col("company_name").isNotNull())
    counts = named.groupBy("company_name").agg(F.count(F.lit(1)).cast("bigint").alias("approx_count"))
    total = counts.select(F.sum("approx_count")).scalar()
    return counts.where(F.col("approx_count") >= total * F.lit(share))


def distinct_jobs_per_month(postings: DataFrame, registers: int = DISTINCT_REGISTERS) -> DataFrame:
    lines = postings.where(F.col("job_id").isNotNull() & F.col("listed_time").isNotNull())
    return lines.groupBy(year_month(epoch_ms_to_date("listed_time")).alias("year_month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("job_id", registers)).cast("bigint").alias("approx_jobs")
    )


def approx_distinct_companies_per_industry(spark: SparkSession, root: str) -> DataFrame:
    return distinct_companies_per_industry(Star.from_root(spark, root).facts)


def approx_salary_quantiles_by_industry(spark: SparkSession, root: str) -> DataFrame:
    return salary_quantiles(Star.from_root(spark, root).facts)


def approx_top_company_names(spark: SparkSession, root: str) -> DataFrame:
    return frequent_names(tables.read_postings(spark, root))


def approx_distinct_jobs_per_month(spark: SparkSession, root: str) -> DataFrame:
    return distinct_jobs_per_month(tables.read_postings(spark, root))


# Exact statements of what the sketches estimate, used to test the error bounds.

EXACT_DISTINCT_COMPANIES_PER_INDUSTRY_SQL = STAR_CTES_SQL + """
SELECT industry, COUNT(DISTINCT company_id) AS n FROM snapshot GROUP BY industry
"""

EXACT_SALARY_VALUES_SQL = STAR_CTES_SQL + """
SELECT industry, pay_period, list(med_salary ORDER BY med_salary) AS xs FROM snapshot
WHERE med_salary IS NOT NULL GROUP BY industry, pay_period
"""

EXACT_NAME_COUNTS_SQL = """
SELECT company_name, COUNT(*) AS n FROM postings WHERE company_name IS NOT NULL GROUP BY company_name
"""

EXACT_DISTINCT_JOBS_PER_MONTH_SQL = """
SELECT strftime(CAST(make_timestamp(CAST(floor(listed_time / 86400000) AS BIGINT) * 86400000000) AS DATE), '%Y-%m')
       AS year_month, COUNT(DISTINCT job_id) AS n
FROM postings WHERE job_id IS NOT NULL AND listed_time IS NOT NULL GROUP BY 1
"""
