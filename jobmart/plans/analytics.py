"""Analyses over the denormalised snapshot: engagement, salaries, trends, ranks.

All read the key-free snapshot (one row per loaded job with its company,
salary and date attributes). Group keys compare text exactly and treat null
as a value of its own. Grouped aggregates are partial-then-final, so a hot
key is combined map-side; per-group orderings use bounded windows (top-n
with a map-side limit, or the rank operator that splits large groups).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobmart.functions.counts import pooled_rate
from jobmart.functions.dates import epoch_millis, epoch_ms_to_date, year_month
from jobmart.operators.joins import join_null_safe
from jobmart.operators.ordering import top_n_per_key
from jobmart.operators.ranks import box_stats, hazen_quantiles, rank_of_values, value_ranks
from jobmart.plans.duck_sql import box_stats_sql, hazen_sql
from jobmart.plans.star import STAR_CTES_SQL, Star, source_order
from jobmart.session import cut_lineage

APPLICATION_TYPES = {
    # Named application types get their own column; all else is n_other.
    "n_offsite": "Offsite",
    "n_onsite": "Onsite",
    "n_quickapply": "QuickApply",
    "n_email": "Email",
}


def _n() -> F.Column:
    return F.count(F.lit(1)).cast("bigint")


def _sum(c: str) -> F.Column:
    return F.sum(c).cast("bigint")


def _is_remote() -> F.Column:
    return F.coalesce(F.col("remote_allowed") == 1, F.lit(False))


# -- DataFrame -> DataFrame ------------------------------------------------------


def engagement_by_company_id(facts: DataFrame) -> DataFrame:
    return facts.groupBy("company_id", "company_name").agg(
        _n().alias("n_jobs"),
        _sum("views").alias("total_views"),
        _sum("applies").alias("total_applications"),
    ).withColumn("pooled_apply_rate", pooled_rate("total_applications", "total_views"))


def volume_by_month(facts: DataFrame) -> DataFrame:
    return facts.groupBy(year_month("Date").alias("year_month")).agg(
        _n().alias("n_jobs"),
        _sum("views").alias("total_views"),
        _sum("applies").alias("total_applications"),
        F.countDistinct("company_id").cast("bigint").alias("n_companies"),
    )


def remote_share_by(facts: DataFrame, key: F.Column) -> DataFrame:
    return (
        facts.groupBy(key)
        .agg(_n().alias("n_jobs"), F.sum(_is_remote().cast("bigint")).cast("bigint").alias("n_remote"))
        .withColumn("remote_share", F.col("n_remote") / F.col("n_jobs"))
    )


def apply_rate_by_work_type(facts: DataFrame) -> DataFrame:
    return facts.groupBy("formatted_work_type").agg(
        _n().alias("n_jobs"),
        F.count("apply_rate").cast("bigint").alias("n_rated"),
        F.avg("apply_rate").alias("avg_apply_rate"),
    )


def salary_by_unit(facts: DataFrame) -> DataFrame:
    return facts.groupBy("pay_period", "currency").agg(
        _n().alias("n_jobs"),
        F.avg("min_salary").alias("avg_min_salary"),
        F.avg("med_salary").alias("avg_med_salary"),
        F.avg("max_salary").alias("avg_max_salary"),
    )


def top_companies(facts: DataFrame, k: int = 10) -> DataFrame:
    """The k companies with most jobs (ties by company_id); map-side top-k."""
    per = facts.groupBy("company_id", "company_name").agg(
        _n().alias("n_jobs"), _sum("views").alias("total_views")
    )
    top = per.orderBy(F.col("n_jobs").desc(), F.col("company_id").asc()).limit(k)
    # At most k rows reach this window.
    w = Window.orderBy(F.col("n_jobs").desc(), F.col("company_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "company_id",
        "company_name",
        "n_jobs",
        "total_views",
    )


def most_viewed_per_industry(facts: DataFrame, n: int = 3) -> DataFrame:
    ranked = top_n_per_key(
        facts.select("industry", "job_id", "views", "applies"),
        ["industry"],
        [F.col("views").desc(), F.col("job_id").asc()],
        n,
    )
    return ranked.select("industry", F.col("rank").cast("int"), "job_id", "views", "applies")


def engagement_by_sponsorship(facts: DataFrame) -> DataFrame:
    return (
        facts.groupBy("sponsored")
        .agg(_n().alias("n_jobs"), _sum("views").alias("total_views"), _sum("applies").alias("total_applications"))
        .withColumns(
            {
                "avg_views": F.col("total_views") / F.col("n_jobs"),
                "pooled_apply_rate": pooled_rate("total_applications", "total_views"),
            }
        )
    )


def industry_quarters(facts: DataFrame) -> DataFrame:
    """Jobs and views per (industry, Year, Quarter) with the previous quarter's jobs.

    The previous quarter is found by joining the per-quarter table to itself
    on the quarter index, not by a lag over rows, so a gap gives null.
    """
    per = facts.where(F.col("Year").isNotNull()).groupBy("industry", "Year", "Quarter").agg(
        _n().alias("n_jobs"), _sum("views").alias("total_views")
    ).withColumn("__q", F.col("Year") * 4 + F.col("Quarter") - 1)
    prev = per.select(
        "industry", (F.col("__q") + 1).alias("__q"), F.col("n_jobs").alias("prev_quarter_jobs")
    )
    out = join_null_safe(per, prev, ["industry", "__q"], "left")
    return out.select("industry", "Year", "Quarter", "n_jobs", "total_views", "prev_quarter_jobs")


def engagement_by_company_size(facts: DataFrame) -> DataFrame:
    return facts.groupBy("company_size").agg(
        _n().alias("n_jobs"),
        _sum("views").alias("total_views"),
        _sum("applies").alias("total_applications"),
        F.avg("apply_rate").alias("avg_apply_rate"),
    )


def application_types_by_work_type(facts: DataFrame) -> DataFrame:
    named = list(APPLICATION_TYPES.values())
    aggs = [
        F.sum(F.when(F.col("application_type") == v, 1).otherwise(0)).cast("bigint").alias(name)
        for name, v in APPLICATION_TYPES.items()
    ]
    other = ~F.coalesce(F.col("application_type").isin(named), F.lit(False))
    aggs.append(F.sum(F.when(other, 1).otherwise(0)).cast("bigint").alias("n_other"))
    return facts.groupBy("formatted_work_type").agg(*aggs)


def salary_width(facts: DataFrame) -> DataFrame:
    return (
        facts.where(F.col("salary_variation").isNotNull())
        .groupBy("formatted_work_type", "pay_period")
        .agg(
            _n().alias("n"),
            F.avg("salary_variation").alias("avg_salary_variation"),
            F.sum(F.when(F.col("salary_variation") < 0, 1).otherwise(0)).cast("bigint").alias("n_swapped"),
        )
    )


def apply_rate_percentiles(facts: DataFrame) -> DataFrame:
    rows = cut_lineage(facts.select("job_id", "industry", "apply_rate"))  # ranks read them twice
    ranked = rank_of_values(rows, ["industry"], "apply_rate")
    pct = F.when(F.col("group_n") == 1, F.lit(0.0)).otherwise(
        (F.col("value_rank") - 1) / (F.col("group_n") - 1)
    )
    return ranked.select("job_id", "industry", "apply_rate", pct.alias("pct_rank"))


def monthly_company_postings(facts: DataFrame) -> DataFrame:
    """Jobs per (company, month) and the running total over the company's months.

    The window runs over the per-month table, so one company's partition
    holds one row per active month, however many jobs it has.
    """
    per = facts.where(F.col("Date").isNotNull()).groupBy(
        "company_id", year_month("Date").alias("year_month")
    ).agg(_n().alias("n_jobs"))
    w = Window.partitionBy("company_id").orderBy("year_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per.withColumn("cumulative_jobs", F.sum("n_jobs").over(w).cast("bigint"))


def activity_span(facts: DataFrame) -> DataFrame:
    ym = F.when(F.col("Date").isNotNull(), year_month("Date"))
    return facts.groupBy("company_id").agg(
        _n().alias("n_jobs"),
        F.min("listed_time").alias("first_listed"),
        F.max("listed_time").alias("last_listed"),
        F.countDistinct(ym).cast("bigint").alias("active_months"),
    )


def industry_salary_ranking(facts: DataFrame) -> DataFrame:
    """Median yearly USD maximum salary per industry, densely ranked from the top.

    Medians come from the exact rank operator. The ranking window runs over
    the per-industry table: one row per industry.
    """
    rows = facts.where(
        (F.col("pay_period") == "YEARLY") & (F.col("currency") == "USD") & F.col("max_salary").isNotNull()
    ).select("industry", "max_salary")
    med = hazen_quantiles(value_ranks(rows, ["industry"], "max_salary"), ["industry"], "max_salary", {"median_max_salary": 0.5})
    w = Window.orderBy(F.col("median_max_salary").desc())
    return med.select(
        "industry",
        F.col("n").cast("bigint").alias("n"),
        "median_max_salary",
        F.dense_rank().over(w).cast("int").alias("salary_rank"),
    )


def salary_outliers(facts: DataFrame) -> DataFrame:
    """Each job with a maximum salary, flagged against its pay period's box-plot fences."""
    rows = cut_lineage(facts.where(F.col("max_salary").isNotNull()).select("job_id", "pay_period", "max_salary"))
    q = hazen_quantiles(value_ranks(rows, ["pay_period"], "max_salary"), ["pay_period"], "max_salary", {"q1": 0.25, "q3": 0.75})
    fences = q.select(
        "pay_period",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lower_fence"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("upper_fence"),
    )
    out = join_null_safe(rows, fences, ["pay_period"])
    return out.select(
        "job_id",
        "pay_period",
        "max_salary",
        "lower_fence",
        "upper_fence",
        ((F.col("max_salary") < F.col("lower_fence")) | (F.col("max_salary") > F.col("upper_fence"))).alias("is_outlier"),
    )


def salary_box_by_industry_and_period(facts: DataFrame) -> DataFrame:
    return box_stats(facts.select("industry", "pay_period", "med_salary"), ["industry", "pay_period"], "med_salary")


def engagement_growth(lines: DataFrame) -> DataFrame:
    """Per arrival day, the views and applications that jobs gained since their previous known counts."""
    earlier = Window.partitionBy("job_id").orderBy(*source_order()).rowsBetween(Window.unboundedPreceding, -1)
    gains = [F.col(x) - F.last(x, ignorenulls=True).over(earlier) for x in ("views", "applies")]
    return (
        lines.where(F.col("job_id").isNotNull())
        .select(
            "job_id",
            epoch_ms_to_date(epoch_millis("ingested_at")).alias("arrival_date"),
            gains[0].alias("views_gained"),
            gains[1].alias("applies_gained"),
        )
        .where("views_gained IS NOT NULL OR applies_gained IS NOT NULL")
        .groupBy("arrival_date")
        .agg(
            F.count_distinct("job_id").alias("n_jobs"),
            *[F.coalesce(F.sum(x), F.lit(0)).cast("bigint").alias(x) for x in ("views_gained", "applies_gained")],
        )
    )


# -- registered jobs ------------------------------------------------------------------


def _facts(spark: SparkSession, root: str) -> DataFrame:
    return Star.from_root(spark, root).facts


def _job_facts(spark: SparkSession, root: str) -> DataFrame:
    """For analyses that use no company attributes."""
    return Star.from_root(spark, root).job_facts


def company_engagement_by_id(spark: SparkSession, root: str) -> DataFrame:
    return engagement_by_company_id(_facts(spark, root))


def monthly_posting_volume(spark: SparkSession, root: str) -> DataFrame:
    return volume_by_month(_job_facts(spark, root))


def industry_remote_share(spark: SparkSession, root: str) -> DataFrame:
    return remote_share_by(_facts(spark, root), F.col("industry"))


def work_type_apply_rate(spark: SparkSession, root: str) -> DataFrame:
    return apply_rate_by_work_type(_job_facts(spark, root))


def salary_by_pay_period_currency(spark: SparkSession, root: str) -> DataFrame:
    return salary_by_unit(_job_facts(spark, root))


def salary_box_all_industries(spark: SparkSession, root: str) -> DataFrame:
    return salary_box_by_industry_and_period(_facts(spark, root))


def top_companies_by_postings(spark: SparkSession, root: str) -> DataFrame:
    return top_companies(_facts(spark, root))


def top_jobs_by_views_per_industry(spark: SparkSession, root: str) -> DataFrame:
    return most_viewed_per_industry(_facts(spark, root))


def sponsored_engagement(spark: SparkSession, root: str) -> DataFrame:
    return engagement_by_sponsorship(_job_facts(spark, root))


def quarterly_industry_trend(spark: SparkSession, root: str) -> DataFrame:
    return industry_quarters(_facts(spark, root))


def company_size_engagement(spark: SparkSession, root: str) -> DataFrame:
    return engagement_by_company_size(_facts(spark, root))


def application_type_by_work_type(spark: SparkSession, root: str) -> DataFrame:
    return application_types_by_work_type(_job_facts(spark, root))


def salary_width_by_work_type(spark: SparkSession, root: str) -> DataFrame:
    return salary_width(_job_facts(spark, root))


def apply_rate_percentile_in_industry(spark: SparkSession, root: str) -> DataFrame:
    return apply_rate_percentiles(_facts(spark, root))


def cumulative_company_postings(spark: SparkSession, root: str) -> DataFrame:
    return monthly_company_postings(_job_facts(spark, root))


def company_activity_span(spark: SparkSession, root: str) -> DataFrame:
    return activity_span(_job_facts(spark, root))


def industry_salary_rank(spark: SparkSession, root: str) -> DataFrame:
    return industry_salary_ranking(_facts(spark, root))


def remote_trend_monthly(spark: SparkSession, root: str) -> DataFrame:
    return remote_share_by(_job_facts(spark, root), year_month("Date").alias("year_month"))


def daily_engagement_growth(spark: SparkSession, root: str) -> DataFrame:
    return engagement_growth(Star.from_root(spark, root).typed)


def salary_outlier_flags(spark: SparkSession, root: str) -> DataFrame:
    return salary_outliers(_job_facts(spark, root))


# -- DuckDB statements, used to test the Spark plans ------------------------------------

_YM = "strftime(\"Date\", '%Y-%m')"

COMPANY_ENGAGEMENT_BY_ID_SQL = STAR_CTES_SQL + """
SELECT company_id, company_name, COUNT(*) AS n_jobs, CAST(SUM(views) AS BIGINT) AS total_views,
       CAST(SUM(applies) AS BIGINT) AS total_applications,
       SUM(applies) / NULLIF(SUM(views), 0) * 100 AS pooled_apply_rate
FROM snapshot GROUP BY company_id, company_name
"""

MONTHLY_POSTING_VOLUME_SQL = STAR_CTES_SQL + f"""
SELECT {_YM} AS year_month, COUNT(*) AS n_jobs, CAST(SUM(views) AS BIGINT) AS total_views,
       CAST(SUM(applies) AS BIGINT) AS total_applications, COUNT(DISTINCT company_id) AS n_companies
FROM snapshot GROUP BY 1
"""

INDUSTRY_REMOTE_SHARE_SQL = STAR_CTES_SQL + """
SELECT industry, COUNT(*) AS n_jobs, COUNT(*) FILTER (WHERE remote_allowed = 1) AS n_remote,
       COUNT(*) FILTER (WHERE remote_allowed = 1) / COUNT(*) AS remote_share
FROM snapshot GROUP BY industry
"""

WORK_TYPE_APPLY_RATE_SQL = STAR_CTES_SQL + """
SELECT formatted_work_type, COUNT(*) AS n_jobs, COUNT(apply_rate) AS n_rated, AVG(apply_rate) AS avg_apply_rate
FROM snapshot GROUP BY formatted_work_type
"""

SALARY_BY_PAY_PERIOD_CURRENCY_SQL = STAR_CTES_SQL + """
SELECT pay_period, currency, COUNT(*) AS n_jobs, AVG(min_salary) AS avg_min_salary,
       AVG(med_salary) AS avg_med_salary, AVG(max_salary) AS avg_max_salary
FROM snapshot GROUP BY pay_period, currency
"""

SALARY_BOX_ALL_INDUSTRIES_SQL = STAR_CTES_SQL + box_stats_sql("snapshot", ["industry", "pay_period"], "med_salary")

TOP_COMPANIES_BY_POSTINGS_SQL = STAR_CTES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY n_jobs DESC, company_id) AS INTEGER) AS rank,
       company_id, company_name, n_jobs, total_views
FROM (SELECT company_id, company_name, COUNT(*) AS n_jobs, CAST(SUM(views) AS BIGINT) AS total_views
      FROM snapshot GROUP BY company_id, company_name ORDER BY n_jobs DESC, company_id LIMIT 10)
"""

TOP_JOBS_BY_VIEWS_PER_INDUSTRY_SQL = STAR_CTES_SQL + """
SELECT industry, CAST(rank AS INTEGER) AS rank, job_id, views, applies FROM (
  SELECT industry, job_id, views, applies,
         row_number() OVER (PARTITION BY industry ORDER BY views DESC, job_id) AS rank
  FROM snapshot) WHERE rank <= 3
"""

SPONSORED_ENGAGEMENT_SQL = STAR_CTES_SQL + """
SELECT sponsored, COUNT(*) AS n_jobs, CAST(SUM(views) AS BIGINT) AS total_views,
       CAST(SUM(applies) AS BIGINT) AS total_applications, SUM(views) / COUNT(*) AS avg_views,
       SUM(applies) / NULLIF(SUM(views), 0) * 100 AS pooled_apply_rate
FROM snapshot GROUP BY sponsored
"""

QUARTERLY_INDUSTRY_TREND_SQL = STAR_CTES_SQL + """
, per AS (
  SELECT industry, "Year", "Quarter", COUNT(*) AS n_jobs, CAST(SUM(views) AS BIGINT) AS total_views
  FROM snapshot WHERE "Year" IS NOT NULL GROUP BY industry, "Year", "Quarter"
)
SELECT a.industry, a."Year", a."Quarter", a.n_jobs, a.total_views, b.n_jobs AS prev_quarter_jobs
FROM per a LEFT JOIN per b ON a.industry IS NOT DISTINCT FROM b.industry
  AND ((b."Year" = a."Year" AND b."Quarter" = a."Quarter" - 1)
       OR (a."Quarter" = 1 AND b."Year" = a."Year" - 1 AND b."Quarter" = 4))
"""

COMPANY_SIZE_ENGAGEMENT_SQL = STAR_CTES_SQL + """
SELECT company_size, COUNT(*) AS n_jobs, CAST(SUM(views) AS BIGINT) AS total_views,
       CAST(SUM(applies) AS BIGINT) AS total_applications, AVG(apply_rate) AS avg_apply_rate
FROM snapshot GROUP BY company_size
"""

APPLICATION_TYPE_BY_WORK_TYPE_SQL = STAR_CTES_SQL + """
SELECT formatted_work_type,
  COUNT(*) FILTER (WHERE application_type = 'Offsite') AS n_offsite,
  COUNT(*) FILTER (WHERE application_type = 'Onsite') AS n_onsite,
  COUNT(*) FILTER (WHERE application_type = 'QuickApply') AS n_quickapply,
  COUNT(*) FILTER (WHERE application_type = 'Email') AS n_email,
  COUNT(*) FILTER (WHERE application_type IS NULL
                   OR application_type NOT IN ('Offsite', 'Onsite', 'QuickApply', 'Email')) AS n_other
FROM snapshot GROUP BY formatted_work_type
"""

SALARY_WIDTH_BY_WORK_TYPE_SQL = STAR_CTES_SQL + """
SELECT formatted_work_type, pay_period, COUNT(*) AS n, AVG(salary_variation) AS avg_salary_variation,
       COUNT(*) FILTER (WHERE salary_variation < 0) AS n_swapped
FROM snapshot WHERE salary_variation IS NOT NULL GROUP BY formatted_work_type, pay_period
"""

APPLY_RATE_PERCENTILE_IN_INDUSTRY_SQL = STAR_CTES_SQL + """
SELECT job_id, industry, apply_rate,
       CASE WHEN COUNT(*) OVER (PARTITION BY industry) = 1 THEN 0.0
            ELSE (rank() OVER (PARTITION BY industry ORDER BY apply_rate) - 1)
                 / (COUNT(*) OVER (PARTITION BY industry) - 1) END AS pct_rank
FROM snapshot WHERE apply_rate IS NOT NULL
"""

CUMULATIVE_COMPANY_POSTINGS_SQL = STAR_CTES_SQL + f"""
SELECT company_id, year_month, n_jobs,
       CAST(SUM(n_jobs) OVER (PARTITION BY company_id ORDER BY year_month) AS BIGINT) AS cumulative_jobs
FROM (SELECT company_id, {_YM} AS year_month, COUNT(*) AS n_jobs FROM snapshot
      WHERE "Date" IS NOT NULL GROUP BY 1, 2)
"""

COMPANY_ACTIVITY_SPAN_SQL = STAR_CTES_SQL + f"""
SELECT company_id, COUNT(*) AS n_jobs, MIN(listed_time) AS first_listed, MAX(listed_time) AS last_listed,
       COUNT(DISTINCT {_YM}) AS active_months
FROM snapshot GROUP BY company_id
"""

INDUSTRY_SALARY_RANK_SQL = STAR_CTES_SQL + f"""
, grp AS (
  SELECT industry, COUNT(*) AS n, list(max_salary ORDER BY max_salary) AS xs FROM snapshot
  WHERE pay_period = 'YEARLY' AND currency = 'USD' AND max_salary IS NOT NULL GROUP BY industry
)
SELECT industry, n, median_max_salary,
       CAST(dense_rank() OVER (ORDER BY median_max_salary DESC) AS INTEGER) AS salary_rank
FROM (SELECT industry, n, {hazen_sql(0.5)} AS median_max_salary FROM grp)
"""

REMOTE_TREND_MONTHLY_SQL = STAR_CTES_SQL + f"""
SELECT {_YM} AS year_month, COUNT(*) AS n_jobs, COUNT(*) FILTER (WHERE remote_allowed = 1) AS n_remote,
       COUNT(*) FILTER (WHERE remote_allowed = 1) / COUNT(*) AS remote_share
FROM snapshot GROUP BY 1
"""

SALARY_OUTLIER_FLAGS_SQL = STAR_CTES_SQL + f"""
, grp AS (
  SELECT pay_period, COUNT(*) AS n, list(max_salary ORDER BY max_salary) AS xs FROM snapshot
  WHERE max_salary IS NOT NULL GROUP BY pay_period
),
f AS (
  SELECT pay_period, {hazen_sql(0.25)} - 1.5 * ({hazen_sql(0.75)} - {hazen_sql(0.25)}) AS lower_fence,
         {hazen_sql(0.75)} + 1.5 * ({hazen_sql(0.75)} - {hazen_sql(0.25)}) AS upper_fence
  FROM grp
)
SELECT s.job_id, s.pay_period, s.max_salary, f.lower_fence, f.upper_fence,
       (s.max_salary < f.lower_fence OR s.max_salary > f.upper_fence) AS is_outlier
FROM snapshot s JOIN f ON s.pay_period IS NOT DISTINCT FROM f.pay_period
WHERE s.max_salary IS NOT NULL
"""

DAILY_ENGAGEMENT_GROWTH_SQL = STAR_CTES_SQL + """
, gains AS (
  SELECT job_id, CAST(ingested_at AS DATE) AS arrival_date,
         views - LAST_VALUE(views IGNORE NULLS) OVER earlier AS v,
         applies - LAST_VALUE(applies IGNORE NULLS) OVER earlier AS a
  FROM typed WHERE job_id IS NOT NULL
  WINDOW earlier AS (PARTITION BY job_id ORDER BY ingested_at, src_file, src_row
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT arrival_date, COUNT(DISTINCT job_id) AS n_jobs, CAST(COALESCE(SUM(v), 0) AS BIGINT) AS views_gained,
       CAST(COALESCE(SUM(a), 0) AS BIGINT) AS applies_gained
FROM gains WHERE v IS NOT NULL OR a IS NOT NULL GROUP BY arrival_date
"""
