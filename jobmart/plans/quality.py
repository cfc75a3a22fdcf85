"""Landing-batch validation and input profiling over the raw tables.

These jobs read the raw posting lines, lookups, file listing and audit log
directly, before any de-duplication, to show what the warehouse load will
meet: unparseable counts, lines it cannot use, repeated jobs, missing
lookups, conflicting names and labels, file lateness and audit-log drift.
Every job is a scan with partial-then-final aggregates; distinct counts are
two-phase, so a hot file or company is combined map-side.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.functions.counts import count_unparsed, parse_count
from jobmart.functions.dates import MS_PER_DAY, epoch_ms_to_date, epoch_millis
from jobmart.operators.summaries import share_of_total
from jobmart.session import new_run_dir
from jobmart.sources import tables

log = logging.getLogger(__name__)

# Posting columns profiled by the quality report, in report order.
PROFILED_COLUMNS = [
    "job_id", "company_id", "company_name", "views", "applies", "listed_time", "min_salary",
    "med_salary", "max_salary", "pay_period", "currency", "application_type",
    "formatted_work_type", "sponsored", "remote_allowed",
]
COUNT_TEXT_COLUMNS = ("views", "applies")

LATE_AFTER_MS = 7 * MS_PER_DAY

# Audit descriptions as the load writes them: 'Appended N new rows into T'.
AUDIT_DESCRIPTION_PATTERN = r"^Appended ([0-9]+) new rows into (.+)\z"

# A landing file path: dataset/landing/YYYY-MM-DD/<folder>/<name>.
LANDING_PATH_PATTERN = r"^dataset/landing/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+/[^/]+\z"

# Unicode-aware white space, so labels with odd spacing normalise alike.
_WS = r"[\s\p{Z}]"


def _n() -> F.Column:
    return F.count(F.lit(1)).cast("bigint")


def _count_if(cond: F.Column) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


# -- DataFrame -> DataFrame ---------------------------------------------------------


def quality_profile(postings: DataFrame) -> DataFrame:
    """(column_name, n_rows, n_null, n_unparsed) for each profiled column, from one scan."""
    aggs = [_n().alias("n_rows")]
    for c in PROFILED_COLUMNS:
        aggs.append(_count_if(F.col(c).isNull()).alias(f"null__{c}"))
        if c in COUNT_TEXT_COLUMNS:
            aggs.append(_count_if(count_unparsed(c)).alias(f"bad__{c}"))
    wide = postings.agg(*aggs)
    per_column = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"null__{c}").alias("n_null"),
            (F.col(f"bad__{c}") if c in COUNT_TEXT_COLUMNS else F.lit(0).cast("bigint")).alias("n_unparsed"),
        )
        for c in PROFILED_COLUMNS
    ]
    return wide.select("n_rows", F.explode(F.array(*per_column)).alias("p")).select(
        "p.column_name", "n_rows", "p.n_null", "p.n_unparsed"
    )


QUARANTINE_REASONS = [
    "null_job_id", "null_company_id", "unknown_company", "bad_views", "bad_applies", "null_listed_time",
]


def quarantined_lines(postings: DataFrame, companies: DataFrame) -> DataFrame:
    """(src_row, reason, job_id, src_file): one row per line and reason it meets.

    Known company ids are de-duplicated first, so the lookup join neither
    multiplies lines nor carries more than one row per company.
    """
    known = companies.select(F.col("company_id").alias("__cid")).distinct().withColumn("__known", F.lit(True))
    lines = postings.join(known, F.col("company_id") == F.col("__cid"), "left")
    reasons = F.array(
        F.when(F.col("job_id").isNull(), F.lit("null_job_id")),
        F.when(F.col("company_id").isNull(), F.lit("null_company_id")),
        F.when(F.col("company_id").isNotNull() & F.col("__known").isNull(), F.lit("unknown_company")),
        F.when(count_unparsed("views"), F.lit("bad_views")),
        F.when(count_unparsed("applies"), F.lit("bad_applies")),
        F.when(F.col("listed_time").isNull(), F.lit("null_listed_time")),
    )
    return lines.select(
        "src_row", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"), "job_id", "src_file"
    )


def repeated_jobs(postings: DataFrame) -> DataFrame:
    """Jobs on two or more lines, with the files and raw versions they span."""
    version = F.struct("company_id", "views", "applies")
    return (
        postings.where(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(
            _n().alias("n_lines"),
            F.countDistinct("src_file").cast("bigint").alias("n_files"),
            F.countDistinct(version).cast("bigint").alias("n_versions"),
        )
        .where(F.col("n_lines") >= 2)
    )


def coverage(postings: DataFrame, companies: DataFrame, company_industries: DataFrame) -> DataFrame:
    """One row: posting companies, and those lacking a company record or an industry row."""
    per_company = postings.where(F.col("company_id").isNotNull()).groupBy("company_id").agg(_n().alias("lines"))
    has_company = companies.select("company_id").distinct().withColumn("__has_company", F.lit(True))
    has_industry = company_industries.select("company_id").distinct().withColumn("__has_industry", F.lit(True))
    flagged = per_company.join(has_company, "company_id", "left").join(has_industry, "company_id", "left")
    missing_company = F.col("__has_company").isNull()
    return flagged.agg(
        _n().alias("n_companies"),
        _count_if(missing_company).alias("n_missing_company"),
        _count_if(F.col("__has_industry").isNull()).alias("n_missing_industry"),
        F.coalesce(F.sum(F.when(missing_company, F.col("lines"))), F.lit(0)).cast("bigint").alias("n_lines_missing_company"),
    )


def name_conflicts(postings: DataFrame) -> DataFrame:
    """Companies whose lines show two or more exact names.

    Lines are first reduced to distinct (company, name) pairs with counts, so
    the per-company list holds only that company's distinct names.
    """
    pairs = (
        postings.where(F.col("company_id").isNotNull() & F.col("company_name").isNotNull())
        .groupBy("company_id", "company_name")
        .agg(_n().alias("lines"))
    )
    return (
        pairs.groupBy("company_id")
        .agg(
            _n().alias("n_names"),
            F.sort_array(F.collect_list("company_name")).alias("names"),
            F.sum("lines").cast("bigint").alias("n_lines"),
        )
        .where(F.col("n_names") >= 2)
    )


def normalise_label(c: str | F.Column) -> F.Column:
    """Trim white space, collapse inner runs to one space, lower-case."""
    col = F.col(c) if isinstance(c, str) else c
    trimmed = F.regexp_replace(col, rf"^{_WS}+|{_WS}+\z", "")
    return F.lower(F.regexp_replace(trimmed, rf"{_WS}+", " "))


def label_variants(company_industries: DataFrame) -> DataFrame:
    """Normalised industry labels that are spelled two or more ways."""
    spellings = (
        company_industries.where(F.col("industry").isNotNull())
        .groupBy("industry")
        .agg(_n().alias("rows"))
        .withColumn("normalized", normalise_label("industry"))
    )
    return (
        spellings.groupBy("normalized")
        .agg(
            _n().alias("n_spellings"),
            F.sort_array(F.collect_list("industry")).alias("spellings"),
            F.sum("rows").cast("bigint").alias("n_rows"),
        )
        .where(F.col("n_spellings") >= 2)
    )


def file_stats(postings: DataFrame) -> DataFrame:
    """Per landing file: arrival, lines, jobs, late and future-dated lines, listing range."""
    arrived = epoch_millis("ingested_at")
    lt = F.col("listed_time")
    return postings.groupBy("src_file").agg(
        F.min("ingested_at").alias("ingested_at"),
        _n().alias("n_lines"),
        F.countDistinct("job_id").cast("bigint").alias("n_jobs"),
        _count_if(arrived - lt > F.lit(LATE_AFTER_MS)).alias("n_late"),
        _count_if(lt > arrived).alias("n_future"),
        F.min(lt).alias("min_listed_time"),
        F.max(lt).alias("max_listed_time"),
    )


def lag_histogram(postings: DataFrame) -> DataFrame:
    """Lines per whole day between listing and arrival, with each day's share."""
    lag = epoch_millis("ingested_at") - F.col("listed_time")
    days = ((lag - F.pmod(lag, F.lit(MS_PER_DAY))) / F.lit(MS_PER_DAY)).cast("bigint")
    lines = postings.where(F.col("listed_time").isNotNull()).select(days.alias("lag_days"))
    return share_of_total(lines, ["lag_days"]).withColumnRenamed("n", "n_lines")


def audit_summary(etl_log: DataFrame) -> DataFrame:
    """Audit entries per run date and table, checking descriptions against stored counts."""
    described = F.when(
        F.col("description").rlike(AUDIT_DESCRIPTION_PATTERN),
        F.regexp_extract("description", AUDIT_DESCRIPTION_PATTERN, 1).try_cast("bigint"),
    )
    rows = etl_log.select(
        F.substring("timestamp", 1, 10).try_cast("date").alias("run_date"),
        "table_name",
        described.alias("__n"),
        "rows_appended",
    )
    return rows.groupBy("run_date", "table_name").agg(
        _n().alias("n_entries"),
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("described_rows"),
        F.sum("rows_appended").cast("bigint").alias("stored_rows"),
        _count_if(F.col("rows_appended").isNotNull() & (F.col("rows_appended") != F.col("__n"))).alias("n_mismatch"),
    )


def lookup_conflicts(companies: DataFrame) -> DataFrame:
    """Company ids listed more than once by the company lookup."""
    return (
        companies.groupBy("company_id")
        .agg(
            _n().alias("n_rows"),
            (F.countDistinct("company_size") + F.max(F.when(F.col("company_size").isNull(), 1).otherwise(0)))
            .cast("bigint")
            .alias("n_sizes"),
            F.sort_array(F.collect_set("company_size")).alias("sizes"),
        )
        .where(F.col("n_rows") >= 2)
    )


def late_arrivals(dataset_files: DataFrame) -> DataFrame:
    """Landing files that arrived (UTC) on a later day than their folder date."""
    folder_date = F.regexp_extract("path", LANDING_PATH_PATTERN, 1).try_cast("date")
    files = dataset_files.where(F.col("path").rlike(LANDING_PATH_PATTERN)).select(
        "path", folder_date.alias("folder_date"), "modified_at"
    )
    arrival = epoch_ms_to_date(epoch_millis("modified_at"))
    return (
        files.where(F.col("folder_date").isNotNull())
        .select("path", "folder_date", "modified_at", F.datediff(arrival, F.col("folder_date")).cast("int").alias("delay_days"))
        .where(F.col("delay_days") > 0)
    )


# -- registered jobs ------------------------------------------------------------------


def posting_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality_profile(tables.read_postings(spark, root))


def write_quarantine(lines: DataFrame, path: str) -> DataFrame:
    """Write quarantined lines as their own table and return it read back."""
    lines.write.mode("overwrite").parquet(path)
    return lines.sparkSession.read.parquet(path)


def quarantine_invalid_postings(spark: SparkSession, root: str) -> DataFrame:
    lines = quarantined_lines(tables.read_postings(spark, root), tables.read_companies(spark, root))
    return write_quarantine(lines, new_run_dir(spark, "quarantine"))


def duplicate_job_rows(spark: SparkSession, root: str) -> DataFrame:
    return repeated_jobs(tables.read_postings(spark, root))


def lookup_coverage(spark: SparkSession, root: str) -> DataFrame:
    return coverage(
        tables.read_postings(spark, root),
        tables.read_companies(spark, root),
        tables.read_company_industries(spark, root),
    )


def company_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return name_conflicts(tables.read_postings(spark, root))


def industry_label_variants(spark: SparkSession, root: str) -> DataFrame:
    return label_variants(tables.read_company_industries(spark, root))


def landing_file_stats(spark: SparkSession, root: str) -> DataFrame:
    return file_stats(tables.read_postings(spark, root))


def listing_lag_histogram(spark: SparkSession, root: str) -> DataFrame:
    return lag_histogram(tables.read_postings(spark, root))


def etl_log_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return audit_summary(tables.read_etl_log(spark, root))


def company_lookup_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return lookup_conflicts(tables.read_companies(spark, root))


def late_file_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return late_arrivals(tables.read_dataset_files(spark, root))


# -- DuckDB statements, used to test the Spark plans ------------------------------------

_OK = "regexp_full_match({c}, '[0-9]+(\\.0)?')"

POSTING_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    + (
        f"COUNT(*) FILTER (WHERE {c} IS NOT NULL AND NOT {_OK.format(c=c)}) AS n_unparsed"
        if c in COUNT_TEXT_COLUMNS
        else "CAST(0 AS BIGINT) AS n_unparsed"
    )
    + " FROM postings"
    for c in PROFILED_COLUMNS
)

QUARANTINE_INVALID_POSTINGS_SQL = f"""
SELECT src_row, reason, job_id, src_file FROM (
  SELECT p.src_row, p.job_id, p.src_file, unnest([
    CASE WHEN p.job_id IS NULL THEN 'null_job_id' END,
    CASE WHEN p.company_id IS NULL THEN 'null_company_id' END,
    CASE WHEN p.company_id IS NOT NULL AND p.company_id NOT IN (SELECT company_id FROM companies) THEN 'unknown_company' END,
    CASE WHEN p.views IS NOT NULL AND NOT {_OK.format(c='p.views')} THEN 'bad_views' END,
    CASE WHEN p.applies IS NOT NULL AND NOT {_OK.format(c='p.applies')} THEN 'bad_applies' END,
    CASE WHEN p.listed_time IS NULL THEN 'null_listed_time' END
  ]) AS reason FROM postings p
) WHERE reason IS NOT NULL
"""

DUPLICATE_JOB_ROWS_SQL = """
SELECT job_id, COUNT(*) AS n_lines, COUNT(DISTINCT src_file) AS n_files,
       COUNT(DISTINCT (company_id, views, applies)) AS n_versions
FROM postings WHERE job_id IS NOT NULL GROUP BY job_id HAVING COUNT(*) >= 2
"""

LOOKUP_COVERAGE_SQL = """
WITH pc AS (SELECT company_id, COUNT(*) AS lines FROM postings WHERE company_id IS NOT NULL GROUP BY company_id)
SELECT COUNT(*) AS n_companies,
  COUNT(*) FILTER (WHERE company_id NOT IN (SELECT company_id FROM companies)) AS n_missing_company,
  COUNT(*) FILTER (WHERE company_id NOT IN (SELECT company_id FROM company_industries)) AS n_missing_industry,
  CAST(COALESCE(SUM(lines) FILTER (WHERE company_id NOT IN (SELECT company_id FROM companies)), 0) AS BIGINT)
    AS n_lines_missing_company
FROM pc
"""

COMPANY_NAME_CONFLICTS_SQL = """
SELECT company_id, COUNT(DISTINCT company_name) AS n_names,
       list_sort(list(DISTINCT company_name)) AS names, COUNT(*) AS n_lines
FROM postings WHERE company_id IS NOT NULL AND company_name IS NOT NULL
GROUP BY company_id HAVING COUNT(DISTINCT company_name) >= 2
"""

INDUSTRY_LABEL_VARIANTS_SQL = r"""
WITH l AS (
  SELECT industry, lower(regexp_replace(regexp_replace(industry, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS normalized
  FROM company_industries WHERE industry IS NOT NULL
)
SELECT normalized, COUNT(DISTINCT industry) AS n_spellings, list_sort(list(DISTINCT industry)) AS spellings,
       COUNT(*) AS n_rows
FROM l GROUP BY normalized HAVING COUNT(DISTINCT industry) >= 2
"""

LANDING_FILE_STATS_SQL = """
SELECT src_file, MIN(ingested_at) AS ingested_at, COUNT(*) AS n_lines, COUNT(DISTINCT job_id) AS n_jobs,
  COUNT(*) FILTER (WHERE epoch_ms(ingested_at) - listed_time > 604800000) AS n_late,
  COUNT(*) FILTER (WHERE listed_time > epoch_ms(ingested_at)) AS n_future,
  MIN(listed_time) AS min_listed_time, MAX(listed_time) AS max_listed_time
FROM postings GROUP BY src_file
"""

LISTING_LAG_HISTOGRAM_SQL = """
SELECT lag_days, COUNT(*) AS n_lines, COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM (SELECT CAST(floor((epoch_ms(ingested_at) - listed_time) / 86400000) AS BIGINT) AS lag_days
      FROM postings WHERE listed_time IS NOT NULL)
GROUP BY lag_days
"""

ETL_LOG_DAILY_SUMMARY_SQL = """
WITH e AS (
  SELECT TRY_CAST(substr("timestamp", 1, 10) AS DATE) AS run_date, table_name, rows_appended,
         CASE WHEN regexp_full_match(description, 'Appended [0-9]+ new rows into .+')
              THEN TRY_CAST(regexp_extract(description, '^Appended ([0-9]+) ', 1) AS BIGINT) END AS n
  FROM etl_log
)
SELECT run_date, table_name, COUNT(*) AS n_entries, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS described_rows,
       CAST(SUM(rows_appended) AS BIGINT) AS stored_rows,
       COUNT(*) FILTER (WHERE rows_appended IS NOT NULL AND rows_appended <> n) AS n_mismatch
FROM e GROUP BY run_date, table_name
"""

COMPANY_LOOKUP_CONFLICTS_SQL = """
SELECT company_id, COUNT(*) AS n_rows,
       COUNT(DISTINCT company_size) + MAX(CASE WHEN company_size IS NULL THEN 1 ELSE 0 END) AS n_sizes,
       COALESCE(list_sort(list(DISTINCT company_size) FILTER (WHERE company_size IS NOT NULL)), []) AS sizes
FROM companies GROUP BY company_id HAVING COUNT(*) >= 2
"""

LATE_FILE_ARRIVALS_SQL = """
SELECT path, folder_date, modified_at, CAST(arrival - folder_date AS INTEGER) AS delay_days FROM (
  SELECT path, TRY_CAST(regexp_extract(path, '^dataset/landing/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+/[^/]+$', 1) AS DATE) AS folder_date,
         modified_at, CAST(timezone('UTC', modified_at) AS DATE) AS arrival
  FROM dataset_files WHERE regexp_full_match(path, 'dataset/landing/[0-9]{4}-[0-9]{2}-[0-9]{2}/[^/]+/[^/]+')
) WHERE folder_date IS NOT NULL AND arrival - folder_date > 0
"""
