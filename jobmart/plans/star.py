"""The star schema: typed postings, enrichment, dimensions, fact and snapshot.

Data flow::

    postings -> typed -> left join company_industries -> left join companies = joined rows
    joined rows -> row_key (dense numbering in source order)
    joined rows -> first row per company           -> DimCompany
    joined rows -> one row per joined row          -> DimSalaries, DimDates
    joined rows -> first row per job, with measures -> FactJobPostings -> snapshot

Source order is ascending (ingested_at, src_file, src_row); joined rows of
one line follow it by (industry, company_size), nulls last. ``row_key``
numbers the joined rows 1..N in that order and is the surrogate key of both
the salary and the date dimension.

Two flavours of every downstream table exist. The *keyed* form carries the
surrogate keys (``salary_id``, ``date_id``) and pays for one extra shuffle to
number all joined rows. The *key-free* form picks exactly the same rows by
the same order but skips the numbering; reports and chart datasets that
never show a surrogate key use it.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart import schemas
from jobmart.functions import counts, dates
from jobmart.operators.ordering import dense_row_numbers, first_per_key
from jobmart.session import cut_lineage
from jobmart.sources import tables

# Lines of one landing file numbered in one window task. Larger files are
# split into several buckets by src_row range, so no single file (however
# large) lands in one task.
LINES_PER_BUCKET = 1_000_000

SALARY_COLUMNS = ["min_salary", "med_salary", "max_salary", "pay_period", "currency", "compensation_type"]
COMPANY_ATTRIBUTES = ["company_name", "company_size", "industry"]
DATE_COLUMNS = ["listed_time", "Time", "Date", "Month", "Quarter", "Year"]


def type_postings(raw: DataFrame) -> DataFrame:
    """Posting lines with count text coerced to bigint; every line kept."""
    cols = []
    for f in schemas.TYPED_POSTINGS.fields:
        if f.name in ("views", "applies"):
            cols.append(counts.parse_count(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def join_lookups(typed: DataFrame, companies: DataFrame, company_industries: DataFrame) -> DataFrame:
    """Every posting line with its industries and size; null keys match nothing.

    A line yields one row per (industry row x company row) of its company,
    or nulls where a lookup has none. Each lookup is joined as a two-column
    projection of its file, so the planner sees its file-size statistics and
    broadcasts it to the posting scan when it is under
    ``spark.sql.autoBroadcastJoinThreshold``: the large side is then never
    shuffled, and a company holding a tenth of all lines costs nothing
    extra. A lookup above the threshold is shuffle-joined, with adaptive
    execution splitting skewed company keys.
    """
    ind = company_industries.select("company_id", "industry")
    size = companies.select("company_id", "company_size")
    joined = typed.join(ind, "company_id", "left").join(size, "company_id", "left")
    return joined.select(*typed.columns, "industry", "company_size")


def source_order() -> list[Column]:
    return [F.col("ingested_at").asc(), F.col("src_file").asc(), F.col("src_row").asc()]


def joined_order() -> list[Column]:
    return source_order() + [F.col("industry").asc_nulls_last(), F.col("company_size").asc_nulls_last()]


def number_joined_rows(joined: DataFrame, lines_per_bucket: int = LINES_PER_BUCKET) -> DataFrame:
    """Add ``row_key``: 1..N over joined rows in source order."""
    bucket = [
        F.col("ingested_at"),
        F.col("src_file"),
        F.floor(F.col("src_row") / F.lit(lines_per_bucket)),
    ]
    inner = [F.col("src_row").asc(), F.col("industry").asc_nulls_last(), F.col("company_size").asc_nulls_last()]
    arrival_day = F.floor(F.unix_seconds("ingested_at") / F.lit(86_400))
    return dense_row_numbers(joined, bucket, inner, "row_key", arrival_day)


def with_measures(joined: DataFrame) -> DataFrame:
    """Apply rate and salary width from the coerced counts, then zero-filled counts.

    The rate is taken before the fill, so a missing count gives a null rate
    and a stored count of 0.
    """
    return joined.withColumns(
        {
            "apply_rate": counts.apply_rate("applies", "views"),
            "salary_variation": counts.salary_variation("max_salary", "min_salary"),
        }
    ).withColumns({"views": counts.zero_if_null("views"), "applies": counts.zero_if_null("applies")})


def salary_rows(enriched: DataFrame) -> DataFrame:
    """DimSalaries: one row per joined row, keyed by its row_key."""
    return enriched.select(F.col("row_key").alias("salary_id"), *SALARY_COLUMNS)


def date_rows(enriched: DataFrame) -> DataFrame:
    """DimDates: one row per joined row with UTC listing time and calendar parts."""
    parts = dates.listing_columns("listed_time")
    return enriched.select(F.col("row_key").alias("date_id"), *[parts[c].alias(c) for c in DATE_COLUMNS])


@dataclass
class Star:
    """Lazily built star-schema plans over the three raw inputs.

    Each property is a lazy DataFrame built once per instance, so plans that
    combine several of them share the same sub-plans.
    """

    postings: DataFrame
    companies: DataFrame
    company_industries: DataFrame
    lines_per_bucket: int = field(default=LINES_PER_BUCKET)

    @classmethod
    def from_root(cls, spark: SparkSession, root: str, **kw) -> "Star":
        return cls(
            tables.read_postings(spark, root),
            tables.read_companies(spark, root),
            tables.read_company_industries(spark, root),
            **kw,
        )

    # -- inputs ---------------------------------------------------------------
    @cached_property
    def typed(self) -> DataFrame:
        return type_postings(self.postings)

    @cached_property
    def joined(self) -> DataFrame:
        """Joined rows without surrogate keys."""
        return join_lookups(self.typed, self.companies, self.company_industries)

    @cached_property
    def enriched(self) -> DataFrame:
        """Joined rows numbered by ``row_key`` in source order."""
        return number_joined_rows(self.joined, self.lines_per_bucket)

    def with_stored_keys(self) -> "Star":
        """Write the numbered joined rows once to the shared folder and build on them.

        For jobs that read several keyed tables (key checks, dimension
        exports): each would otherwise number all joined rows again.
        """
        self.__dict__["enriched"] = cut_lineage(self.enriched)
        return self

    # -- dimensions -------------------------------------------------------------
    def company_rows(self, keyed: bool = True) -> DataFrame:
        """DimCompany: per posting company, the attributes of its earliest joined row.

        That row stems from the company's first line. Without keys, only that
        line is joined to the lookups, of which the first combination counts.
        """
        if keyed:
            rows, order = self.enriched, [F.col("row_key").asc()]
        else:
            lines = first_per_key(self.typed.where(F.col("company_id").isNotNull()), ["company_id"], source_order())
            rows, order = join_lookups(lines, self.companies, self.company_industries), joined_order()
        first = first_per_key(rows.where(F.col("company_id").isNotNull()), ["company_id"], order)
        return first.select("company_id", *COMPANY_ATTRIBUTES)

    @cached_property
    def dim_company(self) -> DataFrame:
        return self.company_rows(keyed=False)

    @cached_property
    def dim_company_distinct(self) -> DataFrame:
        """Every distinct (company_id, name, size, industry) seen on joined rows."""
        return (
            self.joined.where(F.col("company_id").isNotNull())
            .select("company_id", *COMPANY_ATTRIBUTES)
            .distinct()
        )

    @cached_property
    def dim_salaries(self) -> DataFrame:
        return salary_rows(self.enriched)

    @cached_property
    def dim_dates(self) -> DataFrame:
        return date_rows(self.enriched)

    # -- fact --------------------------------------------------------------------
    def fact_rows(self, keyed: bool = True) -> DataFrame:
        """The joined row that becomes each job's fact, with its measures.

        Per job_id the earliest joined row is kept, then dropped when its
        company is null: a job whose first line lacks a company is not loaded.
        All columns of that row stay available, so the snapshot needs no join
        back to the salary and date dimensions (their key is this row's key).
        Without keys the job's first line will do, as the joined rows of a line
        differ in company attributes only.
        """
        rows, order = (self.enriched, [F.col("row_key").asc()]) if keyed else (self.typed, source_order())
        rows = with_measures(rows.where(F.col("job_id").isNotNull()))
        first = first_per_key(rows, ["job_id"], order)
        return first.where(F.col("company_id").isNotNull())

    @cached_property
    def fact(self) -> DataFrame:
        r = self.fact_rows(keyed=True)
        return r.select(
            *[
                (F.col("row_key") if f.name in ("salary_id", "date_id") else F.col(f.name))
                .cast(f.dataType)
                .alias(f.name)
                for f in schemas.FACT_JOB_POSTINGS.fields
            ]
        )

    # -- snapshot ------------------------------------------------------------------
    def snapshot(self, keyed: bool = True) -> DataFrame:
        """The fact joined to its company, salary and date attributes.

        With ``keyed=False`` the same rows come without salary_id and date_id.
        """
        company = self.company_rows(keyed=False)
        facts = self.fact_rows(keyed).drop(*COMPANY_ATTRIBUTES).join(company, "company_id")
        return self._snapshot_columns(facts, keyed)

    def _snapshot_columns(self, facts: DataFrame, keyed: bool) -> DataFrame:
        """The snapshot's columns, in its order, as far as ``facts`` can give them."""
        parts = dates.listing_columns("listed_time")
        out = []
        for f in schemas.SNAPSHOT.fields:
            if f.name in ("salary_id", "date_id"):
                if keyed:
                    out.append(F.col("row_key").alias(f.name))
            elif f.name in parts:
                out.append(parts[f.name].alias(f.name))
            elif f.name in facts.columns:
                out.append(F.col(f.name).cast(f.dataType).alias(f.name))
        return facts.select(*out)

    @cached_property
    def fact_snapshot(self) -> DataFrame:
        return self.snapshot(keyed=True)

    @cached_property
    def facts(self) -> DataFrame:
        """Key-free snapshot rows for reports that show no surrogate key."""
        return self.snapshot(keyed=False)

    @cached_property
    def job_facts(self) -> DataFrame:
        """Snapshot rows without keys and company attributes: one scan and one shuffle of the posting lines."""
        return self._snapshot_columns(self.fact_rows(keyed=False).drop(*COMPANY_ATTRIBUTES), keyed=False)


# -- registered jobs: (spark, root) -> DataFrame ---------------------------------


def typed_postings(spark: SparkSession, root: str) -> DataFrame:
    return Star.from_root(spark, root).typed


def enrich_postings(spark: SparkSession, root: str) -> DataFrame:
    return Star.from_root(spark, root).enriched


def dim_company(spark: SparkSession, root: str) -> DataFrame:
    return Star.from_root(spark, root).dim_company


def dim_company_distinct(spark: SparkSession, root: str) -> DataFrame:
    return Star.from_root(spark, root).dim_company_distinct


def dim_salaries(spark: SparkSession, root: str) -> DataFrame:
    return Star.from_root(spark, root).dim_salaries


def dim_dates(spark: SparkSession, root: str) -> DataFrame:
    return Star.from_root(spark, root).dim_dates


def fact_job_postings(spark: SparkSession, root: str) -> DataFrame:
    return Star.from_root(spark, root).fact


def fact_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return Star.from_root(spark, root).fact_snapshot


# -- DuckDB statement of the star, used to test the Spark plans ---------------------
# Written the direct way (two left joins, one global row_number), so it checks
# the distributed numbering and the join rewrite above.

STAR_CTES_SQL = r"""
WITH typed AS (
  SELECT src_row, job_id, company_id,
    CASE WHEN regexp_full_match(views, '[0-9]+(\.0)?')
         THEN TRY_CAST(regexp_replace(views, '\.0$', '') AS BIGINT) END AS views,
    CASE WHEN regexp_full_match(applies, '[0-9]+(\.0)?')
         THEN TRY_CAST(regexp_replace(applies, '\.0$', '') AS BIGINT) END AS applies,
    remote_allowed, max_salary, min_salary, med_salary, pay_period, currency,
    compensation_type, company_name, listed_time, application_type,
    formatted_work_type, sponsored, src_file, ingested_at
  FROM postings
),
enriched AS (
  SELECT row_number() OVER (ORDER BY t.ingested_at, t.src_file, t.src_row,
                                     i.industry NULLS LAST, c.company_size NULLS LAST) AS row_key,
         t.*, i.industry, c.company_size
  FROM typed t
  LEFT JOIN company_industries i ON t.company_id = i.company_id
  LEFT JOIN companies c ON t.company_id = c.company_id
),
fact_rows AS (
  SELECT * FROM (
    SELECT e.*, applies / NULLIF(views, 0) * 100 AS apply_rate,
           max_salary - min_salary AS salary_variation,
           row_number() OVER (PARTITION BY job_id ORDER BY row_key) AS rn
    FROM enriched e WHERE job_id IS NOT NULL
  ) WHERE rn = 1 AND company_id IS NOT NULL
),
fact AS (
  SELECT job_id, company_id, COALESCE(views, 0) AS views, COALESCE(applies, 0) AS applies,
         remote_allowed, row_key AS salary_id, apply_rate, salary_variation,
         row_key AS date_id, sponsored, application_type, formatted_work_type
  FROM fact_rows
),
dim_company AS (
  SELECT company_id, company_name, company_size, industry FROM (
    SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY row_key) AS rn
    FROM enriched WHERE company_id IS NOT NULL
  ) WHERE rn = 1
),
dim_company_distinct AS (
  SELECT DISTINCT company_id, company_name, company_size, industry
  FROM enriched WHERE company_id IS NOT NULL
),
dim_salaries AS (
  SELECT row_key AS salary_id, min_salary, med_salary, max_salary, pay_period, currency,
         compensation_type
  FROM enriched
),
dim_dates AS (
  SELECT row_key AS date_id, ts AS listed_time, strftime(ts, '%H:%M:%S') AS "Time",
         CAST(ts AS DATE) AS "Date", CAST(month(ts) AS INTEGER) AS "Month",
         CAST(quarter(ts) AS INTEGER) AS "Quarter", CAST(year(ts) AS INTEGER) AS "Year"
  FROM (
    SELECT row_key, make_timestamp(CAST(floor(listed_time / 1000) AS BIGINT) * 1000000) AS ts
    FROM enriched
  )
),
snapshot AS (
  SELECT f.job_id, f.company_id, c.company_name, c.company_size, c.industry, f.views,
         f.applies, f.remote_allowed, f.application_type, f.formatted_work_type, f.sponsored,
         f.salary_id, s.min_salary, s.med_salary, s.max_salary, s.pay_period, s.currency,
         s.compensation_type, f.salary_variation, f.apply_rate, f.date_id, d.listed_time,
         d."Time", d."Date", d."Month", d."Quarter", d."Year"
  FROM fact f
  JOIN dim_company c ON f.company_id = c.company_id
  JOIN dim_salaries s ON f.salary_id = s.salary_id
  JOIN dim_dates d ON f.date_id = d.date_id
)
"""

TYPED_POSTINGS_SQL = STAR_CTES_SQL + "SELECT * FROM typed"
ENRICH_POSTINGS_SQL = STAR_CTES_SQL + "SELECT * FROM enriched"
DIM_COMPANY_SQL = STAR_CTES_SQL + "SELECT * FROM dim_company"
DIM_COMPANY_DISTINCT_SQL = STAR_CTES_SQL + "SELECT * FROM dim_company_distinct"
DIM_SALARIES_SQL = STAR_CTES_SQL + "SELECT * FROM dim_salaries"
DIM_DATES_SQL = STAR_CTES_SQL + "SELECT * FROM dim_dates"
FACT_JOB_POSTINGS_SQL = STAR_CTES_SQL + "SELECT * FROM fact"
FACT_SNAPSHOT_SQL = STAR_CTES_SQL + "SELECT * FROM snapshot"
