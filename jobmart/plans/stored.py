"""Jobs over a stored warehouse: snapshot, reports, export, reconciliation, refresh and repair.

These jobs start from the tables that earlier loads wrote, not from posting
lines, so they cost joins over the stored rows and nothing of the star's
construction. A stored warehouse is a mapping from table names to DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobmart import schemas
from jobmart.plans.exports import SNAPSHOT_FOLDER, export_snapshot, read_snapshot
from jobmart.plans.reports import store_reports
from jobmart.plans.star import STAR_CTES_SQL, Star
from jobmart.plans.warehouse import JOURNAL_TABLE, VersionedTable, Warehouse, load_star
from jobmart.session import cut_lineage, new_run_dir
from jobmart.sources import tables

#: Where an input folder keeps each stored warehouse table.
STORED_FILES = {
    "DimCompany": "stored_companies",
    "DimSalaries": "stored_salaries",
    "DimDates": "stored_dates",
    "FactJobPostings": "stored_facts",
}


def read_stored(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {x: tables.read_table(spark, root, file, schemas.STAR_TABLES[x]) for x, file in STORED_FILES.items()}


def stored_snapshot(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Stored facts with the attributes of their stored company, salary and date rows.

    A fact with a key that finds no row is absent; a key stored several times
    gives a row per combination.
    """
    joined = warehouse["FactJobPostings"]
    for key, name in schemas.FOREIGN_KEYS.items():
        joined = joined.join(warehouse[name], key)
    return joined.select(schemas.SNAPSHOT.fieldNames())


def reconcile(audit_log: DataFrame, warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Per table, the rows that audit entries report as appended against the rows stored.

    More stored than logged rows mean that a load stopped before its audit
    entries; fewer mean that logged rows have gone.
    """
    number = F.regexp_extract("description", r"\AAppended ([0-9]+) new rows into (\w+)\z", 1)
    named = F.regexp_extract("description", r"\AAppended ([0-9]+) new rows into (\w+)\z", 2)
    logged = (
        audit_log.where((named != "") & (named == F.col("table_name")))
        .groupBy("table_name")
        .agg(F.sum(number.cast("bigint")).alias("logged"))
    )
    stored = None
    for name, rows in warehouse.items():
        count = rows.agg(F.count(F.lit(1)).alias("stored_rows")).select(F.lit(name).alias("table_name"), "stored_rows")
        stored = count if stored is None else stored.unionByName(count)
    rows = F.coalesce("logged", F.lit(0)).cast("bigint")
    return stored.join(logged, "table_name", "left").select(
        "table_name", rows.alias("logged_rows"), "stored_rows", (F.col("stored_rows") - rows).alias("unlogged_rows")
    )


def refreshed_companies(stored: DataFrame, companies: DataFrame, industries: DataFrame) -> DataFrame:
    """Stored companies with today's size and industry, and whether that changed them.

    Of several values in a lookup the smallest counts; where it has none the
    stored value stays.
    """
    sizes = companies.groupBy("company_id").agg(F.min("company_size").alias("new_size"))
    labels = industries.groupBy("company_id").agg(F.min("industry").alias("new_industry"))
    size, industry = F.coalesce("new_size", "company_size"), F.coalesce("new_industry", "industry")
    same = size.eqNullSafe(F.col("company_size")) & industry.eqNullSafe(F.col("industry"))
    return (
        stored.join(sizes, "company_id", "left")
        .join(labels, "company_id", "left")
        .select("company_id", "company_name", size.alias("company_size"), industry.alias("industry"), (~same).alias("is_changed"))
    )


def repair(warehouse: Mapping[str, DataFrame], path: str) -> dict[str, DataFrame]:
    """Each table's rows with a ``reason`` for those that break a key, null for rows that stay.

    Facts that refer to no row of a dimension are ``orphaned``; of other rows
    with one primary key all but one are ``repeated``. Rows that stay are
    written to ``<path>/<table>``, the others to ``<path>/removed/<table>``.
    """
    judged = {}
    for name, rows in warehouse.items():
        orphaned = F.lit(False)
        if name == "FactJobPostings":
            for key, dimension in schemas.FOREIGN_KEYS.items():
                known = warehouse[dimension].select(key).distinct().withColumn(f"__{key}", F.lit(True))
                rows, orphaned = rows.join(known, key, "left"), orphaned | F.col(f"__{key}").isNull()
        key = schemas.PRIMARY_KEYS[name]
        copy = F.row_number().over(Window.partitionBy(key, "__orphaned").orderBy(key))
        reason = F.when(F.col("__orphaned"), F.lit("orphaned")).when(copy > 1, F.lit("repeated"))
        rows = cut_lineage(
            rows.withColumn("__orphaned", orphaned).withColumn("reason", reason).select(*warehouse[name].columns, "reason")
        )
        rows.where("reason IS NULL").drop("reason").write.parquet(f"{path}/{name}")
        rows.where("reason IS NOT NULL").write.parquet(f"{path}/removed/{name}")
        judged[name] = rows
    return judged


def export_stored_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Export the stored warehouse's snapshot as CSV and return it read back."""
    path = f"{new_run_dir(spark, 'export')}/{SNAPSHOT_FOLDER}"
    export_snapshot(stored_snapshot(read_stored(spark, root)), path)
    return read_snapshot(spark, path)


def stored_reports(spark: SparkSession, root: str) -> DataFrame:
    """Store the five reports over the stored warehouse and return their sizes."""
    return store_reports(stored_snapshot(read_stored(spark, root)), new_run_dir(spark, "stored-reports"))


def audit_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Compare the audit log with the stored warehouse, table by table."""
    return reconcile(tables.read_etl_log(spark, root), read_stored(spark, root))


def stored_copy(spark: SparkSession, root: str) -> Warehouse:
    """A warehouse to work on that holds the stored tables and the audit log of an input folder."""
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    for name, rows in read_stored(spark, root).items():
        wh.append(name, rows)
    return wh.create_tables(audit_log=tables.read_etl_log(spark, root))


def load_into_stored_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Load the posting lines into the stored warehouse; return the facts it gained.

    Repeated keys and missing references that earlier loads left stay as they are.
    """
    wh = stored_copy(spark, root)
    known = wh.read("DimCompany").select("company_id").distinct().withColumn("known", F.lit(True))
    load_star(Star.from_root(spark, root), wh, stored_repeats=True)
    before = wh.read(JOURNAL_TABLE).select(F.max("first_key")).first()[0]  # null if nothing was new
    facts = wh.read("FactJobPostings").where(F.col("salary_id") > F.lit(before))
    return facts.join(known, "company_id", "left").select(
        *schemas.FACT_JOB_POSTINGS.fieldNames(), F.col("known").isNull().alias("company_is_new")
    )


def refresh_stored_companies(spark: SparkSession, root: str) -> DataFrame:
    """Write the stored companies, refreshed from the lookups, as a new version of their table and return it."""
    lookups = tables.read_companies(spark, root), tables.read_company_industries(spark, root)
    table = VersionedTable(spark, new_run_dir(spark, "companies"))
    return table.read(table.write_next(refreshed_companies(read_stored(spark, root)["DimCompany"], *lookups)))


def repair_stored_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Write the stored warehouse with its keys restored; return what each table had, lost and kept."""
    found = None
    for name, rows in repair(read_stored(spark, root), new_run_dir(spark, "repaired")).items():
        count = rows.agg(
            F.count(F.lit(1)).alias("rows_before"),
            F.count_if(F.col("reason") == "orphaned").alias("rows_orphaned"),
            F.count_if(F.col("reason") == "repeated").alias("rows_repeated"),
            F.count_if(F.col("reason").isNull()).alias("rows_after"),
        ).select(F.lit(name).alias("table_name"), "*")
        found = count if found is None else found.unionByName(count)
    return found


# -- DuckDB statements, used to test the Spark plans ------------------------------------

# Keys of new salary and date rows are open; those shown are the facts' own.
LOAD_INTO_STORED_SQL = STAR_CTES_SQL + """
SELECT f.* EXCLUDE (salary_id, date_id), company_id NOT IN (SELECT company_id FROM stored_companies) AS company_is_new
FROM fact f WHERE job_id NOT IN (SELECT job_id FROM stored_facts)
"""

AUDIT_RECONCILIATION_SQL = """
WITH stored AS (
  SELECT 'DimCompany' AS table_name, COUNT(*) AS n FROM stored_companies
  UNION ALL SELECT 'DimSalaries', COUNT(*) FROM stored_salaries
  UNION ALL SELECT 'DimDates', COUNT(*) FROM stored_dates
  UNION ALL SELECT 'FactJobPostings', COUNT(*) FROM stored_facts
), logged AS (
  SELECT s.table_name, CAST(COALESCE(SUM(CAST(split_part(e.description, ' ', 2) AS BIGINT)), 0) AS BIGINT) AS n
  FROM stored s LEFT JOIN etl_log e ON e.table_name = s.table_name
   AND regexp_full_match(e.description, 'Appended [0-9]+ new rows into ' || s.table_name)
  GROUP BY s.table_name
)
SELECT table_name, logged.n AS logged_rows, stored.n AS stored_rows, stored.n - logged.n AS unlogged_rows
FROM stored JOIN logged USING (table_name)
"""

REFRESH_STORED_COMPANIES_SQL = """
SELECT s.company_id, company_name, COALESCE(c.v, company_size) AS company_size, COALESCE(i.v, industry) AS industry,
       COALESCE(c.v, company_size) IS DISTINCT FROM company_size OR COALESCE(i.v, industry) IS DISTINCT FROM industry
         AS is_changed
FROM stored_companies s
LEFT JOIN (SELECT company_id, MIN(company_size) AS v FROM companies GROUP BY ALL) c USING (company_id)
LEFT JOIN (SELECT company_id, MIN(industry) AS v FROM company_industries GROUP BY ALL) i USING (company_id)
"""

REPAIR_STORED_WAREHOUSE_SQL = """
WITH sound AS (
  SELECT job_id FROM stored_facts WHERE company_id IN (SELECT company_id FROM stored_companies)
    AND salary_id IN (SELECT salary_id FROM stored_salaries) AND date_id IN (SELECT date_id FROM stored_dates)
), sizes AS (
  SELECT 'DimCompany' AS t, COUNT(*) AS n, COUNT(*) AS m, COUNT(DISTINCT company_id) AS k FROM stored_companies
  UNION ALL SELECT 'DimSalaries', COUNT(*), COUNT(*), COUNT(DISTINCT salary_id) FROM stored_salaries
  UNION ALL SELECT 'DimDates', COUNT(*), COUNT(*), COUNT(DISTINCT date_id) FROM stored_dates
  UNION ALL SELECT 'FactJobPostings', (SELECT COUNT(*) FROM stored_facts), COUNT(*), COUNT(DISTINCT job_id) FROM sound
)
SELECT t AS table_name, n AS rows_before, n - m AS rows_orphaned, m - k AS rows_repeated, k AS rows_after FROM sizes
"""
