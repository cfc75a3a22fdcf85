"""SQL over the warehouse: run an analyst's own statements on the stored tables.

Statements see each stored table under its warehouse name (``FactJobPostings``,
``DimCompany``, ``DimSalaries``, ``DimDates``, ``ETLLog``), and Spark plans them
like any query: only the columns and rows they need are read.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart import schemas
from jobmart.plans.stored import read_stored
from jobmart.plans.warehouse import AUDIT_TABLE, Warehouse
from jobmart.sources import tables


def warehouse_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """The tables that statements see, by name."""
    return {name: wh.read(name) for name in (*schemas.STAR_TABLES, AUDIT_TABLE)}


@contextmanager
def views(spark: SparkSession, named: Mapping[str, DataFrame]) -> Iterator[None]:
    """Temporary views of the given tables; the session's own views of these names come back afterwards."""
    own = {x.name.lower(): spark.table(x.name) for x in spark.catalog.listTables() if x.isTemporary}
    try:
        for name, rows in named.items():
            rows.createOrReplaceTempView(name)
        yield
    finally:
        for name in named:
            if name.lower() in own:
                own[name.lower()].createOrReplaceTempView(name)
            else:
                spark.catalog.dropTempView(name)


def run_statements(
    spark: SparkSession, named: Mapping[str, DataFrame], statements: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Each statement's own result, with its columns and types, under the statement's name.

    Only queries are taken. Results are lazy; a statement that doesn't fit the
    tables fails here, before any of them runs.
    """
    with views(spark, named):
        return {name: spark.sql(f"SELECT * FROM (\n{text.strip().rstrip(';')}\n)") for name, text in statements.items()}


def as_cells(results: Mapping[str, DataFrame]) -> DataFrame:
    """All results in one table: (statement, cells), with the values of a row as text in the order of its columns."""
    parts = []
    for name, rows in results.items():
        plain = rows.toDF(*(f"c{i}" for i in range(len(rows.columns))))  # names may repeat or be expressions
        cells = F.array(*(F.col(x).cast("string") for x in plain.columns))
        parts.append(plain.select(F.lit(name).alias("statement"), cells.alias("cells")))
    return reduce(DataFrame.unionByName, parts)


#: Statements that analysts ask for often.
STATEMENTS = {
    "quarters": """
        SELECT d.Year, d.Quarter, COUNT(DISTINCT f.job_id)
        FROM FactJobPostings f JOIN DimDates d ON f.date_id = d.date_id GROUP BY d.Year, d.Quarter""",
    "hourly": """
        SELECT c.industry, COUNT(*)
        FROM FactJobPostings f JOIN DimCompany c ON f.company_id = c.company_id
        JOIN DimSalaries s ON f.salary_id = s.salary_id
        WHERE s.pay_period = 'HOURLY' GROUP BY c.industry""",
    "runs": "select TABLE_NAME, max(timestamp) from etllog group by TABLE_NAME",
}


def scan_warehouse(spark: SparkSession, root: str, statements: Mapping[str, str] = STATEMENTS) -> DataFrame:
    """Run named statements over the stored warehouse of an input folder; one row per row of their results."""
    named = {**read_stored(spark, root), AUDIT_TABLE: tables.read_etl_log(spark, root)}
    return as_cells(run_statements(spark, named, statements))


# -- DuckDB statement, used to test the Spark plan --------------------------------------

SCAN_WAREHOUSE_SQL = """
SELECT 'quarters' AS statement, [CAST(d."Year" AS VARCHAR), CAST(d."Quarter" AS VARCHAR), CAST(COUNT(DISTINCT f.job_id) AS VARCHAR)] AS cells
FROM stored_facts f JOIN stored_dates d USING (date_id) GROUP BY d."Year", d."Quarter"
UNION ALL
SELECT 'hourly', [c.industry, CAST(COUNT(*) AS VARCHAR)]
FROM stored_facts f JOIN stored_companies c USING (company_id) JOIN stored_salaries s USING (salary_id)
WHERE s.pay_period = 'HOURLY' GROUP BY c.industry
UNION ALL
SELECT 'runs', [table_name, MAX("timestamp")] FROM etl_log GROUP BY table_name
"""
