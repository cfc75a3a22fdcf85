"""Jobs over a stored warehouse: export, reports and reconciliation with the audit log."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobmart.plans import stored
from tests.conftest import sf

SNAPSHOT_SQL = """
SELECT f.job_id, company_id, company_name, company_size, industry, views, applies, remote_allowed, application_type,
       formatted_work_type, sponsored, salary_id, min_salary, med_salary, max_salary, pay_period, currency,
       compensation_type, salary_variation, apply_rate, date_id, CAST(listed_time AS TIMESTAMP) AS listed_time,
       "Time", "Date", "Month", "Quarter", "Year"
FROM stored_facts f JOIN stored_companies USING (company_id) JOIN stored_salaries USING (salary_id)
JOIN stored_dates USING (date_id)
"""


def test_reconciliation_finds_a_missing_entry(spark):
    root = sf("sf0.001")
    log, tables = spark.read.parquet(f"{root}/etl_log.parquet"), stored.read_stored(spark, root)
    last = log.where("table_name = 'DimDates'").orderBy(F.desc("id")).first()
    before, after = (
        {r.table_name: r.unlogged_rows for r in stored.reconcile(x, tables).collect()}
        for x in (log, log.where(F.col("id") != last.id))
    )
    lost = int(last.description.split()[1])
    assert {k: after[k] - before[k] for k in before} == {k: lost * (k == "DimDates") for k in before}


def test_a_repaired_warehouse_needs_no_repair(spark, scratch):
    stored.repair(stored.read_stored(spark, sf("odd")), f"{scratch}/once")
    repaired = {x: spark.read.parquet(f"{scratch}/once/{x}") for x in stored.STORED_FILES}
    again = stored.repair(repaired, f"{scratch}/twice")
    assert all(rows.where("reason IS NOT NULL").count() == 0 < rows.count() for rows in again.values())
