"""A hand-worked case: eight made-up posting lines through every stage.

The lines include a repeated job, a job whose first line has no company, a
company with two industries, a company absent from both lookups, zero and
missing view counts, a swapped-free and a single-median salary, and listing
times on both sides of midnight and a leap day.
"""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from jobmart import schemas
from jobmart.operators.checks import primary_key_violations
from jobmart.operators.ordering import dense_row_numbers
from jobmart.plans import charts, warehouse as w
from jobmart.plans.star import Star
from jobmart.session import shared_dir
from jobmart.sources.csv_files import read_csv_typed

# Made-up landing lines (float-formatted numbers as a pandas export writes them).
POSTINGS_CSV = """job_id,company_id,company_name,views,applies,remote_allowed,min_salary,med_salary,max_salary,pay_period,currency,compensation_type,listed_time,application_type,formatted_work_type,sponsored,src_file,src_row,ingested_at
101,1.0,Acme,200.0,10.0,1.0,50000,,70000,YEARLY,USD,BASE_SALARY,1713397508000.0,Offsite,Full-time,0,f1,1,2024-05-01 09:00:00
102,2.0,"Bolt, Inc.",,5.0,,,25,,HOURLY,USD,BASE_SALARY,1704067199999.0,Onsite,Part-time,0,f1,2,2024-05-01 09:00:00
103,,,10.0,1.0,,,,,,,,1704067200000.0,Offsite,Full-time,0,f1,3,2024-05-01 09:00:00
103,1.0,Acme,40.0,4.0,,,,,,,,1704067200000.0,Offsite,Full-time,0,f1,4,2024-05-01 09:00:00
104,3.0,Acme,0.0,3.0,1.0,30000,,40000,YEARLY,USD,BASE_SALARY,1681775108000.0,Onsite,Contract,1,f1,5,2024-05-01 09:00:00
105,1.0,Acme,0.0,0.0,0.0,,,,,,,1704067200000.0,Offsite,Full-time,0,f1,6,2024-05-01 09:00:00
106,1.0,Acme,8.0,2.0,1.0,,90000,,YEARLY,USD,BASE_SALARY,1709210096000.0,Offsite,Full-time,0,f1,7,2024-05-01 09:00:00
101,1.0,Acme,999.0,99.0,1.0,1,,2,YEARLY,USD,BASE_SALARY,1713397508000.0,Offsite,Full-time,0,f1,8,2024-05-01 09:00:00
"""
COMPANIES_CSV = "company_id,company_size\n1,7\n2,3\n"
INDUSTRIES_CSV = "company_id,industry\n1,Software\n2,Finance\n2,Retail\n"


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("golden"))
    for name, text in (("postings", POSTINGS_CSV), ("companies", COMPANIES_CSV), ("company_industries", INDUSTRIES_CSV)):
        with open(os.path.join(base, f"{name}.csv"), "w", encoding="utf-8") as fh:
            fh.write(text)
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    postings = read_csv_typed(spark, f"{base}/postings.csv", schemas.POSTINGS_RAW)
    postings = spark.createDataFrame(postings.collect(), schemas.POSTINGS_RAW)
    spark.conf.set("spark.sql.session.timeZone", old)
    star = Star(
        postings,
        read_csv_typed(spark, f"{base}/companies.csv", schemas.COMPANIES),
        read_csv_typed(spark, f"{base}/company_industries.csv", schemas.COMPANY_INDUSTRIES),
    )
    return star, base


def _rows(df, *cols):
    rows = [tuple(r[c] for c in cols) for r in df.collect()]
    return sorted(rows, key=lambda row: [(v is None, v if v is not None else 0) for v in row])


def test_joined_rows_and_keys(golden):
    star, _ = golden
    assert star.enriched.count() == 9
    assert sorted(r.row_key for r in star.enriched.collect()) == list(range(1, 10))


def test_fact(golden):
    star, _ = golden
    got = {r.job_id: r for r in star.fact.collect()}
    assert sorted(got) == [101, 102, 104, 105, 106]
    want = {
        101: (1, 200, 10, 1, 5.0, 20000.0),
        102: (2, 0, 5, 2, None, None),
        104: (3, 0, 3, 6, None, 10000.0),
        105: (1, 0, 0, 7, None, None),
        106: (1, 8, 2, 8, 25.0, None),
    }
    for job, (cid, views, applies, key, rate, var) in want.items():
        r = got[job]
        assert (r.company_id, r.views, r.applies, r.salary_id, r.date_id, r.apply_rate, r.salary_variation) == (
            cid, views, applies, key, key, rate, var)


def test_dates(golden):
    star, _ = golden
    got = {r.date_id: r for r in star.dim_dates.collect()}
    assert got[1].listed_time == dt.datetime(2024, 4, 17, 23, 45, 8)
    assert got[2].listed_time == dt.datetime(2023, 12, 31, 23, 59, 59)
    assert (got[2].Time, got[2].Date, got[2].Month, got[2].Quarter, got[2].Year) == (
        "23:59:59", dt.date(2023, 12, 31), 12, 4, 2023)
    assert got[8].Date == dt.date(2024, 2, 29)


def test_companies(golden):
    star, _ = golden
    assert _rows(star.dim_company, "company_id", "company_name", "company_size", "industry") == [
        (1, "Acme", "7", "Software"), (2, "Bolt, Inc.", "3", "Finance"), (3, "Acme", None, None)]
    assert star.dim_company_distinct.count() == 4
    pk = primary_key_violations({"DimCompany": (star.dim_company_distinct, "company_id")}).collect()
    assert [(r.key_value, r.n_rows) for r in pk] == [(2, 2)]


def test_facts_of_a_first_load_are_staged_once(golden, spark, scratch):
    star, _ = golden
    folders = f"{shared_dir(spark)}/jobmart/*"
    before = set(glob.glob(folders))
    w.load_star(star, w.Warehouse(spark, f"{scratch}/wh"))
    (staged,) = set(glob.glob(folders)) - before
    facts = spark.read.parquet(f"{staged}/facts")
    assert facts.count() == 5 and "company_name" not in facts.columns


def test_charts(golden):
    star, _ = golden
    rows = charts.top_industry_rows(star.fact_snapshot)
    assert {r.job_id: r.normalized_apply_rate for r in rows.collect()} == {101: 0.2, 102: None, 105: None, 106: 1.0}
    box = {r.industry: (r.n, r.q1, r.median, r.q3, r.lower_whisker, r.upper_whisker, r.n_outliers)
           for r in charts.salary_box(rows).collect()}
    assert box == {"Software": (1, 90000.0, 90000.0, 90000.0, 90000.0, 90000.0, 0),
                   "Finance": (1, 25.0, 25.0, 25.0, 25.0, 25.0, 0)}
    assert set(_rows(charts.company_size_share(star.facts), "company_size", "n", "share")) == {
        ("7", 3, 0.6), ("3", 1, 0.2), (None, 1, 0.2)}
    assert _rows(charts.application_type_share(rows), "application_type", "n", "share") == [
        ("Offsite", 3, 0.75), ("Onsite", 1, 0.25)]


def test_lines_without_a_place_are_refused_not_lost(spark):
    """Made-up rows: the second has no line number."""
    rows = spark.createDataFrame([("f", 1), ("f", None)], "src_file string, src_row long")
    with pytest.raises(Exception, match="without a place"):
        dense_row_numbers(rows, [F.col("src_file"), F.col("src_row")], [F.col("src_row")]).collect()
