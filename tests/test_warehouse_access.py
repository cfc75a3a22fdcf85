"""SQL over the warehouse, its layout by key range, merged files, and jobs about companies."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from jobmart import __main__ as cli
from jobmart.plans import sql_access, star, warehouse as w
from tests.conftest import sf


def test_results_keep_their_types_and_own_views_come_back(spark):
    spark.range(3).createOrReplaceTempView("dimcompany")
    named = {"DimCompany": spark.createDataFrame([(1, "Tea"), (2, None)], "company_id long, industry string")}
    found = sql_access.run_statements(spark, named, {"all": "WITH x AS (SELECT * FROM dimCOMPANY) SELECT x.*, COUNT(*) OVER () FROM x -- all"})
    assert [kind for _, kind in found["all"].dtypes] == ["bigint", "string", "bigint"]
    assert spark.table("DimCompany").count() == 3
    assert sorted(r.cells for r in sql_access.as_cells(found).collect()) == [["1", "Tea", "2"], ["2", None, "2"]]
    for text in ("SELECT no_such_column FROM DimCompany", "DROP VIEW DimCompany"):
        with pytest.raises(AnalysisException):
            sql_access.run_statements(spark, named, {"x": text})
    spark.catalog.dropTempView("dimcompany")


def test_statements_from_the_command_line(spark, scratch):
    w.Warehouse(spark, f"{scratch}/wh").create_tables().append("DimCompany", spark.createDataFrame([(7, "A", "1", "Tea")], star.schemas.DIM_COMPANY))
    args = ["sql", "--warehouse", f"{scratch}/wh", "--statement", "n=SELECT company_id FROM DimCompany WHERE industry = 'Tea'"]
    assert cli.main([*args, "--output", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out/n").collect() == [(7,)]


def test_loads_read_only_the_key_ranges_of_their_jobs(spark, scratch):
    wh = w.Warehouse(spark, f"{scratch}/wh")
    jobs = spark.range(10).select((F.col("id") * w.KEYS_PER_RANGE).alias("job_id"))
    facts = jobs.select("job_id", *(F.lit(None).cast(f.dataType).alias(f.name) for f in w.schemas.FACT_JOB_POSTINGS.fields[1:]))
    wh.append("FactJobPostings", facts)  # an older warehouse, without FactKeys
    new = spark.createDataFrame([(3 * w.KEYS_PER_RANGE,), (3 * w.KEYS_PER_RANGE + 1,), (70 * w.KEYS_PER_RANGE,)], "job_id long")
    near = wh.stored_jobs(new)
    assert [r.job_id for r in near.collect()] == [3 * w.KEYS_PER_RANGE]
    assert len(near.select(F.input_file_name()).distinct().collect()) == 1
    assert "PartitionFilters: [key_range" in near._jdf.queryExecution().executedPlan().toString()
    assert len(wh.read("FactKeys").inputFiles()) == 10


def test_merged_tables_keep_their_rows_and_take_new_ones(spark, scratch):
    s = star.Star.from_root(spark, sf("sf0.001"))
    wh = w.Warehouse(spark, f"{scratch}/wh").create_tables()
    w.load_star(star.Star(s.postings.where("src_row <= 500"), s.companies, s.company_industries), wh)
    for name in ("DimDates", "FactJobPostings"):
        rows = wh.read(name)
        wh.replace(name, rows.repartition(20))
    reader = w.Warehouse(spark, wh.path).star()
    before = {name: rows.count() for name, rows in reader.items()}
    files = wh.compact()
    assert files["FactJobPostings"][0] >= 20 and {after for _, after in files.values()} == {1}
    assert {name: rows.count() for name, rows in reader.items()} == before  # opened before merging
    assert {name: rows.count() for name, rows in w.Warehouse(spark, wh.path).star().items()} == before
    assert {x for pair in wh.compact().values() for x in pair} == {1}
    w.load_star(s, w.Warehouse(spark, wh.path))
    facts = w.Warehouse(spark, wh.path).read("FactJobPostings")
    assert facts.count() == facts.select("job_id").distinct().count() > before["FactJobPostings"]
