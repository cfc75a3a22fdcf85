"""Loading the warehouse, its audit log, key checks and the latest-counts upsert."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobmart.operators import checks
from jobmart.plans import star, warehouse as w
from tests.conftest import sf


def _counts(df):
    return {r.table_name: r.rows_appended for r in df.collect()}


def test_first_load_then_rerun_adds_nothing(spark, scratch):
    root = sf("odd")
    wh = w.Warehouse(spark, f"{scratch}/wh")
    s = star.Star.from_root(spark, root)
    first = _counts(w.load_star(s, wh, clock=lambda: "2024-01-02 09:00:00"))
    n_fact = s.fact.count()
    assert first == {
        "DimCompany": s.dim_company.count(),
        "DimSalaries": n_fact,
        "DimDates": n_fact,
        "FactJobPostings": n_fact,
    }
    log1 = wh.read("ETLLog").count()
    assert log1 == 4
    second = _counts(w.load_star(star.Star.from_root(spark, root), wh, clock=lambda: "2024-01-03 09:00:00"))
    assert set(second.values()) == {0}
    assert wh.read("ETLLog").count() == log1
    # Stored keys stay unique and every fact key resolves.
    fact = wh.read("FactJobPostings")
    assert fact.count() == fact.select("job_id").distinct().count()
    for fk, table in (("company_id", "DimCompany"), ("salary_id", "DimSalaries"), ("date_id", "DimDates")):
        key = {"DimCompany": "company_id", "DimSalaries": "salary_id", "DimDates": "date_id"}[table]
        dim = wh.read(table).select(F.col(key).alias("k"))
        assert fact.join(dim, fact[fk] == dim.k, "left_anti").count() == 0


def test_later_load_continues_keys(spark, scratch):
    """A second input with new jobs appends them with keys above the stored maximum."""
    root = sf("sf0.001")
    wh = w.Warehouse(spark, f"{scratch}/wh")
    full = star.Star.from_root(spark, root)
    early = full.postings.where(F.col("src_row") <= 500)
    w.load_star(star.Star(early, full.companies, full.company_industries), wh)
    top = wh.read("DimSalaries").agg(F.max("salary_id")).first()[0]
    added = _counts(w.load_star(full, wh))
    assert added["FactJobPostings"] > 0
    new_keys = wh.read("FactJobPostings").where(F.col("salary_id") > top).count()
    assert new_keys == added["FactJobPostings"]
    sal = wh.read("DimSalaries")
    assert sal.count() == sal.select("salary_id").distinct().count()


def test_repeated_keys_are_counted_by_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(checks, "KEYS_PER_TASK", 10)
    rows = spark.range(200).selectExpr("id % 100 AS id")
    found = checks.duplicate_keys(rows, "T", "id", rows=200).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.key_value, r.n_rows) for r in found) == [(k, 2) for k in range(100)]
    assert len({r.task for r in found}) > 10


def test_violation_writes_nothing(spark, scratch):
    wh = w.Warehouse(spark, f"{scratch}/wh").create_tables()
    s = star.Star.from_root(spark, sf("sf0.001"))
    # Made-up stored rows: a company of new facts is listed twice, which breaks DimCompany's key, so the load must stop.
    company = s.fact.select("company_id").first()[0]
    twice = spark.createDataFrame([(company, "A", "1", "X"), (company, "B", "2", "Y")], "company_id bigint, company_name string, company_size string, industry string")
    wh.append("DimCompany", twice)
    before = {t: wh.read(t).count() for t in ("DimCompany", "DimDates", "FactJobPostings", "ETLLog")}
    with pytest.raises(w.LoadRejected):
        w.load_star(s, wh)
    assert {t: wh.read(t).count() for t in before} == before


def test_audit_entries_continue_ids(spark):
    root = sf("sf0.001")
    entries = w.audit_log(spark, root).orderBy("id").collect()
    max_id = spark.read.parquet(f"{root}/etl_log.parquet").agg(F.max("id")).first()[0]
    assert [e.id for e in entries] == list(range(max_id + 1, max_id + 1 + len(entries)))
    assert [e.table_name for e in entries] == ["DimCompany", "DimSalaries", "DimDates", "FactJobPostings"]
    for e in entries:
        assert e.action == "INSERT"
        assert e.description == f"Appended {e.rows_appended} new rows into {e.table_name}"
    assert len({e.timestamp for e in entries}) == 1


def test_foreign_key_check_finds_orphans(spark):
    from jobmart.operators.checks import foreign_key_violations

    fact = spark.createDataFrame([(1, 10), (2, 99), (3, None)], "job_id bigint, salary_id bigint")
    dim = spark.createDataFrame([(10,)], "salary_id bigint")
    got = foreign_key_violations(fact, {"salary_id": (dim, "salary_id")}).collect()
    assert [(r.fk_column, r.job_id, r.key_value) for r in got] == [("salary_id", 2, 99)]


def test_counts_merged_file_by_file_equal_those_merged_at_once(spark, scratch):
    lines = star.Star.from_root(spark, sf("odd")).typed
    files = [r.src_file for r in lines.select("src_file").distinct().orderBy("src_file").collect()]
    table = w.VersionedTable(spark, f"{scratch}/latest")
    for file in [*reversed(files), files[0]]:  # newest first, and one of them again
        found = w.upsert_latest_counts(table, lines.where(F.col("src_file") == file))
    at_once = w.latest_counts(w.counts_by_file(lines))
    assert found.exceptAll(at_once).count() == at_once.exceptAll(found).count() == 0


def test_versions_stay_readable_and_survive_a_crashed_write(spark, scratch):
    lines = star.Star.from_root(spark, sf("odd")).typed
    table = w.VersionedTable(spark, f"{scratch}/latest")
    first = w.upsert_latest_counts(table, lines.where(F.col("src_row") <= 4000)).count()
    broken = lines.withColumn("views", F.raise_error(F.lit("made up for the test")).cast("bigint"))
    with pytest.raises(Exception, match="made up"):
        table.write_next(broken)
    assert table.latest_version() == 1
    second = w.upsert_latest_counts(table, lines)
    assert table.latest_version() == 2
    assert w.latest_counts(table.read(1)).count() == first
    assert second.count() == lines.where(F.col("job_id").isNotNull()).select("job_id").distinct().count()


TABLES = ["FactJobPostings", "DimCompany", "DimSalaries", "DimDates", "FactLineage", "ETLLog"]


@pytest.mark.parametrize("stop_before", TABLES)
def test_interrupted_load_ends_like_an_uninterrupted_one(spark, scratch, monkeypatch, stop_before):
    s = star.Star.from_root(spark, sf("sf0.001"))

    def clock():
        return "2024-01-02 09:00:00"

    whole, torn = (w.Warehouse(spark, f"{scratch}/{x}").create_tables() for x in ("whole", "torn"))
    w.load_star(s, whole, clock)
    append = w.Warehouse.append

    def failing(wh, name, rows):
        if name == stop_before:
            raise OSError("made up for the test")
        append(wh, name, rows)

    with monkeypatch.context() as patch:
        patch.setattr(w.Warehouse, "append", failing)
        with pytest.raises(OSError, match="made up"):
            w.load_star(s, torn, clock)
    assert set(_counts(w.load_star(s, torn, clock)).values()) == {0}  # the first load is completed, and adds all
    for name in TABLES:
        a, b = whole.read(name), torn.read(name)
        assert a.count() > 0 and a.exceptAll(b).count() == b.exceptAll(a).count() == 0
