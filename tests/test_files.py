"""CSV reading and writing, the CSV tree, exports and the dashboard refresh."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from jobmart import schemas
from jobmart.plans import exports, star
from jobmart.plans.charts import CHART_DATASETS
from jobmart.sources import csv_files
from tests.conftest import sf


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_dialect_and_null_tokens(spark, scratch):
    # A made-up landing file: a quoted field with a comma, doubled quotes and a
    # newline, then one line per missing-value token.
    tokens = ["", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "<NA>",
              "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]
    lines = ["job_id,company_name,views"]
    lines.append('1,"Bolt, Inc. ""East""\nsecond line",12.0')
    for i, t in enumerate(tokens):
        lines.append(f"{i + 2},{t},{t}")
    _write(f"{scratch}/p/postings.csv", "\n".join(lines) + "\n")
    schema = schemas.POSTINGS_RAW
    df = csv_files.read_csv_typed(spark, f"{scratch}/p/postings.csv", schema)
    rows = {r.job_id: r for r in df.collect()}
    assert len(rows) == 1 + len(tokens)
    assert rows[1].company_name == 'Bolt, Inc. "East"\nsecond line'
    assert rows[1].views == "12.0"
    for i in range(len(tokens)):
        assert rows[i + 2].company_name is None and rows[i + 2].views is None
    assert rows[1].sponsored is None  # absent column comes back all-null


def test_integer_columns_accept_float_text(spark, scratch):
    # Made-up lookup rows with float-formatted and junk ids.
    _write(f"{scratch}/c.csv", "company_id,company_size\n12.0,7\n1713397508000.0,3\n1.5,2\nabc,1\n")
    got = csv_files.read_csv_typed(spark, f"{scratch}/c.csv", schemas.COMPANIES).collect()
    assert [r.company_id for r in got] == [12, 1713397508000, None, None]


def test_strict_projection_rejects_missing_column(spark, scratch):
    import pytest

    _write(f"{scratch}/c.csv", "company_id\n1\n")
    df = csv_files.read_csv_text(spark, f"{scratch}/c.csv")
    with pytest.raises(ValueError):
        csv_files.require_columns(df, ["company_id", "company_size"])


def test_snapshot_round_trip_keeps_text(spark, scratch):
    # Made-up rows with awkward text: commas, quotes, newlines, spaces, non-ASCII.
    snap = star.fact_snapshot(spark, sf("odd"))
    odd = snap.limit(4).withColumn(
        "company_name",
        F.element_at(F.array(F.lit(' Ñandú, "Co" '), F.lit("a\nb"), F.lit(""), F.lit("NA")), (F.col("job_id") % 4 + 1).cast("int")),
    )
    exports.export_snapshot(odd, f"{scratch}/snap")
    back = exports.read_snapshot(spark, f"{scratch}/snap")
    want = odd.withColumn("company_name", F.when(F.col("company_name") != "", F.col("company_name")))
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_dashboard_datasets_counts(spark):
    root = sf("sf0.001")
    got = {r.dataset_name: r.n_rows for r in exports.dashboard_datasets(spark, root).collect()}
    assert set(got) == set(CHART_DATASETS)
    s = star.Star.from_root(spark, root)
    from jobmart.plans import charts

    rows = charts.top_industry_rows(s.fact_snapshot)
    assert got["top_industry_postings"] == rows.count()
    assert got["chart_views_vs_applies"] == rows.count()
    assert got["chart_company_size_share"] == charts.company_size_share(s.facts).count()


def test_bad_date_counts_then_drops(spark, scratch):
    """A snapshot row with an impossible date counts toward the top industries, then is dropped."""
    from jobmart.plans import charts

    snap = star.fact_snapshot(spark, sf("sf0.001"))
    exports.export_snapshot(snap, f"{scratch}/s")
    text = csv_files.read_csv_text(spark, f"{scratch}/s")
    broken = text.withColumn("Date", F.lit("2024-02-30"))
    csv_files.write_csv(broken, f"{scratch}/broken")
    back = exports.read_snapshot(spark, f"{scratch}/broken")
    assert back.where(F.col("Date").isNotNull()).count() == 0
    assert charts.top_industries(back).count() > 0
    assert charts.top_industry_rows(back).count() == 0
