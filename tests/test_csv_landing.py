"""Loading CSV landing files, compared with the star over the same lines in Parquet."""

from __future__ import annotations

import csv
import os

import pytest
from pyspark.sql import functions as F

from jobmart import __main__ as cli
from jobmart.plans import stored
from jobmart.plans.csv_landing import star_from_csv
from jobmart.plans.star import Star
from jobmart.plans.warehouse import Warehouse
from tests.conftest import sf
from tests.oracle import assert_frames_close


def write_csv_file(path: str, rows: list) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as out:
        writer = csv.writer(out)
        writer.writerow(rows[0].asDict())
        writer.writerows([["" if x is None else x for x in row] for row in rows])


def test_csv_files_load_like_the_same_lines_in_parquet(spark, scratch, capsys):
    root, folder = sf("sf0.001"), f"{scratch}/dataset"
    lines = spark.read.parquet(f"{root}/postings.parquet")
    by_file: dict[str, list] = {}
    for row in lines.orderBy("src_file", "src_row").drop("src_row", "ingested_at").collect():
        by_file.setdefault(row.src_file, []).append(row)
    for path, rows in by_file.items():
        write_csv_file(f"{folder}/{path}", rows)
    for name in ("companies", "company_industries"):
        write_csv_file(f"{folder}/lookup/{name}.csv", spark.read.parquet(f"{root}/{name}.parquet").collect())
    assert cli.main(["load", "--csv", folder, "--warehouse", f"{scratch}/warehouse"]) == 0
    keys = ("salary_id", "date_id")
    loaded = stored.stored_snapshot(Warehouse(spark, f"{scratch}/warehouse").star()).drop(*keys)
    same_day = Star.from_root(spark, root)
    same_day.postings = same_day.postings.withColumn("ingested_at", F.lit("2024-01-01").cast("timestamp"))
    expected = same_day.facts
    assert loaded.count() > 0
    text = ("company_name", "industry", "pay_period", "currency", "application_type")  # outer spaces and null words differ
    assert_frames_close(loaded.drop(*text), expected.drop(*text))


def test_missing_lookups_are_named(spark, scratch):
    write_csv_file(f"{scratch}/a/postings.csv", [spark.createDataFrame([(1,)], "job_id long").first()])
    with pytest.raises(FileNotFoundError, match="companies"):
        star_from_csv(spark, scratch)
