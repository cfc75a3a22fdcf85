"""CSV files read by their own headers, and streamed into the warehouse. All rows are made up for the tests."""

from __future__ import annotations

import csv
import glob
import os

from jobmart.plans.csv_landing import read_posting_files
from jobmart.plans.warehouse import Warehouse
from jobmart.sources.csv_files import Layout, read_csv_landing


def write_file(path: str, rows: list, arrived: int | None = None) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as out:
        csv.writer(out).writerows(rows)
    if arrived is not None:
        os.utime(path, (arrived, arrived))


def test_each_file_is_read_by_its_own_header(spark, scratch):
    write_file(f"{scratch}/a b+c/postings.csv", [["job_id", "company_id", "views", "applies"], [1, 10, "5", "6"], [2, 20, "7", "NA"]])
    write_file(f"{scratch}/x[1]/y/postings.csv", [["company_id", "note", "job_id", "applies", "views", "Views"], [10, "a\nb", 1, "60", "50", "9"]])
    write_file(f"{scratch}/z/postings.csv", [["﻿job_id", "views"], [3, "8.0"]])
    write_file(f"{scratch}/empty/postings.csv", [])
    write_file(f"{scratch}/header/postings.csv", [["views", "job_id"]])
    write_file(f"{scratch}/z/other.csv", [["job_id"], [4]])
    rows = read_posting_files(spark, scratch).select("src_file", "job_id", "company_id", "views", "applies", "currency")
    assert sorted(map(tuple, rows.collect())) == [
        ("a b+c/postings.csv", 1, 10, 5, 6, None),
        ("a b+c/postings.csv", 2, 20, 7, None, None),
        ("x[1]/y/postings.csv", 1, 10, 50, 60, None),
        ("z/postings.csv", 3, None, 8, None, None),
    ]
    assert read_csv_landing(spark, f"file://{scratch}", "none.csv").count() == 0


def test_header_names_are_unique():
    assert Layout('a,"b,c",A,,a', []).columns() == ["a", "b,c", "A__2", "__3", "a__4"]
