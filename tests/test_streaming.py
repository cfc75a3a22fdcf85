"""Streaming jobs: file-by-file arrival, restart from the checkpoint, replayed batches."""

from __future__ import annotations

import datetime
import glob
import os
import time

import pytest
from pyspark.sql import functions as F
from jobmart.sources import tables
from jobmart.streaming import postings as sp
from tests.conftest import sf


def land_files(spark, root: str, landing: str) -> list[str]:
    """Write each source file's lines as its own Parquet file, in arrival order.

    Returns the folders in arrival order; nothing is visible to a stream
    until it is moved under ``landing`` by ``publish``.
    """
    raw = tables.read_postings(spark, root)
    files = [r.src_file for r in raw.select("src_file", "ingested_at").distinct().orderBy("ingested_at", "src_file").collect()]
    staged = []
    for i, f in enumerate(files):
        out = f"{landing}_staged/{i:04d}"
        raw.where(F.col("src_file") == f).coalesce(1).write.parquet(out)
        staged.append(out)
    return staged


def publish(staged: list[str], landing: str, start: int, stop: int) -> None:
    os.makedirs(landing, exist_ok=True)
    for i in range(start, stop):
        part = glob.glob(f"{staged[i]}/*.parquet")[0]
        target = f"{landing}/{i:04d}.parquet"
        os.link(part, target)
        ts = time.time() - 1000 + i
        os.utime(target, (ts, ts))


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("landing"))
    staged = land_files(spark, sf("odd"), f"{base}/landing")
    assert len(staged) >= 3
    return base, staged


def test_late_lines_are_diverted(spark, scratch):
    # Made-up lines: one on time, one arriving 10 days after its day, one with no listing time.
    day = 1_700_000_000_000 - (1_700_000_000_000 % 86_400_000)
    rows = [
        (1, day + 1000, "f1", 1, "2023-11-15 01:00:00"),
        (2, day + 1000, "f2", 2, "2023-11-25 12:00:00"),
        (3, None, "f2", 3, "2023-11-25 12:00:00"),
    ]
    df = spark.createDataFrame(rows, "job_id long, listed_time long, src_file string, src_row long, ingested_at string")
    df = df.withColumn("ingested_at", F.to_timestamp("ingested_at"))
    step = sp.LateLineQuarantine(f"{scratch}/q", lateness_days=7)
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        step(df, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    got = step.result(spark).collect()
    assert [(r.n_lines, r.n_late) for r in got] == [(1, 1)]
    reasons = sorted(r.reason for r in spark.read.parquet(step.quarantine).collect())
    assert reasons == ["late", "null_listed_time"]


FACT_VALUES = ["job_id", "company_id", "views", "applies", "remote_allowed", "apply_rate", "salary_variation",
               "sponsored", "application_type", "formatted_work_type", "src_file"]
