"""The command line and its job table."""

from __future__ import annotations

from jobmart import __main__ as cli
from jobmart.jobs import JOBS
from tests.conftest import sf


def test_every_job_is_callable():
    assert len(JOBS) == 81
    assert all(callable(fn) for fn in JOBS.values())


def test_load_twice(spark, scratch):
    for _ in range(2):
        assert cli.main(["load", "--input", sf("sf0.001"), "--warehouse", f"{scratch}/wh"]) == 0
    log = spark.read.parquet(f"{scratch}/wh/ETLLog")
    assert log.count() == 4
