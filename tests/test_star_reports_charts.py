"""Star schema, reports and chart datasets against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from jobmart.plans import star
from tests.conftest import sf


def test_numbering_independent_of_bucket_size(spark):
    """Small buckets (many per file) number rows exactly like one bucket per file."""
    root = sf("sf0.001")
    a = star.Star.from_root(spark, root, lines_per_bucket=7).enriched
    b = star.Star.from_root(spark, root).enriched
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    keys = [r[0] for r in a.select("row_key").orderBy("row_key").collect()]
    assert keys == list(range(1, len(keys) + 1))


def test_session_time_zone_does_not_move_dates(spark):
    root = sf("sf0.001")
    before = star.dim_dates(spark, root).collect()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        after = star.dim_dates(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert sorted(before) == sorted(after)
