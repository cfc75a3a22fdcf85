"""Results do not depend on the session time zone.

Listing times are epoch milliseconds and arrival times are instants; every
calendar value is derived in UTC by integer arithmetic, so a cluster whose
session zone is not UTC gets the same rows.
"""

from __future__ import annotations

import pytest

from jobmart.plans import analytics, quality, star
from jobmart.streaming import postings as stream_postings
from tests.conftest import sf
from tests.oracle import spark_rows

JOBS = [
    star.dim_dates,
    star.fact_snapshot,
    analytics.monthly_posting_volume,
    analytics.quarterly_industry_trend,
    analytics.company_activity_span,
    quality.late_file_arrivals,
    quality.listing_lag_histogram,
    quality.landing_file_stats,
    quality.etl_log_daily_summary,
    stream_postings.stream_postings_per_day,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_in_any_zone(spark, job):
    root = sf("odd")
    old = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(sorted(spark_rows(job(spark, root)), key=repr))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert results[0] == results[1] == results[2]
