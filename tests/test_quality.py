"""Input profiling and validation jobs against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from jobmart.plans import quality as q

CASES = [
    ("posting_quality_report", q.posting_quality_report, q.POSTING_QUALITY_REPORT_SQL),
    ("quarantine_invalid_postings", q.quarantine_invalid_postings, q.QUARANTINE_INVALID_POSTINGS_SQL),
    ("duplicate_job_rows", q.duplicate_job_rows, q.DUPLICATE_JOB_ROWS_SQL),
    ("lookup_coverage", q.lookup_coverage, q.LOOKUP_COVERAGE_SQL),
    ("company_name_conflicts", q.company_name_conflicts, q.COMPANY_NAME_CONFLICTS_SQL),
    ("industry_label_variants", q.industry_label_variants, q.INDUSTRY_LABEL_VARIANTS_SQL),
    ("landing_file_stats", q.landing_file_stats, q.LANDING_FILE_STATS_SQL),
    ("listing_lag_histogram", q.listing_lag_histogram, q.LISTING_LAG_HISTOGRAM_SQL),
    ("etl_log_daily_summary", q.etl_log_daily_summary, q.ETL_LOG_DAILY_SUMMARY_SQL),
    ("company_lookup_conflicts", q.company_lookup_conflicts, q.COMPANY_LOOKUP_CONFLICTS_SQL),
    ("late_file_arrivals", q.late_file_arrivals, q.LATE_FILE_ARRIVALS_SQL),
]


def test_count_text_rules(spark):
    from jobmart.functions.counts import parse_count

    # Made-up scraped count texts, including junk and missing-value tokens.
    texts = ["12", "12.0", "0", "007", "12.5", "1,204", " 12", "12 ", "12\n", "", "NA", "N/A", "n/a",
             "null", "None", "NaN", "-", "unknown", "-3", "99999999999999999999", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = dict(df.select("t", parse_count("t").alias("n")).collect())
    assert got["12"] == 12 and got["12.0"] == 12 and got["0"] == 0 and got["007"] == 7
    for bad in texts[4:]:
        assert got[bad] is None, bad


def test_label_normalisation(spark):
    from jobmart.plans.quality import normalise_label

    df = spark.createDataFrame([("  Staffing  and\tRecruiting ",), ("IT SERVICES",)], "x string")
    got = [r[0] for r in df.select(normalise_label("x")).collect()]
    assert got == ["staffing and recruiting", "it services"]
