"""Every job of the library by name, for the command line.

Each job is a function of (spark, input folder) returning a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from jobmart.plans import analytics, approx, charts, clusters, companies, exports, quality, reports, sql_access, star, stored, warehouse
from jobmart.sources import listing
from jobmart.streaming import loads as stream_loads
from jobmart.streaming import postings as stream_postings

Job = Callable[[SparkSession, str], DataFrame]


def _public_jobs(module, names: list[str]) -> dict[str, Job]:
    return {name: getattr(module, name) for name in names}


JOBS: dict[str, Job] = {
    **_public_jobs(star, ["typed_postings", "enrich_postings", "dim_company", "dim_company_distinct",
                          "dim_salaries", "dim_dates", "fact_job_postings", "fact_snapshot"]),
    **_public_jobs(reports, ["report_company_engagement", "report_remote_apply_rate", "report_monthly_salary",
                             "report_industry_activity", "report_top_apply_rate", "run_reports"]),
    "top_industries": charts.top_industries_job,
    **_public_jobs(charts, ["top_industry_postings", "chart_views_vs_applies", "chart_salary_box",
                            "chart_company_size_share", "chart_application_type_share"]),
    **_public_jobs(analytics, [
        "company_engagement_by_id", "monthly_posting_volume", "industry_remote_share", "work_type_apply_rate",
        "salary_by_pay_period_currency", "salary_box_all_industries", "top_companies_by_postings",
        "top_jobs_by_views_per_industry", "sponsored_engagement", "quarterly_industry_trend",
        "company_size_engagement", "application_type_by_work_type", "salary_width_by_work_type",
        "apply_rate_percentile_in_industry", "cumulative_company_postings", "company_activity_span",
        "industry_salary_rank", "remote_trend_monthly", "salary_outlier_flags", "daily_engagement_growth"]),
    **_public_jobs(quality, [
        "posting_quality_report", "quarantine_invalid_postings", "duplicate_job_rows", "lookup_coverage",
        "company_name_conflicts", "industry_label_variants", "landing_file_stats", "listing_lag_histogram",
        "etl_log_daily_summary", "company_lookup_conflicts", "late_file_arrivals"]),
    "scan_csv_tree": listing.scan_csv_tree,
    **_public_jobs(exports, ["export_fact_snapshot", "export_dimension_csv", "dashboard_datasets"]),
    **_public_jobs(warehouse, ["run_etl", "audit_log", "check_primary_key", "check_foreign_key",
                               "latest_posting_counts", "dimension_orphans"]),
    **_public_jobs(stored, [
        "stored_reports", "export_stored_snapshot", "audit_reconciliation", "refresh_stored_companies",
        "repair_stored_warehouse", "load_into_stored_warehouse"]),
    "scan_warehouse": sql_access.scan_warehouse,
    **_public_jobs(companies, ["recover_jobs_without_company", "company_name_history"]),
    **_public_jobs(stream_loads, ["incremental_load_stream", "stream_load_monitor"]),
    **_public_jobs(stream_postings, ["stream_postings_per_day", "stream_company_engagement",
                                     "stream_dedupe_jobs", "stream_late_row_quarantine"]),
    **_public_jobs(approx, ["approx_distinct_companies_per_industry", "approx_salary_quantiles_by_industry",
                            "approx_top_company_names", "approx_distinct_jobs_per_month"]),
    "company_name_clusters": clusters.company_name_clusters,
}
