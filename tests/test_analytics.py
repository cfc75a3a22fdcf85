"""Snapshot analyses against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from jobmart.plans import analytics as a

CASES = [
    ("company_engagement_by_id", a.company_engagement_by_id, a.COMPANY_ENGAGEMENT_BY_ID_SQL),
    ("monthly_posting_volume", a.monthly_posting_volume, a.MONTHLY_POSTING_VOLUME_SQL),
    ("industry_remote_share", a.industry_remote_share, a.INDUSTRY_REMOTE_SHARE_SQL),
    ("work_type_apply_rate", a.work_type_apply_rate, a.WORK_TYPE_APPLY_RATE_SQL),
    ("salary_by_pay_period_currency", a.salary_by_pay_period_currency, a.SALARY_BY_PAY_PERIOD_CURRENCY_SQL),
    ("salary_box_all_industries", a.salary_box_all_industries, a.SALARY_BOX_ALL_INDUSTRIES_SQL),
    ("top_companies_by_postings", a.top_companies_by_postings, a.TOP_COMPANIES_BY_POSTINGS_SQL),
    ("top_jobs_by_views_per_industry", a.top_jobs_by_views_per_industry, a.TOP_JOBS_BY_VIEWS_PER_INDUSTRY_SQL),
    ("sponsored_engagement", a.sponsored_engagement, a.SPONSORED_ENGAGEMENT_SQL),
    ("quarterly_industry_trend", a.quarterly_industry_trend, a.QUARTERLY_INDUSTRY_TREND_SQL),
    ("company_size_engagement", a.company_size_engagement, a.COMPANY_SIZE_ENGAGEMENT_SQL),
    ("application_type_by_work_type", a.application_type_by_work_type, a.APPLICATION_TYPE_BY_WORK_TYPE_SQL),
    ("salary_width_by_work_type", a.salary_width_by_work_type, a.SALARY_WIDTH_BY_WORK_TYPE_SQL),
    ("apply_rate_percentile_in_industry", a.apply_rate_percentile_in_industry, a.APPLY_RATE_PERCENTILE_IN_INDUSTRY_SQL),
    ("cumulative_company_postings", a.cumulative_company_postings, a.CUMULATIVE_COMPANY_POSTINGS_SQL),
    ("company_activity_span", a.company_activity_span, a.COMPANY_ACTIVITY_SPAN_SQL),
    ("industry_salary_rank", a.industry_salary_rank, a.INDUSTRY_SALARY_RANK_SQL),
    ("remote_trend_monthly", a.remote_trend_monthly, a.REMOTE_TREND_MONTHLY_SQL),
    ("salary_outlier_flags", a.salary_outlier_flags, a.SALARY_OUTLIER_FLAGS_SQL),
]


def test_box_stats_example(spark):
    """1, 2, 3, 4, 6, 100: quartiles 2, 3.5, 6; whiskers 1 and 6; one outlier."""
    from jobmart.operators.ranks import box_stats

    df = spark.createDataFrame([("a", float(x)) for x in (1, 2, 3, 4, 6, 100)] + [("b", 5.0), (None, 7.0), (None, None)], "g string, x double")
    got = {r["g"]: r for r in box_stats(df, ["g"], "x").collect()}
    a_ = got["a"]
    assert (a_.n, a_.q1, a_.median, a_.q3, a_.lower_whisker, a_.upper_whisker, a_.n_outliers) == (6, 2.0, 3.5, 6.0, 1.0, 6.0, 1)
    assert (got["b"].q1, got["b"].median, got["b"].n) == (5.0, 5.0, 1)
    assert got[None].n == 1


def test_ranks_split_hot_group(spark):
    """One group holding most values, many ties: ranks equal a brute-force count."""
    from jobmart.operators.ranks import value_ranks

    rows = [("hot", float(i % 50)) for i in range(3000)] + [("cold", float(i)) for i in range(7)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {(r.g, r.x): (r.rank_lo, r.rank_hi) for r in value_ranks(df, ["g"], "x", n_buckets=8).collect()}
    for (g, x), (lo, hi) in got.items():
        vals = [v for gg, v in rows if gg == g]
        assert lo == 1 + sum(v < x for v in vals)
        assert hi == sum(v <= x for v in vals)


def _brute_box(xs):
    xs = sorted(xs)
    n = len(xs)

    def q(p):
        h = min(max(n * p + 0.5, 1.0), float(n))
        lo = int(h)
        hi = min(lo + 1, n)
        return xs[lo - 1] + (h - lo) * (xs[hi - 1] - xs[lo - 1])

    q1, med, q3 = q(0.25), q(0.5), q(0.75)
    lf, uf = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    lw = min(x for x in xs if x >= lf)
    uw = max(x for x in xs if x <= uf)
    return (n, q1, med, q3, lw, uw, sum(1 for x in xs if x < lf or x > uf))


def test_box_stats_match_brute_force(spark):
    """Random groups with ties, nulls, a null group and one hot group, split into few ranges."""
    import math
    import random

    from jobmart.operators.ranks import box_stats

    rng = random.Random(7)
    rows = []
    for g in ["a", "b", None, "hot"]:
        size = 2000 if g == "hot" else rng.randint(1, 40)
        for _ in range(size):
            v = float(rng.choice([rng.randint(0, 20), rng.randint(0, 5) * 1000, 10 ** 6]))
            rows.append((g, v if rng.random() > 0.05 else None))
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: (r.n, r.q1, r.median, r.q3, r.lower_whisker, r.upper_whisker, r.n_outliers)
           for r in box_stats(df, ["g"], "x", n_buckets=4).collect()}
    for g in ["a", "b", None, "hot"]:
        xs = [v for gg, v in rows if gg == g and v is not None]
        if not xs:
            assert g not in got
            continue
        want = _brute_box(xs)
        assert got[g][0] == want[0] and got[g][6] == want[6]
        for a, b in zip(got[g][1:6], want[1:6]):
            assert math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9), (g, got[g], want)
