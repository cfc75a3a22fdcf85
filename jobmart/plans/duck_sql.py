"""DuckDB fragments shared by the statements that test the Spark plans.

They state results the direct way - a sorted list per group, indexed by
position - so they check the distributed rank operators independently.
"""

from __future__ import annotations


def hazen_sql(p: float, xs: str = "xs", n: str = "n") -> str:
    """Quantile p of the sorted list ``xs`` of length ``n``: position n*p + 0.5
    clamped to [1, n], linear between neighbours."""
    h = f"LEAST(GREATEST({n} * {p} + 0.5, 1), {n})"
    lo = f"CAST(floor({h}) AS BIGINT)"
    hi = f"CAST(LEAST(floor({h}) + 1, {n}) AS BIGINT)"
    return f"({xs}[{lo}] + ({h} - floor({h})) * ({xs}[{hi}] - {xs}[{lo}]))"


def box_stats_sql(source: str, groups: list[str], value: str) -> str:
    """CTE continuation computing box statistics of ``value`` per ``groups`` over ``source``."""
    g = ", ".join(groups)
    on = " AND ".join(f"s.{c} IS NOT DISTINCT FROM q.{c}" for c in groups)
    qg = ", ".join(f"q.{c}" for c in groups)
    return f"""
, grp AS (
  SELECT {g}, COUNT(*) AS n, list({value} ORDER BY {value}) AS xs
  FROM {source} WHERE {value} IS NOT NULL GROUP BY {g}
),
q AS (
  SELECT {g}, n, {hazen_sql(0.25)} AS q1, {hazen_sql(0.5)} AS median, {hazen_sql(0.75)} AS q3
  FROM grp
)
SELECT {qg}, q.n, q.q1, q.median, q.q3,
       MIN(s.{value}) FILTER (WHERE s.{value} >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       MAX(s.{value}) FILTER (WHERE s.{value} <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       COUNT(*) FILTER (WHERE s.{value} < q.q1 - 1.5 * (q.q3 - q.q1)
                           OR s.{value} > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN {source} s ON {on} AND s.{value} IS NOT NULL
GROUP BY {qg}, q.n, q.q1, q.median, q.q3
"""
