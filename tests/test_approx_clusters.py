"""Approximate summaries within their error bounds, and name clusters against a closure."""

from __future__ import annotations

import math

import pytest

from jobmart.operators.components import components
from jobmart.plans import approx, clusters


def test_components_follow_long_chains(spark):
    """A chain a1-k1-a2-k2-...: every id ends in one cluster labelled by the smallest id."""
    edges = [(i, f"k{i}") for i in range(1, 30)] + [(i + 1, f"k{i}") for i in range(1, 30)] + [(100, "lonely")]
    df = spark.createDataFrame(edges, "id long, k string")
    got = {r.id: (r.component, r.component_size) for r in components(df, "id", "k").collect()}
    assert all(got[i] == (1, 30) for i in range(1, 31))
    assert got[100] == (100, 1)
