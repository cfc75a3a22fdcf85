"""Whitening compared with covariances in exact fractions. All vectors are made up."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobmart.llm import whitening as w

SCHEMA = "vec_id long, embedding array<float>, n string, place string"


def rows_of(vectors) -> list[tuple]:
    return [(k, v, "clash", "clash") for k, v in enumerate(vectors)]


def test_components_match_exact_covariances(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((300, 4)) @ rng.standard_normal((4, 10)) * 0.1 + rng.standard_normal((300, 10)) * 0.02
    vectors = [[float(x) for x in row] for row in base.astype(np.float32)]
    odd = [None, [None, 1.0], [float("nan")] * 10, [float("inf")] + [0.0] * 9]
    table = spark.createDataFrame(rows_of([*vectors, *vectors[:5], *odd]), SCHEMA).repartition(5)
    model = w.fit(table)
    x = [[int(np.floor(1024 * c)) + 100_000 for c in v] for v in [*vectors, *vectors[:5]]]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    assert (model.n, model.sums) == (n, sums)
    centred = [[Fraction(c) - Fraction(s, n) for c, s in zip(v, sums)] for v in x]
    exact = np.array([[float(sum(v[a] * v[b] for v in centred) / n) for b in range(10)] for a in range(10)])
    np.testing.assert_allclose(model.axes.T @ exact @ model.axes, np.diag(model.values), atol=1e-8 * model.trace)
    np.testing.assert_allclose(model.values, np.linalg.eigvalsh(exact)[::-1][:8], rtol=1e-9)
    assert model.trace == pytest.approx(np.trace(exact), rel=1e-12)
    got = {r.vec_id: r for r in w.whiten(table, model).collect()}
    assert len(got) == n
    for k, v in enumerate(x):
        assert got[k].deviation == sum((n * c - s) ** 2 for c, s in zip(v, sums))
        want = np.array([float(c) for c in centred[k]]) @ model.axes / np.sqrt(model.values)
        np.testing.assert_allclose(got[k].whitened, want, atol=1e-9)
    assert w.identity_error(w.whiten(table, model), 8) < 1e-8


@pytest.mark.parametrize(
    "vectors, n, components",
    [([], 0, 0), ([None], 0, 0), ([[]], 1, 0), ([[0.5, 0.25]] * 3, 3, 0), ([[1.0], [], [2.0, 3.0]], 3, 2), ([[1e30], [-1e30], [0.0]], 3, 1)],
)
def test_odd_tables(spark, vectors, n, components):
    """No vectors, equal ones, different lengths, and entries beyond the largest number that counts."""
    table = spark.createDataFrame(rows_of(vectors), SCHEMA)
    model = w.fit(table)
    rows = w.whiten(table, model).collect()
    assert (model.n, len(rows), len(model.values)) == (n, n, components)
    assert all(len(r.whitened) == components for r in rows)


def test_registered_columns(spark, scratch):
    rng = np.random.default_rng(2)
    table = spark.createDataFrame(rows_of(rng.standard_normal((50, 12)).tolist()), SCHEMA)
    table.write.parquet(f"{scratch}/embeddings.parquet")
    got = w.whitened_embeddings(spark, scratch)
    assert got.count() == 50 * 8 and got.where("component BETWEEN 1 AND 8 AND identity_error < 1e-4 AND n = 50").count() == 400
    shares = [r.explained for r in got.where(F.col("vec_id") == 0).orderBy("component").collect()]
    assert shares == sorted(shares, reverse=True) and 0 < sum(shares) < 1
