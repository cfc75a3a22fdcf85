"""Whitening of embeddings: uncorrelated components of equal spread.

Entries become whole numbers, so every sum over all vectors is exact whatever
the order of adding. Covariances come from squares alone: tasks add up the
squared centred values of each dimension and of the sum of each two dimensions,
and cov(a, b) = (var(a + b) - var(a) - var(b)) / 2. The driver gets one number for
each two dimensions, never a vector.

Vectors that are null or hold a null or non-finite entry are left out. Shorter
vectors count as if zeros followed. Repeated rows count and come back as often as
they are there. Vectors without any spread, and an empty table, have no components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm.corpus import read_corpus
from jobmart.session import cut_lineage

COMPONENTS = 8
#: An entry c counts as the whole number floor(SCALE * c) + SHIFT, up to LARGEST in size before the shift.
SCALE, SHIFT, LARGEST = 1024, 100_000, 1 << 40
#: Components with less than this share of all variance are rounding errors.
LEAST_SHARE = 1e-12
INT64 = 1 << 62
TOTALS = pa.schema([("a", pa.int32()), ("b", pa.int32()), ("total", pa.decimal128(38, 0))])


def whole_entries(column: pa.Array, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors count, and their scaled entries without the shift, a row each."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(column)), lengths)
    places = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    counts = column.is_valid().to_numpy(zero_copy_only=False).copy()
    counts[rows[~np.isfinite(values)]] = False
    table = np.zeros((len(column), lengths.max(initial=0) if width is None else width))
    with np.errstate(invalid="ignore", over="ignore"):
        table[rows, places] = np.clip(np.floor(SCALE * values), -LARGEST, LARGEST)
    return counts, table[counts].astype(np.int64)


def _exact(table: np.ndarray, factor: int) -> np.ndarray:
    """The table in Python's whole numbers where sums of ``factor`` times its squares could pass 64 bits."""
    top = int(np.abs(table).max(initial=0))
    return table if top * top * factor < INT64 else table.astype(object)


def _emit(totals: dict[tuple[int, int], int]) -> pa.RecordBatch:
    places = list(totals)
    values = pa.array([Decimal(int(totals[x])) for x in places], pa.decimal128(38, 0))
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in places], pa.int32()) for i in (0, 1)] + [values], schema=TOTALS)


def _sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per dimension (a) its sum; the number of vectors stands at a = -1."""
    totals = {(-1, -1): 0}
    for batch in batches:
        _, table = whole_entries(batch.column(0))
        totals[-1, -1] += len(table)
        for place, x in enumerate(table.sum(axis=0).tolist()):
            totals[place, place] = totals.get((place, place), 0) + x
    yield _emit(totals)


def squares_of_sums(table: np.ndarray) -> dict[tuple[int, int], int]:
    """Sums of squares of each column (a, a), and of the sum of each two columns (a, b)."""
    columns = np.ascontiguousarray(_exact(table, 4 * max(1, len(table))).T)
    found = {}
    for a, column in enumerate(columns):
        found[a, a] = int((column * column).sum())
        both = columns[a + 1 :] + column
        found |= {(a, a + 1 + k): int(x) for k, x in enumerate((both * both).sum(axis=1))}
    return found


@dataclass
class Whitening:
    """Fitted components: ``sums`` of the shifted entries over ``n`` vectors, eigenvalues and unit eigenvectors."""

    n: int
    sums: list[int]
    trace: float
    values: np.ndarray
    axes: np.ndarray

    def centre(self) -> tuple[np.ndarray, list[int]]:
        """The whole number nearest to each mean, and n times what the mean has beyond it."""
        near = [(2 * x + self.n) // (2 * self.n) for x in self.sums]
        return np.array(near, np.int64), [x - self.n * m for x, m in zip(self.sums, near, strict=True)]

    def explained(self) -> list[float]:
        return [float(x / self.trace) for x in self.values]


def covariances(squares: dict[tuple[int, int], int], rests: list[int], n: int) -> np.ndarray:
    """The covariance matrix from sums of squares of centred values, whose own sums are ``rests``; exact up to the last step."""

    def spread(a: int, b: int) -> int:  # n * n times the variance of a column or of the sum of two
        rest = rests[a] if a == b else rests[a] + rests[b]
        return n * squares[a, b] - rest * rest

    width = len(rests)
    found = np.zeros((width, width))
    for a in range(width):
        found[a, a] = spread(a, a) / (n * n)
        for b in range(a + 1, width):
            found[a, b] = found[b, a] = (spread(a, b) - spread(a, a) - spread(b, b)) / (2 * n * n)
    return found


def fit(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """The first components of all vectors by falling variance, from two passes over them."""
    column = vectors.select(F.col(vector).cast("array<double>").alias("vector"))

    def totals(step) -> dict[tuple[int, int], int]:
        found = column.mapInArrow(step, "a int, b int, total decimal(38,0)").groupBy("a", "b")
        return {(r.a, r.b): int(r.total) for r in found.agg(F.sum("total").cast("decimal(38,0)").alias("total")).collect()}

    sums = totals(_sums)
    n = sums.pop((-1, -1), 0)
    model = Whitening(n, [x + n * SHIFT for _, x in sorted(sums.items())], 0.0, np.zeros(0), np.zeros((len(sums), 0)))
    if not n or not sums:
        return model
    near, rests = model.centre()

    def squares(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int], int] = {}
        for batch in batches:
            _, table = whole_entries(batch.column(0), len(near))
            for pair, x in squares_of_sums(table + SHIFT - near).items():
                found[pair] = found.get(pair, 0) + x
        if found:
            yield _emit(found)

    matrix = covariances(totals(squares), rests, n)
    values, axes = np.linalg.eigh(matrix)
    trace = float(np.trace(matrix))
    chosen = [k for k in np.argsort(values)[::-1][:components] if values[k] > LEAST_SHARE * trace]
    model.trace, model.values, model.axes = trace, values[chosen], axes[:, chosen]
    return model


def whiten(vectors: DataFrame, model: Whitening, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(vec_id, deviation, whitened) of every vector that counts.

    ``whitened`` has a value for each component, and ``deviation`` is the exact sum over
    dimensions of (n * x - sum)^2; null if it has over 38 digits.
    """
    rows = vectors.select(F.col(key).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    kind = rows.schema["vec_id"].dataType.simpleString()
    if not model.n:
        return rows.limit(0).selectExpr("vec_id", "CAST(NULL AS decimal(38,0)) AS deviation", "vector AS whitened")
    near, rests = model.centre()
    n, own = model.n, sum(x * x for x in rests)
    scaled = model.axes / np.sqrt(model.values)
    beyond = np.array([x / n for x in rests])

    def turn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, table = whole_entries(batch.column(1), len(near))
            table = table + SHIFT - near
            plain = _exact(table, max(1, len(near)))
            squares = (plain * plain).sum(axis=1)
            cross = table.astype(object) @ np.array(rests, object) if _wide(table, rests) else table @ np.array(rests, np.int64)
            exact = [n * n * int(a) - 2 * n * int(b) + own for a, b in zip(squares, cross, strict=True)]
            turned = (table - beyond) @ scaled
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).filter(pa.array(counts)),
                    pa.array([Decimal(x) if x < 10**38 else None for x in exact], pa.decimal128(38, 0)),
                    pa.array(list(turned), pa.list_(pa.float64())),
                ],
                ["vec_id", "deviation", "whitened"],
            )

    return rows.mapInArrow(turn, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")


def _wide(table: np.ndarray, rests: list[int]) -> bool:
    """Whether sums of products with ``rests`` could pass 64 bits."""
    return int(np.abs(table).max(initial=0)) * max(map(abs, rests), default=0) * max(1, len(rests)) >= INT64


def identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariances of whitened values are from the identity at most."""
    pairs = [(a, b) for a in range(components) for b in range(a, components)]
    if not pairs:
        return 0.0
    value = F.col("whitened")
    found = whitened.select(*(F.covar_pop(value[a], value[b]) for a, b in pairs)).first()
    return max(abs(x - (a == b)) for x, (a, b) in zip(found, pairs, strict=True))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Whiten all embeddings: a row for each vector and component, with how well the components hold."""
    vectors = read_corpus(spark, root, "embeddings")
    model = fit(vectors)
    rows = cut_lineage(whiten(vectors, model))
    error = identity_error(rows, len(model.values))
    shares = F.array(*map(F.lit, model.explained())).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        F.expr("try_cast(deviation AS bigint)").alias("deviation"),
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
