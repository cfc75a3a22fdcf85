"""Near-duplicate embeddings by a forest of random projection trees.

Each tree splits the vectors again and again by their projection on a random
direction, at the median of a bounded sample. Vectors near a split go down both
sides, so close ones seldom part; several trees make a loss in all of them
vanishingly rare. Vectors are compared only within a leaf, by exact cosines.

A leaf of any size is cut into blocks, and each pair of blocks is one group of
bounded size, so a crowded leaf spreads over many tasks. Equal vectors are one
weighted row from the start. A pair is counted only in the first leaf that its
vectors share, so groups return sums per vector and a few links that connect
them, never the pairs themselves.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm.corpus import read_corpus
from jobmart.operators.components import roots
from jobmart.session import cut_lineage

MIN_COSINE = 0.98
TREES = 6
#: Vectors that the trees are built from. More input makes larger leaves, not fewer comparisons within them.
SAMPLE_VECTORS = 20_000
#: Rows a leaf should have, and the fewest sampled vectors that are still split.
LEAF_ROWS, LEAST_SAMPLE = 1_000, 32
#: Vectors within this distance of a split, for unit vectors of 64 dimensions, go down both sides.
SPILL = 0.025
BLOCK_ROWS = 1_024


@dataclass
class Split:
    """An inner node of a tree; ``left`` and ``right`` are splits or leaf numbers."""

    direction: np.ndarray
    at: float
    left: Split | int
    right: Split | int


def grow(sample: np.ndarray, leaf_sample: int, rng: np.random.Generator, leaves: Iterator[int]) -> Split | int:
    """A tree over unit vectors whose leaves hold up to ``leaf_sample`` of them."""
    if len(sample) <= leaf_sample:
        return next(leaves)
    direction = rng.standard_normal(sample.shape[1])
    direction /= np.linalg.norm(direction)
    along = sample @ direction
    at = float(np.median(along))
    low = along < at
    if not low.any():  # all on one side: equal vectors
        return next(leaves)
    return Split(direction, at, grow(sample[low], leaf_sample, rng, leaves), grow(sample[~low], leaf_sample, rng, leaves))


def leaves_of(tree: Split | int, units: np.ndarray, spill: float) -> list[tuple[int, np.ndarray]]:
    """(leaf, row numbers) of the unit vectors; rows near a split are in several leaves."""
    found, waiting = [], [(tree, np.arange(len(units)))]
    while waiting:
        node, rows = waiting.pop()
        if not len(rows):
            continue
        if isinstance(node, int):
            found.append((node, rows))
            continue
        along = units[rows] @ node.direction
        waiting.append((node.left, rows[along < node.at + spill]))
        waiting.append((node.right, rows[along >= node.at - spill]))
    return found


def _units(vectors: list[list[float]], width: int) -> np.ndarray:
    """The vectors as unit vectors in double precision, cut or filled with zeros to ``width``."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors, strict=True):
        row[: len(vector)] = vector[:width]
    rows /= np.maximum(np.abs(rows).max(axis=1, keepdims=True, initial=0), np.finfo(float).tiny)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), np.finfo(float).tiny)


def plant(vectors: DataFrame, trees: int, seed: int) -> tuple[list[Split | int], int]:
    """A forest, and the width of its vectors, from a bounded sample of ``vectors`` (node, vector)."""
    count = vectors.count()
    sample = vectors.orderBy(F.xxhash64("node"), "node").limit(SAMPLE_VECTORS).select("vector").toArrow()
    rows = sample["vector"].to_pylist()
    width = max(map(len, rows), default=1)
    rng, leaves = np.random.default_rng(seed), itertools.count()
    leaf_sample = max(LEAST_SAMPLE, LEAF_ROWS * len(rows) // max(count, 1))
    units = _units(rows, width)
    return [grow(units, leaf_sample, rng, leaves) for _ in range(trees)], width


def _router(forest: list[Split | int], width: int) -> Callable[[pa.Array], pa.Array]:
    spill = SPILL * (64 / width) ** 0.5

    def route(vectors: pa.Array) -> pa.Array:
        units = _units(vectors.to_pylist(), width)
        own: list[list[int]] = [[] for _ in range(len(units))]
        for tree in forest:
            for leaf, rows in leaves_of(tree, units, spill):
                for row in rows:
                    own[row].append(leaf)
        return pa.array([sorted(x) for x in own], pa.list_(pa.int32()))

    return route


def _share_earlier(a: np.ndarray, b: np.ndarray, leaf: int) -> np.ndarray:
    """Whether the rows of two leaf tables have a leaf before ``leaf`` in common."""
    shared = np.zeros(len(a), bool)
    for column in a.T:
        shared |= ((column[:, None] == b) & (column[:, None] >= 0) & (column[:, None] < leaf)).any(axis=1)
    return shared


def _connected(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` rows, the first row that the pairs (a, b) connect it with."""
    label = np.arange(count)
    while True:
        before = label.copy()
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
        if (label == before).all():
            return label


def _comparer(min_cosine: float) -> Callable[[pa.Table], pa.Table]:
    def compare(group: pa.Table) -> pa.Table:
        """Links between two blocks of a leaf, or within one."""
        group = group.sort_by("node")
        leaf, low, high = (group[x][0].as_py() for x in ("leaf", "low", "high"))
        nodes, copies, block = (group[x].to_numpy() for x in ("node", "copies", "block"))
        vectors, own = group["vector"].to_pylist(), group["leaves"].to_pylist()
        units = _units(vectors, len(vectors[0]))
        table = np.array([x + [-1] * (max(map(len, own)) - len(x)) for x in own])
        left, right = np.nonzero(block == low)[0], np.nonzero(block == high)[0]
        a, b = np.nonzero(units[left] @ units[right].T >= min_cosine)
        a, b = left[a], right[b]
        if low == high:
            a, b = a[a < b], b[a < b]
        label, partners = _connected(len(nodes), a, b), np.zeros(len(nodes), np.int64)
        new = np.concatenate(
            [~_share_earlier(table[a[k : k + 65_536]], table[b[k : k + 65_536]], leaf) for k in range(0, len(a), 65_536)]
            or [np.zeros(0, bool)]
        )
        np.add.at(partners, a[new], copies[b[new]])
        np.add.at(partners, b[new], copies[a[new]])
        used = (partners > 0) | (label != np.arange(len(nodes)))
        return pa.table({"node": nodes[used], "partners": partners[used], "linked": nodes[label[used]]})

    return compare


def forest_links(
    vectors: DataFrame, min_cosine: float = MIN_COSINE, trees: int = TREES, seed: int = 7
) -> DataFrame:
    """(node, partners, linked) for ``vectors`` (node, label, vector, copies), distinct within a label.

    ``partners`` adds up, over a node's rows, to the copies of all vectors
    linked to it. The pairs (node, linked) connect what links connect.
    """
    forest, width = plant(vectors.select("node", "vector"), trees, seed)
    route = F.arrow_udf(_router(forest, width), "array<int>")
    # Vectors of different lengths are never compared.
    space = ["label", "size", "leaf"]
    members = cut_lineage(
        vectors.withColumns({"size": F.size("vector"), "leaves": route("vector")}).withColumn("leaf", F.explode("leaves"))
    )
    blocks = F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int")
    sizes = members.groupBy(space).agg(F.count(F.lit(1)).alias("rows"), blocks.alias("blocks")).where("rows > 1")
    return (
        members.join(sizes.drop("rows"), space)
        .withColumn("block", F.expr("int(pmod(xxhash64(node), blocks))"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .select(*space, "low", "high", "block", "node", "copies", "vector", "leaves")
        .groupBy(*space, "low", "high")
        .applyInArrow(_comparer(min_cosine), "node long, partners long, linked long")
    )


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    trees: int = TREES,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row; only vectors with equal labels are compared.

    Vectors that are null, empty or zero, or hold null or non-finite numbers,
    link with nothing, and neither do rows with a null label or vec_id.
    ``kept`` marks each component's smallest vec_id. Repeated rows are linked
    to each other; rows that share a vec_id share its links. Other columns are
    left out, and an empty table gives no rows.
    """
    finite = "forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    usable = F.expr(f"vec_id IS NOT NULL AND {finite} AND exists(vector, x -> x != 0)")
    rows = vectors.select(
        F.col(vec_id).cast("bigint").alias("vec_id"), F.col(label).alias("label"), F.col(embedding).alias("vector")
    ).withColumn("label", F.when(usable, F.col("label")))  # a null label joins with nothing
    distinct = cut_lineage(
        rows.where("label IS NOT NULL")
        .groupBy("label", "vector")
        .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    )
    links = cut_lineage(forest_links(distinct, min_cosine, trees))
    partners = links.groupBy("node").agg(F.sum("partners").alias("partners"))
    nodes = (
        distinct.join(partners, "node", "left")
        .join(roots(links, "node", "linked"), "node", "left")
        .select(
            "label",
            "vector",
            (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "node").alias("component_id"),
        )
    )
    return rows.join(nodes, ["label", "vector"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def embedding_components(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate component of every embedding."""
    return near_duplicate_vectors(read_corpus(spark, root, "embeddings"))
