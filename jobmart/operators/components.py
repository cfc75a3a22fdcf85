"""Connected components of a graph too large for one machine.

Links are rewritten until every component is a star around its smallest node.
Two steps alternate: a node's larger neighbours are hung on the smallest node
it knows, then its smaller neighbours and the node itself are. Neither step
connects or separates components, and paths shrink by a constant factor each
round, so a chain of a thousand links takes about ten rounds, not a thousand.

Every step is a partial-then-final minimum and a join that adaptive execution
can split, so one node with a third of all links does not land in one task.
The links are written to the shared folder each round: plans stay short and
lost executors recompute one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.session import cut_lineage


def _hang(links: DataFrame, of: str, others: str) -> DataFrame:
    """Links from each ``others`` node of an ``of`` node to the smallest node among them and itself."""
    least = links.groupBy(of).agg(F.min(others).alias("least")).withColumn("least", F.least("least", of))
    return links.join(least, of)


def _round(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over (node, root) links with node > root."""
    both = links.select(F.col("node").alias("u"), F.col("root").alias("v")).unionByName(
        links.select(F.col("root").alias("u"), F.col("node").alias("v"))
    )
    large = _hang(both, "u", "v").where("v > u").select(F.col("v").alias("node"), F.col("least").alias("root"))
    small = _hang(large.distinct(), "node", "root")
    return (
        small.select(F.col("root").alias("node"), F.col("least").alias("root"))
        .where("node != root")
        .unionByName(small.select("node", F.col("least").alias("root")))
        .distinct()
    )


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())


def roots(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every node that ``links`` (a, b) connects to a smaller one.

    ``root`` is the smallest node reachable. Nodes that are their component's
    smallest, or have no link but to themselves, get no row; links with a null
    end are ignored.
    """
    links = cut_lineage(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .distinct()
    )
    before = _fingerprint(links)
    while before[0]:
        links = cut_lineage(_round(links))
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    return links


def components(edges: DataFrame, node: str, key: str) -> DataFrame:
    """(node, component, component_size) for every node of ``edges`` (node, key).

    Nodes that share a key are linked; a component is named by its smallest node.
    """
    first = edges.groupBy(key).agg(F.min(node).alias("first"))
    found = roots(edges.select(node, key).join(first, key), node, "first")
    labels = (
        edges.select(node)
        .distinct()
        .join(found.select(F.col("node").alias(node), "root"), node, "left")
        .select(node, F.coalesce("root", node).alias("component"))
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return labels.join(sizes, "component").select(node, "component", "component_size")
