"""Connected components of an undirected graph held in DataFrames.

Edges are rewritten until every component is a star around its smallest
node.  A round has two steps.  First each node links its larger neighbours
to the smallest node it knows; then it links its smaller neighbours and
itself to that node.  Links to roots replace links between neighbours, so
long chains shrink geometrically: rounds grow with the logarithm of the
component size, for any order of the node names.

Every round is written to the shared run folder and read back.  That cuts
the lineage, lets a lost executor resume from files, and gives the planner
fresh sizes instead of estimates multiplied up over earlier joins.  The
minimum per node is a partially aggregated ``groupBy`` joined back to the
edges, so the root of a giant component never gathers its members in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.plans.workspace import RunFolder


class NotConverged(RuntimeError):
    """An iterative job reached its limit of rounds before its result was stable."""


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every ``src`` has one ``dst`` and no ``dst`` is a ``src``."""
    ends = edges.select(F.col("src").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("in")).unionByName(
        edges.select(F.col("dst").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("in"))
    )
    bad = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("in").alias("in"))
    return bad.where((F.col("out") > 1) | ((F.col("out") > 0) & (F.col("in") > 0))).isEmpty()


def _round(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    low = both.groupBy("src").agg(F.min("dst").alias("low"))
    large = (
        both.where(F.col("dst") > F.col("src"))
        .join(low, "src")
        .select(F.col("dst").alias("src"), F.least("src", "low").alias("dst"))
        .distinct()
    )
    root = large.groupBy("src").agg(F.min("dst").alias("root"))
    small = large.join(root, "src").where(F.col("dst") != F.col("root"))
    return (
        small.select(F.col("dst").alias("src"), F.col("root").alias("dst"))
        .unionByName(root.select("src", F.col("root").alias("dst")))
        .distinct()
    )


def component_roots(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``(node, component)`` for every node that is not the smallest of its component.

    ``edges`` has columns ``src`` and ``dst`` of one orderable type.  Self
    links and edges with a null end are ignored; repeated and reversed
    edges count once.  Raises ``NotConverged`` rather than return labels
    that are not final.
    """
    folder = RunFolder(edges.sparkSession, "components")
    links = edges.where(F.col("src") != F.col("dst"))
    current = folder.store(
        links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    )
    for _ in range(max_rounds):
        if _is_star_forest(current):
            return current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
        current = folder.replace(_round(current))
    raise NotConverged(f"components still change after {max_rounds} rounds")


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``(node, component)``: the smallest node of each undirected component.

    ``nodes`` has one column ``node``; ends of edges that it lacks are not
    returned.
    """
    roots = component_roots(edges, max_rounds)
    return (
        nodes.select("node")
        .distinct()
        .join(roots, "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
