"""Connected components, using the alternating star method of Kiveris et al. (SoCC 2014).

The root of a large component becomes a hot key, so the joins on nodes are salted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatebook.operators.skew import find_hot_keys, salted_join
from gatebook.sources.scratch import Scratch


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Direct edges from the larger ``node`` to the smaller, dropping self-loops and duplicates."""
    endpoints = F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias(
        "parent"
    )
    return edges.select(*endpoints).filter("node <> parent").distinct()


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Redirect edges to grandparents, then attach each node and its parents to the minimum parent."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    redirected = salted_join(edges, grandparents, ["parent"], "node", "left")
    redirected = redirected.select(
        "node", F.coalesce("least", "parent").alias("parent")
    ).distinct()
    hot_keys = find_hot_keys(edges, ["node"], "parent")
    joined = salted_join(
        redirected, _get_min_parents(redirected), ["node"], "parent", busy=hot_keys
    )
    return _canonicalize_edges(
        joined.select(F.explode(F.array("node", "parent")).alias("node"), "least")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("end", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), F.count("*").alias("edges")
    )
    return degrees.filter("end = 0 AND edges > 1").isEmpty()


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its smallest reachable node as ``component``.

    Each iteration roughly halves every path length. Its result is checkpointed, so query plans stay
    small and a lost executor costs at most one iteration.
    """
    edges = scratch.save(_canonicalize_edges(edges))
    while not _is_star_forest(edges):
        edges = scratch.save(_compress_paths(edges))
    roots = edges.select("parent").distinct().select("parent", "parent")
    return edges.union(roots).toDF("node", "component")
