"""Graph helpers: collapsing exact duplicates into nodes, and local and distributed connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.skew import lookup, mark_hot_keys
from starcast.workspace import RollingCheckpointer, materialize


def distinct_nodes(df: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in ``id`` into a ``node``, with its ``first_id`` and number of ``copies``.

    Node ids are assigned in order of ``first_id`` (nulls last), then ``digest``.
    """
    grouped = df.groupBy(df.drop("id").columns).agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies")
    )
    sorted_nodes = grouped.orderBy(F.asc_nulls_last("first_id"), "digest")
    return materialize(sorted_nodes.withColumn("node", F.monotonically_increasing_id()))


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest id reachable via ``edges`` (``node``, ``other``), and root flag ``leads``."""
    roots = lookup(
        _contract_to_stars(edges),
        nodes.selectExpr("node AS parent", "first_id AS root_id"),
        "parent",
    )
    return nodes.join(roots, F.col("node") == F.col("child"), "left").selectExpr(
        *nodes.columns,
        "coalesce(root_id, first_id) AS component_id",
        "child IS NULL AS leads",
    )


def join_by_digest(df: DataFrame, nodes: DataFrame) -> DataFrame:
    """Left-join each row to its node on ``digest``. Heavily duplicated digests are salted to avoid skew."""
    join_keys = ["high", "low"]
    keyed = mark_hot_keys(df.select("*", "digest.*"), join_keys)
    return lookup(keyed, nodes.select("*", "digest.*").drop("digest"), join_keys).drop(
        *join_keys
    )


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract the graph until each ``child`` has a single edge, to its component's smallest node (``parent``).

    Each iteration shortcuts a node's edge to its smallest neighbour to point at its grandparent, and moves its other
    edges to that neighbour. The edge count never grows, and long chains converge in few iterations (Liu and Tarjan,
    "Simple Concurrent Connected Components Algorithms", 2022).
    """
    checkpoint = RollingCheckpointer(keep=1)
    while True:
        directed = edges.filter("node != other").selectExpr(
            "greatest(node, other) child", "least(node, other) parent"
        )
        distinct_edges = mark_hot_keys(directed, ["child", "parent"]).distinct()
        min_parents = distinct_edges.groupBy("child").agg(
            F.min("parent").alias("lowest")
        )
        joined = checkpoint(
            lookup(
                lookup(distinct_edges, min_parents, "child"),
                min_parents.toDF("parent", "grandparent"),
                "parent",
            )
        )
        if not joined.filter("parent != lowest OR grandparent IS NOT NULL").count():
            return joined.select("child", "parent")
        edges = joined.selectExpr(
            "if(parent = lowest, child, lowest) AS node",
            "coalesce(grandparent, parent) AS other",
        )


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union ``left[i]`` with ``right[i]`` in place. ``labels`` maps each node to its component's smallest member."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]
