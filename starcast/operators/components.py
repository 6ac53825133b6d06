"""Connected components of the bipartite user-item graph, with one edge per rating."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.ratings import union_sides
from starcast.operators.skew import lookup, mark_hot_keys
from starcast.workspace import materialize


def rating_components(train: DataFrame) -> DataFrame:
    """Return each id's ``component``, labelled by its smallest item id, with its ``n_users`` and ``n_items``.

    Each user is first contracted into their most-rated item (their anchor), leaving an item-only graph.
    This keeps at most one edge per rating and lets most of the graph contract into a very popular item.
    """
    ratings = mark_hot_keys(train)
    item_counts = materialize(ratings.groupBy("item_id").agg(F.expr("count(*) AS n")))
    most_rated_item = F.expr("max(struct(n, item_id)).item_id AS node")
    anchors = materialize(
        lookup(ratings, item_counts, "item_id").groupBy("user_id").agg(most_rated_item)
    )
    labels = _component_labels(
        lookup(ratings, anchors, "user_id").selectExpr("node", "item_id AS other")
    )

    nodes = union_sides(
        anchors, item_counts.selectExpr("item_id", "item_id AS node"), "node"
    )
    members = mark_hot_keys(
        materialize(_relabel_nodes(nodes, "node", labels)), ["node"]
    )
    components = members.groupBy("node").agg(
        F.expr("min(id) FILTER (WHERE side = 'item') AS component"),
        F.expr("count_if(side = 'user') AS n_users"),
        F.expr("count_if(side = 'item') AS n_items"),
    )
    return lookup(members, materialize(components), "node").select(
        "side", "id", "component", "n_users", "n_items"
    )


def _component_labels(edges: DataFrame) -> DataFrame:
    """Map each non-isolated ``node`` to a ``target`` label that identifies its connected component.

    Uses randomized contraction: each iteration merges every node into the highest-ranked node among itself
    and its neighbours. The graph shrinks by a constant factor, so even a long chain takes O(log n) iterations
    (Boegeholz et al., "In-Database Connected Component Analysis", ICDE 2020). Ranks are random, except
    that high-degree nodes take priority.
    """
    mappings = []
    edges = _to_simple_graph(edges)
    while not edges.isEmpty():
        rank = F.expr(
            f"struct(floor(log2(count(*))), xxhash64(node, {len(mappings)}), node) AS rank"
        )
        ranks = edges.groupBy("node").agg(rank)
        candidates = (
            lookup(edges, ranks.toDF("other", "rank"), "other")
            .select("node", "rank")
            .union(ranks)
        )
        mappings.append(
            materialize(
                candidates.groupBy("node").agg(F.expr("max(rank).node AS target"))
            )
        )
        edges = _to_simple_graph(
            _relabel_nodes(
                _relabel_nodes(edges, "node", mappings[-1]), "other", mappings[-1]
            )
        )

    labels = mappings.pop() if mappings else edges.toDF("node", "target")
    while mappings:
        labels = materialize(
            _relabel_nodes(mark_hot_keys(mappings.pop(), ["target"]), "target", labels)
        )
    return labels


def _to_simple_graph(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate edges, and store each remaining edge in both directions."""
    symmetric_edges = edges.filter("node != other").selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    return mark_hot_keys(materialize(symmetric_edges.distinct()), ["node", "other"])


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its ``target`` in ``mapping``, leaving unmapped nodes unchanged."""
    joined = lookup(
        df, mapping.selectExpr(f"node AS {column}", "target AS moved_to"), column
    )
    return joined.withColumn(column, F.coalesce("moved_to", column)).select(df.columns)
