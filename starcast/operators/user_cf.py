"""User-based collaborative filtering: predict a rating from similar users who rated the item.

See Resnick et al., "GroupLens", CSCW 1994. An item's block contains the full rating history of each of its raters,
so for large matrices user correlations are computed within the block, which emits only a few partial sums per pair.
Pairs that the blocks cannot handle fall back to item neighbourhoods on the transposed matrix. There a very popular
item is treated as a heavy user, which avoids generating every pair of its raters.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.ids import CompactIds
from starcast.operators.item_blocks import ItemBlocks
from starcast.operators.neighborhoods import (
    compute_neighbor_correlations,
    expand_neighbors,
    get_known_targets,
)
from starcast.operators.predictions import bound_score
from starcast.operators.rating_matrix import RatingMatrix
from starcast.operators.ratings import PAIR, transposed
from starcast.operators.skew import lookup
from starcast.workspace import materialize


def user_based_cf(train: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``n_neighbors``, ``prediction`` and ``source`` to every row of ``pairs``.

    A pair's neighbours are all other raters of its item whose Pearson correlation with its user is positive.
    The prediction is the user's mean plus the correlation-weighted average of the neighbours' mean-centred
    ratings of the item. Pairs with no neighbours get the fallback prediction.
    """
    ids = CompactIds.of(train)
    pairs = ids.encode(pairs)
    matrix = RatingMatrix.of(ids.train)
    use_blocks = ids.dictionary is not None and matrix.light_and_heavy[1] is None
    votes = (
        _compute_votes_via_item_blocks if use_blocks else _compute_votes_via_transpose
    )(pairs.select(*PAIR), matrix)
    offsets = votes.groupBy(*PAIR).agg(
        F.expr("sum(n_neighbors) AS n_neighbors"),
        F.expr("sum(votes) / sum(weight) AS shift"),
    )
    raw = lookup(offsets, matrix.fallback.user_means, "user_id").withColumn(
        "raw", F.expr("user_mean + shift")
    )
    scores = raw.select(
        *PAIR,
        "n_neighbors",
        bound_score("raw").alias("prediction"),
        F.lit("neighbors").alias("source")
    )
    return ids.restore(matrix.fallback.fill(lookup(pairs, scores, PAIR))).selectExpr(
        *ids.restore(pairs).columns,
        "coalesce(n_neighbors, 0) AS n_neighbors",
        "prediction",
        "source"
    )


def _compute_votes_via_transpose(pairs: DataFrame, matrix: RatingMatrix) -> DataFrame:
    """Return one row per pair and neighbour, with the same schema as ``ItemBlocks.rater_votes``."""
    neighbors = compute_neighbor_correlations(transposed(pairs), matrix.transposed())
    similar = transposed(neighbors.drop("user_mean")).filter(
        "neighbor_id != user_id AND pearson > 0"
    )
    return lookup(
        similar,
        matrix.fallback.user_means.toDF("neighbor_id", "neighbor_mean"),
        "neighbor_id",
    ).selectExpr(
        *PAIR,
        "1L AS n_neighbors",
        "pearson AS weight",
        "pearson * (neighbor_rating - neighbor_mean) AS votes"
    )


def _compute_votes_via_item_blocks(pairs: DataFrame, matrix: RatingMatrix) -> DataFrame:
    """Compute ``ItemBlocks.rater_votes`` for all pairs.

    A hot item has no block, so its raters are looked up in the blocks of the items that the pair's user rated.
    A correlation requires two co-rated items, so this finds every neighbour unless the user rated multiple hot
    items. Those pairs fall back to the transposed matrix.
    """
    targets = materialize(get_known_targets(pairs, matrix).select(*PAIR))
    blocks = ItemBlocks.of(matrix, targets=targets)
    rated = expand_neighbors(blocks.crowded(targets), matrix)
    rated = materialize(
        rated.selectExpr("user_id", "neighbor_id AS item_id", "item_id AS target_id")
    )
    keys = ["user_id", "target_id"]
    hot_counts = (
        blocks.crowded(rated)
        .groupBy(keys)
        .agg(F.expr("count(*) AS n"), F.expr("min(item_id) AS passed_over"))
    )
    indirect_lookups = (
        lookup(blocks.uncrowded(rated), hot_counts, keys)
        .filter("coalesce(n, 0) < 2")
        .drop("n")
    )
    direct_lookups = blocks.uncrowded(targets).withColumn("target_id", F.col("item_id"))
    block_lookups = materialize(
        direct_lookups.unionByName(indirect_lookups, allowMissingColumns=True)
    )
    votes = blocks.rater_votes(block_lookups, matrix.fallback.user_means)
    remaining = materialize(hot_counts.filter("n > 1").select(keys).toDF(*PAIR))
    return (
        votes
        if remaining.isEmpty()
        else votes.unionByName(_compute_votes_via_transpose(remaining, matrix))
    )
