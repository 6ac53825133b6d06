"""Neighbourhoods of target (user, item) pairs: the items the user rated and their similarity to the target item.

A neighbour row has the pair's ``user_id`` and ``item_id``, a ``neighbor_id``, the user's latest
``neighbor_rating`` of it and ``n_rows``, the number of times the user rated it.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.correlation import centred_sums, pearson
from starcast.operators.item_blocks import ItemBlocks, heavy_users
from starcast.operators.pairing import (
    ITEM_PAIR,
    Histories,
    symmetrize_pairs,
    find_co_ratings,
    canonicalize_pairs,
    lookup_item_pair,
    prefilter_item_pairs,
)
from starcast.operators.rating_matrix import RatingMatrix
from starcast.operators.ratings import PAIR
from starcast.operators.similarity import (
    add_co_rating_sums,
    correlations,
    sum_co_ratings,
)
from starcast.operators.skew import get_hot_shares, lookup, tiled_join
from starcast.session import is_small
from starcast.workspace import materialize


def get_known_targets(pairs: DataFrame, matrix: RatingMatrix) -> DataFrame:
    """Return the distinct pairs whose user and item are both in the matrix, with their ``user_mean``."""
    known_items = lookup(
        pairs.select(*PAIR).distinct(),
        matrix.joinable_fallback.item_means,
        "item_id",
        "left_semi",
    )
    return lookup(known_items, matrix.fallback.user_means, "user_id", "inner")


def _to_neighbor_columns(cells: DataFrame) -> DataFrame:
    return cells.selectExpr(
        "user_id", "item_id AS neighbor_id", "rating AS neighbor_rating", "n_rows"
    )


def _expand_targets(targets: DataFrame, matrix: Histories) -> DataFrame:
    def join_histories(histories: Histories) -> DataFrame:
        if histories.longest_history > histories.tile_rows:
            return tiled_join(
                targets,
                _to_neighbor_columns(histories.cells),
                "user_id",
                histories.tile_rows,
            )
        # The join fans out heavily, so use a sort-merge join rather than run it in the few tasks that read the targets.
        neighbors = _to_neighbor_columns(histories.cells).hint("merge")
        if histories.stored_by_user and not get_hot_shares(targets, "user_id"):
            return targets.join(neighbors, "user_id")
        return lookup(targets, neighbors, "user_id", "inner")

    return reduce(DataFrame.unionByName, map(join_histories, matrix.by_length))


def expand_neighbors(pairs: DataFrame, matrix: RatingMatrix) -> DataFrame:
    """Expand each distinct pair with known ids to one neighbour row per item its user rated, including the target."""
    return _expand_targets(get_known_targets(pairs, matrix).drop("user_mean"), matrix)


def _get_required_item_pairs(targets: DataFrame, matrix: RatingMatrix) -> DataFrame:
    neighbors = _expand_targets(targets, matrix)
    return materialize(
        neighbors.filter("item_id != neighbor_id").select(*ITEM_PAIR).distinct()
    )


def _compute_per_item_pair(
    pairs: DataFrame,
    matrix: RatingMatrix,
    compute_via_blocks: Callable[[ItemBlocks, DataFrame], DataFrame],
    compute_via_joins: Callable[[DataFrame, RatingMatrix], DataFrame],
) -> DataFrame:
    """Compute rows for the required item pairs, using item blocks where possible.

    Falls back to joins for a small matrix, oversized items and heavy users' target items.
    """
    targets = materialize(get_known_targets(pairs, matrix))
    if is_small(matrix.cells):
        return compute_via_joins(targets, matrix)
    light, heavy = matrix.light_and_heavy
    blocks = ItemBlocks.of(light, heavy, targets)
    join_targets = blocks.crowded(targets)
    if heavy is not None:
        heavy_target_items = (
            targets.join(heavy_users(heavy), "user_id", "left_semi")
            .select("item_id")
            .distinct()
        )
        join_targets = join_targets.unionByName(
            lookup(
                blocks.uncrowded(targets), heavy_target_items, "item_id", "left_semi"
            )
        )
        targets = materialize(
            lookup(targets, heavy_target_items, "item_id", "left_anti")
        )
    block_results = compute_via_blocks(blocks, targets)
    join_targets = materialize(join_targets)
    return (
        block_results
        if join_targets.isEmpty()
        else block_results.unionByName(compute_via_joins(join_targets, matrix))
    )


def co_ratings(pairs: DataFrame, matrix: RatingMatrix) -> DataFrame:
    """Return co-rating rows for the ordered pairs of distinct items required to score ``pairs``."""
    return _compute_per_item_pair(
        pairs, matrix, ItemBlocks.co_ratings, _co_ratings_via_joins
    )


def _co_ratings_via_joins(targets: DataFrame, matrix: RatingMatrix) -> DataFrame:
    required_pairs = _get_required_item_pairs(targets, matrix)
    light, heavy = matrix.light_and_heavy
    canonical_pairs = required_pairs.selectExpr(
        "least(item_id, neighbor_id) AS item_id",
        "greatest(item_id, neighbor_id) AS neighbor_id",
        "item_id < neighbor_id AS forward",
    )
    candidates = prefilter_item_pairs(
        light.focused_on(targets).co_ratings(), required_pairs
    )
    light_co_ratings = lookup(
        candidates, canonical_pairs, ITEM_PAIR, "inner"
    ).selectExpr(
        *_orient_pair_columns("forward", "item_id", "neighbor_id"),
        "user_id",
        *_orient_pair_columns("forward", "x", "y"),
    )
    return (
        light_co_ratings
        if heavy is None
        else light_co_ratings.unionByName(find_co_ratings(required_pairs, heavy))
    )


def co_rating_stats(pairs: DataFrame, matrix: RatingMatrix) -> DataFrame:
    """Compute ``n``, means and centred sums over the rows of ``co_ratings``, without shuffling those rows."""

    def compute_via_blocks(blocks: ItemBlocks, targets: DataFrame) -> DataFrame:
        return (
            blocks.wanted_sums(targets)
            .withColumns(centred_sums())
            .select(*ITEM_PAIR, "n", *centred_sums())
        )

    return _compute_per_item_pair(
        pairs, matrix, compute_via_blocks, _co_rating_stats_via_joins
    )


def _co_rating_stats_via_joins(targets: DataFrame, matrix: RatingMatrix) -> DataFrame:
    required_pairs = _get_required_item_pairs(targets, matrix)
    light, heavy = matrix.light_and_heavy
    sums = sum_co_ratings(
        prefilter_item_pairs(light.focused_on(targets).co_ratings(), required_pairs)
    )
    if heavy is not None:
        sums = add_co_rating_sums(sums, canonicalize_pairs(required_pairs), heavy)
    is_forward = "item_id < neighbor_id"
    return (
        lookup_item_pair(required_pairs, sums, "inner")
        .withColumns(centred_sums())
        .selectExpr(
            *ITEM_PAIR,
            "n",
            *_orient_pair_columns(is_forward, "mean_x", "mean_y"),
            "sxy",
            *_orient_pair_columns(is_forward, "sxx", "syy"),
        )
    )


def _orient_pair_columns(is_forward: str, first: str, second: str) -> list[str]:
    """Return SQL expressions that swap two columns where the item pair is required in reverse id order."""
    return [
        f"if({is_forward}, {first}, {second}) AS {first}",
        f"if({is_forward}, {second}, {first}) AS {second}",
    ]


def compute_neighbor_correlations(
    pairs: DataFrame, matrix: RatingMatrix, pooled: bool = True
) -> DataFrame:
    """Return neighbour rows with ``user_mean``, the co-rater count ``n`` and the ``pearson`` correlation.

    Nearly all of a heavy user's neighbours share no other rater with the target, and differ only in
    their rating. If ``pooled``, these are aggregated into one row per rating, keyed by the smallest item id
    that the user gave that rating. ``n_neighbors`` is the number of items a row represents. Sums over a
    neighbourhood stay exact, and their cost no longer scales with target count times history length.
    """
    targets = materialize(get_known_targets(pairs, matrix))
    if is_small(matrix.cells):
        return _neighbors_via_joins(targets, matrix, pooled)
    light, heavy = matrix.light_and_heavy
    blocks = ItemBlocks.of(light, heavy, targets)
    join_targets = blocks.crowded(targets)
    if heavy is None:
        block_results = _neighbors_via_blocks(blocks, targets)
    else:
        # For a heavy user, a block only finds the neighbours that share a light rater with the target.
        heavy_targets = blocks.uncrowded(targets).join(
            heavy_users(heavy), "user_id", "left_semi"
        )
        heavy_join_targets = materialize(
            _filter_rated_by_other_heavy_users(heavy_targets, heavy)
            if pooled
            else heavy_targets
        )
        join_targets = join_targets.unionByName(heavy_join_targets)
        block_results = _neighbors_via_blocks(
            blocks, lookup(targets, heavy_join_targets, PAIR, "left_anti")
        )
        if pooled:
            heavy_block_targets = lookup(
                heavy_targets, heavy_join_targets, PAIR, "left_anti"
            )
            block_results = block_results.unionByName(
                _aggregate_remaining_neighbors(
                    heavy_block_targets, heavy, blocks.neighbors(heavy_block_targets)
                )
            )
    join_targets = materialize(join_targets)
    return (
        block_results
        if join_targets.isEmpty()
        else block_results.unionByName(
            _neighbors_via_joins(join_targets, matrix, pooled)
        )
    )


def _neighbors_via_blocks(blocks: ItemBlocks, targets: DataFrame) -> DataFrame:
    neighbor_cols = (*PAIR, "user_mean", "neighbor_id", "neighbor_rating", "n_rows")
    return blocks.neighbors(targets).select(
        *neighbor_cols, F.expr("1L AS n_neighbors"), "n", pearson().alias("pearson")
    )


def _neighbors_via_joins(
    targets: DataFrame, matrix: RatingMatrix, pooled: bool
) -> DataFrame:
    light, heavy = matrix.light_and_heavy

    def sum_light_co_ratings(
        item_pairs: DataFrame, items: DataFrame | None = None
    ) -> DataFrame:
        return sum_co_ratings(
            prefilter_item_pairs(
                light.focused_on(targets).co_ratings(with_self=True), item_pairs, items
            )
        )

    if heavy is None or not pooled:
        neighbors = _expand_targets(targets, matrix)
        return _add_correlations(neighbors, sum_light_co_ratings(neighbors), matrix)

    heavy_targets = lookup(
        targets, heavy.select("user_id").distinct(), "user_id", "left_semi"
    )
    light_neighbors = _expand_targets(targets, light)
    sums = materialize(sum_light_co_ratings(light_neighbors, heavy_targets))
    co_rated_neighbors = materialize(
        _find_co_rated_neighbors(heavy_targets, heavy, sums, matrix.tile_rows)
    )
    unpooled_neighbors = light_neighbors.unionByName(co_rated_neighbors)
    return _add_correlations(unpooled_neighbors, sums, matrix).unionByName(
        _aggregate_remaining_neighbors(heavy_targets, heavy, co_rated_neighbors)
    )


def _add_correlations(
    neighbors: DataFrame, sums: DataFrame, matrix: RatingMatrix
) -> DataFrame:
    """Add ``n`` and ``pearson``, given co-rating sums that exclude the heavy users."""
    _, heavy = matrix.light_and_heavy
    if heavy is not None:
        sums = add_co_rating_sums(sums, canonicalize_pairs(neighbors), heavy)
    return lookup_item_pair(neighbors, correlations(sums)).selectExpr(
        *neighbors.columns, "1L AS n_neighbors", "coalesce(n, 0) AS n", "pearson"
    )


def _find_co_rated_neighbors(
    targets: DataFrame, heavy: DataFrame, light_sums: DataFrame, tile_rows: int
) -> DataFrame:
    """Return a superset of the heavy users' neighbour rows whose two items were co-rated by another user."""
    candidates = tiled_join(
        targets, symmetrize_pairs(light_sums.select(*ITEM_PAIR)), "item_id", tile_rows
    )
    by_light_user = lookup(
        candidates, _to_neighbor_columns(heavy), ["user_id", "neighbor_id"], "inner"
    )
    shared_targets, shared_cells = (
        _filter_rated_by_other_heavy_users(rows, heavy) for rows in (targets, heavy)
    )
    by_heavy_user = tiled_join(
        shared_targets, _to_neighbor_columns(shared_cells), "user_id", tile_rows
    )
    return by_light_user.unionByName(by_heavy_user).distinct()


def _filter_rated_by_other_heavy_users(rows: DataFrame, heavy: DataFrame) -> DataFrame:
    """Return the rows whose item was rated by a heavy user other than the row's own user."""
    rater_id_bounds = heavy.groupBy("item_id").agg(
        F.expr("min(user_id) AS first"), F.expr("max(user_id) AS last")
    )
    return (
        lookup(rows, rater_id_bounds, "item_id", "inner")
        .filter("user_id != first OR user_id != last")
        .select(rows.columns)
    )


def _aggregate_remaining_neighbors(
    targets: DataFrame, heavy: DataFrame, co_rated_neighbors: DataFrame
) -> DataFrame:
    """Aggregate heavy users' neighbours that are not in ``co_rated_neighbors`` into one row per pair and rating."""
    rating_counts = (
        _to_neighbor_columns(heavy)
        .groupBy("user_id", "neighbor_rating")
        .agg(
            F.expr("min(neighbor_id) AS neighbor_id"),
            F.expr("count(*) AS all_items"),
            F.expr("sum(n_rows) AS all_rows"),
        )
    )
    co_rated_counts = co_rated_neighbors.groupBy(*PAIR, "neighbor_rating").agg(
        F.expr("count(*) AS taken_items"), F.expr("sum(n_rows) AS taken_rows")
    )
    # A user who also rated the target item is the only co-rater of all these neighbours.
    targets_with_counts = lookup(targets, heavy.selectExpr(*PAIR, "1L AS n"), PAIR)
    return (
        lookup(
            tiled_join(targets_with_counts, rating_counts, "user_id"),
            co_rated_counts,
            [*PAIR, "neighbor_rating"],
        )
        .selectExpr(
            *PAIR,
            "user_mean",
            "neighbor_id",
            "neighbor_rating",
            "all_rows - coalesce(taken_rows, 0) AS n_rows",
            "all_items - coalesce(taken_items, 0) AS n_neighbors",
            "coalesce(n, 0) AS n",
            "double(NULL) AS pearson",
        )
        .filter("n_neighbors > 0")
    )
