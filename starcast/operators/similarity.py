"""Item-to-item similarity tables, with one row per pair and ``item_id`` sorting before ``neighbor_id``."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.correlation import co_rating_sums, merge_partial_sums, pearson
from starcast.functions.scalars import rounded_sort_key
from starcast.operators.item_blocks import ItemBlocks
from starcast.operators.pairing import (
    ITEM_PAIR,
    Histories,
    symmetrize_pairs,
    find_co_ratings,
)
from starcast.operators.rating_matrix import RatingMatrix
from starcast.operators.skew import lookup, top_k
from starcast.session import is_small
from starcast.workspace import materialize

# Similarities based on fewer co-raters than this are unreliable.
MIN_CO_RATERS = 5


def sum_co_ratings(co_ratings: DataFrame) -> DataFrame:
    """Aggregate co-rating rows into one row of running sums per item pair."""
    return co_ratings.groupBy(*ITEM_PAIR).agg(*co_rating_sums())


def add_co_rating_sums(
    sums: DataFrame, item_pairs: DataFrame, cells: DataFrame
) -> DataFrame:
    """Merge the co-ratings of the additional users in ``cells`` into the sums of the given item pairs."""
    additional_sums = sum_co_ratings(find_co_ratings(item_pairs, cells))
    return (
        sums.unionByName(additional_sums).groupBy(*ITEM_PAIR).agg(*merge_partial_sums())
    )


def pair_sums(matrix: RatingMatrix, min_co_raters: int = 1) -> DataFrame:
    """Return running sums for every pair of distinct items with at least ``min_co_raters`` co-raters.

    Such a pair has a co-rater outside any set of ``min_co_raters - 1`` users. Up to that many of the heaviest
    users can therefore skip the self-join: their co-ratings are added to the candidate pairs from the other users.
    """
    light, heavy = matrix.split_heavy(at_most=min_co_raters - 1)
    if heavy is None:
        return _compute_co_rating_sums(light, min_co_raters)
    n_heavy = heavy.select("user_id").distinct().count()
    candidates = materialize(_compute_co_rating_sums(light, min_co_raters - n_heavy))
    return add_co_rating_sums(candidates, candidates, heavy).filter(
        f"n >= {min_co_raters}"
    )


def _compute_co_rating_sums(histories: Histories, min_co_raters: int) -> DataFrame:
    """Compute sums by item block, or by tiles if the input is small or a history is too long to shuffle whole."""

    def sum_by_tiles(subset: Histories) -> DataFrame:
        return sum_co_ratings(subset.co_ratings()).filter(f"n >= {min_co_raters}")

    if is_small(histories.cells) or histories.light_and_heavy[1] is not None:
        return sum_by_tiles(histories)
    blocks = ItemBlocks.of(histories)
    sums = blocks.pair_sums(min_co_raters)
    hot_items = materialize(
        blocks.crowded(histories.cells.select("item_id")).distinct()
    )
    return (
        sums
        if hot_items.isEmpty()
        else sum_by_tiles(histories.focused_on(hot_items)).unionByName(sums)
    )


def correlations(sums: DataFrame) -> DataFrame:
    """Return each item pair's co-rater count ``n`` and ``pearson`` correlation, computed from running sums."""
    return sums.select(*ITEM_PAIR, "n", pearson().alias("pearson"))


def item_pearson(matrix: RatingMatrix, min_co_raters: int = 1) -> DataFrame:
    """Compute the Pearson correlation of items over their co-raters; null if either item's ratings are constant."""
    return correlations(pair_sums(matrix, min_co_raters))


def adjusted_cosine(
    matrix: RatingMatrix, min_co_raters: int = MIN_CO_RATERS
) -> DataFrame:
    """Compute the cosine ``similarity`` of items over their co-raters, after subtracting each user's mean rating."""
    user_means = matrix.cells.groupBy("user_id").agg(F.expr("avg(rating) AS user_mean"))
    centred = lookup(matrix.cells, user_means, "user_id").selectExpr(
        "user_id", "item_id", "rating - user_mean AS rating"
    )
    sums = pair_sums(replace(matrix, cells=centred), min_co_raters)
    return sums.selectExpr(
        *ITEM_PAIR, "n", "try_divide(sum_xy, sqrt(sum_xx * sum_yy)) AS similarity"
    )


def is_positively_correlated() -> Column:
    """Return a predicate for ``pearson`` being non-null and positive when rounded to nine decimals."""
    return rounded_sort_key("pearson") > 0


def neighbor_sort_order() -> list[Column]:
    """Return the sort order for neighbors: descending correlation rounded to nine decimals, then ascending id."""
    return [rounded_sort_key("pearson").desc(), F.asc("neighbor_id")]


def top_neighbors(
    table: DataFrame, k: int = 20, min_co_raters: int = MIN_CO_RATERS
) -> DataFrame:
    """Return each item's ``k`` most positively correlated items, ranked by ``place``, from an ``item_pearson`` table."""
    candidates = symmetrize_pairs(
        table.filter(f"n >= {min_co_raters}").filter(is_positively_correlated())
    )
    ranked = top_k(candidates, ["item_id"], neighbor_sort_order(), k)
    return ranked.select("item_id", "place", "neighbor_id", "n", "pearson")
