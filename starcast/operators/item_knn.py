"""Item-based k-nearest-neighbour predictions and recommendations, using neighbours with enough co-raters."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.errors import root_mean_squared_error
from starcast.functions.scalars import rounded_sort_key
from starcast.functions.votes import top_k_by_votes
from starcast.operators.evaluation import listed, with_empty_groups
from starcast.operators.item_blocks import ItemBlocks
from starcast.operators.neighborhoods import compute_neighbor_correlations
from starcast.operators.pairing import Histories
from starcast.operators.predictions import MAX_RATING, MIN_RATING
from starcast.operators.rating_matrix import RatingMatrix
from starcast.operators.ratings import PAIR
from starcast.operators.similarity import (
    MIN_CO_RATERS,
    is_positively_correlated,
    neighbor_sort_order,
)
from starcast.operators.skew import lookup, top_k
from starcast.session import is_small
from starcast.workspace import materialize


def predict_knn(
    pairs: DataFrame,
    matrix: RatingMatrix,
    sizes: Sequence[int] = (20,),
    min_co_raters: int = MIN_CO_RATERS,
) -> DataFrame:
    """Predict every row once for each neighbourhood size, adding ``k``, ``n_neighbors`` and ``prediction``.

    The prediction is the item mean plus the correlation-weighted average of the user's ratings of the ``k``
    most positively correlated items, each centred on its item mean. It is clipped to the rating scale.
    Rows without such neighbours use the fallback prediction.
    """
    item_means = matrix.fallback.item_means
    candidates = compute_neighbor_correlations(pairs, matrix).filter(
        f"neighbor_id != item_id AND n >= {min_co_raters}"
    )
    nearest = top_k(
        candidates.filter(is_positively_correlated()),
        PAIR,
        neighbor_sort_order(),
        max(sizes),
    )
    aggs_per_size = [f"""struct(
            int(count_if(place <= {k})) AS n_neighbors,
            sum(pearson * (neighbor_rating - neighbor_mean)) FILTER (WHERE place <= {k})
                / sum(pearson) FILTER (WHERE place <= {k}) AS shift)""" for k in sizes]
    offsets = (
        lookup(nearest, item_means.toDF("neighbor_id", "neighbor_mean"), "neighbor_id")
        .groupBy(*PAIR)
        .agg(F.expr(f"array({', '.join(aggs_per_size)}) AS by_size"))
    )
    offsets_with_means = lookup(offsets, item_means, "item_id")
    predictions = lookup(matrix.fallback.predict(pairs), offsets_with_means, PAIR)
    clipped_prediction = f"least(greatest(item_mean + by_size[size_no].shift, {MIN_RATING}D), {MAX_RATING}D)"
    return predictions.select(
        "*", F.posexplode(F.lit(list(sizes))).alias("size_no", "k")
    ).select(
        *pairs.columns,
        "k",
        F.expr("coalesce(by_size[size_no].n_neighbors, 0) AS n_neighbors"),
        F.expr(f"if(by_size IS NULL, prediction, {clipped_prediction}) AS prediction"),
    )


def evaluate_neighborhood_sizes(
    test: DataFrame, matrix: RatingMatrix, sizes: Sequence[int] = (1, 2, 5, 10, 20, 50)
) -> DataFrame:
    """Report ``n`` (test rows), ``n_full`` (rows with ``k`` neighbours) and overall ``rmse`` for each size ``k``."""
    report = (
        predict_knn(test, matrix, sizes)
        .groupBy("k")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count_if(n_neighbors = k) AS n_full"),
            root_mean_squared_error().alias("rmse"),
        )
    )
    return with_empty_groups(report, listed(test, "k", sizes))


def recommend_from_neighbors(
    matrix: RatingMatrix, neighbors: DataFrame, k: int = 10
) -> DataFrame:
    """Recommend each user's top ``k`` unrated items among the ``top_neighbors`` of the items they rated.

    An item's ``score`` is the sum of correlation times rating over the ``n_sources`` rated items it is a neighbour of.
    """
    neighbor_lists = neighbors.groupBy("item_id").agg(
        F.expr("collect_list(struct(neighbor_id, pearson)) AS listed")
    )
    neighbor_lists = materialize(neighbor_lists)
    light, heavy = matrix.light_and_heavy
    # A light user's neighbour lists are aggregated in one task. Only heavy users' votes are shuffled individually.
    if is_small(neighbor_lists):
        top_items = _top_k_candidates(
            _score_candidates(
                light.cells.repartition("user_id").join(
                    F.broadcast(neighbor_lists), "item_id", "left"
                )
            ),
            k,
        )
    else:
        top_items = _top_k_in_blocks(light, neighbor_lists, k)
    return (
        top_items
        if heavy is None
        else top_items.union(
            _top_k_candidates(
                _score_candidates(lookup(heavy, neighbor_lists, "item_id")), k
            )
        )
    )


def _top_k_candidates(candidates: DataFrame, k: int) -> DataFrame:
    top_items = top_k(
        candidates, ["user_id"], [rounded_sort_key("score").desc(), "item_id"], k
    )
    return top_items.select("user_id", "place", "item_id", "score", "n_sources")


def _top_k_in_blocks(light: Histories, neighbor_lists: DataFrame, k: int) -> DataFrame:
    def rank_block(histories: pa.Table, block_neighbors: pa.Table) -> pa.Table:
        if not len(histories) or not len(block_neighbors):
            return pa.table({})
        return pa.Table.from_batches(top_k_by_votes(histories, block_neighbors, k))

    schema = "user_id {user_id}, place int, item_id {item_id}, score double, n_sources bigint"
    neighbor_arrays = neighbor_lists.selectExpr(
        "item_id", "listed.neighbor_id", "listed.pearson"
    )
    return ItemBlocks.of(light).at_home(
        neighbor_arrays, rank_block, schema.format_map(dict(light.cells.dtypes))
    )


def _score_candidates(cells: DataFrame) -> DataFrame:
    """Score the neighbours of each user's rated items. Each cell also emits a null vote to exclude its own item."""
    rated_marker = "struct(item_id AS neighbor_id, double(NULL) AS pearson)"
    votes = cells.selectExpr(
        "user_id",
        "rating",
        f"inline(array_append(coalesce(listed, array()), {rated_marker}))",
    )
    scores = votes.groupBy("user_id", F.expr("neighbor_id AS item_id")).agg(
        F.expr("sum(pearson * rating) AS score"),
        F.expr("count(*) AS n_sources"),
        F.expr("any(pearson IS NULL) AS is_rated"),
    )
    return scores.filter("NOT is_rated")
