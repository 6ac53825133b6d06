"""Evaluation of top-k recommendations against relevant held-out items, with a popularity baseline."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.evaluation import MIN_LIKED_RATING, listed, with_empty_groups
from starcast.operators.ordering import top_k_excluding
from starcast.operators.ratings import PAIR, get_latest_ratings
from starcast.operators.skew import lookup


def get_relevant_test_pairs(test: DataFrame, train_cells: DataFrame) -> DataFrame:
    """Return the test pairs absent from the training data whose latest rating is at least ``MIN_LIKED_RATING``."""
    return (
        get_latest_ratings(test)
        .filter(f"rating >= {MIN_LIKED_RATING}")
        .join(train_cells, list(PAIR), "left_anti")
        .select(*PAIR)
    )


def recommend_popular_items(
    users: DataFrame, cells: DataFrame, k: int = 10
) -> DataFrame:
    """Recommend to each user the ``k`` items with the most raters, excluding items the user has already rated."""
    rater_counts = cells.groupBy("item_id").count()
    return top_k_excluding(
        users, rater_counts, [F.desc("count"), "item_id"], cells, "user_id", k
    )


def evaluate_recommendations(
    recommendations: Mapping[str, DataFrame], targets: DataFrame, k: int = 10
) -> DataFrame:
    """Report each ``method``'s recommended pair and item counts, hits among ``targets``, and precision and recall."""
    recall_weights = targets.groupBy("user_id").agg(F.expr("1 / count(*) AS share"))
    n_users = recall_weights.count()
    method_dfs = (
        df.select(F.lit(method).alias("method"), *PAIR)
        for method, df in recommendations.items()
    )
    with_relevance = lookup(
        reduce(DataFrame.union, method_dfs),
        lookup(targets, recall_weights, "user_id"),
        PAIR,
    )
    report = with_relevance.groupBy("method").agg(
        F.expr("count(*) AS n_listed"),
        F.expr("count(DISTINCT item_id) AS n_items"),
        F.expr("count(share) AS n_hits"),
        F.expr("sum(share) AS recalled"),
    )
    return with_empty_groups(
        report, listed(targets, "method", recommendations)
    ).selectExpr(
        "method",
        f"{n_users}L AS n_users",
        "n_listed",
        "n_items",
        "n_hits",
        f"try_divide(n_hits, {k * n_users}) AS precision_at_{k}",
        f"try_divide(coalesce(recalled, 0), {n_users}) AS recall_at_{k}",
    )
