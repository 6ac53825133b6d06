"""Queries that run alternative methods for comparison with the two main predictors."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import list_quality, user_cf
from starcast.operators.item_knn import recommend_from_neighbors
from starcast.operators.similarity import MIN_CO_RATERS, item_pearson, top_neighbors
from starcast.operators.skew import lookup
from starcast.plans.inputs import (
    load_test_ratings,
    run_csv_job,
    load_stored_model,
    load_train_matrix,
)
from starcast.plans.sql_fragments import (
    CELLS,
    FALLBACK,
    FALLBACK_SOURCE,
    JOIN_MEANS,
    MEANS,
    TEST,
    TOP_NEIGHBORS,
    TRAIN,
    VECTORS,
    correlations_sql,
    dot_product_sql,
)
from starcast.workspace import materialize


def user_based_cf(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the user-based collaborative filtering job from CSV input to sorted predictions."""
    return run_csv_job(spark, data_dir, user_cf.user_based_cf, output)


USER_BASED_CF_SQL = f"""
WITH {TRAIN}, {TEST}, {CELLS}, {MEANS},
transposed AS (SELECT item_id AS user_id, user_id AS item_id, rating FROM cells),
{correlations_sql("transposed", "alike")},
shifts AS (
    SELECT t.user_id, t.item_id, count(*) AS n_alike, sum(pearson * (rating - user_mean)) / sum(pearson) AS shift
    FROM (SELECT DISTINCT user_id, item_id FROM test) t
    JOIN cells c ON c.item_id = t.item_id AND c.user_id != t.user_id
    JOIN alike a ON a.item_id = t.user_id AND a.neighbor_id = c.user_id AND pearson > 0
    JOIN user_means m ON m.user_id = c.user_id
    GROUP BY ALL)
SELECT line_no, user_id, item_id, rating, coalesce(n_alike, 0) AS n_neighbors,
       if(n_neighbors > 0, least(abs(user_mean + shift), 5), {FALLBACK}) AS prediction,
       if(n_neighbors > 0, 'neighbors', {FALLBACK_SOURCE}) AS source
FROM test LEFT JOIN shifts USING (user_id, item_id) {JOIN_MEANS}"""


def recommendation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report held-out precision@10, recall@10 and catalog coverage for popularity, factor and neighbour models."""
    matrix = load_train_matrix(spark, data_dir)
    model = load_stored_model(spark, data_dir)
    targets = materialize(
        list_quality.get_relevant_test_pairs(
            load_test_ratings(spark, data_dir), matrix.cells
        )
    )
    users = materialize(targets.select("user_id").distinct())
    rated = lookup(matrix.cells, users, "user_id", "left_semi")
    if not matrix.stored_by_user:
        rated = materialize(rated)
    neighbors = top_neighbors(item_pearson(matrix, MIN_CO_RATERS))
    recommendations = {
        "popular": list_quality.recommend_popular_items(users, matrix.cells),
        "factors": replace(
            model, users=model.users.join(users, "user_id", "left_semi")
        ).recommend(rated, decimals=9),
        "neighbors": recommend_from_neighbors(replace(matrix, cells=rated), neighbors),
    }
    return list_quality.evaluate_recommendations(recommendations, targets)


RECOMMENDATION_REPORT_SQL = f"""
WITH {TOP_NEIGHBORS}, {TEST}, {VECTORS},
targets AS (
    SELECT user_id, item_id, 1 / count(*) OVER (PARTITION BY user_id) AS share
    FROM test ANTI JOIN cells USING (user_id, item_id) GROUP BY user_id, item_id HAVING arg_max(rating, line_no) >= 4),
users AS (SELECT DISTINCT user_id FROM targets),
scores AS (
    SELECT 'popular' AS method, user_id, item_id, score
    FROM users, (SELECT item_id, count(*)::DOUBLE AS score FROM cells GROUP BY item_id)
    UNION ALL
    SELECT 'factors', user_id, item_id, {dot_product_sql("u", "v")}
    FROM users JOIN user_vectors USING (user_id), item_vectors
    UNION ALL
    SELECT 'neighbors', user_id, neighbor_id, sum(pearson * rating)
    FROM users JOIN cells USING (user_id) JOIN top_neighbors USING (item_id) GROUP BY user_id, neighbor_id),
lists AS (
    SELECT * FROM scores ANTI JOIN cells USING (user_id, item_id)
    QUALIFY row_number() OVER (PARTITION BY method, user_id ORDER BY round(score, 9) DESC, item_id) <= 10)
SELECT method, n_users, count(item_id) AS n_listed, count(DISTINCT item_id) AS n_items, count(share) AS n_hits,
       n_hits / nullif(10 * n_users, 0) AS precision_at_10, coalesce(sum(share), 0) / nullif(n_users, 0) AS recall_at_10
FROM (SELECT unnest(['popular', 'factors', 'neighbors']) AS method, count(*) AS n_users FROM users)
LEFT JOIN lists USING (method) LEFT JOIN targets USING (user_id, item_id)
GROUP BY method, n_users"""
