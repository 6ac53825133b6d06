"""Queries that compute item-item similarity from co-ratings."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import neighborhoods, sampled_similarity, similarity
from starcast.plans.inputs import load_test_ratings, load_train_matrix
from starcast.plans.sql_fragments import CELLS, CORRELATIONS, TEST, TOP_NEIGHBORS, TRAIN
from starcast.sources.versions import publish_table
from starcast.workspace import new_scratch_path


def co_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each co-rater's two ratings for the item pairs needed to score the test set."""
    return neighborhoods.co_ratings(
        load_test_ratings(spark, data_dir), load_train_matrix(spark, data_dir)
    )


CO_RATINGS_SQL = f"""
WITH {TRAIN}, {TEST}, {CELLS},
wanted AS (
    SELECT t.item_id, c.item_id AS neighbor_id
    FROM test t JOIN cells c USING (user_id) WHERE t.item_id != c.item_id)
SELECT *
FROM (SELECT a.item_id, b.item_id AS neighbor_id, user_id, a.rating AS x, b.rating AS y
      FROM cells a JOIN cells b USING (user_id))
SEMI JOIN wanted USING (item_id, neighbor_id)"""


def co_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-rating means and centered sums for the item pairs needed to score the test set."""
    return neighborhoods.co_rating_stats(
        load_test_ratings(spark, data_dir), load_train_matrix(spark, data_dir)
    )


CO_RATING_STATS_SQL = f"""
SELECT item_id, neighbor_id, count(*) AS n, avg(x::DOUBLE) AS mean_x, avg(y::DOUBLE) AS mean_y,
       (n * sum(x * y) - sum(x) * sum(y)) / n AS sxy,
       (n * sum(x * x) - sum(x) * sum(x)) / n AS sxx,
       (n * sum(y * y) - sum(y) * sum(y)) / n AS syy
FROM ({CO_RATINGS_SQL})
GROUP BY item_id, neighbor_id"""


def item_pearson(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the Pearson correlation of every item pair that shares a rater."""
    correlations_df = similarity.item_pearson(load_train_matrix(spark, data_dir))
    return publish_table(
        correlations_df, output or new_scratch_path(spark, "correlations")
    )


ITEM_PEARSON_SQL = (
    f"WITH {CORRELATIONS} SELECT * FROM correlations WHERE item_id < neighbor_id"
)


def item_top_neighbors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each item's 20 most similar items as a neighborhood model small enough to serve."""
    correlations_df = similarity.item_pearson(
        load_train_matrix(spark, data_dir), similarity.MIN_CO_RATERS
    )
    return publish_table(
        similarity.top_neighbors(correlations_df),
        output or new_scratch_path(spark, "neighbors"),
    )


ITEM_TOP_NEIGHBORS_SQL = f"WITH {TOP_NEIGHBORS} SELECT * FROM top_neighbors"


def item_adjusted_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute adjusted cosine similarity between items, subtracting each user's mean to remove rating bias."""
    return similarity.adjusted_cosine(load_train_matrix(spark, data_dir))


ITEM_ADJUSTED_COSINE_SQL = f"""
WITH {TRAIN}, {CELLS},
centred AS (SELECT user_id, item_id, rating - avg(rating::DOUBLE) OVER (PARTITION BY user_id) AS r FROM cells)
SELECT a.item_id, b.item_id AS neighbor_id, count(*) AS n,
       sum(a.r * b.r) / nullif(sqrt(sum(a.r * a.r) * sum(b.r * b.r)), 0) AS similarity
FROM centred a JOIN centred b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id HAVING n >= 5"""


def approx_rater_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs that share at least 25% of their raters. Uses sketches, so a few pairs may be missed."""
    return sampled_similarity.overlapping_items(load_train_matrix(spark, data_dir))


def approx_item_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs with a cosine similarity of at least 0.3. Uses sketches, so a few pairs may be missed."""
    return sampled_similarity.strong_cosines(load_train_matrix(spark, data_dir))
