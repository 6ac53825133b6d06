"""Baseline queries that use only mean ratings."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import baselines
from starcast.operators.ratings import is_complete, get_latest_ratings
from starcast.plans.inputs import load_test_ratings, load_train_ratings
from starcast.plans.sql_fragments import (
    CELLS,
    FALLBACK,
    FALLBACK_SOURCE,
    JOIN_MEANS,
    MEANS,
    SIDES,
    TEST,
    TRAIN,
)
from starcast.sources.tables import read_table


def mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean training rating for each user and each item."""
    return baselines.side_means(load_train_ratings(spark, data_dir))


MEAN_RATINGS_SQL = f"""
WITH {TRAIN}, {SIDES}
SELECT side, id, count(*) AS n, avg(rating::DOUBLE) AS mean_rating FROM sides GROUP BY side, id"""


def cold_start_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test rating from mean ratings only, as a baseline for other models."""
    return baselines.cold_start_predictions(
        load_test_ratings(spark, data_dir), load_train_ratings(spark, data_dir)
    )


COLD_START_PREDICTIONS_SQL = f"""
WITH {TRAIN}, {TEST}, {MEANS}
SELECT line_no, user_id, item_id, rating, {FALLBACK} AS prediction, {FALLBACK_SOURCE} AS source
FROM test {JOIN_MEANS}"""


def point_in_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the mean fallback, predicting each test rating from earlier training ratings only to avoid leakage."""
    test, train = (
        read_table(spark, data_dir, name)
        .filter(is_complete())
        .filter("rated_at IS NOT NULL")
        for name in ("test_ratings", "train_ratings")
    )
    return baselines.point_in_time_predictions(test, train).drop("rated_at")


POINT_IN_TIME_BACKTEST_SQL = f"""
WITH {TRAIN}, {TEST},
user_past AS (
    SELECT t.line_no, count(*) AS user_rows, avg(p.rating::DOUBLE) AS user_mean
    FROM test t JOIN train p ON p.user_id = t.user_id AND p.rated_at < t.rated_at GROUP BY t.line_no),
item_past AS (
    SELECT t.line_no, count(*) AS item_rows, avg(p.rating::DOUBLE) AS item_mean
    FROM test t JOIN train p ON p.item_id = t.item_id AND p.rated_at < t.rated_at GROUP BY t.line_no)
SELECT line_no, user_id, item_id, rating, coalesce(user_rows, 0) AS user_n, coalesce(item_rows, 0) AS item_n,
       {FALLBACK} AS prediction, {FALLBACK_SOURCE} AS source
FROM test LEFT JOIN user_past USING (line_no) LEFT JOIN item_past USING (line_no)
WHERE rated_at IS NOT NULL"""


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit regularized user and item biases around the global mean to separate rater leniency from item quality."""
    return baselines.fit_biases(load_train_ratings(spark, data_dir))


_BIAS_ITERATIONS = ",".join(
    f"""
items_{step} AS (
    SELECT item_id, count(*) AS n, sum(rating - global_mean - bias) / (count(*) + 5) AS bias, global_mean
    FROM train JOIN users_{step - 1} USING (user_id) GROUP BY item_id, global_mean),
users_{step} AS (
    SELECT user_id, count(*) AS n, sum(rating - global_mean - bias) / (count(*) + 5) AS bias, global_mean
    FROM train JOIN items_{step} USING (item_id) GROUP BY user_id, global_mean)"""
    for step in range(1, 11)
)

BIAS_BASELINE_SQL = f"""
WITH {TRAIN},
users_0 AS (SELECT DISTINCT user_id, 0 AS bias, avg(rating::DOUBLE) OVER () AS global_mean FROM train),
{_BIAS_ITERATIONS}
SELECT 'user' AS side, user_id AS id, n, bias, global_mean FROM users_10
UNION ALL
SELECT 'item', item_id, n, bias, global_mean FROM items_10"""


def top_items_for_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 items for cold-start users, ranked by Bayesian average to discount small samples."""
    return baselines.top_items(get_latest_ratings(load_train_ratings(spark, data_dir)))


TOP_ITEMS_FOR_NEW_USERS_SQL = f"""
WITH {TRAIN}, {CELLS}
SELECT (row_number() OVER (ORDER BY score DESC, n DESC, item_id))::INT AS place, *
FROM (SELECT item_id, count(*) AS n, avg(rating::DOUBLE) AS mean_rating,
             (sum(rating::DOUBLE) + 25) / (count(*) + 10) AS score
      FROM cells GROUP BY item_id)
QUALIFY place <= 100"""
