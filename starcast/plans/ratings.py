"""Queries that cast, deduplicate and group the rating tables."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import ratings
from starcast.plans.inputs import load_test_ratings, load_train_ratings
from starcast.plans.sql_fragments import CELLS, JOIN_MEANS, MEANS, TEST, TRAIN
from starcast.sources.tables import read_table


def to_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the training columns by position to user, item and rating, dropping invalid rows."""
    return ratings.to_ratings(
        read_table(spark, data_dir, "train_ratings").drop("line_no"), on_invalid="drop"
    )


TO_RATINGS_SQL = (
    f"WITH {TRAIN} SELECT user_id, item_id, rating::DOUBLE AS rating FROM train"
)


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test user-item pairs without their ratings, as input for scoring."""
    return ratings.candidate_pairs(
        read_table(spark, data_dir, "test_ratings").filter(ratings.is_complete())
    )


CANDIDATE_PAIRS_SQL = f"WITH {TEST} SELECT user_id, item_id FROM test"


def classify_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each scoring request by whether its user and item appear in the training data."""
    requests_df = (
        read_table(spark, data_dir, "score_requests")
        .select("request_id", *ratings.PAIR)
        .distinct()
    )
    return ratings.classify_pairs(requests_df, load_train_ratings(spark, data_dir))


CLASSIFY_PAIRS_SQL = f"""
WITH {TRAIN}, {MEANS}
SELECT DISTINCT request_id, user_id, item_id,
       user_mean IS NOT NULL AS user_known, item_mean IS NOT NULL AS item_known,
       CASE WHEN user_known AND item_known THEN 'warm' WHEN user_known THEN 'new_item'
            WHEN item_known THEN 'new_user' ELSE 'both_new' END AS pair_class
FROM score_requests {JOIN_MEANS}"""


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the training ratings by user and item, keeping the last in file order."""
    return ratings.get_latest_ratings(load_train_ratings(spark, data_dir))


LATEST_RATINGS_SQL = f"WITH {TRAIN}, {CELLS} SELECT * FROM cells"


def observed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each test row to the training rating for the same pair, if any, to detect train/test leakage."""
    return ratings.with_observed_ratings(
        load_test_ratings(spark, data_dir), latest_ratings(spark, data_dir)
    )


OBSERVED_RATINGS_SQL = f"""
WITH {TRAIN}, {TEST}, {CELLS}
SELECT t.line_no, user_id, item_id, t.rating, coalesce(c.n_rows, 0) AS n_train, c.rating AS observed
FROM test t LEFT JOIN cells c USING (user_id, item_id)"""


def user_rating_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's ratings (a row of the rating matrix) into one list in file order."""
    return ratings.collect_rating_histories(
        load_train_ratings(spark, data_dir), "user_id"
    )


USER_RATING_HISTORIES_SQL = f"""
WITH {TRAIN}
SELECT user_id, count(*) AS n, list(struct_pack(item_id, rating) ORDER BY line_no) AS history
FROM train GROUP BY user_id"""


def item_rater_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each item's raters (a column of the rating matrix) in file order, in blocks of up to 1,000."""
    return ratings.collect_rating_blocks(
        load_train_ratings(spark, data_dir), "item_id"
    ).withColumnRenamed("history", "raters")


ITEM_RATER_LISTS_SQL = f"""
WITH {TRAIN}
SELECT item_id, block_no, count(*)::INT AS n, list(struct_pack(user_id, rating) ORDER BY line_no) AS raters
FROM (SELECT *, ((row_number() OVER (PARTITION BY item_id ORDER BY line_no) - 1) // 1000)::INT AS block_no
      FROM train)
GROUP BY item_id, block_no"""
