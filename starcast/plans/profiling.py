"""Queries that profile the rating matrix before model training."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators.components import rating_components
from starcast.operators.profile import estimate_distinct_raters, profile_matrix
from starcast.operators.ratings import is_complete, get_latest_ratings
from starcast.operators.spectrum import compute_singular_values
from starcast.plans.inputs import load_train_ratings
from starcast.plans.sql_fragments import SIDES, TRAIN
from starcast.sources.tables import read_table


def rating_matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the rating matrix's sparsity and skew, and the resulting number of co-rating pairs."""
    return profile_matrix(load_train_ratings(spark, data_dir))


RATING_MATRIX_PROFILE_SQL = f"""
WITH {TRAIN}, {SIDES},
ids AS (SELECT side, count(DISTINCT (user_id, item_id)) AS degree, count(*) AS n FROM sides GROUP BY side, id)
SELECT side, (2 ** floor(log2(degree)))::BIGINT AS tier, count(*) AS n_ids, sum(degree)::BIGINT AS n_pairs,
       sum(n)::BIGINT AS n_rows, max(degree) AS max_degree,
       sum(degree * (degree - 1) // 2)::BIGINT AS n_combinations,
       sum(degree) / (SELECT count(DISTINCT (user_id, item_id)) FROM train) AS pair_share
FROM ids GROUP BY side, tier"""


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who rated each item, per year and overall."""
    return estimate_distinct_raters(
        read_table(spark, data_dir, "train_ratings").filter(is_complete())
    )


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-item graph. Separate components share no collaborative signal."""
    return rating_components(load_train_ratings(spark, data_dir))


def rating_singular_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top 10 singular values of the centered rating matrix, to help choose the factorization rank."""
    return compute_singular_values(
        get_latest_ratings(load_train_ratings(spark, data_dir))
    )
