"""Queries that use the stored factor model without retraining it."""

import logging

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import segments
from starcast.operators.factors import APPROXIMATE_PROBES, audit_vectors, upsert_vectors
from starcast.plans.inputs import (
    STORED_RANK,
    load_factor_tables,
    load_test_ratings,
    load_stored_model,
    load_train_ratings,
)
from starcast.plans.sql_fragments import TEST, TRAIN, VECTORS, dot_product_sql
from starcast.sources.tables import read_table
from starcast.sources.versions import publish_table
from starcast.workspace import materialize, new_scratch_path

log = logging.getLogger(__name__)


def factor_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored user and item vectors by validation status."""
    return audit_vectors(*load_factor_tables(spark, data_dir), STORED_RANK)


FACTOR_AUDIT_SQL = """
SELECT side,
       CASE WHEN features IS NULL THEN 'missing' WHEN len(features) != 10 THEN 'wrong_length'
            WHEN len([x FOR x IN features IF isfinite(x)]) != 10 THEN 'not_finite' ELSE 'usable'
       END AS status,
       count(*) AS n
FROM (SELECT 'user' AS side, features FROM user_factors UNION ALL SELECT 'item', features FROM item_factors)
GROUP BY side, status"""


def als_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each test row whose user and item both have a valid vector in the stored model."""
    for side, status, count in (
        factor_audit(spark, data_dir).filter("status != 'usable'").collect()
    ):
        log.info("ignoring %d %s vectors: %s", count, side, status)
    return load_stored_model(spark, data_dir).score(
        load_test_ratings(spark, data_dir).drop("rating")
    )


ALS_PREDICT_SQL = f"""
WITH {TEST}, {VECTORS}
SELECT line_no, user_id, item_id, {dot_product_sql("u", "v")} AS prediction
FROM test JOIN user_vectors USING (user_id) JOIN item_vectors USING (item_id)"""


def factor_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the top 10 unrated items for every user in the stored model."""
    recommendations_df = load_stored_model(spark, data_dir).recommend(
        load_train_ratings(spark, data_dir)
    )
    return publish_table(
        recommendations_df, output or new_scratch_path(spark, "recommendations")
    )


FACTOR_RECOMMENDATIONS_SQL = f"""
WITH {TRAIN}, {VECTORS},
lists AS (
    SELECT user_id, min(struct_pack(loss := -score, item_id), 10) AS best
    FROM (SELECT user_id, item_id, {dot_product_sql("u", "v")} AS score FROM user_vectors, item_vectors)
    ANTI JOIN train USING (user_id, item_id)
    GROUP BY user_id)
SELECT user_id, place::INT AS place, best[place].item_id AS item_id, -best[place].loss AS score
FROM (SELECT *, generate_subscripts(best, 1) AS place FROM lists)"""


def approx_factor_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 unrated items per user with an approximate search that scores only part of the catalog."""
    return load_stored_model(spark, data_dir).recommend(
        load_train_ratings(spark, data_dir), probes=APPROXIMATE_PROBES
    )


def factor_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's 10 nearest neighbors in factor space, whether or not they share a rater."""
    return load_stored_model(spark, data_dir).similar_items()


FACTOR_SIMILAR_ITEMS_SQL = f"""
WITH {VECTORS},
measured AS (SELECT *, sqrt({dot_product_sql("v", "v")}) AS norm FROM item_vectors WHERE norm > 0)
SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY round(cosine, 9) DESC, neighbor_id)::INT AS place,
       neighbor_id, cosine
FROM (SELECT a.item_id, b.item_id AS neighbor_id, {dot_product_sql("a.v", "b.v")} / (a.norm * b.norm) AS cosine
      FROM measured a JOIN measured b ON a.item_id != b.item_id)
QUALIFY place <= 10"""


def fold_in_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return vectors for users missing from the stored model, and upsert them into a copy of the user factors."""
    new_vectors_df = materialize(
        load_stored_model(spark, data_dir).fold_in_users(
            load_train_ratings(spark, data_dir)
        )
    )
    user_factors_df = upsert_vectors(
        read_table(spark, data_dir, "user_factors"), new_vectors_df, "user_id"
    )
    publish_table(user_factors_df, output or new_scratch_path(spark, "user-factors"))
    return new_vectors_df


def taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored model's users into eight segments with similar preferences."""
    return segments.cluster_users(load_stored_model(spark, data_dir))
