"""Queries for item-based collaborative filtering predictions and recommendations."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import item_cf, item_knn, neighborhoods
from starcast.operators.evaluation import evaluation_report
from starcast.operators.ids import CompactIds
from starcast.operators.item_cf import WEIGHTINGS
from starcast.operators.rating_matrix import RatingMatrix
from starcast.operators.similarity import MIN_CO_RATERS, item_pearson, top_neighbors
from starcast.plans.inputs import (
    load_test_ratings,
    run_csv_job,
    load_train_matrix,
    load_train_ratings,
)
from starcast.plans.sql_fragments import (
    BAND_COUNTS,
    FALLBACK,
    FALLBACK_SOURCE,
    JOIN_MEANS,
    NEIGHBORS,
    TOP_NEIGHBORS,
)

_SCORES = f"""{NEIGHBORS},
weights AS (
    SELECT neighbors.*,
           CASE WHEN n = 0 THEN floor(user_mean + 0.5) ELSE 1 END AS w_as_written,
           CASE WHEN n = 0 THEN 1 ELSE floor(coalesce(pearson, user_mean) + 0.5) END AS w_rounded,
           CASE WHEN n = 0 THEN 0.1 ELSE coalesce(pearson, 0) END AS w_pearson
    FROM neighbors JOIN user_means USING (user_id)),
scores AS (
    SELECT weighting, user_id, item_id,
           sum(n_rows * weight * neighbor_rating) AS num, sum(n_rows * abs(weight)) AS den,
           coalesce(num / nullif(den, 0),
                    first(neighbor_rating ORDER BY pearson DESC NULLS LAST, neighbor_id)) AS raw_prediction,
           least(abs(raw_prediction), 5) AS score,
           CASE WHEN den = 0 THEN 'most_similar' ELSE 'neighbors' END AS score_source
    FROM (SELECT *, unnest(['as_written', 'pearson_rounded', 'pearson']) AS weighting,
                 unnest([w_as_written, w_rounded, w_pearson]) AS weight
          FROM weights)
    GROUP BY weighting, user_id, item_id)"""

_KNN_PREDICTIONS = f"""{NEIGHBORS},
candidates AS (
    SELECT user_id, c.item_id, pearson, neighbor_rating - m.item_mean AS deviation,
           row_number() OVER (PARTITION BY user_id, c.item_id
                              ORDER BY round(pearson, 9) DESC, neighbor_id) AS place
    FROM neighbors c JOIN item_means m ON m.item_id = c.neighbor_id
    WHERE neighbor_id != c.item_id AND n >= 5 AND round(pearson, 9) > 0),
sized AS (SELECT *, unnest([1, 2, 5, 10, 20, 50]) AS k FROM test {JOIN_MEANS}),
knn AS (
    SELECT k, line_no, t.user_id, t.item_id, rating, count(place)::INT AS n_neighbors,
           CASE WHEN n_neighbors = 0 THEN {FALLBACK}
                ELSE least(greatest(item_mean + sum(pearson * deviation) / sum(pearson), 1), 5)
           END AS prediction
    FROM sized t LEFT JOIN candidates c ON c.user_id = t.user_id AND c.item_id = t.item_id AND place <= k
    GROUP BY k, line_no, t.user_id, t.item_id, rating, user_mean, item_mean)"""


def _load_test_and_matrix(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, RatingMatrix]:
    return load_test_ratings(spark, data_dir), load_train_matrix(spark, data_dir)


def _load_compact_test_and_matrix(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, RatingMatrix]:
    """Load the test ratings and training matrix encoded with ``CompactIds``, for reports that output no IDs."""
    compact_ids = CompactIds.of(load_train_ratings(spark, data_dir))
    return compact_ids.encode(load_test_ratings(spark, data_dir)), RatingMatrix.of(
        compact_ids.train
    )


def _build_predictions_sql(weighting: str) -> str:
    return f"""
WITH {_SCORES}
SELECT line_no, user_id, item_id, rating, coalesce(score, {FALLBACK}) AS prediction,
       coalesce(score_source, {FALLBACK_SOURCE}) AS source
FROM test {JOIN_MEANS}
LEFT JOIN (SELECT * FROM scores WHERE weighting = '{weighting}') USING (user_id, item_id)"""


def item_based_cf(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run item-based CF from CSV input to sorted predictions, with correlations rounded to -1, 0 or 1."""
    return run_csv_job(
        spark,
        data_dir,
        partial(item_cf.item_based_cf, weighting="pearson_rounded"),
        output,
    )


ITEM_BASED_CF_SQL = _build_predictions_sql("pearson_rounded")


def item_based_cf_as_written(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run item-based CF with weights based on whether two items share a rater, ignoring their correlation."""
    return run_csv_job(
        spark, data_dir, partial(item_cf.item_based_cf, weighting="as_written"), output
    )


ITEM_BASED_CF_AS_WRITTEN_SQL = _build_predictions_sql("as_written")


def item_based_cf_pearson(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run item-based CF with unrounded correlations, using the observed rating for pairs seen in training."""
    predictor = partial(item_cf.item_based_cf, weighting="pearson", use_observed=True)
    return run_csv_job(spark, data_dir, predictor, output)


ITEM_BASED_CF_PEARSON_SQL = f"""
WITH {_SCORES}
SELECT t.line_no, user_id, item_id, t.rating, coalesce(c.rating, score, {FALLBACK}) AS prediction,
       CASE WHEN c.rating IS NOT NULL THEN 'observed'
            ELSE coalesce(score_source, {FALLBACK_SOURCE}) END AS source
FROM test t {JOIN_MEANS}
LEFT JOIN cells c USING (user_id, item_id)
LEFT JOIN (SELECT * FROM scores WHERE weighting = 'pearson') USING (user_id, item_id)"""


def item_based_cf_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report error band counts and RMSE for item-based CF with overlap-only weights."""
    train_df = load_train_ratings(spark, data_dir)
    test_df = load_test_ratings(spark, data_dir)
    return evaluation_report(item_cf.item_based_cf(train_df, test_df, "as_written"))


ITEM_BASED_CF_REPORT_SQL = f"""
SELECT count(*) AS n, {BAND_COUNTS}, sqrt(avg(abs_error ** 2)) AS rmse
FROM (SELECT abs(rating - prediction) AS abs_error FROM ({ITEM_BASED_CF_AS_WRITTEN_SQL}))"""


def expand_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each test pair with known IDs into one row per item rated by its user."""
    return neighborhoods.expand_neighbors(*_load_test_and_matrix(spark, data_dir))


EXPAND_NEIGHBORS_SQL = f"WITH {NEIGHBORS} SELECT * EXCLUDE (n, pearson) FROM neighbors"


def neighbor_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test pair's neighbors with their weights under all three weighting schemes."""
    weights_df = item_cf.neighbor_weights(
        *_load_test_and_matrix(spark, data_dir),
        pooled=False,
        w_as_written=WEIGHTINGS["as_written"],
        w_rounded=WEIGHTINGS["pearson_rounded"],
        w_pearson=WEIGHTINGS["pearson"],
    )
    return weights_df.drop("n_rows", "n_neighbors")


NEIGHBOR_WEIGHTS_SQL = f"WITH {_SCORES} SELECT * EXCLUDE (n_rows) FROM weights"


def weighted_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test pair's weighted sums and raw, unbounded prediction using rounded correlations."""
    compact_ids = CompactIds.of(load_train_ratings(spark, data_dir))
    test_df = compact_ids.encode(load_test_ratings(spark, data_dir))
    matrix = RatingMatrix.of(compact_ids.train)
    weights_df = item_cf.neighbor_weights(
        test_df, matrix, weight=WEIGHTINGS["pearson_rounded"]
    )
    return compact_ids.restore(item_cf.weighted_prediction(weights_df))


WEIGHTED_PREDICTION_SQL = f"""
WITH {_SCORES}
SELECT user_id, item_id, num, den, raw_prediction FROM scores WHERE weighting = 'pearson_rounded'"""


def weighting_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test RMSE of the three weighting schemes and a means-only baseline."""
    return item_cf.compare_weightings(*_load_compact_test_and_matrix(spark, data_dir))


WEIGHTING_COMPARISON_SQL = f"""
WITH {_SCORES}
SELECT weighting, count(rating) AS n, sqrt(avg((rating - coalesce(score, {FALLBACK})) ** 2)) AS rmse
FROM (SELECT unnest(['as_written', 'pearson_rounded', 'pearson', 'means_only']) AS weighting)
LEFT JOIN test ON true {JOIN_MEANS}
LEFT JOIN scores USING (weighting, user_id, item_id)
GROUP BY weighting"""


def most_similar_neighbor(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each test pair, find the most similar other item that the user has rated."""
    compact_ids = CompactIds.of(load_train_ratings(spark, data_dir))
    test_df = compact_ids.encode(load_test_ratings(spark, data_dir))
    matrix = RatingMatrix.of(compact_ids.train)
    return compact_ids.restore(item_cf.most_similar_neighbor(test_df, matrix))


MOST_SIMILAR_NEIGHBOR_SQL = f"""
WITH {NEIGHBORS}
SELECT * EXCLUDE (n_rows) FROM neighbors WHERE neighbor_id != item_id AND pearson IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY round(pearson, 9) DESC, neighbor_id) = 1"""


def neighborhood_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often neighbors have a defined correlation, grouped by the target item's popularity tier."""
    return item_cf.neighborhood_coverage(
        *_load_compact_test_and_matrix(spark, data_dir)
    )


NEIGHBORHOOD_COVERAGE_SQL = f"""
WITH {NEIGHBORS},
tiers AS (SELECT item_id, (10 ** floor(log10(count(*))))::BIGINT AS item_tier FROM cells GROUP BY item_id)
SELECT item_tier, count(DISTINCT (user_id, item_id)) AS n_pairs,
       count(DISTINCT (user_id, item_id)) FILTER (pearson IS NOT NULL) AS n_pairs_supported,
       count(*) FILTER (n = 0) AS n_no_overlap,
       count(*) FILTER (n > 0 AND pearson IS NULL) AS n_zero_variance,
       count(pearson) AS n_defined
FROM neighbors JOIN tiers USING (item_id) GROUP BY item_tier"""


def item_knn_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test ratings from the 20 most correlated neighbors, centered on item means."""
    compact_ids = CompactIds.of(load_train_ratings(spark, data_dir))
    scored_df = item_knn.predict_knn(
        compact_ids.encode(load_test_ratings(spark, data_dir)),
        RatingMatrix.of(compact_ids.train),
    )
    return compact_ids.restore(scored_df).drop("k")


ITEM_KNN_PREDICTIONS_SQL = (
    f"WITH {_KNN_PREDICTIONS} SELECT * EXCLUDE (k) FROM knn WHERE k = 20"
)


def neighborhood_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE for six neighborhood sizes, to help tune ``k``."""
    return item_knn.evaluate_neighborhood_sizes(
        *_load_compact_test_and_matrix(spark, data_dir)
    )


NEIGHBORHOOD_SIZE_SWEEP_SQL = f"""
WITH {_KNN_PREDICTIONS}
SELECT k, count(rating) AS n, count(*) FILTER (n_neighbors = k) AS n_full,
       sqrt(avg((rating - prediction) ** 2)) AS rmse
FROM (SELECT unnest([1, 2, 5, 10, 20, 50]) AS k) LEFT JOIN knn USING (k) GROUP BY k"""


def item_cf_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 unrated items per user from the neighbors of the items they rated."""
    compact_ids = CompactIds.of(load_train_ratings(spark, data_dir))
    matrix = RatingMatrix.of(compact_ids.train)
    return compact_ids.restore(
        item_knn.recommend_from_neighbors(
            matrix, top_neighbors(item_pearson(matrix, MIN_CO_RATERS))
        )
    )


ITEM_CF_RECOMMENDATIONS_SQL = f"""
WITH {TOP_NEIGHBORS},
votes AS (
    SELECT user_id, neighbor_id AS item_id, sum(pearson * rating) AS score, count(*) AS n_sources
    FROM cells JOIN top_neighbors USING (item_id) GROUP BY user_id, neighbor_id)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id)::INT AS place,
       item_id, score, n_sources
FROM votes ANTI JOIN cells USING (user_id, item_id)
QUALIFY place <= 10"""
