"""Queries that evaluate logged predictions from external models against the held-out ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.errors import BAND_COLUMNS
from starcast.operators import comparison, evaluation
from starcast.operators.predictions import get_model_names, get_latest_valid_predictions
from starcast.operators.ratings import RATING_LINE_COLUMNS, get_latest_ratings
from starcast.plans.inputs import load_test_ratings, load_train_ratings
from starcast.plans.sql_fragments import BAND_COUNTS, LOGGED_PREDICTIONS, SIDES, TRAIN
from starcast.sources.tables import read_table

_PER_MODEL = ["model_name"]


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_valid_predictions(read_table(spark, data_dir, "prediction_log"))


def _models(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_model_names(read_table(spark, data_dir, "prediction_log"))


def _build_report(spark: SparkSession, data_dir: str) -> DataFrame:
    report = evaluation.evaluation_report(
        align_predictions(spark, data_dir), _PER_MODEL
    )
    return evaluation.with_empty_groups(report, _models(spark, data_dir))


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each test rating to each model's latest finite prediction for it."""
    scored = evaluation.align_predictions(
        load_test_ratings(spark, data_dir), _load_predictions(spark, data_dir)
    )
    return scored.select("model_name", *RATING_LINE_COLUMNS, "prediction")


ALIGN_PREDICTIONS_SQL = f"""
WITH {LOGGED_PREDICTIONS} SELECT model_name, line_no, user_id, item_id, rating, prediction FROM scored"""


def error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the absolute error and its whole-star error band to each scored test row."""
    return evaluation.error_bands(align_predictions(spark, data_dir))


ERROR_BANDS_SQL = f"""
WITH {LOGGED_PREDICTIONS}
SELECT model_name, line_no, user_id, item_id, rating, prediction, abs_error,
       CASE WHEN abs_error != 4 THEN least(floor(abs_error) + 1, 5)::INT END AS band
FROM scored"""


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's absolute errors in five labelled bands, including empty bands."""
    return evaluation.error_histogram(_build_report(spark, data_dir))


ERROR_HISTOGRAM_SQL = f"""
WITH {LOGGED_PREDICTIONS},
bands(band, band_label) AS (
    VALUES (1, '>=0 and <1'), (2, '>=1 and <2'), (3, '>=2 and <3'), (4, '>=3 and <4'), (5, '>4'))
SELECT model_name, band, band_label, count(line_no) AS n
FROM (SELECT * FROM models, bands) LEFT JOIN ({ERROR_BANDS_SQL}) USING (model_name, band)
GROUP BY ALL"""


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's root mean squared error over the test rows it scored."""
    return evaluation.rmse(align_predictions(spark, data_dir), _PER_MODEL)


RMSE_SQL = f"""
WITH {LOGGED_PREDICTIONS} SELECT model_name, count(*) AS n, sqrt(avg(abs_error ** 2)) AS rmse FROM scored GROUP BY ALL"""


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's test set coverage, error band counts and RMSE."""
    n_test = load_test_ratings(spark, data_dir).selectExpr("count(*)").scalar()
    n_unscored = (n_test - F.col("n")).alias("n_unscored")
    return _build_report(spark, data_dir).select(
        "model_name", "n", n_unscored, *BAND_COLUMNS, "n_unbanded", "rmse"
    )


EVALUATION_REPORT_SQL = f"""
WITH {LOGGED_PREDICTIONS}
SELECT model_name, count(line_no) AS n, (SELECT count(*) FROM test) - count(line_no) AS n_unscored,
       {BAND_COUNTS}, sqrt(avg(abs_error ** 2)) AS rmse
FROM models LEFT JOIN scored USING (model_name) GROUP BY model_name"""


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each model's error by the number of training ratings for the user and the item."""
    train = load_train_ratings(spark, data_dir)
    return evaluation.error_by_support(
        align_predictions(spark, data_dir), train, _PER_MODEL
    )


ERROR_BY_SUPPORT_SQL = f"""
WITH {TRAIN}, {SIDES}, {LOGGED_PREDICTIONS},
tiers AS (SELECT side, id, (10 ** floor(log10(count(*))))::BIGINT AS tier FROM sides GROUP BY side, id)
SELECT model_name, coalesce(u.tier, 0) AS user_tier, coalesce(i.tier, 0) AS item_tier, count(*) AS n,
       sqrt(avg(abs_error ** 2)) AS rmse, avg(rating::DOUBLE) AS mean_rating,
       avg(prediction) AS mean_prediction
FROM scored
LEFT JOIN tiers u ON u.side = 'user' AND u.id = user_id
LEFT JOIN tiers i ON i.side = 'item' AND i.id = item_id
GROUP BY ALL"""


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predictions with the actual ratings, binned by predicted half star."""
    return evaluation.calibration(align_predictions(spark, data_dir), _PER_MODEL)


PREDICTION_CALIBRATION_SQL = f"""
WITH {LOGGED_PREDICTIONS}
SELECT model_name, least(greatest(floor(2 * prediction + 0.5), 2), 10)::INT AS half_stars, count(*) AS n,
       avg(prediction) AS mean_prediction, avg(rating::DOUBLE) AS mean_rating,
       count(*) FILTER (rating >= 4) / count(*) AS liked_share
FROM scored GROUP BY ALL"""


def worst_predicted_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's 20 items with the highest RMSE, with their share of its total squared error."""
    return evaluation.worst_items(align_predictions(spark, data_dir))


WORST_PREDICTED_ITEMS_SQL = f"""
WITH {LOGGED_PREDICTIONS},
items AS (
    SELECT model_name, item_id, count(*) AS n, sqrt(avg(abs_error ** 2)) AS rmse,
           sum(abs_error ** 2) AS squared, sum(squared) OVER (PARTITION BY model_name) AS total
    FROM scored GROUP BY model_name, item_id)
SELECT model_name,
       row_number() OVER (PARTITION BY model_name ORDER BY round(rmse, 9) DESC, item_id)::INT AS place,
       item_id, n, rmse, squared / nullif(total, 0) AS error_share
FROM items WHERE n >= 10 QUALIFY place <= 20"""


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each model's absolute error."""
    return evaluation.error_quantiles(align_predictions(spark, data_dir), _PER_MODEL)


def rmse_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each model's RMSE, with standard errors clustered by user."""
    return evaluation.rmse_interval(align_predictions(spark, data_dir), _PER_MODEL)


RMSE_CONFIDENCE_INTERVAL_SQL = f"""
WITH {LOGGED_PREDICTIONS},
users AS (SELECT model_name, count(*) AS m, sum(abs_error ** 2) AS e FROM scored GROUP BY model_name, user_id),
spreads AS (
    SELECT model_name, n, count(*) AS n_users, rmse,
           coalesce(sqrt(sum((e - m * rmse ** 2) ** 2)) / nullif(2 * n * rmse, 0), 0) AS s
    FROM users JOIN ({RMSE_SQL}) USING (model_name) GROUP BY model_name, n, rmse)
SELECT model_name, n, n_users, rmse,
       greatest(rmse - 1.959963984540054 * s, 0) AS rmse_low, rmse + 1.959963984540054 * s AS rmse_high
FROM spreads"""


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's NDCG@10 and mean reciprocal rank over each user's held-out items."""
    test = get_latest_ratings(load_test_ratings(spark, data_dir))
    scored = evaluation.align_predictions(test, _load_predictions(spark, data_dir))
    return evaluation.with_empty_groups(
        evaluation.ranking_quality(scored, _PER_MODEL), _models(spark, data_dir)
    )


RANKING_QUALITY_SQL = f"""
WITH {LOGGED_PREDICTIONS},
placed AS (
    SELECT model_name, user_id, arg_max(rating, line_no) >= 4 AS liked,
           row_number() OVER (PARTITION BY model_name, user_id ORDER BY prediction DESC, item_id) AS place,
           row_number() OVER (PARTITION BY model_name, user_id ORDER BY liked DESC) AS best_place
    FROM scored GROUP BY model_name, user_id, item_id, prediction),
users AS (
    SELECT model_name,
           sum(CASE WHEN liked AND place <= 10 THEN 1 / log2(place + 1) ELSE 0 END)
               / sum(1 / log2(best_place + 1)) FILTER (liked AND best_place <= 10) AS gain,
           1 / min(place) FILTER (liked) AS reciprocal_rank
    FROM placed GROUP BY model_name, user_id HAVING bool_or(liked) AND NOT bool_and(liked))
SELECT model_name, count(gain) AS n_users, avg(gain) AS ndcg, avg(reciprocal_rank) AS mrr
FROM models LEFT JOIN users USING (model_name) GROUP BY model_name"""


def model_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on only the test rows that both scored."""
    return comparison.compare_models_pairwise(
        load_test_ratings(spark, data_dir), _load_predictions(spark, data_dir)
    )


MODEL_HEAD_TO_HEAD_SQL = f"""
WITH {LOGGED_PREDICTIONS}
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n,
       sqrt(avg(a.abs_error ** 2)) AS rmse_a, sqrt(avg(b.abs_error ** 2)) AS rmse_b,
       count(*) FILTER (b.abs_error - a.abs_error > 1e-9) AS wins_a,
       count(*) FILTER (a.abs_error - b.abs_error > 1e-9) AS wins_b,
       count(*) FILTER (abs(a.abs_error - b.abs_error) <= 1e-9) AS n_ties
FROM scored a JOIN scored b ON a.line_no = b.line_no AND a.model_name < b.model_name
GROUP BY ALL"""


def blend_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear blend of all models on half of the test rows and evaluate it on the other half."""
    test = load_test_ratings(spark, data_dir)
    return comparison.blend(
        test, _load_predictions(spark, data_dir), _models(spark, data_dir)
    )
