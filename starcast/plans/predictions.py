"""Queries that fill in, bound, sort and export predictions logged by external models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.scalars import is_finite
from starcast.operators import predictions
from starcast.operators.baselines import Fallback
from starcast.plans.inputs import load_test_ratings, load_train_ratings
from starcast.plans.sql_fragments import (
    FALLBACK,
    FALLBACK_SOURCE,
    JOIN_MEANS,
    LOGGED_PREDICTIONS,
    MEANS,
    TRAIN,
)
from starcast.sources import csv_files
from starcast.sources.outputs import CURRENT, replacing_current
from starcast.sources.tables import read_table
from starcast.workspace import new_scratch_path


def _load_log_and_test_rows(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the prediction log and the test rows, replicated once per logged model."""
    log_df = read_table(spark, data_dir, "prediction_log")
    test_df = load_test_ratings(spark, data_dir).drop("rating")
    return log_df, predictions.replicate_per_model(
        test_df, predictions.get_model_names(log_df)
    )


def _load_exportable_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    log_df = read_table(spark, data_dir, "prediction_log")
    return log_df.filter("user_id IS NOT NULL AND item_id IS NOT NULL").filter(
        is_finite("prediction")
    )


def unscored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each model, return the test rows that have no finite prediction, with the reason."""
    log_df, test_df = _load_log_and_test_rows(spark, data_dir)
    return predictions.unscored_pairs(
        test_df, predictions.deduplicate_prediction_log(log_df)
    )


UNSCORED_PAIRS_SQL = f"""
WITH {LOGGED_PREDICTIONS},
attempts AS (SELECT DISTINCT model_name, user_id, item_id, 'not_finite' AS reason FROM prediction_log)
SELECT model_name, line_no, user_id, item_id, coalesce(reason, 'absent') AS reason
FROM (SELECT * FROM models, test)
LEFT JOIN attempts USING (model_name, user_id, item_id)
ANTI JOIN predictions USING (model_name, user_id, item_id)"""


def merge_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one prediction per model and test row, filling missing ones with the fallback."""
    log_df, test_df = _load_log_and_test_rows(spark, data_dir)
    latest_df = predictions.get_latest_valid_predictions(log_df).withColumn(
        "source", F.lit("model")
    )
    return predictions.merge_predictions(
        test_df, latest_df, Fallback.of(load_train_ratings(spark, data_dir))
    )


MERGE_PREDICTIONS_SQL = f"""
WITH {TRAIN}, {MEANS}, {LOGGED_PREDICTIONS}
SELECT model_name, line_no, user_id, item_id, coalesce(p.prediction, {FALLBACK}) AS prediction,
       CASE WHEN p.prediction IS NOT NULL THEN 'model' ELSE {FALLBACK_SOURCE} END AS source
FROM (SELECT * FROM models, test) {JOIN_MEANS}
LEFT JOIN predictions p USING (model_name, user_id, item_id)"""


def bound_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bound each logged prediction by taking its absolute value and capping it at 5."""
    return predictions.bound_predictions(
        read_table(spark, data_dir, "prediction_log")
    ).drop("prediction")


BOUND_PREDICTIONS_SQL = """
SELECT log_id, model_name, user_id, item_id,
       CASE WHEN abs(prediction) > 5 AND NOT isnan(prediction) THEN 5 ELSE abs(prediction) END AS bounded,
       coalesce(prediction < 0, false) AS flipped,
       coalesce(abs(prediction) > 5 AND NOT isnan(prediction), false) AS capped
FROM prediction_log"""


def sort_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to each model's valid predictions, ordered lexicographically by user, then item."""
    ranked_df = predictions.add_sort_position(
        _load_exportable_predictions(spark, data_dir), per=["model_name"]
    )
    return ranked_df.select("model_name", "place", "user_id", "item_id", "prediction")


SORT_PREDICTIONS_SQL = """
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY user_id, item_id, prediction) AS place,
       user_id, item_id, prediction
FROM prediction_log WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(prediction)"""


def write_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export each model's valid predictions as sorted, headerless CSV, then read back the written rows."""
    output = output or new_scratch_path(spark, "export")
    with replacing_current(spark, output) as export_dir:
        csv_files.write_predictions(
            _load_exportable_predictions(spark, data_dir), export_dir, single_file
        )
    exported_df = csv_files.read_predictions(
        spark, f"{output}/{CURRENT}", by_model=True
    )
    return exported_df.select("model_name", "place", "user_id", "item_id", "prediction")


WRITE_PREDICTIONS_SQL = SORT_PREDICTIONS_SQL
