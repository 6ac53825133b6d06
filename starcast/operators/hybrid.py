"""An ensemble of ALS and item-based collaborative filtering. Their errors differ, so averaging reduces error."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.als import AlsSettings, TrainingSet, fit_als
from starcast.operators.item_cf import Weighting, item_based_cf
from starcast.session import run_concurrently
from starcast.workspace import materialize


def hybrid_cf(
    train: DataFrame,
    pairs: DataFrame,
    settings: AlsSettings = AlsSettings(),
    weighting: str | Weighting = "as_written",
    als_weight: float = 0.5,
) -> DataFrame:
    """Add ``als_score``, ``item_score`` and their weighted mean, ``prediction``, to every row."""
    item_cf_predictions, model = run_concurrently(
        train.sparkSession,
        lambda: materialize(item_based_cf(train, pairs, weighting)),
        lambda: fit_als(TrainingSet.of(train), settings),
    )
    combined = model.score(
        item_cf_predictions.withColumnRenamed("prediction", "item_score"),
        keep_cold=True,
    )
    # Both models are trained on the same ids, so where factors are missing, item_score is the cold-start fallback.
    scores = combined.select(
        *pairs.columns,
        F.expr("coalesce(prediction, item_score) AS als_score"),
        "item_score"
    )
    return scores.withColumn(
        "prediction",
        als_weight * F.col("als_score") + (1 - als_weight) * F.col("item_score"),
    )
