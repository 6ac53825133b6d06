"""Post-process predictions: deduplicate logs, fill missing values, bound scores and sort.

A predictions DataFrame has ``user_id``, ``item_id`` and ``prediction``, plus ``model_name`` if it
covers several models. A prediction log also has ``log_id``, which is higher for later entries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.scalars import is_finite
from starcast.operators.baselines import Fallback
from starcast.operators.ordering import add_row_numbers
from starcast.operators.ratings import PAIR
from starcast.operators.skew import lookup, with_hot_shares

# Bounds of the star rating scale.
MIN_RATING = 1.0
MAX_RATING = 5.0

# Maximum number of model names to inline in a query plan as an array literal.
MAX_LISTED_MODELS = 1000


def bound_score(score_col: str, cap: float = MAX_RATING) -> Column:
    """Return the absolute score, capped at ``cap``. No lower bound is applied, and null and NaN are preserved."""
    return F.expr(
        f"if(abs({score_col}) > {cap}D AND NOT isnan({score_col}), {cap}D, abs({score_col}))"
    )


def bound_predictions(predictions: DataFrame, cap: float = MAX_RATING) -> DataFrame:
    """Add the ``bounded`` prediction, with flags for whether its sign was ``flipped`` or its value ``capped``."""
    return predictions.withColumns(
        {
            "bounded": bound_score("prediction", cap),
            "flipped": F.expr("coalesce(prediction < 0, false)"),
            "capped": F.expr(
                f"coalesce(abs(prediction) > {cap}D AND NOT isnan(prediction), false)"
            ),
        }
    )


def deduplicate_prediction_log(prediction_log: DataFrame) -> DataFrame:
    """Return one row per model and logged pair, with its latest finite prediction, or null if it has none."""
    latest_prediction = F.max_by(
        "prediction", F.when(is_finite("prediction"), F.col("log_id"))
    )
    valid_entries = prediction_log.filter("user_id IS NOT NULL AND item_id IS NOT NULL")
    return valid_entries.groupBy("model_name", *PAIR).agg(
        latest_prediction.alias("prediction")
    )


def get_latest_valid_predictions(prediction_log: DataFrame) -> DataFrame:
    """Return the latest finite prediction for each model and pair."""
    return deduplicate_prediction_log(prediction_log.filter(is_finite("prediction")))


def get_model_names(prediction_log: DataFrame) -> DataFrame:
    """Return the distinct model names in a prediction log."""
    return prediction_log.select("model_name").distinct()


def replicate_per_model(
    df: DataFrame, models: DataFrame, max_inlined: int = MAX_LISTED_MODELS
) -> DataFrame:
    """Replicate each row once per model, adding a ``model_name`` column."""
    names = [row.model_name for row in models.take(max_inlined + 1)]
    if len(names) <= max_inlined:
        replicated = df.select(
            F.explode(F.lit(names).cast("array<string>")).alias("model_name"),
            *df.columns,
        )
        return with_hot_shares(
            replicated, "model_name", {name: 1 / len(names) for name in names}
        )
    numbered_models = add_row_numbers(models, [], ["model_name"], "model_no")
    replicated = df.withColumn(
        "model_no", F.expr(f"explode(sequence(0L, {numbered_models.count() - 1}))")
    )
    return lookup(replicated, numbered_models, "model_no").select(
        "model_name", *df.columns
    )


def _get_join_keys(pairs: DataFrame, predictions: DataFrame) -> list[str]:
    return [
        key
        for key in (*PAIR, "model_name")
        if key in pairs.columns and key in predictions.columns
    ]


def unscored_pairs(pairs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return the rows without a finite prediction, with a ``reason`` of 'absent' or 'not_finite'.

    ``predictions`` must have at most one row per pair, or per model and pair.
    """
    join_keys = _get_join_keys(pairs, predictions)
    validity_flags = predictions.select(
        *join_keys, is_finite("prediction").alias("usable")
    )
    return (
        lookup(pairs, validity_flags, join_keys)
        .filter("usable IS NOT TRUE")
        .select(
            *pairs.columns,
            F.expr("if(usable IS NULL, 'absent', 'not_finite') AS reason"),
        )
    )


def merge_predictions(
    pairs: DataFrame, predictions: DataFrame, fallback: Fallback
) -> DataFrame:
    """Add ``prediction`` and ``source`` to each row from ``predictions``, filling missing values from ``fallback``.

    ``predictions`` must have at most one row per pair, or per model and pair.
    """
    join_keys = _get_join_keys(pairs, predictions)
    joined = lookup(
        pairs, predictions.select(*join_keys, "prediction", "source"), join_keys
    )
    return fallback.fill(joined).select(*pairs.columns, "prediction", "source")


def _get_export_sort_columns(predictions: DataFrame, per: Sequence[str]) -> list[str]:
    """Return user, item and prediction, then the other columns as tiebreakers so duplicates can span partitions."""
    sort_keys = [*PAIR, "prediction"]
    return [
        *sort_keys,
        *(column for column in predictions.columns if column not in (*per, *sort_keys)),
    ]


def sort_predictions(predictions: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Sort by the ``per`` columns, then user, item and prediction. Ids sort lexicographically: '10' before '2'."""
    return predictions.orderBy(*per, *_get_export_sort_columns(predictions, per))


def add_sort_position(predictions: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Add ``place``, the 1-based row number within each ``per`` group, in ``sort_predictions`` order."""
    numbered = add_row_numbers(
        predictions, per, _get_export_sort_columns(predictions, per), "place"
    )
    return numbered.withColumn("place", F.expr("place + 1"))
