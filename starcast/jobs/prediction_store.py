"""Serving table with the latest valid prediction for each model and user-item pair."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.scalars import is_finite
from starcast.operators.ratings import PAIR
from starcast.sources.batch_store import BatchStore, TableSpec
from starcast.sources.tables import SCHEMAS
from starcast.workspace import materialize


def _get_latest_predictions(entries: DataFrame) -> DataFrame:
    return entries.groupBy("model_name", *PAIR).agg(
        F.expr("max_by(prediction, log_id) AS prediction"),
        F.expr("max(log_id) AS log_id"),
        F.expr("sum(n_versions) AS n_versions"),
    )


def _rejection_reason() -> Column:
    return (
        F.when(F.isnull("user_id"), "missing_user")
        .when(F.isnull("item_id"), "missing_item")
        .when(F.isnull("prediction"), "missing_prediction")
        .when(~is_finite("prediction"), "not_finite")
    )


_TABLES = {
    "seen": TableSpec("log_id bigint"),
    "serving": TableSpec(
        "model_name string, user_id string, item_id string, prediction double, log_id bigint, n_versions bigint",
        _get_latest_predictions,
    ),
    "quarantine": TableSpec(f"{SCHEMAS['prediction_log']}, reason string"),
}


class PredictionStore:
    """Ingests a prediction log with any batching or ordering. Replayed entries are ignored."""

    def __init__(self, spark: SparkSession, folder: str):
        self._store = BatchStore(spark, folder, _TABLES)

    def upsert(self, entries: DataFrame) -> None:
        """Atomically upsert a batch of log entries. ``log_id`` must be unique within the batch."""
        min_log_id, max_log_id = entries.selectExpr(
            "min(log_id)", "max(log_id)"
        ).first()
        if min_log_id is None:
            return
        # Log ids mostly increase, so the range filter lets Parquet statistics skip nearly all earlier batches.
        seen = self._store.read("seen").filter(
            f"log_id BETWEEN {min_log_id} AND {max_log_id}"
        )
        unseen = materialize(
            entries.join(seen, "log_id", "left_anti").withColumn(
                "reason", _rejection_reason()
            )
        )
        self._store.commit(
            self._store.next_batch(),
            seen=unseen,
            serving=_get_latest_predictions(
                unseen.filter("reason IS NULL").withColumn("n_versions", F.lit(1))
            ),
            quarantine=unseen.filter("reason IS NOT NULL"),
        )

    def predictions(self) -> DataFrame:
        """Return the latest valid ``prediction`` per model and pair, with its ``log_id`` and ``n_versions`` count."""
        return self._store.read("serving")

    def quarantine(self) -> DataFrame:
        """Return the invalid entries with their rejection ``reason``."""
        return self._store.read("quarantine")
