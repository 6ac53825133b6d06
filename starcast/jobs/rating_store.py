"""Persistent ratings table, updated incrementally by merging in the rating feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators.feed import (
    STATE_SCHEMA,
    deciding_states,
    event_defect,
    rating_changes,
    starting_states,
)
from starcast.operators.ratings import PAIR, get_latest_ratings
from starcast.sources.batch_store import BatchStore, TableSpec
from starcast.sources.outputs import require_same_input
from starcast.sources.tables import SCHEMAS


def _merge_states(states: DataFrame) -> DataFrame:
    return deciding_states(states, F.expr("any(in_base) AS in_base"))


_TABLES = {
    "states": TableSpec(f"{STATE_SCHEMA}, in_base boolean", _merge_states),
    "rejected": TableSpec(
        f"{SCHEMAS['rating_feed']}, reason string", lambda events: events.distinct()
    ),
}


class RatingStore:
    """Stores one rating per user-item pair. Duplicate events, event order and batching do not affect the result."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._store = BatchStore(spark, folder, _TABLES)

    def start_from(self, train: DataFrame) -> None:
        """Store each pair's latest training rating. Repeated calls are a no-op, but raise if the ratings differ."""
        require_same_input(train.sparkSession, self._folder, train)
        self._store.commit(
            0,
            states=starting_states(get_latest_ratings(train)).withColumn(
                "in_base", F.lit(True)
            ),
        )

    def merge(self, events: DataFrame) -> None:
        """Atomically merge a batch of feed events. Replayed events have no effect."""
        self._store.commit(
            self._store.next_batch(),
            states=_merge_states(
                rating_changes(events).withColumn("in_base", F.lit(False))
            ),
            rejected=events.withColumn("reason", event_defect()).filter(
                "reason IS NOT NULL"
            ),
        )

    def ratings(self) -> DataFrame:
        """Return the current ratings with their ``origin`` ('base', 'updated' or 'inserted') and ``event_id``."""
        origin = "CASE WHEN event_id IS NULL THEN 'base' WHEN in_base THEN 'updated' ELSE 'inserted' END AS origin"
        return (
            self._store.read("states")
            .filter("rating IS NOT NULL")
            .selectExpr(*PAIR, "rating", origin, "event_id")
        )

    def rejected(self) -> DataFrame:
        """Return the deduplicated rejected events with their rejection ``reason``."""
        return self._store.read("rejected")
