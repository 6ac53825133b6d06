"""Match each scoring request to the user's next rating of the item within a time window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.scalars import MICROS_PER_DAY
from starcast.operators.feed import new_ratings
from starcast.operators.ordering import compute_running_totals
from starcast.operators.ratings import PAIR
from starcast.sources.batch_store import BatchStore, TableSpec
from starcast.streaming.job import StreamJob

_OUTCOME_FIELD = "outcome struct<event_time: timestamp, event_id: bigint, rating: int>"


def _get_earliest_outcomes(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("request_id", *PAIR).agg(F.expr("min(outcome) AS outcome"))


# Each activity row is either a request or a rating (a candidate outcome).
_TABLES = {
    "activity": TableSpec(
        f"user_id string, item_id string, micros bigint, request_id bigint, {_OUTCOME_FIELD}",
        partition=f"micros DIV {MICROS_PER_DAY}",
    ),
    "outcomes": TableSpec(
        f"request_id bigint, user_id string, item_id string, {_OUTCOME_FIELD}",
        _get_earliest_outcomes,
    ),
}


def request_outcomes(
    requests: DataFrame, events: DataFrame, folder: str, hours: int = 24
) -> StreamJob:
    """Match each request to the first rating, if any, of its user-item pair within the following ``hours``.

    Requests are emitted immediately and their outcome is updated if an earlier rating arrives, so both streams
    tolerate arbitrarily late data. Each batch reads only nearby day partitions and recomputes only its own pairs.
    """
    store = BatchStore(requests.sparkSession, folder, _TABLES)
    window_micros = hours * 3_600_000_000
    request_rows = requests.dropna(subset=PAIR).selectExpr(
        *PAIR, "unix_micros(requested_at) AS micros", "request_id"
    )
    rating_rows = new_ratings(events).selectExpr(
        *PAIR,
        "unix_micros(event_time) AS micros",
        "struct(event_time, event_id, rating) AS outcome",
    )

    def apply_batch(batch: DataFrame, batch_number: int) -> None:
        day_range_expr = f"sequence((micros - {window_micros}) DIV {MICROS_PER_DAY}, (micros + {window_micros}) DIV {MICROS_PER_DAY})"
        days = batch.selectExpr(
            f"array_distinct(flatten(collect_set({day_range_expr})))"
        ).first()[0]
        if not days or store.has(batch_number):
            return
        activity = store.read(
            "activity", keys=batch.select(*PAIR), parts=days
        ).unionByName(batch)
        store.commit(
            batch_number,
            activity=batch,
            outcomes=_match_next_ratings(activity, window_micros),
        )

    def read_result() -> DataFrame:
        outcome_cols = ("outcome.event_id", "outcome.rating", "outcome.event_time")
        return store.read("outcomes").select("request_id", *PAIR, *outcome_cols)

    return StreamJob(
        request_rows.unionByName(rating_rows, allowMissingColumns=True),
        folder,
        apply_batch,
        read_result,
    )


def _match_next_ratings(activity: DataFrame, window_micros: int) -> DataFrame:
    """As-of join each request to the first rating at or after it, within ``window_micros``.

    A running minimum in reverse time order finds the match in one pass, whereas a regular join would
    produce the cross product of a hot pair's requests and ratings.
    """
    sort_order = [F.desc("micros"), F.asc_nulls_first("request_id"), "outcome"]
    with_next_rating = compute_running_totals(
        activity, PAIR, sort_order, {"outcome": F.min}
    ).filter("request_id IS NOT NULL")
    within_window = f"unix_micros(outcome.event_time) - micros <= {window_micros}"
    return with_next_rating.selectExpr(
        "request_id", *PAIR, f"if({within_window}, outcome, NULL) AS outcome"
    )
