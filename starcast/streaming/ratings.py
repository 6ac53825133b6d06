"""Tables maintained incrementally from the rating feed: current ratings, means, weekly windows and correlations.

``watermark_delay`` bounds how long event ids are kept in deduplication state; see ``deduplicate_stream``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.scalars import utc_date
from starcast.jobs.similarity_store import SimilarityStore
from starcast.jobs.upload_store import UploadStore
from starcast.operators.feed import (
    STATE_SCHEMA,
    deciding_states,
    new_ratings,
    rating_changes,
)
from starcast.operators.ratings import PAIR, explode_by_side
from starcast.sources.batch_store import TableSpec, make_sum_merge
from starcast.streaming.job import StreamJob, stream_into_table, deduplicate_stream

# Ratings at or below this value count as low.
LOW_RATING_THRESHOLD = 2


def deduplicate_events(
    events: DataFrame, watermark_delay: str | None = None
) -> DataFrame:
    """Deduplicate the feed by ``event_id``."""
    return deduplicate_stream(events, "event_id", "received_at", watermark_delay)


def load_rating_files(uploads: DataFrame, folder: str) -> StreamJob:
    """Ingest CSV files as they arrive, deduplicated by content. The result has ``n_lines`` per user, item and rating."""
    store = UploadStore(uploads.sparkSession, folder, skip_copies=True)

    def count_lines() -> DataFrame:
        return (
            store.ratings().groupBy(*PAIR, "rating").agg(F.expr("count(*) AS n_lines"))
        )

    return StreamJob(uploads, folder, lambda batch, _: store.load(batch), count_lines)


def current_ratings(
    events: DataFrame, folder: str, watermark_delay: str | None = None
) -> StreamJob:
    """Maintain each user-item pair's current rating, the event that set it, and ``n_events`` (including deletes)."""

    def merge_states(states: DataFrame) -> DataFrame:
        return deciding_states(states, F.expr("sum(n_events) AS n_events"))

    def drop_deleted(states: DataFrame) -> DataFrame:
        return states.filter("rating IS NOT NULL").select(
            *PAIR, "rating", "event_id", "event_time", "n_events"
        )

    changes = rating_changes(deduplicate_events(events, watermark_delay)).withColumn(
        "n_events", F.lit(1)
    )
    return stream_into_table(
        changes,
        folder,
        TableSpec(f"{STATE_SCHEMA}, n_events bigint", merge_states),
        merge_states,
        drop_deleted,
    )


def mean_ratings(
    events: DataFrame, train: DataFrame, folder: str, watermark_delay: str | None = None
) -> StreamJob:
    """Maintain each user's and item's ``mean_rating`` over ``n`` ratings, of which ``n_new`` came from the feed."""
    sum_by_id = make_sum_merge("side", "id")

    def compute_totals(ratings: DataFrame, is_new: bool = True) -> DataFrame:
        return sum_by_id(
            explode_by_side(
                ratings, "1 AS n", f"{int(is_new)} AS n_new", "double(rating) AS total"
            )
        )

    return stream_into_table(
        new_ratings(deduplicate_events(events, watermark_delay)),
        folder,
        TableSpec(
            "side string, id string, n bigint, n_new bigint, total double", sum_by_id
        ),
        compute_totals,
        lambda totals: totals.selectExpr(
            "side", "id", "n", "n_new", "total / n AS mean_rating"
        ),
        start=compute_totals(train, is_new=False),
    )


def item_rating_windows(
    events: DataFrame, folder: str, days: int = 7, watermark_delay: str | None = None
) -> StreamJob:
    """Maintain each item's ``n``, ``n_low`` and ``mean_rating`` over sliding windows starting at each UTC midnight.

    Window totals are stored in the table rather than in streaming state, so windows never have to close: late
    events still update their windows, and open windows can be queried at any time.
    """

    def compute_totals(ratings: DataFrame) -> DataFrame:
        windows = ratings.groupBy(
            "item_id", F.window("event_time", f"{days} days", "1 day")
        ).agg(
            F.expr("count(*) AS n"),
            F.expr(f"count_if(rating <= {LOW_RATING_THRESHOLD}) AS n_low"),
            F.expr("sum(double(rating)) AS total"),
        )
        return windows.withColumn("window_start", utc_date("window.start"))

    return stream_into_table(
        new_ratings(deduplicate_events(events, watermark_delay)),
        folder,
        TableSpec(
            "item_id string, window_start date, n bigint, n_low bigint, total double",
            make_sum_merge("item_id", "window_start"),
        ),
        compute_totals,
        lambda totals: totals.selectExpr(
            "item_id", "window_start", "n", "n_low", "total / n AS mean_rating"
        ),
    )


def item_correlations(
    events: DataFrame, folder: str, min_co_raters: int = 2
) -> StreamJob:
    """Maintain Pearson correlations of the current ratings. Merging is idempotent, so no deduplication is needed."""
    store = SimilarityStore(events.sparkSession, folder, min_co_raters)
    return StreamJob(
        events, folder, lambda batch, _: store.merge(batch), store.correlations
    )
