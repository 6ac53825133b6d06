"""Test streaming jobs with out-of-order input and restarts after a crash that follows a batch write."""

import random
import re
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from starcast.operators.factors import FactorModel
from starcast.sources.tables import SCHEMAS
from starcast.streaming import ratings
from starcast.streaming.factor_updates import factor_updates
from starcast.streaming.job import StreamJob
from tests.brute_force import solve_ridge_vectors, rmse, swap_user_and_item
from tests.helpers import assert_rows, data_dir, make_df


def read_parquet_stream(spark, table_name, input_dir):
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", 1)
        .parquet(str(input_dir))
    )


def make_shuffled_stream(spark, source_dir, table_name, input_dir):
    """Stream a table as two micro-batches, with rows and their duplicates split randomly between them."""
    table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    shuffled_indices = random.Random(0).sample(range(len(table)), len(table))
    input_dir.mkdir()
    for part in range(2):
        pq.write_table(
            table.take(shuffled_indices[part::2]), input_dir / f"{part}.parquet"
        )
    return read_parquet_stream(spark, table_name, input_dir)


def crash_and_restart(build_job):
    job = build_job()

    def write_then_crash(batch_df, batch_id):
        job.apply_batch(batch_df, batch_id)
        raise InterruptedError("stopped before Spark could record the batch")

    with pytest.raises(StreamingQueryException, match="stopped before"):
        StreamJob(job.rows, job.folder, write_then_crash, job.result).catch_up()
    return build_job().catch_up()


def write_rating_events(spark, input_dir, *events):
    """Append one file of (event_id, user, item, rating, day) 'rate' events to a feed directory."""
    rows = []
    for event_id, user, item, rating, day in events:
        event_time = datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=day)
        rows.append((event_id, user, item, "rate", rating, event_time, event_time))
    make_df(spark, rows, SCHEMAS["rating_feed"]).coalesce(1).write.parquet(
        str(input_dir), mode="append"
    )


def test_duplicate_events_count_once_and_are_deduplicated_before_shuffle(
    spark, tmp_path, capsys
):
    for _ in range(2):
        write_rating_events(
            spark, tmp_path / "feed", *[(1, "u", "a", 5, 0)] * 1000, (2, "u", "a", 3, 1)
        )
    job = ratings.current_ratings(
        read_parquet_stream(spark, "rating_feed", tmp_path / "feed"), f"{tmp_path}/out"
    )
    query = job.start(availableNow=True)
    query.awaitTermination()
    assert_rows(job.result().select("rating", "n_events"), [(3, 2)])
    query.explain()
    after_shuffle, _, before_shuffle = capsys.readouterr().out.partition("Exchange")
    assert (
        re.search(r"StreamingDeduplicate \[event_id#\w+\]", after_shuffle)
        and "first_of_each" in before_shuffle
    )


def test_watermark_drops_duplicates_and_late_events(spark, tmp_path):
    input_dir = tmp_path / "feed"

    def process_events(*events):
        write_rating_events(spark, input_dir, *events)
        return ratings.current_ratings(
            read_parquet_stream(spark, "rating_feed", input_dir),
            f"{tmp_path}/out",
            "2 days",
        ).catch_up()

    process_events((1, "u", "a", 5, 10))
    result_df = process_events(
        (1, "u", "a", 5, 10), (2, "u", "b", 4, 9), (3, "u", "c", 3, 1)
    )
    assert_rows(result_df.select("item_id", "n_events"), [("a", 1), ("b", 1)])


@pytest.mark.parametrize(
    "files", [[[0, 1, 2, 0], [3, 4, 0]], [[0, 1, 2, 3, 4]], [[4], [1, 3], [0, 4], [2]]]
)
def test_factor_updates_match_numpy_reference_for_any_file_layout(
    spark, tmp_path, files
):
    user_factors = {"u": np.array([1.0, 0.5]), "idle": np.array([2.0, -0.5])}
    item_factors = {"a": np.array([2.0, 1.0]), "b": np.array([1.0, -1.0])}
    factor_dfs = [
        make_df(
            spark,
            [(entity_id, vector.tolist()) for entity_id, vector in factors.items()],
            f"{id_col} string, features array<float>",
        )
        for id_col, factors in (("user_id", user_factors), ("item_id", item_factors))
    ]
    batches = [
        [("u", "a", 5), ("new", "a", 1), ("u", "b", 2)],
        [("new", "opening", 4), ("u", "a", 3)],
    ]
    events = [(*row, 7 * week) for week, batch in enumerate(batches) for row in batch]
    for event_ids in files:
        write_rating_events(
            spark,
            tmp_path / "feed",
            *((event_id, *events[event_id]) for event_id in event_ids),
        )

    user_factors["new"], item_factors["opening"] = np.mean(
        list(user_factors.values()), axis=0
    ), np.mean(list(item_factors.values()), axis=0)
    for batch in batches:
        for rows, updated, fixed in (
            (batch, user_factors, item_factors),
            (swap_user_and_item(batch), item_factors, user_factors),
        ):
            residuals = [
                (key, other_key, rating - updated[key] @ fixed[other_key])
                for key, other_key, rating in rows
            ]
            for key, delta in solve_ridge_vectors(
                residuals, fixed, penalty=3.0
            ).items():
                updated[key] = updated[key] + delta

    feed_df = read_parquet_stream(spark, "rating_feed", tmp_path / "feed")
    result_df = crash_and_restart(
        lambda: factor_updates(
            feed_df, FactorModel(*factor_dfs, 2), f"{tmp_path}/out", inertia=3.0
        )
    )
    rating_counts = {"u": 3, "idle": 0, "new": 2, "a": 3, "b": 1, "opening": 1}
    expected = [
        (side, entity_id, rating_counts[entity_id], vector.tolist())
        for side, factors in (("user", user_factors), ("item", item_factors))
        for entity_id, vector in factors.items()
    ]
    assert_rows(result_df, expected)
