"""Incremental updates to a factor model between full retraining runs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.vectors import dot, build_vector
from starcast.operators.factors import FactorModel
from starcast.operators.feed import new_ratings
from starcast.operators.least_squares import solve_ridge_by_key
from starcast.operators.ratings import SIDES, union_sides, explode_by_side, select_side
from starcast.sources.batch_store import BatchStore, TableSpec
from starcast.streaming.job import StreamJob
from starcast.streaming.ratings import deduplicate_events
from starcast.workspace import materialize

_VECTOR_SCHEMA = "side string, id string, step bigint, batch bigint, n_ratings bigint, features array<double>"
_ID_BUCKET = "pmod(xxhash64(side, id), 16)"

# Sentinel step under which the initial vectors are stored.
_INITIAL_STEP = -(2**62)


def _get_latest_vectors(vectors: DataFrame, *keys: str) -> DataFrame:
    """Return the latest vector for each key, ordered by step and then by batch."""
    value_cols = [
        name for name in ("step", "batch", "n_ratings", "features") if name not in keys
    ]
    return (
        vectors.groupBy(*keys)
        .agg(F.max(F.struct(*value_cols)).alias("newest"))
        .select(*keys, "newest.*")
    )


def factor_updates(
    events: DataFrame,
    model: FactorModel,
    folder: str,
    inertia: float = 20.0,
    step_hours: int = 7 * 24,
    watermark_delay: str | None = None,
) -> StreamJob:
    """Update the affected user vectors, then item vectors, from the ratings received in each ``step_hours`` window.

    Each vector changes by the delta that minimizes its squared error on those ratings plus ``inertia`` times the
    delta's squared L2 norm. New ids are initialized to the mean user or item vector. Deletes are ignored until the
    next retraining. The result is the full model: ``side``, ``id``, ``n_ratings`` (ratings applied), ``features``.

    Each micro-batch recomputes all steps from the earliest one it adds a rating to. The model therefore depends
    only on the events seen so far, not on how they were split into files or batches.
    """
    step_expr = f"unix_seconds(received_at) DIV {3600 * step_hours}"
    tables = {
        "ratings": TableSpec(
            "user_id string, item_id string, rating int, received_at timestamp",
            partition=step_expr,
        ),
        "steps": TableSpec("step bigint", lambda steps: steps.distinct()),
        "vectors": TableSpec(
            _VECTOR_SCHEMA,
            lambda vectors: _get_latest_vectors(vectors, "side", "id", "step"),
            _ID_BUCKET,
        ),
    }
    store = BatchStore(events.sparkSession, folder, tables)
    initial_columns = (
        f"{_INITIAL_STEP} AS step",
        "0 AS batch",
        "0 AS n_ratings",
        "features",
    )
    store.commit(0, vectors=union_sides(model.users, model.items, *initial_columns))
    means = (
        store.changes("vectors", 0)
        .groupBy("side")
        .agg(build_vector("avg(features[{i}])", model.rank))
    )
    defaults = {
        "user": [0.5] * model.rank,
        "item": [0.5] * model.rank,
        **dict(means.collect()),
    }
    default_vector = F.when(F.col("side") == "user", F.lit(defaults["user"])).otherwise(
        F.lit(defaults["item"])
    )

    def update_factors(
        ratings: DataFrame, history: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        vectors = (
            explode_by_side(ratings)
            .distinct()
            .join(_get_latest_vectors(history, "side", "id"), ["side", "id"], "left")
        )
        filled_columns = {
            "n_ratings": F.expr("coalesce(n_ratings, 0)"),
            "features": F.coalesce("features", default_vector),
        }
        vectors = materialize(vectors.withColumns(filled_columns))
        users, items = (
            select_side(vectors, side, "n_ratings", "features") for side in SIDES
        )
        users = materialize(
            _update_vectors(
                ratings, FactorModel(users, items, model.rank), "user", inertia
            )
        )
        return users, materialize(
            _update_vectors(
                ratings, FactorModel(users, items, model.rank), "item", inertia
            )
        )

    def apply_batch(batch: DataFrame, batch_number: int) -> None:
        batch_steps = batch.selectExpr(f"{step_expr} AS step").distinct()
        steps = {row.step for row in batch_steps.collect()}
        if not steps or store.has(batch_number):
            return
        steps |= {
            row.step
            for row in store.read("steps").filter(f"step > {min(steps)}").collect()
        }
        stored_ratings = store.read("ratings", parts=steps)
        ratings = batch.select(stored_ratings.columns).union(stored_ratings)
        buckets = (
            explode_by_side(ratings).selectExpr(f"collect_set({_ID_BUCKET})").first()[0]
        )
        history = materialize(
            store.read("vectors", explode_by_side(ratings), parts=buckets).filter(
                f"step < {min(steps)}"
            )
        )
        for step in sorted(steps):
            columns = (
                f"{step}L AS step",
                f"{batch_number}L AS batch",
                "n_ratings",
                "features",
            )
            history = history.union(
                union_sides(
                    *update_factors(ratings.filter(f"{step_expr} = {step}"), history),
                    *columns,
                )
            )
        store.commit(
            batch_number,
            ratings=batch,
            steps=batch_steps,
            vectors=history.filter(f"batch = {batch_number}"),
        )

    def read_result() -> DataFrame:
        return _get_latest_vectors(store.read("vectors"), "side", "id").drop(
            "step", "batch"
        )

    return StreamJob(
        new_ratings(deduplicate_events(events, watermark_delay), "received_at"),
        folder,
        apply_batch,
        read_result,
    )


def _update_vectors(
    ratings: DataFrame, model: FactorModel, side: str, inertia: float
) -> DataFrame:
    """Update the user or item vectors by fitting a ridge regression to the model's residuals."""
    key = f"{side}_id"
    factors, fixed_col = (
        (model.users, "item_vector") if side == "user" else (model.items, "user_vector")
    )
    residual = F.col("rating") - dot("user_vector", "item_vector", model.rank)
    rows = model.with_vectors(ratings).withColumns(
        {"vector": F.col(fixed_col), "target": residual}
    )
    deltas = solve_ridge_by_key(
        rows, key, model.rank, 0.0, inertia * np.eye(model.rank), scattered=True
    )
    updated_features = build_vector("features[{i}] + step[{i}]", model.rank).alias(
        "features"
    )
    return factors.join(deltas.toDF(key, "n", "step"), key).select(
        key, F.expr("n_ratings + n AS n_ratings"), updated_features
    )
