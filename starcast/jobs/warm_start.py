"""Warm-start ALS training from a saved model's item factors, with a checkpoint after every iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.als import AlsSettings, refit_side
from starcast.operators.blocked_ratings import blocked
from starcast.operators.factors import FactorModel
from starcast.operators.ratings import SIDES
from starcast.sources.outputs import require_same_input
from starcast.sources.versions import Version, VersionedFolder

# Initial value of every factor for items that are missing from the saved model.
NEW_ITEM_ELEMENT = 0.5


def continue_training(
    train: DataFrame,
    base_model: FactorModel,
    folder: str,
    iterations: int = 5,
    reg_param: float = 0.3,
) -> FactorModel:
    """Refit users, then items, ``iterations`` times. The factor tables also include each id's row count ``n``.

    Each iteration is checkpointed as a version of ``folder``. A rerun after an interruption, or with more
    iterations, resumes from the latest checkpoint. Training is deterministic, so resuming gives the same result.
    Raises ``InputChangedError`` if the ratings, item factors or regularization differ from the previous run.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    spark = train.sparkSession
    settings = AlsSettings(base_model.rank, iterations, reg_param)
    require_same_input(spark, folder, train, base_model.items, reg_param)
    checkpoints = VersionedFolder(spark, folder)

    def read_factors(version: Version, side: str) -> DataFrame:
        schema = f"{side}_id string, n bigint, features array<double>"
        return spark.read.schema(schema).parquet(f"{version.path}/{side}s")

    completed = checkpoints.versions()
    if len(completed) < iterations:
        item_factors = (
            read_factors(completed[-1], "item") if completed else base_model.items
        )
        with blocked(train) as ratings:
            factors = ratings.start(
                "item_id",
                base_model.rank,
                lambda ids: _with_initial_factors(ids, item_factors, base_model.rank),
            )
            for iteration in range(len(completed), iterations):
                with checkpoints.publish(iteration) as version:
                    for side in SIDES:
                        factors = refit_side(ratings, f"{side}_id", factors, settings)
                        ratings.table(f"{side}_id", factors).write.parquet(
                            f"{version.path}/{side}s"
                        )
    final_version = checkpoints.versions()[iterations - 1]
    return FactorModel(
        read_factors(final_version, "user"),
        read_factors(final_version, "item"),
        base_model.rank,
    )


def _with_initial_factors(
    items: DataFrame, item_factors: DataFrame, rank: int
) -> DataFrame:
    features = F.coalesce(
        F.col("features").cast("array<double>"), F.lit([NEW_ITEM_ELEMENT] * rank)
    )
    return items.join(
        item_factors.select("item_id", "features"), "item_id", "left"
    ).withColumn("features", features)
