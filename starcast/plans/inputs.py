"""Input loaders and helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.jobs.holdout import Predictor, run_holdout
from starcast.operators.factors import FactorModel
from starcast.operators.rating_matrix import RatingMatrix
from starcast.operators.ratings import PAIR, RATING_LINE_COLUMNS, is_complete
from starcast.operators.skew import lookup, mark_hot_keys
from starcast.session import map_concurrently
from starcast.sources.csv_files import export_ratings_csv
from starcast.sources.tables import read_table
from starcast.workspace import new_scratch_path

# Dimension of the vectors in the stored factor tables.
STORED_RANK = 10


def load_train_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training rows that have a user, an item and a rating."""
    return (
        read_table(spark, data_dir, "train_ratings")
        .filter(is_complete())
        .select(*RATING_LINE_COLUMNS)
    )


def load_test_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test rows that have a user, an item and a rating."""
    return mark_hot_keys(
        read_table(spark, data_dir, "test_ratings")
        .filter(is_complete())
        .select(*RATING_LINE_COLUMNS)
    )


def load_train_matrix(spark: SparkSession, data_dir: str) -> RatingMatrix:
    """Load the training ratings as a ``RatingMatrix`` for neighbourhood methods."""
    return RatingMatrix.of(load_train_ratings(spark, data_dir))


def load_factor_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the stored user and item factor tables, including any invalid vectors."""
    return read_table(spark, data_dir, "user_factors"), read_table(
        spark, data_dir, "item_factors"
    )


def load_stored_model(spark: SparkSession, data_dir: str) -> FactorModel:
    """Build a ``FactorModel`` from the valid stored vectors."""
    return FactorModel.from_tables(*load_factor_tables(spark, data_dir), STORED_RANK)


def run_csv_job(
    spark: SparkSession, data_dir: str, predictor: Predictor, output: str | None
) -> DataFrame:
    """Export both rating tables as CSV, run the hold-out job on them, and join the predictions to the test rows."""

    def export_table(table_name: str) -> str:
        csv_dir = new_scratch_path(spark, table_name)
        export_ratings_csv(read_table(spark, data_dir, table_name), csv_dir)
        return csv_dir

    train_path, test_path = map_concurrently(
        spark, export_table, ["train_ratings", "test_ratings"]
    )
    result = run_holdout(
        spark,
        train_path,
        test_path,
        output or new_scratch_path(spark, "holdout"),
        predictor,
    )
    predictions = result.scored.drop("rating").dropDuplicates(list(PAIR))
    value_or_error = F.expr(
        "coalesce(prediction, raise_error(concat('the CSV job lost test line ', line_no)))"
    )
    aligned = lookup(load_test_ratings(spark, data_dir), predictions, PAIR).withColumn(
        "prediction", value_or_error
    )
    return aligned.select(*RATING_LINE_COLUMNS, *predictions.drop(*PAIR).columns)
