"""End-to-end holdout job: reads training and test CSVs, and writes sorted predictions and an accuracy report."""

import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.files import write_json
from starcast.functions.errors import BAND_COLUMNS, BAND_LABELS
from starcast.operators.evaluation import evaluation_report
from starcast.operators.ratings import PAIR
from starcast.session import map_concurrently, run_concurrently
from starcast.sources.csv_files import split_ratings_csv, write_predictions
from starcast.sources.outputs import CURRENT, replacing_current
from starcast.workspace import materialize, write_table

# Takes training ratings and test rows, and adds ``prediction`` and ``source`` to every test row.
Predictor = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class HoldoutRun:
    """Result of a completed run: the output path, the scored test rows and the report metrics."""

    path: str
    scored: DataFrame
    report: dict[str, Any]

    def summary(self) -> str:
        """Format the report as multiline text."""
        lines = [
            f"{label}: {self.report[band]}"
            for label, band in zip(BAND_LABELS, BAND_COLUMNS)
        ]
        lines += [
            f"exactly 4: {self.report['n_unbanded']}",
            f"RMSE: {self.report['rmse']}",
            f"rows set aside: {self.report['n_rejected_train']} training, {self.report['n_rejected_test']} test",
            f"seconds: {self.report['seconds']:.1f}",
            f"predictions: {self.path}/predictions",
        ]
        return "\n".join(lines)


def run_holdout(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output: str,
    predictor: Predictor,
    single_file: bool = False,
    infer_schema: bool = False,
) -> HoldoutRun:
    """Predict every rating in the test file from the training file.

    A successful run replaces any previous output in ``<output>/current``. The output contains
    ``predictions``, the ``rejected`` rows that lack an id or a rating, and ``report.json``.
    """
    start_time = time.monotonic()
    read_csv = partial(split_ratings_csv, spark, infer_schema=infer_schema)
    (train, invalid_train), (test, invalid_test) = map_concurrently(
        spark, read_csv, [train_path, test_path]
    )
    with replacing_current(spark, output) as folder:
        scored, rejected_counts = run_concurrently(
            spark,
            lambda: materialize(predictor(train, test.drop("line_no"))),
            lambda: _quarantine_incomplete_rows(
                invalid_train, invalid_test, f"{folder}/rejected"
            ),
        )
        metrics, _ = run_concurrently(
            spark,
            lambda: evaluation_report(scored).first().asDict(),
            lambda: write_predictions(
                _with_row_id(scored), f"{folder}/predictions", single_file
            ),
        )
        report = {
            **metrics,
            **rejected_counts,
            "seconds": time.monotonic() - start_time,
        }
        write_json(spark, f"{folder}/report.json", report)
    return HoldoutRun(f"{output}/{CURRENT}", scored, report)


def _with_row_id(scored: DataFrame) -> DataFrame:
    """Select the predictions with a unique row id, so a sort can spread a skewed user-item pair across tasks."""
    return scored.select(
        *PAIR, "prediction", F.monotonically_increasing_id().alias("row")
    )


def _quarantine_incomplete_rows(
    train: DataFrame, test: DataFrame, path: str
) -> dict[str, int]:
    """Write the incomplete rows from both inputs and return the row count for each input."""
    rejected = train.withColumn("input", F.lit("train")).union(
        test.withColumn("input", F.lit("test"))
    )
    count_exprs = [
        f"count_if(input = '{name}') AS n_rejected_{name}" for name in ("train", "test")
    ]
    return write_table(rejected, path).selectExpr(*count_exprs).first().asDict()
