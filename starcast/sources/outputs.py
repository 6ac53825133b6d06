"""Rerun handling for output folders: replace the current result, or resume if the input is unchanged."""

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.files import list_names, make_dirs, rename

CURRENT = "current"


class InputChangedError(ValueError):
    """Raised when an output folder is resumed with different input or settings."""


@contextmanager
def replacing_current(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield a staging folder that is renamed to ``<output>/current`` if the block succeeds.

    The previous result is archived under ``_earlier``, which Spark readers skip because of the leading underscore.
    """
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    yield f"{output}/_unfinished/{run_id}"
    if CURRENT in list_names(spark, output):
        rename(spark, f"{output}/{CURRENT}", f"{output}/_earlier/until-{run_id}")
    rename(spark, f"{output}/_unfinished/{run_id}", f"{output}/{CURRENT}")


def compute_fingerprint(*inputs: DataFrame | str | float) -> str:
    """Return a hash of the given settings and DataFrame contents, independent of row order and file layout."""

    def compute_checksum(df: DataFrame) -> tuple:
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
        return tuple(
            df.select(F.count("*"), F.sum(row_hash.cast("decimal(28)"))).first()
        )

    parts = [
        compute_checksum(value) if isinstance(value, DataFrame) else value
        for value in inputs
    ]
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:32]


def require_same_input(
    spark: SparkSession, output: str, *inputs: DataFrame | str | float
) -> None:
    """Record the input fingerprint on the first run, and raise ``InputChangedError`` if it differs on a rerun."""
    fingerprint = compute_fingerprint(*inputs)
    if list_names(spark, f"{output}/_input") not in ([], [fingerprint]):
        raise InputChangedError(
            f"{output} was started from other input or settings; choose a new folder"
        )
    make_dirs(spark, f"{output}/_input/{fingerprint}")
