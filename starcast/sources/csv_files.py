"""Read and write ratings and predictions as CSV files.

Each rating takes exactly one line, so large files are splittable across tasks. Ids that are unsafe on a single
line, such as empty ids or ids with line breaks, are URL-encoded and prefixed with the noncharacter U+FFFF.
"""

from collections.abc import Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators.ordering import add_row_numbers_by_position, with_positions
from starcast.operators.predictions import sort_predictions
from starcast.operators.ratings import PAIR, OnInvalid, is_complete, to_ratings
from starcast.session import is_small

# Use RFC 4180 quoting and disable trimming: leading and trailing spaces are part of an id.
_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_ENCODED = "\uffff"
_BYTE_ORDER_MARK = "\ufeff"

_SPLIT = ("_file", "_start")
_PREDICTION_FIELDS = "user_id string, item_id string, prediction double"


def read_ratings_csv(
    spark: SparkSession,
    path: str,
    on_invalid: OnInvalid = "error",
    line_numbers: bool = False,
    infer_schema: bool = False,
) -> DataFrame:
    """Read a CSV file or folder with a header row, taking the first three columns as user, item and rating.

    ``line_numbers`` adds ``line_no``, a 1-based index of the returned rows across all files in filename order.
    ``infer_schema`` parses all-numeric ids as numbers, so '007' and '7' become the same id.
    """
    lines = _read_rating_lines(spark, path, on_invalid, infer_schema)
    return (
        _add_line_numbers(with_positions(lines), [], "line_no")
        if line_numbers
        else lines.drop(*_SPLIT)
    )


def split_ratings_csv(
    spark: SparkSession, path: str, infer_schema: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Parse the files once and return the complete and incomplete rows, both with a ``line_no`` column.

    Only incomplete rows get exact line numbers. For complete rows, ``line_no`` just increases monotonically
    in file order, which needs no row counts and costs nothing if the column is unused.
    """
    scan = _read_rating_lines(spark, path, "keep", infer_schema)
    lines = with_positions(scan, compression="zstd")
    file_names = pa.array(sorted(scan.inputFiles()), pa.string())
    files = spark.createDataFrame(
        pa.table(
            {"_name": file_names, "_rank": pa.array(range(len(file_names)), pa.int64())}
        )
    )
    ranked = lines.filter(is_complete()).join(
        files, _normalize_uri("_file") == _normalize_uri("_name"), "left"
    )
    rank_expr = "decimal(coalesce(_rank, raise_error(concat('unlisted file ', _file))))"
    # The lower 33 bits of _position hold the row index within a partition.
    line_no_expr = (
        f"({rank_expr} * {10**15} + _start) * {10**10} + _position % {2**33} AS line_no"
    )
    return ranked.selectExpr(*PAIR, "rating", line_no_expr), _add_line_numbers(
        lines, [], "line_no"
    ).filter(~is_complete())


def _normalize_uri(column: str) -> Column:
    """Normalize hostless URIs, which Spark formats inconsistently with either one slash or three."""
    return F.replace(column, F.lit(":///"), F.lit(":/"))


def _read_rating_lines(
    spark: SparkSession, path: str, on_invalid: OnInvalid, infer_schema: bool
) -> DataFrame:
    reader = spark.read.options(header=True, inferSchema=infer_schema, **_DIALECT)
    raw = (
        reader.csv(path)
        if infer_schema
        else reader.schema("user string, item string, rating string").csv(path)
    )
    return _with_decoded_ids(
        to_ratings(_with_file_splits(raw), on_invalid, keep=_SPLIT)
    )


def _with_encoded_ids(rows: DataFrame, pattern: str) -> DataFrame:
    """URL-encode and prefix the ids that contain a match for the regex ``pattern``."""
    encoded = {
        key: F.when(
            F.col(key).rlike(pattern), F.concat(F.lit(_ENCODED), F.url_encode(key))
        )
        for key in PAIR
    }
    return rows.withColumns(
        {key: encoded[key].otherwise(F.col(key).cast("string")) for key in PAIR}
    )


def _with_decoded_ids(rows: DataFrame) -> DataFrame:
    decoded = {
        key: F.when(
            F.col(key).startswith(_ENCODED), F.try_url_decode(F.substr(key, F.lit(2)))
        )
        for key in PAIR
    }
    return rows.withColumns({key: F.coalesce(decoded[key], key) for key in PAIR})


def write_ratings_csv(ratings: DataFrame, path: str) -> None:
    """Write ratings to a new folder of CSV files with headers, sorted by ``line_no`` if present."""
    ordered = ratings.orderBy("line_no") if "line_no" in ratings.columns else ratings
    _write_rating_lines(ordered, path)


def export_ratings_csv(table: DataFrame, path: str) -> None:
    """Like ``write_ratings_csv``, but optimized for a direct file scan with a ``line_no`` column.

    If the table is large and its file splits cover disjoint ``line_no`` ranges, each split is sorted locally and
    written to its own subfolder, named to sort in range order. This avoids shuffling the rows.
    """
    split_ranges = None if is_small(table) else _find_disjoint_split_ranges(table)
    if split_ranges is None:
        write_ratings_csv(table, path)
    else:
        joined = _with_file_splits(table).join(
            F.broadcast(split_ranges), list(_SPLIT), "left"
        )
        validated = joined.withColumn(
            "stretch",
            F.expr("coalesce(stretch, raise_error(concat('new split in ', _file)))"),
        )
        _write_rating_lines(
            validated.sortWithinPartitions("stretch", "line_no"), path, "stretch"
        )


def _find_disjoint_split_ranges(table: DataFrame) -> DataFrame | None:
    """Return a range id (``stretch``) per file split in ``line_no`` order, or None unless the ranges are disjoint."""
    aggs = (
        F.expr("min(line_no) AS low"),
        F.expr("max(line_no) AS high"),
        F.expr("any(line_no IS NULL) AS has_nulls"),
    )
    # Safe to collect: there is one row per file split, and the driver already tracks every split.
    splits = (
        _with_file_splits(table).groupBy(*_SPLIT).agg(*aggs).toArrow().sort_by("low")
    )
    rows = splits.to_pylist()
    if (
        not rows
        or any(row["has_nulls"] for row in rows)
        or any(a["high"] >= b["low"] for a, b in pairwise(rows))
    ):
        return None
    # Use fixed-width ids so that lexicographic order matches numeric order.
    range_ids = pa.array(range(10**9, 10**9 + len(rows)))
    return table.sparkSession.createDataFrame(
        splits.select(list(_SPLIT)).append_column("stretch", range_ids)
    )


def _write_rating_lines(ratings: DataFrame, path: str, *per: str) -> None:
    lines = _with_encoded_ids(
        ratings.select(*PAIR, "rating", *per),
        rf"\A\z|[\r\n\x00{_BYTE_ORDER_MARK}{_ENCODED}]",
    )
    lines.write.partitionBy(*per).options(header=True, **_DIALECT).csv(path)


def write_predictions(
    predictions: DataFrame, path: str, single_file: bool = False
) -> None:
    """Write headerless ``user,item,prediction`` rows to a new folder, sorted across files in filename order.

    The output is partitioned by ``model_name`` if that column is present. ``single_file`` produces one file
    per folder, so each folder is written by a single task.
    """
    partition_cols = [
        column for column in predictions.columns if column == "model_name"
    ]
    columns = [*partition_cols, *PAIR, "prediction"]
    if single_file:
        repartitioned = (
            predictions.repartition(*partition_cols)
            if partition_cols
            else predictions.repartition(1)
        )
        ordered = repartitioned.sortWithinPartitions(*columns)
    else:
        ordered = sort_predictions(predictions, partition_cols)
    # Readers strip a byte order mark at the start of a file unless it is quoted.
    needs_quotes = not predictions.filter(
        F.col("user_id").startswith(_BYTE_ORDER_MARK)
    ).isEmpty()
    lines = _with_encoded_ids(ordered.select(*columns), _ENCODED)
    lines.write.partitionBy(*partition_cols).options(
        quoteAll=needs_quotes, **_DIALECT
    ).csv(path)


def read_predictions(
    spark: SparkSession, path: str, by_model: bool = False
) -> DataFrame:
    """Read the output of ``write_predictions``, adding ``place``, the 1-based row number within each folder.

    Predictions are consumed by other programs, so line breaks and empty ids use standard CSV quoting instead of
    URL encoding. The files are therefore not splittable: each is read by one task, just as it was written by one.
    """
    schema = (
        f"{_PREDICTION_FIELDS}, model_name string" if by_model else _PREDICTION_FIELDS
    )
    # The encoding prefix is never written on its own, so using it as nullValue keeps ids from being parsed as null.
    reader = spark.read.schema(schema).options(
        multiLine=True, lineSep="\n", nullValue=_ENCODED, **_DIALECT
    )
    lines = _with_decoded_ids(_with_file_splits(reader.csv(path)))
    if by_model:
        # Spark writes an empty model name to the default partition, which is read back as null.
        return _add_line_numbers(
            with_positions(lines.fillna({"model_name": ""})), ["model_name"], "place"
        )
    return _add_line_numbers(with_positions(lines), [], "place")


def _with_file_splits(scan: DataFrame) -> DataFrame:
    return scan.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.file_block_start AS _start"
    )


def _add_line_numbers(
    lines: DataFrame, partition_cols: Sequence[str], name: str
) -> DataFrame:
    numbered = add_row_numbers_by_position(lines, partition_cols, _SPLIT, name)
    return numbered.withColumn(name, numbered[name] + 1)
