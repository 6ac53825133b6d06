"""Parse and validate the CSV text of uploaded rating files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.csv_text import (
    split_data_lines,
    unquote_field,
    extract_raw_field,
    parse_integer,
)
from starcast.operators.predictions import MAX_RATING, MIN_RATING
from starcast.operators.ratings import PAIR

_FIELDS = ("user_id", "item_id", "rating_text")


class InvalidRatingFile(ValueError):
    """Raised when an uploaded file contains a line that cannot be loaded."""


def parse_rating_lines(files: DataFrame) -> DataFrame:
    """Parse each ``csv_text`` into one row per data line.

    Each row has the file's other columns, the raw ``line``, the parsed rating fields and a ``status``. The status
    is 'ok' or the first validation error: 'missing_user', 'missing_item', 'missing_rating' or 'bad_rating'.
    """
    passthrough_cols = [column for column in files.columns if column != "csv_text"]
    return (
        files.select(
            *passthrough_cols, F.explode(split_data_lines("csv_text")).alias("line")
        )
        .withColumns(
            {
                name: extract_raw_field("line", position)
                for position, name in enumerate(_FIELDS)
            }
        )
        .withColumns({name: unquote_field(name) for name in _FIELDS})
        .withColumn("rating", parse_integer("rating_text"))
        .selectExpr(
            *passthrough_cols,
            "line",
            *PAIR,
            "rating",
            """CASE WHEN user_id IS NULL THEN 'missing_user'
                    WHEN item_id IS NULL THEN 'missing_item'
                    WHEN rating_text IS NULL THEN 'missing_rating'
                    WHEN rating IS NULL THEN 'bad_rating'
                    ELSE 'ok' END AS status""",
        )
    )


def validate_rating_files(files: DataFrame, strict: bool = False) -> DataFrame:
    """Count total, invalid, out-of-range and duplicate lines per ``file_id``, and assign a ``verdict``.

    If ``strict``, raise ``InvalidRatingFile`` for the first file that has an invalid line.
    """
    lines = parse_rating_lines(files.select("file_id", "csv_text"))
    if strict and (
        invalid_row := lines.filter("status != 'ok'").orderBy("file_id", "line").first()
    ):
        raise InvalidRatingFile(
            f"file {invalid_row.file_id} has a line with {invalid_row.status}: {invalid_row.line!r}"
        )

    pair_counts = lines.groupBy("file_id", *PAIR).agg(
        F.expr("count(*) AS n_lines"),
        F.expr("count_if(status != 'ok') AS n_invalid"),
        F.expr(
            f"count_if(status = 'ok' AND rating NOT BETWEEN {MIN_RATING} AND {MAX_RATING}) AS n_off_scale"
        ),
        F.expr("greatest(count_if(status = 'ok') - 1, 0) AS n_repeats"),
    )
    count_cols = ["n_lines", "n_invalid", "n_off_scale", "n_repeats"]
    file_counts = pair_counts.groupBy("file_id").agg(
        *(F.expr(f"sum({name}) AS {name}") for name in count_cols)
    )
    verdict_sql = "CASE WHEN n_lines = 0 THEN 'empty' WHEN n_invalid > 0 THEN 'rejected' ELSE 'accepted' END"
    all_files = files.select("file_id").join(file_counts, "file_id", "left")
    return all_files.fillna(0, count_cols).withColumn("verdict", F.expr(verdict_sql))
