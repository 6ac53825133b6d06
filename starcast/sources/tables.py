"""Schemas and reader for the input tables, each stored as ``<name>.parquet`` in a data folder."""

from pyspark.sql import DataFrame, SparkSession

_RATING_LINES_SCHEMA = (
    "line_no bigint, user_id string, item_id string, rating int, rated_at timestamp"
)

SCHEMAS = {
    "train_ratings": _RATING_LINES_SCHEMA,
    "test_ratings": _RATING_LINES_SCHEMA,
    "rating_files": "file_id bigint, uploaded_at timestamp, csv_text string",
    "rating_feed": (
        "event_id bigint, user_id string, item_id string, kind string, rating int, "
        "event_time timestamp, received_at timestamp"
    ),
    "score_requests": "request_id bigint, user_id string, item_id string, requested_at timestamp",
    "prediction_log": "log_id bigint, model_name string, user_id string, item_id string, prediction double",
    "user_factors": "user_id string, features array<float>",
    "item_factors": "item_id string, features array<float>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
