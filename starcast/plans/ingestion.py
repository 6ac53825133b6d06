"""Queries that read ratings from CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.jobs.upload_store import UploadStore
from starcast.operators import uploads
from starcast.plans.sql_fragments import parsed_lines_sql
from starcast.sources import csv_files
from starcast.sources.tables import read_table
from starcast.sources.upload_folders import (
    extract_file_id,
    read_uploads,
    unpack_uploads,
)
from starcast.workspace import new_scratch_path


def read_ratings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the training table as CSV and read it back by column position, numbering the valid lines."""
    csv_dir = new_scratch_path(spark, "csv")
    csv_files.export_ratings_csv(read_table(spark, data_dir, "train_ratings"), csv_dir)
    return csv_files.read_ratings_csv(
        spark, csv_dir, on_invalid="drop", line_numbers=True
    )


READ_RATINGS_CSV_SQL = """
SELECT user_id, item_id, rating::DOUBLE AS rating, row_number() OVER (ORDER BY t.line_no) AS line_no
FROM train_ratings t WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL"""


def validate_rating_files(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate each uploaded file and count its invalid, out-of-range and duplicate lines."""
    return uploads.validate_rating_files(
        read_table(spark, data_dir, "rating_files"), strict
    )


VALIDATE_RATING_FILES_SQL = f"""
WITH {parsed_lines_sql("rating_files")}
SELECT file_id, count(status) AS n_lines, count(*) FILTER (status != 'ok') AS n_invalid,
       count(*) FILTER (status = 'ok' AND rating NOT BETWEEN 1 AND 5) AS n_off_scale,
       n_lines - n_invalid - count(DISTINCT (user_id, item_id)) FILTER (status = 'ok') AS n_repeats,
       CASE WHEN n_lines = 0 THEN 'empty' WHEN n_invalid > 0 THEN 'rejected' ELSE 'accepted' END AS verdict
FROM rating_files LEFT JOIN parsed USING (file_id) GROUP BY file_id"""


def ingest_rating_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load uploaded files into a ratings table and a quarantine table, and return the rows of both."""
    landing_dir = new_scratch_path(spark, "uploads")
    unpack_uploads(read_table(spark, data_dir, "rating_files"), landing_dir)
    store = UploadStore(spark, output or new_scratch_path(spark, "ratings"))
    store.load(read_uploads(spark, landing_dir).withColumn("file", extract_file_id()))
    lines = (
        store.ratings()
        .withColumn("status", F.lit("ok"))
        .unionByName(store.quarantine().drop("line"))
    )
    return lines.selectExpr(
        "bigint(file) AS file_id", "user_id", "item_id", "rating", "status"
    )


INGEST_RATING_FILES_SQL = (
    f"WITH {parsed_lines_sql('rating_files')} SELECT * FROM parsed"
)
