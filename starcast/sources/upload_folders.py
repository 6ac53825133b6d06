"""Read folders of uploaded CSV files as one ``file``, ``csv_text`` row per file.

Each upload is read whole, so it must fit in a task's memory. Use ``read_ratings_csv`` for large files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.session import LISTING_TASKS, default_num_partitions, session_settings

_WHOLE_FILE_OPTIONS = {"wholetext": True, "recursiveFileLookup": True}


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under a folder recursively, one row per file."""
    with session_settings(spark, {LISTING_TASKS: default_num_partitions(spark)}):
        return _select_path_and_text(spark.read.text(folder, **_WHOLE_FILE_OPTIONS))


def read_upload_stream(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the files under a folder as a stream that picks up new files as they arrive."""
    return _select_path_and_text(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(
            folder, **_WHOLE_FILE_OPTIONS
        )
    )


def _select_path_and_text(df: DataFrame) -> DataFrame:
    return df.selectExpr("_metadata.file_path AS file", "value AS csv_text")


def unpack_uploads(archive: DataFrame, folder: str, keep_ids: bool = True) -> None:
    """Write each ``csv_text`` in an archive table to a separate file in a new folder.

    With ``keep_ids``, the output is partitioned by ``file_id`` so ``extract_file_id`` can recover it from the path.
    """
    uploads = archive.filter("csv_text IS NOT NULL").repartition(
        default_num_partitions(archive.sparkSession), "file_id"
    )
    partition_cols = ["file_id"] if keep_ids else []
    # Spark appends LF to each file, which would merge with a trailing CR into one CRLF. Add a CR to keep the original.
    padded_text = F.when(
        F.col("csv_text").endswith("\r"), F.concat("csv_text", F.lit("\r"))
    ).otherwise(F.col("csv_text"))
    uploads.select(*partition_cols, padded_text.alias("csv_text")).write.partitionBy(
        *partition_cols
    ).option("maxRecordsPerFile", 1).text(folder)


def extract_file_id(path_col: str = "file") -> Column:
    """Extract the ``file_id`` from the path of an unpacked upload, as a string."""
    return F.regexp_extract(path_col, r"/file_id=(-?[0-9]+)/[^/]*\z", 1)
