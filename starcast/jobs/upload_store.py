"""Ingestion of uploaded CSV files into a typed ratings table, with a quarantine table for invalid lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators.uploads import parse_rating_lines
from starcast.sources.batch_store import BatchStore, TableSpec
from starcast.workspace import materialize

_TABLES = {
    "files": TableSpec("file string, digest string"),
    "ratings": TableSpec("file string, user_id string, item_id string, rating int"),
    "quarantine": TableSpec(
        "file string, user_id string, item_id string, rating int, status string, line string"
    ),
}


class UploadStore:
    """Stores the ratings and rejected lines of uploaded files, ingesting each file exactly once.

    Files are deduplicated by path or, with ``skip_copies``, by content hash, so that re-uploading a file
    under another name is a no-op.
    """

    def __init__(self, spark: SparkSession, folder: str, skip_copies: bool = False):
        self._store = BatchStore(spark, folder, _TABLES)
        self._identity = "digest" if skip_copies else "file"

    def load(self, uploads: DataFrame) -> None:
        """Ingest rows of ``file`` and ``csv_text``, skipping files that are already loaded."""
        deduplicated = (
            uploads.withColumn("digest", F.sha2("csv_text", 256))
            .groupBy(F.col(self._identity).alias("identity"))
            .agg(F.expr("min(struct(file, digest, csv_text)) AS upload"))
        )
        loaded_keys = self._store.read("files").selectExpr(
            f"{self._identity} AS identity"
        )
        new_files = materialize(
            deduplicated.join(loaded_keys, "identity", "left_anti").select("upload.*")
        )
        if not new_files.isEmpty():
            parsed_lines = materialize(parse_rating_lines(new_files.drop("digest")))
            self._store.commit(
                self._store.next_batch(),
                files=new_files,
                ratings=parsed_lines.filter("status = 'ok'"),
                quarantine=parsed_lines.filter("status != 'ok'"),
            )

    def ratings(self) -> DataFrame:
        """Return the valid ratings with their source ``file``."""
        return self._store.read("ratings")

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their source ``file``, any parsed fields, and the error as ``status``."""
        return self._store.read("quarantine")
