"""Append-only id dictionaries whose indices stay stable for the models that already use them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators.ids import id_dictionary, new_dictionary_entries
from starcast.sources.batch_store import BatchStore, TableSpec
from starcast.sources.outputs import require_same_input

_TABLES = {"ids": TableSpec("side string, id string, idx bigint, is_new boolean")}


class DictionaryStore:
    """Stores the user and item id dictionaries in a single append-only table."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._store = BatchStore(spark, folder, _TABLES)

    def start_from(self, train: DataFrame) -> None:
        """Index the training ids. Repeated calls are a no-op, but raise if the ratings have changed."""
        require_same_input(train.sparkSession, self._folder, train)
        if not self._store.has(0):
            self._store.commit(
                0, ids=id_dictionary(train).withColumn("is_new", F.lit(False))
            )

    def extend(self, events: DataFrame) -> None:
        """Append unindexed ids from the feed events, in order of first appearance."""
        new_entries = new_dictionary_entries(self.dictionary(), events)
        self._store.commit(
            self._store.next_batch(), ids=new_entries.withColumn("is_new", F.lit(True))
        )

    def dictionary(self) -> DataFrame:
        """Return ``side``, ``id``, ``idx`` and ``is_new``, which flags ids added after training."""
        return self._store.read("ids")
