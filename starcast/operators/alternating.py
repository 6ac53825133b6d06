"""Pre-partitioned, cached ratings for iterative algorithms that alternate between users and items."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starcast.operators.ratings import PAIR
from starcast.operators.skew import lookup, mark_hot_keys, repartition_for_lookups
from starcast.session import is_small, map_concurrently


@dataclass(frozen=True)
class PartitionedRatings:
    """Two cached copies of the ratings, one partitioned by each key, with hot keys spread across partitions."""

    by: dict[str, DataFrame]

    def with_other_side(self, key: str, lookup_df: DataFrame) -> DataFrame:
        """Join the ratings to ``lookup_df`` on the other key, for subsequent aggregation by ``key``.

        The join never shuffles the ratings. A small lookup table is broadcast and joined to the copy
        partitioned by ``key``. A large one is shuffled and joined to the copy partitioned by the join key.
        """
        (join_key,) = self.by.keys() - {key}
        return lookup(
            self.by[key if is_small(lookup_df) else join_key], lookup_df, join_key
        )


@contextmanager
def sided(
    ratings: DataFrame, keys: tuple[str, str] = PAIR
) -> Iterator[PartitionedRatings]:
    """Persist both copies for the duration of the context. Spark recomputes partitions lost to executor failure."""
    ratings = mark_hot_keys(ratings, keys)
    ratings_by_key = {
        key: repartition_for_lookups(ratings, key).persist() for key in keys
    }
    try:
        map_concurrently(
            ratings.sparkSession, lambda df: df.count(), ratings_by_key.values()
        )
        yield PartitionedRatings(ratings_by_key)
    finally:
        for df in ratings_by_key.values():
            df.unpersist()
