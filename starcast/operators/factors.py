"""Factor model inference: scoring user-item pairs, recommending items and finding similar items."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.vectors import dot, vector_error_reason, build_vector
from starcast.operators.baselines import Fallback
from starcast.operators.least_squares import solve_ridge_by_key
from starcast.operators.ratings import union_sides
from starcast.operators.retrieval import SearchConfig, find_top_matches
from starcast.operators.skew import lookup, mark_hot_keys
from starcast.session import map_concurrently
from starcast.workspace import materialize

# This many probes gives recall@10 above 90% for vectors of rank 10.
APPROXIMATE_PROBES = 16


@dataclass(frozen=True)
class FactorModel:
    """Latent factors: a ``features`` vector of ``rank`` finite values for each ``user_id`` and ``item_id``."""

    users: DataFrame
    items: DataFrame
    rank: int

    @classmethod
    def from_tables(
        cls, users: DataFrame, items: DataFrame, rank: int
    ) -> "FactorModel":
        """Build a model from stored user and item factor tables, dropping invalid vectors."""
        is_valid = vector_error_reason("features", rank).isNull()
        return cls(users.filter(is_valid), items.filter(is_valid), rank)

    def materialized(self) -> "FactorModel":
        """Return a copy with both factor tables materialized to avoid recomputation."""
        return FactorModel(
            *map_concurrently(
                self.users.sparkSession, materialize, [self.users, self.items]
            ),
            self.rank
        )

    def with_vectors(self, pairs: DataFrame, how: str = "left") -> DataFrame:
        """Join ``user_vector`` and ``item_vector`` onto each row."""
        joined = lookup(
            pairs,
            self.users.selectExpr("user_id", "features AS user_vector"),
            "user_id",
            how,
        )
        return lookup(
            joined,
            self.items.selectExpr("item_id", "features AS item_vector"),
            "item_id",
            how,
        )

    def score(self, pairs: DataFrame, keep_cold: bool = False) -> DataFrame:
        """Add the unclamped dot product as ``prediction``.

        Rows missing a vector are dropped, or kept with a null prediction if ``keep_cold`` is set.
        """
        prediction = dot("user_vector", "item_vector", self.rank).alias("prediction")
        return self.with_vectors(pairs, "left" if keep_cold else "inner").select(
            *pairs.columns, prediction
        )

    def predict(self, pairs: DataFrame, fallback: Fallback) -> DataFrame:
        """Add ``prediction`` and ``source`` from the model ('als'), using ``fallback`` for cold-start rows."""
        return fallback.fill(
            self.score(pairs, keep_cold=True).withColumn("source", F.lit("als"))
        )

    def recommend(
        self,
        rated: DataFrame,
        k: int = 10,
        probes: int | None = None,
        decimals: int | None = None,
    ) -> DataFrame:
        """Return each user's top ``k`` items, excluding ``rated`` pairs. See ``SearchConfig`` for other arguments."""
        matches = find_top_matches(
            self.users.selectExpr("user_id AS query_id", "features AS vector"),
            self.items.selectExpr("item_id", "features AS vector"),
            rated.selectExpr("user_id AS query_id", "item_id"),
            SearchConfig(self.rank, k, probes, decimals),
        )
        return matches.withColumnRenamed("query_id", "user_id")

    def similar_items(self, k: int = 10) -> DataFrame:
        """Return each item's ``k`` nearest neighbours by ``cosine`` similarity. Zero vectors are excluded."""
        with_norms = self.items.withColumn(
            "length", F.sqrt(dot("features", "features", self.rank))
        )
        unit_vectors = with_norms.filter("length > 0").select(
            "item_id", build_vector("features[{i}] / length", self.rank).alias("vector")
        )
        matches = find_top_matches(
            unit_vectors.toDF("query_id", "vector"),
            unit_vectors,
            unit_vectors.selectExpr("item_id AS query_id", "item_id"),
            SearchConfig(self.rank, k, decimals=9, rim_first=False),
        )
        return matches.toDF("item_id", "place", "neighbor_id", "cosine")

    def fold_in_users(self, train: DataFrame, reg_param: float = 0.3) -> DataFrame:
        """Return ``n`` and ``features`` for users missing from the model, fitted to their ratings of known items."""
        new_user_ratings = lookup(
            mark_hot_keys(train), self.users.select("user_id"), "user_id", "left_anti"
        )
        samples = lookup(
            new_user_ratings,
            self.items.selectExpr("item_id", "features AS vector"),
            "item_id",
            "inner",
        )
        samples = samples.withColumnRenamed("rating", "target")
        return solve_ridge_by_key(
            samples, "user_id", self.rank, reg_param, scattered=True
        )


def audit_vectors(users: DataFrame, items: DataFrame, rank: int) -> DataFrame:
    """Count each side's stored vectors by ``status``: 'usable', 'missing', 'wrong_length' or 'not_finite'."""
    status = F.coalesce(vector_error_reason("features", rank), F.lit("usable")).alias(
        "status"
    )
    return (
        union_sides(users, items, "features")
        .groupBy("side", status)
        .agg(F.expr("count(*) AS n"))
    )


def upsert_vectors(existing: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Return the ``existing`` factor table with ``updates`` upserted by ``key``."""
    return existing.join(updates, key, "left_anti").unionByName(
        updates.to(existing.schema)
    )
