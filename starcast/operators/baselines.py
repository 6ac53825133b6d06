"""Baseline predictors built on mean ratings, used as the cold-start fallback and as model benchmarks."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.operators.alternating import sided
from starcast.operators.blocked_ratings import Refit, fit_both_sides
from starcast.operators.ordering import compute_running_totals
from starcast.operators.ratings import SIDES, union_sides, explode_by_side, select_side
from starcast.operators.skew import lookup
from starcast.session import is_small
from starcast.workspace import RollingCheckpointer

# Prediction used when neither the user nor the item appears in the training data.
DEFAULT_RATING = 2.5


def mean_ratings(train: DataFrame, *by: str) -> DataFrame:
    """Return the row count ``n`` and ``mean_rating`` per group, without deduplicating."""
    return train.groupBy(*by).agg(
        F.expr("count(*) AS n"), F.expr("avg(rating) AS mean_rating")
    )


def side_means(train: DataFrame) -> DataFrame:
    """Compute ``mean_ratings`` for users and items in a single pass, keyed by ``side`` and ``id``."""
    return mean_ratings(explode_by_side(train, "rating"), "side", "id")


def _cold_start_columns(default: float) -> tuple[Column, Column]:
    """Build the prediction and source expressions from the nullable ``user_mean`` and ``item_mean`` columns."""
    source_sql = """CASE WHEN user_mean IS NOT NULL THEN 'user_mean'
                     WHEN item_mean IS NOT NULL THEN 'item_mean'
                     ELSE 'default' END"""
    return F.expr(f"coalesce(user_mean, item_mean, {default}D)"), F.expr(source_sql)


@dataclass(frozen=True)
class Fallback:
    """Cold-start predictor that uses the user mean, then the item mean, then a constant default."""

    user_means: DataFrame
    item_means: DataFrame
    default: float = DEFAULT_RATING

    @classmethod
    def of(cls, train: DataFrame, default: float = DEFAULT_RATING) -> "Fallback":
        """Build the fallback from user and item means over all training rows."""
        users = mean_ratings(train, "user_id").selectExpr(
            "user_id", "mean_rating AS user_mean"
        )
        items = mean_ratings(train, "item_id").selectExpr(
            "item_id", "mean_rating AS item_mean"
        )
        return cls(users, items, default)

    @classmethod
    def from_means(
        cls, means: DataFrame, default: float = DEFAULT_RATING
    ) -> "Fallback":
        """Build the fallback from a precomputed ``side_means`` table."""
        users, items = (
            select_side(means, side, f"mean_rating AS {side}_mean") for side in SIDES
        )
        return cls(users, items, default)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the fallback ``prediction`` and its ``source`` to every row."""
        prediction, source = _cold_start_columns(self.default)
        return self._with_means(pairs).select(
            *pairs.columns, prediction.alias("prediction"), source.alias("source")
        )

    def fill(self, df: DataFrame) -> DataFrame:
        """Fill null ``prediction`` values with the fallback, updating ``source`` if that column exists."""
        prediction, source = _cold_start_columns(self.default)
        fill_exprs = {"prediction": F.coalesce("prediction", prediction)}
        if "source" in df.columns:
            fill_exprs["source"] = F.when(F.isnull("prediction"), source).otherwise(
                F.col("source")
            )
        return self._with_means(df).withColumns(fill_exprs).select(df.columns)

    def _with_means(self, df: DataFrame) -> DataFrame:
        return lookup(
            lookup(df, self.user_means, "user_id"), self.item_means, "item_id"
        )


def cold_start_predictions(
    pairs: DataFrame, train: DataFrame, default: float = DEFAULT_RATING
) -> DataFrame:
    """Predict every row from training means alone, adding ``prediction`` and ``source``."""
    return Fallback.of(train, default).predict(pairs)


def point_in_time_predictions(
    test: DataFrame, train: DataFrame, default: float = DEFAULT_RATING
) -> DataFrame:
    """Apply the cold-start fallback using only training rows rated strictly before each test row.

    Both inputs need ``rated_at``, and ``test`` needs a unique ``line_no``. Adds ``user_n`` and ``item_n``
    (the number of earlier ratings for the user and the item), ``prediction`` and ``source``. Test rows
    are unioned with the training history and their means come from running totals per user and item,
    which takes a single sort instead of a range join against the full history.
    """
    history = (
        explode_by_side(train, "rated_at", "rating")
        .groupBy("side", "id", "rated_at")
        .agg(F.expr("count(*) AS n"), F.expr("sum(double(rating)) AS total"))
    )
    timeline = history.unionByName(
        explode_by_side(test, "rated_at", "line_no"), allowMissingColumns=True
    )
    test_rows_first = ["rated_at", F.asc_nulls_last("line_no")]
    totals = compute_running_totals(
        timeline, ["id", "side"], test_rows_first, {"n": F.sum, "total": F.sum}
    )
    as_of_stats = (
        totals.filter("line_no IS NOT NULL")
        .groupBy("line_no")
        .agg(
            F.expr("coalesce(max(n) FILTER (WHERE side = 'user'), 0) AS user_n"),
            F.expr("coalesce(max(n) FILTER (WHERE side = 'item'), 0) AS item_n"),
            F.expr("max(total / n) FILTER (WHERE side = 'user') AS user_mean"),
            F.expr("max(total / n) FILTER (WHERE side = 'item') AS item_mean"),
        )
    )
    prediction, source = _cold_start_columns(default)
    return test.join(as_of_stats, "line_no").select(
        *test.columns,
        "user_n",
        "item_n",
        prediction.alias("prediction"),
        source.alias("source"),
    )


def fit_biases(
    train: DataFrame, damping: float = 5.0, iterations: int = 10
) -> DataFrame:
    """Fit damped user and item biases, returning ``side``, ``id``, ``n``, ``bias`` and ``global_mean``.

    Biases are offsets from the global mean. Each iteration updates the item biases with the user biases
    held fixed, then the user biases with the new item biases held fixed.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    global_mean = train.selectExpr("coalesce(avg(rating), 0)").first()[0]
    if is_small(train):
        users, items = _fit_biases_broadcast(train, global_mean, damping, iterations)
    else:
        update_step = Refit(
            width=1,
            terms=lambda biases, ratings: [ratings - global_mean - biases[:, 0]],
            solve=lambda sums, _: sums[:, 1:] / (sums[:, :1] + damping),
        )
        fitted = fit_both_sides(train, F.lit([0.0]), update_step, iterations)
        users, items = (df.withColumn("bias", F.col("features")[0]) for df in fitted)
    return union_sides(users, items, "n", "bias").withColumn(
        "global_mean", F.lit(global_mean)
    )


def _fit_biases_broadcast(
    train: DataFrame, global_mean: float, damping: float, iterations: int
) -> tuple[DataFrame, DataFrame]:
    bias_expr = F.expr(
        f"sum(rating - ({global_mean!r}D) - bias) / (count(*) + {damping}D) AS bias"
    )
    checkpoint = RollingCheckpointer(keep=2)

    def update_biases(key: str, df: DataFrame) -> DataFrame:
        return checkpoint(df.groupBy(key).agg(F.expr("count(*) AS n"), bias_expr))

    with sided(train) as ratings:
        with_user_bias = ratings.by["item_id"].withColumn("bias", F.lit(0.0))
        for _ in range(iterations):
            items = update_biases("item_id", with_user_bias)
            users = update_biases("user_id", ratings.with_other_side("user_id", items))
            with_user_bias = ratings.with_other_side("item_id", users)
    return users, items


def top_items(
    latest_ratings: DataFrame,
    k: int = 100,
    prior_count: int = 10,
    prior_mean: float = DEFAULT_RATING,
) -> DataFrame:
    """Return the top ``k`` items by Bayesian average, smoothed with ``prior_count`` ratings of ``prior_mean``."""
    scored = latest_ratings.groupBy("item_id").agg(
        F.expr("count(*) AS n"),
        F.expr("avg(rating) AS mean_rating"),
        F.expr(
            f"(sum(double(rating)) + {prior_count * prior_mean}D) / (count(*) + {prior_count}) AS score"
        ),
    )
    entries = scored.selectExpr(
        "struct(-score, -n, struct(item_id, n, mean_rating, score) AS item) AS entry"
    )
    ranking = (
        entries.orderBy("entry")
        .limit(k)
        .agg(F.expr("sort_array(collect_list(entry)).item AS items"))
    )
    return ranking.selectExpr("posexplode(items)").selectExpr(
        "pos + 1 AS place", "col.*"
    )
