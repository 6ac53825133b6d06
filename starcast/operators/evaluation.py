"""Hold-out evaluation: error bands and RMSE, overall and by group.

A scored DataFrame has one row per test row with its true ``rating`` and a ``prediction``. Reports
take ``by``, the grouping columns that identify a model or source.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.errors import (
    BAND_COLUMNS,
    BAND_LABELS,
    CLOSED_TOP_LABEL,
    COUNT_COLUMNS,
    absolute_error,
    band_counts,
    error_band,
    root_mean_squared_error,
    squared_error,
)
from starcast.functions.scalars import rounded_sort_key, power_of_ten_tier
from starcast.operators.ordering import add_row_numbers
from starcast.operators.ratings import PAIR, SIDES, with_support
from starcast.operators.skew import lookup, top_k
from starcast.workspace import materialize

# A rating of at least this many stars counts as liking the item.
MIN_LIKED_RATING = 4


def align_predictions(test: DataFrame, predictions: DataFrame) -> DataFrame:
    """Inner join test rows to predictions on the user-item pair, giving one row per test row and model.

    ``predictions`` has at most one row per pair, or per model and pair, so a pair that appears in
    several test rows is counted once for each of them.
    """
    prediction_columns = [
        column for column in predictions.columns if column not in PAIR
    ]
    return lookup(test, predictions, PAIR, "inner").select(
        *test.columns, *prediction_columns
    )


def error_bands(scored: DataFrame, close_gap: bool = False) -> DataFrame:
    """Add ``abs_error`` and its ``band``. With ``close_gap``, an error of exactly 4 falls in the top band."""
    errors = scored.withColumn("abs_error", absolute_error())
    return errors.withColumn("band", error_band("abs_error", close_gap))


def rmse(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, the number of non-null predictions, and their ``rmse`` per group."""
    return scored.groupBy(*by).agg(
        F.expr("count(prediction) AS n"), root_mean_squared_error().alias("rmse")
    )


def with_empty_groups(report: DataFrame, groups: DataFrame) -> DataFrame:
    """Return one report row per row of ``groups``, filling the counts of missing groups with 0."""
    count_columns = [
        name
        for name, dtype in report.dtypes
        if dtype == "bigint" and name not in groups.columns
    ]
    return groups.join(report, groups.columns, "left").fillna(0, subset=count_columns)


def evaluation_report(
    scored: DataFrame, by: Sequence[str] = (), close_gap: bool = False
) -> DataFrame:
    """Compute ``n``, the five band counts, ``n_unbanded`` and ``rmse`` in a single pass."""
    errors = error_bands(scored, close_gap)
    return errors.groupBy(*by).agg(
        *band_counts(), root_mean_squared_error().alias("rmse")
    )


def report_by_source(scored: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Build an evaluation report with one row per given ``source`` and an 'all' rollup row."""
    with_rollup = scored.withColumn("source", F.expr("explode(array(source, 'all'))"))
    groups = listed(scored, "source", [*sources, "all"])
    return with_empty_groups(evaluation_report(with_rollup, ["source"]), groups)


def listed(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Create a single-column DataFrame of the groups a report must include, using the SparkSession of ``df``."""
    return df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(values))).alias(column)
    )


def error_histogram(report: DataFrame, close_gap: bool = False) -> DataFrame:
    """Unpivot each row of an evaluation report into five rows of ``band``, ``band_label`` and ``n``."""
    labels = (*BAND_LABELS[:-1], CLOSED_TOP_LABEL) if close_gap else BAND_LABELS
    stack_args = [
        f"{band}, '{label}', {BAND_COLUMNS[band - 1]}"
        for band, label in enumerate(labels, start=1)
    ]
    by = [column for column in report.columns if column not in (*COUNT_COLUMNS, "rmse")]
    return report.selectExpr(
        *by,
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (band, band_label, n)",
    )


def error_by_support(
    scored: DataFrame, train: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Report accuracy bucketed by the order of magnitude of the user's and the item's training row counts."""
    tiers = [power_of_ten_tier(f"{side}_rows").alias(f"{side}_tier") for side in SIDES]
    return (
        with_support(scored, train)
        .groupBy(*by, *tiers)
        .agg(
            F.expr("count(*) AS n"),
            root_mean_squared_error().alias("rmse"),
            F.expr("avg(rating) AS mean_rating"),
            F.expr("avg(prediction) AS mean_prediction"),
        )
    )


def calibration(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarize the actual ratings for each prediction bucket, measured in ``half_stars`` from 2 to 10."""
    half_stars = F.expr(
        "int(least(greatest(2 * prediction + 0.5, 2), 10)) AS half_stars"
    )
    return scored.groupBy(*by, half_stars).agg(
        F.expr("count(*) AS n"),
        F.expr("avg(prediction) AS mean_prediction"),
        F.expr("avg(rating) AS mean_rating"),
        F.expr(f"count_if(rating >= {MIN_LIKED_RATING}) / count(*) AS liked_share"),
    )


def worst_items(scored: DataFrame, k: int = 20, min_rows: int = 10) -> DataFrame:
    """Return each model's ``k`` highest-RMSE items, with their ``error_share`` of its total squared error."""
    item_errors = materialize(
        scored.groupBy("model_name", "item_id").agg(
            F.expr("count(*) AS n"), F.sum(squared_error()).alias("squared")
        )
    )
    totals = item_errors.groupBy("model_name").agg(F.expr("sum(squared) AS total"))
    eligible = item_errors.filter(f"n >= {min_rows}").withColumn(
        "rmse", F.expr("sqrt(squared / n)")
    )
    worst = top_k(
        eligible, ["model_name"], [rounded_sort_key("rmse").desc(), "item_id"], k
    )
    return worst.join(totals, "model_name").selectExpr(
        "model_name",
        "place",
        "item_id",
        "n",
        "rmse",
        "try_divide(squared, total) AS error_share",
    )


def error_quantiles(
    scored: DataFrame,
    by: Sequence[str] = (),
    percentiles: Sequence[int] = (50, 90, 95, 99),
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate absolute error percentiles with a mergeable sketch, to a relative rank error of ``1 / accuracy``."""
    estimates = F.percentile_approx(
        absolute_error(), [pct / 100 for pct in percentiles], accuracy
    )
    summary = scored.groupBy(*by).agg(
        F.expr("count(*) AS n"), estimates.alias("abs_error")
    )
    rows = summary.withColumn("pct", F.lit(list(percentiles))).selectExpr(
        *by, "n", "inline(arrays_zip(pct, abs_error))"
    )
    return rows.select(*by, "pct", "n", "abs_error")


def rmse_interval(
    scored: DataFrame, by: Sequence[str] = (), confidence: float = 0.95
) -> DataFrame:
    """Compute RMSE with a confidence interval clustered by user.

    The interval is the normal approximation to a bootstrap that resamples users with all their rows.
    It needs only three sums over users, whereas resampling would need hundreds of weighted copies of each.
    """
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    user_errors = scored.groupBy(*by, "user_id").agg(
        F.expr("count(*) AS m"), F.sum(squared_error()).alias("e")
    )
    sums = user_errors.groupBy(*by).agg(
        F.expr("sum(m) AS n"),
        F.expr("count(*) AS n_users"),
        F.expr("sum(e) / sum(m) AS mse"),
        F.expr("sum(e * e) AS ee"),
        F.expr("sum(e * m) AS em"),
        F.expr("sum(double(m) * m) AS mm"),
    )
    residual_norm = "sqrt(greatest(ee - 2 * mse * em + mse * mse * mm, 0))"
    margin = f"{z}D * coalesce(try_divide({residual_norm}, 2 * n * sqrt(mse)), 0)"
    return sums.selectExpr(
        *by,
        "n",
        "n_users",
        "sqrt(mse) AS rmse",
        f"greatest(sqrt(mse) - {margin}, 0) AS rmse_low",
        f"sqrt(mse) + {margin} AS rmse_high",
    )


def ranking_quality(
    scored: DataFrame, by: Sequence[str] = (), k: int = 10
) -> DataFrame:
    """Compute mean ``ndcg`` at ``k`` and mean reciprocal rank (``mrr``), given one scored row per pair.

    Only users who liked some but not all of their items are included and counted in ``n_users``.
    For other users, every ranking scores the same.
    """
    labeled = scored.selectExpr(
        *by, *PAIR, "prediction", f"rating >= {MIN_LIKED_RATING} AS liked"
    )
    ranked = add_row_numbers(
        labeled, ["user_id", *by], [F.desc("prediction"), "item_id"], "ahead"
    )
    user_metrics = ranked.groupBy(*by, "user_id").agg(
        F.expr("count_if(liked) AS n_liked"),
        F.expr("count_if(NOT liked) AS n_other"),
        F.expr(f"sum(if(liked AND ahead < {k}, 1 / log2(ahead + 2), 0)) AS gain"),
        F.expr("min(ahead + 1) FILTER (WHERE liked) AS first_liked"),
    )
    ideal_dcg = f"aggregate(sequence(1, least(n_liked, {k})), 0D, (sum, place) -> sum + 1 / log2(place + 1))"
    return (
        user_metrics.filter("n_liked > 0 AND n_other > 0")
        .groupBy(*by)
        .agg(
            F.expr("count(*) AS n_users"),
            F.expr(f"avg(gain / {ideal_dcg}) AS ndcg"),
            F.expr("avg(1 / first_liked) AS mrr"),
        )
    )


def mark_hits(recommendations: DataFrame, test: DataFrame) -> DataFrame:
    """Add a ``hit`` flag that is true when the user rated the recommended item in the test set."""
    test_pairs = test.selectExpr(*PAIR, "true AS visited").distinct()
    joined = recommendations.join(test_pairs, list(PAIR), "left")
    return joined.select(*recommendations.columns, F.expr("visited IS NOT NULL AS hit"))
