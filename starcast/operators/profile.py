"""Profile the sparsity and skew of the rating matrix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.scalars import power_of_two_tier, utc_date
from starcast.operators.ratings import PAIR, explode_by_side


def profile_matrix(train: DataFrame) -> DataFrame:
    """Summarize users and items by degree ``tier``, where an id's degree is its number of distinct pairs.

    On the user side, ``n_combinations`` is the number of co-ratings that a full similarity table has
    to aggregate, and ``max_degree`` shows whether a single user's history dominates that count.
    """
    pair_counts = train.groupBy(*PAIR).agg(F.expr("count(*) AS n_rows"))
    exploded = explode_by_side(pair_counts, "n_rows")
    degrees = exploded.groupBy("side", "id").agg(
        F.expr("count(*) AS degree"), F.expr("sum(n_rows) AS n_rows")
    )
    tier_stats = degrees.groupBy("side", power_of_two_tier("degree").alias("tier")).agg(
        F.expr("count(*) AS n_ids"),
        F.expr("sum(degree) AS n_pairs"),
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("max(degree) AS max_degree"),
        # Null on bigint overflow, which a single item with 4.3 billion raters would cause.
        F.expr(
            "try_cast(sum(cast(degree AS decimal(18)) * (degree - 1)) / 2 AS bigint) AS n_combinations"
        ),
    )
    return tier_stats.withColumn(
        "pair_share", F.expr("n_pairs / sum(n_pairs) OVER (PARTITION BY side)")
    )


def estimate_distinct_raters(train: DataFrame, lg_buckets: int = 13) -> DataFrame:
    """Return ``n_rows`` and approximate ``n_raters`` for each item and ``span`` (a UTC year, or 'all').

    Each year has a HyperLogLog sketch of ``2 ** lg_buckets`` buckets, and 'all' is their union. The
    default gives a standard error of about 1%.
    """
    yearly_sketches = train.groupBy(
        "item_id", F.year(utc_date("rated_at")).alias("year")
    ).agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"hll_sketch_agg(xxhash64(user_id), {lg_buckets}) AS raters"),
    )
    return (
        yearly_sketches.withColumn(
            "span", F.expr("explode(array_compact(array(string(year), 'all')))")
        )
        .groupBy("item_id", "span")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr(
                "least(hll_sketch_estimate(hll_union_agg(raters)), sum(n_rows)) AS n_raters"
            ),
        )
    )
