"""Find highly similar item pairs using a bounded-size sketch of each item's raters.

The sketches use threshold sampling (Daliri et al., "Sampling Methods for Inner Product
Sketching", VLDB 2024): a cell is sampled with probability proportional to its share of its column's squared
norm, and all columns use the same random number for a user, so similar columns sample the same users.
Candidate pairs from the sketches are then verified against their full columns. False negatives are
possible, but every reported value is exact.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.vectors import hashed_fraction
from starcast.operators.pairing import ITEM_PAIR, Histories, find_co_ratings
from starcast.operators.placement import find_collision_free_seed
from starcast.operators.rating_matrix import RatingMatrix
from starcast.operators.skew import lookup, mark_hot_keys
from starcast.session import is_small
from starcast.workspace import materialize, materialize_summary

MIN_RATERS = 5
SKETCH_SIZE = 96

# A pair is verified exactly if its estimated cosine reaches this fraction of the target cosine.
_CANDIDATE_THRESHOLD = 0.6


def strong_cosines(
    matrix: RatingMatrix,
    threshold: float = 0.3,
    min_raters: int = MIN_RATERS,
    sketch_size: int = SKETCH_SIZE,
    seed: int = 42,
) -> DataFrame:
    """Return item pairs whose full rating columns have a ``cosine`` similarity of at least ``threshold``."""
    histories, restore_ids = _with_random_draws(matrix, seed)
    exact_sums = _compute_candidate_pair_sums(
        histories, "double(rating)", threshold, min_raters, sketch_size
    )
    cosines = exact_sums.selectExpr(
        *ITEM_PAIR, "product / sqrt(item_energy * neighbor_energy) AS cosine"
    )
    return restore_ids(cosines.filter(f"cosine >= {threshold}D"))


def overlapping_items(
    matrix: RatingMatrix,
    threshold: float = 0.25,
    min_raters: int = MIN_RATERS,
    sketch_size: int = SKETCH_SIZE,
    seed: int = 42,
) -> DataFrame:
    """Return item pairs whose rater sets have a ``jaccard`` similarity of at least ``threshold``, with ``n`` co-raters."""
    # The minimum cosine of two binary columns with this Jaccard similarity.
    min_cosine = 2 * threshold / (1 + threshold)
    histories, restore_ids = _with_random_draws(matrix, seed)
    exact_sums = _compute_candidate_pair_sums(
        histories, "1D", min_cosine, min_raters, sketch_size
    )
    overlaps = exact_sums.selectExpr(
        *ITEM_PAIR, "n", "n / (item_energy + neighbor_energy - n) AS jaccard"
    )
    return restore_ids(overlaps.filter(f"jaccard >= {threshold}D"))


def _with_random_draws(
    matrix: RatingMatrix, seed: int
) -> tuple[Histories, Callable[[DataFrame], DataFrame]]:
    """Return the cells with a per-user random ``draw``, and a function that restores item pairs' original ids.

    A large matrix produces many pairs, so its ids are replaced with collision-free 64-bit hashes for the shuffle.
    """
    cells = matrix.cells.withColumn("draw", F.expr(hashed_fraction("user_id", seed)))
    if is_small(cells):
        return replace(matrix, cells=cells), lambda pairs: pairs
    id_tables = {
        "user_id": matrix.fallback.user_means.select("user_id"),
        "item_id": matrix.items,
    }
    seeds = {
        key: F.lit(find_collision_free_seed(id_table))
        for key, id_table in id_tables.items()
    }
    hashes = {
        key: F.when(F.isnotnull(key), F.xxhash64(seeds[key], key)) for key in id_tables
    }
    id_mapping = matrix.items.select(hashes["item_id"], "item_id").toDF(
        "item_id", "name"
    )

    def restore_ids(pairs: DataFrame) -> DataFrame:
        original_id_columns = "item_name", "neighbor_name"
        ordered_ids = {
            "item_id": F.least(*original_id_columns),
            "neighbor_id": F.greatest(*original_id_columns),
        }
        return (
            _with_item_values(pairs, id_mapping, "name")
            .withColumns(ordered_ids)
            .select(pairs.columns)
        )

    hashed_cells = mark_hot_keys(cells.withColumns(hashes))
    return (
        Histories(
            hashed_cells, matrix.n_cells, matrix.longest_history, matrix.tile_rows
        ),
        restore_ids,
    )


def _compute_candidate_pair_sums(
    matrix: Histories,
    value_expr: str,
    min_cosine: float,
    min_raters: int,
    sketch_size: int,
) -> DataFrame:
    """Return candidate pairs with their co-rater count ``n``, dot ``product`` and both columns' squared norms."""
    squared_norms = materialize(
        matrix.cells.groupBy("item_id")
        .agg(
            F.expr("count(*) AS n_raters"),
            F.expr(f"sum(pow({value_expr}, 2)) AS energy"),
        )
        .filter(f"n_raters >= {min_raters} AND energy > 0")
        .drop("n_raters")
    )

    def normalize(cells: DataFrame) -> DataFrame:
        with_norms = lookup(cells, squared_norms, "item_id", "inner")
        return with_norms.selectExpr(
            "user_id", "item_id", f"{value_expr} / sqrt(energy) AS rating", "draw"
        )

    def estimate_cosines(cells: DataFrame) -> DataFrame:
        sampled = materialize_summary(
            cells.filter(f"draw < {sketch_size} * rating * rating").drop("draw")
        )
        estimate_expr = f"sum(x * y / least(1, {sketch_size} * x * x, {sketch_size} * y * y)) AS estimate"
        return (
            replace(matrix, cells=sampled)
            .co_ratings()
            .groupBy(*ITEM_PAIR)
            .agg(F.expr(estimate_expr))
        )

    light, heavy = matrix.light_and_heavy
    light_estimates = estimate_cosines(normalize(light.cells))
    if heavy is None:
        candidates = light_estimates.filter(
            f"estimate >= {_CANDIDATE_THRESHOLD * min_cosine}"
        )
    else:
        # Heavy users contribute at most the product of the two columns' norms over those users (Cauchy-Schwarz).
        # Their cells are paired only where that bound could reach the threshold without any other user.
        heavy_norms = materialize(
            normalize(heavy)
            .groupBy("item_id")
            .agg(F.expr("sqrt(sum(rating * rating)) AS part"))
        )
        max_heavy_norm = heavy_norms.selectExpr("coalesce(max(part), 0)").first()[0]
        cutoff = min_cosine * (1 - 1e-9)
        heavy_items = heavy_norms.filter(f"part * {max_heavy_norm!r}D >= {cutoff}")
        heavy_items = heavy_items.selectExpr(
            "item_id", f"part * part >= {cutoff} AS focus"
        )
        light_candidates = _with_item_values(
            light_estimates, heavy_norms, "part"
        ).filter(
            f"estimate >= {_CANDIDATE_THRESHOLD} * ({min_cosine} - coalesce(item_part * neighbor_part, 0))"
        )
        heavy_candidates = estimate_cosines(
            lookup(normalize(heavy), heavy_items, "item_id", "inner")
        )
        heavy_candidates = heavy_candidates.filter(
            f"estimate >= {_CANDIDATE_THRESHOLD * min_cosine}"
        )
        candidates = (
            light_candidates.select(*ITEM_PAIR)
            .union(heavy_candidates.select(*ITEM_PAIR))
            .distinct()
        )

    values = matrix.cells.selectExpr("user_id", "item_id", f"{value_expr} AS rating")
    exact_sums = (
        find_co_ratings(candidates, values)
        .groupBy(*ITEM_PAIR)
        .agg(F.expr("count(*) AS n"), F.expr("sum(x * y) AS product"))
    )
    return _with_item_values(exact_sums, squared_norms, "energy")


def _with_item_values(
    item_pairs: DataFrame, items: DataFrame, column: str
) -> DataFrame:
    """Join an item table's column onto both sides of each pair, as ``item_<column>`` and ``neighbor_<column>``."""
    for prefix in ("item", "neighbor"):
        values = items.selectExpr(
            f"item_id AS {prefix}_id", f"{column} AS {prefix}_{column}"
        )
        item_pairs = lookup(item_pairs, values, f"{prefix}_id")
    return item_pairs
