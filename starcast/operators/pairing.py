"""Two strategies for finding the users who rated both items of a pair.

The user-based strategy generates pairs from each user's history in tiles of bounded size. The
item-pair-based strategy joins the raters of one item to the ratings of the other. The first is cheaper
for typical users. The second is for heavy users, whose pairs would outnumber the cells of the whole matrix.

Both return co-rating rows: ``item_id``, ``neighbor_id``, ``user_id``, and the user's ratings ``x`` and
``y`` of the two items.
"""

import math
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.bloom import apply_bloom_filter
from starcast.operators.skew import (
    TILE_ROWS,
    get_hot_shares,
    lookup,
    mark_hot_keys,
    tiled_join,
    with_hot_shares,
)
from starcast.session import default_num_partitions
from starcast.workspace import materialize, materialize_summary

ITEM_PAIR = ("item_id", "neighbor_id")


@dataclass(frozen=True)
class Histories:
    """User rating histories as ``cells``, one per user and item, with upper bounds on cell count and history length.

    If ``stored_by_user`` is set, cells are grouped and joined by user without a shuffle. This affects only query plans.
    """

    cells: DataFrame
    n_cells: int
    longest_history: int
    tile_rows: int
    stored_by_user: bool = field(default=False, kw_only=True)

    @classmethod
    def of_cells(cls, cells: DataFrame, tile_rows: int = TILE_ROWS) -> "Histories":
        """Materialize rows that are unique by user and item, and compute their size statistics."""
        cells = mark_hot_keys(materialize(cells))
        n_cells, max_length = (
            _count_items_per_user(cells)
            .selectExpr("sum(n_items)", "max(n_items)")
            .first()
        )
        return Histories(cells, n_cells or 0, max_length or 0, tile_rows)

    @property
    def items(self) -> DataFrame:
        """Distinct item ids, including every item in ``cells``."""
        return self.cells.select("item_id").distinct()

    @property
    def heavy_length(self) -> int:
        """The history length above which a user is considered heavy."""
        return max(self.tile_rows, math.isqrt(2 * self.n_cells))

    @cached_property
    def light_and_heavy(self) -> tuple["Histories", DataFrame | None]:
        """The cached result of ``split_heavy`` for all heavy users."""
        return self.split_heavy()

    @cached_property
    def by_length(self) -> list["Histories"]:
        """The histories split by length, so that those that fit in one tile are not shuffled with the longer ones."""
        if self.longest_history <= self.tile_rows or not self.stored_by_user:
            return [self]
        users = materialize(
            _count_items_per_user(self.cells)
            .filter(f"n_items > {self.tile_rows}")
            .select("user_id")
        )
        short, long = (
            lookup(self.cells, users, "user_id", how)
            for how in ("left_anti", "left_semi")
        )
        return [
            replace(self, cells=short, longest_history=self.tile_rows),
            replace(self, cells=materialize(long)),
        ]

    def split_heavy(
        self, at_most: int | None = None
    ) -> tuple["Histories", DataFrame | None]:
        """Split off heavy users (or the ``at_most`` heaviest), returning the rest and their cells, if any."""
        if self.longest_history <= self.heavy_length or at_most == 0:
            return self, None
        heavy_users = _count_items_per_user(self.cells).filter(
            f"n_items > {self.heavy_length}"
        )
        if at_most is not None:
            heavy_users = heavy_users.orderBy(F.desc("n_items"), "user_id").limit(
                at_most
            )
        heavy_users = materialize(heavy_users.select("user_id"))
        if heavy_users.isEmpty():
            return self, None
        light = replace(
            self, cells=lookup(self.cells, heavy_users, "user_id", "left_anti")
        )
        return light, materialize(
            lookup(self.cells, heavy_users, "user_id", "left_semi")
        )

    def focused_on(self, items: DataFrame) -> "Histories":
        """Return the histories with a boolean ``focus`` column that flags the cells of the given items."""
        flagged = lookup(
            self.cells,
            materialize_summary(
                items.selectExpr("item_id", "true AS focus").distinct()
            ),
            "item_id",
        )
        return replace(
            self, cells=flagged.withColumn("focus", F.expr("focus IS NOT NULL"))
        )

    def co_ratings(self, with_self: bool = False) -> DataFrame:
        """Return co-rating rows with ``item_id < neighbor_id``, plus self-pairs if ``with_self`` is set.

        If the cells have a boolean ``focus`` column, only pairs with at least one flagged cell are generated.
        Rows are streamed from the tiles, so a downstream aggregation combines them map-side before any shuffle.
        """
        focus_expr = "focus" if "focus" in self.cells.columns else "true"
        cell_expr = f"struct(NOT {focus_expr} AS passive, item_id, rating, strip)"
        groups = (
            part._tiled_cells().groupBy("user_id", "low_strip", "high_strip")
            for part in self.by_length
        )
        tiles = (
            group.agg(F.expr(f"sort_array(collect_list({cell_expr})) AS cells"))
            for group in groups
        )
        remaining_cells = (
            f"slice(cells, position + {1 if with_self else 2}, size(cells))"
        )
        pairs = (
            reduce(DataFrame.union, tiles)
            .selectExpr(
                "user_id",
                "low_strip = high_strip AS one_strip",
                "cells",
                "posexplode(cells) AS (position, a)",
            )
            .filter("NOT a.passive")
            .selectExpr("user_id", "one_strip", "a", f"explode({remaining_cells}) AS b")
            .filter("one_strip OR a.strip != b.strip")
        )
        is_ordered = "NOT b.passive OR a.item_id < b.item_id"
        co_ratings = pairs.selectExpr(
            f"if({is_ordered}, a.item_id, b.item_id) AS item_id",
            f"if({is_ordered}, b.item_id, a.item_id) AS neighbor_id",
            "user_id",
            f"if({is_ordered}, a.rating, b.rating) AS x",
            f"if({is_ordered}, b.rating, a.rating) AS y",
        )
        return _mark_hot_items(
            co_ratings, ITEM_PAIR, get_hot_shares(self.cells, "item_id")
        )

    def _tiled_cells(self) -> DataFrame:
        """Hash-partition long histories into strips, and replicate each cell to every tile that includes its strip."""
        if self.longest_history <= self.tile_rows:
            return self.cells.selectExpr(
                "*", "0 AS strip", "0 AS low_strip", "0 AS high_strip"
            )
        long_histories = materialize_summary(
            _count_items_per_user(self.cells).filter(f"n_items > {self.tile_rows}")
        )
        n_strips = f"coalesce(ceil(n_items / {self.tile_rows}), 1)"
        return (
            lookup(self.cells, long_histories, "user_id")
            .selectExpr(
                *self.cells.columns,
                f"pmod(xxhash64(item_id), {n_strips}) AS strip",
                f"explode(sequence(0L, {n_strips} - 1)) AS other_strip",
            )
            .selectExpr(
                "*",
                "least(strip, other_strip) AS low_strip",
                "greatest(strip, other_strip) AS high_strip",
            )
            # An explicit partition count stops AQE from coalescing partitions with small input but large output.
            .repartition(
                default_num_partitions(self.cells.sparkSession),
                "user_id",
                "low_strip",
                "high_strip",
            )
        )


def _count_items_per_user(cells: DataFrame) -> DataFrame:
    return cells.groupBy("user_id").agg(F.expr("count(*) AS n_items"))


def _mark_hot_items(
    df: DataFrame, columns: tuple[str, str], hot_shares: dict[str, float] | None
) -> DataFrame:
    """Mark hot keys on both columns of a derived item pair, since a pair of hot items is also a hot key."""
    return (
        with_hot_shares(
            with_hot_shares(df, columns[0], hot_shares), columns[1], hot_shares
        )
        if hot_shares
        else df
    )


def find_co_ratings(item_pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Return co-rating rows for only the given distinct item pairs.

    Each pair is joined to the raters of its less popular item first, so the cost of pairing a rare item
    with a very popular one depends only on the rare item's rater count.
    """
    rater_counts = cells.groupBy("item_id").count()
    with_counts = lookup(
        item_pairs.select(*ITEM_PAIR),
        rater_counts.toDF("item_id", "item_raters"),
        "item_id",
        "inner",
    )
    with_counts = lookup(
        with_counts,
        rater_counts.toDF("neighbor_id", "neighbor_raters"),
        "neighbor_id",
        "inner",
    )
    oriented_pairs = materialize(
        with_counts.selectExpr(
            "item_raters <= neighbor_raters AS forward",
            "if(forward, item_id, neighbor_id) AS near",
            "if(forward, neighbor_id, item_id) AS far",
        )
    )
    joined = tiled_join(
        oriented_pairs,
        cells.selectExpr("item_id AS near", "user_id", "rating AS near_rating"),
        "near",
    )
    other_ratings = cells.selectExpr(
        "user_id", "item_id AS far", "rating AS far_rating"
    )
    return lookup(joined, other_ratings, ["user_id", "far"], "inner").selectExpr(
        "if(forward, near, far) AS item_id",
        "if(forward, far, near) AS neighbor_id",
        "user_id",
        "if(forward, near_rating, far_rating) AS x",
        "if(forward, far_rating, near_rating) AS y",
    )


def prefilter_item_pairs(
    df: DataFrame, item_pairs: DataFrame, items: DataFrame | None = None
) -> DataFrame:
    """Bloom-filter to rows matching ``item_pairs`` or ``items``, without a shuffle. False positives may remain."""
    pair_hash = "xxhash64(least(item_id, neighbor_id), greatest(item_id, neighbor_id))"
    if items is None:
        return apply_bloom_filter(df, item_pairs.selectExpr(pair_hash), pair_hash)
    filter_keys = item_pairs.selectExpr(pair_hash).union(
        items.selectExpr("xxhash64(item_id)")
    )
    return apply_bloom_filter(
        df, filter_keys, pair_hash, "xxhash64(item_id)", "xxhash64(neighbor_id)"
    )


def canonicalize_pairs(item_pairs: DataFrame) -> DataFrame:
    """Put the smaller id first in each item pair and deduplicate."""
    return (
        item_pairs.select(F.least(*ITEM_PAIR), F.greatest(*ITEM_PAIR))
        .toDF(*ITEM_PAIR)
        .distinct()
    )


def symmetrize_pairs(item_pairs: DataFrame) -> DataFrame:
    """Return each item pair in both directions. The other columns must not depend on the direction."""
    value_columns = [column for column in item_pairs.columns if column not in ITEM_PAIR]
    stack_expr = "stack(2, false, item_id, neighbor_id, true, neighbor_id, item_id) AS (is_mirror, item_id, neighbor_id)"
    return (
        item_pairs.selectExpr(stack_expr, *value_columns)
        .filter("NOT is_mirror OR item_id != neighbor_id")
        .drop("is_mirror")
    )


def lookup_item_pair(
    df: DataFrame, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join item pairs in either direction to a lookup table whose pairs have the smaller id first."""
    keyed = df.withColumns(
        {"_low": F.least(*ITEM_PAIR), "_high": F.greatest(*ITEM_PAIR)}
    )
    hot_shares = (get_hot_shares(df, "item_id") or {}) | (
        get_hot_shares(df, "neighbor_id") or {}
    )
    keyed = _mark_hot_items(keyed, ("_low", "_high"), hot_shares)
    lookup_df = lookup_df.withColumnsRenamed(
        {"item_id": "_low", "neighbor_id": "_high"}
    )
    return lookup(keyed, lookup_df, ["_low", "_high"], how).drop("_low", "_high")
