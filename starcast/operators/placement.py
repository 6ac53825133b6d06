"""Partition items into blocks so that items with the same raters tend to be co-located.

This is one round of label propagation. An item's initial label, its anchor, is its rater with the longest history.
Each user then takes the most frequent anchor of their items, and each item that of its raters. Where ratings cluster,
for example by town or genre, a user's items end up in few blocks. Placement uses hashed ids. It only determines where
work runs, so a hash collision merely co-locates the colliding ids.
"""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.ratings import SIDES
from starcast.session import num_partitions_for
from starcast.workspace import materialize


def with_hashes(df: DataFrame) -> DataFrame:
    """Add ``_user`` and ``_item``, the hashes of ``user_id`` and ``item_id``, for whichever ids are present."""
    return df.withColumns(
        {
            f"_{side}": F.hash(f"{side}_id")
            for side in SIDES
            if f"{side}_id" in df.columns
        }
    )


def find_collision_free_seed(ids: DataFrame) -> int:
    """Return a seed for which ``xxhash64(seed, *columns)`` has no collisions. The rows must be distinct."""
    collisions_per_seed = (
        ids.groupBy(F.xxhash64(F.lit(seed), *ids.columns)).count().filter("count > 1")
        for seed in count()
    )
    return next(
        seed
        for seed, collisions in enumerate(collisions_per_seed)
        if collisions.isEmpty()
    )


def assign_item_blocks(
    edges: DataFrame,
    cost_expr: str,
    block_capacity: int,
    n_blocks: int | None = None,
    voters: DataFrame | None = None,
) -> tuple[DataFrame, int]:
    """Return each ``_item``'s ``block`` and the block count, which by default is derived from ``block_capacity``.

    Each edge has ``_user``, ``_item`` and the user's history ``length``. ``cost_expr`` is a SQL expression for its cost.
    An item whose cost alone exceeds ``block_capacity`` is oversized and gets a null block.

    If the items are small enough to broadcast, pass cells bucketed by user as ``voters`` to avoid a shuffle by user.
    """
    anchor = F.expr("max(shiftleft(length, 32) + _user) AS anchor")
    items = materialize(
        edges.groupBy("_item").agg(F.expr(f"sum({cost_expr}) AS work"), anchor)
    )
    assignable_cost = f"if(work <= {block_capacity}, work, 0)"
    total_cost = items.selectExpr(f"coalesce(sum({assignable_cost}), 0)").first()[0]
    n_blocks = n_blocks or num_partitions_for(
        edges.sparkSession, total_cost, block_capacity
    )
    cost_per_block = max(math.ceil(total_cost / n_blocks), 1)
    anchors = items.filter(f"work <= {block_capacity}").select("_item", "anchor")
    if voters is None:
        oversized = F.broadcast(
            items.filter(f"work > {block_capacity}").select("_item")
        )
        items = _assign_anchors_by_vote(
            items,
            edges.join(oversized, "_item", "left_anti").join(anchors, "_item"),
            "_user",
        )
    else:
        items = _assign_anchors_by_vote(
            items, with_hashes(voters).join(F.broadcast(anchors), "_item"), "user_id"
        )
    with_splits = items.selectExpr(
        "*",
        f"1 + sum({assignable_cost}) OVER (PARTITION BY anchor) DIV {cost_per_block} AS n_pieces",
    )
    block_expr = f"if(work <= {block_capacity}, pmod(hash(anchor, pmod(_item, n_pieces)), {n_blocks}), NULL) AS block"
    return materialize(with_splits.selectExpr("_item", block_expr)), n_blocks


def _assign_anchors_by_vote(
    items: DataFrame, anchored_edges: DataFrame, user_col: str
) -> DataFrame:
    votes = anchored_edges.selectExpr(
        "_item", f"mode(anchor, true) OVER (PARTITION BY {user_col}) AS vote"
    )
    top_votes = (
        votes.repartition("_item")
        .groupBy("_item")
        .agg(F.expr("mode(vote, true) AS vote"))
    )
    reassigned = items.join(top_votes, "_item", "left").selectExpr(
        "_item", "work", "coalesce(vote, anchor) AS anchor"
    )
    return materialize(reassigned)


def exclude_oversized_items(df: DataFrame, item_blocks: DataFrame) -> DataFrame:
    """Return the rows whose ``_item`` is not oversized. The result contains no hot items."""
    return df.join(_broadcast_oversized_items(item_blocks), "_item", "left_anti")


def filter_oversized_items(df: DataFrame, item_blocks: DataFrame) -> DataFrame:
    """Return only the rows whose ``_item`` is oversized."""
    return df.join(_broadcast_oversized_items(item_blocks), "_item", "left_semi")


def _broadcast_oversized_items(item_blocks: DataFrame) -> DataFrame:
    # Each oversized item costs more than a full block, so there are few enough to broadcast.
    return F.broadcast(item_blocks.filter("block IS NULL").select("_item"))
