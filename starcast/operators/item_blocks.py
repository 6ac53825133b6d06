"""Block-partitioned item pair computation that avoids shuffling the pairs or their co-ratings.

Items are partitioned into blocks of bounded cost. A light user's history is replicated as one row to each block in
which the user has a rated or target item, so a block holds every co-rating of its items. Heavy users' histories
are not replicated: their cells are attached to the other cells of the same item.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.correlation import SUM_FIELDS
from starcast.functions.history_block import HistoryBlock
from starcast.operators.pairing import ITEM_PAIR, Histories
from starcast.operators.parcels import cogroup_packed_batches
from starcast.operators.placement import (
    find_collision_free_seed,
    filter_oversized_items,
    exclude_oversized_items,
    assign_item_blocks,
    with_hashes,
)
from starcast.operators.ratings import PAIR
from starcast.operators.skew import lookup
from starcast.session import num_buckets_for, fits_broadcast, num_partitions_for
from starcast.workspace import materialize

# Approximate number of cell pairs generated per block.
BLOCK_PAIRS = 1 << 20

_BLOCKS_PER_TASK = 2
_BATCH_ROWS = 1 << 15
_CELL_FIELDS = ("item_id", "rating", "n_rows")
_HEAVY_FIELDS = ("heavy_user", "heavy_rating", "heavy_n_rows")

_Columns = dict[str, pa.Array | np.ndarray]


@dataclass(frozen=True)
class ItemBlocks:
    """The ``light`` user histories, any ``heavy`` users' cells, and the item-to-block assignments in ``places``.

    An oversized (``crowded``) item has no block, and the methods skip its targets. Its pairs repeat so often that
    Spark's partial aggregation is effective, so they are best generated per user.

    ``in_place`` is true if histories can be routed without shuffling any cells, which requires that they are
    bucketed by user and that the block assignments are small enough to broadcast.
    """

    light: Histories
    heavy: DataFrame | None
    places: DataFrame
    n_blocks: int
    in_place: bool

    @classmethod
    def of(
        cls,
        light: Histories,
        heavy: DataFrame | None = None,
        targets: DataFrame | None = None,
    ) -> "ItemBlocks":
        """Assign items to blocks by the history lengths of their raters and of users who have them as ``targets``."""
        hashed_cells = _colocate_by_user(with_hashes(light.cells), light)
        user_key = "user_id" if light.stored_by_user else "_user"
        pair_costs = hashed_cells.selectExpr(
            "_user", "_item", f"count(*) OVER (PARTITION BY {user_key}) AS length"
        )
        if targets is not None:
            history_lengths = hashed_cells.groupBy("_user").agg(
                F.expr("count(*) AS length")
            )
            pair_costs = pair_costs.unionByName(
                _hashed_user_item_pairs(
                    _filter_light_users(targets, light, heavy)
                ).join(history_lengths, "_user")
            )
        in_place = light.stored_by_user and fits_broadcast(
            with_hashes(light.items).select("_item")
        )
        assignments, n_blocks = assign_item_blocks(
            pair_costs, "length", BLOCK_PAIRS, voters=light.cells if in_place else None
        )
        return cls(light, heavy, assignments, n_blocks, in_place)

    def crowded(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose item is oversized."""
        return filter_oversized_items(
            with_hashes(_cast_id_types(rows, self.light.cells)), self.places
        ).select(rows.columns)

    def uncrowded(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose item is not oversized."""
        return exclude_oversized_items(
            with_hashes(_cast_id_types(rows, self.light.cells)), self.places
        ).select(rows.columns)

    def co_ratings(self, targets: DataFrame) -> DataFrame:
        """Return co-rating rows for each light user's target items paired with that user's other items."""

        def build_columns(block: HistoryBlock, block_targets: pa.Table) -> _Columns:
            pairs = block.wanted_pairs(block_targets["user_id"])
            pair_indices, x_indices, y_indices = np.concatenate(
                list(block.co_rated(pairs)), axis=1
            )
            ratings = {
                "x": block.ratings.take(x_indices),
                "y": block.ratings.take(y_indices),
            }
            return {
                **_to_item_pair_columns(block, pairs[pair_indices]),
                "user_id": block.user_ids.take(block.users[x_indices]),
                **ratings,
            }

        return self._apply(
            targets, build_columns, "user_id {user_id}, x {rating}, y {rating}"
        )

    def wanted_sums(self, targets: DataFrame) -> DataFrame:
        """Aggregate ``co_ratings`` into correlation sums per ordered item pair."""

        def build_columns(block: HistoryBlock, block_targets: pa.Table) -> _Columns:
            pairs = block.wanted_pairs(block_targets["user_id"])
            return _to_item_pair_columns(block, pairs) | block.sums(pairs)

        return self._apply(targets, build_columns, SUM_FIELDS).filter("n > 0")

    def neighbors(self, targets: DataFrame) -> DataFrame:
        """Return the targets' neighbour rows, with ``user_mean`` and correlation sums.

        For heavy users, only rows whose two items share a light rater are included.
        """

        def build_columns(block: HistoryBlock, block_targets: pa.Table) -> _Columns:
            target_indices, cell_indices, pairs = block.neighbors(
                block_targets["user_id"]
            )
            unique_pairs, pair_indices = np.unique(pairs, return_inverse=True)
            return {
                **_to_item_pair_columns(block, pairs),
                **{
                    name: block_targets[name].take(target_indices)
                    for name in ("user_id", "user_mean")
                },
                "neighbor_rating": block.ratings.take(cell_indices),
                "n_rows": block.n_rows.take(cell_indices),
                **{
                    name: totals[pair_indices]
                    for name, totals in block.sums(unique_pairs).items()
                },
            }

        fields = (
            "user_id {user_id}, user_mean double, neighbor_rating {rating}, n_rows bigint, "
            + SUM_FIELDS
        )
        return self._apply(
            targets.withColumn("user_mean", F.expr("double(user_mean)")),
            build_columns,
            fields,
        )

    def rater_votes(self, targets: DataFrame, user_means: DataFrame) -> DataFrame:
        """Aggregate each target's ``like_minded`` raters. Requires integer keys and a matrix without heavy users.

        Returns ``target_id`` as ``item_id``, along with ``n_neighbors``, ``weight`` (the sum of the raters'
        correlations) and ``votes`` (the correlation-weighted sum of their mean-centred ratings of the item).
        """

        def build_columns(block: HistoryBlock, block_targets: pa.Table) -> _Columns:
            means = block.histories["user_mean"].to_numpy()
            deviations = (
                block.ratings.cast(pa.float64()).to_numpy() - means[block.users]
            )
            counts = np.zeros(len(block_targets), np.int64)
            weight_sums = np.zeros(len(block_targets))
            votes = np.zeros(len(block_targets))
            for target_indices, cell_indices, weights in block.like_minded(
                block_targets
            ):
                for total, term in (
                    (counts, 1),
                    (weight_sums, weights),
                    (votes, weights * deviations[cell_indices]),
                ):
                    np.add.at(total, target_indices, term)
            ids = {
                "item_id": block_targets["target_id"],
                "neighbor_id": block_targets["item_id"],
                "user_id": block_targets["user_id"],
            }
            return ids | {"n_neighbors": counts, "weight": weight_sums, "votes": votes}

        fields = "user_id {user_id}, n_neighbors bigint, weight double, votes double"
        return (
            self._apply(targets, build_columns, fields, users=user_means)
            .filter("n_neighbors > 0")
            .drop("neighbor_id")
        )

    def pair_sums(self, min_co_raters: int) -> DataFrame:
        """Return sums for id-ordered item pairs with at least ``min_co_raters`` light co-raters and no oversized item."""

        def build_columns(block: HistoryBlock, _: pa.Table) -> _Columns:
            pairs = block.pairs_in_id_order()
            sums = block.sums(pairs)
            has_min_support = sums["n"] >= min_co_raters
            return _to_item_pair_columns(block, pairs[has_min_support]) | {
                name: totals[has_min_support] for name, totals in sums.items()
            }

        cells = self.uncrowded(self.light.cells)
        return self._apply(
            self.light.items,
            build_columns,
            SUM_FIELDS,
            cells.withColumn("n_rows", F.lit(1)),
        )

    def at_home(
        self,
        items: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to groups of light histories, each cogrouped with at least the ``items`` rows they rated.

        Each history is assigned to a single home block, that of one of its items. An item's row is then replicated
        once per block that needs it, rather than once per rater.
        """
        histories, item_routes = (
            self._homes_in_place() if self.in_place else self._homes_by_joins()
        )
        histories = histories.selectExpr(
            "_block", "user_id", "cells.item_id", "cells.rating"
        )
        routed_items = (
            with_hashes(items).join(item_routes.distinct(), "_item").drop("_item")
        )
        replicated_items = self.crowded(items).withColumn(
            "_block", F.expr(f"explode(sequence(0, {self.n_blocks - 1}))")
        )
        n_tasks = num_partitions_for(
            items.sparkSession, self.n_blocks, _BLOCKS_PER_TASK
        )
        return cogroup_packed_batches(
            histories, routed_items.unionByName(replicated_items), n_tasks, func, schema
        )

    def _homes_in_place(self) -> tuple[DataFrame, DataFrame]:
        """Return each user's ``cells`` and home ``_block``, and that block paired with each non-oversized ``_item``."""
        assigned_cells = with_hashes(self.light.cells).join(
            F.broadcast(self.places), "_item", "left"
        )
        home_block_expr = (
            "min_by(block, xxhash64(_user, _item)) FILTER (WHERE block IS NOT NULL)"
        )
        histories = assigned_cells.groupBy("user_id").agg(
            F.expr(
                f"coalesce({home_block_expr}, pmod(min(_user), {self.n_blocks})) AS _block"
            ),
            F.expr("collect_list(struct(item_id, rating)) AS cells"),
            F.expr("collect_list(_item) FILTER (WHERE block IS NOT NULL) AS uncrowded"),
        )
        return histories, histories.selectExpr("explode(uncrowded) AS _item", "_block")

    def _homes_by_joins(self) -> tuple[DataFrame, DataFrame]:
        """Like ``_homes_in_place``, but uses shuffle joins to support any number of items."""
        cells = self.light.cells
        user_items = exclude_oversized_items(
            _hashed_user_item_pairs(cells), self.places
        ).join(self.places, "_item")
        home_block_expr = (
            "min_by(block, xxhash64(_user, _item)) OVER (PARTITION BY _user) AS home"
        )
        user_items = materialize(
            user_items.selectExpr("_user", "_item", home_block_expr)
        )
        users = with_hashes(cells.select("user_id").distinct()).join(
            user_items.drop("_item").distinct(), "_user", "left"
        )
        users = users.selectExpr(
            "user_id", f"coalesce(home, pmod(_user, {self.n_blocks})) AS _block"
        )
        histories = cells.groupBy("user_id").agg(
            F.expr("collect_list(struct(item_id, rating)) AS cells")
        )
        return histories.join(users, "user_id"), user_items.selectExpr(
            "_item", "home AS _block"
        )

    def _apply(
        self,
        targets: DataFrame,
        rows: Callable[[HistoryBlock, pa.Table], _Columns],
        fields: str,
        cells: DataFrame | None = None,
        users: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``rows`` to every block. The output schema is an item pair followed by ``fields``.

        Placeholders in ``fields`` resolve to cell column types. The columns of ``users`` are joined to the histories.
        """

        def process_block(block_targets: pa.Table, histories: pa.Table) -> pa.Table:
            if not len(block_targets) or not len(histories):
                return pa.table({})
            block = HistoryBlock(block_targets, histories)
            if "full_ids" in histories.column_names:
                block.item_ids = _resolve_item_ids(
                    block.item_ids, block_targets, histories
                )
            table = pa.table(rows(block, block_targets))
            return pa.Table.from_batches(table.to_batches(_BATCH_ROWS), table.schema)

        cells = self.light.cells if cells is None else cells
        assignments = F.broadcast(self.places) if self.in_place else self.places
        assigned_targets = with_hashes(self.uncrowded(targets)).join(
            assignments, "_item"
        )
        enriched_targets = self._with_heavy_cells(assigned_targets, cells)
        routed_histories = self._sent(cells, assigned_targets, users)
        sides = (
            enriched_targets.select(
                "block",
                *targets.columns,
                *_extract_struct_fields("heavy", _HEAVY_FIELDS),
            ),
            routed_histories,
        )
        if (
            self.heavy is None
            and "user_id" in targets.columns
            and dict(cells.dtypes)["item_id"] == "string"
        ):
            sides = _with_hashed_item_ids(
                *sides, find_collision_free_seed(self.light.items)
            )
        n_tasks = num_partitions_for(
            cells.sparkSession, self.n_blocks, _BLOCKS_PER_TASK
        )
        schema = ("item_id {item_id}, neighbor_id {item_id}, " + fields).format_map(
            dict(cells.dtypes)
        )
        return cogroup_packed_batches(
            *(side.withColumnRenamed("block", "_block") for side in sides),
            n_tasks,
            process_block,
            schema,
        )

    def _sent(
        self, cells: DataFrame, assigned_targets: DataFrame, users: DataFrame | None
    ) -> DataFrame:
        """Replicate each history, as parallel arrays, to every ``block`` that needs it.

        ``asks`` marks the blocks in which the user has a target. Targets without users only need id-ordered pairs,
        so each history is trimmed to start at the block's first item.
        """
        target_items = assigned_targets.select("_item", "block").distinct()
        light_targets = (
            _filter_light_users(assigned_targets, self.light, self.heavy)
            if "user_id" in assigned_targets.columns
            else None
        )
        route = self._routed_in_place if self.in_place else self._routed_by_joins
        routed = route(cells, target_items, light_targets, users)
        if "first" not in routed.columns or self.heavy is not None:
            return routed.drop("first")
        trimmed_arrays = {
            name: F.expr(f"slice({name}, first, size({name}))") for name in _CELL_FIELDS
        }
        return (
            routed.filter("first < size(item_id)")
            .withColumns(trimmed_arrays)
            .drop("first")
        )

    def _routed_in_place(
        self,
        cells: DataFrame,
        target_items: DataFrame,
        light_targets: DataFrame | None,
        users: DataFrame | None,
    ) -> DataFrame:
        """Route untrimmed histories for ``_sent`` using a broadcast join.

        If ``light_targets`` is None, histories are sorted and ``first`` is the position of the block's first item.
        """
        assigned_cells = with_hashes(self._with_heavy_cells(cells, cells)).join(
            F.broadcast(target_items), "_item", "left"
        )
        history = F.collect_list(F.struct(*_CELL_FIELDS, "heavy", "block"))
        if light_targets is None:
            histories = assigned_cells.groupBy("user_id").agg(
                F.sort_array(history).alias("cells"), F.array().alias("asked")
            )
        else:
            # Spark would shuffle the histories if this side had more partitions than the cells have buckets.
            copartitioned = light_targets.repartition(
                num_buckets_for(cells.sparkSession, self.light.n_cells), "user_id"
            )
            target_blocks = copartitioned.groupBy("user_id").agg(
                F.collect_set("block").alias("asked")
            )
            histories = (
                assigned_cells.groupBy("user_id")
                .agg(history.alias("cells"))
                .join(target_blocks, "user_id", "left")
            )
        histories = histories.withColumn(
            "asked", F.coalesce("asked", F.array().cast("array<bigint>"))
        )
        histories = histories if users is None else histories.join(users, "user_id")
        routed = (
            histories.select("*", *_parallel_arrays(), F.expr("cells.block AS rated"))
            .withColumn(
                "block", F.expr("explode(array_compact(array_union(rated, asked)))")
            )
            .withColumn("asks", F.expr("array_contains(asked, block)"))
        )
        if light_targets is None:
            routed = routed.withColumn(
                "first", F.expr("int(array_position(rated, block))")
            )
        return routed.drop("cells", "rated", "asked")

    def _routed_by_joins(
        self,
        cells: DataFrame,
        target_items: DataFrame,
        light_targets: DataFrame | None,
        users: DataFrame | None,
    ) -> DataFrame:
        """Like ``_routed_in_place``, for any number of items. Adds ``first`` only if the cells are bucketed by user."""
        if light_targets is None and self.light.stored_by_user:
            position = (
                "row_number() OVER (PARTITION BY user_id ORDER BY item_id) AS position"
            )
            user_items = with_hashes(cells).selectExpr("_user", "_item", position)
            first_position_aggs = [F.min("position").alias("first")]
        else:
            user_items = _hashed_user_item_pairs(cells)
            first_position_aggs = []
        routes = (
            exclude_oversized_items(user_items, self.places)
            .join(target_items, "_item")
            .withColumn("asks", F.lit(False))
        )
        if light_targets is not None:
            routes = routes.drop("_item").unionByName(
                light_targets.selectExpr("_user", "block", "true AS asks")
            )
        n_tasks = num_partitions_for(cells.sparkSession, self.light.n_cells)
        by_block = routes.repartition(n_tasks, "_user").groupBy("_user", "block")
        user_blocks = by_block.agg(F.expr("any(asks) AS asks"), *first_position_aggs)
        history = F.expr("collect_list(struct(item_id, rating, n_rows, heavy))")
        histories = (
            _colocate_by_user(
                with_hashes(self._with_heavy_cells(cells, cells)), self.light
            )
            .groupBy("_user", "user_id")
            .agg(
                (F.sort_array(history) if first_position_aggs else history).alias(
                    "cells"
                )
            )
            .select("_user", "user_id", *_parallel_arrays())
        )
        if users is None and not self.light.stored_by_user:
            return histories.join(user_blocks, "_user").drop("_user")
        users = (
            self.light.cells.select("user_id").distinct() if users is None else users
        )
        return histories.drop("_user").join(
            with_hashes(users).join(user_blocks, "_user").drop("_user"), "user_id"
        )

    def _with_heavy_cells(self, rows: DataFrame, cells: DataFrame) -> DataFrame:
        """Add ``heavy``, an array of the heavy users' cells for each row's item."""
        cell_struct = "struct(user_id AS heavy_user, rating AS heavy_rating, n_rows AS heavy_n_rows)"
        empty_array = F.array().cast(
            cells.selectExpr(f"array({cell_struct})").dtypes[0][1]
        )
        if self.heavy is None:
            return rows.withColumn("heavy", empty_array)
        heavy_by_item = self.heavy.groupBy("item_id").agg(
            F.expr(f"collect_list({cell_struct}) AS heavy")
        )
        return lookup(rows, heavy_by_item, "item_id").withColumn(
            "heavy", F.coalesce("heavy", empty_array)
        )


def _colocate_by_user(hashed_cells: DataFrame, histories: Histories) -> DataFrame:
    """Repartition the hashed cells by user, unless the histories are already bucketed by user."""
    if histories.stored_by_user:
        return hashed_cells
    return hashed_cells.repartition(
        num_partitions_for(hashed_cells.sparkSession, histories.n_cells), "_user"
    )


def _with_hashed_item_ids(
    targets: DataFrame, histories: DataFrame, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Replace item ids with hashes. Only targets and their users' items are output, so only those retain full ids."""
    id_exprs = {
        "full_ids": "if(asks, item_id, NULL)",
        "item_id": f"transform(item_id, id -> xxhash64({seed}, id))",
    }
    return (
        targets.withColumns(
            {"full_id": F.col("item_id"), "item_id": F.xxhash64(F.lit(seed), "item_id")}
        ),
        histories.withColumns(
            {name: F.expr(value) for name, value in id_exprs.items()}
        ),
    )


def _resolve_item_ids(
    hashes: pa.Array, targets: pa.Table, histories: pa.Table
) -> pa.Array:
    """Map hashes back to the item ids that ``_with_hashed_item_ids`` retained, or to null otherwise."""
    target_histories = histories.select(["item_id", "full_ids"]).filter(
        histories["asks"]
    )
    known_hashes, ids = (
        pa.concat_arrays(
            [
                targets[scalar_col].combine_chunks(),
                target_histories[array_col].combine_chunks().flatten(),
            ]
        )
        for scalar_col, array_col in (("item_id", "item_id"), ("full_id", "full_ids"))
    )
    return ids.take(pc.index_in(hashes, known_hashes))


def _hashed_user_item_pairs(rows: DataFrame) -> DataFrame:
    return with_hashes(rows).select("_user", "_item")


def _cast_id_types(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Cast id columns to their types in ``cells``, since integers of different widths hash differently."""
    id_types = dict(cells.select(*PAIR).dtypes)
    mismatched_keys = [
        key for key, dtype in rows.dtypes if id_types.get(key, dtype) != dtype
    ]
    return rows.withColumns(
        {key: F.col(key).cast(id_types[key]) for key in mismatched_keys}
    )


def _filter_light_users(
    targets: DataFrame, light: Histories, heavy: DataFrame | None
) -> DataFrame:
    targets = _cast_id_types(targets, light.cells)
    return (
        targets
        if heavy is None
        else targets.join(heavy_users(heavy), "user_id", "left_anti")
    )


def heavy_users(heavy: DataFrame) -> DataFrame:
    """Return the distinct heavy users with a broadcast hint. There are fewer than sqrt(matrix cell count) of them."""
    return F.broadcast(heavy.select("user_id").distinct())


def _extract_struct_fields(
    struct_expr: str, field_names: tuple[str, ...]
) -> list[Column]:
    return [F.expr(f"{struct_expr}.{name} AS {name}") for name in field_names]


def _parallel_arrays() -> list[Column]:
    """Return one array per field of ``cells`` and of the attached heavy cells, plus each heavy cell's parent index."""
    parent_indices = F.expr(
        "flatten(transform(cells, (cell, i) -> array_repeat(i, size(cell.heavy)))) AS heavy_place"
    )
    return [
        *_extract_struct_fields("cells", _CELL_FIELDS),
        *_extract_struct_fields("flatten(cells.heavy)", _HEAVY_FIELDS),
        parent_indices,
    ]


def _to_item_pair_columns(block: HistoryBlock, pairs: np.ndarray) -> _Columns:
    return {
        name: block.item_ids.take(item_indices)
        for name, item_indices in zip(ITEM_PAIR, block.split(pairs))
    }
