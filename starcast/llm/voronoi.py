"""Exact set-similarity self-join on Jaccard distance using recursive Voronoi partitioning.

Pivots partition a region into cells. Jaccard distance is a metric, so a set can only match a set in another cell if
it is at most twice the distance threshold farther from that cell's pivot than from its own. Sets within that window
are replicated to the other cell. Each cell then becomes a new region (Jacox and Samet, "Metric Space Similarity
Joins", 2008).

Spark splits each region until it fits in one task, where the recursion continues locally. Only connected components
are needed, so sets known to be connected share a ``group`` and are not compared again: a cluster of near-duplicates
costs one comparison per set, against a central pivot. If pivots cannot split a large region, the sets outside its
largest group are compared with all others in a tiled (block nested-loop) join.
"""

from fractions import Fraction
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.arrays import lengths_to_offsets, concat_ranges, unpack_binary
from starcast.llm.components import merge_labels
from starcast.llm.tables import map_groups
from starcast.operators.skew import lookup, top_k
from starcast.workspace import materialize

# Each pivot uses one bit of a uint8 bitmask.
_N_PIVOTS = 8

# Cell 0 has a virtual pivot at this distance from every set, and collects the sets far from all real pivots.
_BACKGROUND = 0.8

# Fixed per-set cost added when sizing tasks, measured in shingles.
_SET_OVERHEAD = 64

_MEMBER = ["node", "group", "centrality", "weight", "shingles"]


def spanning_links(
    sets: DataFrame, similarity: Fraction, task_shingles: int
) -> DataFrame:
    """Return edges (``node``, ``other``) with the same connected components as all similar pairs within regions.

    ``sets`` has a row per ``region`` and ``node``, with its ``centrality``, ``n_shingles`` and packed ``shingles``.
    """
    members = sets.withColumns(
        {"group": F.col("node"), "weight": F.col("n_shingles") + _SET_OVERHEAD}
    )
    members = members.select(
        "region", *_MEMBER, F.lit(None).cast("bigint").alias("parent_weight")
    )
    task_dfs, edge_dfs = [], []
    for depth in count():
        large_regions = _find_large_regions(members, task_shingles)
        next_steps = {
            row.next_step
            for row in large_regions.select("next_step").distinct().collect()
        }
        with_next_step = lookup(members, large_regions, "region")
        task_dfs.append(
            with_next_step.filter("next_step IS NULL").selectExpr(
                "region", "0L AS left", "0L AS right", *_MEMBER
            )
        )
        if "tile" in next_steps:
            task_dfs.append(_tiles(with_next_step.filter("next_step = 'tile'")))
        if "split" not in next_steps:
            break
        members = _split(
            with_next_step.filter("next_step = 'split'"), similarity, depth
        )
        edge_dfs.append(members.selectExpr("node", "group AS other"))
    group_keys = ["region", "left", "right"]
    sort_order = [F.desc("centrality"), "node"]
    local_join = partial(_join_region_locally, similarity)
    edge_dfs.append(
        map_groups(
            reduce(DataFrame.union, task_dfs),
            group_keys,
            sort_order,
            local_join,
            "node bigint, other bigint",
        )
    )
    return materialize(reduce(DataFrame.union, edge_dfs))


def _find_large_regions(members: DataFrame, task_shingles: int) -> DataFrame:
    """Return regions too large for one task, with their largest group (``main``), block counts and ``next_step``."""
    groups = members.groupBy("region", "group").agg(
        F.sum("weight").alias("w"), F.min("parent_weight").alias("parent")
    )
    regions = groups.groupBy("region").agg(
        F.expr("max(struct(w, group)).group AS main"),
        F.expr(f"ceil(sum(w) / {task_shingles}) AS n_blocks"),
        F.expr(f"ceil(max(w) / {task_shingles}) AS n_main_blocks"),
        F.expr(f"ceil((sum(w) - max(w)) / {task_shingles}) AS n_loose_blocks"),
        F.when(F.count("*") == 1, "done")
        .when(F.expr("sum(w) > 0.75 * min(parent)"), "tile")
        .otherwise("split")
        .alias("next_step"),
    )
    return materialize(regions.filter("n_blocks > 1"))


def _split(members: DataFrame, similarity: Fraction, depth: int) -> DataFrame:
    """Split large regions into cells, unless replication would add more candidate pairs than splitting removes."""
    # Near-duplicates usually share their smallest shingle, so taking the most central set per slot gives diverse pivots.
    with_slot = members.withColumn(
        "slot",
        F.expr(f"pmod(xxhash64(substring(shingles, 1, 8), {depth}), {_N_PIVOTS})"),
    )
    pivots = top_k(with_slot, ["region", "slot"], [F.desc("centrality"), "node"], 1)
    blocks = members.selectExpr(
        "region",
        "pmod(xxhash64(node), n_blocks) AS block",
        "false AS is_pivot",
        *_MEMBER,
    )
    blocks = blocks.union(
        pivots.selectExpr(
            "region", "explode(sequence(0L, n_blocks - 1))", "true", *_MEMBER
        )
    )
    sort_order = [F.desc("is_pivot"), F.desc("centrality"), "node"]
    schema = members.selectExpr(
        "region", *_MEMBER, "0L AS cell", "true AS is_home"
    ).schema
    assignments = materialize(
        map_groups(
            blocks,
            ["region", "block"],
            sort_order,
            partial(_assign_block_to_cells, similarity),
            schema,
        )
    )

    cell_weights = assignments.groupBy("region", "cell").agg(
        F.expr("sum(weight) AS w"), F.expr("sum(weight) FILTER (WHERE is_home) AS own")
    )
    parent_stats = cell_weights.groupBy("region").agg(
        F.expr("sum(own) AS parent_weight"),
        F.expr("sum(pow(w, 2)) <= pow(sum(own), 2) AS pays"),
    )
    next_members = lookup(assignments, materialize(parent_stats), "region").filter(
        "pays OR is_home"
    )
    return next_members.selectExpr(
        "if(pays, xxhash64(region, cell), region) AS region", *_MEMBER, "parent_weight"
    )


def _tiles(members: DataFrame) -> DataFrame:
    """Replicate sets into one tile per pair of blocks. Main-group blocks are numbered last and never paired together."""
    loose_block_expr = "pmod(xxhash64(node), n_loose_blocks)"
    main_block_expr = "n_loose_blocks + pmod(xxhash64(node), n_main_blocks)"
    replicated = members.selectExpr(
        "*",
        f"if(group = main, {main_block_expr}, {loose_block_expr}) AS block",
        "explode(sequence(0L, n_loose_blocks + if(group = main, 0, n_main_blocks) - 1)) AS partner",
    )
    return replicated.filter("block != partner").selectExpr(
        "region",
        "least(block, partner) AS left",
        "greatest(block, partner) AS right",
        *_MEMBER,
    )


class _ShingleSets:
    """The shingle sets of one task, with shingles mapped to dense integer ids."""

    def __init__(self, shingles: pa.Array, similarity: Fraction):
        self._offsets, values = unpack_binary(shingles, np.int64)
        distinct, self._shingles = np.unique(values, return_inverse=True)
        self._n_distinct, self._sizes, self._similarity = (
            len(distinct),
            np.diff(self._offsets),
            similarity,
        )

    def compare(
        self, members: np.ndarray, pivots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return member-by-pivot matrices of Jaccard distances and matches. Matching uses exact integer arithmetic."""
        pivot_masks = np.zeros(self._n_distinct, np.uint8)
        for bit, pivot in enumerate(pivots):
            pivot_masks[
                self._shingles[self._offsets[pivot] : self._offsets[pivot + 1]]
            ] |= (1 << bit)
        sizes = self._sizes[members]
        member_masks = pivot_masks[
            self._shingles[concat_ranges(self._offsets[members], sizes)]
        ]
        starts = lengths_to_offsets(sizes)[:-1]
        intersection = np.stack(
            [
                np.add.reduceat(member_masks >> bit & 1, starts, dtype=np.int64)
                for bit in range(len(pivots))
            ],
            1,
        )
        union = sizes[:, None] + self._sizes[pivots] - intersection
        return (
            1 - intersection / union,
            intersection * self._similarity.denominator
            >= union * self._similarity.numerator,
        )

    def cells(
        self, distances: np.ndarray, pivot_distances: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each member's home (nearest) cell and a cell membership mask. Pivot ``i`` maps to cell ``i + 1``.

        A pivot within the window of an earlier one is skipped, since all its members would be replicated. Each pair
        only needs to be compared once, so members are replicated only to cells numbered below their home cell.
        """
        window = 2 * float(1 - self._similarity) + 1e-9
        is_used = np.zeros(len(pivot_distances), bool)
        for pivot, distance_row in enumerate(pivot_distances):
            is_used[pivot] = (distance_row[is_used] > window).all()
        cell_distances = np.column_stack(
            [np.full(len(distances), _BACKGROUND), np.where(is_used, distances, np.inf)]
        )
        home_cells = cell_distances.argmin(axis=1)
        in_window = cell_distances <= cell_distances.min(axis=1, keepdims=True) + window
        return home_cells, in_window & (
            np.arange(cell_distances.shape[1]) <= home_cells[:, None]
        )


def _assign_block_to_cells(similarity: Fraction, block: pa.RecordBatch) -> dict:
    """Assign a block's sets to cells. A set that matches any pivot takes the group of the first matching pivot."""
    sets = _ShingleSets(block["shingles"], similarity)
    n_pivots = block["is_pivot"].true_count
    distances, is_match = sets.compare(np.arange(len(block)), np.arange(n_pivots))
    home_cells, membership = sets.cells(distances, distances[:n_pivots])
    membership[:n_pivots] = False
    rows, cells = np.nonzero(membership)
    groups = block["group"].to_numpy()
    groups = np.where(is_match.any(axis=1), groups[is_match.argmax(axis=1)], groups)
    columns = {name: block[name].take(rows) for name in ["region", *_MEMBER]}
    return columns | {
        "group": groups[rows],
        "cell": cells,
        "is_home": cells == home_cells[rows],
    }


def _join_region_locally(similarity: Fraction, task: pa.RecordBatch) -> dict:
    """Self-join a region in memory. Pivots are removed once compared with all members, which ensures termination."""
    nodes = task["node"].to_numpy()
    _, first_indices, groups = np.unique(
        task["group"].to_numpy(), return_index=True, return_inverse=True
    )
    labels = first_indices[groups]
    sets = _ShingleSets(task["shingles"], similarity)
    pending_regions = [np.arange(len(task))]
    while pending_regions:
        region = pending_regions.pop()
        group_sizes = np.bincount(labels[region])[::-1]
        non_main_indices = np.flatnonzero(
            labels[region] != len(group_sizes) - 1 - group_sizes.argmax()
        )
        if not len(non_main_indices):
            continue
        pivots = non_main_indices[:: -(-len(non_main_indices) // _N_PIVOTS)]
        distances, is_match = sets.compare(region, region[pivots])
        matched_members, matched_pivots = np.nonzero(is_match)
        merge_labels(labels, region[matched_members], region[pivots[matched_pivots]])
        if len(pivots) < len(non_main_indices):
            _, membership = sets.cells(distances, distances[pivots])
            remaining, membership = np.delete(region, pivots), np.delete(
                membership, pivots, axis=0
            )
            should_split = (membership.sum(axis=0) ** 2).sum() <= len(remaining) ** 2
            pending_regions += (
                [remaining[cell_mask] for cell_mask in membership.T if cell_mask.any()]
                if should_split
                else [remaining]
            )
    is_non_root = labels != np.arange(len(task))
    return {"node": nodes[is_non_root], "other": nodes[labels[is_non_root]]}
