"""Rank candidate items by weighted votes from the neighbour lists of a user's rated items, within a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.functions.history_block import expand_ranges

_CELL_BATCH_SIZE = 1 << 13


def top_k_by_votes(
    histories: pa.Table, neighbor_lists: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each user's top ``k`` unrated items with ``place``, ``score`` and ``n_sources``, in batches of users.

    ``histories`` has parallel arrays ``item_id`` and ``rating``; ``neighbor_lists`` has ``neighbor_id`` and
    ``pearson`` for each item. Scores are compared at nine decimals, and ties are broken by the smallest item id.
    """
    rated_ids = histories["item_id"].combine_chunks()
    neighbor_ids = neighbor_lists["neighbor_id"].combine_chunks()
    candidates = pc.unique(neighbor_ids.flatten()).sort()
    neighbors, rated = (
        pc.index_in(ids.flatten(), candidates).fill_null(-1).to_numpy()
        for ids in (neighbor_ids, rated_ids)
    )
    list_idx = (
        pc.index_in(rated_ids.flatten(), neighbor_lists["item_id"].combine_chunks())
        .fill_null(len(neighbor_lists))
        .to_numpy()
    )
    lengths = np.append(neighbor_ids.value_lengths().to_numpy(), 0)
    starts = np.cumsum(lengths) - lengths
    weights = pc.list_flatten(neighbor_lists["pearson"]).to_numpy()
    ratings = pc.list_flatten(histories["rating"]).cast(pa.float64()).to_numpy()
    users = rated_ids.value_parent_indices().to_numpy().astype(np.int64)

    for batch in np.split(
        np.arange(len(users)),
        np.searchsorted(users, users[_CELL_BATCH_SIZE::_CELL_BATCH_SIZE]),
    ):
        source_idx, neighbor_idx = expand_ranges(
            starts[list_idx[batch]], lengths[list_idx[batch]]
        )
        key_offsets = users[batch] * len(candidates)
        vote_keys = key_offsets[source_idx] + neighbors[neighbor_idx]
        pairs, group_idx, n_sources = np.unique(
            vote_keys, return_inverse=True, return_counts=True
        )
        scores = np.bincount(
            group_idx, weights[neighbor_idx] * ratings[batch][source_idx]
        ).astype(np.float64)
        pair_users, pair_items = np.divmod(pairs, len(candidates))
        unrated = np.flatnonzero(
            ~np.isin(
                pairs,
                (key_offsets + rated[batch])[rated[batch] >= 0],
                assume_unique=True,
            )
        )
        ranked = unrated[
            np.lexsort((-np.rint(scores[unrated] * 1e9), pair_users[unrated]))
        ]
        ranks = np.arange(1, len(ranked) + 1) - np.searchsorted(
            pair_users[ranked], pair_users[ranked]
        )
        top_idx = ranked[ranks <= k]
        yield pa.record_batch(
            {
                "user_id": histories["user_id"]
                .take(pair_users[top_idx])
                .combine_chunks(),
                "place": ranks[ranks <= k].astype(np.int32),
                "item_id": candidates.take(pair_items[top_idx]),
                "score": scores[top_idx],
                "n_sources": n_sources[top_idx],
            }
        )
