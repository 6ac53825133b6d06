"""Generate co-rating pairs from the user rating histories within a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.functions.correlation import SUM_COLUMNS, positive_pearson, sums_by_index

_CO_RATING_BATCH_SIZE = 1 << 17


class HistoryBlock:
    """A sparse rating matrix block: light users' full histories, plus heavy users' entries for the same items.

    Items are indexed in id order, and each ordered item pair is encoded as a single integer key. Only pairs whose
    first item is in ``targets`` are generated, because only those items have all their raters in the block.
    """

    def __init__(self, targets: pa.Table, histories: pa.Table):
        def flatten(column: str, *tables: pa.Table) -> pa.Array:
            return pa.concat_arrays(
                [table[column].combine_chunks().flatten() for table in tables]
            )

        def parent_rows(column: pa.ChunkedArray) -> np.ndarray:
            return column.combine_chunks().value_parent_indices().to_numpy()

        rated_ids = flatten("item_id", histories)
        target_ids = targets["item_id"].combine_chunks()
        self.item_ids = pc.unique(pa.concat_arrays([rated_ids, target_ids])).sort()
        items, self._asked = (
            _lookup_indices(ids, self.item_ids) for ids in (rated_ids, target_ids)
        )
        self._light_ids = histories["user_id"].combine_chunks()
        users = parent_rows(histories["item_id"])
        self.histories = histories
        self._starts = np.searchsorted(users, np.arange(len(histories) + 1))

        heavy_rater_ids = flatten("heavy_user", histories, targets)
        self._heavy_ids = pc.unique(heavy_rater_ids)
        positions = (
            self._starts[parent_rows(histories["heavy_place"])]
            + flatten("heavy_place", histories).to_numpy()
        )
        heavy_items = np.append(
            items[positions], self._asked[parent_rows(targets["heavy_user"])]
        )
        heavy_users = len(histories) + _lookup_indices(heavy_rater_ids, self._heavy_ids)
        _, unique_idx = np.unique(
            heavy_users * len(self.item_ids) + heavy_items, return_index=True
        )

        self.user_ids = pa.concat_arrays([self._light_ids, self._heavy_ids])
        self.users = np.append(users, heavy_users[unique_idx])
        self.items = np.append(items, heavy_items[unique_idx])
        self.ratings, self.n_rows = (
            pa.concat_arrays(
                [
                    flatten(name, histories),
                    flatten(f"heavy_{name}", histories, targets).take(unique_idx),
                ]
            )
            for name in ("rating", "n_rows")
        )
        target_entries = np.flatnonzero(np.isin(items, self._asked))
        parent_idx, self._seconds = self._cells_of(users[target_entries])
        self._firsts = target_entries[parent_idx]
        self.light_pairs = self.pair(items[self._firsts], items[self._seconds])

    def pair(self, items: np.ndarray, neighbors: np.ndarray) -> np.ndarray:
        """Encode ordered item pairs as integer keys."""
        return items * len(self.item_ids) + neighbors

    def split(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode pair keys into their first and second item indices."""
        return np.divmod(pairs, len(self.item_ids))

    def neighbors(
        self, user_ids: pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the target row, entry index and pair key for every rating by each target's user.

        For heavy users, only items that share a light rater with the target item are included.
        """
        users = _lookup_indices(user_ids, self.user_ids)
        light_rows = np.flatnonzero((users >= 0) & (users < len(self._light_ids)))
        parent_idx, entries = self._cells_of(users[light_rows])
        matches = [(light_rows[parent_idx], entries)]
        for user in np.unique(users[users >= len(self._light_ids)]):
            rows = np.flatnonzero(users == user)
            entry_by_item = self._cell_of_item(user)
            row_by_item = self._by_item(self._asked[rows], rows)
            items, neighbors = self.split(
                _sorted_unique(
                    self.light_pairs[row_by_item[self.items[self._firsts]] >= 0]
                )
            )
            is_rated = entry_by_item[neighbors] >= 0
            matches.append(
                (row_by_item[items[is_rated]], entry_by_item[neighbors[is_rated]])
            )
        rows, entries = np.concatenate(matches, axis=1)
        return rows, entries, self.pair(self._asked[rows], self.items[entries])

    def wanted_pairs(self, user_ids: pa.ChunkedArray) -> np.ndarray:
        """Return the sorted, distinct pair keys from ``neighbors``, excluding self-pairs."""
        pairs = _sorted_unique(self.neighbors(user_ids)[2])
        return pairs[np.not_equal(*self.split(pairs))]

    def pairs_in_id_order(self) -> np.ndarray:
        """Return the sorted, distinct keys of pairs that have a light co-rater and the smaller item id first."""
        return _sorted_unique(
            self.light_pairs[self.items[self._firsts] < self.items[self._seconds]]
        )

    def co_rated(
        self, pairs: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (pair index, first entry, second entry) for the co-raters of the sorted ``pairs``."""
        positions = np.searchsorted(pairs, self.light_pairs)
        matches = np.flatnonzero(np.append(pairs, -1)[positions] == self.light_pairs)
        yield positions[matches], self._firsts[matches], self._seconds[matches]
        pair_items = np.array(self.split(pairs))
        for user in range(len(self._light_ids), len(self.user_ids)):
            first_entries, second_entries = self._cell_of_item(user)[pair_items]
            matches = np.flatnonzero((first_entries >= 0) & (second_entries >= 0))
            yield matches, first_entries[matches], second_entries[matches]

    def sums(self, pairs: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the co-rating sums of the sorted ``pairs`` over all their co-raters."""
        ratings = self.ratings.cast(pa.float64()).to_numpy()
        totals = np.zeros((len(SUM_COLUMNS), len(pairs)))
        for positions, first_entries, second_entries in self.co_rated(pairs):
            totals += sums_by_index(
                positions, len(pairs), ratings[first_entries], ratings[second_entries]
            )
        return dict(zip(SUM_COLUMNS, totals), n=totals[0].astype(np.int64))

    def like_minded(
        self, targets: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Find the other raters of each target's item who correlate positively with the target's user.

        Yields batches of (target row, the rater's entry for the row's ``target_id``, correlation), skipping raters
        with no such entry. To avoid duplicates, a row whose item is not its ``target_id`` also skips raters who share
        an earlier item (other than ``passed_over``) with its user, since that item's row already covers them.
        """
        users = _lookup_indices(targets["user_id"], self.user_ids)
        target_items, skipped = (
            _lookup_indices(targets[name], self.item_ids)
            for name in ("target_id", "passed_over")
        )
        ratings = self.ratings.cast(pa.float64()).to_numpy()
        keys = self.items * len(self.user_ids) + self.users
        by_item = np.argsort(keys)
        by_pair = np.argsort(self.light_pairs)
        keys = np.append(keys[by_item], np.iinfo(np.int64).max)
        rater_starts, n_raters = _find_runs(self.items[by_item], self._asked)
        rater_positions = np.argsort(by_item)[self._firsts[by_pair]]
        rater_ratings = ratings[self._seconds[by_pair]]

        entry_rows, entries = self._cells_of(users)
        rated = self.items[entries]
        join_items = self._asked[entry_rows]
        shared_starts, n_shared = _find_runs(
            self.light_pairs[by_pair], self.pair(join_items, rated)
        )
        is_earlier = (
            (join_items != target_items[entry_rows])
            & (rated < join_items)
            & (rated != skipped[entry_rows])
        )
        batch_ids = (
            np.cumsum(n_raters + np.bincount(entry_rows, n_shared, len(users)))
            // _CO_RATING_BATCH_SIZE
        )
        for rows in np.split(
            np.arange(len(users)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            # Allocate one aggregation slot for each row in the batch and each rater of its item.
            slot_rows, slot_raters = expand_ranges(rater_starts[rows], n_raters[rows])
            offsets = np.cumsum(n_raters[rows]) - n_raters[rows] - rater_starts[rows]
            batch = slice(*np.searchsorted(entry_rows, [rows[0], rows[-1] + 1]))
            parent_idx, shared_idx = expand_ranges(
                shared_starts[batch], n_shared[batch]
            )
            slots = (
                offsets[entry_rows[batch] - rows[0]][parent_idx]
                + rater_positions[shared_idx]
            )
            is_valid = np.bincount(slots, minlength=len(slot_rows)) > 1
            is_valid[slots[is_earlier[batch][parent_idx]]] = False
            mask = is_valid[slots]
            valid_rows = rows[slot_rows[is_valid]]
            raters = self.users[by_item[slot_raters[is_valid]]]
            x = ratings[entries[batch]][parent_idx[mask]]
            y = rater_ratings[shared_idx[mask]]
            weights = positive_pearson(
                sums_by_index(
                    np.cumsum(is_valid)[slots[mask]] - 1, len(valid_rows), x, y
                )
            )
            similar = np.flatnonzero((weights > 0) & (raters != users[valid_rows]))
            lookup_keys = (
                target_items[valid_rows[similar]] * len(self.user_ids) + raters[similar]
            )
            positions = np.searchsorted(keys, lookup_keys)
            has_rated = keys[positions] == lookup_keys
            yield valid_rows[similar[has_rated]], by_item[
                positions[has_rated]
            ], weights[similar[has_rated]]

    def _cells_of(self, users: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (position in ``users``, entry index) for every rating by the given light users."""
        return expand_ranges(self._starts[users], np.diff(self._starts)[users])

    def _cell_of_item(self, user: int) -> np.ndarray:
        entries = np.arange(*np.searchsorted(self.users, [user, user + 1]))
        return self._by_item(self.items[entries], entries)

    def _by_item(self, items: np.ndarray, values: np.ndarray) -> np.ndarray:
        lookup = np.full(len(self.item_ids), -1)
        lookup[items] = values
        return lookup


def _lookup_indices(ids: pa.Array | pa.ChunkedArray, known_ids: pa.Array) -> np.ndarray:
    return pc.index_in(ids, known_ids).fill_null(-1).to_numpy().astype(np.int64)


def _find_runs(
    sorted_values: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each value's run in a sorted array."""
    starts = np.searchsorted(sorted_values, values)
    return starts, np.searchsorted(sorted_values, values, "right") - starts


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Explode integer ranges into parallel arrays of range index and value."""
    range_idx = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts + lengths - np.cumsum(lengths))[range_idx],
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.diff(sorted_values, prepend=-1) > 0]
