"""Top-k maximum inner product search between one task's queries and one block of items.

Items are grouped into bounding balls. A ball's centre and radius give an upper bound on its items' scores, so
each query can prune the balls that cannot improve its current top k.
"""

import math
from typing import NamedTuple

import numpy as np

# Padding on every bound, relative to the maximum possible score, to absorb floating-point error in bounds and scores.
_BOUND_TOLERANCE = 1e-6

# Along any direction, a ball's top-scoring item tends to lie this fraction of the radius from the centre.
_PROBE_RADIUS_FACTOR = 0.4


class BallIndex(NamedTuple):
    """The centre, radius and maximum vector norm (``lengths``) of each group of vectors."""

    centres: np.ndarray
    radii: np.ndarray
    lengths: np.ndarray


class Spread(NamedTuple):
    """The mean of a set of vectors, their principal ``axes`` as columns, and the standard deviation along each."""

    centre: np.ndarray
    axes: np.ndarray
    widths: np.ndarray

    @classmethod
    def from_gram(cls, gram: np.ndarray) -> "Spread":
        """Build from the Gram matrix ``X'X``, where each row of X is a vector with a 1 appended."""
        centre = gram[-1, :-1] / gram[-1, -1]
        second_moments = gram[:-1, :-1] / gram[-1, -1]
        variances, axes = np.linalg.eigh(second_moments - np.outer(centre, centre))
        return cls(
            centre,
            axes,
            np.sqrt(
                np.maximum(
                    variances, _BOUND_TOLERANCE**2 * np.trace(second_moments) or 1.0
                )
            ),
        )

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's Mahalanobis distance from the centre."""
        return np.linalg.norm((vectors - self.centre) @ self.axes / self.widths, axis=1)

    def ceilings(self, queries: np.ndarray, distance: float) -> np.ndarray:
        """Return each query's score upper bound over all vectors within the given Mahalanobis distance."""
        max_offset = distance * np.linalg.norm(
            queries @ self.axes * self.widths, axis=1
        )
        max_norm = np.linalg.norm(self.centre) + distance * self.widths.max()
        return (
            queries @ self.centre
            + max_offset
            + _BOUND_TOLERANCE * max_norm * np.linalg.norm(queries, axis=1)
        )


def partition_vectors(vectors: np.ndarray, group_size: int) -> list[np.ndarray]:
    """Repeatedly bisect vectors along their principal axis into groups of at most ``group_size`` sorted row indices."""
    stack, groups = [np.arange(len(vectors))], []
    while stack:
        rows = stack.pop()
        if len(rows) <= group_size:
            groups.append(np.sort(rows))
            continue
        centred = vectors[rows] - vectors[rows].mean(axis=0)
        principal_axis = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1]
        stack.extend(
            np.array_split(rows[np.argsort(centred @ principal_axis, kind="stable")], 2)
        )
    return groups


def build_ball_index(vectors: np.ndarray) -> tuple[list[np.ndarray], BallIndex]:
    """Partition n vectors into roughly sqrt(n) groups and return the groups with their bounding balls."""
    groups = partition_vectors(vectors, max(32, 2 * math.isqrt(len(vectors))))
    return groups, compute_bounding_balls(vectors, groups)


def compute_bounding_balls(vectors: np.ndarray, groups: list[np.ndarray]) -> BallIndex:
    """Compute the bounding ball of each group of row indices."""
    centres = np.array([vectors[rows].mean(axis=0) for rows in groups])
    radii = [
        np.linalg.norm(vectors[rows] - centre, axis=1).max()
        for rows, centre in zip(groups, centres)
    ]
    max_norms = [np.linalg.norm(vectors[rows], axis=1).max() for rows in groups]
    return BallIndex(centres, np.array(radii), np.array(max_norms))


def score_upper_bounds(
    queries: np.ndarray, balls: BallIndex, probes: int | None = None
) -> np.ndarray:
    """Return a score upper bound for each query and ball.

    If ``probes`` is set, each query keeps that many balls with the best estimated scores, and the rest get -inf.
    """
    norms = np.linalg.norm(queries, axis=1, keepdims=True)
    proj = (queries / np.where(norms > 0, norms, 1)) @ balls.centres.T
    radii = balls.radii
    max_norms = np.maximum(balls.lengths, np.finfo(float).tiny)
    # No item exceeds the ball's maximum norm, so an item's score bound falls with its distance from the
    # point of that norm in the query's direction. For unit vectors this is the tighter bound.
    squared_dist = max_norms**2 - 2 * max_norms * proj + (balls.centres**2).sum(axis=1)
    gap = np.maximum(np.sqrt(np.maximum(squared_dist, 0)) - radii, 0)
    bounds = norms * (
        np.minimum(proj + radii, max_norms - gap**2 / (2 * max_norms))
        + _BOUND_TOLERANCE * balls.lengths
    )
    if probes is not None and probes < len(radii):
        pruned_balls = np.argpartition(proj + _PROBE_RADIUS_FACTOR * radii, -probes)[
            :, :-probes
        ]
        np.put_along_axis(bounds, pruned_balls, -np.inf, axis=1)
    return bounds


class _TopKAccumulator:
    """Tracks each query's top ``k`` item rows and scores in descending score order, padded with -inf scores."""

    def __init__(self, n_queries: int, k: int, scale: float | None):
        self.rows = np.zeros((n_queries, k), dtype=int)
        self.scores = np.full((n_queries, k), -np.inf)
        self._k, self._scale = k, scale

    def offer(self, queries: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidates, given as three parallel arrays, into each query's top k."""
        updated, n_candidates = np.unique(queries, return_counts=True)
        queries = np.concatenate([queries, np.repeat(updated, self._k)])
        rows = np.concatenate([rows, self.rows[updated].ravel()])
        scores = np.concatenate([scores, self.scores[updated].ravel()])
        sort_keys = scores if self._scale is None else np.rint(scores * self._scale)
        counts = n_candidates + self._k
        top_idx = np.lexsort((rows, -sort_keys, queries))[
            (np.cumsum(counts) - counts)[:, None] + np.arange(self._k)
        ]
        self.rows[updated], self.scores[updated] = rows[top_idx], scores[top_idx]


def search_top_k(
    queries: np.ndarray,
    items: np.ndarray,
    index: tuple[list[np.ndarray], BallIndex],
    k: int,
    excluded: tuple[np.ndarray, np.ndarray],
    min_scores: np.ndarray,
    scale: float | None = None,
    probes: int | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` item rows and scores in descending score order, padded with -inf scores.

    ``excluded`` lists (query row, item row) pairs to skip. Items scoring below a query's entry in ``min_scores``
    may be pruned. If ``scale`` is set, scores are rounded to multiples of ``1 / scale`` for comparison. Ties are
    broken by the lowest item row.
    """
    groups, balls = index
    item_ball, item_offset = np.empty((2, len(items)), dtype=int)
    for ball, members in enumerate(groups):
        item_ball[members], item_offset[members] = ball, np.arange(len(members))
    excluded_queries = excluded[0]
    excluded_balls = item_ball[excluded[1]]
    excluded_offsets = item_offset[excluded[1]]
    top_k = _TopKAccumulator(len(queries), k, scale)
    tolerance = _BOUND_TOLERANCE * np.linalg.norm(
        queries, axis=1
    ) * balls.lengths.max() + (1 / scale if scale else 0)

    def scan_ball(ball: int, query_mask: np.ndarray, thresholds: np.ndarray) -> None:
        members = groups[ball]
        rows = np.flatnonzero(query_mask)
        approx_scores = queries[rows] @ items[members].T
        thresholds = thresholds[rows]
        in_scan = (excluded_balls == ball) & query_mask[excluded_queries]
        approx_scores[
            np.searchsorted(rows, excluded_queries[in_scan]), excluded_offsets[in_scan]
        ] = -np.inf
        if len(members) > k:
            is_unset = np.isneginf(thresholds)
            thresholds[is_unset] = (
                np.partition(approx_scores[is_unset], -k)[:, -k]
                - tolerance[rows[is_unset]]
            )
        query_idx, member_idx = np.nonzero(
            approx_scores >= np.nan_to_num(thresholds)[:, None]
        )
        # Matrix multiplication can score identical vectors slightly differently. Sum in a fixed order so they tie.
        scores = sum((queries[rows[query_idx]] * items[members[member_idx]]).T)
        top_k.offer(rows[query_idx], members[member_idx], scores)

    bounds = score_upper_bounds(queries, balls, probes)
    initial_ball = (queries @ balls.centres.T).argmax(axis=1)
    for ball in np.unique(initial_ball):
        scan_ball(ball, initial_ball == ball, min_scores - tolerance)
    for ball in np.argsort(-bounds.sum(axis=0)):
        thresholds = np.maximum(top_k.scores[:, -1], min_scores) - tolerance
        query_mask = (initial_ball != ball) & (bounds[:, ball] >= thresholds)
        if query_mask.any():
            scan_ball(ball, query_mask, thresholds)
    return top_k.rows, top_k.scores
