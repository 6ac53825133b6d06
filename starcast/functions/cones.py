"""Candidate item lists for queries clustered by direction into cones.

A query decomposes into components parallel and orthogonal to its cone's axis. The ratio of orthogonal to parallel
is the tangent of its angle to the axis, and each item has a score upper bound over all queries with a given tangent.
A candidate list has a threshold at each of a few tangents and contains the items whose bound meets any of them.
The bounds are linear in the tangent, so interpolating between the thresholds bounds the scores of all other items.
Cones and thresholds are fitted on samples, but the bound holds for any choice.
See Abuzaid et al., "To Index or Not to Index: Optimizing Exact Maximum Inner Product Search", ICDE 2019.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from starcast.functions.ball_search import partition_vectors

N_CONES = 64

# Approximate number of items that meet a single threshold, for each tier of candidate lists.
TIER_ROWS = (512, 4096)

# Tangents at which thresholds are set, as multiples of a cone's median tangent.
_ANGLE_STEPS = np.array([0, 0.7, 1.1, 1.5, 2.5])

# Padding on every bound, relative to the vector norms, to absorb floating-point error in bounds and scores.
_BOUND_TOLERANCE = 1e-6
_KMEANS_ITERATIONS = 5


class Cones(NamedTuple):
    """Query cones and their score thresholds.

    For each cone, ``axes`` holds its unit axis, ``origins`` the orthogonal component of its top items' mean, and
    ``tilts`` its median query tangent. ``bars`` holds the thresholds, indexed by tier, angle step and cone.
    """

    axes: np.ndarray
    origins: np.ndarray
    tilts: np.ndarray
    bars: np.ndarray

    @classmethod
    def fit(cls, queries: np.ndarray, items: np.ndarray, n_items: int) -> "Cones":
        """Fit cones on a sample of non-zero queries and a sample from a catalog of ``n_items`` items."""
        axes = _fit_cone_axes(queries)
        top_item_means = np.array(
            [items[np.argsort(items @ axis)[-32:]].mean(axis=0) for axis in axes]
        )
        origins = top_item_means - axes * (top_item_means * axes).sum(
            axis=1, keepdims=True
        )
        labels, proj, ortho = _project_onto_axes(queries, axes)
        tangents = np.linalg.norm(ortho, axis=1) / np.maximum(
            proj, _BOUND_TOLERANCE * np.linalg.norm(queries, axis=1)
        )
        medians = [
            np.median(tangents[labels == cone]) if cone in labels else 0.0
            for cone in range(len(axes))
        ]
        cones = cls(axes, origins, np.array(medians) + _BOUND_TOLERANCE, np.empty(0))
        quantiles = np.maximum(1 - np.array(TIER_ROWS) / n_items, 0)
        thresholds = [
            np.quantile(bounds, quantiles, axis=0) for bounds in cones._promises(items)
        ]
        return cones._replace(bars=np.stack(thresholds, axis=1))

    def listed(self, items: np.ndarray) -> np.ndarray:
        """Return a boolean mask of candidate list membership, indexed by tier, item and cone."""
        return np.any(
            [
                self.bars[:, [step]] <= bounds
                for step, bounds in enumerate(self._promises(items))
            ],
            axis=0,
        )

    def ceilings(self, queries: np.ndarray, tier: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's cone and its score upper bound for items outside that cone's candidate list.

        The bound is infinite if the query's angle to the axis is too large.
        """
        labels, proj, ortho = _project_onto_axes(queries, self.axes)
        steps = (
            np.linalg.norm(ortho, axis=1)
            / np.where(proj > 0, proj, 1)
            / self.tilts[labels]
        )
        weights = np.array(
            [
                np.interp(steps, _ANGLE_STEPS, basis)
                for basis in np.eye(len(_ANGLE_STEPS))
            ]
        )
        bounds = proj * (weights * self.bars[tier][:, labels]).sum(axis=0) + (
            ortho * self.origins[labels]
        ).sum(axis=1)
        return labels, np.where(
            (proj > 0) & (steps <= _ANGLE_STEPS[-1]), bounds, np.inf
        )

    def _promises(self, items: np.ndarray) -> Iterator[np.ndarray]:
        proj = items @ self.axes.T
        sq_norms = (items**2).sum(axis=1, keepdims=True) + (self.origins**2).sum(axis=1)
        margin = _BOUND_TOLERANCE * np.sqrt(sq_norms)
        ortho_dist = (
            np.sqrt(np.maximum(sq_norms - 2 * items @ self.origins.T - proj**2, 0))
            + margin
        )
        return (proj + margin + step * self.tilts * ortho_dist for step in _ANGLE_STEPS)


def _fit_cone_axes(queries: np.ndarray) -> np.ndarray:
    """Fit at most ``N_CONES`` unit axes with spherical k-means, initialized from a balanced partition."""
    directions = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    axes = directions[
        [rows[0] for rows in partition_vectors(directions, -(-len(queries) // N_CONES))]
    ]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(axes)
        np.add.at(sums, (directions @ axes.T).argmax(axis=1), directions)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=axes, where=norms > _BOUND_TOLERANCE)
    return axes


def _project_onto_axes(
    queries: np.ndarray, axes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's nearest axis index, its scalar projection onto that axis, and its orthogonal component."""
    labels = (queries @ axes.T).argmax(axis=1)
    proj = (queries * axes[labels]).sum(axis=1)
    return labels, proj, queries - proj[:, None] * axes[labels]
