"""Spatiotemporal proximity search within one task, without an all-pairs comparison.

The points of a hot bucket are sorted by party and then along a space-filling curve, and recursively bisected into
bounding boxes. A box is only expanded if its party has no match yet, or if it could still contain the nearest point.
Points and queries are rows of x, y and z in metres, a timestamp, and the party index.
"""

import numpy as np

_SPACE, _TIME, _PARTY = slice(0, 3), 3, 4
_Z_ORDER_BITS = 15
_VISITS_PER_BATCH = 2**15


class BoundingBoxTree:
    """A bounding volume hierarchy over aligned runs of 1, 2, 4, ... points."""

    def __init__(self, points: np.ndarray):
        self._points = points[
            np.lexsort((_z_order_index(points[:, :_PARTY]), points[:, _PARTY]))
        ]
        self.n_parties = int(self._points[-1, _PARTY]) + 1
        self._lows, self._highs = [self._points], [self._points]
        while len(self._lows[-1]) > 1:
            pair_starts = np.arange(0, len(self._lows[-1]), 2)
            self._lows.append(np.minimum.reduceat(self._lows[-1], pair_starts))
            self._highs.append(np.maximum.reduceat(self._highs[-1], pair_starts))

    def distances(
        self, queries: np.ndarray, reach: float, interval: float
    ) -> np.ndarray:
        """For each query and other party, return the distance to a point within ``reach`` and ``interval``, or infinity.

        The distance is only guaranteed to be the party's minimum when no other party is closer.
        """
        party_distances = np.full((len(queries), self.n_parties), np.inf)
        min_distances = np.full(len(queries), np.inf)
        stack = [
            (len(self._lows) - 1, np.arange(len(queries)), np.zeros(len(queries), int))
        ]
        while stack:
            level, query_idx, box_idx = stack.pop()
            query = queries[query_idx]
            first_point = self._points[box_idx << level]
            low = self._lows[level][box_idx]
            high = self._highs[level][box_idx]
            party = first_point[:, _PARTY].astype(int)
            is_other_party = first_point[:, _PARTY] != query[:, _PARTY]

            distance = _distance(query, first_point, reach, interval)
            np.minimum.at(
                party_distances,
                (query_idx[is_other_party], party[is_other_party]),
                distance[is_other_party],
            )
            np.minimum.at(
                min_distances, query_idx[is_other_party], distance[is_other_party]
            )

            lower_bound = _distance(query, query.clip(low, high), reach, interval)
            best = party_distances[query_idx, party]
            can_improve = (
                is_other_party
                & (lower_bound < best)
                & ((best == np.inf) | (lower_bound <= min_distances[query_idx]))
            )
            should_expand = (lower_bound < np.inf) & (
                can_improve | (low[:, _PARTY] < high[:, _PARTY])
            )
            if level:
                query_idx = query_idx[should_expand].repeat(2)
                box_idx = (2 * box_idx[should_expand, None] + [0, 1]).ravel()
                children = np.flatnonzero(box_idx < len(self._lows[level - 1]))
                for start in range(0, len(children), _VISITS_PER_BATCH):
                    batch = children[start : start + _VISITS_PER_BATCH]
                    stack.append((level - 1, query_idx[batch], box_idx[batch]))
        return party_distances


def _distance(
    a: np.ndarray, b: np.ndarray, reach: float, interval: float
) -> np.ndarray:
    """Return row-wise Euclidean distances, or infinity beyond ``reach`` in space or ``interval`` in time."""
    metres = np.linalg.norm(a[:, _SPACE] - b[:, _SPACE], axis=1)
    return np.where(
        (metres <= reach) & (np.abs(a[:, _TIME] - b[:, _TIME]) <= interval),
        metres,
        np.inf,
    )


def _z_order_index(points: np.ndarray) -> np.ndarray:
    """Compute each point's Z-order (Morton) index from its rank on each axis."""
    ranks = [
        (np.searchsorted(np.sort(axis), axis) << _Z_ORDER_BITS) // len(axis)
        for axis in points.T
    ]
    z_index = np.zeros(len(points), np.int64)
    for bit in reversed(range(_Z_ORDER_BITS)):
        for rank in ranks:
            z_index = z_index << 1 | rank >> bit & 1
    return z_index
