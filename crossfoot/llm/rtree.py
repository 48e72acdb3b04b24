"""A static R-tree over points, with vectorised batch search."""

from collections.abc import Callable

import numpy as np

FAN_OUT = 8

# Takes queries and the lower and upper corners of one box each; returns which boxes may match.
BoxPredicate = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class RTree:
    """An R-tree bulk-loaded top-down by splitting each node's points along their widest axis.

    Node ``i`` of a level bounds the children starting at ``i * FAN_OUT`` in the next level. The
    leaf level holds the points themselves.
    """

    def __init__(self, points: np.ndarray) -> None:
        self._order = _compute_packing_order(points, np.arange(len(points)))
        low = high = points[self._order]
        self._levels = [(low, high)]
        while len(low) > FAN_OUT:
            starts = np.arange(0, len(low), FAN_OUT)
            low = np.minimum.reduceat(low, starts)
            high = np.maximum.reduceat(high, starts)
            self._levels.insert(0, (low, high))

    def search(
        self, queries: np.ndarray, may_match: BoxPredicate
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and point indices of pairs that satisfy ``may_match``, in query order."""
        query_indices = np.arange(len(queries))
        nodes = np.zeros(len(queries), np.intp)
        for low, high in self._levels:
            children = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            in_bounds = children < len(low)
            query_indices = np.repeat(query_indices, FAN_OUT)[in_bounds]
            nodes = children[in_bounds]
            is_candidate = may_match(queries[query_indices], low[nodes], high[nodes])
            query_indices = query_indices[is_candidate]
            nodes = nodes[is_candidate]
        return query_indices, self._order[nodes]


def _compute_packing_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    if len(indices) <= FAN_OUT:
        return indices
    points_per_child = FAN_OUT
    while points_per_child * FAN_OUT < len(indices):
        points_per_child *= FAN_OUT
    split_axis = np.ptp(points[indices], axis=0).argmax()
    sorted_indices = indices[np.argsort(points[indices, split_axis], kind="stable")]
    children = np.split(
        sorted_indices, range(points_per_child, len(indices), points_per_child)
    )
    return np.concatenate([_compute_packing_order(points, child) for child in children])
