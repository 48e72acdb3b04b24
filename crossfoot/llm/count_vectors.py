"""Set similarity search within one partition, using an R-tree of count vectors.

Shingles are hashed into groups, and each set is represented by a vector of its size and per-group
counts. The sum of the element-wise minimum counts is an upper bound on the overlap of two sets; for
a set and a bounding box, the same bound uses the box's upper corner. Only candidate pairs that pass
this filter are verified with exact Jaccard similarity.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from crossfoot.llm.arrays import from_list_array, offsets_to_parent_indices
from crossfoot.llm.rtree import RTree

EDGE_SCHEMA = "one long, other long"
SCORED_EDGE_SCHEMA = "set_id long, other_set_id long, similarity double"

_QUERY_BATCH_SIZE = 16


class SearchPartition:
    """A partition of sets, each an index entry (``indexed``), a query (``searching``) or both."""

    def __init__(self, sets: pa.Table, percent: int, groups: int) -> None:
        self._sets = sets.sort_by(
            [("indexed", "descending"), ("n_shingles", "ascending")]
        )
        self._percent = percent
        shingles, offsets = from_list_array(self._sets["shared"])
        self._shingles = np.split(shingles, offsets[1:-1])
        self._sizes = self._sets["n_shingles"].to_numpy()
        bin_indices = offsets_to_parent_indices(offsets) * groups + shingles % groups
        counts = np.bincount(bin_indices, minlength=len(sets) * groups).reshape(
            -1, groups
        )
        self._points = np.column_stack([self._sizes, counts]).astype(np.int32)

    def all_links(self) -> pa.Table:
        """Return all pairs that meet the similarity threshold, in ``SCORED_EDGE_SCHEMA``."""
        set_ids = self._sets["set_id"].to_pylist()
        edges = [
            (*sorted((set_ids[query], set_ids[candidate])), similarity)
            for query, candidates in self._survivors()
            for candidate in candidates.tolist()
            if (similarity := self._similarity_if_linked(query, candidate))
        ]
        fields = {
            "set_id": pa.int64(),
            "other_set_id": pa.int64(),
            "similarity": pa.float64(),
        }
        return pa.Table.from_struct_array(pa.array(edges, pa.struct(fields)))

    def merged_components(self) -> pa.Table:
        """Map each merged ``component`` to the smallest it connects to locally (``EDGE_SCHEMA``).

        Pairs that are already connected skip verification, so a cluster of near-duplicates needs
        about one comparison per member.
        """
        initial_labels = self._sets["component"].to_numpy()
        labels = initial_labels.copy()
        for query, candidates in self._survivors():
            while len(candidates := candidates[labels[candidates] != labels[query]]):
                candidate = candidates[0]
                candidates = candidates[1:]
                if self._similarity_if_linked(query, candidate):
                    min_label, max_label = sorted((labels[query], labels[candidate]))
                    labels[labels == max_label] = min_label
        is_merged = labels != initial_labels
        return pa.table({"one": initial_labels[is_merged], "other": labels[is_merged]})

    def _survivors(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query set with its candidates: earlier indexed sets that pass the bound."""
        tree = RTree(self._points[self._sets["indexed"].to_numpy()])
        query_indices = np.flatnonzero(self._sets["searching"].to_numpy())
        for start in range(0, len(query_indices), _QUERY_BATCH_SIZE):
            batch = query_indices[start : start + _QUERY_BATCH_SIZE]
            batch_positions, candidates = tree.search(
                self._points[batch], self._may_link
            )
            for position, query in enumerate(batch.tolist()):
                yield query, candidates[
                    (batch_positions == position) & (candidates < query)
                ]

    def _may_link(
        self, points: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        minima = np.minimum(points, high)
        max_overlap = np.minimum(minima[:, 1:].sum(axis=1), minima[:, 0])
        min_union = points[:, 0] + np.maximum(low[:, 0] - max_overlap, 0)
        return 100 * max_overlap >= self._percent * min_union

    def _similarity_if_linked(self, left: int, right: int) -> float | None:
        intersection = np.intersect1d(
            self._shingles[left], self._shingles[right], assume_unique=True
        )
        union_size = int(self._sizes[left] + self._sizes[right]) - len(intersection)
        return (
            len(intersection) / union_size
            if 100 * len(intersection) >= self._percent * union_size
            else None
        )
