"""A hierarchical navigable small-world (HNSW) index over one shard of unit vectors.

This follows Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using
Hierarchical Navigable Small World graphs" (2018), with queries and insertions batched and
vectorized in NumPy. The vectors are assumed to be in random order, so each layer is a prefix.
"""

from dataclasses import dataclass

import numpy as np

from txrisk.llm.batches import concat_ranges, run_starts

NO_NODE = -1

_INSERT_BATCH_SIZE = 256
_QUERY_BATCH_SIZE = 256


def compute_layer_sizes(num_nodes: int, links: int) -> list[int]:
    """Return the node count of each layer, bottom first, shrinking by a factor of ``links``."""
    sizes = [num_nodes]
    while sizes[-1] >= 2 * links:
        sizes.append(sizes[-1] // links)
    return sizes


def _best(k: int, similarities: np.ndarray, *others: np.ndarray) -> list[np.ndarray]:
    """Return each row's top ``k`` similarities and the matching entries of ``others``, unsorted."""
    num_rows, width = similarities.shape
    if width <= k:
        return [similarities, *others]
    indices = (
        np.argpartition(similarities, -k)[:, -k:] + width * np.arange(num_rows)[:, None]
    )
    return [array.take(indices) for array in (similarities, *others)]


@dataclass(frozen=True)
class SmallWorld:
    """An HNSW graph of unit vectors, with per-node neighbor lists for each layer, bottom first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, links: int, beam: int) -> "SmallWorld":
        """Build the graph with ``links`` initial and ``2 * links`` maximum neighbors per layer."""
        sizes = compute_layer_sizes(len(vectors), links)
        graph = cls(
            vectors, [np.full((size, 2 * links), NO_NODE, np.int32) for size in sizes]
        )
        start = 1
        for level, size in reversed(list(enumerate(sizes))):
            while start < size:
                end = min(2 * start, start + _INSERT_BATCH_SIZE, size)
                graph._insert(np.arange(start, end), level, links, beam)
                start = end
        return graph

    def search(
        self, queries: np.ndarray, beam: int, lowest: float
    ) -> tuple[np.ndarray, ...]:
        """Return query and node indices of beam results with cosine similarity >= ``lowest``."""
        pairs = [np.zeros((2, 0), np.int64)]
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[start : start + _QUERY_BATCH_SIZE]
            entries = self._descend(batch, to_level=0)
            similarities, nodes = self._search_layer(
                self.layers[0], batch, entries, beam
            )
            rows, cols = np.nonzero(similarities >= lowest)
            pairs.append(np.stack([start + rows, nodes[rows, cols]]))
        return tuple(np.concatenate(pairs, axis=1))

    def _similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        products = self.vectors.take(nodes, axis=0) @ queries[:, :, None]
        return np.where(nodes == NO_NODE, np.float32("-inf"), products[:, :, 0])

    def _descend(self, queries: np.ndarray, to_level: int) -> np.ndarray:
        """Find entry points for ``to_level`` by greedily searching the layers above it."""
        entries = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:to_level:-1]:
            _, entries = self._search_layer(layer, queries, entries, beam=1)
        return entries

    def _search_layer(
        self, layer: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search until each query's top ``beam`` nodes are all expanded."""
        pad = ((0, 0), (0, beam - entries.shape[1]))
        nodes = np.pad(entries, pad, constant_values=NO_NODE)
        similarities = np.pad(
            self._similarities(queries, entries), pad, constant_values=-np.inf
        )
        frontier = similarities.copy()
        active = np.arange(len(queries))
        # The last column is a placeholder for NO_NODE.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[active[:, None], entries] = True
        while len(active):
            best = frontier[active].argmax(axis=1)
            unfinished = frontier[active, best] > -np.inf
            active = active[unfinished]
            best = best[unfinished]
            frontier[active, best] = -np.inf
            neighbors = layer[nodes[active, best]]
            neighbors[visited[active[:, None], neighbors]] = NO_NODE
            visited[active[:, None], neighbors] = True
            scores = self._similarities(queries[active], neighbors)
            similarities[active], frontier[active], nodes[active] = _best(
                beam,
                np.hstack([similarities[active], scores]),
                np.hstack([frontier[active], scores]),
                np.hstack([nodes[active], neighbors]),
            )
        return similarities, nodes

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select neighbors using the HNSW diversity heuristic.

        Candidates closer to the node than to any already selected neighbor are preferred.
        """
        similarities = self._similarities(self.vectors[nodes], candidates)
        nearest_first = np.argsort(-similarities, axis=1, kind="stable")
        similarities = np.take_along_axis(similarities, nearest_first, axis=1)
        candidates = np.take_along_axis(candidates, nearest_first, axis=1)
        points = self.vectors.take(candidates, axis=0)
        dominates = points @ points.transpose(0, 2, 1) > similarities[:, None, :]
        pruned = candidates == NO_NODE
        for i in range(candidates.shape[1] - 1):
            pruned[:, i + 1 :] |= dominates[:, i, i + 1 :] & ~pruned[:, i, None]
        selected = np.argsort(pruned, axis=1, kind="stable")[:, :count]
        return np.take_along_axis(candidates, selected, axis=1)

    def _insert(self, new_nodes: np.ndarray, level: int, links: int, beam: int) -> None:
        queries = self.vectors[new_nodes]
        # Nodes in the same batch are not yet reachable in the graph, so compare them pairwise.
        scores = queries @ queries.T
        np.fill_diagonal(scores, -np.inf)
        peers = np.where(np.isinf(scores), NO_NODE, new_nodes)
        entries = self._descend(queries, to_level=level)
        for layer in self.layers[level::-1]:
            similarities, entries = self._search_layer(layer, queries, entries, beam)
            _, nearest = _best(
                beam, np.hstack([similarities, scores]), np.hstack([entries, peers])
            )
            neighbors = self._diverse(new_nodes, nearest, links)
            layer[new_nodes, : neighbors.shape[1]] = neighbors
            self._link_back(
                layer, np.repeat(new_nodes, neighbors.shape[1]), neighbors.ravel()
            )

    def _link_back(
        self, layer: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add reverse edges from targets to sources, pruning neighbor lists that overflow."""
        width = layer.shape[1]
        missing = (targets != NO_NODE) & (layer[targets] != sources[:, None]).all(
            axis=1
        )
        sources = sources[missing]
        targets = targets[missing]
        similarities = np.einsum(
            "ij,ij->i", self.vectors[sources], self.vectors[targets]
        )
        order = np.lexsort((-similarities, targets))
        sources, targets = sources[order], targets[order]
        starts = run_starts(targets)
        nodes = targets[starts]
        num_added = np.diff(starts, append=len(targets))
        degrees = (layer[nodes] != NO_NODE).sum(axis=1)

        rows = np.repeat(np.arange(len(nodes)), num_added)
        cols = concat_ranges(degrees, num_added)
        candidates = np.pad(
            layer[nodes], ((0, 0), (0, width // 2)), constant_values=NO_NODE
        )
        in_bounds = cols < candidates.shape[1]
        candidates[rows[in_bounds], cols[in_bounds]] = sources[in_bounds]
        layer[nodes] = candidates[:, :width]
        overflow_rows = np.flatnonzero(degrees + num_added > width)
        for start in range(0, len(overflow_rows), _INSERT_BATCH_SIZE):
            batch = overflow_rows[start : start + _INSERT_BATCH_SIZE]
            layer[nodes[batch]] = self._diverse(nodes[batch], candidates[batch], width)
