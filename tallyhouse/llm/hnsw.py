"""A hierarchical navigable small-world (HNSW) graph over one shard of unit vectors (Malkov and Yashunin, 2018).

Vectors must be in random order, because each layer contains a prefix of them. Insertions and searches
are vectorized over blocks of vectors.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

BLOCK_SIZE = 256

# A new node gets _DEGREE edges, and later insertions can add up to _MAX_NEIGHBOURS in total. -1 marks an empty slot.
_DEGREE = 16
_MAX_NEIGHBOURS = 2 * _DEGREE
_BUILD_BEAM, _DESCENT_BEAM = 48, 4
_COSINE_QUANTIZATION_STEPS = 1 << 24
_NO_NODE = np.int64(1 << 62)


class HnswGraph:
    """HNSW index that traverses the graph in single precision and verifies matches in double precision."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors, self.layers = vectors, layers
        self._rough = vectors.astype(np.float32)

    @classmethod
    def build(cls, vectors: np.ndarray) -> HnswGraph:
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] >= 2 * _DEGREE:
            layer_sizes.append(layer_sizes[-1] // _DEGREE)
        graph = cls(
            vectors,
            [np.full((size, _MAX_NEIGHBOURS), -1, np.int32) for size in layer_sizes],
        )
        for start in range(0, len(vectors), BLOCK_SIZE):
            graph._insert(np.arange(start, min(start + BLOCK_SIZE, len(vectors))))
        return graph

    @classmethod
    def restore(cls, vectors: np.ndarray, edges: Sequence[np.ndarray]) -> HnswGraph:
        """Rebuild a graph from the per-node adjacency lists returned by ``edges_of``."""
        offsets = range(0, len(edges[0]), _MAX_NEIGHBOURS)
        return cls(
            vectors,
            [
                np.stack(
                    [row[i : i + _MAX_NEIGHBOURS] for row in edges if len(row) > i]
                )
                for i in offsets
            ],
        )

    def edges_of(self, node: int) -> np.ndarray:
        """Return the node's adjacency lists concatenated across its layers, bottom layer first."""
        return np.concatenate(
            [layer[node] for layer in self.layers if node < len(layer)]
        )

    def within(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        min_cosine: float,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a range search for nodes with a cosine similarity of at least ``min_cosine`` to each query.

        Returns the matched nodes and a (queries, nodes) boolean match matrix. ``query_ids`` gives each
        query's own node id, so that self-matches are excluded.

        Beam search finds the initial matches. Edges are then followed in both directions for as long as
        they lead to more matches, so ``beam_width`` does not limit the number of results. A beam at least
        as wide as the graph makes the search exhaustive.
        """
        visited = np.zeros(len(self.vectors) + 1, bool)
        visited[-1] = True
        if beam_width >= len(self.vectors):
            frontier = np.arange(len(self.vectors))
        else:
            candidates, cosines = self._descend(
                queries.astype(np.float32), [beam_width]
            )[0]
            frontier = np.unique(
                candidates[
                    (cosines >= min_cosine - 1e-4) & (candidates != query_ids[:, None])
                ]
            )
        nodes = [np.zeros(0, int)]
        matches = [np.zeros((len(queries), 0), bool)]
        while len(frontier):
            visited[frontier] = True
            is_match = (queries @ self.vectors[frontier].T >= min_cosine) & (
                frontier != query_ids[:, None]
            )
            has_match = is_match.any(axis=0)
            nodes.append(frontier[has_match])
            matches.append(is_match[:, has_match])
            is_in_neighbour = np.isin(self.layers[0], nodes[-1], kind="table").any(
                axis=1
            )
            neighbours = np.union1d(
                self.layers[0][nodes[-1]], np.flatnonzero(is_in_neighbour)
            )
            frontier = neighbours[~visited[neighbours]]
        return np.concatenate(nodes), np.concatenate(matches, axis=1)

    def _descend(
        self, queries: np.ndarray, beam_widths: Sequence[int]
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Search the layers top-down, using each layer's results as entry points for the next.

        ``beam_widths`` and the returned results are ordered bottom layer first.
        """
        results = []
        entry_points = np.zeros((len(queries), 1), int)
        for level in reversed(range(len(self.layers))):
            beam_width = (
                beam_widths[level] if level < len(beam_widths) else _DESCENT_BEAM
            )
            results.insert(
                0, self._search(self.layers[level], queries, entry_points, beam_width)
            )
            entry_points = results[0][0]
        return results

    def _search(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, ...]:
        """Run a best-first search on one layer until each query's ``beam_width`` nearest candidates are expanded."""
        beams = np.full(
            (len(queries), max(beam_width, entry_points.shape[1])), _NO_NODE
        )
        beams[:, : entry_points.shape[1]] = np.sort(
            self._entries(queries, entry_points), axis=1
        )
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        np.put_along_axis(visited, entry_points + 1, True, axis=1)
        active = np.arange(len(queries))
        while len(active):
            candidates = beams[active]
            expand_idx = np.arange(len(active)), (candidates & 1).argmax(axis=1)
            candidates[expand_idx] -= 1
            neighbours = layer.take(_decode_node_ids(candidates[expand_idx]), axis=0)
            visited_idx = neighbours + (active * visited.shape[1] + 1)[:, None]
            neighbours |= -visited.take(visited_idx).view(np.int8)
            visited.ravel()[visited_idx] = True
            candidates = np.sort(
                np.hstack([candidates, self._entries(queries[active], neighbours)]),
                axis=1,
            )[:, :-_MAX_NEIGHBOURS]
            beams[active] = candidates
            active = active[np.bitwise_or.reduce(candidates, axis=1) & 1 == 1]
        return _decode_node_ids(beams), 1 - (beams >> 32) / _COSINE_QUANTIZATION_STEPS

    def _entries(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Pack beam entries into integers that sort by distance.

        From high bits to low, an entry holds the quantized distance, the node id plus one and an "unexpanded" flag.
        """
        distances = (
            (1 - self._cosines(queries, nodes)) * _COSINE_QUANTIZATION_STEPS
        ).astype(np.int64)
        return np.where(nodes >= 0, distances << 32 | (2 * nodes + 3), _NO_NODE)

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute each query's cosine similarity to its row of ``nodes``, in small chunks for CPU cache locality."""
        chunks = (slice(start, start + 32) for start in range(0, len(queries), 32))
        return np.concatenate(
            [
                np.matvec(
                    self._rough.take(nodes[chunk], axis=0, mode="clip"), queries[chunk]
                )
                for chunk in chunks
            ]
        )

    def _insert(self, nodes: np.ndarray) -> None:
        """Insert a block of nodes. They cannot reach each other in the graph yet, so they are compared directly."""
        layers = [layer for layer in self.layers if nodes[0] < len(layer)]
        for layer, (nearest, _) in zip(
            layers, self._descend(self._rough[nodes], [_BUILD_BEAM] * len(layers))
        ):
            new_ids = nodes[nodes < len(layer)]
            block_nearest = new_ids[
                np.argsort(-self._rough[new_ids] @ self._rough[new_ids].T, axis=1)[
                    :, : _DEGREE + 1
                ]
            ]
            candidates = np.hstack(
                [
                    np.where(nearest < new_ids[0], nearest, -1)[: len(new_ids)],
                    block_nearest,
                ]
            )
            layer[new_ids, :_DEGREE] = self._choose(
                new_ids,
                np.where(candidates == new_ids[:, None], -1, candidates),
                _DEGREE,
            )
            self._link_back(layer, new_ids)

    def _link_back(self, layer: np.ndarray, new_ids: np.ndarray) -> None:
        """Add reverse edges from the new nodes' neighbours, pruning any adjacency list that overflows."""
        sources = np.repeat(new_ids, _DEGREE)
        targets = layer[new_ids, :_DEGREE].ravel()
        missing = np.flatnonzero(
            (targets >= 0) & (layer[targets] != sources[:, None]).all(axis=1)
        )
        missing = missing[np.argsort(targets[missing], kind="stable")]
        nodes, group_starts, rows = np.unique(
            targets[missing], return_index=True, return_inverse=True
        )
        ranks = np.arange(len(missing)) - group_starts[rows]
        candidates = np.hstack(
            [layer[nodes], np.full((len(nodes), _DEGREE), -1, np.int32)]
        )
        candidates[rows, _MAX_NEIGHBOURS + ranks % _DEGREE] = sources[missing]
        candidates = -np.sort(-candidates, axis=1)
        has_overflow = candidates[:, _MAX_NEIGHBOURS] >= 0
        layer[nodes] = candidates[:, :_MAX_NEIGHBOURS]
        for start in range(0, has_overflow.sum(), BLOCK_SIZE):
            to_prune = np.flatnonzero(has_overflow)[start : start + BLOCK_SIZE]
            layer[nodes[to_prune]] = self._choose(
                nodes[to_prune], candidates[to_prune], _MAX_NEIGHBOURS
            )

    def _choose(
        self, nodes: np.ndarray, candidates: np.ndarray, n_neighbours: int
    ) -> np.ndarray:
        """Select ``n_neighbours`` per node using the HNSW neighbour selection heuristic.

        Prefers the nearest candidates that are not occluded by (closer to) an already selected neighbour,
        so that some edges lead out of dense clusters.
        """
        cosines = np.where(
            candidates >= 0, self._cosines(self._rough[nodes], candidates), -np.inf
        )
        nearest_first = np.argsort(-cosines, axis=1, kind="stable")
        candidates, cosines = (
            np.take_along_axis(values, nearest_first, axis=1)
            for values in (candidates, cosines)
        )
        vectors = self._rough.take(candidates, axis=0)
        occludes = vectors @ vectors.mT.copy() > cosines[:, None, :]
        is_pruned = candidates < 0
        for i in range(candidates.shape[1] - 1):
            is_pruned[:, i + 1 :] |= occludes[:, i, i + 1 :] & ~is_pruned[:, i, None]
        return np.take_along_axis(
            candidates,
            np.argsort(is_pruned, axis=1, kind="stable")[:, :n_neighbours],
            axis=1,
        )


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return ((entries & 0xFFFF_FFFF) >> 1) - 1
