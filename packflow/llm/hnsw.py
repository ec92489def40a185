"""A hierarchical navigable small world (HNSW) index over the unit vectors of one shard.

Follows Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using
Hierarchical Navigable Small World graphs" (2018), but vectorises each step over a batch of queries
or insertions. Nodes are numbered from the highest level down, so every layer holds a prefix of the
nodes and node 0 is the entry point. Unused neighbour slots are padded with self-loops.
"""

from collections.abc import Iterator

import numpy as np

_BATCH_SIZE = 512
_CACHED_BYTES = 1 << 18
_EMPTY_SLOT = np.iinfo(np.int64).max


class SmallWorld:
    """HNSW graph. ``layers[level][node]`` lists a node's neighbours; level 0 holds every node."""

    def __init__(self, unit_vectors: np.ndarray, layers: list[np.ndarray]):
        self.units, self.layers = unit_vectors, layers

    @classmethod
    def build(cls, unit_vectors: np.ndarray, degree: int, beam: int) -> "SmallWorld":
        """Build an index from vectors that are already in random order.

        Each layer holds 1 / ``degree`` of the nodes in the layer below.
        """
        sizes = [len(unit_vectors)]
        while sizes[-1] > degree:
            sizes.append(-(-sizes[-1] // degree))
        widths = [2 * degree] + [degree] * (len(sizes) - 1)
        node_ids = np.arange(len(unit_vectors), dtype=np.int32)[:, None]
        graph = cls(
            unit_vectors,
            [np.repeat(node_ids[:n], width, axis=1) for n, width in zip(sizes, widths)],
        )
        num_inserted = 1
        while num_inserted < len(unit_vectors):
            level = sum(size > num_inserted for size in sizes) - 1
            stop = min(
                num_inserted + min(num_inserted // 2 + 1, _BATCH_SIZE), sizes[level]
            )
            graph._insert(np.arange(num_inserted, stop), level, max(beam, 2 * degree))
            num_inserted = stop
        # Pruning can leave a node with no incoming edges, so add a ring to keep all nodes reachable.
        graph.layers[0] = np.hstack([graph.layers[0], np.roll(node_ids, 1)])
        return graph

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``beam`` nodes found per query and their cosine similarities, best first."""
        return self._search_layer(0, queries, self._descend(queries, 0), beam)

    def within(
        self, queries: np.ndarray, threshold: float, beam: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run a range search, yielding each batch's matching query indices and matched nodes.

        A match has a cosine similarity of at least ``threshold``. A dense cluster can exceed any
        beam width, so the search expands from matched nodes along incoming and outgoing edges until
        it finds no more matches.
        """
        adjacency = self.layers[0]
        for start in range(0, len(queries), _BATCH_SIZE):
            nodes, cosines = self.search(queries[start : start + _BATCH_SIZE], beam)
            query_ids = start + np.flatnonzero(cosines[:, 0] >= threshold)
            visited, matched = np.zeros((2, len(adjacency)), bool)
            frontier = np.unique(nodes[cosines >= threshold])
            while len(frontier):
                visited[frontier] = matched[frontier] = True
                is_neighbour = matched[adjacency].any(axis=1)
                is_neighbour[adjacency[frontier]] = True
                candidates = np.flatnonzero(is_neighbour & ~visited)
                visited[candidates] = True
                frontier = candidates[
                    (self.units[candidates] @ queries[query_ids].T).max(axis=1)
                    >= threshold
                ]
            yield query_ids, np.flatnonzero(matched)

    def _descend(self, queries: np.ndarray, level: int) -> np.ndarray:
        entry_points = np.zeros(len(queries), np.int64)
        for upper_level in range(len(self.layers) - 1, level, -1):
            entry_points = self._search_layer(upper_level, queries, entry_points, 1)[0][
                :, 0
            ]
        return entry_points

    def _search_layer(
        self, level: int, queries: np.ndarray, entry_points: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Beam-search one layer, expanding each query's best unexpanded node until none remain.

        Each beam entry packs the distance, node id and an "expanded" flag (the lowest bit) into one
        sortable integer.
        """
        adjacency = self.layers[level]
        active = np.arange(len(queries))
        visited = np.zeros((len(queries), len(adjacency)), bool).ravel()
        beams = np.full((len(queries), beam), _EMPTY_SLOT)
        neighbours = entry_points[:, None]
        while len(active):
            active_beams = beams[active]
            distances = 2 - self._cosines(queries[active], neighbours)
            candidates = (
                distances.view(np.int32).astype(np.int64) << 32 | neighbours << 1
            )
            # Beams only improve, so a candidate rejected now need not be marked as visited.
            accepted = np.flatnonzero(candidates < active_beams[:, -1:])
            visited_idx = active[accepted // neighbours.shape[1]] * len(
                adjacency
            ) + neighbours.take(accepted)
            candidates.put(accepted[visited[visited_idx]], _EMPTY_SLOT)
            visited[visited_idx] = True
            beams[active] = best = np.sort(np.hstack([active_beams, candidates]))[
                :, :beam
            ]
            next_slot = (best & 1).argmin(axis=1)
            has_unexpanded = beams[active, next_slot] & 1 == 0
            active = active[has_unexpanded]
            next_slot = next_slot[has_unexpanded]
            beams[active, next_slot] |= 1
            neighbours = adjacency.take(
                (beams[active, next_slot] & 0xFFFFFFFF) >> 1, axis=0
            )
        is_empty = beams == _EMPTY_SLOT
        cosines = 2 - (beams >> 32).astype(np.int32).view(np.float32)
        return np.where(is_empty, 0, (beams & 0xFFFFFFFF) >> 1), np.where(
            is_empty, -np.inf, cosines
        )

    def _gathered(self, nodes: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield row slices of ``nodes`` and their vectors, in chunks that fit in the CPU cache."""
        chunk_size = _CACHED_BYTES // (nodes.shape[1] * self.units[0].nbytes) + 1
        for start in range(0, len(nodes), chunk_size):
            chunk = slice(start, start + chunk_size)
            yield chunk, self.units.take(nodes[chunk], axis=0)

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute the cosine similarities between each query and its row of ``nodes``."""
        cosines = [
            vectors @ queries[chunk, :, None]
            for chunk, vectors in self._gathered(nodes)
        ]
        return np.concatenate(cosines)[:, :, 0]

    def _insert(self, nodes: np.ndarray, top_level: int, beam: int) -> None:
        vectors = self.units[nodes]
        entry_points = self._descend(vectors, top_level)
        # Nodes in the same batch are not yet reachable in the graph, so compare them directly.
        pairwise_cosines = vectors @ vectors.T
        np.fill_diagonal(pairwise_cosines, -np.inf)
        for level in range(top_level, -1, -1):
            candidates, cosines = self._search_layer(level, vectors, entry_points, beam)
            entry_points = candidates[:, 0]
            candidates = np.hstack(
                [candidates, np.broadcast_to(nodes, pairwise_cosines.shape)]
            )
            self._choose(
                level, nodes, candidates, np.hstack([cosines, pairwise_cosines]), beam
            )
            self._link_back(level, nodes)

    def _link_back(self, level: int, nodes: np.ndarray) -> None:
        """Add reverse edges from the top half of each new node's neighbours, subject to pruning."""
        adjacency = self.layers[level]
        half = adjacency.shape[1] // 2
        sources = np.repeat(nodes, half)
        targets = adjacency[nodes, :half].ravel()
        order = np.lexsort((np.tile(np.arange(half), len(nodes)), targets))
        sources, targets = sources[order], targets[order]
        unique_targets, offsets, rows = np.unique(
            targets, return_index=True, return_inverse=True
        )
        ranks = np.arange(len(targets)) - offsets[rows]
        reverse_edges = np.repeat(
            unique_targets[:, None], min(half, ranks.max() + 1), axis=1
        )
        reverse_edges[rows[ranks < half], ranks[ranks < half]] = sources[ranks < half]
        for start in range(0, len(unique_targets), _BATCH_SIZE):
            batch = unique_targets[start : start + _BATCH_SIZE]
            candidates = np.sort(
                np.hstack(
                    [adjacency[batch], reverse_edges[start : start + _BATCH_SIZE]]
                )
            )
            cosines = self._cosines(self.units[batch], candidates)
            cosines[
                (candidates == batch[:, None]) | (np.diff(candidates, prepend=-1) == 0)
            ] = -np.inf
            self._choose(level, batch, candidates, cosines, candidates.shape[1])

    def _choose(
        self,
        level: int,
        nodes: np.ndarray,
        candidates: np.ndarray,
        cosines: np.ndarray,
        beam: int,
    ) -> None:
        """Select neighbours with the HNSW heuristic, backfilling with the best pruned candidates."""
        order = np.argsort(-cosines)[:, :beam]
        candidates, cosines = (
            np.take_along_axis(array, order, axis=1) for array in (candidates, cosines)
        )
        pruned = self._shadowed(candidates, cosines)
        candidates = np.where(np.isinf(cosines), nodes[:, None], candidates)
        selected = np.argsort(pruned, kind="stable")[:, : self.layers[level].shape[1]]
        self.layers[level][nodes] = np.take_along_axis(candidates, selected, axis=1)

    def _shadowed(self, candidates: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Flag empty slots and candidates closer to a selected neighbour than to the row's node."""
        num_rows, width = candidates.shape
        is_closer = np.empty((width, width, num_rows), bool)
        for chunk, vectors in self._gathered(candidates):
            pairwise_cosines = vectors @ vectors.mT.copy()
            is_closer[:, :, chunk] = (
                pairwise_cosines > cosines[chunk, None, :]
            ).transpose(1, 2, 0)
        pruned = np.isinf(cosines).T.copy()
        for rank in range(width - 1):
            pruned[rank + 1 :] |= is_closer[rank, rank + 1 :] & ~pruned[rank]
        return pruned.T
