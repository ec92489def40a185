"""Task-local embedding shards: indexing, recall tuning, serialisation and similarity joins."""

import io
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from packflow.llm.hnsw import SmallWorld
from packflow.llm.links import LinkTally

# Graph search runs in single precision with a slightly lowered similarity threshold.
_TOLERANCE = 0.01
_TALLY_ROWS = 128


class Vectors:
    """Exact ``values``, stored as float32 when lossless, and float32 unit vectors (``units``)."""

    def __init__(self, values: np.ndarray):
        values = values.astype(np.float64)
        # Scale by a power of two to avoid overflow when squaring; cosine similarity is unaffected.
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        downcast = values.astype(np.float32)
        self.values = downcast if np.array_equal(downcast, values) else values
        self.norms = np.linalg.norm(values, axis=1)
        self.units = (values / self.norms[:, None]).astype(np.float32)

    def __len__(self) -> int:
        return len(self.values)

    def cosines(
        self,
        indices: np.ndarray | slice,
        other: "Vectors",
        other_indices: np.ndarray | slice,
    ) -> np.ndarray:
        """Return pairwise float64 cosine similarities for selected rows of ``self`` and ``other``."""
        dot_products = np.matmul(
            self.values[indices], other.values[other_indices].T, dtype=np.float64
        )
        return dot_products / np.outer(self.norms[indices], other.norms[other_indices])


class Shard:
    """Equivalence classes of identical vectors, with their HNSW graph and search ``beam`` width."""

    def __init__(
        self,
        class_ids: np.ndarray,
        copies: np.ndarray,
        vectors: Vectors,
        layers: list[np.ndarray],
        beam: int = 1,
    ):
        self.class_ids = class_ids
        self.copies = copies
        self.vectors = vectors
        self.beam = beam
        self._graph = SmallWorld(vectors.units, layers)

    def pack(self) -> bytes:
        """Serialise the shard, storing graph edges in the smallest dtype that fits its node ids."""
        buffer = io.BytesIO()
        node_dtype = np.min_scalar_type(len(self.vectors))
        layers = (layer.astype(node_dtype) for layer in self._graph.layers)
        np.savez(
            buffer, self.beam, self.class_ids, self.copies, self.vectors.values, *layers
        )
        return buffer.getvalue()

    @classmethod
    def unpack(cls, data: bytes) -> "Shard":
        with np.load(io.BytesIO(data)) as arrays:
            beam, class_ids, copies, values, *layers = arrays.values()
        layers = [layer.astype(np.int32) for layer in layers]
        return cls(class_ids, copies, Vectors(values), layers, int(beam))

    def widen_beam(
        self, queries: Vectors, threshold: float, target_recall: float, n_probes: int
    ) -> float:
        """Double the beam width until recall reaches ``target_recall`` or the beam covers the shard.

        Recall is measured on ``queries`` and, as they may have no neighbours, on ``n_probes``
        synthetic queries just within the threshold of indexed vectors. Returns the lower recall.
        """
        query_sets = [
            query_set
            for query_set in (self._probes(threshold, n_probes), queries)
            if len(query_set)
        ]
        all_rows = slice(None)
        true_counts = [
            (query_set.cosines(all_rows, self.vectors, all_rows) >= threshold).sum(
                axis=1
            )
            for query_set in query_sets
        ]
        while True:
            recalls = (
                self._recall(query_set, counts, threshold)
                for query_set, counts in zip(query_sets, true_counts)
            )
            min_recall = min(recalls, default=1.0)
            if min_recall >= target_recall or self.beam >= 2 * len(self.vectors):
                return min_recall
            self.beam *= 2

    def link(self, other: "Shard", threshold: float) -> pa.Table:
        """Query each shard with the other's vectors and aggregate the links of each matched class.

        If ``other`` is this shard, perform a self-join to find links among its own classes.
        """
        shards = [self] if other is self else [self, other]
        # A link may be found in both directions, so deduplicate with one bit per pair.
        link_bitmap = np.zeros(
            (len(self.vectors), -(-len(other.vectors) // 8)), np.uint8
        )
        has_link = np.zeros(len(self.vectors), bool)
        for query_shard, index_shard in zip(shards, reversed(shards)):
            for pairs in index_shard._matches(query_shard.vectors, threshold):
                if other is self:
                    pairs = np.sort(pairs, axis=0)[:, pairs[0] != pairs[1]]
                rows, columns = pairs if query_shard is self else reversed(pairs)
                bit_masks = (0x80 >> (columns & 7)).astype(np.uint8)
                np.bitwise_or.at(link_bitmap, (rows, columns >> 3), bit_masks)
                has_link[rows] = True

        class_ids = np.concatenate([shard.class_ids for shard in shards])
        tally = LinkTally(class_ids, np.concatenate([shard.copies for shard in shards]))
        linked_rows = np.flatnonzero(has_link)
        for start in range(0, len(linked_rows), _TALLY_ROWS):
            batch_rows = linked_rows[start : start + _TALLY_ROWS]
            rows, columns = np.nonzero(np.unpackbits(link_bitmap[batch_rows], axis=1))
            tally.add(batch_rows[rows], columns + len(class_ids) - len(other.vectors))
        link_stats = tally.rows()
        return link_stats.filter(pc.greater(link_stats["links"], 0))

    def _matches(
        self, queries: Vectors, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, node) index pairs, verified by exact cosine similarity."""
        for query_indices, candidates in self._graph.within(
            queries.units, threshold - _TOLERANCE, self.beam
        ):
            rows, columns = np.nonzero(
                queries.cosines(query_indices, self.vectors, candidates) >= threshold
            )
            yield query_indices[rows], candidates[columns]

    def _probes(self, threshold: float, count: int) -> Vectors:
        rng = np.random.default_rng(0)
        targets = rng.choice(self.vectors.units, count).astype(np.float64)
        orthogonal = rng.standard_normal(targets.shape)
        orthogonal -= targets * (orthogonal * targets).sum(axis=1, keepdims=True)
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(min=1e-6)
        angle = 0.99 * math.acos(min(max(threshold, 0), 1))
        return Vectors(math.cos(angle) * targets + math.sin(angle) * orthogonal)

    def _recall(
        self, queries: Vectors, true_counts: np.ndarray, threshold: float
    ) -> float:
        """Return the mean recall over queries that have at least one true neighbour."""
        if not true_counts.any():
            return 1.0
        matches = self._matches(queries, threshold)
        match_counts = sum(
            np.bincount(rows, minlength=len(true_counts)) for rows, _ in matches
        )
        return float(
            np.mean(match_counts[true_counts > 0] / true_counts[true_counts > 0])
        )
