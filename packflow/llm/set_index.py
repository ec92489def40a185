"""Exact set similarity search within a single task, sharing computation between related sets.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join"
(2017). All sets use one global token order, rarest first. Tokens unique to a single set sort before
all others and are not stored: they only count towards the set's size and token positions.
"""

from collections.abc import Iterator

import numpy as np

from packflow.llm.batches import expand_runs, sizes_to_offsets


def min_required_overlap(
    sizes: np.ndarray, other_sizes: np.ndarray, percent: int
) -> np.ndarray:
    """Return the minimum overlap for sets of these sizes to reach ``percent`` Jaccard similarity."""
    return -(-percent * (sizes + other_sizes) // (100 + percent))


class SetIndex:
    """Inverted index for finding all sets with a Jaccard similarity of at least ``percent``."""

    def __init__(
        self, tokens: np.ndarray, listed: np.ndarray, sizes: np.ndarray, percent: int
    ):
        """``tokens`` concatenates each set's ordered tokens; ``listed`` is the count stored per set."""
        self._percent = percent
        self._sizes = sizes
        self._listed = listed
        self._reach = min(100 - percent, percent // 2)
        self._offsets = sizes_to_offsets(listed)
        distinct_tokens, self._tokens = np.unique(tokens, return_inverse=True)
        self._marks = np.zeros(len(distinct_tokens), bool)
        set_ids = np.repeat(np.arange(len(sizes)), listed)
        self._holders = set_ids[np.argsort(self._tokens, kind="stable")]
        self._holder_offsets = sizes_to_offsets(np.bincount(self._tokens))
        self._positions = expand_runs(sizes - listed, listed)
        relaxed_percent = percent - self._reach
        self._in_prefix = (
            100 * (sizes[set_ids] - self._positions) >= relaxed_percent * sizes[set_ids]
        )
        self._build_blocks(set_ids[self._in_prefix])

    def answers(self, query_mask: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set selected by ``query_mask`` with the other sets that meet the threshold.

        Jaccard distance is a metric, so by the triangle inequality, probing a pivot with the
        threshold relaxed by some radius returns all matches of any set within that radius. These
        neighbors never probe the index: their overlaps are computed incrementally from the pivot's,
        using the few tokens that differ.
        """
        sizes, is_pending = self._sizes, query_mask.copy()
        for pivot in np.argsort(sizes / self._listed, kind="stable").tolist():
            if not is_pending[pivot]:
                continue
            is_pending[pivot] = False
            candidates = self._candidates(pivot, self._percent - self._reach)
            overlaps = self._overlaps(pivot, candidates)
            yield pivot, self._similar(pivot, candidates, overlaps)
            within_radius = overlaps >= min_required_overlap(
                sizes[pivot], sizes[candidates], 100 - self._reach
            )
            for neighbor in candidates[within_radius & is_pending[candidates]].tolist():
                is_pending[neighbor] = False
                added_overlap = self._held(self._difference(neighbor, pivot))
                removed_overlap = self._held(self._difference(pivot, neighbor))
                yield neighbor, self._similar(
                    neighbor,
                    candidates,
                    overlaps + (added_overlap - removed_overlap)[candidates],
                )

    def _build_blocks(self, set_ids: np.ndarray) -> None:
        """Group each token's posting list into blocks by set size, each sorted by position."""
        self._span = int(self._sizes.max()) + 1
        block_keys = self._tokens[self._in_prefix] * self._span + self._sizes[set_ids]
        self._blocks, block_ids = np.unique(block_keys, return_inverse=True)
        entries = block_ids * self._span + self._positions[self._in_prefix]
        order = np.argsort(entries)
        self._entries, self._entry_sets = entries[order], set_ids[order]

    def _candidates(self, probe: int, percent: int) -> np.ndarray:
        """Return the probe and the sets that pass the prefix filter at the given threshold.

        The length filter skips blocks whose set size is out of range. Within a block, the
        positional filter stops at the first entry with too few remaining tokens.
        """
        span = self._span
        size = self._sizes[probe]
        probe_slice = self._range(probe)
        prefix_tokens = self._tokens[probe_slice][self._in_prefix[probe_slice]]
        min_size = -(-percent * size // 100)
        max_size = min(100 * size // percent, span - 1)
        first_blocks = np.searchsorted(self._blocks, prefix_tokens * span + min_size)
        block_counts = (
            np.searchsorted(self._blocks, prefix_tokens * span + max_size, "right")
            - first_blocks
        )
        block_ids = expand_runs(first_blocks, block_counts)
        set_sizes = self._blocks[block_ids] % span
        min_overlap = min_required_overlap(size, set_sizes, percent)
        probe_remaining = size - np.repeat(
            self._positions[probe_slice][: len(prefix_tokens)], block_counts
        )
        starts = np.searchsorted(self._entries, block_ids * span)
        stops = np.searchsorted(
            self._entries, block_ids * span + set_sizes - min_overlap, "right"
        )
        is_candidate = np.zeros(len(self._sizes), bool)
        entries = expand_runs(
            starts, (stops - starts) * (probe_remaining >= min_overlap)
        )
        is_candidate[self._entry_sets[entries]] = True
        is_candidate[probe] = True
        return np.flatnonzero(is_candidate)

    def _overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        token_counts = self._listed[candidates]
        in_probe = self._belong(
            self._tokens[expand_runs(self._offsets[candidates], token_counts)], probe
        )
        return np.add.reduceat(
            in_probe, sizes_to_offsets(token_counts)[:-1], dtype=np.int64
        )

    def _similar(
        self, probe: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        meets_threshold = overlaps >= min_required_overlap(
            self._sizes[probe], self._sizes[candidates], self._percent
        )
        return candidates[meets_threshold & (candidates != probe)]

    def _difference(self, set_id: int, other_id: int) -> np.ndarray:
        tokens = self._tokens[self._range(set_id)]
        return tokens[~self._belong(tokens, other_id)]

    def _held(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of the given tokens each set contains."""
        starts = self._holder_offsets[tokens]
        set_ids = self._holders[
            expand_runs(starts, self._holder_offsets[tokens + 1] - starts)
        ]
        return np.bincount(set_ids, minlength=len(self._sizes))

    def _belong(self, tokens: np.ndarray, set_id: int) -> np.ndarray:
        set_tokens = self._tokens[self._range(set_id)]
        self._marks[set_tokens] = True
        is_member = self._marks[tokens]
        self._marks[set_tokens] = False
        return is_member

    def _range(self, set_id: int) -> slice:
        return slice(self._offsets[set_id], self._offsets[set_id + 1])
