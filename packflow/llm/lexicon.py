"""Fuzzy matching of words against a lexicon.

The lexicon is a trie. Each word has a Levenshtein automaton, stored as one bitset of positions per
edit distance (Wu and Manber, "Fast text searching allowing errors", 1992). A single trie traversal
advances the automata for a whole batch, pruning a branch once none of them has an active state.
Transposing two adjacent letters, a common typo and obfuscation, counts as one edit.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np

EDIT_DISCOUNT = 0.7

_MAX_EDITS = 2
# The position bitset for a longer entry and its misspellings would not fit in one integer.
_MAX_LETTERS = 59
_BATCH_SIZE = 1 << 15


def allowed_edits(length: int) -> int:
    """Return the edit limit; short terms must match exactly, as they resemble many benign words."""
    return 0 if length < 5 else 1 if length < 9 else _MAX_EDITS


@dataclass
class _Node:
    children: dict[int, "_Node"] = field(default_factory=dict)
    term: float = 0.0
    stem: float = 0.0
    edits: int = 0


class LexiconTrie:
    """A trie of weighted terms, which match whole words, and stems, which match word prefixes.

    Terms longer than 59 letters require an exact match.
    """

    def __init__(self, terms: Mapping[str, float], stems: Mapping[str, float]):
        self._root = _Node(edits=_MAX_EDITS)
        self._width = _MAX_EDITS + 1
        self._long = []
        for entries, is_term in ((terms, True), (stems, False)):
            for entry, weight in entries.items():
                if len(entry) > _MAX_LETTERS:
                    self._long.append((entry, weight, is_term))
                elif is_term:
                    self._add(entry, allowed_edits(len(entry))).term = weight
                else:
                    self._add(entry, 0).stem = weight

    def weights(self, words: Sequence[str]) -> np.ndarray:
        """Return the weight of each word's best match, discounted per edit, or 0 if unmatched."""
        # A word truncated to this width is still too long to match any term in the trie.
        word_array = np.array(words, f"<U{self._width}")
        batches = [
            self._walk(word_array[n : n + _BATCH_SIZE])
            for n in range(0, len(words), _BATCH_SIZE)
        ]
        best_weights = np.concatenate([np.zeros(0), *batches])
        for i, word in enumerate(words if self._long else []):
            for entry, weight, is_term in (
                self._long if len(word) > _MAX_LETTERS else []
            ):
                if word == entry or (not is_term and word.startswith(entry)):
                    best_weights[i] = max(best_weights[i], weight)
        return best_weights

    def _add(self, entry: str, max_edits: int) -> _Node:
        node, self._width = self._root, max(self._width, len(entry) + _MAX_EDITS + 1)
        for letter in map(ord, entry):
            node = node.children.setdefault(letter, _Node())
            node.edits = max(node.edits, max_edits)
        return node

    def _walk(self, words: np.ndarray) -> np.ndarray:
        """Traverse the trie and return the best match weight for each word.

        Bit i of ``states[e]`` is set if the trie path is within e edits of the first i letters.
        """
        letters = words.view("<u4").reshape(-1, self._width)
        lengths = np.strings.str_len(words)
        position_bits = 2 << np.arange(self._width)
        letter_masks = {}
        best_weights = np.zeros(len(words))
        initial_states = [
            np.full(len(words), (2 << edits) - 1) for edits in range(_MAX_EDITS + 1)
        ]
        initial_swaps = np.zeros((_MAX_EDITS, len(words)), np.int64)
        stack = [
            (
                self._root,
                0,
                np.arange(len(words)),
                np.array(initial_states),
                initial_swaps,
            )
        ]
        while stack:
            node, depth, indices, states, pending_swaps = stack.pop()
            if node.stem:
                best_weights[indices] = np.maximum(
                    best_weights[indices], node.stem * (states[0] != 0)
                )
            for edits in range(allowed_edits(depth) + 1 if node.term else 0):
                accepted = states[edits] >> lengths[indices] & 1
                best_weights[indices] = np.maximum(
                    best_weights[indices], node.term * EDIT_DISCOUNT**edits * accepted
                )
            for letter, child in node.children.items():
                if letter not in letter_masks:
                    letter_masks[letter] = (letters == letter) @ position_bits
                match_masks = letter_masks[letter][indices]
                next_states = _advance_states(
                    states[: child.edits + 1], pending_swaps, match_masks
                )
                active = np.flatnonzero(next_states[-1])
                if len(active):
                    next_swaps = (
                        states[: child.edits, active] << 2 & match_masks[active]
                    )
                    stack.append(
                        (
                            child,
                            depth + 1,
                            indices[active],
                            next_states[:, active],
                            next_swaps,
                        )
                    )
        return best_weights


def _advance_states(
    states: np.ndarray, pending_swaps: np.ndarray, match_masks: np.ndarray
) -> np.ndarray:
    """Advance the automata by one letter, allowing a match, deletion, substitution or insertion.

    ``pending_swaps`` marks where the previous letter matched one position ahead, so the current
    letter may complete a transposition.
    """
    next_states = states << 1 & match_masks
    for edits, state in enumerate(states[:-1]):
        swapped = pending_swaps[edits] & match_masks << 1
        next_states[edits + 1] |= state | (state | next_states[edits]) << 1 | swapped
    return next_states
