"""NumPy text utilities: word hashes, sliding-window hashes and Unicode code points."""

import sys
from itertools import chain

import numpy as np
import regex
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
_STEP, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all input bits."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def word_hashes(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes for all texts, and the word count of each text."""
    counts = np.fromiter(map(len, texts), np.int64, len(texts))
    hashes = map(xxh3_64_intdigest, chain.from_iterable(texts))
    return np.fromiter(hashes, np.uint64, counts.sum()), counts


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash for each full sliding window of ``width`` words."""
    windows = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        windows *= _STEP
        windows += hashes[offset : offset + len(windows)]
    return mix64(windows)


def code_points(text: str) -> np.ndarray:
    """Return the text as an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def character_class(pattern: str) -> np.ndarray:
    """Return a boolean lookup table, indexed by code point, for a regex character class."""
    all_code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    mask = np.zeros(len(all_code_points), bool)
    for match in regex.finditer(
        f"{pattern}+", all_code_points.tobytes().decode("utf-32-le", "surrogatepass")
    ):
        mask[match.start() : match.end()] = True
    return mask


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
