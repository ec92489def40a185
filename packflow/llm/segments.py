"""Segment-level tokenization that splits text only at boundaries no token can span.

A tokenizer that pre-tokenizes into words never merges a visible character with the whitespace after
it, or a letter with a period or comma. Splitting at these boundaries yields the same tokens, keeps
tokenizer inputs short, and lets repeated segments be served from a cache.

Token ids are stored as little-endian unsigned 32-bit integers in one binary value, which
``numpy.frombuffer(ids, "<u4")`` reads without a copy.
"""

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from packflow.llm.batches import (
    StringMemoizer,
    slice_by_bytes,
    unflatten_strings,
    flatten_strings,
    sizes_to_offsets,
    to_list,
)

ID_TYPE = np.dtype("<u4")
SEGMENT_SLICE_BYTES = 1 << 23

# Encodings are about 100x the size of their text; small batches keep them in the CPU cache.
_ENCODE_BYTES = 512

# Non-ASCII Unicode whitespace code points.
_MULTIBYTE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code_point).encode()[-2:]) for code_point in _MULTIBYTE_SPACES
]

# Synthetic text covering every kind of character that can be adjacent to a segment boundary.
_PROBE_TEXT = "It's one of the  12 345 cafés.\n\n\tIn it, why? So. No!: \r\n 中文。字 (x)\ny -- z\t'll  \n"


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(definition: bytes) -> Tokenizer:
    """Load a tokenizer from JSON, disabling truncation, padding and (by default) parallelism."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def get_special_tokens(tokenizer: Tokenizer) -> list[str]:
    """Return the tokenizer's added tokens, which encode as single tokens wherever they occur."""
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]


def split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts between a visible character and ASCII whitespace, or a letter and ``.,!?``.

    Chinese and Japanese have no spaces, so they are split between an ideograph and U+3001 or U+3002.
    Returns the segments and the offsets into them at which each text starts.
    """
    data, offsets = flatten_strings(texts)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_whitespace[1:] & (data[:-1] > 0x20)
    multibyte_ends = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[multibyte_ends] = ~np.isin(
        data[multibyte_ends - 2].astype(int) << 8 | data[multibyte_ends - 1],
        _MULTIBYTE_SPACE_SUFFIXES,
    )
    is_punctuation = (
        (data == ord("."))
        | (data == ord(","))
        | (data == ord("!"))
        | (data == ord("?"))
    )
    is_boundary[1:-1] |= is_punctuation[1:] & ((data[:-1] | 0x20) - ord("a") < 26)
    is_boundary[_find_cjk_punctuation(data)] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return unflatten_strings(data, boundaries).view(pa.large_string()), np.searchsorted(
        boundaries, offsets
    )


def _find_cjk_punctuation(data: np.ndarray) -> np.ndarray:
    """Return UTF-8 byte offsets where U+3001 or U+3002 follows U+5000-U+8FFF (all letters)."""
    positions = np.flatnonzero(data[3:] == 0xE3) + 3
    is_punctuation = (data[positions + 1] == 0x80) & np.isin(
        data[positions + 2], (0x81, 0x82)
    )
    return positions[
        is_punctuation & (data[positions - 3] >= 0xE5) & (data[positions - 3] <= 0xE8)
    ]


class SegmentEncoder:
    """Encodes texts by applying a batch encoder to their distinct segments.

    ``encode`` returns either a token count or packed ids for each string; segment results are
    summed or concatenated per text. A probe, which includes ``special_tokens``, checks whether
    segmentation changes the output, as with a tokenizer that adds a prefix to every text. If it
    does, the encoder falls back to encoding whole texts.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable],
        kind: pa.DataType,
        special_tokens: Iterable[str] = (),
    ):
        self._encode, self._kind = encode, kind
        self._memo = StringMemoizer(self._in_batches, kind)
        probe = pa.array(
            [
                *special_tokens,
                *(_PROBE_TEXT[start:] for start in range(len(_PROBE_TEXT))),
            ]
        )
        self._may_cut = self._by_segments(probe).equals(self._whole(probe))

    def __call__(self, texts: pa.Array) -> pa.Array:
        return self._by_segments(texts) if self._may_cut else self._whole(texts)

    def _whole(self, texts: pa.Array) -> pa.Array:
        return pa.array(self._in_batches(texts), self._kind)

    def _in_batches(self, strings: pa.Array) -> list:
        """Encode strings without segmenting them, in batches of similar byte size."""
        results, texts = [], to_list(strings)
        for part in slice_by_bytes(strings, _ENCODE_BYTES):
            results.extend(self._encode(texts[part]))
        return results

    def _by_segments(self, texts: pa.Array) -> pa.Array:
        segments, text_offsets = split_segments(texts)
        results = self._memo(segments)
        if pa.types.is_integer(self._kind):
            return pa.array(
                np.diff(sizes_to_offsets(results.to_numpy())[text_offsets]), self._kind
            )
        data, offsets = flatten_strings(results)
        return unflatten_strings(data, offsets[text_offsets])
