"""Byte-pair encoding and decoding. Merges use a priority queue over a linked list of symbols."""

import json
import re
import struct
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from packflow.llm.batches import (
    flatten_strings,
    sizes_to_offsets,
    broadcast_factory,
    to_list,
    with_arrow_columns,
)
from packflow.llm.corpus import text_or_empty
from packflow.llm.segments import (
    ID_TYPE,
    SEGMENT_SLICE_BYTES,
    SegmentEncoder,
    load_tokenizer,
)

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
_WORD_CACHE_SIZE = 1 << 17
_TOMBSTONE = -1


def encode(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Tokenize ``text``, adding the packed token ids as ``ids`` and their count as ``n_tokens``.

    ``tokenizer_file`` is a BPE definition for the ``tokenizers`` library, which handles
    normalisation and pre-tokenization. Merges are applied here and produce the same ids as the
    library. Special tokens in the text are recognised, but none are added. No shuffle is needed.

    Null text is treated as empty and has no ids. Rows are encoded independently, duplicates
    included. Very long texts are encoded in segments without truncation. Empty input gives no rows.
    """
    definition = _read_definition(tokenizer_file)
    get_encoder = broadcast_factory(
        docs.sparkSession, lambda: _Encoder(definition).by_segments()
    )
    encoded_df = with_arrow_columns(
        docs,
        "ids binary",
        lambda texts: [get_encoder()(texts)],
        text_or_empty(),
        slice_bytes=SEGMENT_SLICE_BYTES,
    )
    return _with_token_count(encoded_df)


def decode(encoded_df: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Decode the packed ``ids`` into a ``decoded`` column by joining their vocabulary strings.

    A byte-level tokenizer restores the text, replacing invalid UTF-8 with U+FFFD. A tokenizer with
    no decoder produces space-separated tokens. Special tokens are kept, out-of-vocabulary ids are
    skipped, and null decodes to an empty string.
    """
    definition = _read_definition(tokenizer_file)
    get_decoder = broadcast_factory(
        encoded_df.sparkSession, lambda: _Decoder(definition)
    )
    return with_arrow_columns(
        encoded_df, "decoded string", lambda ids: [get_decoder()(ids)], col("ids")
    )


def round_trip(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Compute ``decode(encode(docs))`` using one Python worker per task instead of two."""
    definition = _read_definition(tokenizer_file)
    get_codec = broadcast_factory(
        docs.sparkSession,
        lambda: (_Encoder(definition).by_segments(), _Decoder(definition)),
    )

    def encode_and_decode(texts: pa.Array) -> tuple:
        encoder, decoder = get_codec()
        ids = encoder(texts)
        return ids, decoder(ids)

    return _with_token_count(
        with_arrow_columns(
            docs, "ids binary, decoded string", encode_and_decode, text_or_empty()
        )
    )


def merge_symbols(
    symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]
) -> list[int]:
    """Merge adjacent symbols in O(n log n), lowest rank first, breaking ties from the left.

    ``merges`` maps a pair of ids to its rank and merged id. Queue entries invalidated by a merge
    are deleted lazily: they stay in the heap and are skipped when popped.
    """
    pairs = enumerate(map(merges.get, zip(symbols, symbols[1:])), 1)
    queue = [(merge, left) for left, merge in pairs if merge]
    heapify(queue)
    symbols = [_TOMBSTONE, *symbols, _TOMBSTONE]
    prev_links = list(range(-1, len(symbols)))
    next_links = list(range(1, len(symbols) + 1))
    while queue:
        merge, left = heappop(queue)
        right = next_links[left]
        if merges.get((symbols[left], symbols[right])) is not merge:
            continue
        merged_id = merge[1]
        prev_index = prev_links[left]
        next_index = next_links[right]
        symbols[left], symbols[right] = merged_id, _TOMBSTONE
        next_links[left], prev_links[next_index] = next_index, left
        if merge := merges.get((symbols[prev_index], merged_id)):
            heappush(queue, (merge, prev_index))
        if merge := merges.get((merged_id, symbols[next_index])):
            heappush(queue, (merge, left))
    return [symbol for symbol in symbols if symbol != _TOMBSTONE]


def _with_token_count(encoded_df: DataFrame) -> DataFrame:
    return encoded_df.withColumn(
        "n_tokens", (length("ids") / ID_TYPE.itemsize).cast("long")
    )


def _read_definition(tokenizer_file: str | Path) -> bytes:
    definition = Path(tokenizer_file).read_bytes()
    config = json.loads(definition)
    model = config["model"]
    decoder = config["decoder"] or {"type": "ByteLevel"}
    unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
    unsupported += [
        kind
        for kind in (model["type"], decoder["type"])
        if kind not in ("BPE", "ByteLevel")
    ]
    for token in config["added_tokens"]:
        unsupported += [name for name in _UNSUPPORTED_TOKEN_OPTIONS if token[name]]
    if unsupported:
        raise ValueError(
            f"{tokenizer_file} needs what is not supported: {', '.join(unsupported)}"
        )
    return definition


class _Encoder:
    def __init__(self, definition: bytes):
        config = json.loads(definition)
        tokenizer = load_tokenizer(definition)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._ids = vocab = config["model"]["vocab"]
        self._word_end = config["model"].get("end_of_word_suffix") or ""
        self._merges = {}
        for rank, pair in enumerate(config["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self._merges[vocab[left], vocab[right]] = rank, vocab[left + right]
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._at_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._word_ids = lru_cache(_WORD_CACHE_SIZE)(self._merge_word)

    def by_segments(self) -> SegmentEncoder:
        return SegmentEncoder(self._encode, pa.large_binary(), self._special)

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [
            b"".join(map(self._stretch_ids, self._at_special.split(text)))
            for text in texts
        ]

    def _stretch_ids(self, text: str) -> bytes:
        if text in self._special:
            return struct.pack("<I", self._special[text])
        if self._normalizer:
            text = self._normalizer.normalize_str(text)
        words = (
            self._splitter.pre_tokenize_str(text) if self._splitter else [(text, None)]
        )
        return b"".join([self._word_ids(word) for word, _ in words if word])

    def _merge_word(self, word: str) -> bytes:
        char_ids = map(self._ids.get, [*word[:-1], word[-1] + self._word_end])
        ids = merge_symbols(
            [symbol for symbol in char_ids if symbol is not None], self._merges
        )
        return struct.pack(f"<{len(ids)}I", *ids)


class _Decoder:
    def __init__(self, definition: bytes):
        config = json.loads(definition)
        self._byte_level = config["decoder"] is not None
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        alphabet = _byte_alphabet() if self._byte_level else {}
        token_bytes = [None] * (max(id_to_token) + 2)
        for token_id, token in id_to_token.items():
            byte_values = [alphabet.get(character) for character in token]
            token_bytes[token_id] = (
                token.encode() if None in byte_values else bytes(byte_values)
            )
        self._strings = pa.array(token_bytes, pa.binary())

    def __call__(self, packed_ids: pa.Array) -> pa.Array | list[str]:
        data, offsets = flatten_strings(packed_ids)
        offsets = offsets // ID_TYPE.itemsize
        tokens = self._strings.take(
            np.minimum(data.view(ID_TYPE), len(self._strings) - 1)
        )
        if tokens.null_count:
            offsets = sizes_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        token_lists = pa.LargeListArray.from_arrays(offsets, tokens.drop_null())
        if not self._byte_level:
            return pc.binary_join(token_lists, b" ").view(pa.string())
        return [
            text.decode(errors="replace")
            for text in to_list(pc.binary_join(token_lists, b""))
        ]


def _byte_alphabet() -> dict[str, int]:
    """Map characters to bytes: visible Latin-1 maps to itself, and U+0100 onwards to the rest."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)).difference(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(256 + n): b for n, b in enumerate(others)
    }
