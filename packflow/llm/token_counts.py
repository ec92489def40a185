"""Per-document token counting without returning token ids to Spark."""

import re
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from sentencepiece import SentencePieceProcessor

from packflow.llm.batches import (
    slice_by_bytes,
    sizes_to_offsets,
    broadcast_factory,
    to_list,
    with_arrow_columns,
)
from packflow.llm.corpus import text_or_empty
from packflow.llm.segments import (
    SEGMENT_SLICE_BYTES,
    SegmentEncoder,
    load_tokenizer,
    get_special_tokens,
)

# SentencePiece's whitespace marker.
_SPACE_MARK = "▁"
_WORD_GAP = re.compile(r"(?<=\w) (?=\w)")
_CHUNK_LETTERS = 256
_PIECE_BATCH_BYTES = 1 << 16


def count_tokens(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, the full length of each ``text`` in UTF-8 bytes and tokens.

    The file is a ``tokenizers`` definition (.json) or a SentencePiece model (.model), and only needs
    to exist on the driver. No special tokens are added, and nothing is truncated. Texts are split at
    safe boundaries and encoded in batches of equal byte size, so a long text uses no more memory
    than many short ones, unless it has no such boundary. No shuffle is required.

    Null text is treated as empty and has zero tokens. Rows are counted independently, including
    duplicates. Empty input returns an empty DataFrame.
    """
    path = Path(tokenizer_file)
    build_counter = (
        _build_piece_counter if path.suffix == ".model" else _build_token_counter
    )
    definition = path.read_bytes()
    get_counter = broadcast_factory(
        docs.sparkSession, lambda: build_counter(definition)
    )
    return with_arrow_columns(
        docs.withColumn("n_bytes", octet_length(text_or_empty()).cast("long")),
        "n_tokens long",
        lambda texts: [get_counter()(texts)],
        text_or_empty(),
        slice_bytes=SEGMENT_SLICE_BYTES,
    )


def cut_stretches(text: str, letters: int = _CHUNK_LETTERS) -> Iterator[str]:
    """Split text into chunks at the next single space between words after ``letters`` characters.

    The separating space is dropped because SentencePiece prepends one to the following chunk.
    """
    start = 0
    while separator := _WORD_GAP.search(text, start + letters):
        yield text[start : separator.start()]
        start = separator.end()
    yield text[start:]


def _build_token_counter(definition: bytes) -> SegmentEncoder:
    tokenizer = load_tokenizer(definition)

    def count_batch_tokens(texts: list[str]) -> Iterable[int]:
        return map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    return SegmentEncoder(count_batch_tokens, pa.int64(), get_special_tokens(tokenizer))


def _build_piece_counter(definition: bytes) -> Callable[[pa.Array], np.ndarray]:
    model = SentencePieceProcessor(model_proto=definition)
    split_text = (
        cut_stretches if _is_safe_to_split_on_spaces(model) else lambda text: [text]
    )

    def count_batch_tokens(texts: pa.Array) -> np.ndarray:
        chunks = pa.array(
            [list(split_text(text)) for text in to_list(texts)],
            pa.list_(pa.large_string()),
        )
        token_counts = np.zeros(len(chunks.values), np.int64)
        for batch_slice in slice_by_bytes(chunks.values, _PIECE_BATCH_BYTES):
            token_counts[batch_slice] = list(
                map(
                    len,
                    model.encode(to_list(chunks.values[batch_slice]), num_threads=1),
                )
            )
        return np.diff(sizes_to_offsets(token_counts)[chunks.offsets.to_numpy()])

    return count_batch_tokens


def _is_safe_to_split_on_spaces(model: SentencePieceProcessor) -> bool:
    """Return whether the model prepends a space to its input and no piece spans a word boundary."""
    pieces = model.id_to_piece(list(range(len(model))))
    adds_prefix_space = model.normalize("a").startswith(_SPACE_MARK)
    return adds_prefix_space and not any(
        _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces
    )
