"""Check that sequence packing preserves tokens, respects capacity and reports valid bounds."""

import random
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from packflow.llm.bins import best_fit_decreasing, lower_bound
from packflow.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces
from packflow.llm.queries import WORD_TOKENIZER, packed_pieces
from packflow.llm.segments import tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)

TOKENIZER = tokenizer_path(WORD_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER))


def document_ids(text: str | None) -> list[int]:
    return [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]


def optimal_bin_count(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {
        tuple(sorted((*loads[:n], load + first, *loads[n + 1 :])))
        for n, load in enumerate((*loads, 0))
    }
    return min(
        optimal_bin_count(rest, capacity, candidate)
        for candidate in candidates
        if candidate[-1] <= capacity
    )


def count_sequences(rows: list, capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.offset, row.length)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(0, 24), min_size=1, max_size=7), st.integers(24, 31))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths, capacity):
    bins = best_fit_decreasing(np.array(lengths), capacity)
    assert np.bincount(bins, lengths).max() <= capacity
    assert (
        lower_bound(np.array(lengths), capacity)
        <= optimal_bin_count(lengths, capacity)
        <= bins.max() + 1
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.full(10, 51), 100) == 10
    assert lower_bound(np.full(10, 34), 100) == 5
    assert lower_bound(np.array([80] * 4 + [25] * 4), 100) == 5


def test_best_fit_selects_bin_with_least_remaining_capacity():
    assert best_fit_decreasing(np.array([1, 7, 5, 4]), 10).tolist() == [1, 0, 1, 1]


def test_repacking_across_partitions_reduces_sequence_count(spark):
    rng = random.Random(0)
    pieces = spark.createDataFrame(
        [(rng.randrange(5, 70),) for _ in range(1600)], "length long"
    )
    baseline, repacked = (
        pack_pieces(pieces, 100, 50, rounds).collect() for rounds in (0, 3)
    )
    assert len(repacked) == 1600
    assert count_sequences(repacked, 100) < count_sequences(baseline, 100)
    for partition in {row.partition for row in repacked}:
        partition_rows = [row for row in repacked if row.partition == partition]
        expected = count_sequences(partition_rows, 100), lower_bound(
            np.array([r.length for r in partition_rows]), 100
        )
        assert {
            (row.partition_sequences, row.partition_bound) for row in partition_rows
        } == {expected}


def test_documents_can_be_reconstructed_from_sequences(documents):
    texts = [*EDGE_CASE_TEXTS, "a " * 62, "a " * 63, "a " * 64, random_text(1, 20_000)]
    pieces = tokenize_and_chunk(
        with_conflicting_columns(documents(texts), "length", "ids"),
        TOKENIZER,
        capacity=64,
    )
    restored = defaultdict(dict)
    for sequence in assemble_sequences(pack_pieces(pieces, capacity=64)).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sequence.n_tokens <= 64
        for piece in sequence.pieces:
            restored[piece.doc_id][piece.start] = ids[
                piece.offset : piece.offset + piece.length
            ]
    for doc_id, ids in enumerate(map(document_ids, texts)):
        assert restored[doc_id] == {
            start: ids[start : start + 64] for start in range(0, len(ids), 64)
        }


def test_handles_duplicate_rows_and_invalid_lengths(spark, documents):
    pieces = spark.createDataFrame([(5,), (5,), (None,), (11,), (-1,)], "length long")
    rows = pack_pieces(
        with_conflicting_columns(pieces, "item", "row", "offset"), capacity=10
    ).collect()
    assert {(row.length, row.offset) for row in rows} == {
        (5, 0),
        (5, 5),
        (None, None),
        (11, None),
        (-1, None),
    }
    assert {(row.item, row.row) for row in rows} == {("mine", "mine")}
    assert (
        tokenize_and_chunk(
            documents([(1, "a"), (1, "a"), (None, None)]), TOKENIZER
        ).count()
        == 3
    )


def test_empty_input_returns_no_rows(documents):
    assert pack_pieces(tokenize_and_chunk(documents([]), TOKENIZER)).collect() == []


def test_packing_query_matches_reference(spark, small_dir):
    rows = packed_pieces(spark, small_dir).collect()
    expected = []
    for doc in read_table_rows(small_dir):
        ids = np.array(document_ids(doc["text"]), "<u4")
        for piece, start in enumerate(range(0, len(ids), 2048)):
            chunk = ids[start : start + 2048]
            expected.append(
                (doc["doc_id"], piece, start, len(chunk), zlib.crc32(chunk))
            )
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert count_sequences(rows, 2048) <= 1.01 * sum(row.length for row in rows) / 2048
