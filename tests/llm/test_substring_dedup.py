"""Check substring deduplication against a brute-force sliding-window reference."""

import random
from collections import Counter

import numpy as np
import pytest

from packflow.llm.queries import repeated_passage_removal
from packflow.llm.repeats import FAN_OUT_SETTING, find_repeated_keys
from packflow.llm.substring_dedup import deduplicate_substrings, find_duplicate_spans
from packflow.session import setting
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_query_matches_sql,
    collect_by_id,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)


def reference_kept_words(
    texts: dict[int, str | None], k: int
) -> dict[int, list[bytes]]:
    seen, retained_words = set(), {}
    for doc_id in sorted(texts):
        words, removed = (texts[doc_id] or "").encode().split(), set()
        for start in range(len(words) - k + 1):
            window = tuple(words[start : start + k])
            if window in seen:
                removed.update(range(start, start + k))
            seen.add(window)
        retained_words[doc_id] = [
            word for pos, word in enumerate(words) if pos not in removed
        ]
    return retained_words


def assert_matches_reference(documents, texts: dict, k: int, **options) -> None:
    rows = collect_by_id(deduplicate_substrings(documents(texts.items()), k, **options))
    assert rows.keys() == texts.keys()
    for doc_id, expected in reference_kept_words(texts, k).items():
        n_words = len((texts[doc_id] or "").encode().split())
        assert (rows[doc_id].text or "").encode().split() == expected
        assert (rows[doc_id].n_words, rows[doc_id].n_removed) == (
            n_words,
            n_words - len(expected),
        )
        if len(expected) == n_words:
            assert rows[doc_id].text == texts[doc_id]


def generate_overlapping_texts() -> dict[int, str | None]:
    passage = random_text(1, 80)
    long_text = random_text(2, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(long_text, 3, 50),
        passage,
        passage,
        "a b c " * 200,
    ]
    texts += [apply_random_edits(passage, seed, seed % 4) for seed in range(30)]
    texts += [
        f"{random_text(seed, 30)}\n{passage}  {random_text(-seed, seed % 3)}"
        for seed in range(10, 30)
    ]
    ids = random.Random(0).sample(range(-(2**61), 2**61), len(texts))
    return dict(zip(ids, texts))


def test_matches_reference_on_edge_case_long_and_overlapping_texts(documents):
    assert_matches_reference(documents, generate_overlapping_texts(), k=20)


@pytest.mark.parametrize("node_bits", [32, 6])
def test_dense_graph_with_and_without_hash_collisions(documents, node_bits):
    texts = {seed: random_text(seed, seed % 60, vocabulary=4) for seed in range(80)}
    assert_matches_reference(documents, texts, k=6, node_bits=node_bits)


def test_duplicate_spans_split_at_branch_nodes(documents):
    docs = documents(["a b c d e f g", "x a b c d e f g", "y d e f g z"])
    spans = find_duplicate_spans(docs, k=3).select(
        "doc_id", "start", "length", "source_id", "source_start"
    )
    assert sorted(spans.collect()) == [
        (1, 1, 5, 0, 0),
        (1, 4, 4, 0, 3),
        (2, 1, 4, 0, 3),
    ]


def test_handles_whitespace_conflicting_columns_and_null_or_duplicate_ids(documents):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "a b c"),
        (2, " x\n\ta  b\nc y\n z "),
        (3, "q"),
        (3, None),
    ]
    docs = with_conflicting_columns(
        documents(rows), "spans", "start", "rest", "n_words"
    )
    deduplicated = collect_by_id(deduplicate_substrings(docs, k=3))
    assert {doc_id: row.text for doc_id, row in deduplicated.items()} == {
        1: "a b c",
        2: " x\n\ty\n z ",
        3: "q",
    }
    assert deduplicated[2][2:] == ("mine", "mine", "mine", "mine", 6, 3)


def test_empty_input_returns_no_rows(documents):
    assert deduplicate_substrings(documents([])).collect() == []


@pytest.mark.parametrize("fan_out", [1024, 2])
def test_finds_all_repeated_keys_in_single_or_multiple_passes(
    spark, documents, fan_out
):
    def extract_keys(texts):
        occurrences = [
            (int(w), n, pos)
            for n, text in enumerate(texts)
            for pos, w in enumerate(text.split())
        ]
        keys, doc_indices, positions = np.array(occurrences).T
        return keys.astype(np.uint64), doc_indices, positions

    rng = random.Random(0)
    doc_keys = [
        [rng.choice([7, rng.randrange(900)]) for _ in range(50)] for _ in range(40)
    ]
    counts = Counter(key for keys in doc_keys for key in keys)
    with setting(spark, FAN_OUT_SETTING, fan_out):
        result = find_repeated_keys(
            documents([" ".join(map(str, keys)) for keys in doc_keys]), extract_keys, 3
        )
    assert sorted(result.collect()) == sorted(
        (key, doc_id, position, min(counts[key], 3))
        for doc_id, keys in enumerate(doc_keys)
        for position, key in enumerate(keys)
        if counts[key] > 1
    )


def test_dedup_query_matches_sql(spark, small_dir):
    assert_query_matches_sql(spark, repeated_passage_removal, small_dir)
