"""Tests for bottom-k sketch estimates against exact values from the full shingle sets."""

import re

import pytest
from pyspark.sql.functions import col

from packflow.llm.fingerprints import compare_texts, fingerprint, merge_sketches, sketch
from packflow.llm.neighbours import with_next_text
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)


def shingles(text: str | None) -> set:
    words = re.sub("[一-鿿]", r" \g<0> ", text or "").encode().split()
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def compare_pairs(spark, pairs: list[tuple], **options) -> list:
    pairs_df = spark.createDataFrame(pairs, "text string, other string")
    return compare_texts(pairs_df, {"other": "other"}, **options).collect()


def test_metrics_are_exact_for_small_sets(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 60),
        apply_random_edits(random_text(1, 60), 1, 5),
        random_text(1, 20),
    ]
    for row in compare_pairs(
        spark, [(text, other) for text in texts for other in texts]
    ):
        left = shingles(row.text)
        right = shingles(row.other)
        assert row.n_shingles == len(left)
        assert row.near_other == (
            len(left & right) / len(left | right) if left | right else 1
        )
        assert row.within_other == (len(left & right) / len(left) if left else 1)
        assert (row.fingerprint == row.other_fingerprint) == (left == right)


def test_estimates_are_within_tolerance_for_large_sets(spark):
    texts = [random_text(seed, 3000 * seed) for seed in range(1, 7)]
    pairs = [(text, apply_random_edits(text, 0, 400)) for text in texts] + [
        (t[: len(t) // 2], t) for t in texts
    ]
    for row in compare_pairs(spark, pairs, k=256):
        left = shingles(row.text)
        right = shingles(row.other)
        assert row.n_shingles == pytest.approx(len(left), rel=0.2)
        assert row.near_other == pytest.approx(
            len(left & right) / len(left | right), abs=0.1
        )
        assert row.within_other == pytest.approx(len(left & right) / len(left), abs=0.1)


def test_chunked_sketch_of_long_text_preserves_all_shingles(documents):
    text = random_text(1, 20_000)
    row = documents([text]).select(sketch("text", 50), sketch("text", 30_000)).first()
    assert len(row[1]) == len(shingles(text))
    assert row[0] == sorted(row[1])[:50]


def test_merged_chunk_sketches_match_full_text_sketch(documents):
    words = random_text(1, 2000).split()
    chunks = [
        (1, " ".join(words[start : start + 104])) for start in range(0, 2000, 100)
    ]
    sketches_df = fingerprint(documents([*chunks, chunks[0], (None, None)]))
    merged = dict(merge_sketches(sketches_df, ["doc_id"]).collect())
    assert merged == {
        1: fingerprint(documents([" ".join(words)])).first().sketch,
        None: [],
    }


def test_preserves_edge_case_rows_without_python_udfs_or_shuffle(spark, documents):
    docs_df = with_conflicting_columns(
        documents([(1, "a"), (1, "a"), (None, None)]), "sketch", "words"
    )
    rows = fingerprint(docs_df).collect()
    assert [(len(row.fingerprint), row.words) for row in rows] == [
        (16, "mine"),
        (16, "mine"),
        (0, "mine"),
    ]
    assert fingerprint(documents([])).collect() == []
    plan = fingerprint(spark.range(3).select(col("id").cast("string").alias("text")))
    plan = plan._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_cjk_text_uses_character_shingles(spark):
    text, other = (
        "".join(map(chr, range(start, start + 100))) for start in (0x4E00, 0x5E00)
    )
    pair_df = spark.createDataFrame(
        [(text, text[:75] + other[:25])], "text string, other string"
    )
    row = compare_texts(pair_df, {"other": "other"}).first()
    assert (row.n_shingles, row.near_other) == (96, pytest.approx(71 / 121))


@pytest.mark.parametrize("size", [0, 1, 2, 300])
def test_pairs_each_document_with_next_and_wraps_around(documents, size):
    rows = [(n**3 - 2**40, f"t{n}" if n % 7 else None) for n in range(size)]
    docs_df = with_conflicting_columns(
        documents([*rows[::-1], *rows[:1], (None, "x")]), "range", "next_text"
    )
    texts = [text or "" for _, text in rows]
    paired = sorted(with_next_text(docs_df).collect())
    assert [row.next_text for row in paired] == texts[1:] + texts[:1]
