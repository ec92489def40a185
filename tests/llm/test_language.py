"""Tests for language identification: training on labelled text and accuracy on held-out data."""

import math
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import regex

from packflow.llm.language import _NgramHasher, fit_language_model, identify_languages
from packflow.llm.queries import document_languages
from tests.llm.support import collect_by_id, read_table_rows, with_conflicting_columns

SCHEMA = "lang string, text string"
EXAMPLES = [
    ("en", "the weather is fine and the children play outside with their friends"),
    ("de", "das Wetter ist schön und die Kinder spielen draußen mit ihren Freunden"),
    ("ru", "погода хорошая и дети играют на улице со своими друзьями"),
    ("xx", "12345 !!!"),
    ("en", None),
    (None, "zzz qqq"),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(spark.createDataFrame(EXAMPLES, SCHEMA))


def test_trains_only_on_labelled_texts_containing_letters(model):
    assert model.languages == ["de", "en", "ru"]
    assert np.allclose(np.exp(model.log_priors), 1 / 3)
    assert np.allclose(np.exp(model.log_likelihoods.astype(float)).sum(axis=1), 1)


def test_model_is_independent_of_partitioning_and_row_order(spark):
    rows = [*EXAMPLES, ("en", "a"), ("en", "more of the same"), ("en", "b")]
    baseline_model = fit_language_model(spark.createDataFrame(rows, SCHEMA).coalesce(1))
    shuffled_model = fit_language_model(
        spark.createDataFrame(rows[::-1], SCHEMA).repartition(5)
    )
    assert np.array_equal(
        baseline_model.log_likelihoods, shuffled_model.log_likelihoods
    )


def test_handles_edge_case_texts_and_ids(documents, model):
    mixed_text = "the children play " * 1000 + "die Kinder spielen draußen " * 50_000
    texts = [None, "", " 42 ½ … ́", "THE CHILDREN", "дети", mixed_text, "中"]
    rows = [*enumerate(texts), (4, "дети"), (None, "schön")]
    predictions = identify_languages(
        with_conflicting_columns(documents(rows), "score", "lang"), model
    ).collect()
    assert [row.lang_pred for row in predictions[:6]] == [
        "und",
        "und",
        "und",
        "en",
        "ru",
        "de",
    ]
    assert predictions[6].lang_pred in model.languages and predictions[6].score < 0.5
    assert (predictions[7], predictions[8].lang_pred) == (predictions[4], "de")
    assert [row.score for row in predictions[:3]] == [0, 0, 0]
    assert all(0 <= row.score <= 1 and row.lang == "mine" for row in predictions)


def test_handles_empty_input_and_empty_training_set(spark, documents, model):
    assert identify_languages(documents([]), model).collect() == []
    empty_model = fit_language_model(spark.createDataFrame([], SCHEMA))
    assert identify_languages(documents(["words"]), empty_model).first()[2:] == (
        "und",
        0,
        0,
    )


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="too many languages"):
        fit_language_model(spark.range(300).selectExpr("id as lang", "'a' as text"))


def test_held_out_accuracy_on_documents_table(spark, small_dir):
    predictions = collect_by_id(document_languages(spark, small_dir))
    docs = read_table_rows(small_dir)
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1]
    assert {doc["doc_id"] for doc in held_out} == {
        n for n, row in predictions.items() if row.held_out
    }
    assert (
        np.mean(
            [predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out]
        )
        >= 0.97
    )


def reference_buckets(text: str) -> Counter:
    normalised = regex.sub(r"[^\p{L}\p{M}]+", " ", f" {text} ".lower())
    buckets = Counter()
    for end, length in product(range(1, len(normalised) + 1), range(1, 5)):
        state = max(length - end, 0)
        for char in normalised[max(end - length, 0) : end]:
            state = ((state ^ state >> 15) + ord(char)) * 0x9E3779B1 % 2**32
        buckets[state >> 15] += 1
    return buckets


def test_scores_match_reference_naive_bayes(documents, model):
    counts_by_lang = {lang: reference_buckets(text) for lang, text in EXAMPLES[:3]}
    texts = ["d", "die", "is", "и the", "Kinder play", "x-ray 12", "中"]
    for row in identify_languages(documents(texts), model).collect():
        likelihoods = {
            lang: math.prod(
                ((counts[bucket] + 0.1) / (counts.total() + 0.1 * 2**17))
                ** (frequency / 4)
                for bucket, frequency in reference_buckets(row.text).items()
            )
            for lang, counts in counts_by_lang.items()
        }
        assert row.lang_pred == max(likelihoods, key=likelihoods.get)
        posterior = likelihoods[row.lang_pred] / sum(likelihoods.values())
        assert row.score == pytest.approx(posterior, 1e-4)


@pytest.mark.parametrize("part_size", [1, 2, 7, 1000])
def test_ngram_counts_are_independent_of_chunk_size(part_size):
    texts = ["Ab,   -- 12 cdé  f", "1234 !!!!!!!!!", "", "...дети играют  ", "x"]
    actual = [Counter() for _ in texts]
    for text_indices, sizes, features in _NgramHasher(4, 17, part_size)(
        pa.array(texts)
    ):
        for text_index, buckets in zip(
            np.repeat(text_indices, sizes), features.T.tolist()
        ):
            actual[text_index].update(buckets)
    assert actual == [
        reference_buckets(text) if text.upper() != text else {} for text in texts
    ]
