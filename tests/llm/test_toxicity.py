"""Test toxicity scoring. The insults and their misspellings are synthetic test data."""

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from packflow.llm.abuse import (
    ADDRESSED,
    QUOTED,
    REPORTED,
    AbuseScorer,
    Lexicon,
    WordSplitter,
    context_factor,
)
from packflow.llm.lexicon import EDIT_DISCOUNT, LexiconTrie, allowed_edits
from packflow.llm.queries import document_toxicity
from packflow.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_random_edits,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)

LEXICON = Lexicon(
    {"idiot": 1.0, "worthless": 1.0, "scum": 1.0}, {"blorf": 0.8}, frozenset({"idiom"})
)
LABEL_SCHEMA = "doc_id long, toxic int"


def edit_distance(source: str, target: str) -> int:
    """Return the restricted Damerau-Levenshtein (optimal string alignment) distance."""
    rows = [list(range(len(target) + 1))]
    for i, source_char in enumerate(source):
        prev_row, row = rows[-1], [i + 1]
        for j, target_char in enumerate(target):
            costs = [
                row[-1] + 1,
                prev_row[j + 1] + 1,
                prev_row[j] + (source_char != target_char),
            ]
            if i and j and (source_char, target_char) == (target[j - 1], source[i - 1]):
                costs.append(rows[-2][j - 1] + 1)
            row.append(min(costs))
        rows.append(row)
    return rows[-1][-1]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("abé", min_size=1, max_size=11)),
    st.lists(st.text("abé", max_size=16)),
)
def test_trie_weights_match_reference_edit_distance(terms, words):
    words = [
        *words,
        *(term[1:] + "a" for term in terms),
        *("b" + term for term in terms),
    ]
    words += [
        term[:3] + term[3:5][::-1] + term[5:] + "b" * (len(term) % 2) for term in terms
    ]
    expected = []
    for word in words:
        edits = [
            (edit_distance(term, word), allowed_edits(len(term))) for term in terms
        ]
        expected.append(
            max(
                (EDIT_DISCOUNT**n for n, max_edits in edits if n <= max_edits),
                default=0,
            )
        )
    assert (
        LexiconTrie(dict.fromkeys(terms, 1.0), {}).weights(words).tolist() == expected
    )


@pytest.fixture(scope="module")
def meter():
    return AbuseScorer(LEXICON)


@pytest.mark.parametrize(
    ("text", "evidence"),
    [
        ("What an IDIOT!!!", 1),
        ("what an 1d10t", 1),
        ("what an id*ot, an idiiot", 2 * EDIT_DISCOUNT),
        ("wortles", EDIT_DISCOUNT**2),
        ("what an idoit", EDIT_DISCOUNT),
        ("wrothelss", EDIT_DISCOUNT**2),
        ("a scam, an idiom and a patriot", 0),
        ("blorfing about", 0.8),
        ("you are an idiot", ADDRESSED),
        ("Thank you. An idiot came", 1),
        ('The sign read "he isn\'t an idiot" in red', QUOTED),
        ("le panneau « idiot » est rouge", QUOTED),
        ('"Fine." What an idiot. "Fine."', 1),
        ('an unclosed "idiot', 1),
        ("someone called you an idiot", REPORTED),
        ("she said 'idiot' twice", QUOTED * REPORTED),
    ],
)
def test_evidence_is_weighted_by_spelling_and_context(meter, text, evidence):
    actual, _ = meter(pa.array(['you "', text, '" you']))
    assert actual.tolist() == pytest.approx([0, evidence, 0])


def test_handles_edge_case_texts_and_rows(documents):
    abusive_texts = [
        f"{random_text(1, 400_000)} worthless idiot scum",
        "you idiot",
        'the word "idiot" is rude',
    ]
    rows = [
        *enumerate([*abusive_texts, *EDGE_CASE_TEXTS]),
        (1, abusive_texts[1]),
        (None, abusive_texts[1]),
    ]
    docs = with_conflicting_columns(documents(rows), "score", "toxic")
    scores = [
        row.score for row in score_toxicity(docs, ToxicityModel(LEXICON)).collect()
    ]
    is_toxic = [score >= 0.5 for score in scores]
    assert is_toxic == [True, True] + [False] * (len(EDGE_CASE_TEXTS) + 1) + [True] * 2
    assert all(0 <= score <= 1 for score in scores)
    assert score_toxicity(documents([]), ToxicityModel(LEXICON)).collect() == []


def test_lexicon_training_is_robust_to_near_duplicates(spark, documents):
    insults = ["grumbox", "snarfle", "plonkit"]
    toxic = [
        f"{insults[n % 3]} {random_text(n, 40, 300)} {insults[n % 2]}"
        for n in range(30)
    ]
    toxic += [apply_random_edits(f"zebra {toxic[0]} quokka", n, 1) for n in range(40)]
    clean = [f"{random_text(n, 40, 300)} snaffle" for n in range(100, 500)]
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic + clean))]
    labels = spark.createDataFrame(
        [*labels, *labels[:9], (None, 1), (99, None)], LABEL_SCHEMA
    )
    model = fit_toxicity(
        with_conflicting_columns(documents([*toxic, *clean, None]), "toxic"), labels
    )
    assert (set(model.lexicon.terms), model.lexicon.harmless) == (
        set(insults),
        {"snaffle"},
    )
    unseen_docs = documents(
        ["a grumb0x and a snarfel snarfe", "a zebra and a quokka in a snaffle"]
    )
    assert [
        row.score >= 0.5 for row in score_toxicity(unseen_docs, model).collect()
    ] == [True, False]


def test_empty_training_set_uses_only_seed_terms(spark, documents):
    model = fit_toxicity(
        documents([]), spark.createDataFrame([], LABEL_SCHEMA), {"idiot": 1.0}
    )
    assert model == ToxicityModel(Lexicon({"idiot": 1.0}))


def test_toxicity_query_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    results = collect_by_id(document_toxicity(spark, data_dir))
    assert all(
        row.held_out == (zlib.crc32(str(n).encode()) % 5 == 0)
        for n, row in results.items()
    )
    labels = [
        row
        for row in read_table_rows(data_dir, "labels")
        if results[row["doc_id"]].held_out
    ]
    cases = [
        (row["toxic"], row["quality"], results[row["doc_id"]].predicted)
        for row in labels
    ]
    y_true, quality, y_pred = np.array(cases).T
    # Some low-quality texts are still labeled toxic although noise has replaced every insult.
    assert y_pred[(y_true == 1) & (quality == 1)].mean() >= 0.98
    assert (y_pred == y_true).mean() >= 0.98
    assert y_pred[y_true == 0].mean() <= 0.01


def test_learns_many_rare_terms_and_a_long_term(spark, documents):
    rng = random.Random(0)
    insults = [
        "".join(rng.choices("bcdfghjklmnpqruvxyz", k=k)) for k in [8] * 399 + [80]
    ]
    texts = [
        f"{random_text(n, 30, 300)} {insults[n // 10] if n < 4000 else ''}"
        for n in range(12_000)
    ]
    labels = [(n, int(n < 4000)) for n in range(40_000) if n % 5]
    docs = documents(texts)
    model = fit_toxicity(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA), max_examples=len(texts)
    )
    held_out = score_toxicity(docs.filter("doc_id % 5 = 0"), model)
    assert held_out.filter("(score >= 0.5) != (doc_id < 4000)").count() == 0


def reference_evidence(text: str) -> tuple[float, int]:
    text, evidence = f" {text.lower()} ", 0.0
    words = list(re.finditer(r"[^\W_]+(?:[@$*][^\W_]+)*", text))
    for match in words:
        word = match.group().translate(str.maketrans("013457@$", "oieastas"))
        weights = [
            weight for stem, weight in LEXICON.stems.items() if word.startswith(stem)
        ]
        for term, weight in LEXICON.terms.items():
            if (edits := edit_distance(word, term)) <= allowed_edits(len(term)):
                weights.append(weight * EDIT_DISCOUNT**edits)
        if weights and word not in LEXICON.harmless:
            context = text[: match.start()][-160:], text[match.end() :][:160]
            evidence += max(weights) * context_factor(*context)
    return evidence, len(words)


def test_scores_match_reference_regardless_of_chunk_size(documents):
    rng = random.Random(1)
    fragments = [
        "Idiot",
        "1d10t",
        "idiom",
        "wortless",
        "blorfy",
        "you",
        "said",
        "é",
        "$",
        '"',
        ". ",
    ]
    texts = [
        "".join(rng.choices([*fragments, *" " * 9], k=rng.randrange(150)))
        for _ in range(60)
    ]
    expected = np.array([reference_evidence(text) for text in texts]).T
    assert np.allclose(AbuseScorer(LEXICON, part_size=23)(pa.array(texts)), expected)
    logits = (
        -4
        + 4 * np.log1p(expected[0])
        + 2 * np.log1p(100 * expected[0] / (expected[1] + 100))
    )
    scored = score_toxicity(documents(texts), ToxicityModel(LEXICON))
    scores = [row.score for row in scored.collect()]
    assert np.allclose(scores, 1 / (1 + np.exp(-logits)))


@pytest.mark.parametrize("part_size", [1, 3, 1000])
def test_matches_and_extracts_terms_in_text_without_spaces(part_size):
    texts = pa.array(["你这个笨蛋啊idiot笨。蛋", "a b a"])
    evidence, word_counts = AbuseScorer(
        Lexicon({"笨蛋": 0.5, "idiot": 1.0}), part_size
    )(texts)
    assert (evidence.tolist(), word_counts.tolist()) == ([1.5, 0], [6, 3])
    splitter = WordSplitter(part_size)
    assert set(splitter(splitter.shortened(texts)).words) == set(splitter(texts).words)
