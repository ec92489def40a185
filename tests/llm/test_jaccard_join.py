"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, size

from packflow.llm import jaccard_join as module
from packflow.llm.jaccard_join import drop_near_duplicates, jaccard_join
from packflow.llm.queries import shingle_components
from packflow.llm.set_index import SetIndex
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_query_matches_sql,
    collect_by_id,
    connected_components,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)


def shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_neighbours(sets: dict[int, set], percent: int) -> dict[int, list[int]]:
    return {
        set_id: [
            other_id
            for other_id, b in sets.items()
            if other_id != set_id and a and 100 * len(a & b) >= percent * len(a | b)
        ]
        for set_id, a in sets.items()
    }


def build_set_index(sets: list[set], percent: int) -> SetIndex:
    counts = Counter(token for tokens in sets for token in tokens)
    shared_tokens = [
        sorted((t for t in tokens if counts[t] > 1), key=lambda t: (counts[t], t))
        for tokens in sets
    ]
    shared_sizes = np.array([len(s) for s in shared_tokens])
    sizes = np.array([len(s) for s in sets])
    return SetIndex(np.concatenate(shared_tokens), shared_sizes, sizes, percent)


@pytest.mark.parametrize("percent", [30, 60, 85, 100])
def test_set_index_matches_brute_force(percent):
    rng = random.Random(percent)
    bases = [rng.sample(range(1, 200), rng.randrange(3, 60)) for _ in range(8)]
    sets = [
        {0, *base[rng.randrange(3) :], *rng.sample(range(3000), rng.randrange(4))}
        for base in rng.choices(bases, k=200)
    ]
    matches = build_set_index(sets, percent).answers(np.ones(len(sets), bool))
    assert {
        set_id: neighbours.tolist() for set_id, neighbours in matches
    } == brute_force_neighbours(dict(enumerate(sets)), percent)


def test_similar_sets_share_one_index_probe(monkeypatch):
    index = build_set_index([{*range(100), 1000 + n} for n in range(50)], 85)
    probes = []
    original_candidates = index._candidates
    monkeypatch.setattr(
        index,
        "_candidates",
        lambda *args: probes.append(args) or original_candidates(*args),
    )
    assert [len(neighbours) for _, neighbours in index.answers(np.ones(50, bool))] == [
        49
    ] * 50
    assert len(probes) == 1


@pytest.mark.parametrize(
    ("width", "percent", "block_sets"), [(4, 85, 256), (5, 80, 16)]
)
def test_join_matches_brute_force_on_clusters_chains_and_edge_cases(
    documents, width, percent, block_sets
):
    long_text = random_text(1, 30_000)
    chain = [random_text(2, 100)]
    for seed in range(40):
        chain.append(apply_random_edits(chain[-1], seed, 1))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(long_text, 3, 200),
        *chain,
        "A B",
        "a  b",
        "É",
        "é",
    ]
    texts += [
        apply_random_edits(random_text(4, 120), seed, seed % 6, vocabulary=9)
        for seed in range(120)
    ]
    # Groups with a common prefix that match directly, only transitively, and not at all.
    texts += [f"{random_text(5, 100)} serial{n % 7}" for n in range(9)]
    texts += [
        random_text(6, 100),
        *(f"{random_text(6, 100)} {random_text(100 + n, 15)}" for n in range(9)),
    ]
    texts += [f"{random_text(7, 100)} {random_text(200 + n, 15)}" for n in range(9)]
    texts = dict(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    neighbours = brute_force_neighbours(sets, percent)
    component_ids = connected_components(neighbours)
    rows = collect_by_id(
        jaccard_join(documents(texts.items()), width, percent, block_sets)
    )
    assert {
        n: (row.n_shingles, row.n_links, row.component_id) for n, row in rows.items()
    } == {n: (len(sets[n]), len(neighbours[n]), component_ids[n]) for n in texts}
    components_df = jaccard_join(
        documents(texts.items()), width, percent, block_sets, count_links=False
    )
    assert (
        dict(components_df.select("doc_id", "component_id").collect()) == component_ids
    )


def test_join_scales_linearly_with_near_duplicate_cluster_size(documents, monkeypatch):
    avg_fanouts = []
    original_join_blocks = module._join_blocks

    def join_blocks_spy(sets_df, assignments_df, *args):
        avg_fanouts.append(
            assignments_df.agg(F.sum(size("others")) / count("*")).first()[0] or 0
        )
        return original_join_blocks(sets_df, assignments_df, *args)

    monkeypatch.setattr(module, "_join_blocks", join_blocks_spy)
    cluster_df = documents(
        [apply_random_edits(random_text(1, 300), seed, 2) for seed in range(1500)]
    )
    joined_df = jaccard_join(cluster_df, block_sets=32, count_links=False)
    assert joined_df.select("component_id").distinct().collect() == [(0,)]
    # An all-pairs block join would replicate each set to 47 block pairs.
    assert sum(avg_fanouts) < 6


def test_texts_differing_only_by_serial_number_form_one_component(spark):
    text = concat_ws(" ", lit(random_text(1, 40)), "id")
    joined_df = jaccard_join(
        spark.range(50_000).select(col("id").alias("doc_id"), text.alias("text"))
    )
    assert joined_df.groupBy("n_links", "component_id").count().collect() == [
        (49_999, 0, 50_000)
    ]


def test_dedup_uses_inclusive_threshold_and_handles_edge_case_rows(documents):
    words = [f"w{n}" for n in range(20)]
    rows = [
        (n, " ".join(part)) for n, part in enumerate([words, words[:17], words[4:]])
    ]
    docs_df = with_conflicting_columns(
        documents([*rows, rows[0], (None, "x"), (7, None)]), "digest", "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df, width=1, percent=85)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(collect_by_id(deduplicated_df)) == [0, 2, 7]


def test_empty_input_returns_no_rows(documents):
    assert jaccard_join(documents([])).collect() == []


def test_shingle_components_matches_reference_sql(spark, small_dir):
    assert_query_matches_sql(spark, shingle_components, small_dir)
