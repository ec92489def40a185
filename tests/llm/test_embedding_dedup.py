"""Tests for embedding near-duplicate detection against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from packflow.llm.embedding_dedup import (
    SearchSettings,
    find_embedding_duplicates,
    route_blocks,
)
from packflow.llm.hnsw import SmallWorld
from packflow.llm.queries import embedding_components
from packflow.llm.vector_shards import Shard, Vectors
from tests.llm.support import (
    collect_by_id,
    connected_components,
    read_table_rows,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_neighbours(vectors: np.ndarray) -> dict[int, list[int]]:
    is_similar = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    np.fill_diagonal(is_similar, False)
    return {
        vec_id: np.flatnonzero(row).tolist() for vec_id, row in enumerate(is_similar)
    }


@pytest.mark.parametrize("size", [1, 2, 17, 3000])
def test_hnsw_finds_nearest_neighbours(size):
    rng = np.random.default_rng(size)
    vectors = normalize_vectors(rng.standard_normal((size, 24))).astype(np.float32)
    queries = normalize_vectors(rng.standard_normal((200, 24))).astype(np.float32)
    graph = SmallWorld.build(vectors, degree=16, beam=48)
    assert (
        np.mean(
            graph.search(queries, 48)[0][:, 0] == (queries @ vectors.T).argmax(axis=1)
        )
        >= 0.97
    )
    assert len(graph.layers) == {1: 1, 2: 1, 17: 2, 3000: 3}[size]


def test_finds_pairs_clusters_chains_and_exact_duplicates_across_shards(spark):
    rng = np.random.default_rng(0)
    base = rng.standard_normal((1500, 32))
    perturbed = base[:300] + 0.42 * rng.standard_normal((300, 32))
    cluster = base[300] + 0.2 * rng.standard_normal((600, 32))
    angles = np.arange(12)[:, None] * 0.3
    chain = np.cos(angles) * base[301] + np.sin(angles) * base[302]
    vectors = rng.permutation(
        np.vstack([base, perturbed, cluster, chain, np.tile(perturbed[0], (50, 1))])
    )
    df = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    rows = collect_by_id(
        find_embedding_duplicates(df, 0.9, SearchSettings(shard_size=900)), "vec_id"
    )

    neighbours = brute_force_neighbours(vectors)
    component_ids = connected_components(neighbours)
    assert all(rows[n].n_links <= len(neighbours[n]) for n in neighbours)
    assert (
        np.mean(
            [rows[n].n_links / len(neighbours[n]) for n in neighbours if neighbours[n]]
        )
        >= 0.99
    )
    assert (
        np.mean([rows[n].component_id == component_ids[n] for n in neighbours]) >= 0.995
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows.values())
    assert all(row.beam > 1 and row.audited_recall >= 0.98 for row in rows.values())


@pytest.mark.parametrize(("rack_bytes", "racks_per_pass"), [(8000, 4), (16000, 1)])
def test_compares_each_shard_pair_once_across_passes(spark, rack_bytes, racks_per_pass):
    rng = np.random.default_rng(1)
    clusters = {
        dims: 1 + 0.01 * rng.standard_normal((n, dims))
        for dims, n in [(8, 220), (5, 50)]
    }
    vectors = [vector for cluster in clusters.values() for vector in cluster.tolist()]
    settings = SearchSettings(
        shard_size=20, rack_bytes=rack_bytes, racks_per_pass=racks_per_pass
    )
    df = spark.createDataFrame(enumerate(vectors), SCHEMA)
    rows = collect_by_id(find_embedding_duplicates(df, 0.9, settings), "vec_id")
    assert [rows[n][1:3] for n in range(270)] == [(219, 0)] * 220 + [(49, 220)] * 50


def test_handles_empty_shards_from_hash_partitioning(spark):
    df = spark.createDataFrame([(n, [1.0, 0.01 * n]) for n in range(8)], SCHEMA)
    result_df = find_embedding_duplicates(df, 0.9, SearchSettings(shard_size=1))
    assert [row[1:3] for row in result_df.collect()] == [(7, 0)] * 8


def test_routes_shard_once_to_each_earlier_rack(spark):
    blocks_df = spark.range(100).selectExpr("id as shard", "id div 25 as rack")
    counts_df = (
        route_blocks(blocks_df, range(1, 3), lanes=2).groupBy("rack", "passing").count()
    )
    counts = {(rack, passing): count for rack, passing, count in counts_df.collect()}
    assert counts == {
        (1, False): 2 * 25,
        (1, True): 50,
        (2, False): 2 * 25,
        (2, True): 25,
    }


@pytest.mark.parametrize("kind", [np.float32, np.float64])
def test_shard_serialisation_is_lossless_and_compact(kind):
    values = np.random.default_rng(2).standard_normal((1000, 64)).astype(kind)
    vectors = Vectors(values.astype(np.float64))
    ids = np.arange(1000)
    layers = SmallWorld.build(vectors.units, degree=16, beam=48).layers
    block = Shard(ids, ids + 1, vectors, layers, beam=8).pack()
    shard = Shard.unpack(block)
    assert np.array_equal(np.frexp(shard.vectors.values)[0], np.frexp(values)[0])
    assert (shard.beam, shard.class_ids[-1], shard.copies[-1]) == (8, 999, 1000)
    assert len(block) < values.nbytes + 90 * len(values)


def test_handles_edge_case_vectors_and_ids(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf]]
    above_threshold, below_threshold = (
        [math.cos(angle), math.sin(angle)]
        for angle in math.acos(0.9) * np.array([0.999999, -1.000001])
    )
    valid = [
        [1.0, 0.0],
        [1e300, 0.0],
        above_threshold,
        below_threshold,
        [1.0, 0.0, 0.0],
        [2.0],
        [3.0],
    ]
    rows = [
        *enumerate([*valid, *invalid, *invalid]),
        (0, [1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "vector", "digest", "kept"
    )
    actual = collect_by_id(find_embedding_duplicates(df), "vec_id")
    assert [actual[n][1:3] for n in range(7)] == [
        (2, 0),
        (2, 0),
        (2, 0),
        (0, 3),
        (0, 4),
        (1, 5),
        (1, 5),
    ]
    assert [actual[n][1:4] for n in range(7, len(actual))] == [
        (0, n, True) for n in range(7, 19)
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_finds_injected_near_duplicates_in_embeddings_table(spark, small_dir, tmp_path):
    embeddings = np.array(
        [row["embedding"] for row in read_table_rows(small_dir, "embeddings")]
    )
    noise = 0.05 * np.random.default_rng(0).standard_normal(embeddings[:100].shape)
    vectors = np.vstack([embeddings, embeddings[:100] + noise])
    df = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    neighbours = brute_force_neighbours(vectors)
    actual = collect_by_id(embedding_components(spark, str(tmp_path)), "vec_id")
    assert {n: row.n_links for n, row in actual.items()} == {
        n: len(neighbours[n]) for n in neighbours
    }
    assert sum(map(len, neighbours.values())) > 180
