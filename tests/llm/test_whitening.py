"""Test whitening against a dense decomposition, including ill-conditioned covariance matrices."""

import math

import numpy as np
import pytest

from packflow.llm.bidiagonal import (
    bidiagonalise,
    right_singular_vectors,
    squared_singular_values,
)
from packflow.llm.whitening import (
    fit_whitening,
    identity_error,
    whiten,
    whitening_report,
)
from tests.llm.support import collect_by_id, read_table_rows, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"
SPECTRA = {
    "single": [3.0],
    "spread": np.linspace(1, 9, 40),
    "wide": np.linspace(1, 1.2, 300),
    "graded": 10.0 ** -np.arange(12),
    "equal": np.ones(30),
    "tied": np.repeat([5.0, 2.0, 1.0], 9),
    "close": 1 + 1e-13 * np.arange(25),
    "singular": [4, 3, 3, 0, 0, 0],
}


def random_orthogonal_matrix(rng: np.random.Generator, size: int) -> np.ndarray:
    return np.linalg.qr(rng.standard_normal((size, size)))[0]


def make_embeddings_df(spark, matrix: np.ndarray):
    return spark.createDataFrame(enumerate(matrix.astype(float).tolist()), SCHEMA)


def assert_decomposes(matrix: np.ndarray) -> None:
    diagonal, superdiagonal, right_transform = bidiagonalise(matrix)
    sigma_sq = squared_singular_values(diagonal, superdiagonal)
    expected = np.linalg.svdvals(matrix)
    assert np.sqrt(sigma_sq) == pytest.approx(expected, rel=0, abs=1e-13 * expected[0])
    sigma_sq = sigma_sq[sigma_sq > 1e-26 * sigma_sq[0]]
    vectors = right_transform @ right_singular_vectors(
        diagonal, superdiagonal, sigma_sq
    )
    assert np.abs(vectors.T @ vectors - np.eye(len(sigma_sq))).max() < 1e-12
    assert (
        np.abs(matrix.T @ (matrix @ vectors) - vectors * sigma_sq).max()
        < 1e-11 * sigma_sq[0]
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_solver_handles_difficult_spectra(name):
    for seed in range(1 if name == "wide" else 20):
        rng = np.random.default_rng(seed)
        size = len(SPECTRA[name])
        assert_decomposes(
            random_orthogonal_matrix(rng, size)
            * SPECTRA[name]
            @ random_orthogonal_matrix(rng, size)
        )


def test_solver_handles_exact_zeros_and_ties():
    rng = np.random.default_rng(0)
    for size in rng.integers(2, 12, 600):
        matrix = np.diag(rng.integers(0, 3, size)) + np.diag(
            rng.integers(0, 2, size - 1), 1
        )
        if matrix.any():
            assert_decomposes(matrix.astype(float))
    superdiagonal = np.tile([1.0, 1.0, 1.0, 1.0, 1e-14], 6)[:-1]
    assert_decomposes(
        np.diag(np.tile([3.0, 2.0, 1.0, 2.0, 3.0], 6)) + np.diag(superdiagonal, 1)
    )


def test_small_singular_values_retain_relative_accuracy():
    diagonal = np.random.default_rng(1).permutation(10.0 ** -np.arange(0, 60, 3))
    sigma_sq = squared_singular_values(diagonal, diagonal[1:] / 3)
    assert np.log(sigma_sq).sum() == pytest.approx(
        2 * np.log(diagonal).sum(), rel=0, abs=1e-11
    )


def test_tree_reduction_preserves_low_variance_components(spark):
    rng = np.random.default_rng(2)
    matrix = (
        rng.standard_normal((900, 10))
        * 10.0 ** -np.arange(10)
        @ random_orthogonal_matrix(rng, 10)
        + 3
    )
    df = make_embeddings_df(spark, matrix).repartition(7)
    model = fit_whitening(df, fan_in=2)
    expected = np.linalg.svdvals(matrix - matrix.mean(axis=0)) / 30
    assert model.deviations == pytest.approx(expected, rel=1e-6, abs=0)
    whitened = np.array([row.whitened for row in whiten(df, model).collect()])
    error = np.abs(np.cov(whitened.T, bias=True) - np.eye(10)).max()
    assert error < 1e-5
    assert identity_error(whiten(df, model), model) == pytest.approx(error, abs=1e-9)
    scaled_df = whiten(
        make_embeddings_df(spark, 2 * matrix - matrix.mean(axis=0)), model
    )
    assert identity_error(scaled_df, model) == pytest.approx(3, abs=1e-4)


def test_report_is_accurate_for_quantised_embeddings_with_large_offset(
    spark, small_dir
):
    embeddings = np.array(
        [row["embedding"] for row in read_table_rows(small_dir, "embeddings")]
    )
    points = np.floor(100 * embeddings).astype(np.int64) + 10**12
    n = len(embeddings)
    report = (
        whitening_report(make_embeddings_df(spark, points), 20)
        .orderBy("vec_id", "component")
        .toPandas()
    )
    scaled_centred = n * points - points.sum(axis=0)
    eigvals, eigvecs = (
        array[..., ::-1]
        for array in np.linalg.eigh(np.cov(scaled_centred.T / n, bias=True))
    )
    expected = scaled_centred / n @ eigvecs[:, :20] / np.sqrt(eigvals[:20])
    actual = report.whitened.to_numpy().reshape(n, 20)
    assert (
        np.abs(actual * np.sign((actual * expected).sum(axis=0)) - expected).max()
        < 1e-10
    )
    assert report.explained[:20].tolist() == pytest.approx(
        eigvals[:20] / eigvals.sum(), rel=1e-12
    )
    assert report.deviation[::20].tolist() == (scaled_centred**2).sum(axis=1).tolist()
    assert report.component[:20].tolist() == list(range(1, 21))
    assert set(report.n) == {n} and report.identity_error.max() < 1e-12


def test_handles_invalid_vectors_duplicates_and_equal_variances(spark):
    valid_vectors = [
        [1.0, 0.0, 7.0],
        [-1.0, 0.0, 7.0],
        [0.0, 1.0, 7.0],
        [0.0, -1.0, 7.0],
    ]
    invalid_vectors = [
        None,
        [],
        [1.0, None, 0.0],
        [math.nan, 0.0, 0.0],
        [math.inf, 0.0, 0.0],
        [1.0],
    ]
    rows = [
        *enumerate(valid_vectors + invalid_vectors),
        *((None, vector) for vector in valid_vectors),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "whitened", "vector", "count"
    )
    model = fit_whitening(df, components=3)
    assert (model.count, model.explained.tolist()) == (8, pytest.approx([0.5, 0.5]))
    rows_by_id = collect_by_id(whiten(df, model).where("vec_id is not null"), "vec_id")
    assert [math.hypot(*rows_by_id[n].whitened) for n in range(4)] == pytest.approx(
        [math.sqrt(2)] * 4
    )
    assert [(rows_by_id[n].whitened, rows_by_id[n].vector) for n in range(4, 10)] == [
        (None, "mine")
    ] * 6
    assert identity_error(whiten(df, model), model) < 1e-14


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5])
def test_zero_variance_yields_no_components(spark, vectors):
    df = spark.createDataFrame(list(enumerate(vectors)), SCHEMA)
    assert whitening_report(df, 32).collect() == []


def test_fewer_vectors_than_dimensions(spark):
    matrix = np.random.default_rng(3).integers(-9, 9, (4, 30))
    rows = whitening_report(
        with_conflicting_columns(make_embeddings_df(spark, matrix), "pos", "n"), 32
    ).collect()
    assert sorted(row.component for row in rows) == [1] * 4 + [2] * 4 + [3] * 4
    assert rows[0].identity_error < 1e-13
