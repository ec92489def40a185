"""PCA whitening: rotate and scale embeddings so that their covariance is the identity matrix.

The covariance matrix is never formed, because squaring would lose low-variance components to
rounding error. Each task reduces its centred rows to one triangular factor by blockwise QR, and the
factors are merged by tree reduction. Only the final dims x dims factor is collected to the driver
and passed to ``bidiagonal``.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    arrow_udf,
    col,
    desc,
    expr,
    get,
    lit,
    posexplode,
    size,
    struct,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    when,
    zip_with,
)

from packflow.llm.batches import sizes_to_offsets, apply_per_group
from packflow.llm.bidiagonal import (
    bidiagonalise,
    right_singular_vectors,
    squared_singular_values,
)
from packflow.llm.corpus import with_struct_fields
from packflow.session import scratch_scope, scratch_table

_FACTOR_SCHEMA = "block long, count long, mean binary, triangle binary"
_MERGE_BYTES = 1 << 26


@dataclass(frozen=True)
class Whitening:
    """The principal ``directions`` of ``count`` vectors, as columns in descending variance order.

    ``deviations`` holds their standard deviations and ``explained`` their explained variance ratios.
    The mean is stored as ``anchor + offset``, where the anchor is one of the input vectors, so that
    centring loses no precision even when the data is far from the origin.
    """

    count: int
    anchor: np.ndarray
    offset: np.ndarray
    directions: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-empty and has no null, infinite or NaN elements."""
    # Lambdas bypass codegen. NaN sorts above inf, and array_contains is null given nulls and no match.
    values = vector.cast("array<double>")
    finite = (array_max(values) < math.inf) & ~array_contains(values, -math.inf)
    return finite.eqNullSafe(True)


def fit_whitening(
    vectors: DataFrame,
    components: int | None = None,
    column: str = "embedding",
    fan_in: int = 64,
) -> Whitening:
    """Fit a whitening model with the top ``components`` principal components (all by default).

    Duplicate vectors are included, and population variance is used. Vectors are dropped if they
    fail ``is_finite`` or their length is not the most common one (ties go to the larger length).
    Zero-variance components cannot be whitened, so input with few or identical vectors yields fewer
    components, and empty input yields none. Components with equal variance get an arbitrary
    orthogonal basis. Signs are chosen so that each component's largest-magnitude entry is positive.

    Each task merges ``fan_in`` factors, or fewer if they are large.
    """
    df = vectors.select(col(column).cast("array<double>").alias("vector"))
    df = df.filter(is_finite(col("vector")))
    length_counts = df.groupBy(size("vector").alias("dims")).count()
    most_common = length_counts.orderBy(desc("count"), desc("dims")).first()
    if most_common is None:
        return Whitening(0, *np.zeros((2, 0)), np.zeros((0, 0)), *np.zeros((2, 0)))
    df = df.filter(size("vector") == most_common.dims)
    anchor = np.array(df.first().vector)
    count, offset, r_factor = _compute_factor(df, anchor, fan_in)

    scale = np.abs(r_factor).max() or 1.0
    diagonal, superdiagonal, right_transform = bidiagonalise(r_factor / scale)
    eigenvalues = squared_singular_values(diagonal, superdiagonal)
    tolerance = 16 * np.finfo(float).eps * max(len(anchor), math.sqrt(count))
    top_eigenvalues = eigenvalues[eigenvalues > eigenvalues[0] * tolerance**2][
        :components
    ]
    directions = right_transform @ right_singular_vectors(
        diagonal, superdiagonal, top_eigenvalues
    )
    directions *= np.sign(
        directions[np.abs(directions).argmax(axis=0), np.arange(len(top_eigenvalues))]
    )
    std_devs = scale * np.sqrt(top_eigenvalues / count)
    return Whitening(
        count, anchor, offset, directions, std_devs, top_eigenvalues / eigenvalues.sum()
    )


def whiten(
    vectors: DataFrame, model: Whitening, column: str = "embedding"
) -> DataFrame:
    """Add ``whitened``: each vector centred, projected onto the model's components and standardised.

    The result is null if a vector fails ``is_finite`` or does not match the model's dimension. Rows,
    including duplicates, are transformed independently with no shuffle.
    """
    broadcast_model = vectors.sparkSession.sparkContext.broadcast(model)

    def project(batch: pa.Array) -> pa.Array:
        local_model = broadcast_model.value
        null_mask = batch.is_null()
        centred = (
            _to_matrix(batch.drop_null(), len(local_model.anchor))
            - local_model.anchor
            - local_model.offset
        )
        values = centred @ local_model.directions / local_model.deviations
        offsets = sizes_to_offsets(
            ~null_mask.to_numpy(zero_copy_only=False) * values.shape[1]
        )
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), values.ravel(), mask=null_mask
        )

    vector = col(column).cast("array<double>")
    valid_vector = when(is_finite(vector) & (size(vector) == len(model.anchor)), vector)
    whitened = arrow_udf(project, "array<double>")(valid_vector)
    return with_struct_fields(vectors, struct(whitened.alias("whitened")))


def identity_error(whitened: DataFrame, model: Whitening, fan_in: int = 64) -> float:
    """Return the maximum absolute difference between the ``whitened`` covariance and the identity.

    This measures solver error on the training data, and drift on other data. Returns 0 if the model
    has no components.
    """
    if not (n_components := len(model.deviations)):
        return 0.0
    df = whitened.select(col("whitened").alias("vector")).dropna()
    count, _, r_factor = _compute_factor(df, np.zeros(n_components), fan_in)
    return float(
        np.abs(r_factor.T @ r_factor / max(count, 1) - np.eye(n_components)).max()
    )


def whitening_report(
    vectors: DataFrame, components: int, column: str = "embedding"
) -> DataFrame:
    """Whiten integer vectors (e.g. quantised embeddings), returning a row per vector and component.

    The output has ``vec_id``, ``component`` (1-based), ``whitened``, ``explained`` and two fit
    diagnostics. ``deviation`` is the exact squared distance from the mean times the square of the
    vector count ``n``, or null if that overflows a long. ``identity_error`` is the same in all rows.
    Vectors dropped by ``fit_whitening`` are omitted.
    """
    df = vectors.select("vec_id", col(column).cast("array<long>").alias("embedding"))
    model = fit_whitening(df, components)
    df = df.filter(
        is_finite(col("embedding")) & (size("embedding") == len(model.anchor))
    )
    dim_sums = (
        df.select(posexplode("embedding")).groupBy("pos").agg(try_sum("col")).collect()
    )
    n = lit(model.count).cast("long")
    whitened = whiten(df, model)
    scaled_diffs = zip_with(
        "embedding",
        lit([total for _, total in sorted(dim_sums)]).cast("array<long>"),
        lambda value, total: try_subtract(try_multiply(n, value), total),
    )
    deviation = aggregate(
        scaled_diffs,
        lit(0).cast("long"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )
    with_deviation = whitened.select("vec_id", deviation.alias("deviation"), "whitened")
    return with_deviation.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(lit(model.explained.tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
        lit(identity_error(whitened, model)).alias("identity_error"),
    )


class _Factor(NamedTuple):
    """A block's row count, mean, and R factor from the QR factorisation of its centred rows."""

    count: int
    mean: np.ndarray
    triangle: np.ndarray

    @classmethod
    def merged(cls, factors: Sequence["_Factor"]) -> "_Factor":
        """Merge factors, adding one correction row each to recentre them on the combined mean."""
        counts, means, r_factors = zip(*factors)
        mean = np.average(means, axis=0, weights=counts)
        corrections = np.sqrt(counts)[:, None] * (np.array(means) - mean)
        return cls(
            sum(counts),
            mean,
            np.linalg.qr(np.vstack([*r_factors, corrections]), mode="r"),
        )

    @classmethod
    def of_nothing(cls, dims: int) -> "_Factor":
        return cls(0, np.zeros(dims), np.zeros((dims, dims)))

    @classmethod
    def from_row(cls, row: dict) -> "_Factor":
        mean = np.frombuffer(row["mean"])
        return cls(
            row["count"], mean, np.frombuffer(row["triangle"]).reshape(-1, len(mean))
        )

    def to_table(self, block_id: int) -> pa.Table:
        binary_columns = {
            "mean": [self.mean.tobytes()],
            "triangle": [self.triangle.tobytes()],
        }
        return pa.table({"block": [block_id], "count": [self.count], **binary_columns})


def _compute_factor(df: DataFrame, anchor: np.ndarray, fan_in: int) -> _Factor:
    fan_in = max(2, min(fan_in, _MERGE_BYTES // (8 * len(anchor) ** 2)))
    with scratch_scope(df.sparkSession):
        factors = scratch_table(
            df.mapInArrow(partial(_factorize_partition, anchor), _FACTOR_SCHEMA)
        )
        max_block_id = factors.agg(F.max("block")).first()[0]
        if max_block_id is None:
            return _Factor.of_nothing(len(anchor))
        while max_block_id:
            groups = factors.withColumn("block", expr(f"block div {fan_in}")).groupBy(
                "block"
            )
            factors, max_block_id = (
                apply_per_group(groups, _merge_factors, _FACTOR_SCHEMA),
                max_block_id // fan_in,
            )
        (row,) = factors.collect()
        return _Factor.from_row(row.asDict())


def _factorize_partition(
    anchor: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    factor = _Factor.of_nothing(len(anchor))
    for batch in filter(len, batches):
        block = _to_matrix(batch["vector"], len(anchor)) - anchor
        mean = block.mean(axis=0)
        factor = _Factor.merged([factor, _Factor(len(block), mean, block - mean)])
    if factor.count:
        yield from factor.to_table(TaskContext.get().partitionId()).to_batches()


def _merge_factors(factors: pa.Table) -> pa.Table:
    rows = factors.sort_by("mean").to_pylist()
    return _Factor.merged([_Factor.from_row(row) for row in rows]).to_table(
        rows[0]["block"]
    )


def _to_matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), dims)
