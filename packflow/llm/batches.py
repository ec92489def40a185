"""Helpers for running Python functions over Arrow batches limited by bytes rather than rows."""

import gc
import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from packflow.llm.corpus import with_struct_fields

SLICE_BYTES = 1 << 22

_MAX_CACHED_LENGTH = 32


def slice_by_bytes(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string array into contiguous slices of similar size, up to about ``limit`` bytes.

    Strings are never split, so a slice may exceed its target size by less than its last string.
    """
    sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + 1
    total = int(sizes.sum())
    target_offsets = np.linspace(0, total, -(-total // limit) + 1)
    boundaries = np.unique(
        np.searchsorted(np.cumsum(sizes) - sizes, target_offsets)
    ).tolist()
    return map(slice, boundaries, boundaries[1:])


def with_arrow_columns(
    df: DataFrame,
    schema: str,
    func: Callable[..., Sequence],
    *inputs: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to the input columns as Arrow arrays.

    Each call receives about ``slice_bytes`` of the first input. Non-input columns stay in the JVM.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for row_slice in slice_by_bytes(arrays[0], slice_bytes):
                outputs = func(*(array[row_slice] for array in arrays))
                columns = [
                    pa.array(column, field.type)
                    for column, field in zip(outputs, fields)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    input_struct = struct(*(column.alias(f"_{n}") for n, column in enumerate(inputs)))
    return with_struct_fields(df, arrow_udf(process_batches, return_type)(input_struct))


def apply_per_group(
    groups: GroupedData, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` with any callable; Spark itself requires a function with type hints."""

    def process_group(group: pa.Table) -> pa.Table:
        return func(group)

    return groups.applyInArrow(process_group, schema)


def broadcast_factory[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Broadcast ``factory`` and return a getter that calls it lazily, once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        cache = broadcast.value
        if "result" not in cache:
            # A reused worker may still hold objects created for an earlier job.
            gc.collect()
            cache["result"] = pickle.loads(cache["build"])()
        return cache["result"]

    return get_or_create


def flatten_strings(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and n + 1 offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def unflatten_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of ``flatten_strings``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list(values: pa.Array) -> list:
    """Convert a string array to a Python list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive runs to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices ``start, ..., start + size - 1`` of every run."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


class StringMemoizer:
    """Memoizes an expensive function over distinct strings, using a bounded cache.

    Only short strings are cached. When the cache exceeds ``limit`` entries, the newer half is
    evicted, because frequent strings tend to appear early.
    """

    def __init__(
        self, func: Callable[[pa.Array], list], kind: pa.DataType, limit: int = 800_000
    ):
        self._compute = func
        self._kind = kind
        self._limit = limit
        self._known = {}

    def __call__(self, strings: pa.Array) -> pa.Array:
        encoded = pc.dictionary_encode(strings)
        cache = self._known
        keys = to_list(encoded.dictionary)
        values = list(map(cache.get, keys))
        cache_misses = [i for i, value in enumerate(values) if value is None]
        computed = self._compute(
            encoded.dictionary.take(pa.array(cache_misses, pa.int64()))
        )
        for i, value in zip(cache_misses, computed):
            values[i] = value
            if len(keys[i]) <= _MAX_CACHED_LENGTH:
                cache[keys[i]] = value
        if len(cache) > self._limit:
            self._known = dict(islice(cache.items(), self._limit // 2))
        return pa.array(values, self._kind).take(encoded.indices)
