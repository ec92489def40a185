"""Duplicate hash detection for corpora that produce several hashes per word.

Most word n-grams are unique, and as Spark rows they would be many times larger than the corpus.
They are therefore shuffled in packed blocks, at about nine bytes per occurrence, and only the
duplicates are expanded into rows.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from packflow.llm.batches import slice_by_bytes, apply_per_group, to_list
from packflow.llm.corpus import text_or_empty
from packflow.llm.words import mix64

FAN_OUT_SETTING = "spark.packflow.llm.fanOut"

_DEFAULT_FAN_OUT = 1024
_BUCKET_TEXT_BYTES = 1 << 22
_OUTPUT_ROWS = 1 << 16
_OCCURRENCE_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("position", "<i4"), ("surplus", "<i4")]
)
_BLOCK_SCHEMA = "bucket long, keys binary, places binary"

Extractor = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray, np.ndarray | int]]


def find_repeated_keys(
    docs: DataFrame, extract: Extractor, count_up_to: int = 2
) -> DataFrame:
    """Return all occurrences of repeated keys: ``key``, ``doc_id``, ``position``, ``frequency``.

    ``extract`` maps UTF-8 texts to 64-bit keys, along with each key's text index and position.
    ``frequency`` is the key's occurrence count, capped at ``count_up_to``.

    Keys are hash-partitioned into fixed-size buckets, so the bucket count scales with the corpus.
    A task sends at most ``count_up_to`` occurrences of a key to its bucket. Surplus occurrences are
    already known to be frequent and are distributed round-robin to avoid skew from hot keys. If the
    bucket count exceeds ``spark.packflow.llm.fanOut``, partitioning runs in multiple passes to keep
    the blocks large.
    """
    spark = docs.sparkSession
    texts_df = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    text_bytes = texts_df.agg(F.sum(length("text"))).first()[0] or 0
    num_buckets = max(
        text_bytes / _BUCKET_TEXT_BYTES, 2 * spark.sparkContext.defaultParallelism
    )
    fan_out = int(spark.conf.get(FAN_OUT_SETTING, str(_DEFAULT_FAN_OUT)))
    num_passes = math.ceil(math.log(num_buckets, fan_out))
    partitioner = _RadixPartitioner(
        math.ceil(num_buckets ** (1 / num_passes)), num_passes, count_up_to
    )

    # Sort so that partitioning is deterministic across task retries, regardless of input order.
    sorted_df = texts_df.sortWithinPartitions("doc_id")
    blocks_df = sorted_df.mapInArrow(
        partial(partitioner.from_texts, extract), _BLOCK_SCHEMA
    )
    for digit_index in range(1, num_passes):
        blocks_df = apply_per_group(
            blocks_df.groupBy("bucket"),
            partial(partitioner.from_blocks, digit_index),
            _BLOCK_SCHEMA,
        )
    output_schema = "key long, doc_id long, position int, frequency int"
    return apply_per_group(
        blocks_df.groupBy("bucket"),
        partial(_filter_repeated_keys, count_up_to),
        output_schema,
    )


@dataclass(frozen=True)
class _RadixPartitioner:
    """Multi-pass partitioner in which each pass sets one bucket id digit from the key's hash."""

    radix: int
    passes: int
    count_up_to: int

    def from_texts(
        self, extract: Extractor, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slice_by_bytes(batch["text"]):
                keys, doc_indices, positions = extract(to_list(batch["text"][part]))
                if len(keys):
                    occurrences = np.zeros(len(keys), _OCCURRENCE_DTYPE)
                    occurrences["doc_id"] = batch["doc_id"][part].to_numpy()[
                        doc_indices
                    ]
                    occurrences["position"] = positions
                    initial_bucket = (
                        int(mix64(occurrences["doc_id"][:1])[0])
                        % self.radix**self.passes
                    )
                    yield from self._deal(
                        keys, occurrences, initial_bucket, 0
                    ).to_batches()

    def from_blocks(self, digit_index: int, blocks: pa.Table) -> pa.Table:
        keys, occurrences = _unpack(blocks)
        order = np.lexsort((keys, occurrences["position"], occurrences["doc_id"]))
        return self._deal(
            keys[order],
            occurrences.take(order),
            blocks["bucket"][0].as_py(),
            digit_index,
        )

    def _deal(
        self, keys: np.ndarray, occurrences: np.ndarray, bucket: int, digit_index: int
    ) -> pa.Table:
        self._mark_surplus(keys, occurrences["surplus"])
        place_value = self.radix**digit_index
        digits = (mix64(keys) // place_value % self.radix).astype(
            np.min_scalar_type(self.radix)
        )
        surplus_indices = np.flatnonzero(occurrences["surplus"])
        digits[surplus_indices] = np.arange(len(surplus_indices)) % self.radix
        order = np.argsort(digits, kind="stable")
        sizes = np.bincount(digits)
        indices_by_bucket = np.split(order, np.cumsum(sizes[sizes > 0])[:-1])
        return pa.table(
            {
                "bucket": bucket
                + (np.flatnonzero(sizes) - bucket // place_value % self.radix)
                * place_value,
                "keys": [keys[indices].tobytes() for indices in indices_by_bucket],
                "places": [
                    _compress(occurrences.take(indices))
                    for indices in indices_by_bucket
                ],
            }
        )

    def _mark_surplus(self, keys: np.ndarray, surplus: np.ndarray) -> None:
        limit = self.count_up_to
        sorted_keys = np.sort(keys)
        hot_keys = np.unique(
            sorted_keys[limit:][sorted_keys[limit:] == sorted_keys[:-limit]]
        )
        if len(hot_keys):
            nearest_hot_keys = hot_keys.take(
                np.searchsorted(hot_keys, keys), mode="clip"
            )
            hot_indices = np.flatnonzero((nearest_hot_keys == keys) & (surplus == 0))
            hot_indices = hot_indices[np.argsort(keys[hot_indices], kind="stable")]
            surplus[hot_indices[limit:]] = (
                keys[hot_indices[limit:]] == keys[hot_indices[:-limit]]
            )


def _compress(occurrences: np.ndarray) -> bytes:
    """Delta-encode the document ids in place, then byte-shuffle and compress with zstd."""
    occurrences["doc_id"] = np.diff(occurrences["doc_id"], prepend=0)
    byte_planes = occurrences.view(np.uint8).reshape(-1, _OCCURRENCE_DTYPE.itemsize).T
    return pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def _decompress(packed: bytes, count: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(packed, count * _OCCURRENCE_DTYPE.itemsize, "zstd"), np.uint8
    )
    occurrences = (
        byte_planes.reshape(-1, count).T.copy().view(_OCCURRENCE_DTYPE).ravel()
    )
    occurrences["doc_id"] = np.cumsum(occurrences["doc_id"])
    return occurrences


def _unpack(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = [np.frombuffer(block, np.uint64) for block in blocks["keys"].to_pylist()]
    occurrences = map(_decompress, blocks["places"].to_pylist(), map(len, keys))
    return np.concatenate(keys), np.concatenate(list(occurrences))


def _filter_repeated_keys(count_up_to: int, blocks: pa.Table) -> pa.Table:
    keys, occurrences = _unpack(blocks)
    order = np.argsort(keys)
    keys = keys[order]
    counts = np.diff(
        np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    )
    frequency = np.minimum(np.repeat(counts, counts), count_up_to).astype(np.int32)
    frequency[(occurrences["surplus"] > 0)[order]] = count_up_to
    is_repeated = frequency > 1
    occurrences = occurrences.take(order[is_repeated])
    columns = {
        "key": keys[is_repeated].view(np.int64),
        "doc_id": occurrences["doc_id"],
        "position": occurrences["position"],
        "frequency": frequency[is_repeated],
    }
    table = pa.table(columns)
    return pa.Table.from_batches(table.to_batches(_OUTPUT_ROWS), table.schema)
