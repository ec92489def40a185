"""Best-fit packing of documents into training sequences, with lower bounds on the sequence count."""

import struct
from collections.abc import Iterator
from functools import partial, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    transform,
    xxhash64,
)

from packflow.llm.batches import (
    slice_by_bytes,
    unflatten_strings,
    expand_runs,
    flatten_strings,
    sizes_to_offsets,
    apply_per_group,
    broadcast_factory,
)
from packflow.llm.bins import best_fit_decreasing, lower_bound
from packflow.llm.corpus import columns_except, text_or_empty
from packflow.llm.segments import (
    ID_TYPE,
    SEGMENT_SLICE_BYTES,
    SegmentEncoder,
    load_tokenizer,
    get_special_tokens,
)
from packflow.session import scratch_scope, scratch_table

_PLACEMENT_COLUMNS = (
    "sequence_id",
    "offset",
    "partition",
    "partition_sequences",
    "partition_bound",
)
_POOL_PARTITIONS = 4
_DRAW_PARTITIONS = 4096
_PLAN_SCHEMA = ", ".join(
    f"{name} long" for name in ("item", "length", *_PLACEMENT_COLUMNS)
)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str | Path, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split documents longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and the packed ``ids``. A null or empty text yields one piece containing only ``end_id``. Each
    row is processed independently, even if its id is null or duplicated.
    """
    definition = Path(tokenizer_file).read_bytes()
    get_encoder = broadcast_factory(
        docs.sparkSession, lambda: _build_encoder(definition)
    )
    end_token, separator = pa.array([struct.pack("<I", end_id), b""], pa.large_binary())

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoded = pc.binary_join_element_wise(
            get_encoder()(batch["text"]), end_token, separator
        )
        data, offsets = flatten_strings(encoded)
        token_counts = np.diff(offsets) // ID_TYPE.itemsize
        piece_counts = -(-token_counts // capacity)
        doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
        piece_indices = expand_runs(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(
            token_counts[doc_indices] - piece_indices * capacity, capacity
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": unflatten_strings(
                    data, sizes_to_offsets(lengths) * ID_TYPE.itemsize
                ).cast(pa.binary()),
            }
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                chunk_batch(batch[part])
                for part in slice_by_bytes(batch["text"], SEGMENT_SLICE_BYTES)
            )

    texts_df = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts_df.mapInArrow(
        process_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    partition_size: int = 50_000,
    max_repack_rounds: int = 3,
) -> DataFrame:
    """Bin-pack rows by ``length``, adding a ``sequence_id`` and a contiguous ``offset`` to each.

    Rows are hashed into partitions of up to roughly ``partition_size`` rows, each packed with
    best-fit decreasing. A partition whose sequence count equals its lower bound is optimal and
    final. The rest are grouped into small pools that repack their underfilled sequences, keeping
    the result only if it uses fewer sequences. This runs up to ``max_repack_rounds`` times, with
    new pools each round. ``partition``, ``partition_sequences`` and ``partition_bound`` form the
    optimality certificate.

    Packing uses only the lengths; other columns are materialized once and joined back. Duplicate
    rows are separate pieces. Rows whose length is null, negative or greater than ``capacity`` get
    null placement columns. Pieces of equal length are interchangeable: swapping them does not
    change the sequence count. Empty input returns no rows.
    """
    indexed_df = pieces.select(
        monotonically_increasing_id().alias("item"),
        col("length").cast("long"),
        F.struct(*columns_except(pieces, *_PLACEMENT_COLUMNS)).alias("row"),
    )
    materialized_df = scratch_table(indexed_df)
    items_df = materialized_df.select("item", "length").filter(
        col("length").between(0, capacity)
    )
    num_partitions = items_df.count() // partition_size + 1
    with scratch_scope(pieces.sparkSession) as scope:
        partitioned_df = items_df.withColumn(
            "partition", pmod(xxhash64("item"), lit(num_partitions))
        )
        plan_df = apply_per_group(
            partitioned_df.groupBy("partition"),
            partial(_pack_partition, capacity),
            _PLAN_SCHEMA,
        )
        optimal_plans = []
        for seed in range(min(num_partitions - 1, max_repack_rounds)):
            plan_df = scratch_table(plan_df)
            above_bound_df = plan_df.filter("partition_sequences > partition_bound")
            if above_bound_df.isEmpty():
                break
            optimal_plans.append(
                plan_df.filter("partition_sequences = partition_bound")
            )
            pools = above_bound_df.join(
                scratch_table(_assign_random_pools(above_bound_df, seed)), "partition"
            ).groupBy("pool")
            plan_df = apply_per_group(
                pools, partial(_repack_pool, capacity), _PLAN_SCHEMA
            )
        plan_df = scope.keep(reduce(DataFrame.unionByName, optimal_plans, plan_df))
    return materialized_df.join(plan_df, "item", "left").select(
        "row.*", *_PLACEMENT_COLUMNS
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence with ``ids``, ``n_tokens`` and ``pieces``.

    Pieces are listed in order with their offsets, so a trainer can build attention masks.
    """
    piece = F.struct("offset", "doc_id", "piece", "start", "length", "ids")
    sequences = packed_df.filter("sequence_id is not null").groupBy("sequence_id")
    sequences = sequences.agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(piece)).alias("pieces"),
    )
    return sequences.withColumns(
        {
            "pieces": transform("pieces", lambda piece: piece.dropFields("ids")),
            "ids": aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)),
        }
    )


def _build_encoder(definition: bytes) -> SegmentEncoder:
    tokenizer = load_tokenizer(definition)

    def encode(texts: list[str]) -> list[bytes]:
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [
            struct.pack(f"<{len(encoding)}I", *encoding.ids) for encoding in encodings
        ]

    return SegmentEncoder(encode, pa.large_binary(), get_special_tokens(tokenizer))


def _assign_random_pools(plan_df: DataFrame, seed: int) -> DataFrame:
    """Randomly assign partitions to small pools, within id ranges that bound the window size."""
    partition = col("partition")
    range_start = partition - partition % _DRAW_PARTITIONS
    random_rank = row_number().over(
        Window.partitionBy(range_start).orderBy(xxhash64(partition, lit(seed)))
    )
    pool = range_start + floor((random_rank - 1) / _POOL_PARTITIONS)
    return plan_df.select(partition).distinct().withColumn("pool", pool)


def _pack_partition(capacity: int, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("item")
    bins = best_fit_decreasing(rows["length"].to_numpy(), capacity)
    return _build_partition_plan(rows, bins, rows["partition"][0].as_py(), capacity)


def _repack_pool(capacity: int, rows: pa.Table) -> pa.Table:
    """Repack a pool's underfilled sequences and, if that saves any, rebalance its partitions."""
    rows = rows.drop_columns("pool").sort_by("item")
    lengths = rows["length"].to_numpy()
    partitions = np.unique(rows["partition"]).tolist()
    sequence_ids, bins = np.unique(rows["sequence_id"], return_inverse=True)
    is_underfilled = np.bincount(bins, lengths)[bins] < capacity
    bins[is_underfilled] = len(sequence_ids) + best_fit_decreasing(
        lengths[is_underfilled], capacity
    )
    used_bins, bins = np.unique(bins, return_inverse=True)
    if len(used_bins) >= len(sequence_ids):
        return rows
    bins, partition_indices = np.divmod(bins, len(partitions))
    return pa.concat_tables(
        _build_partition_plan(
            rows.filter(partition_indices == i),
            bins[partition_indices == i],
            partition,
            capacity,
        )
        for i, partition in enumerate(partitions)
    )


def _build_partition_plan(
    rows: pa.Table, bins: np.ndarray, partition: int, capacity: int
) -> pa.Table:
    """Build a partition's packing plan, including its sequence count and lower bound."""
    order = np.argsort(bins, kind="stable")
    rows, bins = rows.take(order), bins[order]
    lengths = rows["length"].to_numpy()
    starts = sizes_to_offsets(lengths)[:-1]
    return pa.table(
        {
            "item": rows["item"],
            "length": lengths,
            "sequence_id": (partition << 32) + bins,
            "offset": starts - starts[np.searchsorted(bins, bins)],
            "partition": np.full(len(bins), partition),
            "partition_sequences": np.full(len(bins), bins.max(initial=0) + 1),
            "partition_bound": np.full(len(bins), lower_bound(lengths, capacity)),
        }
    )
