"""Near-duplicate detection for embeddings, using one HNSW index per shard.

Identical vectors are collapsed into equivalence classes, which are hash-partitioned into shards.
Each shard's index is built and audited for recall once, then serialised with its vectors as a block.

A *rack* is a group of consecutive shards that a task holds in memory while streaming later shards
against it. Each pair of shards is compared once, with each querying the other's index, so every
vector queries every shard but is shuffled only once per rack. Racks are processed a few at a time
to keep disk usage proportional to the table size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    expr,
    first,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from packflow.llm.batches import apply_per_group
from packflow.llm.corpus import deduplicate_by_id
from packflow.llm.hnsw import SmallWorld
from packflow.llm.links import TALLY_SCHEMA, assign_components
from packflow.llm.vector_shards import Shard, Vectors
from packflow.llm.whitening import is_finite
from packflow.operators.keyed import union_all
from packflow.session import scratch_scope, scratch_table

_BLOCK_SCHEMA = (
    "dims int, shard long, rack long, beam long, recall double, block binary"
)


@dataclass(frozen=True)
class SearchSettings:
    """Settings for building and searching the HNSW indexes.

    A shard holds about ``shard_size`` vectors, or fewer if they would exceed ``shard_bytes`` as
    doubles; larger shards mean fewer searches. A rack uses about ``rack_bytes`` of task memory;
    larger racks mean less shuffle traffic. A task also holds one streamed shard and one bit per
    vector pair across two shards. Each pass shuffles the blocks at most ``racks_per_pass`` times,
    plus one rack per core.

    A shard's beam width starts at 1 and doubles until two audits reach ``recall`` against
    brute-force search. The first samples about ``audit_size`` real queries from another shard.
    Because these may have no neighbours, the second uses the same number of synthetic queries,
    placed just within the similarity threshold of indexed vectors.
    """

    shard_size: int = 16_384
    shard_bytes: int = 1 << 26
    rack_bytes: int = 1 << 28
    racks_per_pass: int = 4
    degree: int = 16
    build_beam: int = 48
    recall: float = 0.98
    audit_size: int = 256


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Link rows whose ``embedding`` vectors have a cosine similarity of at least ``threshold``.

    Returns ``vec_id``, ``n_links`` (the number of other rows linked directly), ``component_id``
    (the minimum id in the connected component) and ``kept`` (whether the row has that id), plus the
    maximum ``beam`` and minimum ``audited_recall`` of its searches. Links are verified in double
    precision, so there are no false positives, but a few links may be missed.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked,
    nor are vectors of different dimensions. Rows with a null id are dropped and the rest are
    deduplicated by id. Empty input returns no rows.
    """
    vector = col("embedding").cast("array<double>").alias("vector")
    rows = deduplicate_by_id(
        embeddings.select(col("vec_id").cast("long"), vector), "vec_id", "vector"
    )
    rows = rows.withColumn("digest", _digest(col("vector")))
    with scratch_scope(embeddings.sparkSession) as scope:
        classes = rows.dropna().groupBy("digest")
        classes = classes.agg(
            F.min("vec_id").alias("class_id"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        )
        classes = scratch_table(classes.withColumn("dims", size("vector")))
        blocks = scratch_table(
            _index_shards(classes.drop("digest"), threshold, settings)
        )
        audit_metrics = blocks.groupBy("dims").agg(
            F.max("beam").alias("beam"), F.min("recall").alias("audited_recall")
        )
        audited_classes = classes.join(scratch_table(audit_metrics), "dims").drop(
            "dims", "vector"
        )
        link_tallies = _search_shards(blocks, threshold, settings.racks_per_pass)
        labelled = assign_components(
            rows.drop("vector"), "vec_id", audited_classes, link_tallies
        )
        kept_expr = "vec_id = component_id as kept"
        return scope.keep(
            labelled.selectExpr(
                "vec_id", "n_links", "component_id", kept_expr, "beam", "audited_recall"
            )
        )


def route_blocks(blocks: DataFrame, racks: range, lanes: int) -> DataFrame:
    """Return one row per shard and destination task for the pass that processes ``racks``.

    Each rack is replicated across ``lanes`` parallel tasks. Each shard of a later rack is streamed
    through one of those tasks and flagged as ``passing``.
    """
    source_rack = col("rack")
    first_rack = lit(racks[0])
    last_rack = lit(racks[-1])
    resident = blocks.filter(source_rack.between(first_rack, last_rack)).withColumns(
        {"passing": lit(False), "lane": explode(sequence(lit(0), lit(lanes - 1)))}
    )
    streamed = blocks.filter(source_rack > first_rack).withColumns(
        {"passing": lit(True), "lane": col("shard") % lanes}
    )
    target_rack = explode(sequence(first_rack, least(source_rack - 1, last_rack)))
    return resident.unionByName(streamed.withColumn("rack", target_rack))


def _digest(vector: Column) -> Column:
    """Return a 128-bit hash of a vector, or null unless it is finite and non-zero."""
    digest = concat_ws(":", xxhash64(vector), xxhash64(lit("again"), vector))
    is_nonzero = (array_max(vector) > 0) | (array_min(vector) < 0)
    return when(is_finite(vector) & is_nonzero, digest)


def _index_shards(
    classes: DataFrame, threshold: float, settings: SearchSettings
) -> DataFrame:
    """Shard and index the vectors, returning one ``_BLOCK_SCHEMA`` row per shard."""
    shard_plan = scratch_table(_plan_shards(classes, settings))
    sharded = classes.join(shard_plan, "dims").withColumn(
        "shard", pmod(xxhash64("class_id"), "shards")
    )
    queries = sharded.filter(
        pmod(xxhash64("class_id", "shard"), "size") < settings.audit_size
    )
    queries = queries.withColumn("shard", (col("shard") + 1) % col("shards"))
    sharded = sharded.withColumn("indexed", lit(True))
    sharded = sharded.union(queries.withColumn("indexed", lit(False)))
    sharded = sharded.withColumn("rack", expr("shard div rack_size"))
    num_shards = shard_plan.agg(F.sum("shards")).first()[0] or 1
    sharded = _repartition_by_index(
        sharded.drop("shards", "size", "rack_size"), col("shard"), num_shards
    )
    return apply_per_group(
        sharded.groupBy("task", "dims"),
        partial(_build_shard_index, threshold, settings),
        _BLOCK_SCHEMA,
    )


def _plan_shards(classes: DataFrame, settings: SearchSettings) -> DataFrame:
    """Compute the number of ``shards``, their ``size`` and the ``rack_size`` per vector length."""
    vector_bytes = 8 * col("dims")
    num_vectors = count("*")
    capacity = least(
        lit(settings.shard_size), ceil(settings.shard_bytes / vector_bytes)
    )
    num_shards = ceil(num_vectors / capacity)
    shard_size = ceil(num_vectors / num_shards)
    rack_capacity = floor(
        settings.rack_bytes / (shard_size * (vector_bytes + 8 * settings.degree))
    )
    rack_size = least(
        greatest(rack_capacity, lit(1)), ceil(num_shards / settings.racks_per_pass)
    )
    return classes.groupBy("dims").agg(
        num_shards.alias("shards"),
        shard_size.alias("size"),
        rack_size.alias("rack_size"),
    )


def _search_shards(
    blocks: DataFrame, threshold: float, racks_per_pass: int
) -> DataFrame:
    """Search all pairs of shards and return their link tallies."""
    all_racks = range(1 + (blocks.agg(F.max("rack")).first()[0] or 0))
    num_cores = blocks.sparkSession.sparkContext.defaultParallelism
    link_tallies = []
    for first_rack in all_racks[::racks_per_pass]:
        racks = all_racks[first_rack : first_rack + racks_per_pass]
        remaining_shards = blocks.filter(col("rack") >= first_rack).count()
        lanes = max(min(-(-num_cores // len(racks)), remaining_shards), 1)
        task_index = (col("rack") - first_rack) * lanes + col("lane")
        routed = _repartition_by_index(
            route_blocks(blocks, racks, lanes), task_index, len(racks) * lanes
        )
        routed = routed.sortWithinPartitions("dims", "rack", "lane", "shard")
        link_tallies.append(
            scratch_table(
                routed.mapInArrow(
                    partial(_search_shard_pairs, threshold, lanes), TALLY_SCHEMA
                )
            )
        )
    return union_all(link_tallies)


def _repartition_by_index(
    rows: DataFrame, index: Column, num_partitions: int
) -> DataFrame:
    """Repartition by explicit partition id.

    Shards are small but expensive to process, so hash partitioning or coalescing would cause skew.
    """
    partition_id = pmod(index + F.hash("dims"), lit(num_partitions)).cast("int")
    return rows.withColumn("task", partition_id).repartitionById(num_partitions, "task")


def _build_shard_index(
    threshold: float, settings: SearchSettings, rows: pa.Table
) -> pa.Table:
    rows = rows.sort_by("class_id")
    values = pc.list_flatten(rows["vector"]).to_numpy().reshape(len(rows), -1)
    is_indexed = rows["indexed"].to_numpy()
    if not is_indexed.any():
        return pa.table({})
    # The random insertion order depends only on the shard's rows, so retries build the same index.
    order = np.random.default_rng(0).permutation(np.flatnonzero(is_indexed))
    vectors = Vectors(values[order])
    layers = SmallWorld.build(
        vectors.units, settings.degree, settings.build_beam
    ).layers
    class_ids, copies = (
        rows[name].to_numpy()[order] for name in ("class_id", "copies")
    )
    shard = Shard(class_ids, copies, vectors, layers)
    queries = Vectors(values[~is_indexed])
    recall = shard.widen_beam(queries, threshold, settings.recall, settings.audit_size)
    keys = {name: rows[name][:1] for name in ("dims", "shard", "rack")}
    return pa.table(
        {**keys, "beam": [shard.beam], "recall": [recall], "block": [shard.pack()]}
    )


def _search_shard_pairs(
    threshold: float, lanes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Load each rack, searching each of the lane's shards against the shards loaded so far."""
    rows = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for (_, _, lane), lane_rows in groupby(rows, itemgetter("dims", "rack", "lane")):
        resident_shards = []
        for row in lane_rows:
            shard = Shard.unpack(row["block"])
            if not row["passing"]:
                resident_shards.append(shard)
            if row["shard"] % lanes == lane:
                for resident_shard in resident_shards:
                    yield from resident_shard.link(shard, threshold).to_batches()
