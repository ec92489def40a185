"""Merkle manifest of a corpus: a single root hash, and a witness (inclusion proof) per document.

Leaves are sorted by id within each source. Each group of ``arity`` consecutive nodes is hashed into
a parent until one node remains; the last group may be smaller. The per-source subroots are combined
into the root in the same way. Hashes are SHA-256, stored and concatenated as lowercase hex strings.

The full tree is never stored. Each task streams an aligned block of leaves through a
``MerkleTreeBuilder``, which keeps only the open subtrees and extends their leaves' witnesses when a
group of siblings is complete. The same process is applied to the block roots and then the subroots,
and their witnesses are appended to those of the nodes below them.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    expr,
    floor,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    reverse,
    sha2,
    spark_partition_id,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructType

from packflow.llm.corpus import columns_except, with_struct_fields
from packflow.session import scratch_scope, scratch_table

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

Witness = list[tuple[str, str]]

_WITNESS_TYPE = ArrayType(
    StructType().add("left", StringType()).add("right", StringType())
)
_ADDED_COLUMNS = ("position", "subroot", "root", "witness")
_DIGEST_LENGTH = 64


@dataclass(frozen=True)
class TreeShape:
    """Children per node and levels built per task. ``block_levels`` does not affect the hashes."""

    arity: int = 3
    block_levels: int = 6

    def __post_init__(self):
        if self.arity < 2 or self.block_levels < 1:
            raise ValueError(
                "a tree needs an arity of 2 or more, and a block one level or more"
            )

    @property
    def block_size(self) -> int:
        return self.arity**self.block_levels


def leaf_hash(fields: Sequence[Column | str] = LEAF_FIELDS) -> Column:
    """Hash a row's fields, each encoded as ``-`` if null, or as its UTF-8 length, ``:`` and text.

    This ensures that nulls, empty strings and shifted field boundaries give different leaves.
    """
    texts = [
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    prefixed = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in prefixed)), 256)


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = LEAF_FIELDS, shape: TreeShape = TreeShape()
) -> DataFrame:
    """Return each document's ``doc_id``, ``source``, ``leaf`` and the ``add_witnesses`` columns.

    Texts of any length are hashed in full in their input partition; only the hashes are shuffled.
    """
    return add_witnesses(
        docs.select("doc_id", "source", leaf_hash(fields).alias("leaf")), shape
    )


def extend_manifest(
    manifest: DataFrame,
    docs: DataFrame,
    fields: Sequence[str] = LEAF_FIELDS,
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Add ``docs`` to a manifest, with the same result as ``build_manifest`` on all the documents.

    Only the new texts are read; existing documents reuse their stored leaves. A row is added even
    if its id is already in the manifest, and either input may be empty.
    """
    new_leaves = docs.select("doc_id", "source", leaf_hash(fields))
    return add_witnesses(
        manifest.select("doc_id", "source", "leaf").union(new_leaves), shape
    )


def add_witnesses(leaves: DataFrame, shape: TreeShape = TreeShape()) -> DataFrame:
    """Add ``position``, ``subroot``, ``root`` and ``witness`` to each document's ``leaf`` row.

    A witness has one step per level up to the root, holding the concatenated ``left`` and ``right``
    sibling hashes. Sources are sorted by UTF-8 bytes, and positions start at 0 within each source.
    A null ``source`` or ``doc_id`` sorts first. Every row is a leaf, including duplicates, and rows
    that share an id are ordered by leaf hash. Empty input has no root and returns no rows.
    Other columns are shuffled too, so drop the texts first. Large sources are split across tasks.
    """
    nodes = leaves.select(
        struct(col("source").cast("string").alias("source")).alias("tree"),
        "doc_id",
        col("leaf").alias("node"),
        struct(*columns_except(leaves, "leaf", *_ADDED_COLUMNS)).alias("row"),
    )

    def add_root_columns(roots: DataFrame) -> DataFrame:
        return roots.withColumns(
            {"root": col("node"), "witness": array().cast(_WITNESS_TYPE)}
        )

    def build_subroot_witnesses(subroots: DataFrame) -> DataFrame:
        sources = subroots.selectExpr("0 as tree", "tree as source", "node")
        return _build_witnesses(
            sources, ["source"], shape, add_root_columns
        ).selectExpr(
            "source as tree", "0L as position", "node as subroot", "root", "witness"
        )

    with_witnesses = _build_witnesses(
        nodes, ["doc_id", "node"], shape, build_subroot_witnesses
    )
    return with_witnesses.select("row.*", col("node").alias("leaf"), *_ADDED_COLUMNS)


def proof_digest(witness: Column | str = "witness") -> Column:
    """Hash all siblings in a witness into one digest, level by level and from left to right."""
    siblings = transform(witness, lambda step: concat(step.left, step.right))
    return sha2(array_join(siblings, ""), 256)


def verify_leaves(manifest: DataFrame, leaf: Column | str = "leaf") -> DataFrame:
    """Compute ``folded_root`` from each leaf and witness; set ``verified`` if it equals ``root``."""
    computed_root = aggregate(
        "witness",
        leaf,
        lambda node, step: sha2(concat(step.left, node, step.right), 256),
    )
    entries = with_struct_fields(manifest, struct(computed_root.alias("folded_root")))
    return entries.withColumn("verified", col("folded_root").eqNullSafe(col("root")))


def audit_documents(
    docs: DataFrame, manifest: DataFrame, root: str, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Validate a copy of a corpus against its manifest, trusting only the ``root``.

    Returns each ``doc_id`` with a ``finding``: ``forged`` if its entry does not hash to the root,
    ``missing`` from the copy, ``unlisted`` in the manifest, ``altered`` or ``intact``. Rows with
    the same id, including null, are checked as a group, and their counts must also match. Documents
    missing from both inputs are not reported; use ``find_manifest_gaps`` to locate them.
    """
    entries = verify_leaves(manifest.withColumn("root", lit(root)))
    expected = entries.selectExpr(
        "doc_id", "leaf", "verified", "1 as listed", "0 as found"
    )
    actual = docs.select("doc_id", leaf_hash(fields), lit(True), lit(0), lit(1))
    leaves = expected.union(actual).groupBy("doc_id", "leaf")
    counts = (F.sum(name).alias(name) for name in ("listed", "found"))
    finding = (
        when(~bool_and("verified"), "forged")
        .when(F.sum("found") == 0, "missing")
        .when(F.sum("listed") == 0, "unlisted")
        .when(bool_or(col("found") != col("listed")), "altered")
        .otherwise("intact")
    )
    leaves = leaves.agg(bool_and("verified").alias("verified"), *counts)
    return leaves.groupBy("doc_id").agg(finding.alias("finding"))


def find_manifest_gaps(manifest: DataFrame, root: str) -> DataFrame:
    """Return one row per gap where entries covered by ``root`` are missing from a manifest.

    Each gap is identified by the preceding entry's ``doc_id``, ``source`` and ``leaf``. These are
    null for a gap at the start, including for an empty manifest. A forged entry counts as missing.

    A witness encodes the path from the root to its leaf, which determines the subtree that the next
    leaf must start. One anti-join finds the expected subtrees whose first leaf is missing.
    """
    entries = verify_leaves(manifest.withColumn("root", lit(root))).where("verified")
    steps = reverse("witness")

    def max_sibling_depth(side: str) -> Column:
        depths = transform(steps, lambda step, depth: when(step[side] != "", depth))
        return array_max(depths).alias(side)

    path = transform(steps, lambda step: floor(length(step.left) / _DIGEST_LENGTH))
    entries = entries.select(
        "doc_id",
        "source",
        "leaf",
        path.alias("way"),
        max_sibling_depth("left"),
        max_sibling_depth("right"),
    )
    path = col("way")
    left_depth = col("left")
    right_depth = col("right")
    actual = entries.select(
        F.slice(path, 1, coalesce(left_depth + 1, lit(0))).alias("subtree")
    )
    next_subtree = array_append(F.slice(path, 1, right_depth), path[right_depth] + 1)
    expected = entries.where(right_depth.isNotNull()).withColumn(
        "subtree", next_subtree
    )
    root_path = manifest.sparkSession.sql(
        "select cast(array() as array<long>) as subtree"
    )
    expected = expected.unionByName(root_path, allowMissingColumns=True)
    return expected.join(actual, "subtree", "left_anti").select(
        "doc_id", "source", "leaf"
    )


class _Subtree(NamedTuple):
    digest: str
    witnesses: list[Witness]


class MerkleTreeBuilder:
    """Builds one tree from left to right, holding fewer than ``arity`` open subtrees per level."""

    def __init__(self, arity: int):
        self._arity = arity
        self._open: list[list[_Subtree]] = [[]]

    def append(self, digest: str) -> Witness:
        """Add a node and return its witness, which is extended in place as sibling groups close."""
        witness = []
        self._attach(0, _Subtree(digest, [witness]))
        return witness

    def close(self, min_levels: int = 0) -> str:
        """Close all open groups and return the root, at a height of at least ``min_levels``."""
        level = 0
        while level < min_levels or sum(map(len, self._open)) > 1:
            if self._open[level]:
                self._complete(level)
            level += 1
        return self._open[-1][0].digest

    def _attach(self, level: int, subtree: _Subtree) -> None:
        if level == len(self._open):
            self._open.append([])
        self._open[level].append(subtree)
        if len(self._open[level]) == self._arity:
            self._complete(level)

    def _complete(self, level: int) -> None:
        siblings, self._open[level] = self._open[level], []
        digests = [sibling.digest for sibling in siblings]
        leaf_witnesses = []
        for i, sibling in enumerate(siblings):
            step = "".join(digests[:i]), "".join(digests[i + 1 :])
            for witness in sibling.witnesses:
                witness.append(step)
            leaf_witnesses += sibling.witnesses
        self._attach(
            level + 1,
            _Subtree(sha256("".join(digests).encode()).hexdigest(), leaf_witnesses),
        )


def _build_witnesses(
    nodes: DataFrame,
    order_by: list[str],
    shape: TreeShape,
    process_roots: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Build each node's witness in its ``tree``, appending its root's from ``process_roots``."""
    with scratch_scope(nodes.sparkSession) as scope:
        numbered, max_size = _add_positions(scratch_table(nodes), order_by)
        tiers = [scope.keep(_build_block_trees(numbered, shape))]
    while max_size > shape.block_size ** len(tiers):
        tiers.append(
            scratch_table(_build_block_trees(_block_roots(tiers[-1], shape), shape))
        )
    with_witnesses = process_roots(_block_roots(tiers[-1], shape))
    for tier in reversed(tiers):
        parents = with_witnesses.drop("node", "size")
        parents = scratch_table(
            parents.withColumnsRenamed({"position": "block", "witness": "later"})
        )
        extended = tier.join(parents, ["tree", "block"])
        extended = extended.withColumn("witness", concat("witness", "later"))
        with_witnesses = extended.drop("block", "block_root", "later")
    return with_witnesses


def _add_positions(nodes: DataFrame, order_by: list[str]) -> tuple[DataFrame, int]:
    """Add each node's ``position`` and its tree's ``size``, and also return the largest size.

    Nodes are sorted globally, and offsets are derived from row counts per tree and partition, so a
    tree never has to fit in a single partition.
    """
    ordered = nodes.orderBy("tree", *order_by).withColumn(
        "place", monotonically_increasing_id()
    )
    ordered = scratch_table(ordered.withColumn("task", spark_partition_id()))
    tree_window = Window.partitionBy("tree")
    count = F.count("*")
    partition_stats = scratch_table(
        ordered.groupBy("tree", "task").agg(
            (F.sum(count).over(tree_window.orderBy("task")) - F.max("place") - 1).alias(
                "shift"
            ),
            F.sum(count).over(tree_window).alias("size"),
        )
    )
    position = (col("place") + col("shift")).alias("position")
    numbered = ordered.join(partition_stats, ["tree", "task"]).select(
        *nodes.columns, position, "size"
    )
    return numbered, partition_stats.agg(F.max("size")).first()[0] or 0


def _build_block_trees(nodes: DataFrame, shape: TreeShape) -> DataFrame:
    """Add each node's ``block`` and local ``witness``; a block's last node gets ``block_root``."""
    blocks = nodes.withColumn("block", expr(f"position div {shape.block_size}"))
    schema = (
        StructType([*blocks.schema])
        .add("witness", _WITNESS_TYPE)
        .add("block_root", StringType())
    )
    ordered = blocks.repartition("tree", "block").sortWithinPartitions(
        "tree", "position"
    )
    return ordered.mapInArrow(partial(_stream_blocks, shape), schema)


def _block_roots(tier: DataFrame, shape: TreeShape) -> DataFrame:
    block_count_expr = f"(size - 1) div {shape.block_size} + 1 as size"
    roots = tier.where("block_root is not null")
    return roots.selectExpr(
        "tree", "block_root as node", "block as position", block_count_expr
    )


def _stream_blocks(
    shape: TreeShape, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield rows with witnesses as blocks close, so a task buffers only one batch and one block."""
    builder = MerkleTreeBuilder(shape.arity)
    block_size = shape.block_size
    buffered, witnesses, roots = [], [], []
    for batch in batches:
        n_ready = 0
        columns = batch.select(["node", "position", "size"]).to_pydict()
        for node, position, size in zip(*columns.values()):
            witnesses.append(builder.append(node))
            roots.append(None)
            if (position + 1) % block_size == 0 or position + 1 == size:
                # A tree's last block may be partial, but must match the height of earlier blocks.
                roots[-1] = builder.close(
                    shape.block_levels if size > block_size else 0
                )
                builder = MerkleTreeBuilder(shape.arity)
                n_ready = len(roots)
        rows = pa.Table.from_batches([*buffered, batch])
        yield from (
            rows[:n_ready]
            .append_column(
                "witness", pa.array(witnesses[:n_ready], to_arrow_type(_WITNESS_TYPE))
            )
            .append_column("block_root", pa.array(roots[:n_ready], pa.string()))
            .to_batches()
        )
        buffered = rows[n_ready:].to_batches()
        witnesses = witnesses[n_ready:]
        roots = roots[n_ready:]
