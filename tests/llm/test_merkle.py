"""Check Merkle manifests against a level-by-level reference tree. All documents are synthetic."""

from collections import Counter
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql.functions import col, when

from packflow.llm.merkle import (
    MerkleTreeBuilder,
    TreeShape,
    add_witnesses,
    audit_documents,
    build_manifest,
    extend_manifest,
    leaf_hash,
    find_manifest_gaps,
    proof_digest,
    verify_leaves,
)
from packflow.session import setting
from tests.llm.support import EDGE_CASE_TEXTS, random_text, with_conflicting_columns

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def reference_tree(nodes: list[str], arity: int) -> tuple[str, list[list]]:
    witnesses, width = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for leaf, witness in enumerate(witnesses):
            parent, offset = divmod(leaf // width, arity)
            witness.append(
                (
                    "".join(groups[parent][:offset]),
                    "".join(groups[parent][offset + 1 :]),
                )
            )
        nodes, width = [digest(*group) for group in groups], width * arity
    return nodes[0], witnesses


def reference_manifest(rows: list[tuple], arity: int = 3) -> Counter:
    """Return a Counter of the expected (doc_id, leaf, subroot, root, witness) tuples."""

    def sort_key(row: tuple) -> tuple:
        doc_id, source = row[:2]
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id,
            hash_leaf(row),
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    trees = [
        reference_tree([hash_leaf(row) for row in group], arity)
        for group in source_groups
    ]
    root, subroot_witnesses = reference_tree([subroot for subroot, _ in trees], arity)
    return Counter(
        (row[0], hash_leaf(row), subroot, root, (*leaf_witness, *subroot_witness))
        for group, (subroot, leaf_witnesses), subroot_witness in zip(
            source_groups, trees, subroot_witnesses
        )
        for row, leaf_witness in zip(group, leaf_witnesses)
    )


def entries(manifest) -> Counter:
    rows = verify_leaves(manifest).collect()
    assert all(row.verified for row in rows)
    return Counter(
        (row.doc_id, row.leaf, row.subroot, row.root, tuple(map(tuple, row.witness)))
        for row in rows
    )


@pytest.mark.parametrize("arity", [2, 3, 5])
def test_incremental_build_matches_reference_tree(arity):
    for size in range(1, 90):
        nodes, builder = [digest(str(n)) for n in range(size)], MerkleTreeBuilder(arity)
        witnesses = [builder.append(node) for node in nodes]
        assert (builder.close(), witnesses) == reference_tree(nodes, arity)


def test_witness_is_extended_when_sibling_group_completes():
    builder = MerkleTreeBuilder(3)
    first_witness, lengths = builder.append("a"), []
    for node in "bcdefghi":
        builder.append(node)
        lengths.append(len(first_witness))
    assert lengths == [0, 1, 1, 1, 1, 1, 1, 2]
    assert first_witness == [("", "bc"), ("", digest("def") + digest("ghi"))]


@pytest.mark.parametrize("shape", [TreeShape(), TreeShape(3, 2), TreeShape(2, 3)])
def test_manifest_matches_reference_across_block_and_batch_boundaries(spark, shape):
    sizes = [1, 2, 3, 4, 8, 9, 10, 18, 27, 28, 81, 82, 250]
    rows = [
        (7 * n - 40, f"s{size}", "en", n, f"t{n}")
        for size in sizes
        for n in range(size)
    ]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        manifest = build_manifest(
            spark.createDataFrame(rows[::-1], SCHEMA), shape=shape
        )
    assert entries(manifest) == reference_manifest(rows, shape.arity)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    sources = [None, "", "Z", "a", "\uffee", "😀"]
    texts = [*EDGE_CASE_TEXTS, random_text(0, 500_000)]
    rows = [(n, sources[n % 6], None, None, text) for n, text in enumerate(texts)]
    rows += [
        rows[3],
        (3, "a", "en", 1, "other"),
        (None, "a", "-", -1, "-"),
        (None,) * 5,
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "root", "tree", "node", "size", "row"
    )
    manifest = add_witnesses(docs.withColumn("leaf", leaf_hash()).drop("text"))
    assert entries(manifest) == reference_manifest(rows)
    assert manifest.select("tree", "node", "size", "row").distinct().collect() == [
        ("mine",) * 4
    ]


def test_single_document_is_root_and_empty_input_returns_no_rows(spark):
    docs = spark.createDataFrame([(1, "é", None, 0, "")], SCHEMA)
    row = build_manifest(docs).withColumn("proof", proof_digest()).first()
    assert row.leaf == row.subroot == row.root == digest("1:12:é-1:00:")
    assert (row.position, row.witness, row.proof) == (0, [], digest())
    assert build_manifest(docs.limit(0)).collect() == []


def test_audit_reports_status_per_document(spark):
    rows = [(n, f"s{n % 2}", "en", 1, f"t{n}") for n in range(7)]
    manifest = build_manifest(spark.createDataFrame(rows, SCHEMA))
    changed = [(1, "s1", "de", 1, "t1"), (2, "s0", "en", 1, "planted")]
    tampered_docs = spark.createDataFrame(
        [*changed, *rows[3:], rows[3], (9, "s1", "en", 1, "t9")], SCHEMA
    )
    forged_leaf = when(col("doc_id") == 2, hash_leaf(changed[1])).otherwise(col("leaf"))
    findings = audit_documents(
        tampered_docs, manifest.withColumn("leaf", forged_leaf), manifest.first().root
    )
    assert dict(findings.collect()) == {
        **{0: "missing", 1: "altered", 2: "forged", 3: "altered", 9: "unlisted"},
        **dict.fromkeys([4, 5, 6], "intact"),
    }


def test_extended_manifest_matches_full_rebuild(spark):
    rows = [(n % 38, (None, "a", "b")[n % 3], "en", 1, str(n)) for n in range(40)]
    rows += [rows[0], (None, "new", None, None, None)]
    leaves = [(row[0], row[1], hash_leaf(row)) for row in rows[::2]]
    stored = spark.createDataFrame(leaves, "doc_id long, source string, leaf string")
    extended = extend_manifest(stored, spark.createDataFrame(rows[1::2], SCHEMA))
    assert entries(extended) == reference_manifest(rows)
    assert find_manifest_gaps(extended, extended.first().root).isEmpty()


@pytest.mark.parametrize(
    ("removed", "before_gaps"),
    [
        ([], []),
        ([0, 3, 8, 9, 19, 31], [None, 2, 7, 18, 30]),
        (range(20, 29), [19]),
        (range(32), [None]),
    ],
)
def test_detects_gaps_from_removed_entries(spark, removed, before_gaps):
    rows = [
        (n, source, "en", 1, "text")
        for n, source in enumerate("a" * 20 + "b" * 9 + "cdd")
    ]
    all_entries = list(reference_manifest(rows))
    root = all_entries[0][3]
    remaining = [
        (n, rows[n][1], leaf, list(steps))
        for n, leaf, *_, steps in all_entries
        if n not in removed
    ]
    forged = [(n, "a", digest("forged"), list(all_entries[n][-1])) for n in removed[:1]]
    witness_field = "witness array<struct<left: string, right: string>>"
    schema = f"doc_id long, source string, leaf string, {witness_field}"
    manifest = with_conflicting_columns(
        spark.createDataFrame(remaining + forged, schema), "way", "left", "subtree"
    )
    actual = [row.doc_id for row in find_manifest_gaps(manifest, root).collect()]
    assert Counter(actual) == Counter(before_gaps)
