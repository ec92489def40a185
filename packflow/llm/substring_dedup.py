"""Exact substring deduplication using a compacted De Bruijn graph of the corpus.

Each k-word window is an edge from the node for its first k - 1 words to the node for its last
k - 1, and each document is a walk. Edges that occur more than once are compacted into maximal
nonbranching paths. Every walk that enters such a path follows it to the end, so each path is a
repeated passage, and its earliest occurrence is its source. Edges are identified by hashes, which
can collide, so each later occurrence is verified against the source text before it is removed.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_xor,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from packflow.llm.batches import (
    expand_runs,
    sizes_to_offsets,
    to_list,
    with_arrow_columns,
)
from packflow.llm.corpus import columns_except, deduplicate_by_id, text_or_empty
from packflow.llm.repeats import find_repeated_keys
from packflow.llm.words import find_true_runs, window_hashes, word_hashes
from packflow.session import scratch_scope, scratch_table

WINDOW_WORDS = 20

_SOURCE_COLUMNS = ("source_id", "source_start")


def deduplicate_substrings(
    docs: DataFrame, k: int = WINDOW_WORDS, node_bits: int = 32
) -> DataFrame:
    """Remove from ``text`` every word covered by a ``k``-word window that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by position, and are matched on the original input.
    Words are split on ASCII whitespace and compared without normalisation. The remaining text keeps
    its spacing. Adds ``n_words`` (the original word count) and ``n_removed`` (words removed).

    Null text stays null and has zero words; texts shorter than ``k`` words are unchanged. Rows with
    a null id are dropped, and the rest are deduplicated by id. Each text is processed whole, so
    memory use grows with its length. Empty input returns an empty DataFrame.
    """
    docs = deduplicate_by_id(docs)
    return remove_spans(docs, find_duplicate_spans(docs, k, node_bits))


def find_duplicate_spans(
    docs: DataFrame, k: int = WINDOW_WORDS, node_bits: int = 32
) -> DataFrame:
    """Return duplicate spans (``start``, ``length``) with their ``source_id`` and ``source_start``.

    Ids must be unique. Positions are zero-based word offsets, and a document's spans may overlap.
    Nodes are hashed to ``node_bits`` bits (at most 32); fewer bits run slower with the same result.
    """
    with scratch_scope(docs.sparkSession) as scope:
        repeated_edges = find_repeated_keys(docs, partial(_extract_edges, k, node_bits))
        repeated_edges = scratch_table(
            repeated_edges.selectExpr("key as edge", "doc_id", "position as start")
        )
        paths = scratch_table(_compact_paths(repeated_edges, k))
        spans = scratch_table(repeated_edges.join(paths, "edge").drop("edge"))
        return scope.keep(_verify_spans(docs, spans, k))


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the given word spans from ``text``, and add ``n_words`` and ``n_removed``."""
    passthrough = struct(*columns_except(docs, "text", "n_words", "n_removed")).alias(
        "rest"
    )
    docs_with_spans = docs.select("doc_id", "text", passthrough).join(
        _group_spans_by_document(spans), "doc_id", "left"
    )
    schema = "text string, n_words long, n_removed long"
    cleaned = with_arrow_columns(
        docs_with_spans, schema, _cut, col("text").cast("binary"), col("spans")
    )
    cleaned = cleaned.select("rest.*", "text", "n_words", "n_removed")
    return cleaned.select(
        *columns_except(docs, "n_words", "n_removed"), "n_words", "n_removed"
    )


def _extract_edges(
    k: int, node_bits: int, texts: list[bytes]
) -> tuple[np.ndarray, ...]:
    """Return each window's edge key (its two node hashes, packed), text index and word offset."""
    hashes, word_counts = word_hashes([text.split() for text in texts])
    nodes = window_hashes(hashes, k - 1) >> (64 - node_bits)
    window_counts = np.maximum(word_counts - k + 1, 0)
    starts = expand_runs(sizes_to_offsets(word_counts)[:-1], window_counts)
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    return (
        nodes[starts] << 32 | nodes[starts + 1],
        text_indices,
        starts - sizes_to_offsets(word_counts)[text_indices],
    )


def _compact_paths(repeated_edges: DataFrame, k: int) -> DataFrame:
    """Return the first ``edge``, source and ``length`` in words of each maximal nonbranching path.

    An edge extends another without branching if it starts at the node where the other ends and
    exactly the same walks traverse both. A self-join finds the edges with no predecessor or no
    successor. Each path is contiguous in its source document, so a second join pairs these
    endpoints by rank within that document, regardless of path length.
    """
    edges = repeated_edges.groupBy("edge").agg(
        F.min(struct("doc_id", "start")).alias("source"),
        bit_xor(xxhash64("doc_id", "start")).alias("departures"),
        bit_xor(xxhash64("doc_id", col("start") + 1)).alias("arrivals"),
    )
    edges = scratch_table(edges.select("edge", "source.*", "departures", "arrivals"))
    outgoing = edges.selectExpr(
        "doc_id",
        "start",
        "shiftrightunsigned(edge, 32) as node",
        "departures as walks",
        "edge",
    )
    incoming = edges.selectExpr(
        "doc_id",
        "start + 1 as start",
        "edge & 4294967295 as node",
        "arrivals as walks",
        "1 as met",
    )
    nodes = outgoing.join(incoming, ["doc_id", "start", "node", "walks"], "full")
    endpoints = scratch_table(
        nodes.filter("edge is null or met is null").select("doc_id", "start", "edge")
    )
    rank = (
        row_number().over(Window.partitionBy("doc_id").orderBy("start")).alias("rank")
    )
    path_starts = endpoints.filter("edge is not null").select(
        "doc_id", rank, "start", "edge"
    )
    path_ends = endpoints.filter("edge is null").select(
        "doc_id", rank, col("start").alias("stop")
    )
    return path_starts.join(path_ends, ["doc_id", "rank"]).select(
        "edge",
        col("doc_id").alias("source_id"),
        col("start").alias("source_start"),
        (col("stop") - col("start") + (k - 1)).alias("length"),
    )


def _verify_spans(docs: DataFrame, spans: DataFrame, k: int) -> DataFrame:
    """Verify candidate spans against their source and return only the true duplicates.

    A path fails verification only on a hash collision, and is then compared window by window.
    Identical windows always map to the same edge, so all their occurrences lie within that path.
    """
    is_not_source = "doc_id != source_id or start != source_start"
    columns = ("doc_id", "start", "length", *_SOURCE_COLUMNS)
    hashed_spans = scratch_table(_with_digests(docs, spans))
    sources = hashed_spans.filter(f"not ({is_not_source})").select(
        *_SOURCE_COLUMNS, col("digest").alias("expected")
    )
    collisions = (
        hashed_spans.select(*_SOURCE_COLUMNS, "digest")
        .distinct()
        .join(sources, list(_SOURCE_COLUMNS))
    )
    collisions = scratch_table(
        collisions.filter("digest != expected").select(*_SOURCE_COLUMNS)
    )
    if collisions.isEmpty():
        return spans.filter(is_not_source).select(*columns)
    starts = explode(sequence("start", col("start") + col("length") - k)).alias("start")
    windows = spans.join(collisions, list(_SOURCE_COLUMNS), "semi").select(
        "doc_id", starts
    )
    windows = scratch_table(_with_digests(docs, windows.withColumn("length", lit(k))))
    earliest = expr("min(struct(doc_id as source_id, start as source_start))")
    window_sources = (
        windows.groupBy("digest")
        .agg(earliest.alias("source"))
        .select("digest", "source.*")
    )
    resolved = windows.join(scratch_table(window_sources), "digest").select(*columns)
    return (
        spans.join(collisions, list(_SOURCE_COLUMNS), "anti")
        .select(*columns)
        .union(resolved)
        .filter(is_not_source)
    )


def _group_spans_by_document(spans: DataFrame, *extra_columns: str) -> DataFrame:
    """Collect each document's spans into one array, whose size is bounded by its word count."""
    span = struct("start", "length", *extra_columns)
    return (
        spans.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list(span).alias("spans"))
    )


def _with_digests(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add a 128-bit ``digest`` of the words in each span."""
    extra_columns = [name for name in spans.columns if name in _SOURCE_COLUMNS]
    docs_with_spans = docs.select("doc_id", "text").join(
        _group_spans_by_document(spans, *extra_columns), "doc_id"
    )
    text = text_or_empty().cast("binary")
    hashed_spans = with_arrow_columns(
        docs_with_spans, "digest array<binary>", _hash_spans, text, col("spans")
    )
    hashed_spans = hashed_spans.select("doc_id", inline(arrays_zip("spans", "digest")))
    return hashed_spans.select("doc_id", "spans.*", "digest")


def _iter_span_bounds(spans: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Iterate over the start and exclusive stop offsets of each document's spans."""
    flat_spans = spans.flatten()
    starts = flat_spans.field("start").to_numpy()
    doc_offsets = sizes_to_offsets(spans.value_lengths().fill_null(0).to_numpy())[1:-1]
    return zip(
        np.split(starts, doc_offsets),
        np.split(starts + flat_spans.field("length").to_numpy(), doc_offsets),
    )


def _hash_spans(texts: pa.Array, spans: pa.ListArray) -> list[list]:
    digests = []
    for text, (starts, stops) in zip(to_list(texts), _iter_span_bounds(spans)):
        words = text.split()
        passages = (
            b" ".join(words[start:stop])
            for start, stop in zip(starts.tolist(), stops.tolist())
        )
        digests.append(
            [blake2b(passage, digest_size=16).digest() for passage in passages]
        )
    return [digests]


def _cut(texts: pa.Array, spans: pa.ListArray) -> Iterator[tuple]:
    return zip(
        *(
            _remove_word_ranges(text, *bounds)
            for text, bounds in zip(to_list(texts), _iter_span_bounds(spans))
        )
    )


def _remove_word_ranges(
    text: bytes | None, starts: np.ndarray, stops: np.ndarray
) -> tuple:
    """Remove word ranges and their trailing whitespace; return ``(text, n_words, n_removed)``."""
    if not len(starts) or not text:
        return text, len((text or b"").split()), 0
    data = np.frombuffer(text, np.uint8)
    word_starts = find_true_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)))[0]
    n_words = len(word_starts)
    start_counts, stop_counts = (
        np.bincount(bounds, minlength=n_words)[:n_words] for bounds in (starts, stops)
    )
    keep_mask = np.cumsum(start_counts - stop_counts) == 0
    byte_lengths = np.diff(word_starts, prepend=0, append=len(data))
    return (
        data[np.repeat(np.append(True, keep_mask), byte_lengths)].tobytes(),
        n_words,
        n_words - int(keep_mask.sum()),
    )
