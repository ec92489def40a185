"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Group documents with identical shingle sets into one equivalence class.
2. Count shingles across the corpus. Each set keeps only its shared shingles, rarest first, and is
   dropped if too few remain to meet the threshold. Sets with the same size and shared shingles,
   such as pages that differ only in a serial number, get the same ``twins`` key. They match the
   same other sets, so they are deduplicated to one representative.
3. Apply prefix filtering: similar sets must share a prefix token. Each such token maps to a cell
   keyed by the smallest class id with that token in its prefix, so a set is shuffled to a few
   cells rather than once per token.
4. Split large cells into blocks. Each pair of blocks is a task of bounded size, joined with
   ``set_index``. A link is counted only in the first cell that contains both of its sets.
5. If only components are needed, first join small blocks of each large cell along a tree, which
   connects a cluster of near duplicates in linear time. Then skip pairs of blocks that both lie in
   the cell's largest component, since their links cannot change the result.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    nvl,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from packflow.llm.batches import (
    expand_runs,
    sizes_to_offsets,
    apply_per_group,
    to_list,
    with_arrow_columns,
)
from packflow.llm.corpus import columns_except, deduplicate_by_id, text_or_empty
from packflow.llm.links import TALLY_SCHEMA, LinkTally, assign_components
from packflow.llm.repeats import find_repeated_keys
from packflow.llm.set_index import SetIndex
from packflow.llm.words import window_hashes, word_hashes
from packflow.operators.components import connected_components
from packflow.session import scratch_scope, scratch_table

# Shingles above this document frequency are equally poor filters, and are ordered by hash alone.
_FREQUENCY_THRESHOLD = 256
_BLOCK_TOKENS = 1 << 19
_TREE_FAN_OUT = 8
_TARGET_BLOCKS = 16


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    block_sets: int = 256,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose ``width``-word shingle sets have at least ``percent`` Jaccard similarity.

    Returns ``doc_id``, ``n_shingles``, ``n_links`` (the number of directly linked documents) and
    ``component_id`` (the smallest id in the connected component). ASCII letters are lowercased, and
    words are split on ASCII whitespace. Shingles are compared by 64-bit hash; candidates are never
    capped or sampled. ``block_sets`` is the number of sets per block in a large cell. Counting
    links is quadratic in cluster size; disable ``count_links`` to skip it and omit ``n_links``.

    A text with fewer than ``width`` words has one shingle. A null or blank text has none and is
    never linked. Rows with a null id are dropped, and the rest are deduplicated by id. Each text is
    shingled in full, so memory use grows with its length. Empty input returns no rows.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    docs = deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text"))
    with scratch_scope(docs.sparkSession) as scope:
        schema = "n_shingles long, digest binary"
        text = text_or_empty().cast("binary")
        members = with_arrow_columns(
            docs, schema, partial(_shingle_counts_and_digests, width), text
        )
        members = scratch_table(members.drop("text"))
        classes = members.dropna().groupBy("digest")
        classes = scratch_table(
            classes.agg(
                F.min("doc_id").alias("class_id"),
                count("*").alias("copies"),
                F.min("n_shingles").alias("size"),
            )
        )
        sets = scratch_table(_build_candidate_sets(docs, classes, width, percent))
        representatives = scratch_table(_deduplicate_sets(sets))
        tallies = _link_similar_sets(representatives, percent, block_sets, count_links)
        classes = _assign_representatives(
            classes, sets, representatives, tallies, percent
        )
        labelled = assign_components(members, "doc_id", classes, tallies)
        return scope.keep(labelled if count_links else labelled.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, with all its columns."""
    docs = deduplicate_by_id(docs)
    joined = jaccard_join(docs, width, percent, count_links=False)
    duplicate_ids = joined.filter("doc_id != component_id").select("doc_id")
    return docs.join(duplicate_ids, "doc_id", "anti").select(*columns_except(docs))


def _shingle_sets(width: int, texts: list[bytes]) -> list[np.ndarray]:
    # Real words are never empty, so padding a short text with empty words gives a distinct shingle.
    tokenized = (text.lower().split() for text in texts)
    hashes, counts = word_hashes(
        [words and words + [b""] * (width - len(words)) for words in tokenized]
    )
    shingles = window_hashes(hashes, width)
    offsets = sizes_to_offsets(counts).tolist()
    sets = []
    for start, stop in zip(offsets, offsets[1:]):
        ordered = np.sort(shingles[start : max(stop - width + 1, start)])
        sets.append(
            np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
        )
    return sets


def _shingle_counts_and_digests(width: int, texts: pa.Array) -> tuple[list, list]:
    sets = _shingle_sets(width, to_list(texts))
    return [len(s) for s in sets], [
        xxh3_128_digest(s) if len(s) else None for s in sets
    ]


def _extract_shingles(
    width: int, texts: list[bytes]
) -> tuple[np.ndarray, np.ndarray, int]:
    sets = _shingle_sets(width, texts)
    return (
        np.concatenate(sets),
        np.repeat(np.arange(len(sets)), [len(s) for s in sets]),
        0,
    )


def _build_candidate_sets(
    docs: DataFrame, classes: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return classes with enough shared shingles to link, listing those as sorted ``tokens``."""
    shared = find_repeated_keys(
        docs, partial(_extract_shingles, width), _FREQUENCY_THRESHOLD
    )
    shared = scratch_table(shared.selectExpr("doc_id as class_id", "frequency", "key"))
    tokens = sort_array(collect_list(struct("frequency", "key")))["key"].alias("tokens")
    sets = shared.repartition("class_id").groupBy("class_id").agg(tokens)
    sets = sets.join(classes.drop("digest"), "class_id")
    sets = sets.filter(F.size("tokens").cast("long") * 100 >= col("size") * percent)
    hashes = (xxhash64(lit(salt), "size", "tokens") for salt in (0, 1))
    return sets.withColumn("twins", concat_ws(":", *hashes))


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    return sets.groupBy("twins", "size").agg(
        F.min("class_id").alias("class_id"),
        F.sum("copies").alias("copies"),
        first("tokens").alias("tokens"),
    )


def _assign_representatives(
    classes: DataFrame,
    sets: DataFrame,
    representatives: DataFrame,
    tallies: DataFrame,
    percent: int,
) -> DataFrame:
    """Give each set its representative's ``class_id`` if it links to that set or its neighbours.

    Sets that share a ``twins`` key and link to each other also count each other as ``copies``.
    """
    mutually_similar = _meets_threshold(
        F.size("tokens"), col("size"), col("size"), percent
    )
    linked = tallies.select("class_id", lit(True).alias("linked")).distinct()
    representatives = representatives.join(linked, "class_id", "left").filter(
        mutually_similar | col("linked")
    )
    representatives = representatives.select(
        "twins", "class_id", when(mutually_similar, col("copies"))
    )
    representatives = scratch_table(
        representatives.toDF("twins", "lead_id", "all_copies")
    )
    class_mapping = sets.select("class_id", "twins").join(representatives, "twins")
    return classes.join(class_mapping, "class_id", "left").select(
        "digest",
        coalesce("lead_id", "class_id").alias("class_id"),
        coalesce("all_copies", "copies").alias("copies"),
    )


def _meets_threshold(
    overlap: Column, size: Column, other_size: Column, percent: int
) -> Column:
    """Return whether sets with these sizes and this overlap meet the Jaccard threshold."""
    return overlap.cast("long") * (100 + percent) >= (size + other_size) * percent


def _assign_prefix_cells(sets: DataFrame, percent: int) -> DataFrame:
    """Assign each set to the cells of tokens that could be the first it shares with a similar set.

    From that token on, both sets must have enough tokens ``left``. The smaller set then has enough
    to match a set of its own size, so a token with no such set in its postings needs no cell.
    """
    n_tokens = F.size("tokens")
    size = col("size")
    remaining = col("left")
    prefix = F.slice(
        "tokens", 1, n_tokens - expr(f"int((size * {percent} + 99) div 100)") + 1
    )
    postings = sets.select(
        "class_id", size, n_tokens.alias("listed"), posexplode(prefix)
    )
    postings = postings.selectExpr(
        "class_id", "size", "listed", "listed - pos as left", "col as token"
    )
    token_cells = postings.groupBy("token").agg(
        F.min("class_id").alias("cell"),
        F.min(when(_meets_threshold(remaining, size, size, percent), size)).alias(
            "smallest"
        ),
        count("*").alias("holders"),
    )
    token_cells = scratch_table(
        token_cells.filter("holders > 1 and smallest is not null")
    )
    assignments = postings.join(token_cells, "token").filter(
        _meets_threshold(remaining, size, col("smallest"), percent)
    )
    return assignments.select("class_id", "listed", "cell").distinct()


def _link_similar_sets(
    sets: DataFrame, percent: int, block_sets: int, count_links: bool
) -> DataFrame:
    """Tally all links or, without ``count_links``, enough of them to give the same components."""
    assignments = scratch_table(_assign_prefix_cells(sets, percent))
    load = greatest(count("*") / block_sets, F.sum("listed") / _BLOCK_TOKENS)
    cell_loads = scratch_table(assignments.groupBy("cell").agg(load.alias("load")))
    large_cells = cell_loads.filter(col("load") * _TREE_FAN_OUT > 1)
    if count_links or large_cells.isEmpty():
        n_blocks = ceil("load")
        all_pairs = {
            "block": _hash_block_id(n_blocks),
            "others": sequence(lit(0), n_blocks - 1),
        }
        return _join_blocks(
            sets,
            assignments.join(cell_loads, "cell").withColumns(all_pairs),
            percent,
            True,
        )

    tree_tallies = _join_blocks(
        sets, _assign_tree_blocks(assignments.join(large_cells, "cell")), percent, False
    )
    roots = connected_components(tree_tallies.select("class_id", "reached")).toDF(
        "class_id", "root"
    )
    cross_tallies = _join_blocks(
        sets, _assign_cross_component_blocks(assignments, roots, load), percent, False
    )
    root_edges = roots.selectExpr(
        "explode(array(class_id, root))", "1L", "root"
    ).distinct()
    return cross_tallies.union(root_edges)


def _hash_block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("class_id", "cell"), n_blocks)


def _assign_tree_blocks(seats: DataFrame) -> DataFrame:
    """Hash sets into small blocks, pairing each block with itself, its parent and its children."""
    block = col("block")
    n_blocks = ceil(col("load") * _TREE_FAN_OUT)
    adjacent_blocks = concat(
        array(block, floor((block - 1) / _TREE_FAN_OUT)),
        sequence(block * _TREE_FAN_OUT + 1, (block + 1) * _TREE_FAN_OUT),
    )
    paired_blocks = F.filter(
        adjacent_blocks, lambda block_id: block_id.between(0, n_blocks - 1)
    )
    return seats.withColumn("block", _hash_block_id(n_blocks)).withColumn(
        "others", paired_blocks
    )


def _assign_cross_component_blocks(
    seats: DataFrame, roots: DataFrame, load: Column
) -> DataFrame:
    """Hash each cell's largest component into inner blocks, paired only with the outer blocks."""
    with_roots = seats.join(roots, "class_id", "left").withColumn(
        "root", nvl("root", "class_id")
    )
    with_roots = scratch_table(with_roots)
    sizes = with_roots.groupBy("cell", "root").count().groupBy("cell")
    largest = scratch_table(
        sizes.agg(F.max(struct("count", "root"))["root"].alias("largest"))
    )
    n_inner = col("inner")
    n_outer = col("outer")
    is_inner = col("root") == col("largest")
    side = when(is_inner, "inner").otherwise("outer")
    with_sides = with_roots.join(largest, "cell").withColumn("side", side)
    # Keep blocks below their full size until there are enough of them for good parallelism.
    n_blocks = ceil(greatest(load, least(4 * load, lit(_TARGET_BLOCKS))))
    block_counts = (
        with_sides.groupBy("cell", "side").agg(n_blocks.alias("blocks")).groupBy("cell")
    )
    block_counts = scratch_table(
        block_counts.pivot("side", ["inner", "outer"]).max("blocks").dropna()
    )
    return with_sides.join(block_counts, "cell").withColumns(
        {
            "block": when(is_inner, n_outer + _hash_block_id(n_inner)).otherwise(
                _hash_block_id(n_outer)
            ),
            "others": sequence(
                lit(0), when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1
            ),
        }
    )


def _join_blocks(
    sets: DataFrame, seats: DataFrame, percent: int, once: bool
) -> DataFrame:
    """Join each ``block`` with the ``others`` in its cell, using one task per pair of blocks.

    ``seats`` holds each set's cell and block assignments. With ``once``, a link that occurs in
    several cells is reported only by the first of them.
    """
    assignments = seats.groupBy("class_id")
    assignments = assignments.agg(
        collect_list(struct("cell", "block", "others")).alias("visits")
    )
    exploded = sets.join(assignments, "class_id").select("*", inline("visits"))
    earlier_cells = F.filter(
        "visits.cell", lambda cell: lit(once) & (cell < col("cell"))
    )
    exploded = exploded.select(
        *sets.columns,
        "cell",
        earlier_cells.alias("earlier"),
        "block",
        explode("others").alias("other"),
    )
    tile_keys = {"low": least("block", "other"), "high": greatest("block", "other")}
    tiles = exploded.withColumns(tile_keys).drop("other").groupBy("cell", "low", "high")
    return scratch_table(
        apply_per_group(tiles, partial(_join_tile, percent), TALLY_SCHEMA)
    )


def _join_tile(percent: int, tile: pa.Table) -> pa.Table:
    tokens = tile["tokens"].combine_chunks()
    earlier_cells = tile["earlier"].combine_chunks()
    token_counts = tokens.value_lengths().to_numpy()
    sizes = tile["size"].to_numpy()
    index = SetIndex(tokens.flatten().to_numpy(), token_counts, sizes, percent)
    tally = LinkTally(tile["class_id"].to_numpy(), tile["copies"].to_numpy())
    in_low, in_high = (
        tile["block"].to_numpy() == tile[side][0].as_py() for side in ("low", "high")
    )
    cells = earlier_cells.flatten().to_numpy()
    cell_counts = earlier_cells.value_lengths().to_numpy()
    offsets = sizes_to_offsets(cell_counts)
    for probe, matches in index.answers(in_low):
        matches = (
            matches[matches > probe] if in_high[probe] else matches[in_high[matches]]
        )
        if cell_counts[probe] and len(matches):
            match_cells = cells[expand_runs(offsets[matches], cell_counts[matches])]
            is_shared = np.isin(match_cells, cells[offsets[probe] : offsets[probe + 1]])
            matches = np.delete(
                matches,
                np.repeat(np.arange(len(matches)), cell_counts[matches])[is_shared],
            )
        tally.add(np.full(len(matches), probe), matches)
    rows = tally.rows()
    return rows.filter(rows["links"].to_numpy() > 0)
