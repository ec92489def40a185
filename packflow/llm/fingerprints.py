"""Bottom-k sketches of text shingles, using only built-in Spark functions.

A sketch is the sorted array of the ``k`` smallest distinct hashes of a text's shingles, which makes
it a uniform sample of them. Sketches can be merged to obtain the sketch of a union. Estimates are
exact when the sets involved have fewer than ``k`` shingles, and otherwise have an error of about
1 / sqrt(k). Sketches are comparable only if they were built with the same ``k`` and shingle width.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    col,
    collect_list,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from packflow.llm.corpus import (
    UNSPACED_SCRIPT_RANGES,
    let,
    text_or_empty,
    with_struct_fields,
    split_words,
)

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_UNIT_PATTERN = rf"[^\x20\x09-\x0D{UNSPACED_SCRIPT_RANGES}]+|[{UNSPACED_SCRIPT_RANGES}]"
_SHINGLES_PER_CHUNK = 4096
_HASH_RANGE = float(1 << 63)


def sketch(
    text: str | Column, k: int = SKETCH_SIZE, width: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k sketch of all ``width``-word shingles in a text.

    A text with fewer words forms one shingle; a null text or one without words has an empty sketch.
    Long texts are sketched in chunks and merged to avoid sorting a large array.
    In scripts that are written without spaces, each character counts as a word.
    """

    def sketch_words(words: Column) -> Column:
        last_start = greatest(size(words) - (width - 1), lit(1))

        def hash_shingle(start: Column) -> Column:
            return shiftrightunsigned(xxhash64(F.slice(words, start, width)), 1)

        def merge_chunk(acc: Column, chunk_start: Column) -> Column:
            starts = sequence(
                chunk_start, least(chunk_start + (_SHINGLES_PER_CHUNK - 1), last_start)
            )
            return union_sketches(acc, transform(starts, hash_shingle), k)

        empty = array().cast("array<long>")
        chunk_starts = sequence(lit(1), last_start, lit(_SHINGLES_PER_CHUNK))
        return when(
            size(words) > 0, aggregate(chunk_starts, empty, merge_chunk)
        ).otherwise(empty)

    # Pre-check with a single range that covers all unspaced scripts and is much faster to match.
    maybe_unspaced = text_or_empty(text).rlike(r"[\x{0E00}-\x{3FFFF}]")
    words = when(maybe_unspaced, regexp_extract_all(text, lit(_UNIT_PATTERN), 0))
    word_hashes = transform(
        words.otherwise(split_words(text)), lambda word: xxhash64(word)
    )
    return let(word_hashes, sketch_words)


def union_sketches(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of their union."""
    return F.slice(sort_array(array_union(left, right)), 1, k)


def estimate_distinct_count(sketch_col: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles from the k-th smallest hash."""
    estimate = (k - 1) * _HASH_RANGE / get(sketch_col, k - 1)
    return when(size(sketch_col) < k, size(sketch_col).cast("double")).otherwise(
        estimate
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets, or return 1 if both are empty."""
    return _overlap_fraction(array_union(left, right), left, right, k)


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of shingles in ``query`` that also occur in ``reference``.

    Returns 1 if ``query`` is empty, and null if ``reference`` is so much larger that no ``query``
    hash falls within the range its sketch covers.
    """
    return _overlap_fraction(query, query, reference, k)


def to_hex(sketch_col: Column) -> Column:
    """Encode a sketch as a string of 16 lowercase hexadecimal digits per hash."""
    return lower(
        array_join(transform(sketch_col, lambda x: lpad(F.hex(x), 16, "0")), "")
    )


def fingerprint(
    docs: DataFrame, k: int = SKETCH_SIZE, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Add the ``sketch`` of each ``text``, its hex-encoded ``fingerprint``, and ``n_shingles``.

    Identical texts have identical fingerprints, and null is treated as empty text. Rows are
    sketched independently, with no deduplication, truncation or shuffle. Empty input returns no rows.
    """
    sketched = with_struct_fields(
        docs, struct(sketch("text", k, width).alias("sketch"))
    )
    sketch_col = col("sketch")
    return sketched.withColumns(
        {
            "fingerprint": to_hex(sketch_col),
            "n_shingles": estimate_distinct_count(sketch_col, k),
        }
    )


def compare_texts(
    docs: DataFrame,
    others: Mapping[str, str],
    k: int = SKETCH_SIZE,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Fingerprint ``text`` and compare it with other text columns in the same row.

    ``others`` maps a name to a text column. For each, this adds ``<name>_sketch``,
    ``<name>_fingerprint``, ``near_<name>`` (Jaccard similarity) and ``within_<name>`` (containment).
    """
    df = fingerprint(docs, k, width)
    text_sketch = col("sketch")
    for name, column in others.items():
        df = with_struct_fields(
            df, struct(sketch(column, k, width).alias(f"{name}_sketch"))
        )
        other_sketch = col(f"{name}_sketch")
        df = df.withColumns(
            {
                f"{name}_fingerprint": to_hex(other_sketch),
                f"near_{name}": estimate_jaccard(text_sketch, other_sketch, k),
                f"within_{name}": estimate_containment(text_sketch, other_sketch, k),
            }
        )
    return df


def merge_sketches(
    df: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the ``sketch`` of all rows that share ``keys``, such as the documents of a source.

    Spark limits each group to ``k`` hashes per task before the window shuffle, so groups can be of
    any size. Null keys form a group, and null sketches are treated as empty.
    """
    hashes = df.select(*keys, explode_outer("sketch").alias("sketch")).distinct()
    rank = row_number().over(
        Window.partitionBy(*keys).orderBy(asc_nulls_last("sketch"))
    )
    ranked = hashes.select(struct(*keys).alias("key"), "sketch", rank.alias("rank"))
    groups = ranked.filter(col("rank") <= k).groupBy("key")
    merged = groups.agg(sort_array(collect_list("sketch")).alias("sketch"))
    return merged.select("key.*", "sketch")


def _overlap_fraction(hashes: Column, left: Column, right: Column, k: int) -> Column:
    """Return the fraction of ``hashes`` in both sets, within the range both sketches cover."""
    cutoff = least(get(left, k - 1), get(right, k - 1), lit((1 << 63) - 1))
    sample_size = let(
        cutoff, lambda max_hash: size(F.filter(hashes, lambda x: x <= max_hash))
    )
    fraction = try_divide(size(array_intersect(left, right)), sample_size)
    return when(size(hashes) == 0, 1.0).otherwise(fraction)
