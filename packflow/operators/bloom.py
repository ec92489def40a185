"""A distributed Bloom filter stored as a table, so it is never collected and has no size limit.

This is a blocked Bloom filter: each key sets a few bits in one 64-bit word, and each word is a row.
The number of words per group scales with its key count. Merge filters by unioning their rows.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, ceil, col, count, expr, log2, pmod, xxhash64

from packflow.operators.keyed import salted_join

# These settings keep the false positive rate below 0.5% for each filter in a group.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6


def build_bloom_filter(keys: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Build a filter per group from the 64-bit hashes in ``key``. Group values must be non-null."""
    exponent = ceil(log2(ceil(count("*") / _KEYS_PER_WORD)))
    filter_sizes = keys.groupBy(*group_cols).agg(
        F.pow(2, exponent).cast("bigint").alias("words")
    )
    keys_by_word = salted_join(keys, filter_sizes, group_cols).groupBy(
        *group_cols, "words", _word_index()
    )
    return keys_by_word.agg(bit_or(_bit_mask()).alias("bits"))


def might_contain(
    filters: DataFrame, keys: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the distinct rows of ``keys`` that may be in the filters, with no false negatives."""
    filter_sizes = filters.select(*group_cols, "words").distinct()
    probes = keys.join(filter_sizes, list(group_cols)).select("*", _word_index())
    candidates = probes.join(filters, [*group_cols, "words", "word"])
    all_bits_set = col("bits").bitwiseAND(_bit_mask()) == _bit_mask()
    return candidates.filter(all_bits_set).select(*keys.columns).distinct()


def _word_index() -> Column:
    return pmod(xxhash64("key"), "words").alias("word")


def _bit_mask() -> Column:
    bits = (
        expr(f"shiftleft(1L, int(key >> {6 * n} & 63))") for n in range(_BITS_PER_KEY)
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
