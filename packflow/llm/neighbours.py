"""Pair each document with the next one by id, such as the following part of a crawl."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    from_json,
    get,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from packflow.llm.corpus import deduplicate_by_id, text_or_empty, with_struct_fields

_RANGES_PER_PARTITION = 16


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and the ``next_text`` in id order, wrapping from last to first.

    A bounded sample of ids defines range boundaries. The first document of each range is replicated
    to the end of the previous range, so one shuffle co-locates all neighbours. Null text is treated
    as empty. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    docs = deduplicate_by_id(docs.select("doc_id", text_or_empty().alias("text")))
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select("doc_id")
    sample = ids.orderBy(xxhash64("doc_id")).limit(_RANGES_PER_PARTITION * n_partitions)
    range_starts = sorted(
        {row[0] for row in sample.union(ids.agg(F.min("doc_id"))).dropna().collect()}
    )
    bounds = from_json(lit(str(range_starts)), "array<long>")
    search_steps = lit(
        [1 << bit for bit in range(len(range_starts).bit_length(), -1, -1)]
    )
    range_id = aggregate(
        search_steps,
        lit(0),
        lambda low, step: when(
            get(bounds, low + step) <= docs.doc_id, low + step
        ).otherwise(low),
    )
    with_ranges = with_struct_fields(docs, struct(range_id.alias("range")))
    is_range_start = (get(bounds, col("range")) == col("doc_id")).cast("int")
    replicated = with_ranges.select(
        "*", explode(sequence(lit(0), is_range_start)).alias("guest")
    )
    replicated = replicated.withColumn(
        "range", pmod(col("range") - col("guest"), lit(len(range_starts) or 1))
    )
    next_text = lead("text").over(
        Window.partitionBy("range").orderBy("guest", "doc_id")
    )
    paired = replicated.repartition(n_partitions, "range").withColumn(
        "next_text", next_text
    )
    return paired.filter("guest = 0").select("doc_id", "text", "next_text")
