"""Aggregate expressions shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_list,
    collect_set,
    lit,
    sort_array,
    struct,
    when,
)


def total(col: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(col), lit(0))


def sorted_set(col: Column | str) -> Column:
    """Collect the distinct non-null values into a sorted array."""
    return sort_array(collect_set(col))


def concat_ordered(order_by: Column | str, text: Column) -> Column:
    """Concatenate a group's non-null strings, sorted by ``order_by``. For bounded groups only."""
    parts = collect_list(when(text.isNotNull(), struct(order_by, text.alias("text"))))
    return array_join(sort_array(parts)["text"], "")
