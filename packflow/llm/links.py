"""Assign rows to connected components from per-task links, without materializing the pairs.

Rows with identical content form an equivalence class, represented in joins by its smallest id. For
each linked class, a task reports only a link count and the smallest reachable class id.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from packflow.operators.components import connected_components
from packflow.session import scratch_table

TALLY_SCHEMA = "class_id long, links long, reached long"


class LinkTally:
    """Link counts and a union-find forest over the classes of one task."""

    def __init__(self, class_ids: np.ndarray, copies: np.ndarray):
        self._class_ids, self._copies = class_ids, copies
        self._links = np.zeros(len(class_ids), np.int64)
        self._roots = np.arange(len(class_ids))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between the classes at these indices. Pass each pair only once."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        roots = self._roots
        while (disjoint := roots[left] != roots[right]).any():
            left = roots[left[disjoint]]
            right = roots[right[disjoint]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots[roots] != roots).any():
                roots[:] = roots[roots]

    def rows(self) -> pa.Table:
        """Return one ``TALLY_SCHEMA`` row per class, in input order."""
        min_ids = self._class_ids.copy()
        np.minimum.at(min_ids, self._roots, self._class_ids)
        return pa.table(
            {
                "class_id": self._class_ids,
                "links": self._links,
                "reached": min_ids[self._roots],
            }
        )


def assign_components(
    members: DataFrame, id_column: str, classes: DataFrame, tallies: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to rows with an ``id_column`` and a content ``digest``.

    ``classes`` must have ``digest``, ``class_id`` and ``copies``; extra columns are passed through.
    A row with a null digest belongs to no class and has no links.
    """
    link_counts = tallies.groupBy("class_id").agg(F.sum("links").alias("links"))
    roots = connected_components(tallies.select("class_id", "reached")).toDF(
        "class_id", "root"
    )
    # Spark splits a skewed join key only if both sides are read directly from tables.
    labelled = classes.join(
        scratch_table(link_counts.join(roots, "class_id", "left")), "class_id", "left"
    )
    joined = members.join(scratch_table(labelled), "digest", "left")
    n_links = coalesce(col("copies") - 1, lit(0)) + coalesce("links", lit(0))
    joined = joined.withColumns(
        {"n_links": n_links, "component_id": coalesce("root", "class_id", id_column)}
    )
    return joined.drop("digest", "class_id", "copies", "links", "root")
