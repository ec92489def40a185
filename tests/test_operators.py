"""Tests for the generic diff, schema, connected components and statistics operators."""

import random
import statistics

import pytest
from pyspark.sql.types import StructType

from packflow.operators.components import connected_components
from packflow.operators.keyed import (
    conform_schema,
    first_per_key,
    last_per_key,
    snapshot_diff,
)
from packflow.operators.statistics import exact_median, sigma_clip
from tests.support import values


def reference_sigma_clip(samples: list[float]) -> tuple:
    total_count, iterations = len(samples), 0
    while True:
        mean, stddev = statistics.fmean(samples), statistics.pstdev(samples)
        inliers = [value for value in samples if abs(value - mean) <= 3 * stddev + 1e-6]
        if len(inliers) == len(samples):
            return total_count, len(samples), iterations, mean, stddev
        samples, iterations = inliers, iterations + 1


def test_first_and_last_per_key_preserve_nulls(spark):
    df = spark.createDataFrame(
        [("a", 2, "x"), ("a", 1, None)], "key string, seq int, v string"
    )
    assert values(first_per_key(df, ["key"], ["seq"])) == [("a", 1, None)]
    assert values(last_per_key(df, ["key"], ["seq"])) == [("a", 2, "x")]


def test_snapshot_diff_is_null_safe(spark):
    old_df = spark.createDataFrame(
        [(None, None), (1, 1), (2, None)], "key int, value int"
    )
    new_df = spark.createDataFrame(
        [(None, None), (1, None), (3, None)], "key int, value int"
    )
    changes = values(snapshot_diff(old_df, new_df, ["key"]), "key", "change_kind")
    assert changes == [
        (None, "unchanged"),
        (1, "changed"),
        (2, "removed"),
        (3, "added"),
    ]


def test_conform_schema_maps_columns_by_position(spark):
    schema = StructType.fromDDL("qty int, note string")
    conformed_df = conform_schema(
        spark.createDataFrame([("007",)], "text string"), schema
    )
    assert [row.asDict() for row in conformed_df.collect()] == [
        {"qty": 7, "note": None}
    ]
    with pytest.raises(ValueError, match="do not fit"):
        conform_schema(spark.createDataFrame([(1, 2, 3)]), schema)


def test_connected_components_handles_long_shuffled_chain(spark):
    chain = random.Random(5).sample(range(10, 210), 200)
    edges = [*zip(chain, chain[1:]), (2, 1), (3, 2), (1, 3), (1, 2), (7, 7)]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert values(components_df) == [
        (2, 1),
        (3, 1),
        *((node, 10) for node in range(11, 210)),
    ]


def test_exact_median_from_value_counts(either_spark):
    groups = {
        "odd": [1, 1, 2, 3, 9],
        "even": [1, 2, 3, 10],
        "tied": [4, 4, 4, 5],
        "one": [7],
    }
    rows = [(key, value) for key, group in groups.items() for value in group]
    counts_df = (
        either_spark.createDataFrame(rows, ["key", "value"])
        .groupBy("key", "value")
        .count()
    )
    expected = {key: statistics.median(group) for key, group in groups.items()}
    assert dict(values(exact_median(counts_df, ["key"]))) == expected


def test_sigma_clip_matches_reference_implementation(either_spark):
    rng = random.Random(2)
    groups = {
        "cascade": [float(rng.randint(495, 505)) for _ in range(60)]
        + [560.0, 900.0, 9000.0, 3.0],
        "collapses": [1 / 3] * 90 + [5.0, 50.0, 500.0, 5000.0],
        "equal": [0.1] * 5,
        "single": [250.0],
    }
    rows = [(key, value) for key, group in groups.items() for value in group]
    stats_df = sigma_clip(either_spark.createDataFrame(rows, ["key", "value"]), "key")
    for key, *stats in values(stats_df):
        assert stats == pytest.approx(reference_sigma_clip(groups.pop(key)), abs=1e-9)
    assert not groups
