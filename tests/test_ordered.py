"""Tests for ordered scans and the as-of join, with and without splitting skewed groups."""

import random
from itertools import groupby

from pyspark.sql.functions import col, spark_partition_id

from packflow.operators import ordered
from tests.support import values


def test_scan_groups_matches_reference_implementation(either_spark):
    rng = random.Random(3)
    keys = rng.choices(["hot", "hot", "hot", "warm", None], k=80) + ["single"]
    rows = [
        (key, pos, rng.choice([None, None, None, -1, 5]))
        for pos, key in enumerate(keys)
    ]
    expected = []
    for key, group in groupby(
        sorted(rows, key=lambda row: row[0] or ""), lambda row: row[0]
    ):
        positions, amounts = zip(*(row[1:] for row in group))
        for index, pos in enumerate(positions):
            before = [amount for amount in amounts[:index] if amount is not None]
            after = [amount for amount in amounts[index + 1 :] if amount is not None]
            cumsum = sum(before) + (amounts[index] or 0)
            expected.append(
                (key, pos, [None, *before][-1], [*after, None][0], cumsum, index + 1)
            )

    rng.shuffle(rows)
    scanned_df = ordered.scan_groups(
        either_spark.createDataFrame(rows, "key string, place int, amount int"),
        ["key"],
        ["place"],
        before=ordered.previous_non_null(col("amount")),
        later=ordered.next_non_null(col("amount")),
        so_far=ordered.running_total(col("amount")),
        number=ordered.row_number(),
    )
    assert values(scanned_df.drop("amount")) == expected


def test_asof_join_matches_latest_row_at_or_before_timestamp(either_spark):
    left = [
        (1, "a", 4),
        (2, "a", 5),
        (3, "a", 9),
        (4, "a", None),
        (5, None, 9),
        (6, "b", 9),
    ]
    right = [
        ("a", 5, 1),
        ("a", 5, 2),
        ("a", 7, 0),
        ("a", 10, 3),
        (None, 1, 4),
        ("a", None, 5),
    ]
    joined_df = ordered.asof_join(
        either_spark.createDataFrame(left, "id int, key string, at int"),
        either_spark.createDataFrame(right, "key string, since int, version int"),
        ["key"],
        "at",
        ["since", "version"],
    )
    expected = [(1, None), (2, 2), (3, 0), (4, None), (5, None), (6, None)]
    assert values(joined_df, "id", "match.version") == expected


def test_only_skewed_group_is_split_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(900_000).selectExpr("id", "if(id % 3 = 0, -1, id % 1000) as key")
    skewed_df = df.filter(ordered.detect_skewed_groups(df, ["key"]))
    assert values(skewed_df.select("key").distinct(), "key") == [-1]

    numbered_df = ordered.scan_groups(df, ["key"], ["id"], number=ordered.row_number())
    hot_key_df = numbered_df.withColumn("task", spark_partition_id()).filter("key = -1")
    partition_count, mismatch_count = hot_key_df.selectExpr(
        "count(distinct task)", "count_if(number != id / 3 + 1)"
    ).first()
    assert partition_count > 1 and mismatch_count == 0


def test_many_skewed_groups_use_lookup_without_affecting_small_groups(
    slicing_spark, monkeypatch
):
    monkeypatch.setattr(ordered, "_MAX_NAMED_GROUPS", 2)
    df = slicing_spark.range(40).selectExpr("id", "if(id < 30, id % 3, id) as key")
    is_skewed = ordered.detect_skewed_groups(df, ["key"])
    assert values(df.filter(is_skewed).select("key").distinct(), "key") == [0, 1, 2]
    numbered_df = ordered.scan_groups(df, ["key"], ["id"], number=ordered.row_number())
    assert values(numbered_df, "id", "number") == [
        (n, n // 3 + 1 if n < 30 else 1) for n in range(40)
    ]
