"""Tests for commits, day partitions, table sources and scratch storage."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from packflow import storage
from packflow.plans.imports import export_table
from packflow.reports.orders import select_pending_orders
from packflow.session import materialize, scratch_scope, scratch_table, shared_folder
from packflow.sinks.jdbc import bulk_append
from packflow.sinks.merge import merge_by_day
from packflow.sources.tables import SchemaMismatchError
from packflow.warehouse import (
    ConcurrentCommitError,
    Warehouse,
    append,
    day_partition,
    replace,
)
from tests.support import NOON, files_under, values, write_tables


def test_failed_commit_leaves_tables_unchanged(spark, plant):
    site = plant()
    site.warehouse.commit(replace("numbers", spark.range(2)))
    bad_df = spark.range(1).select(raise_error("disk full").cast("int").alias("x"))
    with pytest.raises(PySparkException):
        site.warehouse.commit(
            replace("numbers", spark.range(5)), append("other", bad_df), note=1
        )
    assert site.stored("numbers", "id") == [0, 1]
    assert not site.warehouse.has("other") and site.warehouse.mark("note") is None


def test_stale_commit_fails_and_readers_keep_their_snapshot(spark, plant):
    site = plant()
    site.warehouse.commit(replace("numbers", spark.range(1)))
    stale, current = site.warehouse, site.warehouse
    current.commit(replace("numbers", spark.range(2)))
    assert values(stale.table("numbers"), "id") == [0]
    assert site.warehouse.unused_folders() == stale.folders("numbers")
    with pytest.raises(ConcurrentCommitError):
        stale.commit(append("numbers", spark.range(3)))


def test_exactly_one_concurrent_writer_succeeds_per_file(spark, tmp_path):
    def try_create(writer: int) -> bool:
        return storage.create_if_absent(
            spark, f"{tmp_path}/{writer // 8}.json", b"%d" % writer
        )

    with ThreadPoolExecutor(8) as pool:
        succeeded = [
            writer for writer, ok in enumerate(pool.map(try_create, range(800))) if ok
        ]
    assert files_under(tmp_path) == {
        f"{writer // 8}.json": b"%d" % writer for writer in succeeded
    }
    assert len(succeeded) == 100


def test_scratch_scope_deletes_scratch_tables_and_keeps_result(spark):
    with scratch_scope(spark) as scope:
        scratch_df = scratch_table(spark.range(3))
        result_df = scope.keep(scratch_df.filter("id > 0"))
        scratch_file = scratch_df.inputFiles()[0]
    assert not storage.exists(*storage.resolve_filesystem(scratch_file))
    assert values(result_df, "id") == [1, 2]


def test_warehouse_resolves_paths_relative_to_root(spark, plant, tmp_path):
    site = plant()
    site.warehouse.commit(replace("numbers", spark.range(2)))
    copied_root = shutil.copytree(site.root, tmp_path / "copy")
    for root in (site.root.as_uri(), str(copied_root)):
        warehouse = Warehouse.open(spark, root)
        assert warehouse.folders("numbers")[0].startswith(root)
        assert (
            warehouse.table("numbers").count() == 2 and warehouse.unused_folders() == []
        )


def test_commit_does_not_modify_non_warehouse_directory(spark, tmp_path):
    data_dir = write_tables(tmp_path, work_orders=[{"order_type": 15}])
    files_before = files_under(tmp_path)
    warehouse = Warehouse.open(spark, data_dir)
    warehouse.commit(append("work_orders", warehouse.table("work_orders")))
    assert warehouse.table("work_orders").count() == 2
    assert files_under(tmp_path) == files_before and warehouse.root.startswith(
        shared_folder(spark)
    )
    with pytest.raises(FileNotFoundError):
        Warehouse.open(spark, str(tmp_path / "mistyped"))


def test_merge_rewrites_only_affected_day_partitions(spark, plant):
    def merge(*rows):
        updates_df = spark.createDataFrame(rows, "made date, packs bigint")
        warehouse.commit(
            merge_by_day(warehouse, "totals", updates_df, "made", sum_packs_by_day)
        )
        return set(warehouse.folders("totals"))

    def sum_packs_by_day(df):
        return df.groupBy("made").agg(F.sum("packs").alias("packs"))

    warehouse = plant().warehouse
    day1 = date(2024, 2, 1)
    day2 = date(2024, 2, 2)
    unchanged = merge((day1, 1), (day2, 1), (None, 1)) & merge((day2, 5), (None, 2))
    assert [Path(folder).name for folder in unchanged] == ["day=2024-02-01"]
    assert values(warehouse.table("totals")) == [(None, 3), (day1, 1), (day2, 6)]


def test_repeated_merge_buckets_day_partition_by_device(spark, plant, device_buckets):
    def merge(*device_ids):
        rows = [("A1", device_id, date(2024, 2, 1)) for device_id in device_ids]
        rows = spark.createDataFrame(rows, "area string, device_id string, made date")
        warehouse.commit(
            merge_by_day(warehouse, "seen", rows, "made", lambda x: x, by_device=True)
        )
        return set(warehouse.folders("seen"))

    warehouse = plant().warehouse
    merge("D1", "D2")
    unchanged = merge("D1") & merge("D1")
    assert values(
        warehouse.table("seen", where=unchanged.__contains__), "device_id"
    ) == ["D2"]
    assert values(warehouse.table("seen"), "device_id") == ["D1", "D1", "D1", "D2"]


def test_compaction_preserves_rows_and_day_partitions(spark, plant):
    warehouse = plant().warehouse
    df = spark.createDataFrame([(date(2024, 2, day),) for day in (1, 2)], "made date")
    for _ in range(2):
        warehouse.commit(
            append("by_day", df, day=day_partition("made")), append("plain", df)
        )
    for table, folder_count in (("by_day", 2), ("plain", 1)):
        warehouse.compact(table)
        assert (
            len(warehouse.folders(table)) == folder_count
            and warehouse.table(table).count() == 4
        )
    assert (
        values(warehouse.table("by_day", "2024-02-02".__eq__), "made")
        == [date(2024, 2, 2)] * 2
    )


def test_materialize_uses_session_checkpoint_dir(spark, tmp_path):
    original_dir = shared_folder(spark)
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    materialize(session.range(1))
    spark.sparkContext.setCheckpointDir(original_dir)
    assert list(tmp_path.glob("*/rdd-*"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_filter_values_cannot_inject_sql(plant):
    area = "x' OR '1'='1"
    site = plant(work_orders=[{"order_type": 15}, {"order_type": 15, "area": area}])
    assert values(site.run(select_pending_orders, area=area), "order_id") == [2]


def test_rejects_source_with_mismatched_schema(spark, tmp_path):
    spark.range(1).selectExpr("int(id) as order_id").write.parquet(
        f"{tmp_path}/orders.parquet"
    )
    with pytest.raises(SchemaMismatchError, match="order_id:bigint, area:string"):
        select_pending_orders(spark, str(tmp_path), table="orders")


def test_jdbc_round_trip(spark, plant):
    # Derby ships with Spark. It runs embedded in the driver JVM and opens no port.
    url = "jdbc:derby:memory:orders;create=true"
    site = plant(work_orders=[{"order_type": 15}, {"order_type": 20}])
    orders_df = site.warehouse.table("work_orders")
    orders_df.limit(0).write.jdbc(url, "work_orders")
    bulk_append(orders_df.toDF(*"abcdefghi"), url, "work_orders")
    assert values(select_pending_orders(spark, url)) == [
        (1, "A1", "D1", "B1", 15, "g", NOON)
    ]
    export_table(site.warehouse, "work_orders", url)
    assert values(select_pending_orders(spark, url), "order_id") == [1, 1]
