"""Tests that large inputs increase task count rather than task size and need few shuffles."""

import re
import tracemalloc

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from packflow.functions.result_formats import TXT
from packflow.operators.keyed import TASK_ROWS_SETTING
from packflow.operators.results import (
    deduplicate_results,
    distinct_results,
    result_copies,
)
from packflow.plans import collect, recovery
from packflow.reports.production import trace_lots
from packflow.sinks import files
from packflow.sources import folders
from packflow.streaming import results
from tests.awkward import generate_edge_case_tables
from tests.support import (
    Plant,
    after_noon,
    arrow_table,
    files_under,
    make_pull,
    result_line,
    values,
)

LINES = [result_line(product_code=code, actual_qty=1) for code in range(20)]
PULLS = [
    *make_pull(1, *LINES, LINES[0], loaded_at=after_noon(hours=1)),
    *make_pull(2, *LINES, *LINES[:4]),
]


@pytest.fixture
def large_spark(spark):
    """Return a session that targets ten rows per task and disables automatic broadcast joins."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "10")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def stored_plans(monkeypatch) -> list[tuple[str, int]]:
    """Capture the physical plan and maxPartitionBytes setting of each scratch table write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **options):
        plans.append(
            (
                get_physical_plan(writer._df),
                writer._spark._jconf.filesMaxPartitionBytes(),
            )
        )
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffle_partition_counts(plan: str) -> list[int]:
    return list(map(int, re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan)))


def test_results_are_numbered_and_deduplicated_in_one_shuffle_with_bounded_tasks(
    large_spark,
):
    lines_df = large_spark.createDataFrame(arrow_table("result_lines", PULLS))
    assert shuffle_partition_counts(
        get_physical_plan(distinct_results(lines_df, TXT))
    ) == [5]


def test_deduplicated_results_are_independent_of_lot_size(either_spark):
    lines_df = either_spark.createDataFrame(arrow_table("result_lines", PULLS))
    assert values(distinct_results(lines_df, TXT)) == values(
        deduplicate_results(result_copies(lines_df, TXT))
    )


def test_large_batch_of_duplicate_results_joins_history_once(
    large_spark, tmp_path, stored_plans
):
    env = Plant(large_spark, tmp_path)
    env.land(1, "DEV0301.TXT", "\n".join(LINES[:2]))
    env.run(results.stream_collect_results, landing_dir=env.landing)
    env.land(2, "DEV0301.TXT", LINES[0], at=after_noon(hours=-1))
    env.land(3, "DEV0301.TXT", "\n".join(LINES[1:3]), at=after_noon(hours=1))
    history_df = env.run(results.stream_collect_results, landing_dir=env.landing)
    assert values(history_df, "pull_id", "times_pulled") == [(1, 2), (2, 2), (3, 1)]
    assert sum("LeftOuter" in plan for plan, _ in stored_plans) == 1


def test_parts_partitioned_by_file_are_published_without_extra_shuffle(spark, tmp_path):
    parts_df = spark.range(4).selectExpr(
        "string(id % 2) file", "id part_no", "string(id) file_text"
    )
    parts_df = parts_df.repartition("file").distinct()
    assert (
        len(
            shuffle_partition_counts(
                get_physical_plan(files.spool_files(parts_df, ["file"], str(tmp_path)))
            )
        )
        == 1
    )
    paths_df = spark.createDataFrame(
        [("0", "even"), ("1", "odd")], "file string, path string"
    )
    files.publish_files(parts_df, str(tmp_path), paths=paths_df)
    assert files_under(tmp_path) == {"even": b"02", "odd": b"13"}


def test_staging_and_history_use_zstd_compression(plant):
    env = plant(result_lines=PULLS)
    assert env.run(collect.collect_txt_results).count() == 24
    footers = map(pq.read_metadata, (env.root / "tables").rglob("*.parquet"))
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_pull_backlog_is_aggregated_in_bounded_tasks(
    large_spark, tmp_path, stored_plans
):
    env = Plant(large_spark, tmp_path)
    # The truncated line is synthetic test data.
    env.deliver(
        "result_lines", [*PULLS, *make_pull(3, result_line(actual_qty=9), "cut")]
    )
    totals_df = env.run(results.stream_hourly_production, feed_dir=env.feed)
    assert values(totals_df, "records", "packs") == [(24, 24)]
    # The last two shuffles join the malformed pulls, which this session cannot broadcast.
    assert [
        shuffle_partition_counts(plan) for plan, _ in stored_plans if "Window" in plan
    ] == [[5, 3, 3]]


def test_recovery_sorts_instructions_in_small_tasks(
    large_spark, tmp_path, stored_plans
):
    env = Plant(large_spark, tmp_path, **generate_edge_case_tables(seed=1))
    assert not env.run(recovery.rebuild_state_from_archive).isEmpty()
    assert {max_bytes for plan, max_bytes in stored_plans if "changed_at" in plan} == {
        1 << 23
    }


def test_spooling_materializes_one_string_at_a_time(tmp_path):
    text = "🍖" + "x" * 100_000
    paths = list(map(str, range(100)))
    batch = pa.record_batch(
        {"path": paths, "part_no": [0] * 100, "file_text": [text] * 100}
    )
    tracemalloc.start()
    try:
        (output_batch,) = files._spool(iter([batch]), ["path"], str(tmp_path), "utf-8")
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert output_batch["byte_count"].to_pylist() == [100_004] * 100
    assert peak_bytes < batch.nbytes / 2


def test_trace_lots_does_not_collect_stores_per_machine(plant):
    lines = [
        result_line(machine_no=machine, store_code=store)
        for machine, store in ("11", "21", "22")
    ]
    stores = [{"store_code": "000001", "route_code": "R"}]
    lots_df = plant(result_lines=make_pull(1, *lines), stores=stores).run(trace_lots)
    assert not re.search("machine_no.*collect_set", get_physical_plan(lots_df))
    columns = ("packs", "machine_count", "store_codes", "unknown_stores", "route_codes")
    assert values(lots_df, *columns) == [(6, 2, ["000001", "000002"], 1, ["R"])]


def test_plan_and_progress_are_sorted_in_small_tasks(
    large_spark, tmp_path, stored_plans
):
    env = Plant(
        large_spark,
        tmp_path,
        instruction_changes=[{"product_code": "000000", "qty": 3}],
    )
    env.deliver("result_lines", PULLS)
    progress_df = env.run(results.stream_plan_progress, feed_dir=env.feed)
    assert values(
        progress_df.filter("planned_qty = 3"), "packed_qty", "remaining_qty"
    ) == [(2, 1)]
    assert [
        max_bytes for plan, max_bytes in stored_plans if "SortAggregate" in plan
    ] == [1 << 23] * 2
    assert large_spark._jconf.filesMaxPartitionBytes() == 1 << 27


def test_publish_files_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    original_spool_files = files.spool_files

    def check_batch_sizes(batches):
        for batch in batches:
            assert batch.nbytes < 6_000_000
            yield batch

    def spool_with_size_check(parts_df, *args):
        return original_spool_files(
            parts_df.mapInArrow(check_batch_sizes, parts_df.schema), *args
        )

    monkeypatch.setattr(files, "spool_files", spool_with_size_check)
    parts_df = spark.range(0, 40, 1, 1).selectExpr(
        "string(id) path", "repeat('x', 500000) file_text"
    )
    assert (
        values(files.publish_files(parts_df, str(tmp_path)), "byte_count")
        == [500_000] * 40
    )


def test_distinct_staged_rows_are_counted_in_bounded_tasks(large_spark, tmp_path):
    loads_df = Plant(large_spark, tmp_path, result_lines=PULLS).run(
        collect.stage_result_loads
    )
    plan = get_physical_plan(loads_df)
    assert (
        shuffle_partition_counts(plan)[-1] == 5
        and "Aggregate" not in plan.rpartition("Exchange")[2]
    )
    assert values(loads_df, "staged_rows", "distinct_rows") == [(21, 20), (24, 20)]


def test_large_device_folder_is_listed_in_batches(tmp_path):
    file_sizes = {f"D1/backup/{index}": index % 3 for index in range(4500)}
    (tmp_path / "D1/backup").mkdir(parents=True)
    for path, size in file_sizes.items():
        (tmp_path / path).write_bytes(bytes(size))
    device_folders = pa.record_batch(
        [["D1", "gone"], [None, None]], schema=folders._ENTRY
    )
    batches = list(
        folders._expand_folders(iter([device_folders]), str(tmp_path), recursive=True)
    )
    assert max(map(len, batches)) == 2000
    assert (
        dict(zip(*pa.Table.from_batches(batches).drop_null().to_pydict().values()))
        == file_sizes
    )
