"""Tests for staging tiers stored as Spark bucketed tables."""

from functools import partial

import pytest
from pyspark.sql.functions import col

from packflow.domain.schemas import BATCH_KEY, INSTRUCTION_KEY
from packflow.operators.instructions import latest_changes, mark_sent, merge_tier
from packflow.plans.send import send_instructions_txt
from packflow.plans.staging import forward_downstream, stage_instructions
from packflow.session import (
    run_concurrently,
    fits_broadcast,
    scratch_table,
    clone_session,
    stored_bytes,
)
from packflow.sinks.merge import BUCKETS_SETTING
from packflow.sinks.tiers import STAGED, TIER_BUCKETS_SETTING, update_tier
from packflow.warehouse import KEY_BUCKETS, Warehouse, folder_values
from tests.support import Plant, after_noon, values

BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"
ONE_ORDER = {
    "devices": [{}],
    "products": [{}],
    "stores": [{}],
    "work_orders": [{"order_type": 15}],
}


@pytest.fixture
def bucketing_spark(spark):
    return clone_session(spark, {TIER_BUCKETS_SETTING: "4", BUCKETS_SETTING: "2"})


def make_changes(shifts: range, qty: int) -> list[dict]:
    """Build one change per shift, every seventh a delete. A higher qty gives a later timestamp."""
    return [
        {
            "change_id": 10_000 * qty + shift,
            "shift_no": shift,
            "qty": qty,
            "action_code": 2 if (shift + qty) % 7 else 3,
            "changed_at": after_noon(hours=qty),
        }
        for shift in shifts
    ]


def bucket_counts(warehouse: Warehouse) -> set[str | None]:
    return {
        folder_values(folder).get(KEY_BUCKETS) for folder in warehouse.folders(STAGED)
    }


def operators_above_bucketed_scans(
    plan, ancestors: tuple[str, ...] = ()
) -> list[tuple[str, ...]]:
    """Return the ancestor operator names for each bucketed table scan in a physical plan."""
    if "packflow_" in plan.nodeName():
        return [ancestors]
    children = [plan.children().apply(n) for n in range(plan.children().size())]
    ancestors = (*ancestors, plan.nodeName())
    return [
        operators
        for child in children
        for operators in operators_above_bucketed_scans(child, ancestors)
    ]


def test_changes_too_large_to_broadcast_do_not_shuffle_stored_rows(
    bucketing_spark, tmp_path
):
    changes = make_changes(range(2000), qty=1)
    env = Plant(bucketing_spark, tmp_path, instruction_changes=changes, **ONE_ORDER)
    env.run(stage_instructions)
    warehouse = env.warehouse
    rows_per_file_df = warehouse.table(STAGED).groupBy("_metadata.file_path").count()
    assert [300 < count < 550 for count in values(rows_per_file_df, "count")] == [
        True
    ] * 4

    changes_df = scratch_table(latest_changes(warehouse.table("instruction_changes")))
    sent_df = scratch_table(
        changes_df.select(*INSTRUCTION_KEY, col("change_id").alias("file_id"))
    )
    batches_df = scratch_table(changes_df.select(*BATCH_KEY).distinct())
    bucketing_spark.conf.set(BROADCAST_SETTING, 2 * stored_bytes(batches_df))
    assert not fits_broadcast(changes_df) and not fits_broadcast(sent_df)
    for update_args in ((merge_tier, "device", changes_df), (mark_sent, sent_df)):
        write = update_tier(warehouse, "device", batches_df, *update_args)
        plan = write.rows._jdf.queryExecution().executedPlan().initialPlan()
        scans = operators_above_bucketed_scans(plan)
        assert any(
            "SortMergeJoin" in operators or "ShuffledHashJoin" in operators
            for operators in scans
        )
        assert not any(
            "Exchange" in operator for operators in scans for operator in operators
        )
        warehouse.commit(write)
    expected = [
        (row["change_id"], "sent") for row in changes if row["action_code"] == 2
    ]
    assert sorted(env.stored(STAGED, "file_id", "send_state")) == expected
    assert not bucketing_spark.catalog.listTables(pattern="packflow_*")


def test_jobs_store_same_rows_with_and_without_bucketing(
    spark, bucketing_spark, tmp_path
):
    def run_pipeline(session, folder: str) -> list[tuple]:
        inactive_rows = [{"order_no": "OLD"}, {"tier": "downstream", "device_id": "D2"}]
        env = Plant(
            session, tmp_path / folder, staged_instructions=inactive_rows, **ONE_ORDER
        )
        env.add("instruction_changes", make_changes(range(20), qty=1))
        env.run(stage_instructions)
        env.run(send_instructions_txt)
        env.add("instruction_changes", make_changes(range(10, 30), qty=2))
        env.run(forward_downstream)
        return env.stored(
            STAGED, "send_state", "tier", "device_id", "order_no", "shift_no", "qty"
        )

    unbucketed, bucketed = run_concurrently(
        spark,
        partial(run_pipeline, spark, "plain"),
        partial(run_pipeline, bucketing_spark, "it's 100%"),
    )
    assert bucketed == unbucketed
    assert {"new", "sent"} <= {state for state, *_ in unbucketed}


def test_bucket_count_changes_and_compaction_preserve_rows(bucketing_spark, tmp_path):
    env = Plant(
        bucketing_spark,
        tmp_path,
        staged_instructions=[{"shift_no": n} for n in range(9)],
    )
    warehouse = env.warehouse

    def rebucket(num_buckets: int) -> set[str | None]:
        bucketing_spark.conf.set(TIER_BUCKETS_SETTING, num_buckets)
        warehouse.commit(
            update_tier(warehouse, "device", warehouse.table(STAGED), lambda df: df)
        )
        return bucket_counts(warehouse)

    assert [rebucket(4), rebucket(3)] == [{"4"}, {"3"}]
    warehouse.compact(STAGED)
    assert [bucket_counts(warehouse), rebucket(3), rebucket(0)] == [
        {None},
        {"3"},
        {None},
    ]
    assert env.stored(STAGED, "shift_no") == list(range(9))
