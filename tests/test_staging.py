"""Carrying instruction changes through the tiers."""

import re
from functools import partial

import pytest
from pyspark.sql.functions import col

from packflow.operators.instructions import latest_changes, merge_tier
from packflow.plans import staging
from packflow.plans.cycle import run_exchange_cycle
from packflow.plans.staging import (
    forward_downstream,
    stage_for_devices,
    stage_instructions,
)
from packflow.session import run_concurrently, scratch_table, setting, stored_bytes
from packflow.sinks.tiers import update_tier
from packflow.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import Plant, after_noon, sent_file, values

TABLE = "staged_instructions"
CHANGES = [
    {"shift_no": 1, "qty": 5},
    {"shift_no": 2, "qty": 9, "changed_at": after_noon(hours=1)},
    {"shift_no": 2, "qty": 7},
    {"shift_no": 3, "action_code": 3},
    {"shift_no": 4, "qty": 1},
]
STAGED = [
    {"shift_no": shift, "qty": 5, "send_state": "ok", "file_id": 8}
    for shift in (1, 2, 3)
]


def test_staging_resets_only_what_changed_and_is_repeatable(plant):
    site = plant(
        devices=[{}, {"device_id": "D2", "device_version": 3}],
        work_orders=[
            {"order_type": 15, "device_id": name} for name in ("D1", "D2", "D3")
        ],
        instruction_changes=[*CHANGES, {"device_id": "D2"}],
        staged_instructions=STAGED,
    )
    merged = site.run(stage_instructions)
    assert values(merged, "shift_no", "qty", "send_state", "file_id", "effect") == [
        (1, 5, "ok", 8, "kept"),
        (2, 9, "new", None, "updated"),
        (4, 1, "new", None, "inserted"),
    ]
    assert site.stored("refused_batches", "reason") == ["bad_version", "unknown_device"]
    before = site.stored("staged_instructions")
    assert values(site.run(stage_instructions), "effect") == ["kept"] * 3
    assert site.stored("staged_instructions") == before


def test_each_device_version_can_have_its_own_transform(plant):
    second = {"device_id": "D2"}
    site = plant(
        devices=[{}, {**second, "device_version": 2}],
        work_orders=[{"order_type": 15}, {"order_type": 15, **second}],
        instruction_changes=[{"qty": 3}, {"qty": 3, **second}],
    )
    in_dozens = {2: lambda rows: rows.withColumn("qty", col("qty") * 12)}
    staged = site.run(stage_instructions, by_version=in_dozens)
    assert values(staged, "device_id", "qty") == [("D1", 3), ("D2", 36)]


def test_forwarding_resumes_after_a_stop_between_the_hops(plant, monkeypatch):
    other = {"device_id": "D2"}
    site = plant(
        work_orders=[{"order_type": 15}, {"order_type": 15, **other}],
        instruction_changes=[*CHANGES, other],
        staged_instructions=[
            *STAGED,
            *({**row, "tier": "downstream"} for row in STAGED),
        ],
        exchange_files=[sent_file("old.TXT"), sent_file("old.TXT", **other)],
    )

    def first_hop_only(staged, tier, changes):
        if tier == "downstream":
            raise RuntimeError("stopped")
        return merge_tier(staged, tier, changes)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(staging, "merge_tier", first_hop_only)
        site.run(forward_downstream, area="A1", device_id="D1")
    downstream = site.run(
        forward_downstream,
        area="A1",
        device_id="D1",
        clean_up=True,
        as_of=after_noon(days=3),
    )
    assert values(downstream, "shift_no", "qty", "effect") == [
        (1, 5, "kept"),
        (2, 9, "updated"),
        (4, 1, "inserted"),
    ]
    assert site.stored("exchange_files", "device_id") == ["D2"]


def test_a_second_run_reads_only_new_changes_and_leaves_resting_rows_alone(plant):
    site = plant(
        devices=[{}],
        work_orders=[{"order_type": 15}],
        instruction_changes=CHANGES,
        staged_instructions=[*STAGED, {"order_no": "OLD"}, {"tier": "downstream"}],
    )
    site.run(stage_instructions)
    before, (old_changes,) = site.warehouse, site.warehouse.folders(
        "instruction_changes"
    )
    site.add(
        "instruction_changes",
        [{"change_id": 9, "qty": 6, "changed_at": after_noon(hours=1)}],
    )
    with site.unreadable(old_changes):
        merged = site.run(stage_instructions).filter("effect != 'kept'")
    assert values(merged, "shift_no", "qty") == [(1, 6)]
    kept = site.warehouse.table(TABLE, where=before.folders(TABLE).__contains__)
    assert values(kept, "tier", "order_no") == [("device", "OLD"), ("downstream", "B1")]

    folders = site.warehouse.folders(TABLE)
    with site.unreadable(*site.warehouse.folders("instruction_changes")):
        site.run(stage_instructions)
    assert site.warehouse.folders(TABLE) == folders


def test_changes_and_orders_may_arrive_in_any_order(spark, tmp_path, awkward_dir):
    tables = generate_edge_case_tables(seed=1)
    orders = [
        {"order_id": n, **row} for n, row in enumerate(tables["work_orders"], start=1)
    ]
    changes = sorted(tables["instruction_changes"], key=lambda row: row["change_id"])

    def check(job) -> None:
        seeded = {name: tables[name] for name in ("devices", TABLE)}
        site = Plant(spark, tmp_path / job.__name__, **seeded)
        for part, arriving in enumerate(
            (changes[200:730], changes[:200], changes[730:])
        ):
            site.add("instruction_changes", arriving)
            site.add("work_orders", orders[: (8, 16, None)[part]])
            staged = site.run(job).drop("effect")
        assert values(staged) == values(job(spark, awkward_dir).drop("effect"))

    run_concurrently(
        spark, partial(check, stage_instructions), partial(check, forward_downstream)
    )


def test_a_replaced_staging_table_gets_all_changes_again(plant):
    site = plant(
        devices=[{}], work_orders=[{"order_type": 15}], instruction_changes=[{"qty": 3}]
    )
    site.run(stage_instructions)
    site.add(TABLE, [{"qty": 1}])
    assert values(site.run(stage_instructions), "qty", "effect") == [(3, "updated")]
    doubled = {1: lambda rows: rows.withColumn("qty", col("qty") * 2)}
    assert values(
        site.run(stage_instructions, by_version=doubled, replay=True), "qty"
    ) == [6]


def test_few_changes_are_merged_without_shuffling_the_stored_rows(
    spark, data_root, device_buckets
):
    tables = Warehouse.open(spark, str(data_root / "sf0.01"))
    stage_for_devices(tables, tables.table("work_orders"))
    changes = scratch_table(
        latest_changes(tables.table("instruction_changes")).limit(5)
    )
    with setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", 2 * stored_bytes(changes)
    ):
        write = update_tier(tables, "device", changes, merge_tier, "device", changes)
        plan = write.rows._jdf.queryExecution().executedPlan().inputPlan()
    in_work, inserted, resting = (plan.children().apply(n).toString() for n in range(3))
    assert write.in_place and not re.search("SortMerge|ShuffledHash", in_work + resting)
    assert not re.search("(SortMerge|ShuffledHash)Join .* LeftSemi", inserted)


def test_a_cycle_for_one_device_keeps_the_refusals_and_the_finished_orders_of_others(
    plant,
):
    orders = [{"order_type": 15, "device_id": name} for name in ("D1", "D2")]
    site = plant(work_orders=[*orders, {"order_type": 15, "order_status": 2}])
    site.run(run_exchange_cycle)
    before = site.warehouse.folders("work_orders")
    site.add("devices", [{}])
    site.run(run_exchange_cycle, area="A1", device_id="D1")
    assert site.stored("refused_batches", "device_id") == ["D2"]
    assert values(
        site.warehouse.table("work_orders", where=before.__contains__), "order_id"
    ) == [3]
