"""Tests for physical plan properties that affect performance on a large cluster."""

import re

import pytest

from packflow.reports.fulfilment import reconcile_plan_actual
from packflow.reports.machines import machine_runs
from packflow.reports.orders import select_pending_orders
from packflow.reports.production import (
    production_rollup,
    top_products_by_margin,
    type_results,
)
from packflow.reports.replies import order_outcomes


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(job, mode: str = "simple") -> str:
        job(spark, str(data_root / "sf0.001")).explain(mode)
        return capsys.readouterr().out

    return explain


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(select_pending_orders, "formatted")
    assert (
        "EqualTo(order_status,1)" in plan
        and "In(order_type" in plan
        and "memo" not in plan
    )
    assert "StringEndsWith(file_name,_ANS.csv)" in plan_of(order_outcomes, "formatted")


@pytest.mark.parametrize(
    ("job", "scans", "shuffles"),
    [
        (type_results, 1, 2),
        (production_rollup, 1, 4),
        (machine_runs, 1, 3),
        (reconcile_plan_actual, 3, 6),
    ],
)
def test_reports_avoid_extra_scans_shuffles_and_expensive_operators(
    plan_of, job, scans, shuffles
):
    plan = plan_of(job)
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (
        scans,
        shuffles,
    )
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_rank_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(top_products_by_margin))
