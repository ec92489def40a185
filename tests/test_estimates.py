"""Tests comparing sketch-based estimates and control limits with exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from packflow.definitions import build_job_sql
from packflow.plans.collect import unify_results
from packflow.reports.production import approx_distribution_reach
from packflow.reports.weights import (
    approx_pack_weight_quantiles,
    pack_weight_control_limits,
)
from tests.support import query_duckdb, values
from tests.test_operators import reference_sigma_clip

RESULTS_SQL = f"({build_job_sql(unify_results)})"


@pytest.fixture(params=["fleet", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    return str(data_root / "sf0.01") if request.param == "fleet" else awkward_dir


def pack_weights(data_dir: str) -> dict[str, list[float]]:
    sql = f"""
        SELECT product_code, list_sort(list(actual_weight / actual_qty)) FROM {RESULTS_SQL}
        WHERE source = 'txt' AND pricing_mode = '0' AND actual_qty > 0 AND actual_weight > 0
        GROUP BY product_code"""
    return dict(query_duckdb(data_dir, sql)[1])


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    weights = pack_weights(data_dir)
    actual = values(approx_pack_weight_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (code, len(w)) for code, w in weights.items()
    )
    for code, count, *estimates in actual:
        for quantile, estimate in zip((0.01, 0.5, 0.99), estimates):
            left, right = (
                bisect(weights[code], estimate)
                for bisect in (bisect_left, bisect_right)
            )
            rank_errors = [
                abs(rank - quantile * count) for rank in range(left + 1, right + 1)
            ]
            assert min(rank_errors) <= 0.005 * count + 1


def test_control_limits_match_reference_implementation(spark, data_dir):
    weights = pack_weights(data_dir)
    actual = values(pack_weight_control_limits(spark, data_dir))
    assert [row[0] for row in actual] == sorted(weights)
    for code, *limits in actual:
        *counts, mean, stddev = reference_sigma_clip(weights[code])
        assert limits == pytest.approx(
            [*counts, mean, mean - 3 * stddev, mean + 3 * stddev]
        )


def test_approx_reach_is_close_to_exact_distinct_counts(spark, data_dir):
    sql = f"""
        SELECT product_code, process_date, store_code, actual_qty FROM {RESULTS_SQL}
        WHERE process_date IS NOT NULL AND actual_qty > 0"""
    groups = defaultdict(list)
    for code, day, store, packs in query_duckdb(data_dir, sql)[1]:
        for week in (None, day - timedelta(days=day.weekday())):
            groups[code, week].append((store, day, packs))
    actual = values(approx_distribution_reach(spark, data_dir))
    assert len(actual) == len(groups)
    for code, week, packs, store_count, delivery_count in actual:
        rows = groups[code, week]
        assert packs == sum(row[2] for row in rows)
        assert store_count == pytest.approx(
            len({row[0] for row in rows}), rel=0.05, abs=2
        )
        assert delivery_count == pytest.approx(
            len({row[:2] for row in rows}), rel=0.05, abs=2
        )
