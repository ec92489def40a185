"""Tests for production reports against hand-computed results. Malformed fields are synthetic."""

from datetime import date, datetime

from packflow.reports import audits, fulfilment, machines, production, weights
from tests.support import make_pull, result_line, values

CSV_PULL = {
    "file_name": "RFD100.csv",
    "file_text": "header\nRFD100,01,000111,02,000222,20240220,1,50,1,0,50,235959,000001\n",
}


def at(time_of_day: str) -> datetime:
    return datetime.fromisoformat(f"2024-02-20 {time_of_day}")


def lines(*results: dict, **common_columns) -> list[dict]:
    return make_pull(
        1, *(result_line(**fields) for fields in results), **common_columns
    )


def between(start: str, end: str, **fields) -> dict:
    return dict(label_start=start, label_end=end, **fields)


def test_reconciles_plan_with_txt_and_csv_results(plant):
    qty_by_shift = {1: 3, 2: 3, 3: None, 4: 1}
    site = plant(
        instruction_changes=[
            {"shift_no": shift, "qty": qty} for shift, qty in qty_by_shift.items()
        ],
        result_lines=lines({}, {"shift_no": 2}, {"shift_no": 3}, {"shift_no": "  "}),
        exchange_files=[CSV_PULL],
    )
    columns = ("shift_no", "planned_qty", "packed_qty", "records", "outcome")
    assert values(site.run(fulfilment.reconcile_plan_actual), *columns) == [
        (None, None, 2, 1, "unplanned"),
        (1, 3, 3, 2, "met"),
        (2, 3, 2, 1, "short"),
        (3, 0, 2, 1, "over"),
        (4, 1, 0, 0, "unstarted"),
    ]


def test_surplus_does_not_offset_shortage_on_another_line(plant):
    site = plant(
        instruction_changes=[
            {"qty": 1},
            {"shift_no": 2, "qty": 3},
            {"shift_no": 3, "qty": 0},
        ],
        result_lines=lines({"actual_qty": 9}),
    )
    assert values(site.run(fulfilment.store_fill_rates)) == [
        ("000222", date(2024, 2, 21), None, 2, 1, 4, 1, 0.25)
    ]


def test_closing_batch_requires_valid_pull_and_no_open_or_failed_orders(plant):
    statuses = [("B1", 2), ("B2", 2), ("B3", 0), ("B3", 3), (None, 1)]
    site = plant(
        work_orders=[
            dict(order_type=15, order_no=batch, order_status=s) for batch, s in statuses
        ],
        instruction_changes=[{"qty": 5}],
        result_lines=[
            *lines({"actual_amount": 7}),
            *make_pull(2, "cut", order_no="B2"),
        ],
        exchange_files=[CSV_PULL],
    )
    assert values(
        site.run(fulfilment.batch_closing_report).drop("area", "device_id")
    ) == [
        ("B1", 1, 0, 0, 5, 2, 0, 2, 3, 57, True),
        ("B2", 1, 0, 0, 0, 1, 1, 0, 0, 0, False),
        ("B3", 2, 1, 1, 0, 0, 0, 0, 0, 0, False),
    ]


def test_weight_based_amount_has_tolerance_of_one_unit_per_pack(plant):
    weight_priced = {"pricing_mode": "0", "unit_price": 100, "actual_weight": 1000}
    site = plant(
        result_lines=lines(
            {**weight_priced, "actual_amount": 102},
            {**weight_priced, "actual_amount": 98, "actual_weight": 1001},
            {
                "pricing_mode": "1",
                "unit_price": 5,
                "actual_amount": 10,
                "actual_weight": "?",
            },
            {"pricing_mode": "1", "unit_price": 5, "actual_amount": 11},
            {**weight_priced, "actual_weight": "?"},
            {"pricing_mode": "2"},
        )
    )
    findings_df = site.run(audits.audit_result_amounts)
    assert values(findings_df, "line_no", "expected_amount", "finding") == [
        (2, 100, "wrong_amount"),
        (4, 10, "wrong_amount"),
        (5, None, "unreadable"),
        (6, None, "unknown_mode"),
    ]


def test_price_audit_uses_price_effective_at_label_start(plant):
    changes = [(5, "07:00", 1), (6, "08:00", 2), (7, "09:00", 3)]
    site = plant(
        instruction_changes=[
            dict(unit_price=p, changed_at=at(t), action_code=a) for p, t, a in changes
        ],
        result_lines=lines(
            *(
                {"unit_price": 5, "label_start": t}
                for t in ("060000", "075959", "080000", "090000")
            )
        ),
    )
    findings_df = site.run(audits.audit_label_prices)
    assert values(
        findings_df, "line_no", "change_id", "label_price", "instructed_price"
    ) == [(3, 2, 5, 6)]


def test_expiry_dates_are_validated_against_shelf_life(plant):
    dates = ("240222", "240221", "240223", "240223", "240230")
    site = plant(
        products=[{"shelf_days": 2}],
        result_lines=lines(
            *({"expiry_date": day} for day in dates),
            {"expiry_date": dates[0], "product_code": 9},
        ),
    )
    assert values(
        site.run(audits.audit_expiry_dates), "finding", "packs", "store_count"
    ) == [
        ("no_shelf_life", 2, 1),
        ("too_early", 2, 1),
        ("too_late", 4, 1),
        ("unreadable_date", 2, 1),
    ]


def test_result_is_assigned_to_batch_open_at_label_start(plant):
    steps = [("B0", 10, "08:00"), ("B0", 21, "09:00"), ("B1", 10, "10:00")]
    start_times = ("075959", "080000", "090000", "100000", "999999")
    site = plant(
        work_orders=[
            dict(order_no=no, order_type=kind, created_at=at(t))
            for no, kind, t in steps
        ],
        result_lines=lines(*({"label_start": start} for start in start_times)),
    )
    assigned_df = site.run(production.assign_batch_asof)
    assert values(assigned_df, "line_no", "event_order_no", "reassigned") == [
        (1, None, False),
        (2, "B0", True),
        (3, None, False),
        (4, "B1", False),
        (5, None, False),
    ]


def test_lot_trace_lists_all_stores_and_routes_of_known_stores(plant):
    site = plant(
        stores=[{"route_code": "north"}],
        result_lines=lines({"store_code": 9}, {"store_code": 8, "actual_qty": 0}),
        exchange_files=[CSV_PULL],
    )
    stores = ["000009", "000222"]
    time_range = (at("08:00"), datetime(2024, 2, 21, 0, 0, 1))
    assert values(site.run(production.trace_lots)) == [
        ("000111", date(2024, 2, 20), 3, 2, stores, 1, ["north"], *time_range)
    ]


def test_ranks_top_ten_products_by_margin_with_costs_rounded_per_result(plant):
    weight_priced = {
        "product_code": 99,
        "unit_cost": 3,
        "actual_weight": 500,
        "actual_amount": 9,
    }
    tied = [
        {"product_code": code, "pricing_mode": "1", "unit_cost": 1}
        for code in range(11)
    ]
    site = plant(
        result_lines=lines(weight_priced, weight_priced, *tied, {"pricing_mode": "2"})
    )
    ranked_df = site.run(production.top_products_by_margin)
    assert values(ranked_df, "margin_rank", "product_code", "total_cost", "margin") == [
        (1, "000099", 2, 16),
        *((code + 2, f"{code:06d}", 2, -2) for code in range(9)),
    ]


def test_rolling_seven_day_window_includes_days_without_production(plant):
    site = plant(result_lines=lines({}, {"process_date": "240227", "actual_qty": 5}))
    daily_metrics = [
        row[2:] for row in values(site.run(production.rolling_product_output))
    ]
    assert daily_metrics == [(2, 2, None, 2), *[(0, 2, None, 2)] * 6, (5, 5, 2, 7)]


def test_machine_fill_ratio_is_compared_with_other_machines(plant):
    site = plant(
        products=[
            {"nominal_weight": 100},
            {"product_code": "000009", "nominal_weight": 100},
        ],
        result_lines=lines(
            {"actual_weight": 250},
            {"actual_weight": 150, "machine_no": 2},
            {"actual_weight": 999, "pricing_mode": "1"},
            {"actual_weight": 200, "product_code": 9},
        ),
    )
    columns = ("excess_weight", "fill_ratio", "others_fill_ratio")
    actual = values(site.run(weights.pack_weight_deviation), *columns)
    assert actual == [(-50, 0.75, 1.25), (0, 1, None), (50, 1.25, 0.75)]


def test_machine_run_ends_after_five_idle_minutes_or_product_change(plant):
    site = plant(
        result_lines=lines(
            between("080000", "080010"),
            between("080510", "080520"),
            between("081021", "081030"),
            between("081025", "081040", product_code=9),
        )
    )
    runs_df = site.run(machines.machine_runs)
    assert values(runs_df, "run_seq", "records", "gap_seconds", "is_changeover") == [
        (1, 2, None, False),
        (2, 1, 301, False),
        (3, 1, -5, True),
    ]


def test_utilisation_merges_overlapping_intervals_and_splits_by_hour(plant):
    intervals = [("085900", "090100"), ("085930", "090000"), ("100000", "100000")]
    site = plant(result_lines=lines(*(between(*interval) for interval in intervals)))
    hourly_df = site.run(machines.machine_hourly_utilisation)
    assert values(hourly_df, "hour_start", "busy_seconds", "records") == [
        (at("08:00"), 60, 2),
        (at("09:00"), 60, 1),
    ]


def test_clock_skew_is_reported_as_future_and_out_of_order_results(plant):
    ends = [("120000", 1), ("120007", 1), ("110000", 2), ("110000", 2)]
    site = plant(
        result_lines=lines(*(dict(label_end=end, machine_no=no) for end, no in ends))
    )
    checks_df = site.run(machines.machine_clock_checks).drop("area", "device_id")
    assert values(checks_df) == [("01", 2, 0, 1, 7), ("02", 2, 1, 0, None)]
