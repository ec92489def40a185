"""Test the command-line interface."""

from datetime import datetime

import pytest

from packflow.cli import build_parser, main
from tests.support import values, write_tables


def test_options_map_to_job_keyword_arguments():
    parse = build_parser().parse_args
    options = parse(
        ["close_batches", "w", "--as-of", "2024-03-04T06:00", "--days", "5"]
    )
    assert (options.as_of, options.days) == (datetime(2024, 3, 4, 6), 5)
    assert (
        abs(parse(["order_backlog", "w"]).as_of - datetime.now()).total_seconds() < 60
    )
    assert parse(
        ["select_pending_orders", "w", "--order-types", "[20]"]
    ).order_types == [20]


def test_initialises_warehouse_and_runs_jobs(spark, tmp_path):
    seed_dir = write_tables(tmp_path / "seed", work_orders=[{"order_type": 21}])
    root = f"{tmp_path}/w"
    main(["init", root, "--seed-dir", seed_dir], spark)
    main(["read_back_products", root, "--request-from", '[["A1", "D1"]]'], spark)
    main(["close_batches", root, "--output", f"{tmp_path}/closed"], spark)
    assert (tmp_path / "w/outbox/A1/D1/HST0221.TXT").exists()
    assert values(spark.read.parquet(f"{tmp_path}/closed"), "orders_closed") == [1]


def test_import_inserts_new_orders_and_preserves_settled_orders(spark, plant, tmp_path):
    env = plant(
        work_orders=[{"order_type": 21, "order_status": 2}],
        products=[{"unit_price": 1}],
    )
    host_dir = write_tables(
        tmp_path / "host",
        work_orders=[{"order_type": 21}] * 2,
        products=[{"unit_price": 2}],
    )
    for table in ("work_orders", "work_orders", "products"):
        main(["import_table", str(env.root), host_dir, table], spark)
    assert env.stored("work_orders", "order_id", "order_status") == [(1, 2), (2, 1)]
    assert env.stored("products", "unit_price") == [2]


def test_invalid_arguments_exit_with_error_message(spark, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["run_exchange_cycle", "anywhere", "--manual-type", "15"], spark)
    assert exc_info.value.code == 2 and "needs an area" in capsys.readouterr().err
