"""Tests for result history appends and the Bloom filter and tally table that avoid scanning it."""

from pathlib import Path

from packflow.operators.bloom import build_bloom_filter, might_contain
from packflow.plans.collect import collect_txt_results, request_results
from packflow.plans.purge import collect_then_purge
from packflow.reports.production import type_results
from tests.awkward import generate_edge_case_tables
from tests.support import after_noon, assert_matches_sql, make_pull, result_line, values

HISTORY = "txt_result_history"
ONE, TWO, THREE = (result_line(actual_qty=packs) for packs in (1, 2, 3))
NEXT_DAY = result_line(process_date="240221")


def load(site, rows: list[dict]) -> set[str]:
    site.add("result_lines", rows)
    site.run(collect_txt_results)
    return set(site.warehouse.folders(HISTORY))


def offset(site) -> int:
    (start_position,) = values(site.run(request_results).dropna(), "start_position")
    return start_position


def test_unioned_bloom_filters_have_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(60_000).selectExpr(
        "id", "id % 7 = 0 as part", "xxhash64(id) as key"
    )
    subsets = keys_df.filter("id < 9"), keys_df.filter("id between 9 and 19000")
    small_filter, large_filter = (
        build_bloom_filter(subset, ["part"]) for subset in subsets
    )
    candidates_df = might_contain(small_filter.union(large_filter), keys_df, ["part"])
    assert candidates_df.filter("id <= 19000").count() == 19_001
    assert candidates_df.filter("id > 19000").count() < 41_000 / 100
    assert large_filter.count() < 19_000 / 2


def test_new_lines_are_appended_without_scanning_history(plant):
    site = plant()
    first_dirs = load(site, make_pull(1, ONE, NEXT_DAY))
    with site.unreadable(*first_dirs):
        second_dirs = load(site, make_pull(2, TWO, THREE))
    assert first_dirs < second_dirs and len(site.stored(HISTORY)) == 4


def test_repeated_pull_only_appends_and_earlier_duplicate_rewrites_only_its_partition(
    plant,
):
    site = plant()
    first_dirs = load(site, make_pull(1, ONE, THREE, NEXT_DAY))
    (next_day_dir,) = (
        folder for folder in first_dirs if Path(folder).name == "day=2024-02-21"
    )
    with site.unreadable(next_day_dir):
        second_dirs = load(
            site, make_pull(2, ONE, ONE, TWO, loaded_at=after_noon(hours=1))
        )
        third_dirs = load(site, make_pull(3, ONE, loaded_at=after_noon(hours=-1)))
    assert first_dirs < second_dirs and second_dirs - third_dirs == first_dirs - {
        next_day_dir
    }
    assert site.stored(HISTORY, "record_text", "occurrence", "pull_id") == sorted(
        [(ONE, 1, 3), (ONE, 2, 2), (TWO, 1, 2), (THREE, 1, 1), (NEXT_DAY, 1, 1)]
    )


def test_offsets_are_read_from_tally_table_and_reset_by_purge(plant):
    site = plant(devices=[{}], work_orders=[{"order_type": 20}])
    load(site, make_pull(1, ONE, TWO))
    with site.unreadable(
        *load(site, make_pull(2, TWO, THREE, order_id=2, loaded_at=after_noon(hours=1)))
    ):
        assert offset(site) == 3
    site.add("work_orders", [{"order_id": 2, "order_type": 120}])
    site.run(collect_then_purge, as_of=after_noon(hours=2))
    assert site.stored("txt_result_tally") == []
    load(site, make_pull(3, TWO, loaded_at=after_noon(hours=3)))
    assert offset(site) == 1


def test_out_of_order_incremental_loads_match_full_recompute(plant, awkward_dir):
    tables = generate_edge_case_tables(seed=1)
    site = plant(**{**tables, "result_lines": []})
    for batch_index in range(4):
        batch_rows = [
            row for row in tables["result_lines"] if row["pull_id"] % 4 == batch_index
        ]
        site.add("result_lines", batch_rows)
        if batch_index < 3:
            site.run(collect_txt_results)
    assert assert_matches_sql(request_results, site.run(request_results), awkward_dir)
    site.run(collect_txt_results)
    assert assert_matches_sql(type_results, site.run(type_results), awkward_dir)
