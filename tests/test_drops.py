"""Tests for incremental ingestion of announced landing drops and for file pruning."""

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.classic.dataframe import DataFrame

from packflow.plans.archive import ingest_landed_files
from packflow.plans.collect import collect_txt_results
from packflow.plans.settle import settle_csv_orders
from packflow.session import scratch_table
from packflow.sources import folders
from packflow.streaming.results import stream_collect_results
from tests.support import result_line, stop, values

ONE = result_line(actual_qty=1)
TWO = result_line(actual_qty=2)


@pytest.mark.parametrize("job", [collect_txt_results, stream_collect_results])
def test_announced_drops_are_processed_once_without_driver_side_file_list(
    plant, monkeypatch, job
):
    site = plant()
    listed_drops = []
    list_files = folders.list_files

    def list_files_spy(spark, root, names):
        listed_drops.extend(names)
        return list_files(spark, root, names)

    monkeypatch.setattr(folders, "list_files", list_files_spy)
    monkeypatch.setattr(DataFrame, "toLocalIterator", stop)
    site.land(1, "DEV0301.TXT", TWO, drop="drop=0900")
    site.land(2, "DEV0301.TXT", ONE, drop="drop=1000")
    site.land(3, "DEV0301.TXT", "", drop="drop=1000", device="D2")
    site.announce("drop=1000")
    assert values(site.run(job, landing_dir=site.landing), "pull_id") == [2]
    site.land(1, "DEV0301.TXT", TWO, drop="drop=1100")
    site.land(2, "DEV0301.TXT", ONE, drop="drop=1100")
    for drop in ("drop=0900", "drop=1100"):
        site.announce(drop)
    assert values(site.run(job, landing_dir=site.landing), "pull_id") == [1, 2]
    assert listed_drops == ["drop=1000", "drop=0900", "drop=1100"]
    assert site.stored("txt_result_pulls", "pull_id", "data_lines") == [
        (1, 1),
        (2, 1),
        (3, 0),
    ]
    assert site.stored("unreadable_files") == []


def test_drop_is_not_marked_visited_until_its_files_decode(plant):
    site = plant()
    site.land(1, "DEV0321.TXT", "", drop="drop=1")
    next(site.landing.rglob("*.TXT")).write_bytes("機器".encode("cp950"))
    site.land(2, "DEV0301.TXT", ONE, drop="drop=1")
    site.announce("drop=1")
    assert site.run(ingest_landed_files, landing_dir=site.landing).isEmpty()
    assert site.stored("visited_drops") == []
    for _ in range(2):
        site.run(ingest_landed_files, landing_dir=site.landing, code_page="cp950")
    assert site.stored("exchange_files", "file_text") == ["機器"]
    assert site.stored("visited_drops", "name") == ["drop=1"]


def test_files_outside_drop_directories_raise_error(plant):
    site = plant()
    site.land(1, "DEV0301.TXT", ONE)
    site.announce("drop=1")
    with pytest.raises(ValueError, match="also has the folder A1"):
        site.run(collect_txt_results, landing_dir=site.landing)


def test_reads_only_replies_to_pending_orders(plant, monkeypatch):
    site = plant(
        work_orders=[{"order_type": 15, "order_status": status} for status in (2, 1)]
    )
    read_file_ids, read_files = [], folders.read_files

    def read_files_spy(files_df, *args):
        read_file_ids.extend(values(files_df, "file_id"))
        return read_files(files_df, *args)

    monkeypatch.setattr(folders, "read_files", read_files_spy)
    monkeypatch.setattr(DataFrame, "toLocalIterator", stop)
    for order_id in (1, 2, 3):
        site.land(order_id, "RFD001_ANS.csv", "header\n", order_id=order_id)
    assert values(
        site.run(settle_csv_orders, landing_dir=site.landing), "order_status"
    ) == [2, 2]
    assert read_file_ids == [2]


def test_listed_files_are_read_on_executors(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(DataFrame, "toLocalIterator", stop)
    large_texts = {f"{n}.TXT": str(n) * 9_000_000 for n in range(5)}
    texts = {
        **large_texts,
        "empty.TXT": "",
        "_plain.gz": "not packed",
        "a b%+.TXT": "機器",
    }
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode("cp950"))
    (tmp_path / "broken.csv").write_bytes("機器".encode("cp950"))
    files_df = folders.list_files(spark, str(tmp_path))
    contents_df = folders.read_files(files_df, str(tmp_path), "cp950")
    assert dict(contents_df.select("path", "file_text").collect()) == {
        **texts,
        "broken.csv": None,
    }
    assert folders.read_files(files_df.limit(0), str(tmp_path)).isEmpty()


@pytest.fixture
def no_index_of_drops(monkeypatch):
    """Fail if a drop is passed to a Spark file source, which would list it all in one process."""

    def with_path_check(read_method):
        def wrapper(reader, paths, *args, **options):
            assert "drop=" not in str(paths)
            return read_method(reader, paths, *args, **options)

        return wrapper

    for name in ("load", "text"):
        monkeypatch.setattr(
            DataFrameReader, name, with_path_check(getattr(DataFrameReader, name))
        )


def test_ingests_drop_without_building_file_index(plant, no_index_of_drops):
    site = plant()
    site.land(1, "RFD001_ANS.csv", "header\n", drop="drop=1")
    site.land(2, "DEV0321.TXT", "", drop="drop=1")
    site.announce("drop=1")
    site.run(ingest_landed_files, landing_dir=site.landing)
    assert site.stored("exchange_files", "file_id", "file_text") == [
        (1, "header\n"),
        (2, ""),
    ]


def test_streams_pulls_without_building_file_index(plant, no_index_of_drops):
    site = plant()
    site.land(1, "DEV0301.TXT", f"{ONE}\r\n{ONE}\n{TWO}", drop="drop=1")
    site.announce("drop=1")
    history_df = site.run(stream_collect_results, landing_dir=site.landing)
    assert values(history_df, "record_text", "occurrence") == [
        (ONE, 1),
        (ONE, 2),
        (TWO, 1),
    ]


@pytest.mark.parametrize("code_page", ["utf-8", "cp950"])
def test_whole_file_and_split_reads_return_same_lines(spark, tmp_path, code_page):
    # The corrupted contents are synthetic test data.
    bom, root = "\ufeff".encode(), str(tmp_path)
    contents = [
        b"",
        b"\n",
        b"\r",
        b"a\r\r\n\n",
        b"a\rb\nc",
        b"ok\n\xff\n",
        b"long line\n" * 9,
    ]
    contents += [
        bom,
        bom + b"\n",
        bom + b"a\n" + bom,
        "機器\n".encode(code_page),
        b"\xff" * 99,
    ]
    for index, content in enumerate(contents):
        (tmp_path / f"{index}.TXT").write_bytes(content)
    files_df = scratch_table(
        folders.list_files(spark, root).selectExpr("*", "path as name")
    )
    split, mixed = (
        folders.read_lines(files_df, root, code_page, size) for size in (0, 20)
    )
    for actual_df, expected_df in zip(mixed, split):
        assert values(actual_df) == values(expected_df) != []
