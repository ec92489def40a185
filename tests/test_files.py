"""Tests for publishing, listing, reading and archiving files."""

from datetime import datetime
from hashlib import sha256

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from packflow.functions.paths import landing_path
from packflow.plans.archive import (
    archive_exchange_files,
    ingest_landed_files,
    publish_latest_files,
)
from packflow.reports.files import list_exchange_files, read_sent_instructions
from packflow.session import materialize, setting
from packflow.sinks.files import Spool, publish_files, release_files, spool_files
from packflow.sources import folders
from packflow.sources.folders import list_files, read_lines
from tests.support import NOON, after_noon, files_under, sent_file, values

PARTS_SCHEMA = "path string, part_no int, file_text string"


def test_publish_concatenates_parts_into_target_files(spark, tmp_path):
    (tmp_path / "old.TXT").write_text("stale")
    parts = [
        ("a/b.TXT", 1, "豬\n"),
        ("a/b.TXT", 0, "x,"),
        ("empty", 0, ""),
        ("old.TXT", 0, "new"),
    ]
    manifest_df = publish_files(
        spark.createDataFrame(parts, PARTS_SCHEMA), str(tmp_path), "cp950"
    )
    expected = {"a/b.TXT": b"x,\xbd\xde\n", "empty": b"", "old.TXT": b"new"}
    assert files_under(tmp_path) == expected
    assert values(manifest_df, "path", "byte_count", "sha256") == [
        (path, len(data), sha256(data).hexdigest()) for path, data in expected.items()
    ]


def test_output_of_failed_task_attempt_is_not_published(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    spool = Spool(str(tmp_path))
    parts_df = spark.createDataFrame([(name, 0, name) for name in "abc"], PARTS_SCHEMA)
    spooled_df = spool_files(parts_df, ["path"], spool.folder)
    files_df = materialize(spooled_df.mapInArrow(fail_first_attempt, spooled_df.schema))
    assert len(files_under(tmp_path)) == 6
    release_files(files_df, spool.folder, str(tmp_path))
    spool.remove()
    assert files_under(tmp_path) == {"a": b"a", "b": b"b", "c": b"c"}


def test_release_raises_when_spool_is_missing(spark, tmp_path):
    files_df = spark.createDataFrame(
        [("attempt/0", "a")], "spooled string, path string"
    )
    with pytest.raises(FileNotFoundError, match="is lost"):
        release_files(files_df, str(tmp_path / "spool"), str(tmp_path))


def test_publish_rejects_path_traversal_and_leaves_no_files(spark, tmp_path):
    with pytest.raises(PythonException, match="lies outside"):
        publish_files(
            spark.createDataFrame([("../x", 0, "")], PARTS_SCHEMA),
            str(tmp_path / "target"),
        )
    assert [path.name for path in tmp_path.rglob("*")] == ["target"]


@pytest.mark.parametrize("split_bytes", [1, 7, 1000])
def test_line_numbers_are_independent_of_split_size(
    spark, tmp_path, monkeypatch, split_bytes
):
    with_split_size = setting(spark, "spark.sql.files.maxPartitionBytes", split_bytes)
    monkeypatch.setattr(folders, "_read", with_split_size(folders._read))
    lines = [
        "first",
        "",
        "a much longer line 🍖 than a split",
        "\ufeffkept",
        "",
        "last",
    ]
    (tmp_path / "crlf").write_bytes(("\ufeff" + "\r\n".join(lines) + "\r\n").encode())
    (tmp_path / "unfinished").write_bytes("\n".join(lines).encode())
    (tmp_path / "empty").touch()
    files_df = list_files(spark, str(tmp_path)).selectExpr("*", "path as name")
    lines_df, _ = read_lines(files_df, str(tmp_path))
    expected = [
        (name, *line) for name in ("crlf", "unfinished") for line in enumerate(lines, 1)
    ]
    assert values(lines_df, "name", "line_no", "raw_line") == expected


def test_publish_and_ingest_round_trip_is_lossless(spark, plant, awkward_dir):
    site = plant()
    files_df = spark.read.parquet(f"{awkward_dir}/exchange_files.parquet")
    publish_files(files_df.withColumn("path", landing_path()), str(site.landing))
    site.run(ingest_landed_files, landing_dir=site.landing)
    assert site.run(ingest_landed_files, landing_dir=site.landing).isEmpty()
    assert site.stored("exchange_files") == values(
        files_df.filter("file_name not like '%.tmp'")
    )


def test_ingest_decodes_with_code_page_and_reports_unreadable_files(plant):
    site, folder = plant(), "A1/D1/RcvDataBackup"
    site.land(1, "RFM001_ANS.csv", "豬")
    name = "20240220120000~2~~B1~DEV0321.TXT"
    (site.landing / folder / name).write_bytes("CS,豬肉".encode("cp950"))
    (site.landing / folder / "20240220120000[a] {b}*+%.TXT").write_text("odd name")
    (site.landing / folder / "DEV0321.TXT").write_text("no time in its name")
    site.run(ingest_landed_files, landing_dir=site.landing)
    assert site.stored("exchange_files", "file_text") == ["odd name", "豬"]
    site.run(ingest_landed_files, landing_dir=site.landing, code_page="cp950")
    assert site.stored("exchange_files", "file_text") == ["CS,豬肉", "odd name", "豬"]
    assert site.stored("unreadable_files") == [
        (f"{folder}/{name}", "undecodable"),
        (f"{folder}/DEV0321.TXT", "misnamed"),
    ]


def test_listing_includes_empty_and_temporary_files(plant):
    site = plant()
    site.land(1, "RFD100.csv", "é", at=after_noon(hours=1))
    site.land(2, "RFD100.csv", "")
    site.land(3, "RFD100.csv.tmp", "x")
    (site.landing / "notes.txt").write_text("not an exchanged file")
    files_df = site.run(list_exchange_files, landing_dir=site.landing)
    assert values(
        files_df, "file_id", "file_key", "byte_count", "is_temporary", "is_latest"
    ) == [
        (1, "RFD100", 2, False, True),
        (2, "RFD100", 0, False, False),
        (3, "RFD100", 1, True, True),
    ]


def test_reads_sent_instructions_from_plain_backup_directories(plant):
    site = plant()
    backup_dir = site.landing / "A1" / "D1" / "SendDataBackup"
    backup_dir.mkdir(parents=True)
    (backup_dir / "20240220120000HST0025.TXT").write_text(
        "CS,1,000111,000222,50,,,4\nCS,x\n"
    )
    (backup_dir / "20240220120000SFD001.csv").write_text(
        "\ufeff\nSFD001,2,4,000111,03,1,000111,,20240220,000222,1,5,1,1,1,6,0,70\n",
        "utf-8",
    )
    sent_df = site.run(read_sent_instructions, archive_dir=site.landing)
    assert values(
        sent_df, "line_no", "sent_at", "action_code", "shift_no", "qty", "unit_price"
    ) == [
        (1, NOON, None, 1, 4, 50),
        (2, NOON, None, None, None, None),
        (2, NOON, 2, 3, 6, 70),
    ]


def test_archiving_is_idempotent(plant):
    files = [
        sent_file("a.TXT", "\ufeffone\r\n"),
        sent_file("a.TXT", "two"),
        sent_file("a.tmp"),
    ]
    site = plant(exchange_files=files)
    site.run(archive_exchange_files)
    assert values(site.run(archive_exchange_files), "file_id", "collisions") == [(1, 1)]
    assert site.stored("archive", "archive_path", "file_text") == [
        ("A1/D1/SendDataBackup/20240220120000a.TXT", "\ufeffone\r\n")
    ]
    assert site.warehouse.folders("archive")[0].endswith("/flow=sent/day=2024-02-20")


def test_restored_directories_contain_only_latest_files(plant, tmp_path):
    files = [
        sent_file("a.TXT", "new"),
        sent_file("a.TXT", "old", saved_at=datetime(2024, 2, 6)),
        sent_file("b.TXT", "", area=".."),
    ]
    restored_df = plant(exchange_files=files).run(
        publish_latest_files, target_dir=tmp_path / "out"
    )
    assert values(restored_df, "file_id", "replaced") == [(1, True), (3, False)]
    assert files_under(tmp_path / "out") == {
        "A1/D1/a.TXT": b"new",
        "%2E./D1/b.TXT": b"",
    }
