"""Ingest, archive and restore exchanged files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha2,
    struct,
    to_date,
    when,
)

from packflow.domain import period
from packflow.domain.routing import TXT_RESULT_FILE
from packflow.domain.schemas import DEVICE_FILE_KEY, FILE_ORDER
from packflow.functions import clock
from packflow.functions.paths import archive_path, is_temporary, outbox_path
from packflow.operators.files import sent
from packflow.plans.delivery import OUTBOX
from packflow.session import scratch_table
from packflow.sinks.archive import (
    ARCHIVE,
    archive_payloads,
    partition_by_direction_and_day,
)
from packflow.sinks.files import publish_files
from packflow.sources.landing import Landing
from packflow.sources.register import EXPIRED_FILES
from packflow.warehouse import Warehouse, append


def ingest_landed_files(
    spark: SparkSession, data_dir: str, *, landing_dir: str, code_page: str = "utf-8"
) -> DataFrame:
    """Append newly landed files to ``exchange_files`` and return them with checksums.

    Previously ingested files, including expired ones, are not opened. Fixed-width pulls are
    handled by :func:`packflow.plans.collect.collect_txt_results`, which reads them line by line.
    ``code_page`` is the encoding used by text devices. Files with invalid names or decoding errors
    are recorded in ``unreadable_files``.
    """
    ingested = ingest_files(Warehouse.open(spark, data_dir), landing_dir, code_page)
    return ingested.withColumn("sha256", sha2("file_text", 256)).drop("file_text")


def ingest_files(warehouse: Warehouse, landing_dir: str, code_page: str) -> DataFrame:
    """Commit new files from a landing folder to ``exchange_files`` and return them."""
    landing = Landing.news(warehouse, landing_dir, code_page=code_page)
    new_files = landing.manifest.filter(
        ~is_temporary() & (col("file_name") != TXT_RESULT_FILE)
    )
    for table_name in filter(warehouse.has, ("exchange_files", EXPIRED_FILES)):
        new_files = new_files.join(warehouse.table(table_name), "file_id", "left_anti")
    write = append(
        "exchange_files",
        landing.read_files(new_files),
        **partition_by_direction_and_day(),
    )
    return warehouse.commit(write, *landing.report(warehouse))["exchange_files"]


def archive_exchange_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each completed file under a timestamped path and return a checksum per path.

    Paths can collide for files saved in the same second; the file with the lowest id is kept.
    Paths that are already in the archive are not written again.
    """
    warehouse = Warehouse.open(spark, data_dir)
    files = warehouse.table("exchange_files").filter(~is_temporary())
    files = files.withColumn("archive_path", archive_path())
    # Collisions are rare and detected from paths alone, which avoids shuffling the payloads.
    collisions = scratch_table(
        files.groupBy("archive_path")
        .agg(F.min("file_id").alias("kept_id"), (count("*") - 1).alias("collisions"))
        .filter("collisions > 0")
    )
    deduped = files.join(collisions, "archive_path", "left")
    deduped = deduped.filter("kept_id is null or kept_id = file_id")
    new_files = deduped
    if warehouse.has(ARCHIVE):
        new_files = deduped.join(warehouse.table(ARCHIVE), "archive_path", "left_anti")
    warehouse.commit(archive_payloads(new_files.withColumn("part_no", lit(0))))
    return deduped.select(
        "archive_path",
        "file_id",
        to_date("saved_at").alias("archive_date"),
        octet_length("file_text").cast("bigint").alias("byte_count"),
        sha2("file_text", 256).alias("sha256"),
        coalesce("collisions", lit(0)).alias("collisions"),
    )


def publish_latest_files(
    spark: SparkSession,
    data_dir: str,
    *,
    target_dir: str | None = None,
    restore_point: datetime | None = None,
) -> DataFrame:
    """Restore each device's outgoing folder with the latest version of every file.

    The folders under ``target_dir`` (the outbox by default) are first restored to their state at
    ``restore_point`` and then rolled forward. Returns the final set of files, and whether rolling
    forward ``replaced`` an earlier version.
    """
    warehouse = Warehouse.open(spark, data_dir)
    target_dir = target_dir or warehouse.path(OUTBOX)
    restore_point = restore_point or period.two_weeks_ago()
    files = warehouse.table("exchange_files").filter(sent())
    version = struct(*FILE_ORDER)
    restore_version = when(col("saved_at") < clock.at(restore_point), version)
    latest = scratch_table(
        files.groupBy(*DEVICE_FILE_KEY)
        .agg(
            F.max(version)["file_id"].alias("file_id"),
            F.max(restore_version)["file_id"].alias("early_id"),
        )
        .withColumn("path", outbox_path())
    )

    def publish(id_column: str) -> DataFrame:
        selected = latest.select("path", col(id_column).alias("file_id"))
        return publish_files(files.join(selected, "file_id"), target_dir)

    publish("early_id")
    is_replaced = coalesce(col("early_id") != col("file_id"), lit(False))
    return latest.join(publish("file_id"), "path").select(
        *DEVICE_FILE_KEY,
        "file_id",
        "byte_count",
        "sha256",
        is_replaced.alias("replaced"),
    )
