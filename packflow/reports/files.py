"""Reports on exchange files: inventory, contents and changes between versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    octet_length,
    size,
    struct,
    substr,
    when,
)

from packflow.domain import layouts
from packflow.domain.routing import TXT_INSTRUCTION_FILES
from packflow.domain.schemas import BATCH_KEY, DEVICE_KEY, DEVICE_FILE_KEY, FILE_ORDER
from packflow.functions.paths import file_key, is_temporary
from packflow.functions.text import field_at, first_field, split_lines
from packflow.operators.acks import ack_verdicts
from packflow.operators.files import explode_file_lines, sent, parse_tagged_records
from packflow.operators.keyed import bag_diff, last_per_key, snapshot_diff
from packflow.operators.ordered import previous_non_null, scan_groups
from packflow.operators.sent_records import instruction_records, is_instruction_file
from packflow.session import materialize, scratch_table
from packflow.sources.landing import Landing, read_exchange_files
from packflow.warehouse import Warehouse

_DATA_FILE_PATTERN = r"\A(?:HST00[0-9]{2}\.TXT|SF[MD][0-9]{3}\.csv)\z"


def list_exchange_files(
    spark: SparkSession, data_dir: str, *, landing_dir: str | None = None
) -> DataFrame:
    """List all exchange files with their sizes, flagging temporary files and latest versions.

    The latest version is determined per device, file name and direction. Files are listed from
    ``landing_dir`` if given, otherwise from the ``exchange_files`` table.
    """
    if landing_dir:
        landing = Landing(spark, landing_dir)
        files = landing.manifest
        landing.warn()
    else:
        files = Warehouse.open(spark, data_dir).table("exchange_files")
        files = files.withColumn("byte_count", octet_length("file_text").cast("bigint"))
    group_keys = [*DEVICE_FILE_KEY, "direction"]
    latest = files.groupBy(*group_keys).agg(F.max(struct(*FILE_ORDER)).alias("latest"))
    return files.join(latest, group_keys).select(
        "file_id",
        *DEVICE_KEY,
        "direction",
        "file_name",
        file_key().alias("file_key"),
        "saved_at",
        "byte_count",
        is_temporary().alias("is_temporary"),
        (col("file_id") == col("latest.file_id")).alias("is_latest"),
    )


def read_sent_instructions(
    spark: SparkSession,
    data_dir: str,
    *,
    archive_dir: str | None = None,
    code_page: str = "utf-8"
) -> DataFrame:
    """Read all sent instructions, in both text and CSV formats, with their send timestamps.

    Files are read from the backup folders under ``archive_dir`` if given, otherwise from the
    ``exchange_files`` table.
    """
    warehouse = Warehouse.open(spark, data_dir)
    files = read_exchange_files(
        warehouse, archive_dir, is_instruction_file(), code_page
    )
    return instruction_records(files).drop("order_no", "run_no", "special_price")


def diff_consecutive_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each text instruction file against the previous one sent for the same batch."""
    files = Warehouse.open(spark, data_dir).table("exchange_files")
    files = files.filter(sent(*TXT_INSTRUCTION_FILES) & col("order_no").isNotNull())
    pair_key = ["file_id", "previous_file_id"]
    file_pairs = scan_groups(
        files.select(*BATCH_KEY, *FILE_ORDER),
        BATCH_KEY,
        FILE_ORDER,
        previous_file_id=previous_non_null(col("file_id")),
    )
    file_pairs = materialize(file_pairs.select(*pair_key).dropna())
    positions = layouts.TXT_INSTRUCTION_FIELDS
    key_cols = {
        "shift_text": field_at(positions["shift_no"]),
        "product_code": field_at(positions["product_code"]),
        "store_code": field_at(positions["store_code"]),
    }

    def get_records(id_col: str) -> DataFrame:
        contents = files.select(col("file_id").alias(id_col), "file_text").join(
            file_pairs, id_col
        )
        records = parse_tagged_records(contents, layouts.TXT_RECORD_TAG).withColumns(
            key_cols
        )
        records = records.dropna(subset=list(key_cols)).select(
            *pair_key, *key_cols, "line_no", "line_text"
        )
        return last_per_key(records, [*pair_key, *key_cols], ["line_no"]).drop(
            "line_no"
        )

    changes = snapshot_diff(
        get_records("previous_file_id"), get_records("file_id"), [*pair_key, *key_cols]
    )
    return changes.select(
        "file_id",
        *key_cols,
        "previous_file_id",
        "change_kind",
        col("old.line_text").alias("old_line"),
        col("new.line_text").alias("new_line"),
    )


def diff_sent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each data file sent to a device against its previous version, line by line.

    Files are compared as multisets of non-empty lines, so the diff needs no layout or key and works
    for every dataset. Each distinct line in either file is returned with counts of its unchanged,
    added and removed occurrences. Line order is ignored.
    """
    files = Warehouse.open(spark, data_dir).table("exchange_files")
    files = files.filter(sent() & col("file_name").rlike(_DATA_FILE_PATTERN))
    file_pairs = scan_groups(
        files.select(*DEVICE_FILE_KEY, *FILE_ORDER),
        DEVICE_FILE_KEY,
        FILE_ORDER,
        previous_file_id=previous_non_null(col("file_id")),
    )
    file_pairs = scratch_table(file_pairs.drop("saved_at").dropna())

    def get_lines(id_col: str) -> DataFrame:
        contents = files.select(col("file_id").alias(id_col), "file_text").join(
            file_pairs, id_col
        )
        lines = explode_file_lines(contents).filter("line_text != ''")
        return lines.select(
            "file_id", "line_text", *DEVICE_FILE_KEY, "previous_file_id"
        )

    return bag_diff(get_lines("previous_file_id"), get_lines("file_id"))


def transfer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sent records per device and file type, plus accepted records for CSV devices."""
    files = Warehouse.open(spark, data_dir).table("exchange_files")
    is_csv = col("file_key").startswith("SF")
    tag = when(is_csv, col("file_key")).otherwise(layouts.TXT_RECORD_TAG)
    records = F.filter(
        split_lines("file_text"), lambda line: first_field(line) == col("tag")
    )
    sent_counts = (
        files.filter(sent() & col("file_name").rlike(_DATA_FILE_PATTERN))
        .withColumn("file_key", file_key())
        .withColumn("tag", tag)
        .groupBy(*DEVICE_KEY, "file_key")
        .agg(
            count("*").alias("sent_files"), F.sum(size(records)).alias("exported_rows")
        )
    )
    reply_counts = (
        ack_verdicts(files.filter(col("file_name").startswith("R")))
        .groupBy(*DEVICE_KEY, concat(lit("S"), substr("tag", lit(2))).alias("file_key"))
        .agg(
            count("*").alias("reply_files"),
            F.sum("accepted").alias("accepted_rows"),
            F.sum(col("fatal_rows") + col("tolerated_rows")).alias("error_rows"),
        )
    )
    count_cols = ("reply_files", "accepted_rows", "error_rows")
    return sent_counts.join(
        reply_counts, [*DEVICE_KEY, "file_key"], "left"
    ).withColumns({name: when(is_csv, coalesce(name, lit(0))) for name in count_cols})
