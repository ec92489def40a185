"""Reports on CSV device acknowledgements at row, file and order level."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substr

from packflow.domain.schemas import DEVICE_KEY, DEVICE_FILE_KEY, FILE_ORDER
from packflow.functions.text import number
from packflow.operators import acks
from packflow.operators.files import explode_file_lines, sent
from packflow.operators.ordered import asof_join
from packflow.session import materialize
from packflow.sources.landing import read_exchange_files
from packflow.warehouse import Warehouse


def parse_acknowledgements(
    spark: SparkSession, data_dir: str, *, landing_dir: str | None = None
) -> DataFrame:
    """Parse all acknowledgement rows and classify each as summary, tolerated or fatal.

    Replies are read from ``landing_dir`` if given, otherwise from the ``exchange_files`` table.
    """
    files = read_exchange_files(
        Warehouse.open(spark, data_dir), landing_dir, acks.is_ack()
    )
    fields = ["reply_status", "source_line", "message", "accepted_count"]
    return acks.parse_ack_rows(files).select(
        "file_id", "line_no", "tag", *fields, "error_code", "row_class"
    )


def ack_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each acknowledgement's pass/fail status under both current and legacy rules."""
    warehouse = Warehouse.open(spark, data_dir)
    verdicts = acks.ack_verdicts(warehouse.table("exchange_files"))
    count_cols = ["fatal_rows", "tolerated_rows", "accepted"]
    return acks.with_legacy_verdict(verdicts, warehouse.table("work_orders")).select(
        "file_id", "mode", *count_cols, "failed", "legacy_failed", "legacy_write_back"
    )


def order_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each acknowledged order's outcome. A failure is ``masked`` if the last file passed."""
    files = Warehouse.open(spark, data_dir).table("exchange_files")
    return acks.order_verdicts(acks.ack_verdicts(files)).select(
        "order_id",
        "reply_files",
        "failed_files",
        "failed",
        col("first_failure.file_name").alias("first_failed_file"),
        "last_file_failed",
        (col("failed") & ~col("last_file_failed")).alias("masked"),
    )


def trace_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each device-reported error to the line it references in the sent file.

    Each reply is matched to the latest preceding file of the same type sent to that device.
    """
    files = Warehouse.open(spark, data_dir).table("exchange_files")
    sent_files = files.filter(sent() & col("file_name").endswith(".csv"))
    error_cols = ["file_id", "line_no", *DEVICE_KEY, "error_code", "row_class"]
    errors = (
        acks.parse_ack_rows(files)
        .filter(col("reply_status") == acks.ERROR_STATUS)
        .select(
            *error_cols,
            "saved_at",
            concat(lit("S"), substr("tag", lit(2)), lit(".csv")).alias("file_name"),
            number(col("source_line")).alias("source_line"),
        )
    )
    candidates = sent_files.select(*DEVICE_FILE_KEY, *FILE_ORDER)
    errors_with_file = materialize(
        asof_join(
            errors,
            candidates,
            DEVICE_FILE_KEY,
            "saved_at",
            FILE_ORDER,
            weigh=files.select(*DEVICE_KEY),
        ).select(*error_cols, col("match.file_id").alias("sent_file_id"), "source_line")
    )
    contents = sent_files.select(col("file_id").alias("sent_file_id"), "file_text")
    lines = explode_file_lines(
        contents.join(errors_with_file, "sent_file_id", "left_semi")
    ).filter("line_text != ''")
    lines = lines.withColumnsRenamed(
        {"line_no": "source_line", "line_text": "sent_line"}
    )
    errors_with_line = errors_with_file.join(
        lines, ["sent_file_id", "source_line"], "left"
    )
    return errors_with_line.select(*errors_with_file.columns, "sent_line")
