"""Parse the acknowledgements (ACKs) that CSV devices send in response to a file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    instr,
    left,
    length,
    lit,
    max_by,
    struct,
    substr,
    when,
)

from packflow.domain.layouts import TOLERATED_CODES
from packflow.domain.routing import (
    ACK_SUFFIX,
    EXPECTED_ACK_FILES,
    CLEAR_TYPES,
    COLLECT_AND_PURGE,
)
from packflow.domain.schemas import DEVICE_FILE_KEY
from packflow.functions.measures import concat_ordered, total
from packflow.functions.text import field_at, lookup, number, split_fields
from packflow.operators.files import explode_file_lines, received
from packflow.operators.keyed import with_pushdown_barrier, last_per_key

ERROR_STATUS = "9"

# Legacy write-back keys, by ACK tag.
_LEGACY_ACCEPTED = {"RFD001": "SFD001OK", "RFM001": "SFM001OK", "RFM002": "SFM002OK"}
_LEGACY_REJECTED = "SFD001NO"


def is_ack() -> Column:
    """Return a predicate matching received files named ``<tag>_ANS.csv``."""
    return received() & col("file_name").endswith(ACK_SUFFIX)


def parse_ack_rows(files: DataFrame) -> DataFrame:
    """Parse the ACK lines that start with their file's tag and assign each a ``row_class``.

    An error is tolerated if its code indicates a no-op on the device, and fatal otherwise.
    Any other row is a summary, or fatal if it is truncated.
    """
    return _classify_lines(files).filter(col("row_class").isNotNull())


def ack_verdicts(files: DataFrame) -> DataFrame:
    """Return one verdict per ACK, including empty ones. ``failed`` is true if any row is fatal."""
    row_class = col("row_class")
    line_no = col("line_no")
    is_fatal = row_class == "fatal"
    is_summary = row_class == "summary"
    error_message = concat_ws(
        "", lit("ERROR: Line:"), "source_line", lit(" Msg:"), "message", lit("\n")
    )
    summary_after_fatal = F.max(when(is_summary, line_no)) > F.min(
        when(is_fatal, line_no)
    )
    return (
        _classify_lines(files)
        .groupBy("file_id", *DEVICE_FILE_KEY, "order_id", "saved_at", "tag")
        .agg(
            count_if(is_fatal).alias("fatal_rows"),
            count_if(row_class == "tolerated").alias("tolerated_rows"),
            total(when(is_summary, col("accepted_count"))).alias("accepted"),
            coalesce(summary_after_fatal, lit(False)).alias("summary_after_fatal"),
            concat_ordered("line_no", when(is_fatal, error_message)).alias(
                "error_text"
            ),
        )
        .withColumn("failed", col("fatal_rows") > 0)
    )


def with_legacy_verdict(verdicts: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the verdict used by legacy installations, which depends on line order.

    In send mode, a summary after a fatal row rejects the instructions but lets the order succeed.
    Without that summary, the rows are confirmed even though the order fails.
    """
    delete_orders = orders.filter(
        col("order_type").isin(*CLEAR_TYPES, COLLECT_AND_PURGE)
    )
    order_modes = delete_orders.select("order_id", lit("delete").alias("mode"))
    is_send = col("mode").isNull()
    is_overridden = is_send & col("summary_after_fatal")
    write_back = when(is_overridden, _LEGACY_REJECTED).when(
        is_send, lookup("tag", _LEGACY_ACCEPTED)
    )
    return verdicts.join(order_modes, "order_id", "left").withColumns(
        {
            "legacy_failed": col("failed") & ~is_overridden,
            "legacy_write_back": write_back,
            "mode": coalesce("mode", lit("send")),
        }
    )


def latest_verdicts(verdicts: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate verdicts, keeping the latest per order and file name."""
    acks = verdicts.filter(col("order_id").isNotNull())
    projected_acks = acks.select("order_id", "file_name", "file_id", *columns)
    return last_per_key(projected_acks, ["order_id", "file_name"], ["file_id"])


def match_acks_to_files(
    files: DataFrame, verdicts: DataFrame, not_before: Column
) -> DataFrame:
    """Return each acknowledged file's ``failed`` flag, taken from its latest matching ACK.

    ACKs are joined on order and expected file name. Those saved before a file's ``not_before``
    belong to another request and are ignored. A null ``not_before`` disables this filter.
    """
    expected_ack_name = lookup("file_name", EXPECTED_ACK_FILES).alias("file_name")
    requests = files.select(
        "file_id", "order_id", expected_ack_name, not_before.alias("not_before")
    )
    acks = verdicts.selectExpr(
        "order_id", "file_name", "file_id reply_id", "saved_at", "failed"
    )
    return (
        requests.join(acks, ["order_id", "file_name"])
        .filter("not_before is null or saved_at >= not_before")
        .groupBy("file_id")
        .agg(max_by("failed", "reply_id").alias("failed"))
    )


def order_verdicts(verdicts: DataFrame, *detail_cols: str) -> DataFrame:
    """Aggregate verdicts to one row per acknowledged order.

    An order's files were sent sorted by name. ``first_failure`` holds the name and
    ``detail_cols`` of the first file that failed.
    """
    failure = when(col("failed"), struct("file_name", *detail_cols))
    return (
        latest_verdicts(verdicts, "failed", *detail_cols)
        .groupBy("order_id")
        .agg(
            count("*").alias("reply_files"),
            count_if("failed").alias("failed_files"),
            bool_or("failed").alias("failed"),
            F.min(failure).alias("first_failure"),
            max_by("failed", "file_name").alias("last_file_failed"),
        )
    )


def _classify_lines(files: DataFrame) -> DataFrame:
    tag = left("file_name", length("file_name") - len(ACK_SUFFIX))
    acks = files.filter(is_ack()).withColumn("tag", tag)
    is_error = col("reply_status") == ERROR_STATUS
    row_class = (
        when(col("first_field") != col("tag"), None)
        .when(col("error_code").isin(*TOLERATED_CODES), "tolerated")
        .when(is_error | col("count_text").isNull(), "fatal")
        .otherwise("summary")
    )
    lines = with_pushdown_barrier(
        explode_file_lines(acks).withColumn("fields", split_fields("line_text")),
        first_field=field_at(1),
        reply_status=field_at(2),
        source_line=field_at(3),
        message=field_at(4),
        count_text=field_at(5),
    )
    parsed_lines = lines.withColumn(
        "error_code", when(is_error, _extract_error_code("message"))
    )
    return parsed_lines.withColumns(
        {"row_class": row_class, "accepted_count": number(col("count_text"), "bigint")}
    )


def _extract_error_code(message_col: str) -> Column:
    open_pos = instr(message_col, "(")
    close_pos = instr(message_col, ")")
    return when(
        close_pos > open_pos,
        substr(message_col, open_pos + 1, close_pos - open_pos - 1),
    )
