"""Build the command files that tell a device to upload or clear its data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from packflow.domain import layouts, routing
from packflow.domain.schemas import DEVICE_KEY, DEVICE_FILE_KEY
from packflow.functions.records import render
from packflow.operators.files import sent

_REQUEST_FILES = (routing.OFFSET_FILE, routing.TRIGGER_FILE, routing.CSV_REQUEST_FILE)
_CLEAR_FILES = (
    routing.TXT_PURGE_FILE,
    *(dataset.clear_file for dataset in routing.TEXT_DATASETS.values()),
)


def since_purge(tally: DataFrame, files: DataFrame) -> DataFrame:
    """Keep the result counts whose ``last_loaded_at`` is after the device's last purge, if any."""
    latest_purges = (
        files.filter(sent(routing.TXT_PURGE_FILE))
        .groupBy(*DEVICE_KEY)
        .agg(F.max("saved_at").alias("purged_at"))
    )
    not_purged = "purged_at is null or last_loaded_at > purged_at"
    return (
        tally.join(latest_purges, DEVICE_KEY, "left")
        .filter(not_purged)
        .select(*tally.columns)
    )


def collection_offsets(tally: DataFrame, files: DataFrame) -> DataFrame:
    """Count the results collected from each text device since its last purge."""
    return (
        since_purge(tally, files)
        .groupBy(*DEVICE_KEY)
        .agg(F.sum("results").alias("collected"))
    )


def result_requests(routed_orders: DataFrame, offsets: DataFrame) -> DataFrame:
    """Build one request per device with collect orders. A purge order resets the offset to 0."""
    file_name = col("file_name")
    has_purge_order = bool_or(col("order_type") == routing.COLLECT_AND_PURGE).alias(
        "forced"
    )
    offset = when(col("forced"), 0).otherwise(coalesce("collected", lit(0)))
    requests = (
        routed_orders.filter(file_name.isin(*_REQUEST_FILES))
        .groupBy(*DEVICE_FILE_KEY)
        .agg(has_purge_order)
        .join(offsets, DEVICE_KEY, "left")
        .select(
            *DEVICE_FILE_KEY,
            when(file_name == routing.OFFSET_FILE, offset).alias("start_position"),
        )
    )
    csv_request = f"{layouts.CSV_PREAMBLE}{layouts.CSV_RESULT_REQUEST}\n"
    file_text = (
        when(
            file_name == routing.OFFSET_FILE,
            render(requests, f"{layouts.TXT_OFFSET}\n"),
        )
        .when(file_name == routing.CSV_REQUEST_FILE, csv_request)
        .otherwise("")
    )
    return requests.withColumn("file_text", file_text)


def clear_markers(routed_orders: DataFrame) -> DataFrame:
    """Build one marker file per text device and dataset to clear, with its order count."""
    file_text = when(col("device_family") == "txt", layouts.TXT_RECORD_TAG).otherwise(
        ""
    )
    markers = routed_orders.filter(col("file_name").isin(*_CLEAR_FILES)).withColumn(
        "file_text", file_text
    )
    grouped_markers = markers.groupBy(
        *DEVICE_KEY, "order_type", "file_name", "file_text"
    )
    return grouped_markers.agg(count("*").alias("orders_done"))


def to_file_parts(commands: DataFrame) -> DataFrame:
    """Convert command files to the packed data file schema: one part each, with zero records."""
    return commands.select(
        *DEVICE_FILE_KEY,
        lit(0).alias("part_no"),
        "file_text",
        lit(0).cast("bigint").alias("records"),
        lit(True).alias("well_formed"),
    )
