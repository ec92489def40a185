"""Parse sent files to reconstruct the expected state of each device."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, nullif, size, struct, when

from packflow.domain import layouts
from packflow.domain.routing import (
    CSV_INSTRUCTION_FILE,
    MASTER_TYPES,
    TEXT_DATASETS,
    TXT_INSTRUCTION_FILES,
    routes,
)
from packflow.domain.schemas import DELETE, DEVICE_KEY
from packflow.functions.paths import file_key
from packflow.functions.records import from_price_fields
from packflow.functions.text import field_at, long_date, lookup, number
from packflow.operators.acks import match_acks_to_files
from packflow.operators.exports import PART_RECORDS
from packflow.operators.files import sent, parse_tagged_records
from packflow.operators.transfers import track_file_deliveries
from packflow.session import scratch_table

MASTER_KEY = [*DEVICE_KEY, "record_type", "record_key"]
MASTER_FILES = sorted(
    {route.file_name for route in routes() if route.order_type in MASTER_TYPES}
)
DATASET_OF_FILE = {
    file: name for name, entry in TEXT_DATASETS.items() for file in entry.data_files
}


def is_instruction_file() -> Column:
    """Match sent instruction files in either text or CSV format."""
    return sent(*TXT_INSTRUCTION_FILES, CSV_INSTRUCTION_FILE)


def instruction_records(files: DataFrame) -> DataFrame:
    """Parse sent instruction files into typed records.

    ``action_code`` and ``run_no`` are set only for CSV records, ``special_price`` only for text.
    """
    txt = layouts.TXT_INSTRUCTION_FIELDS
    csv = layouts.CSV_INSTRUCTION_FIELDS
    is_csv = col("file_name") == CSV_INSTRUCTION_FILE

    def get_field(name: str) -> Column:
        return when(is_csv, field_at(csv[name])).otherwise(field_at(txt[name]))

    tag = when(is_csv, file_key()).otherwise(layouts.TXT_RECORD_TAG)
    price = when(is_csv, from_price_fields(csv)).otherwise(
        number(field_at(txt["unit_price"]))
    )
    return parse_tagged_records(files.filter(is_instruction_file()), tag).select(
        "file_id",
        "line_no",
        *DEVICE_KEY,
        "order_no",
        col("saved_at").alias("sent_at"),
        when(is_csv, number(field_at(csv["action"]))).alias("action_code"),
        number(get_field("shift_no")).alias("shift_no"),
        get_field("product_code").alias("product_code"),
        get_field("store_code").alias("store_code"),
        long_date(get_field("process_date")).alias("process_date"),
        number(get_field("qty")).alias("qty"),
        price.alias("unit_price"),
        when(is_csv, number(field_at(csv["run_no"]))).alias("run_no"),
        when(~is_csv, number(field_at(txt["special_price"]))).alias("special_price"),
    )


def master_records(parts: DataFrame) -> DataFrame:
    """Parse the parts of sent master files into one state row per record, without deduplicating.

    ``last`` holds the record's position and content. Product records with enough fields to include
    a price also populate ``priced``.
    """
    record_type = col("record_type")
    positions = layouts.CSV_PRODUCT_FIELDS
    tag = when(is_csv_record(), record_type).otherwise(layouts.TXT_RECORD_TAG)
    key = (
        when(record_type == "SFM001", field_at(4))
        .when(record_type == "SFM008", concat(field_at(3), lit("/"), field_at(4)))
        .when(is_csv_record(), field_at(3))
        .otherwise(nullif(field_at(2), lit("")))
    )
    is_delete = (is_csv_record() & (field_at(2) == str(DELETE))).alias("deletes")
    sort_cols = ["moment", "file_id", "part_no", "line_no", is_delete]
    mode = field_at(positions["pricing_mode"])
    price = from_price_fields(positions)
    price_struct = struct(*sort_cols, mode.alias("mode"), price.alias("price"))
    has_price = (record_type == "SFM001") & (size("fields") >= max(positions.values()))
    records = parse_tagged_records(parts.withColumn("record_type", file_key()), tag)
    return records.filter(key.isNotNull()).select(
        *DEVICE_KEY,
        record_type,
        key.alias("record_key"),
        struct(*sort_cols, "line_text").alias("last"),
        when(has_price, price_struct).alias("priced"),
        lit(1).cast("bigint").alias("times_sent"),
    )


def fold_master_records(records: DataFrame) -> DataFrame:
    """Return the latest state per device, record type and key, preserving the input schema.

    Stored state can therefore be merged with new records in any arrival order. Deletes are kept
    as tombstones so that an older, late-arriving record cannot restore a deleted key.
    """
    latest = (F.max(name).alias(name) for name in ("last", "priced"))
    return records.groupBy(*MASTER_KEY).agg(
        *latest, F.sum("times_sent").alias("times_sent")
    )


def is_csv_record() -> Column:
    """Match master records that were sent to CSV devices."""
    return col("record_type").startswith("SFM")


def is_deleted() -> Column:
    """Match keys whose latest record is a delete."""
    return col("last.deletes")


def master_file_states(
    files: DataFrame, clears: DataFrame, ack_results: DataFrame, events: DataFrame
) -> DataFrame:
    """Derive ``file_state`` (cleared, ok, rejected or sent) for sent master files in the register.

    A CSV device's acknowledgement applies to the whole file. Text devices never reject a file, so
    their files are ok once delivered without getting stuck.
    """
    files = scratch_table(files.filter(sent(*MASTER_FILES)))
    is_csv = col("file_name").endswith(".csv")
    delivered = track_file_deliveries(files.filter(~is_csv), events).filter(
        "delivery_status != 'stuck'"
    )
    outcomes = match_acks_to_files(
        files.filter(is_csv), ack_results, col("moment.saved_at")
    ).union(delivered.selectExpr("file_id", "false as failed").distinct())
    state = (
        when(col("moment") <= col("cleared"), "cleared")
        .when(col("failed"), "rejected")
        .when(~col("failed"), "ok")
        .otherwise("sent")
    )
    return (
        files.withColumn("dataset", lookup("file_name", DATASET_OF_FILE))
        .join(clears, [*DEVICE_KEY, "dataset"], "left")
        .join(outcomes, "file_id", "left")
        .select("file_id", state.alias("file_state"))
        .distinct()
    )


def text_records(parts: DataFrame) -> DataFrame:
    """Parse the data file parts of text devices into records, each with its ``dataset``."""
    line_no = (col("part_no") * PART_RECORDS + col("line_no")).alias("line_no")
    dataset = lookup("file_name", DATASET_OF_FILE).alias("dataset")
    records = parse_tagged_records(parts, layouts.TXT_RECORD_TAG)
    return records.select(
        *DEVICE_KEY, dataset, "moment", "file_id", line_no, "line_text"
    )


def filter_after_last_clear(records: DataFrame, clears: DataFrame) -> DataFrame:
    """Keep text records sent after their dataset's ``last_cleared_at``, or all if never cleared."""
    joined = records.join(clears, [*DEVICE_KEY, "dataset"], "left")
    active = joined.filter("cleared is null or moment > cleared")
    return active.select(
        *records.columns, col("cleared.saved_at").alias("last_cleared_at")
    )
