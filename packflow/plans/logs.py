"""Write the exchange log and parse it into a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, date_format, lit, to_date

from packflow.domain.routing import DONE, FAILED
from packflow.domain.schemas import DEVICE_KEY
from packflow.operators.logs import format_entry, log_events
from packflow.sinks.log import append_log
from packflow.sources.logs import read_log_lines
from packflow.warehouse import Warehouse, append, day_partition, replace

LOG_EVENTS = "log_events"
LOGGED_ORDERS = "logged_orders"


def parse_exchange_log(
    spark: SparkSession,
    data_dir: str,
    *,
    log_dir: str | None = None,
    code_page: str = "utf-8"
) -> DataFrame:
    """Write and return ``log_events``: one row per log entry, including its stack trace.

    Logs are read from the text files in ``log_dir`` if given, otherwise from ``log_lines``.
    """
    warehouse = Warehouse.open(spark, data_dir)
    lines = (
        read_log_lines(spark, log_dir, code_page)
        if log_dir
        else warehouse.table("log_lines")
    )
    return store_log_events(warehouse, lines)


def store_log_events(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Overwrite ``log_events`` with the events parsed from ``lines``, partitioned by day."""
    events_write = replace(
        LOG_EVENTS, log_events(lines), day=day_partition("logged_at")
    )
    return warehouse.commit(events_write)[LOG_EVENTS]


def write_exchange_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each finished order's outcome under its creation date, and return the log lines.

    Order IDs are recorded in the same commit as their log lines, so no order is logged twice.
    """
    warehouse = Warehouse.open(spark, data_dir)
    finished_orders = warehouse.table("work_orders").filter(
        col("order_status").isin(DONE, FAILED)
    )
    entries = finished_orders.select(
        "order_id",
        col("created_at").alias("logged_at"),
        *DEVICE_KEY,
        concat(lit("order_"), col("order_type").cast("string")).alias("step"),
        col("memo").alias("message"),
    )
    new_entries = entries
    if warehouse.has(LOGGED_ORDERS):
        new_entries = entries.join(
            warehouse.table(LOGGED_ORDERS), "order_id", "left_anti"
        )
    warehouse.commit(
        append_log(new_entries), append(LOGGED_ORDERS, new_entries.select("order_id"))
    )
    log_day = date_format(to_date("logged_at"), "yyyyMMdd")
    return entries.select(
        "order_id", log_day.alias("log_day"), format_entry().alias("log_line")
    )
