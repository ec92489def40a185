"""Reports on program runs and wait times parsed from the exchange log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, max_by, regexp_extract, when

from packflow.domain.schemas import DEVICE_KEY, DEVICE_FILE_KEY
from packflow.operators.logs import parse_entries
from packflow.operators.ordered import previous_non_null, scan_groups
from packflow.operators.statistics import exact_median
from packflow.session import materialize
from packflow.warehouse import Warehouse

# Log message patterns that capture a run's device at startup and its file wait time in seconds.
_START_MESSAGE_PATTERN = r"\Aarguments: ([^,]+),([^,]+),\z"
_WAIT_MESSAGE_PATTERN = r"\A 下傳 ([^ ]+) (?:並等待消失\. )?共花費:([0-9]{1,9}) 秒\z"


def transfer_wait_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, median, maximum and sum of logged wait times per device and file."""
    entries = parse_entries(Warehouse.open(spark, data_dir).table("log_lines"))
    histogram = materialize(
        entries.filter(col("message").rlike(_WAIT_MESSAGE_PATTERN))
        .groupBy(
            *DEVICE_KEY,
            regexp_extract("message", _WAIT_MESSAGE_PATTERN, 1).alias("file_name"),
            regexp_extract("message", _WAIT_MESSAGE_PATTERN, 2)
            .try_cast("bigint")
            .alias("value"),
        )
        .count()
    )
    totals = histogram.groupBy(*DEVICE_FILE_KEY).agg(
        F.sum("count").alias("waits"),
        F.max("value").alias("max_seconds"),
        F.sum(col("value") * col("count")).alias("total_seconds"),
    )
    medians = exact_median(histogram, DEVICE_FILE_KEY).withColumnRenamed(
        "median", "median_seconds"
    )
    return totals.join(medians, DEVICE_FILE_KEY).select(
        *DEVICE_FILE_KEY, "waits", "median_seconds", "max_seconds", "total_seconds"
    )


def program_runs_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise interleaved log entries from multiple devices into per-device program runs."""
    lines = Warehouse.open(spark, data_dir).table("log_lines")
    message = col("message")
    line_no = col("line_no")
    is_start = col("starts")
    # A run logs its first entry before its device is set, so parse the device from the message.
    device_cols = {
        name: coalesce(
            when(is_start, regexp_extract(message, _START_MESSAGE_PATTERN, group)), name
        )
        for group, name in enumerate(DEVICE_KEY, start=1)
    }
    entries = (
        parse_entries(lines)
        .withColumn(
            "starts", (col("step") == "enter") & message.rlike(_START_MESSAGE_PATTERN)
        )
        .withColumns({**device_cols, "is_error": message.startswith("ERROR:")})
        .drop("message")
    )
    entries_with_start = scan_groups(
        entries,
        ["log_id", *DEVICE_KEY],
        ["line_no"],
        weigh=lines.select("log_id"),
        started_on=previous_non_null(when(is_start, line_no)),
    )
    return (
        entries_with_start.withColumn(
            "run", when(is_start, line_no).otherwise(col("started_on"))
        )
        .dropna(subset="run")
        .groupBy("log_id", "run", *DEVICE_KEY)
        .agg(
            F.max(when(is_start, col("logged_at"))).alias("run_start"),
            F.max("logged_at").alias("run_end"),
            count_if(~is_start).alias("entries"),
            count_if("is_error").alias("errors"),
            max_by("step", when(~is_start, line_no)).alias("last_step"),
        )
        .withColumnRenamed("run", "line_no")
    )
