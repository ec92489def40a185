"""Derive batch time intervals from start and end orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, when

from packflow.domain.routing import END_BATCH, START_BATCH
from packflow.domain.schemas import BATCH_KEY, DEVICE_KEY
from packflow.operators.keyed import salted_join
from packflow.operators.ordered import asof_join, next_non_null, scan_groups


def batch_spans(orders: DataFrame) -> DataFrame:
    """Return each started batch's earliest start and its first end at or after that, if any."""
    order_type = col("order_type")
    created_at = col("created_at")
    events = orders.filter(order_type.isin(START_BATCH, END_BATCH)).select(
        *BATCH_KEY, order_type, created_at
    )
    starts = (
        events.filter(order_type == START_BATCH)
        .groupBy(*BATCH_KEY)
        .agg(F.min(created_at).alias("opened_at"))
    )
    end_time = when(
        (order_type == END_BATCH) & (created_at >= col("opened_at")), created_at
    )
    grouped_events = salted_join(events, starts, BATCH_KEY).groupBy(
        *BATCH_KEY, "opened_at"
    )
    return grouped_events.agg(F.min(end_time).alias("ended_at"))


def close_intervals(orders: DataFrame) -> DataFrame:
    """Return non-overlapping batch intervals for each device.

    A batch closes at its end order or the device's next batch start, whichever comes first.
    """
    spans = scan_groups(
        batch_spans(orders),
        DEVICE_KEY,
        ["opened_at", "order_no"],
        weigh=orders.select(*DEVICE_KEY),
        next_start=next_non_null(col("opened_at")),
    )
    closed_at = least("ended_at", "next_start")
    closed_by = (
        when(closed_at.isNull(), "open")
        .when(closed_at == col("ended_at"), "end")
        .otherwise("next_start")
    )
    return spans.select(
        *BATCH_KEY,
        "opened_at",
        closed_at.alias("closed_at"),
        closed_by.alias("closed_by")
    )


def with_open_batch(
    df: DataFrame, orders: DataFrame, time_col: str, weigh: DataFrame | None = None
) -> DataFrame:
    """Add ``event_order_no``: the batch that was open on each row's device at ``time_col``."""
    joined_df = asof_join(
        df,
        batch_spans(orders),
        DEVICE_KEY,
        time_col,
        ["opened_at", "order_no"],
        weigh=weigh,
    )
    has_ended = col("match.ended_at") <= col(time_col)
    open_batch = when(has_ended, None).otherwise(col("match.order_no"))
    return joined_df.withColumn("event_order_no", open_batch).drop("match")
