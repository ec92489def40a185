"""Flag rows that are past their retention period."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from packflow.domain.schemas import DEVICE_KEY
from packflow.functions import clock


def retention_cutoff(as_of: datetime, days: int) -> datetime:
    """Return the timestamp at or before which data has expired."""
    if days < 0:
        raise ValueError(f"the retention must not be negative, but is {days} days")
    return as_of - timedelta(days=days)


def with_expiry(
    df: DataFrame,
    timestamp_col: str,
    cutoff: datetime,
    devices: DataFrame | Column | None = None,
) -> DataFrame:
    """Add ``expired``. If ``devices`` (a table or predicate) is given, only matching rows expire."""
    is_expired = col(timestamp_col) <= clock.at(cutoff)
    if devices is None:
        return df.withColumn("expired", is_expired)
    if isinstance(devices, Column):
        return df.withColumn("expired", is_expired & devices)
    target_devices = devices.select(*DEVICE_KEY, lit(True).alias("swept")).distinct()
    flagged = df.join(target_devices, DEVICE_KEY, "left")
    return flagged.select(
        *df.columns, (is_expired & col("swept").isNotNull()).alias("expired")
    )
