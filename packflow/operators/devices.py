"""Device registry lookups that handle duplicate and missing registrations."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, when

from packflow.domain.routing import FAMILIES, VERSIONS
from packflow.domain.schemas import DEVICE_KEY
from packflow.operators.keyed import first_per_key, union_all

Transform = Callable[[DataFrame], DataFrame]


def in_scope(area: str | None, device_id: str | None) -> Column:
    """Return a predicate matching the given area and device. ``None`` matches any value."""
    predicate = lit(True)
    for col_name, value in (("area", area), ("device_id", device_id)):
        if value is not None:
            predicate &= col(col_name) == value
    return predicate


def build_device_registry(devices: DataFrame) -> DataFrame:
    """Deduplicate devices, keeping the first registration of each.

    ``usable`` is true if both the device's family and version are supported.
    """
    is_supported = col("device_family").isin(*FAMILIES) & col("device_version").isin(
        *VERSIONS
    )
    deduplicated_devices = first_per_key(devices, DEVICE_KEY, ["device_row"])
    return deduplicated_devices.withColumn("usable", coalesce(is_supported, lit(False)))


def with_device(df: DataFrame, devices: DataFrame) -> DataFrame:
    """Add each row's family, version and ``usable``. An unregistered device has a null family."""
    registry = build_device_registry(devices).select(
        *DEVICE_KEY, "device_family", "device_version", "usable"
    )
    return df.join(registry, DEVICE_KEY, "left").fillna({"usable": False})


def current_batches(status: DataFrame, keys: list[str] = DEVICE_KEY) -> DataFrame:
    """Return each key's ``current_batch`` from its first status row; later rows are stale."""
    first_status = first_per_key(
        status.select(*keys, "status_row", "order_no"), keys, ["status_row"]
    )
    return first_status.select(*keys, col("order_no").alias("current_batch"))


def resolve_devices(df: DataFrame, devices: DataFrame, status: DataFrame) -> DataFrame:
    """Enrich each row with its device's family, version, address, current batch and ``problem``.

    All smd devices in an area share the address of the first one registered there, and their
    current batch is joined on ``device_id`` alone.
    """
    is_smd = col("device_family") == "smd"
    area_addresses = (
        devices.filter(is_smd)
        .groupBy("area")
        .agg(min_by("address", "device_row").alias("area_address"))
    )
    batches_by_id = current_batches(status, ["device_id"]).toDF(
        "device_id", "batch_by_id"
    )
    # Build the device lookup first so that the input needs only one join.
    device_lookup = (
        build_device_registry(devices)
        .join(area_addresses, "area", "left")
        .join(batches_by_id, "device_id", "left")
        .join(current_batches(status), DEVICE_KEY, "full")
        .select(
            *DEVICE_KEY,
            "device_family",
            "device_version",
            when(is_smd, col("area_address"))
            .otherwise(col("address"))
            .alias("address"),
            when(is_smd, col("batch_by_id"))
            .otherwise(col("current_batch"))
            .alias("current_batch"),
        )
    )
    error_reason = (
        when(col("device_family").isNull(), "unknown_device")
        .when(col("device_version").isin(*VERSIONS), None)
        .otherwise("bad_version")
    )
    joined_df = df.join(device_lookup, DEVICE_KEY, "left")
    return joined_df.fillna({"current_batch": ""}).withColumn("problem", error_reason)


def apply_versioned(df: DataFrame, transforms: Mapping[int, Transform]) -> DataFrame:
    """Apply the transform for each row's ``device_version``. Rows without one pass through."""
    if unknown_versions := set(transforms) - set(VERSIONS):
        raise ValueError(f"no device can have the versions {sorted(unknown_versions)}")
    version = col("device_version")
    passthrough_df = df.filter(version.isNull() | ~version.isin(*transforms))
    transformed_dfs = [
        df.filter(version == key).transform(func) for key, func in transforms.items()
    ]
    return union_all([passthrough_df, *transformed_dfs])
