"""Work order updates. Closed orders are immutable, so they are partitioned separately."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from packflow.domain.routing import OPEN_STATUSES
from packflow.operators.keyed import union_all
from packflow.operators.orders import apply_order_status
from packflow.sinks.merge import device_bucket_partition, build_partition_filter
from packflow.warehouse import Warehouse, Write, folder_values

ORDERS = "work_orders"


def update_orders(
    warehouse: Warehouse, outcomes_df: DataFrame, *new_order_dfs: DataFrame
) -> Write:
    """Build a write that applies each outcome's status and memo to open orders, including new ones.

    ``outcomes_df`` must include each order's device key. Written rows have a ``changed`` flag.
    """
    bucket = device_bucket_partition(warehouse, ORDERS)
    in_bucket = build_partition_filter(outcomes_df, bucket)

    def is_affected(folder: str) -> bool:
        return folder_values(folder).get("open") != "false" and in_bucket(folder)

    existing_df = warehouse.table(ORDERS, where=is_affected)
    updated_df = apply_order_status(
        union_all([existing_df, *new_order_dfs]), outcomes_df
    )
    partitions = {"open": col("order_status").isin(*OPEN_STATUSES), **bucket}
    return Write(ORDERS, updated_df, is_affected, partitions, in_place=not bucket)
