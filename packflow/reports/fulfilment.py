"""Reports on planned versus actual production by instruction, store and batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    expr,
    least,
    lit,
    when,
)

from packflow.domain.routing import FAILED, OPEN_STATUSES
from packflow.domain.schemas import BATCH_KEY, INSTRUCTION_KEY
from packflow.functions.measures import total
from packflow.operators.instructions import current_instructions
from packflow.sources.production import read_all_pulls, read_all_results
from packflow.warehouse import Warehouse


def reconcile_plan_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile planned and packed quantities for every instruction key in either dataset."""
    warehouse = Warehouse.open(spark, data_dir)
    plan = current_instructions(warehouse.table("instruction_changes"), ["qty"]).select(
        *INSTRUCTION_KEY, coalesce("qty", lit(0)).cast("bigint").alias("planned_qty")
    )
    planned_qty = col("planned_qty")
    packed_qty = col("packed_qty")
    outcome = (
        when(planned_qty.isNull(), "unplanned")
        .when(col("records") == 0, "unstarted")
        .when(packed_qty == planned_qty, "met")
        .when(packed_qty < planned_qty, "short")
        .otherwise("over")
    )
    joined = plan.join(_packed_quantities(warehouse), INSTRUCTION_KEY, "full")
    return joined.fillna(0, ["packed_qty", "records"]).withColumn("outcome", outcome)


def store_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order fill rate per store and delivery date.

    A surplus on one order line does not offset a shortage on another.
    """
    warehouse = Warehouse.open(spark, data_dir)
    plan = current_instructions(
        warehouse.table("instruction_changes"), ["qty", "process_date"]
    )
    metric_cols = ["order_lines", "short_lines", "ordered_qty", "filled_qty"]
    return (
        plan.filter("qty > 0 and process_date is not null")
        .join(_packed_quantities(warehouse), INSTRUCTION_KEY, "left")
        .fillna(0, ["packed_qty"])
        .groupBy("store_code", date_add("process_date", 1).alias("delivery_date"))
        .agg(
            count("*").alias("order_lines"),
            count_if(col("packed_qty") < col("qty")).alias("short_lines"),
            F.sum("qty").alias("ordered_qty"),
            F.sum(least("qty", "packed_qty")).alias("filled_qty"),
        )
        .withColumn("fill_rate", col("filled_qty") / col("ordered_qty"))
        .join(warehouse.table("stores"), "store_code", "left")
        .select("store_code", "delivery_date", "route_code", *metric_cols, "fill_rate")
    )


def batch_closing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise orders, planned quantities, pulls and production per batch.

    A batch is ``ready_to_close`` when it has no open or failed orders and at least one pull that
    is not flagged as ``broken``.
    """
    warehouse = Warehouse.open(spark, data_dir)
    status = col("order_status")
    report = (
        warehouse.table("work_orders")
        .dropna(subset="order_no")
        .groupBy(*BATCH_KEY)
        .agg(
            count("*").alias("order_count"),
            count_if(status.isin(*OPEN_STATUSES)).alias("open_orders"),
            count_if(status == FAILED).alias("failed_orders"),
        )
    )
    plan = current_instructions(
        warehouse.table("instruction_changes"), ["qty"]
    ).groupBy(*BATCH_KEY)
    pulls = read_all_pulls(warehouse).groupBy(*BATCH_KEY)
    results = read_all_results(warehouse, "actual_qty", "actual_amount").groupBy(
        *BATCH_KEY
    )
    for batch_metrics in (
        plan.agg(F.sum("qty").alias("planned_packs")),
        pulls.agg(count("*").alias("pulls"), count_if("broken").alias("broken_pulls")),
        results.agg(
            count("*").alias("records"),
            F.sum("actual_qty").alias("packed_packs"),
            F.sum("actual_amount").alias("amount"),
        ),
    ):
        report = report.join(batch_metrics, BATCH_KEY, "left")
    is_ready = expr("open_orders = 0 and failed_orders = 0 and pulls > broken_pulls")
    return report.fillna(0).withColumn("ready_to_close", is_ready)


def _packed_quantities(warehouse: Warehouse) -> DataFrame:
    results = read_all_results(
        warehouse, "shift_no", "product_code", "store_code", "actual_qty"
    )
    return results.groupBy(*INSTRUCTION_KEY).agg(
        total("actual_qty").alias("packed_qty"), count("*").alias("records")
    )
