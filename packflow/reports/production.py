"""Reports on production: typed results and their aggregates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    desc,
    equal_null,
    explode,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    weekday,
    when,
    xxhash64,
)

from packflow.domain.layouts import BY_WEIGHT, PER_PACK, PRICE_UNIT_GRAMS
from packflow.domain.schemas import BATCH_KEY, DEVICE_KEY, MACHINE_KEY
from packflow.functions.measures import sorted_set, total
from packflow.operators.batches import with_open_batch
from packflow.session import scratch_table, use_small_partitions
from packflow.sources.production import (
    read_all_results,
    read_result_lineage,
    read_txt_results,
)
from packflow.warehouse import Warehouse

_TYPED_FIELDS = (
    "shift_no",
    "product_code",
    "machine_no",
    "store_code",
    "pricing_mode",
    "system_type",
    "unit_price",
    "unit_cost",
    "special_price",
    "instructed_qty",
    "actual_qty",
    "actual_weight",
    "actual_amount",
    "process_date",
    "expiry_date",
    "started_at",
    "ended_at",
    "seconds",
)
_SHIPPED_PREDICATE = "process_date is not null and actual_qty > 0"
# 2^13 HyperLogLog registers give a standard error of about 1.2%.
_SKETCH_BITS = 13


def type_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse fixed-width results into typed columns. Invalid fields become null; rows are kept."""
    results = read_txt_results(Warehouse.open(spark, data_dir), *_TYPED_FIELDS)
    return results.select("pull_id", "line_no", *BATCH_KEY, *_TYPED_FIELDS)


def production_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up production by date, shift, machine and product, with a subtotal at every level.

    ``total_level`` ranges from 0 for a product on a machine to 4 for the grand total. It also
    distinguishes subtotals from groups whose date or shift is null because it failed to parse.
    """
    measures = {
        "packs": "actual_qty",
        "weight": "actual_weight",
        "amount": "actual_amount",
        "labelling_seconds": "seconds",
    }
    levels = ["process_date", "shift_no", "machine_no", "product_code"]
    results = read_txt_results(
        Warehouse.open(spark, data_dir), *levels, "store_code", *measures.values()
    )
    group_keys = ["process_date", "shift_no", *MACHINE_KEY, "product_code"]
    grouping_sets = [
        [],
        *(group_keys[: group_keys.index(level) + 1] for level in levels),
    ]
    rollup_level = sum(grouping(level).cast("int") for level in levels)
    # Add a dummy row that affects no aggregate, so empty input still yields a grand total.
    padded_results = results.unionByName(
        spark.range(0, 1, numPartitions=1), allowMissingColumns=True
    )
    totals = padded_results.groupingSets(grouping_sets, *group_keys).agg(
        rollup_level.alias("total_level"),
        count("area").alias("records"),
        *(total(field).alias(name) for name, field in measures.items()),
        count_distinct("store_code").alias("store_count"),
    )
    totals = totals.filter(f"records > 0 or total_level = {len(levels)}")
    return totals.select(
        "total_level", *group_keys, "records", *measures, "store_count"
    )


def assign_batch_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each result to the batch that was open when it was labelled.

    Late-arriving results are loaded under a later batch and are flagged as ``reassigned``.
    """
    warehouse = Warehouse.open(spark, data_dir)
    orders = warehouse.table("work_orders")
    results = read_txt_results(warehouse, "started_at").select(
        "pull_id",
        "line_no",
        *DEVICE_KEY,
        "started_at",
        col("order_no").alias("loaded_order_no"),
    )
    device_keys = read_result_lineage(warehouse).union(orders.select(*DEVICE_KEY))
    is_batch_mismatch = ~equal_null("event_order_no", "loaded_order_no")
    assigned = with_open_batch(results, orders, "started_at", weigh=device_keys)
    return assigned.withColumn(
        "reassigned", col("event_order_no").isNotNull() & is_batch_mismatch
    )


def top_products_by_margin(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Return each area's top products by margin, using the amounts and costs in their results."""
    warehouse = Warehouse.open(spark, data_dir)
    pricing_mode = col("pricing_mode")
    fields = (
        "pricing_mode",
        "unit_cost",
        "actual_qty",
        "actual_weight",
        "actual_amount",
    )
    cost = when(pricing_mode == PER_PACK, expr("unit_cost * actual_qty")).when(
        pricing_mode == BY_WEIGHT,
        expr(f"unit_cost * actual_weight div {PRICE_UNIT_GRAMS}"),
    )
    # Spark applies the top-N limit within each task before shuffling for this window.
    rank_window = Window.partitionBy("area").orderBy(desc("margin"), "product_code")
    top_products = (
        read_txt_results(warehouse, "product_code", *fields)
        .withColumn("cost", cost)
        .dropna(subset=["cost", "actual_amount"])
        .groupBy("area", "product_code")
        .agg(F.sum("actual_amount").alias("amount"), F.sum("cost").alias("total_cost"))
        .withColumn("margin", col("amount") - col("total_cost"))
        .withColumn("margin_rank", row_number().over(rank_window))
        .filter(col("margin_rank") <= top)
    )
    return top_products.join(
        warehouse.table("products"), "product_code", "left"
    ).select(
        "area",
        "margin_rank",
        "product_code",
        "product_name",
        "amount",
        "total_cost",
        "margin",
    )


def rolling_product_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily packs per product with a 7-day rolling sum, 7-day lag and running total.

    Gaps between production dates are filled with zero packs.
    """
    warehouse = Warehouse.open(spark, data_dir)
    daily_totals = (
        read_txt_results(warehouse, "product_code", "process_date", "actual_qty")
        .dropna(subset="process_date")
        .groupBy("product_code", col("process_date").alias("made_on"))
        .agg(total("actual_qty").alias("made"))
    )
    # After aggregation, each product has at most one row per calendar day.
    next_date = lead("made_on").over(
        Window.partitionBy("product_code").orderBy("made_on")
    )
    gap_filled = (
        daily_totals.withColumn("until", coalesce(date_sub(next_date, 1), "made_on"))
        .withColumn("process_date", explode(sequence("made_on", "until")))
        .withColumn("packs", expr("if(process_date = made_on, made, 0)"))
    )
    product_window = Window.partitionBy("product_code").orderBy("process_date")
    return gap_filled.select(
        "product_code",
        "process_date",
        "packs",
        F.sum("packs").over(product_window.rowsBetween(-6, 0)).alias("packs_7d"),
        lag("packs", 7).over(product_window).alias("packs_week_before"),
        F.sum("packs").over(product_window).alias("packs_to_date"),
    )


def trace_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the recall index of the stores and routes that received each lot (product and date)."""
    warehouse = Warehouse.open(spark, data_dir)
    fields = ("machine_no", "store_code", "actual_qty", "started_at", "ended_at")
    stores = warehouse.table("stores").withColumn("known", lit(True))
    unknown_store = when(col("known").isNull(), col("store_code"))
    lot_key = ["product_code", "process_date"]
    shipped = read_all_results(warehouse, *lot_key, *fields).filter(_SHIPPED_PREDICATE)
    with use_small_partitions(spark):
        shipped = scratch_table(shipped.select(*lot_key, *DEVICE_KEY, *fields))
    machine_counts = shipped.groupBy(*lot_key).agg(
        count_distinct(*MACHINE_KEY).alias("machine_count")
    )
    # Sets are expensive to merge, so pre-aggregate to one row per lot and store first.
    deliveries = shipped.groupBy(*lot_key, "store_code").agg(
        F.sum("actual_qty").alias("packs"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    )
    return (
        deliveries.join(stores, "store_code", "left")
        .repartition(*lot_key)
        .join(machine_counts, lot_key)
        .groupBy(*lot_key)
        .agg(
            F.sum("packs").alias("packs"),
            F.max("machine_count").alias("machine_count"),
            sorted_set("store_code").alias("store_codes"),
            count(unknown_store).alias("unknown_stores"),
            sorted_set("route_code").alias("route_codes"),
            F.min("started_at").alias("first_started_at"),
            F.max("ended_at").alias("last_ended_at"),
        )
    )


def approx_distribution_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct store and store delivery counts per product, by week and overall.

    The overall row has a null week and merges the weekly HLL sketches to avoid a second scan.
    """
    fields = ("product_code", "store_code", "process_date", "actual_qty")
    week_start = date_sub("process_date", weekday("process_date"))
    delivery_hash = xxhash64("store_code", "process_date")
    weekly_sketches = (
        read_all_results(Warehouse.open(spark, data_dir), *fields)
        .filter(_SHIPPED_PREDICATE)
        .groupBy("product_code", week_start.alias("week_start"))
        .agg(
            F.sum("actual_qty").alias("packs"),
            hll_sketch_agg(xxhash64("store_code"), _SKETCH_BITS).alias("stores"),
            hll_sketch_agg(delivery_hash, _SKETCH_BITS).alias("deliveries"),
        )
    )
    group_keys = ["product_code", "week_start"]
    return weekly_sketches.groupingSets(
        [group_keys, ["product_code"]], *group_keys
    ).agg(
        F.sum("packs").alias("packs"),
        hll_sketch_estimate(hll_union_agg("stores")).alias("store_count"),
        hll_sketch_estimate(hll_union_agg("deliveries")).alias("delivery_count"),
    )
