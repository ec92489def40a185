"""Audits for incorrect label amounts, prices and expiry dates, and for data loss from purges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    collect_set,
    count_distinct,
    count_if,
    date_add,
    expr,
    when,
)

from packflow.domain.layouts import BY_WEIGHT, PER_PACK, PRICE_UNIT_GRAMS
from packflow.domain.routing import CSV_PURGE_FILE, TXT_PURGE_FILE
from packflow.domain.schemas import (
    BATCH_KEY,
    CHANGE_ORDER,
    DELETE,
    DEVICE_KEY,
    INSTRUCTION_KEY,
    MACHINE_KEY,
)
from packflow.functions import clock
from packflow.functions.measures import total
from packflow.operators.files import sent
from packflow.operators.keyed import union_all
from packflow.operators.ordered import asof_join, next_non_null, scan_groups
from packflow.session import scratch_table
from packflow.sources.production import (
    read_all_pulls,
    read_result_lineage,
    read_txt_results,
)
from packflow.sources.register import read_file_register
from packflow.warehouse import Warehouse


def audit_result_purges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each purge of a device's results followed a valid pull forced by the purge order.

    Each pull is assigned to the first purge at or after its load time. Results produced during the
    ``exposed_seconds`` between the last valid pull and the purge may have been lost.
    """
    warehouse = Warehouse.open(spark, data_dir)
    purges = scratch_table(
        read_file_register(warehouse)
        .filter(sent(TXT_PURGE_FILE, CSV_PURGE_FILE))
        .groupBy("file_id", *DEVICE_KEY)
        .agg(
            F.max("saved_at").alias("purged_at"),
            collect_set("order_id").alias("order_ids"),
        )
    )
    events = [
        read_all_pulls(warehouse).select(
            *DEVICE_KEY, "loaded_at", "order_id", "broken"
        ),
        purges.selectExpr(
            *DEVICE_KEY, "purged_at loaded_at", "struct(file_id, order_ids) purge"
        ),
    ]
    events = scratch_table(
        union_all(events).withColumn("is_purge", col("purge").isNotNull())
    )
    sort_cols = ["loaded_at", "is_purge", "purge"]
    is_valid = ~col("broken")
    loaded_at = col("loaded_at")
    pull_stats = (
        scan_groups(events, DEVICE_KEY, sort_cols, owner=next_non_null(col("purge")))
        .filter("not is_purge")
        .groupBy(col("owner.file_id").alias("file_id"))
        .agg(
            count_if(is_valid).alias("good_pulls"),
            count_if(~is_valid).alias("broken_pulls"),
            F.max(when(is_valid, loaded_at)).alias("last_good_at"),
            F.max(when(~is_valid, loaded_at)).alias("last_broken_at"),
            bool_or(
                is_valid & array_contains("owner.order_ids", col("order_id"))
            ).alias("forced"),
        )
    )
    finding = (
        when(col("good_pulls") == 0, "nothing_collected")
        .when(col("last_broken_at") > col("last_good_at"), "last_pull_broken")
        .when(col("forced"), "safe")
        .otherwise("no_forced_pull")
    )
    count_cols = ["good_pulls", "broken_pulls"]
    exposed_seconds = clock.seconds_between("last_good_at", "purged_at").alias(
        "exposed_seconds"
    )
    audited = purges.join(pull_stats, "file_id", "left").fillna(0, count_cols)
    return audited.select(
        "file_id",
        *DEVICE_KEY,
        "purged_at",
        *count_cols,
        "last_good_at",
        exposed_seconds,
        finding.alias("finding"),
    )


def audit_result_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return results whose amount is inconsistent with their unit price or cannot be validated.

    Per-pack pricing requires an exact match. By-weight pricing rounds each pack separately, so it
    has a tolerance of one unit per pack.
    """
    output_cols = ("product_code", "pricing_mode", "actual_amount")
    results = read_txt_results(
        Warehouse.open(spark, data_dir),
        *output_cols,
        "unit_price",
        "actual_qty",
        "actual_weight",
    )
    is_per_pack = col("pricing_mode") == PER_PACK
    is_by_weight = col("pricing_mode") == BY_WEIGHT
    price = col("unit_price")
    packs = col("actual_qty")
    amount = col("actual_amount")
    scaled_error = F.abs(amount * PRICE_UNIT_GRAMS - price * col("actual_weight"))
    is_valid = when(is_per_pack, amount == price * packs).otherwise(
        scaled_error <= packs * PRICE_UNIT_GRAMS
    )
    finding = (
        when(~(is_per_pack | is_by_weight), "unknown_mode")
        .when(is_valid.isNull(), "unreadable")
        .when(~is_valid, "wrong_amount")
    )
    expected_amount = when(is_per_pack, price * packs).otherwise(
        expr(f"unit_price * actual_weight div {PRICE_UNIT_GRAMS}")
    )
    return (
        results.withColumn("finding", finding)
        .dropna(subset="finding")
        .withColumn(
            "expected_amount", when(col("finding") == "wrong_amount", expected_amount)
        )
        .select(
            "pull_id",
            "line_no",
            *DEVICE_KEY,
            *output_cols,
            "expected_amount",
            "finding",
        )
    )


def audit_label_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return results whose label price differs from the host's price as of their start time."""
    warehouse = Warehouse.open(spark, data_dir)
    feed = warehouse.table("instruction_changes")
    id_cols = ["pull_id", "line_no", *INSTRUCTION_KEY, "started_at"]
    fields = (
        "shift_no",
        "product_code",
        "store_code",
        "started_at",
        "unit_price",
        "actual_qty",
    )
    joined = asof_join(
        read_txt_results(warehouse, *fields).select(
            *id_cols, "unit_price", "actual_qty"
        ),
        feed.select(*INSTRUCTION_KEY, *CHANGE_ORDER, "action_code", "unit_price"),
        INSTRUCTION_KEY,
        "started_at",
        CHANGE_ORDER,
        weigh=read_result_lineage(warehouse, BATCH_KEY).union(feed.select(*BATCH_KEY)),
    )
    is_mispriced = f"match.action_code != {DELETE} and match.unit_price != unit_price"
    return joined.filter(is_mispriced).select(
        *id_cols,
        "match.change_id",
        col("unit_price").alias("label_price"),
        col("match.unit_price").cast("bigint").alias("instructed_price"),
        col("actual_qty").alias("packs"),
    )


def audit_expiry_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise results whose expiry date does not match the shelf life, by machine and day."""
    warehouse = Warehouse.open(spark, data_dir)
    lot_cols = ["product_code", "process_date", "expiry_date"]
    label_expiry = col("expiry_date")
    expected_expiry = col("expected_expiry")
    finding = (
        when(col("process_date").isNull() | label_expiry.isNull(), "unreadable_date")
        .when(expected_expiry.isNull(), "no_shelf_life")
        .when(label_expiry > expected_expiry, "too_late")
        .when(label_expiry < expected_expiry, "too_early")
    )
    return (
        read_txt_results(warehouse, *lot_cols, "machine_no", "store_code", "actual_qty")
        .join(warehouse.table("products"), "product_code", "left")
        .withColumn("expected_expiry", date_add("process_date", "shelf_days"))
        .withColumn("finding", finding)
        .dropna(subset="finding")
        .groupBy(*MACHINE_KEY, *lot_cols, "expected_expiry", "finding")
        .agg(
            total("actual_qty").alias("packs"),
            count_distinct("store_code").alias("store_count"),
        )
    )
