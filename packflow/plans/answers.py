"""Process all device responses in one pass; the inbound counterpart of the exchange cycle."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from packflow.domain import period, routing
from packflow.domain.schemas import DEVICE_KEY
from packflow.functions import clock
from packflow.functions.measures import total
from packflow.functions.result_formats import CSV, TXT
from packflow.operators.acks import is_ack
from packflow.operators.devices import in_scope, with_device
from packflow.operators.files import sent
from packflow.operators.instructions import is_awaiting_answer, record_answers
from packflow.operators.keyed import union_all
from packflow.operators.orders import success_outcomes, pending
from packflow.operators.results import with_pull_counts
from packflow.plans import settle
from packflow.plans.archive import ingest_files
from packflow.plans.collect import load_landed_pulls
from packflow.plans.dispatch import validate_scope
from packflow.plans.purge import PurgePlan, store_order_pulls
from packflow.session import run_concurrently, scratch_table
from packflow.sinks.tiers import STAGED, update_batches_awaiting_files
from packflow.sources.production import table_name
from packflow.sources.register import read_file_register
from packflow.warehouse import Warehouse

_OUTCOME_COLUMNS = ["order_id", "order_status", "memo"]
_COUNT_COLUMNS = ["stored_results", "confirmed_rows", "rejected_rows"]


def run_answer_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    area: str | None = None,
    device_id: str | None = None,
    landing_dir: str | None = None,
    code_page: str = "utf-8",
    as_of: datetime | None = None,
) -> DataFrame:
    """Store pulled results, purge where safe, record file outcomes and resolve pending orders.

    Runs for the whole fleet, an area or a single device. If ``landing_dir`` is set, all its new
    files are ingested first. Returns each pending order of a usable device with its updated status,
    the number of results first seen in its pulls, and the numbers of staged rows that its responses
    confirmed or rejected.

    Results are committed before any purge is published. Purge files, file outcomes, order statuses
    and log entries then share one commit, so an interrupted run is safe to retry. An order fails
    if all its pulls are broken, and never sends its purge file more than once.
    """
    validate_scope(area, device_id)
    warehouse, as_of = Warehouse.open(spark, data_dir), as_of or period.now()
    if landing_dir:
        ingest_files(warehouse, landing_dir, code_page)
        load_landed_pulls(warehouse, landing_dir, code_page)
    scope = in_scope(area, device_id)
    order_type = col("order_type")
    orders = pending(warehouse.table("work_orders")).filter(scope)
    orders = scratch_table(
        with_device(orders, warehouse.table("devices")).filter("usable")
    )
    collect_orders = orders.filter(
        order_type.isin(routing.COLLECT, routing.COLLECT_AND_PURGE)
    )
    pulls, (all_reply_outcomes, file_outcomes) = run_concurrently(
        spark,
        lambda: store_order_pulls(warehouse, collect_orders),
        lambda: _read_replies(warehouse, orders, scope),
    )
    pull_counts = with_pull_counts(collect_orders, pulls)
    purge_plan = PurgePlan(
        warehouse, pull_counts.filter(order_type == routing.COLLECT_AND_PURGE)
    )

    pull_outcomes = settle.pull_outcomes(pull_counts)
    pull_outcomes = pull_outcomes.filter(
        (order_type == routing.COLLECT) | (col("order_status") == routing.FAILED)
    )
    awaiting_reply = purge_plan.decided.filter("decision = 'purge' and not finished")
    pull_only_orders = collect_orders.join(awaiting_reply, "order_id", "left_anti")
    reply_outcomes = all_reply_outcomes.join(pull_only_orders, "order_id", "left_anti")
    outcome_dfs = [
        pull_outcomes,
        success_outcomes(purge_plan.decided.filter("finished")),
        reply_outcomes,
    ]
    order_outcomes = scratch_table(
        union_all(df.select(*_OUTCOME_COLUMNS) for df in outcome_dfs)
    )
    report = _build_report(
        warehouse, orders, order_outcomes, pulls, file_outcomes, purge_plan
    )

    # An acknowledgement proves that its purge was sent, even if no copy of that file was kept.
    acknowledged = reply_outcomes.select(
        "order_id", lit(routing.CSV_PURGE_FILE).alias("file_name")
    )
    already_sent = (
        read_file_register(warehouse).filter(sent()).select(*acknowledged.columns)
    )
    staging_write, close_writes = run_concurrently(
        spark,
        lambda: update_batches_awaiting_files(warehouse, file_outcomes, record_answers),
        lambda: settle.build_order_close_writes(warehouse, order_outcomes, as_of),
    )
    purge_plan.publish(
        already_sent.union(acknowledged), as_of, staging_write, *close_writes
    )
    return report


def _read_replies(
    warehouse: Warehouse, orders: DataFrame, scope: Column
) -> tuple[DataFrame, DataFrame]:
    """Derive order outcomes and file outcomes from acknowledgements and markers."""
    is_csv = col("device_family") == "csv"
    acks = warehouse.table("exchange_files").filter(is_ack())
    deliveries = settle.count_deliveries(warehouse, orders.filter(~is_csv))
    order_outcomes = [
        settle.acknowledged_outcomes(warehouse, orders.filter(is_csv), acks),
        settle.delivery_outcomes(deliveries),
    ]
    file_outcomes = [
        settle.instruction_verdicts(warehouse, acks, scope).withColumn(
            "by_reply", lit(True)
        ),
        settle.delivered_files(deliveries).withColumn("by_reply", lit(False)),
    ]
    file_outcomes = union_all(file_outcomes).groupBy("file_id")
    return run_concurrently(
        warehouse.spark,
        lambda: scratch_table(
            union_all(df.select(*_OUTCOME_COLUMNS) for df in order_outcomes)
        ),
        lambda: scratch_table(
            file_outcomes.agg(*(F.max(c).alias(c) for c in ("failed", "by_reply")))
        ),
    )


def _build_report(
    warehouse: Warehouse,
    orders: DataFrame,
    order_outcomes: DataFrame,
    pulls: DataFrame,
    file_outcomes: DataFrame,
    purge_plan: PurgePlan,
) -> DataFrame:
    """Build the per-order report from the table state before file outcomes are written back."""
    pending_counts = (
        warehouse.table(STAGED).filter(is_awaiting_answer()).groupBy("file_id").count()
    )
    answered_counts = (
        pending_counts.join(file_outcomes, "file_id")
        .join(read_file_register(warehouse).select("file_id", "order_id"), "file_id")
        .join(orders.select("order_id", "device_family"), "order_id")
        .filter("by_reply = (device_family = 'csv')")
        .groupBy("order_id")
        .agg(
            total(when(~col("failed"), col("count"))).alias("confirmed_rows"),
            total(when(col("failed"), col("count"))).alias("rejected_rows"),
        )
    )
    defaults = {"order_status": routing.PENDING, "nothing_to_purge": False}
    return (
        orders.select("order_id", *DEVICE_KEY, "order_type")
        .join(order_outcomes.drop("memo"), "order_id", "left")
        .join(_count_new_results(warehouse, pulls), "order_id", "left")
        .join(answered_counts, "order_id", "left")
        .join(
            purge_plan.decided.select("order_id", "nothing_to_purge"),
            "order_id",
            "left",
        )
        .fillna(defaults | dict.fromkeys(_COUNT_COLUMNS, 0))
    )


def _count_new_results(warehouse: Warehouse, pulls: DataFrame) -> DataFrame:
    """Count the results first seen in each order's pulls. The time filter prunes older files."""
    min_loaded_at = pulls.agg(F.min("loaded_at")).first()[0] or datetime.max
    results = union_all(
        warehouse.table(table_name(fmt, "history")).withColumn("source", lit(fmt.name))
        for fmt in (TXT, CSV)
    )
    recent = results.filter(col("loaded_at") >= clock.at(min_loaded_at))
    counts = (
        recent.groupBy("source", "pull_id").count().join(pulls, ["source", "pull_id"])
    )
    return counts.groupBy("order_id").agg(F.sum("count").alias("stored_results"))
