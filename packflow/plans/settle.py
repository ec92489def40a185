"""Close orders and confirm instructions based on device replies."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    format_string,
    lit,
    regexp_replace,
    when,
)

from packflow.domain import period, routing
from packflow.domain.routing import DONE, FAILED
from packflow.domain.schemas import DEVICE_KEY, INSTRUCTION_KEY
from packflow.functions import clock
from packflow.functions.measures import total
from packflow.functions.text import lookup
from packflow.operators import acks
from packflow.operators.devices import with_device
from packflow.operators.exports import summarise_order_records
from packflow.operators.files import received, sent
from packflow.operators.instructions import in_tier, is_awaiting_answer, record_answers
from packflow.operators.keyed import last_per_key
from packflow.operators.orders import (
    resolve_order_batches,
    pending,
    route_orders,
    unfinished,
)
from packflow.operators.results import with_pull_counts
from packflow.operators.transfers import (
    MARKER_GONE_SECONDS,
    REPLY_SECONDS,
    track_file_deliveries,
    match_replies,
)
from packflow.plans.delivery import Export
from packflow.plans.staging import stage_for_devices
from packflow.session import scratch_table
from packflow.sinks.log import append_log
from packflow.sinks.merge import commit_update
from packflow.sinks.orders import update_orders
from packflow.sinks.tiers import STAGED, update_batches_awaiting_files
from packflow.sources.landing import read_exchange_files
from packflow.sources.production import read_all_pulls, match_pulls_to_orders
from packflow.sources.register import (
    read_file_register,
    expand_replies_to_orders,
    get_reply_order_ids,
)
from packflow.warehouse import Warehouse, Write


def settle_csv_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    legacy: bool = False,
    as_of: datetime | None = None,
) -> DataFrame:
    """Mark pending CSV device orders as done or failed, and return every order's status.

    Replies are read from ``landing_dir`` if given, otherwise from ``exchange_files``. Any fatal row
    fails the order, with the device's errors as its memo. An order is done once all its files are
    acknowledged without a fatal row. ``legacy`` matches older installations: only the order's last
    file is checked, and a later summary in it overrides a fatal row. Only replies that could match
    a pending order are read.
    """
    warehouse = Warehouse.open(spark, data_dir)
    orders = pending(warehouse.table("work_orders"))
    reply_order_ids = scratch_table(get_reply_order_ids(warehouse, orders))
    replies = read_exchange_files(
        warehouse, landing_dir, acks.is_ack(), of_orders=reply_order_ids
    )
    outcomes = acknowledged_outcomes(warehouse, orders, replies, legacy)
    stored = commit_update(
        warehouse, *build_order_close_writes(warehouse, outcomes, as_of), changed=False
    )
    return stored.select("order_id", "order_status", "memo", "changed")


def settle_txt_orders(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Close and return the pending text device orders whose files were delivered.

    An order fails if any of its deliveries is stuck. The instructions in its other files are
    still confirmed.
    """
    warehouse = Warehouse.open(spark, data_dir)
    files = count_deliveries(warehouse, pending(warehouse.table("work_orders")))
    verdicts = delivered_files(files)
    unconfirmed = warehouse.table(STAGED).filter(is_awaiting_answer())
    confirmed = unconfirmed.join(verdicts, "file_id", "left_semi").groupBy("file_id")
    files = files.join(
        confirmed.agg(count("*").alias("confirmed_rows")), "file_id", "left"
    )
    outcomes = delivery_outcomes(files, "confirmed_rows")
    warehouse.commit(
        _apply_file_verdicts(warehouse, verdicts),
        *build_order_close_writes(warehouse, outcomes, as_of),
    )
    return outcomes.select(
        "order_id",
        "deliveries",
        "unseen",
        "stuck",
        "order_status",
        "confirmed_rows",
        "memo",
    )


def settle_collect_orders(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Close and return the pending collect orders that have a matching pull.

    An order is done if at least one pull is valid, and fails if all of its pulls are malformed.
    """
    warehouse = Warehouse.open(spark, data_dir)
    orders = pending(warehouse.table("work_orders"), routing.COLLECT)
    orders = with_device(orders, warehouse.table("devices"))
    pull_counts = with_pull_counts(
        orders, match_pulls_to_orders(warehouse, orders, read_all_pulls(warehouse))
    )
    count_exprs = ["good_pulls", "broken_pulls", "stored_lines as collected_lines"]
    outcomes = scratch_table(
        pull_outcomes(pull_counts).selectExpr(
            "order_id", *DEVICE_KEY, *count_exprs, "order_status", "memo"
        )
    )
    warehouse.commit(*build_order_close_writes(warehouse, outcomes, as_of))
    return outcomes


def settle_unsendable_orders(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Close pending send and CSV clear orders that can never get a reply. No files are published.

    After staging, an order with no records is ``empty`` and marked done. An order with a record that
    a comma or line break would corrupt is ``unsendable`` and fails. All others are ``waiting``. An
    empty instruction send also waits if its device has a pending clear, since the instructions must
    be resent afterwards. Orders that have already sent a file are left to the other settle jobs.
    """
    warehouse = Warehouse.open(spark, data_dir)
    orders = warehouse.table("work_orders")
    stage_for_devices(warehouse, unfinished(orders))
    order_type = col("order_type")
    outcome = col("outcome")
    unsent = pending(orders, *routing.SEND_TYPES, *routing.CLEAR_TYPES)
    unsent = unsent.join(
        read_file_register(warehouse).filter(sent()), "order_id", "left_anti"
    )
    unsent = with_device(unsent, warehouse.table("devices")).filter("usable")
    unsent = unsent.filter(
        order_type.isin(*routing.SEND_TYPES) | (col("device_family") == "csv")
    )
    unsent = scratch_table(
        resolve_order_batches(unsent, warehouse.table("workspace_status"))
    )
    routed = route_orders(unsent)
    summaries = summarise_order_records(routed, Export(warehouse, routed).records)
    summaries = summaries.withColumn(
        "outcome", expr("nvl2(malformed_file, 'unsendable', 'waiting')")
    )
    classified = scratch_table(
        unsent.join(summaries, "order_id", "left").fillna({"outcome": "empty"})
    )

    open_clears = pending(orders, routing.CLEAR_INSTRUCTIONS)
    open_clears = open_clears.join(
        classified.filter(outcome != "waiting"), "order_id", "left_anti"
    )
    needs_resend = (
        (outcome == "empty")
        & (order_type == routing.SEND_INSTRUCTIONS)
        & col("awaits_clear")
    )
    error_message = "a value holds a comma or a line break"
    memo = when(outcome == "unsendable", error_message).when(outcome == "empty", "")
    status_by_outcome = {
        "unsendable": FAILED,
        "empty": DONE,
        "waiting": routing.PENDING,
    }
    settled = scratch_table(
        classified.join(
            open_clears.selectExpr(*DEVICE_KEY, "true awaits_clear").distinct(),
            DEVICE_KEY,
            "left",
        )
        .withColumn("outcome", when(needs_resend, "waiting").otherwise(outcome))
        .select(
            "order_id",
            *DEVICE_KEY,
            order_type,
            outcome,
            lookup(outcome, status_by_outcome).alias("order_status"),
            memo.otherwise(col("memo")).alias("memo"),
            col("malformed_file").alias("file_name"),
        )
    )
    warehouse.commit(
        *build_order_close_writes(
            warehouse, settled.filter(outcome != "waiting"), as_of
        )
    )
    return settled.drop("file_name")


def fail_unanswered_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    timeout_seconds: int = REPLY_SECONDS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Fail and return the pending orders whose latest request for any file has timed out.

    This prevents orders for unresponsive devices from staying pending indefinitely. Instructions in
    a timed-out file are marked rejected so the next send retries them. Run this after the other
    settle jobs, so that late replies are accepted first.
    """
    warehouse = Warehouse.open(spark, data_dir)
    as_of = as_of or period.reporting_time()
    events = warehouse.table("transfer_events").filter(
        col("event_at") <= clock.at(as_of)
    )
    pending_orders = pending(warehouse.table("work_orders"))
    order_files = read_file_register(warehouse).join(
        pending_orders, "order_id", "left_semi"
    )
    sort_cols = ["requested_at", "request_id"]
    requests = (
        match_replies(events, timeout_seconds)
        .join(order_files.select("file_id", "order_id"), "file_id")
        .select("order_id", "file_key", *sort_cols, "file_id", "outcome")
    )
    is_overdue = col("requested_at") < clock.at(
        as_of - timedelta(seconds=timeout_seconds)
    )
    error_message = format_string(
        f"no reply to %s within {timeout_seconds} s", F.min("file_key")
    )
    latest_requests = last_per_key(requests, ["order_id", "file_key"], sort_cols)
    unanswered = scratch_table(
        latest_requests.filter(is_overdue & (col("outcome") != "answered"))
    )
    outcomes = unanswered.groupBy("order_id").agg(
        count("*").alias("unanswered_files"),
        F.max("requested_at").alias("last_requested_at"),
        lit(FAILED).alias("order_status"),
        error_message.alias("memo"),
    )
    failed_files = unanswered.select("file_id", lit(True).alias("failed")).distinct()
    warehouse.commit(
        _apply_file_verdicts(warehouse, failed_files),
        *build_order_close_writes(warehouse, outcomes, as_of),
    )
    return outcomes


def confirm_sent_instructions(
    spark: SparkSession, data_dir: str, *, landing_dir: str | None = None
) -> DataFrame:
    """Mark the staged instructions sent to CSV devices as delivered or rejected.

    Any fatal row in the acknowledgement rejects the whole file, and the next send retries its rows.
    For files published by a job, acknowledgements that predate publication are ignored. Returns the
    state of every device-tier row.
    """
    warehouse = Warehouse.open(spark, data_dir)
    replies = read_exchange_files(warehouse, landing_dir, received("RFD001_ANS.csv"))
    verdicts = instruction_verdicts(warehouse, replies, lit(True))
    stored = commit_update(
        warehouse, _apply_file_verdicts(warehouse, verdicts), changed=False
    )
    return stored.filter(in_tier()).select(
        *INSTRUCTION_KEY, "file_id", "send_state", "changed"
    )


def acknowledged_outcomes(
    warehouse: Warehouse, orders: DataFrame, replies: DataFrame, legacy: bool = False
) -> DataFrame:
    """Return the status and memo of each order that can be closed from its acknowledgements."""
    order_replies = expand_replies_to_orders(warehouse, replies).join(
        orders, "order_id", "left_semi"
    )
    verdicts = acks.ack_verdicts(order_replies)
    if legacy:
        verdicts = acks.with_legacy_verdict(verdicts, orders)
        verdicts = verdicts.withColumn("failed", col("legacy_failed"))
    file_name = col("file_name")
    expected_ack_counts = (
        read_file_register(warehouse)
        .filter(
            sent()
            & file_name.endswith(".csv")
            & (file_name != routing.CSV_REQUEST_FILE)
        )
        .join(orders, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(count_distinct("file_name").alias("awaited"))
    )
    failed = col("last_file_failed" if legacy else "failed")
    return (
        acks.order_verdicts(verdicts, "error_text")
        .join(expected_ack_counts, "order_id", "left")
        .filter(failed | (col("reply_files") >= coalesce("awaited", lit(0))))
        .select("order_id", *_outcome_columns(failed, col("first_failure.error_text")))
    )


def instruction_verdicts(
    warehouse: Warehouse, replies: DataFrame, scope: Column
) -> DataFrame:
    """Return a ``failed`` flag for each acknowledged CSV instruction file in ``scope``."""
    files = read_file_register(warehouse).filter(
        sent(routing.CSV_INSTRUCTION_FILE) & scope
    )
    is_instruction_ack = received(
        routing.EXPECTED_ACK_FILES[routing.CSV_INSTRUCTION_FILE]
    )
    verdicts = acks.ack_verdicts(replies.filter(is_instruction_ack))
    return acks.match_acks_to_files(files, verdicts, col("release.saved_at"))


def count_deliveries(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Count total, unseen and stuck deliveries per order and file."""
    order_files = read_file_register(warehouse).join(orders, "order_id", "left_semi")
    order_files = scratch_table(order_files.select("file_id", "order_id"))
    status = col("delivery_status")
    return scratch_table(
        track_file_deliveries(order_files, warehouse.table("transfer_events"))
        .groupBy("file_id")
        .agg(
            count("*").alias("deliveries"),
            count_if(status == "never_seen").alias("unseen"),
            count_if(status == "stuck").alias("stuck"),
        )
        .join(order_files, "file_id")
    )


def delivered_files(deliveries: DataFrame) -> DataFrame:
    """Return a success verdict for each file with at least one delivery that is not stuck."""
    return (
        deliveries.filter("stuck < deliveries")
        .selectExpr("file_id", "false failed")
        .distinct()
    )


def delivery_outcomes(deliveries: DataFrame, *extra_count_cols: str) -> DataFrame:
    """Return each order's delivery counts, status and memo. Any stuck delivery fails the order."""
    agg_exprs = (
        total(name).alias(name)
        for name in ("deliveries", "unseen", "stuck", *extra_count_cols)
    )
    error_message = format_string(
        f"%d of %d files not consumed within {MARKER_GONE_SECONDS} s",
        "stuck",
        "deliveries",
    )
    order_totals = deliveries.groupBy("order_id").agg(*agg_exprs)
    return order_totals.select("*", *_outcome_columns(col("stuck") > 0, error_message))


def pull_outcomes(pull_counts: DataFrame) -> DataFrame:
    """Return the orders with at least one pull, deriving status and memo from their pull counts."""
    failed = col("good_pulls") == 0
    pulled_orders = pull_counts.filter("good_pulls + broken_pulls > 0").drop(
        "order_status", "memo"
    )
    return pulled_orders.select(
        "*", *_outcome_columns(failed, lit("every result file was malformed"))
    )


def build_order_close_writes(
    warehouse: Warehouse, outcomes: DataFrame, as_of: datetime | None
) -> list[Write]:
    """Build the writes that close pending orders and log failures, with ``file_name`` if present."""
    updates = pending(warehouse.table("work_orders")).select(
        "order_id", *DEVICE_KEY, "order_type"
    )
    message = concat_ws(
        ": ", *(name for name in ("file_name", "memo") if name in outcomes.columns)
    )
    outcomes = outcomes.select(
        "order_id", "order_status", "memo", message.alias("message")
    )
    updates = scratch_table(updates.join(outcomes, "order_id"))
    failures = updates.filter(col("order_status") == FAILED).select(
        clock.at(as_of or period.now()).alias("logged_at"),
        *DEVICE_KEY,
        format_string("order_%d", "order_type").alias("step"),
        regexp_replace("message", r"\A(?!ERROR:)", "ERROR: ").alias("message"),
    )
    return [update_orders(warehouse, updates), append_log(failures)]


def _outcome_columns(failed: Column, error_message: Column) -> list[Column]:
    return [
        when(failed, FAILED).otherwise(DONE).alias("order_status"),
        when(failed, error_message).otherwise("").alias("memo"),
    ]


def _apply_file_verdicts(warehouse: Warehouse, verdicts: DataFrame) -> Write:
    """Build the write that confirms or rejects staged rows based on their file's verdict."""
    return update_batches_awaiting_files(
        warehouse, scratch_table(verdicts), record_answers
    )
