"""Daily anomaly detection for machines."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log,
    median,
    percentile_approx,
    size,
    sqrt,
    to_date,
    try_divide,
    when,
)

from packflow.domain.layouts import BY_WEIGHT
from packflow.domain.schemas import DEVICE_KEY, MACHINE_KEY
from packflow.operators.acks import ack_verdicts
from packflow.operators.keyed import union_all
from packflow.operators.transfers import match_replies, track_deliveries
from packflow.session import materialize
from packflow.sources.production import read_all_pulls, read_all_results
from packflow.warehouse import Warehouse

# Minimum number of days with measurements needed to compute a machine's baseline.
_BASELINE_DAYS = 3
# A day with this many results gets half the weight of a day with a very large sample.
_SHRINKAGE_PRIOR_RESULTS = 5
# Lower bound on each metric's day-to-day standard deviation, on the log scale.
_MIN_SPREAD = {"pace": 0.02, "fill": 0.002}
_MAD_TO_SIGMA = 1.4826
# A device's own fault rate outweighs the fleet prior once it has made this many transfers.
_PRIOR_TRANSFERS = 50
_MIN_FAULTS = 3


def detect_machine_anomalies(
    spark: SparkSession, data_dir: str, *, threshold: float = 4.0
) -> DataFrame:
    """Score each machine's working days and flag those that indicate a need for maintenance.

    ``pace_ratio`` is the time per pack relative to the fleet's for the same products, and
    ``fill_ratio`` is the pack weight relative to nominal. Both are scored against the machine's
    median across days. Transfer faults are the device's timed-out requests, stuck deliveries,
    rejected files and broken pulls, scored against its fault rate on other days. Scores are
    z-scores, and ``reasons`` lists the alerts whose score is beyond ``threshold``.
    """
    warehouse = Warehouse.open(spark, data_dir)
    daily_metrics = materialize(_with_baselines(_daily_machine_metrics(warehouse)))
    scores = {
        f"{metric}_score": _robust_z_score(daily_metrics, metric)
        for metric in _MIN_SPREAD
    }
    alert_rules = {
        "slow": col("pace_score") > threshold,
        "overfilling": col("fill_score") > threshold,
        "underfilling": col("fill_score") < -threshold,
        "transfer_faults": (col("fault_score") > threshold)
        & (col("faults") >= _MIN_FAULTS),
    }
    reasons = array_compact(
        array(*(when(rule, name) for name, rule in alert_rules.items()))
    )
    return (
        daily_metrics.withColumns(scores)
        .join(_daily_fault_metrics(warehouse), [*DEVICE_KEY, "process_date"], "left")
        .fillna(0, ["transfers", "faults"])
        .select(
            *MACHINE_KEY,
            "process_date",
            "records",
            *(
                F.round(exp(name), 4).alias(f"{name}_ratio")
                for name in ("pace", "usual_pace", "fill", "usual_fill")
            ),
            "transfers",
            "faults",
            *(F.round(name, 2).alias(name) for name in (*scores, "fault_score")),
            reasons.alias("reasons"),
            (size(reasons) > 0).alias("needs_maintenance"),
        )
    )


def _daily_machine_metrics(warehouse: Warehouse) -> DataFrame:
    """Compute log pace, log fill and their sample sizes per machine and day.

    Uses per-product medians so that a single mis-weighed pack does not trigger an alert.
    """
    columns = ("product_code", "pricing_mode", "actual_qty", "actual_weight", "seconds")
    pack_count = col("actual_qty")
    machine_day_key = [*MACHINE_KEY, "process_date"]
    # Timing starts at the first label, so a run of n packs spans n - 1 intervals.
    log_pace = log(try_divide("seconds", when(pack_count > 1, pack_count - 1)))
    log_fill = log(try_divide("actual_weight", pack_count * col("nominal_weight")))
    metrics = {
        "pace": log_pace,
        "fill": when(col("pricing_mode") == BY_WEIGHT, log_fill),
    }
    nominal_weights = warehouse.table("products").select(
        "product_code", "nominal_weight"
    )
    product_metrics = materialize(
        read_all_results(warehouse, "machine_no", "process_date", *columns)
        .filter("process_date is not null and actual_qty > 0")
        .join(nominal_weights, "product_code", "left")
        .groupBy(*machine_day_key, "product_code")
        .agg(
            count("*").alias("records"),
            *(
                percentile_approx(value, 0.5).alias(name)
                for name, value in metrics.items()
            ),
            *(count(value).alias(f"{name}_results") for name, value in metrics.items()),
        )
    )

    def weighted_mean(metric: str, value: Column) -> Column:
        return try_divide(
            F.sum(value * col(f"{metric}_results")), F.sum(f"{metric}_results")
        )

    fleet_pace = product_metrics.groupBy("product_code").agg(
        weighted_mean("pace", col("pace")).alias("fleet_pace")
    )
    return (
        product_metrics.join(fleet_pace, "product_code")
        .groupBy(*machine_day_key)
        .agg(
            F.sum("records").alias("records"),
            weighted_mean("pace", col("pace") - col("fleet_pace")).alias("pace"),
            weighted_mean("fill", col("fill")).alias("fill"),
            *(F.sum(f"{name}_results").alias(f"{name}_results") for name in metrics),
        )
    )


def _with_baselines(df: DataFrame) -> DataFrame:
    """Add each machine's median baseline and daily deviations from it, shrunk for small samples."""
    # Each window partition has at most one row per calendar day.
    window = Window.partitionBy(*MACHINE_KEY)
    for metric in _MIN_SPREAD:
        baseline = when(
            count(metric).over(window) >= _BASELINE_DAYS, median(metric).over(window)
        )
        sample_size = col(f"{metric}_results")
        shrinkage = sqrt(sample_size / (sample_size + _SHRINKAGE_PRIOR_RESULTS))
        df = df.withColumn(f"usual_{metric}", baseline)
        df = df.withColumn(
            f"{metric}_departure", (col(metric) - col(f"usual_{metric}")) * shrinkage
        )
    return df


def _robust_z_score(df: DataFrame, metric: str) -> Column:
    """Compute a z-score using the fleet-wide median absolute deviation (MAD).

    A single machine has too few days to estimate its own spread.
    """
    deviation = col(f"{metric}_departure")
    mad = (
        df.filter(deviation != 0).agg(percentile_approx(F.abs(deviation), 0.5)).scalar()
    )
    return deviation / greatest(mad * _MAD_TO_SIGMA, lit(_MIN_SPREAD[metric]))


def _daily_fault_metrics(warehouse: Warehouse) -> DataFrame:
    """Compute the transfer count, fault count and fault z-score per device and day."""
    events = warehouse.table("transfer_events")
    sources = [
        (match_replies(events), "requested_at", col("outcome") == "timed_out"),
        (track_deliveries(events), "sent_at", col("delivery_status") == "stuck"),
        (ack_verdicts(warehouse.table("exchange_files")), "saved_at", col("failed")),
        (read_all_pulls(warehouse), "loaded_at", col("broken")),
    ]
    daily_counts = materialize(
        union_all(
            df.select(
                *DEVICE_KEY,
                to_date(time_col).alias("process_date"),
                is_fault.alias("fault"),
            )
            for df, time_col, is_fault in sources
        )
        .groupBy(*DEVICE_KEY, "process_date")
        .agg(count("*").alias("transfers"), count_if("fault").alias("faults"))
    )
    transfers = col("transfers")
    faults = col("faults")
    window = Window.partitionBy(*DEVICE_KEY)
    fleet_rate = daily_counts.agg((F.sum(faults) + 1) / (F.sum(transfers) + 2)).scalar()
    leave_one_out_totals = {
        "other_faults": F.sum(faults).over(window) - faults,
        "other_transfers": F.sum(transfers).over(window) - transfers,
    }
    smoothed_rate = (col("other_faults") + fleet_rate * _PRIOR_TRANSFERS) / (
        col("other_transfers") + _PRIOR_TRANSFERS
    )
    expected_faults = transfers * col("rate")
    z_score = (faults - expected_faults) / sqrt(expected_faults * (1 - col("rate")))
    return (
        daily_counts.withColumns(leave_one_out_totals)
        .withColumn("rate", smoothed_rate)
        .select(*daily_counts.columns, z_score.alias("fault_score"))
    )
