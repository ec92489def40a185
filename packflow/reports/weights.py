"""Reports on pack weights for products priced by weight."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, percentile_approx, try_divide

from packflow.domain.layouts import BY_WEIGHT
from packflow.domain.schemas import MACHINE_KEY
from packflow.operators.statistics import sigma_clip
from packflow.session import materialize
from packflow.sources.production import read_txt_results
from packflow.warehouse import Warehouse

_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
# The relative rank error of each estimate is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def pack_weight_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each machine's fill weight per product to nominal and to all other machines."""
    warehouse = Warehouse.open(spark, data_dir)
    machine_totals = materialize(
        _mean_pack_weights(warehouse, "machine_no")
        .groupBy(*MACHINE_KEY, "product_code")
        .agg(F.sum("actual_qty").alias("packs"), F.sum("actual_weight").alias("weight"))
    )
    fleet_totals = (
        machine_totals.groupBy("product_code")
        .agg(F.sum("packs").alias("fleet_packs"), F.sum("weight").alias("fleet_weight"))
        .join(warehouse.table("products").filter("nominal_weight > 0"), "product_code")
    )
    packs = col("packs")
    weight = col("weight")
    nominal = col("nominal_weight")
    others_fill_ratio = try_divide(
        col("fleet_weight") - weight, (col("fleet_packs") - packs) * nominal
    )
    return machine_totals.join(fleet_totals, "product_code").select(
        *machine_totals.columns,
        (weight - packs * nominal).alias("excess_weight"),
        (weight / (packs * nominal)).alias("fill_ratio"),
        others_fill_ratio.alias("others_fill_ratio"),
    )


def approx_pack_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of per-result mean pack weight by product."""
    quantiles = percentile_approx(
        "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    by_product = _mean_pack_weights(Warehouse.open(spark, data_dir)).groupBy(
        "product_code"
    )
    return by_product.agg(
        count("*").alias("records"), quantiles.alias("quantiles")
    ).select(
        "product_code",
        "records",
        *(get("quantiles", index).alias(name) for index, name in enumerate(_QUANTILES)),
    )


def pack_weight_control_limits(
    spark: SparkSession, data_dir: str, *, sigmas: float = 3.0
) -> DataFrame:
    """Compute pack weight control limits per product after iterative sigma clipping of outliers."""
    clipped = sigma_clip(
        _mean_pack_weights(Warehouse.open(spark, data_dir)), "product_code", sigmas
    )
    mean = col("mean")
    half_width = sigmas * col("deviation")
    return clipped.select(
        "product_code",
        "records",
        "kept_records",
        col("passes").alias("rounds"),
        mean.alias("mean_weight"),
        (mean - half_width).alias("lower_limit"),
        (mean + half_width).alias("upper_limit"),
    )


def _mean_pack_weights(warehouse: Warehouse, *extra_fields: str) -> DataFrame:
    """Return results priced by weight, with each result's mean pack weight as ``value``."""
    required_fields = ("product_code", "pricing_mode", "actual_qty", "actual_weight")
    return (
        read_txt_results(warehouse, *required_fields, *extra_fields)
        .filter(
            f"pricing_mode = '{BY_WEIGHT}' and actual_qty > 0 and actual_weight > 0"
        )
        .withColumn("value", col("actual_weight") / col("actual_qty"))
    )
