"""Demand forecasting: the number of packs the host will request per product."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, date_diff, explode, lit, sequence

from packflow.domain import period
from packflow.operators.instructions import current_instructions
from packflow.session import materialize
from packflow.warehouse import Warehouse

_HALF_LIFE_DAYS = 28


def forecast_product_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    predict_from: date | None = None,
    days: int = 7,
) -> DataFrame:
    """Forecast each product's daily instructed quantity, starting at ``predict_from``.

    Daily demand per product is noisy, but fleet-wide weekly seasonality is stable. The forecast is
    therefore the fleet's mean demand for the weekday times the product's share, both estimated from
    earlier days with exponentially decaying weights. Actual demand is included for comparison.
    """
    predict_from = predict_from or period.last_week_start()
    changes = Warehouse.open(spark, data_dir).table("instruction_changes")
    demand = materialize(
        current_instructions(changes, ["qty", "process_date"])
        .filter("qty > 0 and process_date is not null")
        .groupBy("product_code", "process_date")
        .agg(F.sum("qty").alias("actual_qty"))
    )
    train_df = demand.filter(col("process_date") < predict_from)
    age_days = date_diff(lit(predict_from), "process_date")
    # Round weights up to integers so that sums are exact and no day has zero weight.
    weight = ceil(1000 * F.pow(0.5, age_days / _HALF_LIFE_DAYS))
    weighted_sum = F.sum(weight * col("actual_qty"))
    weekday = F.weekday("process_date").alias("weekday")

    daily_totals = train_df.groupBy("process_date").agg(
        F.sum("actual_qty").alias("actual_qty")
    )
    weekday_means = daily_totals.groupBy(weekday).agg(
        (weighted_sum / F.sum(weight)).alias("level")
    )
    horizon = sequence(lit(predict_from), lit(predict_from + timedelta(days=days - 1)))
    product_shares = (
        train_df.groupBy("product_code")
        .agg(weighted_sum.alias("volume"))
        .withColumn("share", col("volume") / train_df.agg(weighted_sum).scalar())
        .withColumn("process_date", explode(horizon))
    )
    return (
        product_shares.select("*", weekday)
        .join(weekday_means, "weekday", "left")
        .join(demand, ["product_code", "process_date"], "left")
        .withColumn("forecast_qty", col("share") * col("level"))
        .select("product_code", "process_date", "actual_qty", "forecast_qty")
        .fillna(0)
    )
