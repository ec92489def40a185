"""Labelling duration prediction for production line planning."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, greatest, least, lit, log

from packflow.domain import period
from packflow.domain.schemas import MACHINE_KEY
from packflow.models.effects import GroupEffects, squared_loss
from packflow.session import materialize
from packflow.sources.production import read_txt_results
from packflow.warehouse import Warehouse

# Durations have one-second resolution, so runs with fewer packs than this give noisy pace estimates.
_MIN_PACKS = 10
_HALF_TICK = 0.5
_STAGES = (
    [("pricing_mode", "size")],
    [("product_code",)],
    [tuple(MACHINE_KEY)],
    [("product_code",), ("shift_no",)],
)


def predict_labelling_seconds(
    spark: SparkSession, data_dir: str, *, predict_from: date | None = None
) -> DataFrame:
    """Return the predicted and actual duration of each result on or after ``predict_from``.

    Time per pack is fitted on earlier days as a multiplicative model with factors for run size,
    product, machine and shift. Fitting on the log scale limits the influence of outliers.
    """
    predict_from = predict_from or period.last_week_start()
    columns = (
        "process_date",
        "shift_no",
        "product_code",
        "pricing_mode",
        "actual_qty",
        "seconds",
    )
    pack_count = col("actual_qty")
    results = materialize(
        read_txt_results(Warehouse.open(spark, data_dir), "machine_no", *columns)
        .filter("actual_qty > 0 and seconds is not null")
        .select("pull_id", "line_no", *MACHINE_KEY, *columns)
        .withColumn("size", least(pack_count, lit(_MIN_PACKS)))
    )
    log_pace = log((col("seconds") + _HALF_TICK) / pack_count)
    is_train = col("process_date") < predict_from
    loss = squared_loss(log_pace, weight=col("size"))
    model = GroupEffects.fit(results.filter(is_train), _STAGES, loss, prior=_MIN_PACKS)
    predicted_seconds = greatest(pack_count * exp("score") - _HALF_TICK, lit(0.0))
    return model.score(results.filter(~is_train)).select(
        "pull_id",
        "line_no",
        col("seconds").alias("actual_seconds"),
        predicted_seconds.alias("predicted_seconds"),
    )
