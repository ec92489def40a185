"""Shortfall risk prediction for packing instructions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, floor, lit, log2

from packflow.domain import period
from packflow.domain.schemas import BATCH_KEY, DELETE, DEVICE_KEY, INSTRUCTION_KEY
from packflow.functions.measures import total
from packflow.models.effects import GroupEffects, logistic_loss, sigmoid
from packflow.operators.instructions import latest_changes
from packflow.session import materialize
from packflow.sources.production import read_txt_results
from packflow.warehouse import Warehouse

_STAGES = (
    [("size", "action_code"), ("product_code",), ("shift_no",)],
    [tuple(DEVICE_KEY)],
)
_PRIOR = 4.0


def predict_instruction_shortfall(
    spark: SparkSession, data_dir: str, *, predict_from: date | None = None
) -> DataFrame:
    """Return shortfall probability and actual outcome for instructions from ``predict_from`` on.

    The model is trained on earlier days, using quantity, whether the instruction was revised,
    product, shift and device as features. Only batches with reported results are included.
    """
    predict_from = predict_from or period.last_week_start()
    instructions = materialize(_load_outcomes(Warehouse.open(spark, data_dir)))
    is_train = col("process_date") < predict_from
    train_df = instructions.filter(is_train)
    model = GroupEffects.fit(train_df, _STAGES, logistic_loss(col("is_short")), _PRIOR)
    return model.score(instructions.filter(~is_train)).select(
        *INSTRUCTION_KEY, "is_short", sigmoid(col("score")).alias("short_probability")
    )


def _load_outcomes(warehouse: Warehouse) -> DataFrame:
    packed_totals = materialize(
        read_txt_results(
            warehouse, "shift_no", "product_code", "store_code", "actual_qty"
        )
        .groupBy(*INSTRUCTION_KEY)
        .agg(total("actual_qty").alias("packed_qty"))
    )
    return (
        latest_changes(warehouse.table("instruction_changes"), ["qty", "process_date"])
        .filter(f"action_code != {DELETE} and qty > 0 and process_date is not null")
        .join(packed_totals, INSTRUCTION_KEY, "left")
        .join(packed_totals.select(*BATCH_KEY).distinct(), BATCH_KEY)
        .select(
            *INSTRUCTION_KEY,
            "process_date",
            "action_code",
            floor(log2("qty")).alias("size"),
            (coalesce("packed_qty", lit(0)) < col("qty")).alias("is_short"),
        )
    )
