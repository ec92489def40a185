"""An additive model with one effect per group, for high-cardinality categorical features.

The number of products, machines and stores grows with the fleet, so effects are stored in tables
instead of a weight vector. Each stage takes one regularised Newton step for its groups in a single
aggregation. Sums use exact decimals, so the fit does not depend on how rows are partitioned.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, exp, explode, lit, xxhash64

from packflow.session import scratch_table

Feature = tuple[str, ...]
Loss = Callable[[Column], tuple[Column, Column]]

_DECIMAL_TYPE = "decimal(18, 6)"


def squared_loss(target: Column, weight: Column) -> Loss:
    """Return a function computing the negative gradient and Hessian of weighted squared loss."""
    return lambda score: (weight * (target - score), weight)


def logistic_loss(label: Column) -> Loss:
    """Return a function computing the negative gradient and Hessian of binary log loss."""

    def compute_derivatives(score: Column) -> tuple[Column, Column]:
        probability = sigmoid(score)
        return label.cast("double") - probability, probability * (1 - probability)

    return compute_derivatives


def sigmoid(score: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-score))


@dataclass(frozen=True)
class GroupEffects:
    """An additive model: an intercept plus each stage's features and per-group effects table."""

    intercept: float = 0.0
    stages: tuple[tuple[Sequence[Feature], DataFrame], ...] = ()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        stages: Sequence[Sequence[Feature]],
        loss: Loss,
        prior: float,
    ) -> "GroupEffects":
        """Fit the stages sequentially. Features in the same stage should be nearly independent.

        ``prior`` is the L2 regularisation strength, which shrinks small groups' effects towards
        zero. ``df`` is scanned once per stage, so it should be materialised.
        """
        neg_gradient, hessian = (
            F.sum(term.cast(_DECIMAL_TYPE)) for term in loss(col("score"))
        )
        newton_step = neg_gradient.cast("double") / (hessian.cast("double") + prior)
        model = cls(intercept=cls().score(df).agg(newton_step).first()[0] or 0.0)
        for features in stages:
            group_keys = explode(array(*map(_group, features)))
            scored_df = model.score(df).withColumn("group", group_keys)
            effects = scratch_table(
                scored_df.groupBy("group").agg(newton_step.alias("effect"))
            )
            model = cls(model.intercept, (*model.stages, (features, effects)))
        return model

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the intercept plus each row's effects. Unseen groups contribute zero."""
        df = df.withColumn("score", lit(self.intercept))
        updated_score = col("score") + coalesce("effect", lit(0.0))
        for features, effects in self.stages:
            for feature in features:
                df = df.withColumn("group", _group(feature)).join(
                    effects, "group", "left"
                )
                df = df.withColumn("score", updated_score).drop("group", "effect")
        return df


def _group(feature: Feature) -> Column:
    return xxhash64(lit(",".join(feature)), *feature)
