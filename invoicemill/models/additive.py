"""Additive regression models that sum one effect per categorical feature, e.g. carrier + priority.

Models are trained by backfitting: each feature in turn is fitted to the residuals of the others,
using one aggregation by its label. Effects are stored in a table, so cardinality is not limited.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    when,
    zeroifnull,
)

from invoicemill.functions.amounts import finite_or_null
from invoicemill.operators.frames import union_all
from invoicemill.schemas import DOUBLE, STRING, build_schema
from invoicemill.session import materialize_result, write_scratch_table
from invoicemill.sources import files
from invoicemill.sources.layers import read_layer, write_layer

EFFECT_SCHEMA = build_schema(feature=STRING, label=STRING, effect=DOUBLE)
MAX_SWEEPS = 30


def magnitude_bucket(amount_col: str) -> Column:
    """Bucket an amount on a log scale. Negative and non-finite amounts map to null."""
    value = finite_or_null(amount_col)
    return when(value >= 0, floor(log1p(value) * 2)).cast("string")


@dataclass(frozen=True)
class Family:
    """A GLM family: inverse link, variance function, intercept estimator and maximum step size."""

    expected: Callable[[Column], Column]
    variance: Callable[[Column], Column]
    intercept: Callable[[float, int], float]
    longest_step: float


LINEAR = Family(
    lambda x: x, lambda _: lit(1.0), lambda total, n: total / max(n, 1), math.inf
)
LOGISTIC = Family(
    expected=lambda log_odds: 1 / (1 + exp(-log_odds)),
    variance=lambda p: p * (1 - p),
    intercept=lambda positives, n: math.log((positives + 1) / (n - positives + 1)),
    longest_step=1.5,
)


@dataclass(frozen=True, eq=False)
class AdditiveModel:
    """A fitted model: an intercept and a table of `effects` keyed by feature and label."""

    intercept: float
    effects: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Mapping[str, Column],
        target: Column,
        family: Family,
        l2_penalty: float,
        tolerance: float = 0.01,
    ) -> "AdditiveModel":
        """Fit an L2-regularized model on the rows with a non-null target.

        Fitting stops when the relative drop in squared error over one sweep of all features is
        below `tolerance`. Rows with identical feature values are first aggregated into one cell.
        """
        df = df.select(*(label.alias(name) for name, label in features.items()), target)
        df = df.toDF(*features, "target").filter(isnotnull("target"))
        aggs = [F.sum("target"), F.sum(col("target") ** 2), F.count("*")]
        total, sum_squares, count = (value or 0 for value in df.agg(*aggs).first())
        intercept = float(family.intercept(total, count))
        prediction = family.expected(
            intercept + sum(col(f"of_{name}") for name in features)
        )

        def backfit() -> DataFrame:
            cells = df.groupBy(*features).agg(
                aggs[0].alias("total"), aggs[2].alias("rows")
            )
            cells = write_scratch_table(
                cells.withColumns({f"of_{x}": lit(0.0) for x in features})
            )
            error_term = F.sum(
                prediction * (col("rows") * prediction - 2 * col("total"))
            )
            effects, error = {}, math.inf
            for _ in range(MAX_SWEEPS):
                for name in features:
                    effects[name] = write_scratch_table(
                        _update_feature_effects(
                            cells, name, prediction, family, l2_penalty
                        )
                    )
                    cells = _with_effect(cells, col(name), effects[name], f"of_{name}")
                cells = write_scratch_table(cells)
                prev_error = error
                error = sum_squares + (cells.agg(error_term).first()[0] or 0)
                if (
                    error <= 1e-12 * sum_squares
                    or error >= (1 - tolerance) * prev_error
                ):
                    break
            return union_all(effects.values()).hint("rebalance")

        return cls(intercept, materialize_result(df.sparkSession, backfit))

    def predict(
        self, df: DataFrame, features: Mapping[str, Column], output_col: str
    ) -> DataFrame:
        """Add the linear predictor as `output_col`. Null and unseen labels contribute zero."""
        df = df.withColumn(output_col, lit(self.intercept))
        for name, label in features.items():
            effects = self.effects.filter(col("feature") == name)
            df = _with_effect(df, label, effects, "_part")
            df = df.withColumn(output_col, col(output_col) + col("_part")).drop("_part")
        return df

    def save(self, spark: SparkSession, folder: str) -> None:
        write_layer(self.effects, f"{folder}/effects")
        files.write_json(spark, f"{folder}/model.json", {"intercept": self.intercept})

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "AdditiveModel":
        intercept = files.read_json(spark, f"{folder}/model.json")["intercept"]
        return cls(intercept, read_layer(spark, f"{folder}/effects", EFFECT_SCHEMA))


def _update_feature_effects(
    cells: DataFrame,
    feature: str,
    prediction: Column,
    family: Family,
    l2_penalty: float,
) -> DataFrame:
    """Apply one Newton step to a feature's effects, holding all other features fixed."""
    effect = F.max(f"of_{feature}")
    max_step = lit(family.longest_step)
    gradient = F.sum(col("total") - col("rows") * prediction) - l2_penalty * effect
    step = gradient / (F.sum(col("rows") * family.variance(prediction)) + l2_penalty)
    return (
        cells.filter(isnotnull(feature))
        .groupBy(lit(feature).alias("feature"), col(feature).alias("label"))
        .agg((effect + greatest(-max_step, least(step, max_step))).alias("effect"))
    )


def _with_effect(
    df: DataFrame, label: Column, effects: DataFrame, output_col: str
) -> DataFrame:
    lookup = effects.select(
        col("label").alias("_label"), col("effect").alias("_effect")
    )
    joined = df.withColumn("_label", label).join(lookup, "_label", "left")
    return joined.withColumn(output_col, zeroifnull("_effect")).drop(
        "_label", "_effect"
    )
