"""Churn prediction: logistic regression on whether a customer places no order within a horizon.

Current outcomes are not yet known, so the training cutoff is moved back by one horizon: features
are computed as of that cutoff, and labels come from the orders placed since.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    isnotnull,
    lit,
    log,
    log1p,
    unix_micros,
    var_pop,
    when,
)

from invoicemill.functions import utc
from invoicemill.models.metrics import area_under_roc
from invoicemill.models.storage import JsonModel
from invoicemill.schemas import CUSTOMER
from invoicemill.session import checkpoint, run_concurrently

PENALTY = 1e-3
# Added to each customer's active span so that the order rate is defined even for a single order.
PRIOR_SPAN_DAYS = 30


def aggregate_order_days(invoices: DataFrame) -> DataFrame:
    """Return one row per customer and UTC `day`, with its `orders` count and `last_order` time."""
    return (
        invoices.filter(isnotnull(CUSTOMER) & isnotnull("date_of_invoice"))
        .groupBy(CUSTOMER, utc.day("date_of_invoice").alias("day"))
        .agg(count("*").alias("orders"), F.max("date_of_invoice").alias("last_order"))
    )


def build_customer_histories(
    order_days: DataFrame, start: date, horizon_days: int
) -> DataFrame:
    """Summarize `aggregate_order_days` output before `start` for each customer seen by then.

    Only the `churned` label uses later data: it marks no orders in the `horizon_days` from `start`.
    """
    days_ago = datediff(lit(start), "day")
    is_past = days_ago > 0
    return (
        order_days.groupBy(CUSTOMER)
        .agg(
            F.max(when(is_past, col("last_order"))).alias("last_order"),
            F.sum(when(is_past, col("orders"))).alias("num_orders"),
            count_if(is_past).alias("order_days"),
            count_if(days_ago.between(1, horizon_days)).alias("recent_order_days"),
            F.min(when(is_past, days_ago)).alias("silent_days"),
            F.max(days_ago).alias("known_days"),
            (~bool_or(days_ago.between(1 - horizon_days, 0))).alias("churned"),
        )
        .filter(col("order_days") > 0)
    )


def _build_features(horizon_days: int) -> list[Column]:
    frequency = col("order_days")
    recency = col("silent_days")
    tenure = col("known_days")
    missed_order_days = recency * frequency / (tenure - recency + PRIOR_SPAN_DAYS)
    return [
        log(frequency),
        (frequency == 1).cast("double"),
        log1p("recent_order_days"),
        log1p(recency / horizon_days),
        log1p(tenure / horizon_days),
        log1p(missed_order_days),
    ]


@dataclass(frozen=True)
class ChurnModel(JsonModel):
    """A linear model of the log-odds that a customer places no order within `horizon_days`."""

    horizon_days: int
    intercept: float
    weights: list[float]

    @classmethod
    def fit(cls, order_days: DataFrame, start: date, horizon_days: int) -> "ChurnModel":
        """Fit on `aggregate_order_days` output before `start`, ignoring later rows.

        If no customer's tenure exceeds one horizon, there is no training data and all risks are 0.5.
        """
        if horizon_days < 1:
            raise ValueError("the horizon must be one day or more")
        features = _build_features(horizon_days)
        labelled = build_customer_histories(
            order_days, start - timedelta(horizon_days), horizon_days
        ).select(
            array(*features).alias("features"),
            col("churned").cast("long").alias("label"),
        )
        # One synthetic example per class keeps the odds finite when all real labels are the same.
        synthetic = order_days.sparkSession.range(0, 2, 1, 1).select(
            lit([0.0] * len(features)), "id"
        )
        training = labelled.union(synthetic).withColumn(
            "features", array_to_vector("features")
        )
        model = LogisticRegression(regParam=PENALTY, tol=1e-9).fit(checkpoint(training))
        return cls(horizon_days, model.intercept, model.coefficients.toArray().tolist())

    def score(self, order_days: DataFrame, start: date) -> DataFrame:
        """Return customer histories as of `start`, with the `churn_risk` for the next horizon."""
        terms = (
            value * w
            for value, w in zip(_build_features(self.horizon_days), self.weights)
        )
        risk = 1 / (1 + exp(-sum(terms, lit(self.intercept))))
        return build_customer_histories(
            order_days, start, self.horizon_days
        ).withColumn("churn_risk", risk)


def quality(scored: DataFrame) -> dict[str, float | None]:
    """Evaluate `churn_risk` against the `churned` label, alongside two baselines.

    One baseline ranks customers by `last_order`; the other always predicts the actual churn rate.
    """
    churned = col("churned").cast("double")
    risk = col("churn_risk")
    summary = scored.agg(
        count("*").alias("customers"),
        avg(churned).alias("churn_rate"),
        avg(risk).alias("mean_risk"),
        avg((risk - churned) ** 2).alias("squared_error"),
        var_pop(churned).alias("baseline_squared_error"),
    )
    metrics, auc, baseline_auc = run_concurrently(
        scored.sparkSession,
        [
            summary.first,
            lambda: area_under_roc(scored, risk, "churned"),
            lambda: area_under_roc(scored, -unix_micros("last_order"), "churned"),
        ],
    )
    return metrics.asDict() | {
        "area_under_roc": auc,
        "baseline_area_under_roc": baseline_auc,
    }
