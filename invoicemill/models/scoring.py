"""Batch scoring of new invoices with saved models. `model` is a training query's output folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from invoicemill.functions import utc
from invoicemill.models import categories, churn, return_risk, shipping_cost
from invoicemill.models.additive import AdditiveModel
from invoicemill.models.segments import Segmentation, compute_customer_rfm
from invoicemill.sources.files import require_no_overlap
from invoicemill.sources.layers import read_layer, write_layer


def score_returns(
    spark: SparkSession, model: str, layer: str, output: str
) -> DataFrame:
    """Add `return_risk` to each row of a layer and write the result."""
    require_no_overlap(spark, layer, output)
    scored_df = return_risk.score(
        read_layer(spark, layer), AdditiveModel.load(spark, model)
    )
    return write_layer(scored_df, output)


def estimate_shipping(
    spark: SparkSession, model: str, layer: str, output: str
) -> DataFrame:
    """Add the shipping `estimated_cost` to each row of a layer and write the result."""
    require_no_overlap(spark, layer, output)
    estimates_df = shipping_cost.estimate(
        read_layer(spark, layer), AdditiveModel.load(spark, model)
    )
    return write_layer(estimates_df, output)


def predict_categories(
    spark: SparkSession, model: str, layer: str, output: str
) -> DataFrame:
    """Add `predicted_category` based on each row's description and write the result."""
    require_no_overlap(spark, layer, output)
    model_df = read_layer(spark, f"{model}/model", categories.MODEL_SCHEMA)
    return write_layer(categories.predict(read_layer(spark, layer), model_df), output)


def assign_segments(
    spark: SparkSession, model: str, layer: str, output: str, run_time: datetime
) -> DataFrame:
    """Assign a `segment` to each customer in a layer and write the result."""
    require_no_overlap(spark, layer, output)
    rfm_df = compute_customer_rfm(read_layer(spark, layer), run_time)
    return write_layer(Segmentation.load(spark, model).assign(rfm_df), output)


def score_churn(
    spark: SparkSession, model: str, layer: str, output: str, run_time: datetime
) -> DataFrame:
    """Score each customer's `churn_risk` as of the run date and write the result."""
    require_no_overlap(spark, layer, output)
    order_days_df = churn.aggregate_order_days(read_layer(spark, layer))
    scored_df = churn.ChurnModel.load(spark, model).score(
        order_days_df, utc.to_utc(run_time).date()
    )
    return write_layer(scored_df.drop("churned"), output)
