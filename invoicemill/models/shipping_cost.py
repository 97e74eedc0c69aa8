"""Imputation of missing shipping costs, which pass validation but make invoice totals null.

The linear regression mirrors a shipping tariff, which sums charges for the carrier, lane, priority
and load. Product category and quantity serve as a proxy for the load.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, count, greatest, lit

from invoicemill.functions.amounts import finite_or_null
from invoicemill.functions.text import normalize_text
from invoicemill.models.additive import LINEAR, AdditiveModel, magnitude_bucket

# L2 regularization strength, expressed as an equivalent number of training rows.
PRIOR_STRENGTH = 1.0


def _features() -> dict[str, Column]:
    origin = normalize_text("warehouse_location")
    destination = normalize_text("country")
    category = normalize_text("category")
    quantity_bucket = magnitude_bucket("quantity")
    return {
        "carrier": normalize_text("shipment_provider"),
        "priority": col("order_priority").cast("string"),
        "origin": origin,
        "destination": destination,
        "lane": concat(origin, lit(" to "), destination),
        "goods": category,
        "units_class": quantity_bucket,
        "load": concat(category, lit(" in class "), quantity_bucket),
    }


def train(invoices_df: DataFrame) -> AdditiveModel:
    """Fit the model on the rows with a finite shipping cost."""
    return AdditiveModel.fit(
        invoices_df,
        _features(),
        finite_or_null("shipping_cost"),
        LINEAR,
        PRIOR_STRENGTH,
    )


def estimate(invoices_df: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add `estimated_cost`, which is never null or negative, to every row."""
    predictions_df = model.predict(invoices_df, _features(), "estimated_cost")
    return predictions_df.withColumn(
        "estimated_cost", greatest("estimated_cost", lit(0.0))
    )


def quality(estimates_df: DataFrame, train_df: DataFrame) -> dict[str, float | None]:
    """Compute mean absolute error on known costs for the model and a training-mean baseline."""
    cost = finite_or_null("shipping_cost")
    mean_cost = train_df.agg(avg(cost)).first()[0]
    metrics_df = estimates_df.agg(
        count(cost).alias("held_out_rows"),
        avg(F.abs(cost - col("estimated_cost"))).alias("mean_absolute_error"),
        avg(F.abs(cost - lit(mean_cost))).alias("baseline_error"),
    )
    return metrics_df.first().asDict()
