"""Return risk prediction using logistic regression.

The model is trained on unvalidated rows, since validation removes nearly all returns. Quantity
and total are excluded to avoid target leakage: their sign identifies credit notes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, floor, weekday, when

from invoicemill.functions import utc
from invoicemill.functions.text import normalize_text
from invoicemill.models.additive import LOGISTIC, AdditiveModel, magnitude_bucket
from invoicemill.models.metrics import area_under_roc

# L2 penalty on the effects, equivalent to about 50 rows at a 10% return rate.
PRIOR_STRENGTH = 5.0


def _features() -> dict[str, Column]:
    discount = col("percentage_discount")
    return {
        "category": normalize_text("category"),
        "channel": normalize_text("slaes_channel"),
        "carrier": normalize_text("shipment_provider"),
        "discount_tenths": when(discount.between(0, 1), floor(discount * 10)).cast(
            "string"
        ),
        "price_class": magnitude_bucket("unity_price"),
        "eighth_of_day": floor(utc.hour("date_of_invoice") / 3).cast("string"),
        "weekend": (weekday(utc.day("date_of_invoice")) >= 5).cast("string"),
    }


def train(invoices: DataFrame) -> AdditiveModel:
    """Fit the log-odds of a return on the rows with a non-null `is_returned`."""
    is_returned = col("is_returned").cast("double")
    return AdditiveModel.fit(
        invoices, _features(), is_returned, LOGISTIC, PRIOR_STRENGTH
    )


def score(invoices: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add the predicted return probability as `return_risk`."""
    log_odds = model.predict(invoices, _features(), "return_risk")
    return log_odds.withColumn("return_risk", LOGISTIC.expected(col("return_risk")))


def quality(scored: DataFrame) -> dict[str, float | None]:
    """Compute ROC AUC, mean predicted risk and actual return rate for labelled, scored rows."""
    metrics = scored.agg(
        count("*").alias("scored_rows"),
        avg("return_risk").alias("mean_risk"),
        avg(col("is_returned").cast("double")).alias("return_rate"),
    ).first()
    auc = area_under_roc(scored, "return_risk", "is_returned")
    return metrics.asDict() | {"area_under_roc": auc}
