"""Queries that train models on a dataset's earlier invoices and evaluate them on later ones.

Model artifacts and `quality.json` are written to `folder`, which defaults to a new work folder.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, trim, when

from invoicemill.functions import utc
from invoicemill.functions.amounts import finite_or_null
from invoicemill.functions.text import normalize_text
from invoicemill.models import (
    categories,
    churn,
    forecast,
    recommendations,
    return_risk,
    shipping_cost,
)
from invoicemill.models.anomalies import score_anomalies
from invoicemill.models.baskets import find_frequent_itemsets
from invoicemill.models.segments import Segmentation, compute_customer_rfm
from invoicemill.models.storage import report_metrics
from invoicemill.schemas import CUSTOMER, KEY
from invoicemill.session import checkpoint, run_concurrently, new_work_path
from invoicemill.sources.datasets import (
    AS_OF,
    PREPROCESSED,
    PROCESSED,
    Dataset,
    read_table,
)
from invoicemill.sources.layers import write_layer

HOLD_OUT_FROM = datetime(2025, 7, 1, tzinfo=UTC)


def _is_on_or_after(cutoff: datetime) -> Column:
    return col("date_of_invoice") >= utc.as_timestamp(cutoff)


def _split_train_holdout(
    invoices: DataFrame, target: Column, hold_out_from: datetime
) -> list[DataFrame]:
    """Split invoices into training rows and rows whose target is held out or null."""
    is_training = target.isNotNull() & ~_is_on_or_after(hold_out_from).eqNullSafe(True)
    return [invoices.filter(is_training), invoices.filter(~is_training)]


def return_risk_model(
    spark: SparkSession,
    dataset: Dataset,
    hold_out_from: datetime = HOLD_OUT_FROM,
    run_time: datetime = AS_OF,
    folder: str | None = None,
) -> DataFrame:
    """Train the return risk model on rows before `hold_out_from` and score the holdout rows."""
    folder = folder or new_work_path(spark, "return_risk")
    labelled = read_table(spark, dataset, PREPROCESSED).filter(isnotnull("is_returned"))
    is_holdout = _is_on_or_after(hold_out_from)
    model = return_risk.train(labelled.filter(~is_holdout))
    model.save(spark, folder)
    holdout = labelled.filter(
        is_holdout & (col("date_of_invoice") <= utc.as_timestamp(run_time))
    )
    columns = [KEY, "date_of_invoice", "is_returned", "return_risk"]
    scored = write_layer(
        return_risk.score(holdout, model).select(columns), f"{folder}/scores"
    )
    report_metrics(spark, folder, return_risk.quality(scored))
    return scored


def impute_shipping_cost(
    spark: SparkSession,
    dataset: Dataset,
    hold_out_from: datetime = HOLD_OUT_FROM,
    folder: str | None = None,
) -> DataFrame:
    """Estimate missing shipping costs, plus held-out ones for evaluation."""
    folder = folder or new_work_path(spark, "shipping_cost")
    cost = finite_or_null("shipping_cost")
    training, to_predict = _split_train_holdout(
        read_table(spark, dataset, PROCESSED), cost, hold_out_from
    )
    model = shipping_cost.train(training)
    model.save(spark, folder)
    row_kind = when(cost.isNull(), "missing").otherwise("held_out").alias("row_kind")
    columns = [KEY, row_kind, "shipping_cost", "estimated_cost"]
    estimates = write_layer(
        shipping_cost.estimate(to_predict, model).select(columns), f"{folder}/estimates"
    )
    report_metrics(spark, folder, shipping_cost.quality(estimates, training))
    return estimates


def impute_category(
    spark: SparkSession,
    dataset: Dataset,
    hold_out_from: datetime = HOLD_OUT_FROM,
    folder: str | None = None,
) -> DataFrame:
    """Predict missing and held-out categories for invoices that have a product description."""
    folder = folder or new_work_path(spark, "categories")
    with_description = read_table(spark, dataset, PROCESSED).filter(
        trim("product_description") != ""
    )
    known_category = normalize_text("category")
    training, to_predict = _split_train_holdout(
        with_description, known_category, hold_out_from
    )
    model = write_layer(categories.train(training), f"{folder}/model")
    predictions = checkpoint(
        categories.predict(to_predict, model).select(
            KEY, "category", "predicted_category"
        )
    )
    report_metrics(spark, folder, categories.evaluate_predictions(predictions))
    return predictions.select(
        KEY, known_category.alias("known_category"), "predicted_category"
    )


def customer_segments(
    spark: SparkSession,
    dataset: Dataset,
    run_time: datetime = AS_OF,
    folder: str | None = None,
) -> DataFrame:
    """Compute each customer's recency, frequency and revenue, and assign one of five segments."""
    folder = folder or new_work_path(spark, "segments")
    customers = checkpoint(
        compute_customer_rfm(read_table(spark, dataset, PROCESSED), run_time)
    )
    segmentation = Segmentation.fit(customers)
    segmentation.save(spark, folder)
    return segmentation.assign(customers)


def customer_churn_model(
    spark: SparkSession,
    dataset: Dataset,
    start: date = date(2025, 7, 1),
    end: date = date(2025, 12, 31),
    folder: str | None = None,
) -> DataFrame:
    """Return each customer's churn risk and actual outcome for the period `start` to `end`."""
    folder = folder or new_work_path(spark, "churn")
    order_days = checkpoint(
        churn.aggregate_order_days(read_table(spark, dataset, PROCESSED))
    )
    model = churn.ChurnModel.fit(order_days, start, horizon_days=(end - start).days + 1)
    model.save(spark, folder)
    columns = [CUSTOMER, "last_order", "num_orders", "churned", "churn_risk"]
    scored = write_layer(
        model.score(order_days, start).select(columns), f"{folder}/scores"
    )
    report_metrics(spark, folder, churn.quality(scored))
    return scored


def daily_order_forecast(
    spark: SparkSession,
    dataset: Dataset,
    start: date = date(2025, 10, 1),
    end: date = date(2025, 12, 31),
    folder: str | None = None,
) -> DataFrame:
    """Return forecast and actual orders per category for each day from `start` to `end`."""
    folder = folder or new_work_path(spark, "forecast")
    daily_orders = checkpoint(
        forecast.count_daily_orders(read_table(spark, dataset, PROCESSED))
    )
    forecasts = write_layer(
        forecast.forecast_daily_orders(daily_orders, start, end), f"{folder}/forecast"
    )
    report_metrics(spark, folder, forecast.evaluate(forecasts))
    return forecasts.drop("baseline_orders")


def product_recommendations(
    spark: SparkSession,
    dataset: Dataset,
    hold_out_from: datetime = HOLD_OUT_FROM,
    folder: str | None = None,
) -> DataFrame:
    """Recommend ten products per customer, excluding those they have already purchased."""
    folder = folder or new_work_path(spark, "recommendations")
    invoices = read_table(spark, dataset, PROCESSED)
    is_holdout = _is_on_or_after(hold_out_from)
    holdout = invoices.filter(is_holdout)
    purchases = checkpoint(
        recommendations.aggregate_purchases(invoices.filter(~is_holdout))
    )
    recommended, baseline_hits = run_concurrently(
        spark,
        [
            lambda: write_layer(
                recommendations.recommend(purchases, hold_out_from),
                f"{folder}/recommendations",
            ),
            lambda: recommendations.count_baseline_hits(purchases, holdout),
        ],
    )
    hits = recommendations.count_hits(recommended, holdout)
    report_metrics(spark, folder, {"hits": hits, "baseline_hits": baseline_hits})
    return recommended


def frequent_product_sets(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Find sets of two to four products that are frequently bought together."""
    return find_frequent_itemsets(read_table(spark, dataset, PREPROCESSED))


def invoice_anomaly_scores(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Rank all validated invoices by anomaly score."""
    return score_anomalies(read_table(spark, dataset, PROCESSED))
