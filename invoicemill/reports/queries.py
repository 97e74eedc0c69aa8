"""Entry points that run the sales reports on a dataset's validated invoices."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from invoicemill.reports import countries, customers, products, sales
from invoicemill.session import new_work_path
from invoicemill.sources.datasets import (
    AS_OF,
    PROCESSED,
    Dataset,
    read_table,
    table_path,
)
from invoicemill.sources.layers import write_layer


def sales_cube(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Write and return the gold sales cube by year, category, country and channel."""
    cube = sales.cube(read_table(spark, dataset, PROCESSED))
    return write_layer(cube, new_work_path(spark, "sales_cube"))


def monthly_sales_growth(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return month-over-month and year-over-year sales ratios per category."""
    return sales.monthly_growth(read_table(spark, dataset, PROCESSED))


def sales_bridge_by_category(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Split each category's yearly sales change into volume, price, new and lost product effects."""
    return sales.sales_bridge(read_table(spark, dataset, PROCESSED))


def net_sales_restatement(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return monthly sales net of discounts, alongside the stored totals."""
    return sales.net_sales(read_table(spark, dataset, PROCESSED))


def discount_response_by_category(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return the regression slope of order quantity on discount per category."""
    return sales.discount_response(read_table(spark, dataset, PROCESSED))


def shipping_cost_by_route(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return shipping cost statistics per carrier, warehouse, destination and priority."""
    return sales.route_costs(read_table(spark, dataset, PROCESSED))


def product_dimension(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Write and return the product dimension, with one master record per product."""
    records = products.build_product_master(read_table(spark, dataset, PROCESSED))
    return write_layer(records, new_work_path(spark, "product_dimension"))


def top_products_per_category(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return the ten best-selling products in each category."""
    return products.best_sellers(read_table(spark, dataset, PROCESSED))


def product_abc_classes(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Classify products as A, B or C by cumulative share of sales."""
    return products.abc_classes(read_table(spark, dataset, PROCESSED))


def price_index_by_category(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return each category's monthly price index, based on products sold in consecutive months."""
    return products.price_index(read_table(spark, dataset, PROCESSED))


def sku_alias_groups(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Group the SKUs of relisted products by shared descriptions."""
    return products.find_alias_groups(read_table(spark, dataset, PROCESSED))


def customer_rfm_scores(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and revenue."""
    return customers.rfm_scores(read_table(spark, dataset, PROCESSED))


def cohort_retention(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return monthly retention and revenue for cohorts defined by first order month."""
    return customers.compute_retention(read_table(spark, dataset, PROCESSED))


def overdue_customers(
    spark: SparkSession, dataset: Dataset, run_time: datetime = AS_OF
) -> DataFrame:
    """Return regular customers inactive for more than three times their mean order gap."""
    return customers.find_overdue_customers(
        read_table(spark, dataset, PROCESSED), run_time
    )


def rolling_active_customers(
    spark: SparkSession, dataset: Dataset, run_time: datetime = AS_OF
) -> DataFrame:
    """Return exact daily active customer counts over rolling 1-, 7- and 30-day windows."""
    return customers.count_active_customers(
        read_table(spark, dataset, PROCESSED), run_time
    )


def customer_country_history(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Write and return the SCD2 history of each customer's destination country."""
    history_path = new_work_path(spark, "country_history")
    return countries.build_country_history(
        spark, table_path(dataset, PROCESSED), history_path
    )
