"""Entry points for running sketch and sampling queries on a dataset."""

from pyspark.sql import DataFrame, SparkSession

from invoicemill.session import new_work_path
from invoicemill.sketches.distinct_counts import build_monthly_sketches, roll_up
from invoicemill.sketches.frequent_keys import find_frequent_keys
from invoicemill.sketches.key_filter import probe_bloom_filter, write_bloom_filter
from invoicemill.sketches.order_values import order_value_quantiles
from invoicemill.sketches.sampling import stratified_sample
from invoicemill.sources.datasets import (
    BRONZE,
    PREPROCESSED,
    PROCESSED,
    Dataset,
    read_table,
)
from invoicemill.sources.layers import write_layer


def approx_distinct_customers(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Estimate distinct customers and products by month, year and overall from stored sketches."""
    sketches = build_monthly_sketches(read_table(spark, dataset, PROCESSED))
    return roll_up(write_layer(sketches, new_work_path(spark, "monthly_summaries")))


def approx_order_value_quantiles(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Estimate the quartiles and upper percentiles of order value per category."""
    return order_value_quantiles(read_table(spark, dataset, PROCESSED))


def approx_frequent_keys(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Find invoice numbers, products and customers that occur in at least 0.2% of raw rows."""
    return find_frequent_keys(read_table(spark, dataset, BRONZE))


def approx_published_key_screen(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return each preprocessed invoice number and whether it might already be published."""
    filter_path = new_work_path(spark, "published_keys")
    write_bloom_filter(read_table(spark, dataset, PROCESSED), filter_path)
    return probe_bloom_filter(read_table(spark, dataset, PREPROCESSED), filter_path)


def audit_sample(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return a weighted stratified sample of validated invoices, oversampling small categories."""
    return stratified_sample(read_table(spark, dataset, PROCESSED))
