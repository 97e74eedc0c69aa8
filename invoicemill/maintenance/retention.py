"""Data retention: anonymize inactive customers while preserving their sales records."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from invoicemill.functions import utc
from invoicemill.operators.skew import HotKeys
from invoicemill.schemas import CUSTOMER, INVOICE_COLUMNS
from invoicemill.sources.files import require_no_overlap
from invoicemill.sources.layers import read_layer, write_layer


def forget_lapsed(
    spark: SparkSession,
    layer: str,
    target: str,
    run_time: datetime,
    after_days: int = 730,
) -> DataFrame:
    """Copy a layer to `target`, nulling the IDs of customers inactive for over `after_days` days.

    All invoices are retained, so totals are unchanged. The removed IDs are never written to an
    intermediate table. Customers with no dated orders keep their ID, since their inactivity
    cannot be established. Returns the written layer.
    """
    require_no_overlap(spark, layer, target)
    invoices = read_layer(spark, layer)
    inactive_customers = (
        invoices.filter(isnotnull(CUSTOMER))
        .groupBy(CUSTOMER)
        .agg(F.max("date_of_invoice").alias("last_order"))
        .filter(
            col("last_order") < utc.as_timestamp(run_time - timedelta(days=after_days))
        )
        .select(CUSTOMER, lit(True).alias("has_lapsed"))
    )
    flagged = HotKeys.find(invoices, [CUSTOMER]).join(
        invoices, inactive_customers, "left"
    )
    anonymized = flagged.withColumn(CUSTOMER, when(isnull("has_lapsed"), col(CUSTOMER)))
    return write_layer(anonymized.select(*INVOICE_COLUMNS), target)
