"""A type 2 slowly changing dimension (SCD2) tracking each customer's destination country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, lower, struct, trim, when

from invoicemill.functions.amounts import finite_sum
from invoicemill.functions.text import normalize_nfc
from invoicemill.operators.frames import union_all
from invoicemill.operators.running import (
    min_before,
    sum_before,
    with_running_aggregates,
)
from invoicemill.operators.skew import HotKeys, salted_join
from invoicemill.schemas import CUSTOMER, KEY, TOTAL
from invoicemill.session import scratch_scope
from invoicemill.sources.files import require_no_overlap
from invoicemill.sources.layers import read_layer, write_layer

_ORDER_COLUMNS = ("date_of_invoice", KEY)


def build_country_periods(invoices: DataFrame) -> DataFrame:
    """Group each customer's consecutive orders to the same country into periods numbered from 1.

    Orders are sorted by date, then invoice number. A period is valid until the next one starts,
    and returning to an earlier country starts a new period. Countries are compared after trimming,
    lowercasing and Unicode normalization. Rows missing a customer, date or country are excluded.
    """
    is_complete = (
        isnotnull(CUSTOMER) & isnotnull("date_of_invoice") & (trim("country") != "")
    )
    orders = invoices.filter(is_complete).select(
        CUSTOMER, *_ORDER_COLUMNS, TOTAL, trim("country").alias("spelling")
    )
    spellings = orders.select("spelling").distinct()
    country_lookup = spellings.withColumn("country", lower(normalize_nfc("spelling")))
    normalized = salted_join(orders, country_lookup, ["spelling"]).drop("spelling")
    return union_all(
        _build_periods(*part)
        for part in HotKeys.find(orders, [CUSTOMER]).parts(normalized)
    )


def build_country_history(
    spark: SparkSession, processed: str, history: str
) -> DataFrame:
    """Rebuild and overwrite the customer country history table from the processed layer."""
    require_no_overlap(spark, processed, history)
    with scratch_scope(spark):
        return write_layer(build_country_periods(read_layer(spark, processed)), history)


def _build_periods(orders: DataFrame, hot_keys: HotKeys) -> DataFrame:
    latest_first = [desc(name) for name in _ORDER_COLUMNS]
    next_order = min_before(struct(*_ORDER_COLUMNS, "country"))
    is_country_change = col("following.country") != col("country")
    flagged = (
        with_running_aggregates(orders, hot_keys, latest_first, following=next_order)
        .withColumn(
            "moved_at", when(is_country_change, col("following.date_of_invoice"))
        )
        .drop("following")
    )
    prior_change_count = sum_before(isnotnull("moved_at").cast("long"))
    return (
        with_running_aggregates(
            flagged, hot_keys, _ORDER_COLUMNS, earlier_moves=prior_change_count
        )
        .groupBy(CUSTOMER, (col("earlier_moves") + 1).alias("period_no"), "country")
        .agg(
            F.min("date_of_invoice").alias("valid_from"),
            F.max("moved_at").alias("valid_to"),
            F.max("moved_at").isNull().alias("is_current"),
            count("*").alias("num_orders"),
            finite_sum(TOTAL).alias("revenue"),
        )
    )
