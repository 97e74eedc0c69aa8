"""Billing audits: detect duplicate billings and match credit notes to sales."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, struct, unix_micros, when

from invoicemill.functions import utc
from invoicemill.operators.running import max_before, with_running_aggregates
from invoicemill.schemas import KEY


def find_duplicate_billings(invoices: DataFrame, within_minutes: int = 10) -> DataFrame:
    """Find invoices with the same customer, product, quantity and price as one shortly before."""
    keys = ["fkid_customer", "product_sku", "quantity", "unity_price"]
    order = ["date_of_invoice", KEY]
    non_null = invoices.select(*keys, *order)
    for name in non_null.columns:
        non_null = non_null.filter(isnotnull(name))
    gap_micros = unix_micros("date_of_invoice") - unix_micros(
        "previous.date_of_invoice"
    )
    return (
        with_running_aggregates(
            non_null, keys, order, previous=max_before(struct(*order))
        )
        .filter(gap_micros <= within_minutes * utc.MICROS_PER_MINUTE)
        .select(
            KEY,
            "fkid_customer",
            "product_sku",
            "date_of_invoice",
            col(f"previous.{KEY}").alias("previous_invoice"),
            col("previous.date_of_invoice").alias("previous_date"),
        )
    )


def match_credit_notes(invoices: DataFrame) -> DataFrame:
    """Match each credit note to the latest sale as of its date, by customer and product.

    The as-of join is a running aggregate over sales and credit notes in time order, which avoids
    joining each credit note to every candidate sale.
    """
    keys = ["fkid_customer", "product_sku"]
    is_returned = col("is_returned")
    quantity = col("quantity")
    is_credit_note = is_returned & (quantity < 0)
    is_sale = ~is_returned & (quantity > 0)
    for name in (KEY, *keys, "date_of_invoice"):
        is_sale &= isnotnull(name)
    note_columns = [KEY, *keys, "date_of_invoice", "quantity"]
    timeline = with_running_aggregates(
        invoices.filter(is_credit_note | is_sale).select(*note_columns, "is_returned"),
        keys,
        order=["date_of_invoice", "is_returned"],
        sale=max_before(when(~is_returned, struct("date_of_invoice", KEY))),
    )
    return timeline.filter(is_returned).select(
        *note_columns,
        col(f"sale.{KEY}").alias("sale_invoice"),
        col("sale.date_of_invoice").alias("sold_at"),
    )
