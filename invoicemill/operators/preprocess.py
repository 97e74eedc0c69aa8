"""Parsing of raw string columns into typed invoices."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from invoicemill.functions import parsing, utc
from invoicemill.schemas import INVOICE_COLUMNS, RAW_COLUMNS, TOTAL

# Mappings from export labels to typed values.
RETURN_STATUSES = {"Returned": True, "Not Returned": False}
ORDER_PRIORITIES = {"Low": 1, "Medium": 2, "High": 3}
UNKNOWN_PRIORITY = -1

# Parsers for the raw columns with a non-string target type.
PARSERS = {
    "quantity": parsing.parse_int,
    "invoicedate": parsing.parse_timestamp,
    "unitprice": parsing.parse_float,
    "discount": parsing.parse_float,
    "shippingcost": parsing.parse_float,
    "returnstatus": partial(parsing.parse_label, meanings=RETURN_STATUSES),
    "orderpriority": partial(parsing.parse_label, meanings=ORDER_PRIORITIES),
}


def parse_column(raw_column: str) -> Column:
    """Parse a raw column to its target type. Empty or unparseable values become null."""
    return PARSERS.get(raw_column, parsing.parse_text)(col(raw_column))


def invoice_total() -> Column:
    """Compute price x quantity x discount + shipping from the raw strings at full precision.

    The published totals multiply by the discount instead of subtracting it. The
    `net_sales_restatement` report shows the resulting difference from net sales.
    """
    price, quantity, discount, shipping = (
        parsing.parse_double(col(name))
        for name in ("unitprice", "quantity", "discount", "shippingcost")
    )
    return price * quantity * discount + shipping


def parse_invoices(
    raw_df: DataFrame, *passthrough_cols: str, run_time: utc.TimestampLike | None = None
) -> DataFrame:
    """Parse each raw row (batch or streaming) into a typed invoice, followed by `passthrough_cols`.

    Time-only values take their date from `run_time`, which defaults to today.
    """
    columns = {
        name: parse_column(source) for name, source in zip(INVOICE_COLUMNS, RAW_COLUMNS)
    }
    columns["date_of_invoice"] = parsing.parse_timestamp(col("invoicedate"), run_time)
    columns["order_priority"] = coalesce(
        columns["order_priority"], lit(UNKNOWN_PRIORITY)
    )
    columns[TOTAL] = invoice_total()
    return raw_df.select(*columns.values(), *passthrough_cols).toDF(
        *columns, *passthrough_cols
    )
