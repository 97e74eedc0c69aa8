"""Daily restatements of previously reported monthly totals after corrections."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lead, lit, max_by, struct

from invoicemill.functions import utc
from invoicemill.functions.amounts import finite_or_null, sum_or_zero
from invoicemill.operators.corrections import (
    to_log_entries,
    get_valid_entries,
    sequence_key,
)
from invoicemill.operators.gold import MONTH_KEYS
from invoicemill.schemas import KEY, TOTAL
from invoicemill.session import write_scratch_table


def compute_restated_sales(
    invoices: DataFrame, log: DataFrame, run_time: datetime
) -> DataFrame:
    """Return each month's orders and sales as first reported and after each day it was corrected.

    The initial report has a null `changed_on`. Each invoice version is added on its effective date
    and retracted on the date it is superseded. Only the last entry per invoice and day is used, so
    both windows are bounded by the number of days, however often an invoice is corrected.
    """
    state = struct("is_deleted", "date_of_invoice", TOTAL)
    changed_on = utc.day("changed_at").alias("changed_on")
    originals = to_log_entries(invoices).select(KEY, changed_on, state.alias("state"))
    corrected = write_scratch_table(
        get_valid_entries(log, run_time)
        .groupBy(KEY, changed_on)
        .agg(max_by(state, sequence_key()).alias("state"))
    )
    next_change = lead("changed_on").over(Window.partitionBy(KEY).orderBy("changed_on"))
    superseded = (
        originals.join(corrected, KEY, "left_semi")
        .union(corrected)
        .withColumn("changed_on", next_change)
        .filter(isnotnull("changed_on"))
    )
    deltas = _compute_signed_deltas(originals.union(corrected), 1).union(
        _compute_signed_deltas(superseded, -1)
    )

    def running_total(delta_col: str) -> Column:
        return F.sum(delta_col).over(
            Window.partitionBy(*MONTH_KEYS).orderBy("changed_on")
        )

    return (
        deltas.groupBy(*MONTH_KEYS, "changed_on")
        .agg(
            F.sum("orders").alias("orders_change"),
            sum_or_zero("sales").alias("sales_change"),
        )
        .withColumn("num_orders", running_total("orders_change"))
        .withColumn("monthly_sales", running_total("sales_change"))
    )


def _compute_signed_deltas(versions: DataFrame, sign: int) -> DataFrame:
    non_deleted = versions.select("changed_on", "state.*").filter(~col("is_deleted"))
    amounts = {"orders": lit(sign), "sales": finite_or_null(TOTAL) * sign}
    return non_deleted.withColumns(utc.year_and_month("date_of_invoice") | amounts)
