"""Invoice-level validation, which accepts resent and multi-line invoices."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnotnull, isnull, lit, when

from invoicemill.functions.groups import has_multiple_values
from invoicemill.operators.rules import MISSING_KEY, has_invalid_value
from invoicemill.operators.skew import salted_join
from invoicemill.operators.validation import flag_duplicates
from invoicemill.plans.validate import quarantine_rule
from invoicemill.schemas import KEY, TOTAL
from invoicemill.session import checkpoint, run_concurrently
from invoicemill.sources.layers import read_layer
from invoicemill.sources.quarantine import Quarantine

REJECTED_INVOICE = "refused_invoice"
INVALID_LINE = "faulty_line"


def summarize_and_check_invoices(lines: DataFrame, run_time: datetime) -> DataFrame:
    """Deduplicate lines and total them per invoice, with a rejection reason or null in `refusal`."""
    rejection_reason = (
        when(bool_or(has_invalid_value(run_time)), INVALID_LINE)
        .when(has_multiple_values("fkid_customer"), "several_customers")
        .when(has_multiple_values("date_of_invoice"), "several_dates")
    )
    return (
        lines.filter(isnotnull(KEY))
        .distinct()
        .groupBy(KEY)
        .agg(
            F.min("fkid_customer").alias("fkid_customer"),
            F.min("date_of_invoice").alias("date_of_invoice"),
            count("*").alias("line_count"),
            F.sum("quantity").alias("total_quantity"),
            F.sum(TOTAL).alias("invoice_total"),
            rejection_reason.alias("refusal"),
        )
    )


def validate_whole_invoices(
    spark: SparkSession, preprocessed: str, quarantine: str, run_time: datetime
) -> DataFrame:
    """Return totals for invoices whose lines are all valid and share one customer and date.

    Rows of all other invoices are quarantined with the reason in `refusal`. Rows without an invoice
    number are also quarantined. Most invoices have a single row and skip the aggregation.
    """
    lines = read_layer(spark, preprocessed)
    flagged = flag_duplicates(lines).filter(isnotnull(KEY))
    single_row = flagged.filter(isnull("is_repeated")).drop("is_repeated")
    multi_row = checkpoint(flagged.filter("is_repeated").drop("is_repeated"))
    summaries = checkpoint(summarize_and_check_invoices(multi_row, run_time))

    def quarantine_rejected() -> None:
        rejection_reasons = summaries.filter(isnotnull("refusal")).select(
            KEY, "refusal"
        )
        invalid = single_row.filter(has_invalid_value(run_time)).withColumn(
            "refusal", lit(INVALID_LINE)
        )
        rejected = salted_join(multi_row, rejection_reasons, [KEY]).unionByName(invalid)
        store.replace_set(rejected, run_time, REJECTED_INVOICE)

    store = Quarantine(spark, quarantine)
    run_concurrently(
        spark,
        [
            quarantine_rejected,
            lambda: quarantine_rule(lines, store, run_time, MISSING_KEY),
        ],
    )
    accepted = single_row.filter(~has_invalid_value(run_time)).select(
        KEY,
        "fkid_customer",
        "date_of_invoice",
        lit(1).alias("line_count"),
        col("quantity").alias("total_quantity"),
        col(TOTAL).alias("invoice_total"),
    )
    return summaries.filter(isnull("refusal")).drop("refusal").unionByName(accepted)
