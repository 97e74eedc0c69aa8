"""Reprocess rejected invoices after manual correction."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from invoicemill.maintenance.deliveries import add_invoices
from invoicemill.operators.corrections import get_latest_entries
from invoicemill.operators.rules import has_invalid_value
from invoicemill.operators.skew import salted_join
from invoicemill.operators.validation import find_invalid_keys
from invoicemill.schemas import (
    CORRECTION_SCHEMA,
    INVOICE_COLUMNS,
    INVOICE_SCHEMA,
    KEY,
    TOTAL,
)
from invoicemill.session import checkpoint, run_concurrently
from invoicemill.sources import files, keyed
from invoicemill.sources.layers import read_layer
from invoicemill.sources.quarantine import Quarantine

WAITING = "waiting"
WITHDRAWN = "withdrawn"
STILL_INVALID = "still_faulty"
RELEASED = "released"


def replay_rejected(
    spark: SparkSession,
    preprocessed: str,
    log: str,
    released: str,
    quarantine: str,
    run_time: datetime,
) -> DataFrame:
    """Revalidate each rejected invoice using its latest correction and release those that pass.

    Released invoices are appended to the layer at `released`, which may be the processed layer,
    unless it already contains their invoice number. Unresolved rows go to the `waiting` and
    `still_faulty` quarantine sets. Returns one row per rejected invoice number, with its `outcome`.
    """
    invoices = read_layer(spark, preprocessed)
    rejected = find_invalid_keys(invoices, run_time).dropna().toDF(KEY, "rejected_rows")
    outcome = (
        when(isnull("change_id"), WAITING)
        .when(col("is_deleted"), WITHDRAWN)
        .when(has_invalid_value(run_time), STILL_INVALID)
        .otherwise(RELEASED)
    )
    latest = get_latest_entries(read_layer(spark, log, CORRECTION_SCHEMA))
    revalidated = checkpoint(
        rejected.join(latest, KEY, "left").withColumn("outcome", outcome)
    )

    def filter_by_outcome(name: str) -> DataFrame:
        return revalidated.filter(col("outcome") == name).select(*INVOICE_COLUMNS)

    def release_valid() -> None:
        new_invoices = filter_by_outcome(RELEASED)
        if files.exists(spark, released):
            new_invoices = new_invoices.join(
                keyed.read(spark, released, INVOICE_SCHEMA), KEY, "left_anti"
            )
        add_invoices(new_invoices, released)

    def quarantine_uncorrected() -> None:
        rows = salted_join(
            invoices, filter_by_outcome(WAITING).select(KEY), [KEY], "left_semi"
        )
        quarantine_store.replace_set(rows, run_time, WAITING)

    quarantine_store = Quarantine(spark, quarantine)
    run_concurrently(
        spark,
        [
            release_valid,
            quarantine_uncorrected,
            lambda: quarantine_store.replace_set(
                filter_by_outcome(STILL_INVALID), run_time, STILL_INVALID
            ),
        ],
    )
    released_total = when(col("outcome") == RELEASED, col(TOTAL)).alias(
        "released_total"
    )
    return revalidated.select(
        KEY, "rejected_rows", "change_id", "outcome", released_total
    )
