"""Change data capture (CDC) operators for the log of manual invoice corrections.

An entry is either a full-row upsert or a delete of an invoice. Entries may be duplicated or arrive
out of order; they are sequenced by `changed_at`, then `change_id`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    desc_nulls_last,
    equal_null,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from invoicemill.functions import utc
from invoicemill.functions.text import join_matching_names
from invoicemill.operators.rules import (
    build_value_rules,
    has_invalid_value,
    find_violations,
)
from invoicemill.operators.running import (
    count_before,
    group_sum,
    min_before,
    with_running_aggregates,
)
from invoicemill.operators.skew import HotKeys
from invoicemill.schemas import CORRECTION_SCHEMA, INVOICE_COLUMNS, KEY, TOTAL
from invoicemill.session import run_concurrently, write_scratch_table

REJECTED_PREFIX = "correction_"


def sequence_key() -> Column:
    """Return the sort key for log entries. Original invoices have all-null keys and sort first."""
    return struct("changed_at", "change_id")


def to_log_entries(invoices_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert uncorrected invoices to the correction log schema, followed by `passthrough_cols`."""
    cdc_defaults = {
        "change_id": lit(None).cast("long"),
        "changed_at": lit(None).cast("timestamp_ltz"),
        "is_deleted": lit(False),
    }
    return invoices_df.withColumns(cdc_defaults).select(
        *CORRECTION_SCHEMA.names, *passthrough_cols
    )


def get_valid_entries(log_df: DataFrame, run_time: utc.TimestampLike) -> DataFrame:
    """Return all deletes, plus the upserts that pass the value rules."""
    return log_df.filter(col("is_deleted") | ~has_invalid_value(run_time))


def get_rejected_entries(log_df: DataFrame, run_time: utc.TimestampLike) -> DataFrame:
    """Return upserts once per violation, with a `rule_name` such as `correction_wrong_discount`."""
    rejected_df = find_violations(
        log_df.filter(~col("is_deleted")), build_value_rules(run_time)
    )
    return rejected_df.withColumn(
        "rule_name", concat(lit(REJECTED_PREFIX), "rule_name")
    )


def get_latest_entries(log_df: DataFrame) -> DataFrame:
    """Return the latest entry per invoice. Partial aggregation deduplicates before the shuffle."""
    value_cols = [name for name in log_df.columns if name != KEY]
    latest_df = log_df.groupBy(KEY).agg(
        max_by(struct(*value_cols), sequence_key()).alias("entry")
    )
    return latest_df.select(KEY, "entry.*").select(log_df.columns)


def get_newer_entries(entries_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the entries whose invoice has an older stored entry, or none at all."""
    stored_keys_df = stored_df.select(
        col(KEY).alias("rival_key"), sequence_key().alias("rival")
    )
    is_stale = (col(KEY) == col("rival_key")) & (col("rival") >= sequence_key())
    return entries_df.join(stored_keys_df, is_stale, "left_anti")


def diff_invoices(invoices_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Return the invoices that `latest_df` would add, remove or change, and the changed columns."""
    # Unlike the outer join below, this semi join can avoid shuffling the large table.
    affected_df = invoices_df.join(latest_df, KEY, "left_semi")
    before_df = affected_df.select(KEY, struct(*INVOICE_COLUMNS).alias("old"))
    existed = isnotnull("old")
    is_deleted = col("is_deleted")
    changed_cols = join_matching_names(
        {name: ~equal_null(name, f"old.{name}") for name in INVOICE_COLUMNS}
    )
    change_kind = (
        when(is_deleted, when(existed, "removed"))
        .when(~existed, "added")
        .when(col("changed_columns") != "", "changed")
    )
    return (
        latest_df.join(before_df, KEY, "left")
        .withColumn("changed_columns", when(existed & ~is_deleted, changed_cols))
        .select(
            KEY,
            change_kind.alias("change_kind"),
            "changed_columns",
            col(f"old.{TOTAL}").alias("old_total"),
            when(~is_deleted, col(TOTAL)).alias("new_total"),
        )
        .filter(isnotnull("change_kind"))
    )


def build_version_history(invoices_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history: each invoice version, numbered from 1, with its validity range.

    Only the log is sorted, along with key-only placeholders that reserve the first version for the
    originals. The much larger table of originals is just joined to each first change timestamp.
    """
    first_changes_df, hot_keys = run_concurrently(
        log_df.sparkSession,
        [
            lambda: write_scratch_table(
                log_df.groupBy(KEY).agg(F.min("changed_at").alias("valid_to"))
            ),
            lambda: HotKeys.find(log_df, [KEY]),
        ],
    )
    originals_df = to_log_entries(invoices_df).join(first_changes_df, KEY, "left")
    corrected_keys_df = invoices_df.select(KEY).join(first_changes_df, KEY, "left_semi")
    entries_df = with_running_aggregates(
        log_df.distinct().unionByName(corrected_keys_df, allowMissingColumns=True),
        hot_keys,
        order=[desc_nulls_last("changed_at"), desc("change_id")],
        versions=group_sum(lit(1)),
        newer_versions=count_before(),
        valid_to=min_before("changed_at"),
    ).filter(isnotnull("change_id"))

    def to_history_rows(versions_df: DataFrame, version_no: Column) -> DataFrame:
        return versions_df.select(
            version_no.cast("int").alias("version_no"),
            "change_id",
            col("changed_at").alias("valid_from"),
            "valid_to",
            "is_deleted",
            isnull("valid_to").alias("is_current"),
            *INVOICE_COLUMNS,
        )

    entry_version = col("versions") - col("newer_versions")
    return to_history_rows(originals_df, lit(1)).union(
        to_history_rows(entries_df, entry_version)
    )
