"""Audits of typed invoices rejected by validation: the reasons and the impact on metrics."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    try_divide,
    when,
)

from invoicemill.functions import utc
from invoicemill.functions.amounts import finite_sum
from invoicemill.functions.groups import has_multiple_values
from invoicemill.functions.text import join_matching_names
from invoicemill.operators.rules import (
    DUPLICATE_KEY,
    RULE_NAMES,
    is_rejected,
    violated_rule_names,
    build_row_rules,
)
from invoicemill.operators.skew import salted_join
from invoicemill.operators.validation import (
    build_all_rules,
    flag_duplicates,
    find_duplicate_keys,
)
from invoicemill.schemas import INVOICE_COLUMNS, KEY, PRODUCT, TOTAL
from invoicemill.session import checkpoint


def get_rejected_rows(invoices: DataFrame, run_time: datetime) -> DataFrame:
    """Return every row rejected by validation, with all violated rules in `reasons`."""
    rules = build_all_rules(run_time)
    rejected = flag_duplicates(invoices).filter(is_rejected(rules))
    return rejected.select(*INVOICE_COLUMNS, violated_rule_names(rules))


def reconcile_by_outcome(invoices: DataFrame, run_time: datetime) -> DataFrame:
    """Aggregate rows, invoices and amounts by outcome: the first violated rule, or `clean`.

    Rows with the same invoice number share an outcome, so aggregating by key avoids a join.
    """
    rules = build_row_rules(run_time)
    by_key = invoices.groupBy(KEY).agg(
        count("*").alias("rows"),
        finite_sum(TOTAL).alias("amount"),
        *(bool_or(rule.broken).alias(rule.name) for rule in rules),
    )
    outcome = coalesce(*(when(col(name), name) for name in RULE_NAMES), lit("clean"))
    accepted_outcomes = ["clean", *(rule.name for rule in rules if not rule.rejects)]
    return (
        by_key.withColumn(DUPLICATE_KEY, col("rows") > 1)
        .withColumn("outcome", outcome)
        .groupBy("outcome", col("outcome").isin(accepted_outcomes).alias("is_kept"))
        .agg(
            F.sum("rows").alias("row_count"),
            count(KEY).alias("invoice_count"),
            F.sum("amount").alias("amount"),
        )
    )


def build_rule_scorecard(invoices: DataFrame, run_time: datetime) -> DataFrame:
    """Compute each rule's violation count and rate by invoice month and warehouse."""
    keys = ["year", "month", "warehouse_location"]
    counts = (
        flag_duplicates(invoices)
        .withColumns(utc.year_and_month("date_of_invoice"))
        .groupBy(keys)
        .agg(
            count("*").alias("total_rows"),
            *(
                count_if(rule.broken).alias(rule.name)
                for rule in build_all_rules(run_time)
            ),
        )
    )
    by_rule = counts.unpivot(
        [*keys, "total_rows"], list(RULE_NAMES), "rule_name", "flagged_rows"
    )
    rate = try_divide("flagged_rows", "total_rows").alias("flagged_rate")
    return by_rule.select(*keys, "rule_name", "total_rows", "flagged_rows", rate)


def compare_return_rates(invoices: DataFrame, run_time: datetime) -> DataFrame:
    """Compare each product's return rate over all rows with its rate over valid rows.

    A return needs a negative quantity to pass one rule and a non-negative one to pass another,
    so only returns with a null quantity reach the gold tables. This measures the resulting bias.
    """
    is_valid = ~is_rejected(build_all_rules(run_time))
    is_returned = col("is_returned")
    aggregates = []
    for scope, in_scope in (("all", lit(True)), ("valid", is_valid)):
        row_count = count_if(in_scope)
        return_count = count_if(in_scope & is_returned)
        aggregates += [
            row_count.alias(f"{scope}_rows"),
            return_count.alias(f"{scope}_returns"),
            try_divide(return_count, row_count).alias(f"{scope}_rate"),
        ]
    return flag_duplicates(invoices).groupBy(PRODUCT).agg(*aggregates)


def diagnose_duplicate_keys(invoices: DataFrame) -> DataFrame:
    """Classify each duplicate invoice number as resent, reused, multi-line or conflicting."""
    fields = [name for name in INVOICE_COLUMNS if name != KEY]
    duplicates = salted_join(
        invoices, find_duplicate_keys(invoices).dropna(), [KEY], "left_semi"
    )
    versions = checkpoint(duplicates.groupBy(*INVOICE_COLUMNS).count())
    # Run the distinct count separately to avoid shuffling every field's min and max per product.
    product_counts = versions.groupBy(KEY).agg(
        count_distinct(struct(PRODUCT)).alias("products")
    )
    by_key = versions.groupBy(KEY).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("distinct_rows"),
        struct(*(has_multiple_values(name).alias(name) for name in fields)).alias(
            "differs"
        ),
    )
    diagnosis = (
        when(col("distinct_rows") == 1, "resent")
        .when(
            col("differs.fkid_customer") | col("differs.date_of_invoice"),
            "reused_number",
        )
        .when(col("products") == col("distinct_rows"), "multi_line")
        .otherwise("conflicting")
    )
    differing_columns = join_matching_names(
        {name: col(f"differs.{name}") for name in fields}
    )
    return by_key.join(product_counts, KEY).select(
        KEY,
        "row_count",
        "distinct_rows",
        diagnosis.alias("diagnosis"),
        differing_columns.alias("differing_columns"),
    )
