"""Duplicate key detection and row validation for typed invoices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, lit

from invoicemill.functions import utc
from invoicemill.operators.rules import (
    DUPLICATE_KEY,
    RULE_NAMES,
    Rule,
    has_invalid_value,
    is_rejected,
    build_row_rules,
)
from invoicemill.operators.skew import find_hot_values, salted_join
from invoicemill.schemas import KEY


def find_duplicate_keys(invoices: DataFrame) -> DataFrame:
    """Return invoice numbers that occur more than once, treating null as a key value."""
    return invoices.groupBy(KEY).count().filter(col("count") > 1).select(KEY)


def find_invalid_keys(invoices: DataFrame, run_time: utc.TimestampLike) -> DataFrame:
    """Return invoice numbers that are duplicated or have an invalid row, with their `row_count`."""
    return (
        invoices.groupBy(KEY)
        .agg(
            count("*").alias("row_count"),
            bool_or(has_invalid_value(run_time)).alias("faulty"),
        )
        .filter((col("row_count") > 1) | col("faulty"))
        .drop("faulty")
    )


def filter_valid_invoices(
    invoices: DataFrame, rules: Sequence[Rule], duplicate_keys: DataFrame | None = None
) -> DataFrame:
    """Return rows that have a unique invoice number and are not rejected by any rule.

    A row sharing its key with an invalid row is dropped as a duplicate, so only duplicate keys
    need a join; the other rules filter at the scan. Pass `duplicate_keys` if already computed.
    """
    if duplicate_keys is None:
        duplicate_keys = find_duplicate_keys(invoices)
    return candidates(invoices, rules).join(duplicate_keys, KEY, "left_anti")


def candidates(invoices: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return rows that are valid pending the duplicate key check.

    Hot keys, such as placeholder invoice numbers, are known duplicates. Filtering them out at the
    scan along with invalid rows avoids skew in the downstream join.
    """
    key = col(KEY)
    hot_keys = find_hot_values(invoices, key)
    return invoices.filter(key.isNotNull() & ~key.isin(hot_keys) & ~is_rejected(rules))


def flag_duplicates(invoices: DataFrame) -> DataFrame:
    """Add `is_repeated`: true for duplicate non-null invoice numbers, otherwise null."""
    duplicate_keys = (
        find_duplicate_keys(invoices).dropna().withColumn("is_repeated", lit(True))
    )
    return salted_join(invoices, duplicate_keys, [KEY], "left")


def build_all_rules(run_time: utc.TimestampLike) -> list[Rule]:
    """Build all seven rules in report order, for use on the output of `flag_duplicates`."""
    rules = [*build_row_rules(run_time), Rule(DUPLICATE_KEY, col("is_repeated"))]
    return sorted(rules, key=lambda rule: RULE_NAMES.index(rule.name))
