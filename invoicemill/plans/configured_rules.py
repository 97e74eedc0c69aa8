"""Validation driven by a user-maintained rule table."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, count_if, format_string, isnan, length

from invoicemill.operators.rules import Rule, any_of, is_rejected, find_violations
from invoicemill.schemas import BOOLEAN, RULE_SCHEMA, STRING, build_schema
from invoicemill.session import run_concurrently, scratch_scope, write_scratch_table
from invoicemill.sources import files
from invoicemill.sources.layers import read_layer, write_layer
from invoicemill.sources.quarantine import Quarantine

# Each rule adds an expression to the query plan, so large rule tables are checked in batches.
RULES_PER_PASS = 500
SET_PREFIX = "configured_"


def _is_out_of_range(value: Column, rule_config: Row) -> Column:
    """Check whether a value is NaN or out of bounds. Null and NaN bounds are ignored."""
    conditions = [isnan(value)]
    if rule_config.min_value is not None and not math.isnan(rule_config.min_value):
        conditions.append(value < rule_config.min_value)
    if rule_config.max_value is not None and not math.isnan(rule_config.max_value):
        conditions.append(value > rule_config.max_value)
    return any_of(conditions)


def _build_violation_condition(
    rule_config: Row, column_types: dict[str, str]
) -> Column | None:
    """Build a configured rule's violation predicate, or return None if it does not apply."""
    if rule_config.target_column not in column_types:
        return None
    value = col(rule_config.target_column)
    match rule_config.check_kind, column_types[rule_config.target_column]:
        case "not_null", _:
            return value.isNull()
        case "range", "int" | "float" | "double":
            return _is_out_of_range(value.cast("double"), rule_config)
        case "length", "string":
            return _is_out_of_range(length(value).cast("double"), rule_config)
        case "allowed", "string":
            allowed = [
                text for text in rule_config.allowed_values or [] if text is not None
            ]
            return value.isNotNull() & ~value.isin(allowed)
    return None


def build_configured_rules(
    rule_configs: DataFrame, invoices: DataFrame
) -> dict[int, Rule]:
    """Build the configured rules that apply to the schema of `invoices`, keyed by rule ID."""
    column_types = dict(invoices.dtypes)
    return {
        row.rule_id: Rule(
            f"{SET_PREFIX}{row.rule_id}", condition, rejects=bool(row.rejects)
        )
        for row in rule_configs.toLocalIterator()
        if (condition := _build_violation_condition(row, column_types)) is not None
    }


def check_configured_rules(
    spark: SparkSession,
    layer: str,
    rule_table: str,
    kept: str,
    quarantine: str,
    run_time: datetime,
) -> DataFrame:
    """Validate a layer against a rule table, quarantine violations and write the retained rows.

    Violations go to the quarantine set `configured_<rule_id>`, where `is_kept` distinguishes
    warnings from rejections. Returns one row per rule: whether it applies, how many rows violate
    it, and how many of those are retained.
    """
    files.require_no_overlap(spark, layer, kept)
    invoices = read_layer(spark, layer)
    rule_configs = read_layer(spark, rule_table, RULE_SCHEMA)
    rules_by_id = build_configured_rules(rule_configs, invoices)
    rules = list(rules_by_id.values())
    batches = [
        rules[i : i + RULES_PER_PASS] for i in range(0, len(rules) or 1, RULES_PER_PASS)
    ]
    quarantine_store = Quarantine(spark, quarantine)
    # A rule may have been removed from the table since an earlier run on the same day.
    stale_sets = {
        name
        for name in quarantine_store.set_names(run_time)
        if name.startswith(SET_PREFIX)
    }
    stale_sets -= {rule.name for rule in rules}

    def write_violations() -> None:
        for batch_index, batch in enumerate(batches):
            set_names = {rule.name for rule in batch} | (
                set() if batch_index else stale_sets
            )
            quarantine_store.replace_sets(
                find_violations(flagged_df, batch), run_time, set_names
            )

    with scratch_scope(spark):
        flagged_df = invoices.withColumn("is_kept", ~is_rejected(batches[0]))
        for batch in batches[1:]:
            is_still_kept = col("is_kept") & ~is_rejected(batch)
            flagged_df = write_scratch_table(flagged_df).withColumn(
                "is_kept", is_still_kept
            )
        retained_df = flagged_df.filter("is_kept").drop("is_kept")
        run_concurrently(
            spark, [write_violations, lambda: write_layer(retained_df, kept)]
        )

    violation_counts = (
        spark.read.schema(build_schema(rule_name=STRING, is_kept=BOOLEAN))
        .parquet(quarantine_store.day_path(run_time))
        .groupBy("rule_name")
        .agg(
            count("*").alias("violating_rows"),
            count_if("is_kept").alias("violating_kept_rows"),
        )
    )
    return (
        rule_configs.select(
            "rule_id",
            col("rule_id").isin(list(rules_by_id)).alias("applicable"),
            format_string(f"{SET_PREFIX}%d", "rule_id").alias("rule_name"),
        )
        .join(violation_counts, "rule_name", "left")
        .drop("rule_name")
        .fillna(0)
    )
