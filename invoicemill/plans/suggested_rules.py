"""Generate a draft data quality rule table by profiling known-good invoices."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    collect_list,
    concat_ws,
    explode,
    isnotnull,
    length,
    lit,
    rint,
    sort_array,
    when,
)
from pyspark.sql.types import NumericType

from invoicemill.functions.amounts import finite_or_null
from invoicemill.operators.quantiles import describe
from invoicemill.schemas import (
    INVOICE_COLUMNS,
    INVOICE_SCHEMA,
    LABEL_COLUMNS,
    RULE_SCHEMA,
    STRING,
)
from invoicemill.sources.files import require_no_overlap
from invoicemill.sources.layers import read_layer, write_layer

CHECK_KINDS = ("not_null", "range", "length", "allowed")
TEXT_COLUMNS = [field.name for field in INVOICE_SCHEMA if field.dataType == STRING]
NUMERIC_COLUMNS = [
    field.name for field in INVOICE_SCHEMA if isinstance(field.dataType, NumericType)
]
# Minimum fraction of rows for a label to count as frequent, which caps them at 100 per column.
MIN_LABEL_SHARE = 0.01
MIN_LABEL_COVERAGE = 0.9


def suggest_rules(
    spark: SparkSession, processed: str, rule_table: str, tail_share: float = 0.001
) -> DataFrame:
    """Profile the invoices in a layer and write a suggested rule table for `check-rules`.

    Suggests not-null checks for columns without nulls, range and length bounds that exclude
    `tail_share` of the values in each tail, and allowed values based on frequent labels. All rules
    are warning-only pending manual review. Rule IDs are stable across runs.
    """
    require_no_overlap(spark, processed, rule_table)
    invoices = read_layer(spark, processed)
    column_position = array_position(lit(list(INVOICE_COLUMNS)), col("target_column"))
    kind_position = array_position(lit(list(CHECK_KINDS)), col("check_kind"))
    rule_metadata = {
        "rule_id": column_position * 10 + kind_position,
        "rule_name": concat_ws("_", "target_column", "check_kind"),
        "rejects": lit(False),
    }
    rules = _suggest_bounds(invoices, tail_share).unionByName(
        _suggest_allowed_values(invoices), allowMissingColumns=True
    )
    return write_layer(
        rules.withColumns(rule_metadata).select(RULE_SCHEMA.names), rule_table
    )


def _profiled_value(column: str) -> Column:
    """Return the value to profile for bounds. Amounts are rounded to cents to limit cardinality."""
    if column in TEXT_COLUMNS:
        return length(column).cast("double")
    if column in NUMERIC_COLUMNS:
        return rint(finite_or_null(column) * 100) / 100
    return when(isnotnull(column), 0.0)


def _suggest_bounds(invoices: DataFrame, tail_share: float) -> DataFrame:
    measures = [_profiled_value(name).alias(name) for name in INVOICE_COLUMNS]
    column_stats = describe(
        invoices.unpivot([], measures, "target_column", "measure"),
        keys=["target_column"],
        value=col("measure"),
        min_value=tail_share,
        max_value=1 - tail_share,
    )
    target = col("target_column")
    check_kinds = array(
        when(col("value_count") == col("row_count"), "not_null"),
        when(target.isin(NUMERIC_COLUMNS), "range").when(
            target.isin(TEXT_COLUMNS), "length"
        ),
    )
    has_bounds = col("check_kind") != "not_null"
    return (
        column_stats.filter(col("value_count") > 0)
        .withColumn("check_kind", explode(array_compact(check_kinds)))
        .withColumns(
            {name: when(has_bounds, col(name)) for name in ("min_value", "max_value")}
        )
    )


def _suggest_allowed_values(invoices: DataFrame) -> DataFrame:
    row_count = col("count")
    is_frequent = row_count >= MIN_LABEL_SHARE * invoices.count()
    return (
        invoices.unpivot([], list(LABEL_COLUMNS), "target_column", "label")
        .filter(isnotnull("label"))
        .groupBy("target_column", "label")
        .count()
        .groupBy("target_column")
        .agg(
            lit("allowed").alias("check_kind"),
            sort_array(collect_list(when(is_frequent, col("label")))).alias(
                "allowed_values"
            ),
            (F.sum(when(is_frequent, row_count)) / F.sum(row_count)).alias("coverage"),
        )
        .filter(col("coverage") >= MIN_LABEL_COVERAGE)
    )
