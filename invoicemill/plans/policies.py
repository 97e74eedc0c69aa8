"""What-if analysis of disabling each validation rule or enforcing the warning-only rule."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_overlap,
    bool_or,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    when,
)

from invoicemill.functions.amounts import finite_sum, sum_or_zero
from invoicemill.operators import rules
from invoicemill.operators.skew import salted_join
from invoicemill.schemas import INVOICE_COLUMNS, KEY, TOTAL
from invoicemill.session import cached, scratch_scope
from invoicemill.sources.files import require_no_overlap
from invoicemill.sources.layers import read_layer, write_layer

_REJECTING_RULES = [
    x for x in rules.RULE_NAMES if x not in (rules.MISSING_KEY, rules.MISSING_FIELD)
]
# Maps each policy to the rules that cause a rejection.
POLICIES = {
    "current": _REJECTING_RULES,
    **{
        f"without_{waived}": [x for x in _REJECTING_RULES if x != waived]
        for waived in _REJECTING_RULES
    },
    f"with_{rules.MISSING_FIELD}": [*_REJECTING_RULES, rules.MISSING_FIELD],
}


def compare_policies(
    spark: SparkSession, preprocessed: str, report: str, run_time: datetime
) -> DataFrame:
    """Compare the rows retained per category under seven validation policies.

    A policy retains a row if its invoice number is non-null and no row with that number violates
    the policy's rules. Writes `comparison` under `report` and returns it. Also writes
    `changed_rows`, the rows whose outcome differs from the current policy. The input layer is read
    once and cached until both outputs are written.
    """
    require_no_overlap(spark, preprocessed, report)
    with scratch_scope(spark), cached(read_layer(spark, preprocessed)) as invoices:
        flagged_df = salted_join(
            invoices, _find_flagged_keys(invoices, run_time), [KEY], "left"
        )
        changed_df = _apply_policies(flagged_df.filter(isnotnull("flags"))).filter(
            "is_changed"
        )
        write_layer(
            changed_df.select("policy", *INVOICE_COLUMNS), f"{report}/changed_rows"
        )
        subtotals = flagged_df.groupBy("category", "flags").agg(
            count("*").alias("rows"),
            count_if("is_returned").alias("returns"),
            finite_sum(TOTAL).alias("sales"),
        )
        sum_specs = {
            "kept_rows": ("is_kept", "rows"),
            "kept_returns": ("is_kept", "returns"),
            "total_sales": ("is_kept", "sales"),
            "changed_rows": ("is_changed", "rows"),
        }
        measures = (
            sum_or_zero(when(*map(col, spec))).alias(name)
            for name, spec in sum_specs.items()
        )
        comparison = (
            _apply_policies(subtotals).groupBy("policy", "category").agg(*measures)
        )
        return write_layer(comparison, f"{report}/comparison")


def _find_flagged_keys(invoices: DataFrame, run_time: datetime) -> DataFrame:
    """Return invoice numbers with violations, including null, and the violated rule names."""
    conditions = {
        rule.name: bool_or(rule.broken) for rule in rules.build_row_rules(run_time)
    }
    conditions[rules.DUPLICATE_KEY] = count("*") > 1
    flags = array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )
    return invoices.groupBy(KEY).agg(flags.alias("flags")).filter(size("flags") > 0)


def _apply_policies(df: DataFrame) -> DataFrame:
    def is_kept(policy: str) -> Column:
        rejecting_rules = lit([rules.MISSING_KEY, *POLICIES[policy]])
        return ~arrays_overlap("flags", rejecting_rules).eqNullSafe(True)

    outcomes = (
        struct(lit(x).alias("policy"), is_kept(x).alias("is_kept")) for x in POLICIES
    )
    df = df.select("*", inline(array(*outcomes)))
    return df.withColumn("is_changed", col("is_kept") != is_kept("current"))
