"""Data quality rules for typed invoices. A comparison with null is not a violation."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, isnotnull, isnull, lit, when

from invoicemill.functions import utc
from invoicemill.functions.text import join_matching_names

# Quarantine dataset names. Downstream consumers depend on these exact spellings.
MISSING_KEY = "null_invoice"
DUPLICATE_KEY = "duplicates_invoice"
INVALID_DISCOUNT = "wrong_discount"
NEGATIVE_VALUE = "negative_values"
FUTURE_DATE = "unvalid_dates"
INCONSISTENT_RETURN = "logical_constistency"
MISSING_FIELD = "null_rows"

# The order in which reports list the rules.
RULE_NAMES = (
    MISSING_KEY,
    DUPLICATE_KEY,
    INVALID_DISCOUNT,
    NEGATIVE_VALUE,
    FUTURE_DATE,
    INCONSISTENT_RETURN,
    MISSING_FIELD,
)

# Columns that should be non-null in every invoice, and columns that must be non-negative.
MANDATORY_COLUMNS = (
    "product_sku",
    "quantity",
    "date_of_invoice",
    "unity_price",
    "fkid_customer",
    "percentage_discount",
    "is_returned",
    "shipment_provider",
)
NON_NEGATIVE_COLUMNS = (
    "quantity",
    "unity_price",
    "percentage_discount",
    "shipping_cost",
)


@dataclass(frozen=True, eq=False)
class Rule:
    """A named check, violated when `broken` is true. If `rejects` is false, it only warns."""

    name: str
    broken: Column
    rejects: bool = True


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR as a balanced tree to avoid deeply nested expressions."""
    conditions = list(conditions)
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    mid = len(conditions) // 2
    return any_of(conditions[:mid]) | any_of(conditions[mid:])


def is_invalid_discount(discount: Column) -> Column:
    """Return whether a discount is NaN or outside the range [0, 1]."""
    return ~discount.between(0, 1)


def build_value_rules(run_time: utc.TimestampLike) -> list[Rule]:
    """Build the four rules that detect invalid values in a row."""
    return [
        Rule(INVALID_DISCOUNT, is_invalid_discount(col("percentage_discount"))),
        Rule(NEGATIVE_VALUE, any_of(col(name) < 0 for name in NON_NEGATIVE_COLUMNS)),
        Rule(FUTURE_DATE, col("date_of_invoice") > utc.as_timestamp(run_time)),
        Rule(INCONSISTENT_RETURN, col("is_returned") & (col("quantity") >= 0)),
    ]


def build_row_rules(run_time: utc.TimestampLike) -> list[Rule]:
    """Build the six row-level rules. The seventh, for duplicate keys, needs the whole table."""
    return [
        Rule(MISSING_KEY, isnull("pkid_invoice")),
        *build_value_rules(run_time),
        Rule(MISSING_FIELD, any_of(map(isnull, MANDATORY_COLUMNS)), rejects=False),
    ]


def is_rejected(rules: Iterable[Rule]) -> Column:
    """Return whether a row violates any rule with `rejects` set; never null."""
    return any_of(rule.broken for rule in rules if rule.rejects).eqNullSafe(True)


def has_invalid_value(run_time: utc.TimestampLike) -> Column:
    """Return whether a row violates any value rule; never null."""
    return is_rejected(build_value_rules(run_time))


def violated_rule_names(rules: Iterable[Rule]) -> Column:
    """Return a `reasons` column with the comma-separated names of the rules a row violates."""
    return join_matching_names({rule.name: rule.broken for rule in rules}).alias(
        "reasons"
    )


def find_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row once per violated rule, tagged with `rule_name`, in a single scan."""
    rule_names = array(*(when(rule.broken, rule.name) for rule in rules)).cast(
        "array<string>"
    )
    return (
        df.filter(any_of(rule.broken for rule in rules))
        .select(explode(rule_names).alias("rule_name"), "*")
        .filter(isnotnull("rule_name"))
    )
