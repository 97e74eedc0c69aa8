"""Repair of raw values that fail type parsing but have an unambiguous meaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, regexp_replace, when

from invoicemill.operators.preprocess import ORDER_PRIORITIES, RETURN_STATUSES

# Strip currency symbols and convert decimal commas. A comma followed by three digits may be a
# thousands separator, so such values are left unchanged.
_MONEY_PATTERNS = [
    (r"(-?)[$€£](\d+(?:\.\d+)?)", "$1$2"),
    (r"(-?)[$€£]?(\d+),(\d\d?)", "$1$2.$3"),
]

# (pattern, replacement) pairs per raw column. Patterns match the whole value, ignoring case.
REPAIR_PATTERNS = {
    "quantity": [(r"(-?\d+) *(?:pcs?|pieces?|units?)", "$1")],
    "invoicedate": [
        (r"(\d\d?)/(\d\d?)/(\d{4})((?: \d\d?:\d\d(?::\d\d)?)?)", "$3-$1-$2$4")
    ],
    "unitprice": _MONEY_PATTERNS,
    "discount": [(r"(-?\d+(?:\.\d+)?) *%", "$1e-2"), ("none", "0")],
    "shippingcost": [*_MONEY_PATTERNS, ("free", "0")],
    "returnstatus": [(label, label) for label in RETURN_STATUSES],
    "orderpriority": [(label, label) for label in ORDER_PRIORITIES],
}


def _repair_column(raw_column: str) -> Column:
    """Apply the first matching repair pattern, if any. Dates with slashes are month first."""
    raw_value = col(raw_column)
    repairs = []
    for value_pattern, replacement in REPAIR_PATTERNS[raw_column]:
        pattern = rf"(?i)\A *{value_pattern} *\z"
        repairs.append(
            when(
                raw_value.rlike(pattern),
                regexp_replace(raw_value, pattern, replacement),
            )
        )
    return coalesce(*repairs, raw_value)


def repair_raw_values(raw_df: DataFrame) -> DataFrame:
    """Repair known formatting errors in raw rows. Values that already parse are unaffected."""
    return raw_df.withColumns({name: _repair_column(name) for name in REPAIR_PATTERNS})
