"""Aggregate expressions with constant-size state, regardless of group size."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, equal_null, negative, struct, when

from invoicemill.functions import ColumnOrName, as_column


def has_multiple_values(column: str) -> Column:
    """Check for multiple distinct values in a group. Null counts as a value, and NaN equals NaN."""
    is_partially_null = count(column).between(1, count("*") - 1)
    return is_partially_null | ~equal_null(F.min(column), F.max(column))


def most_frequent(value: ColumnOrName, count_column: str) -> Column:
    """Return the non-null value with the highest precomputed count, or the smallest on a tie."""
    value = as_column(value)
    sort_key = struct(negative(count_column).alias("rarity"), value.alias("value"))
    return F.min(when(value.isNotNull(), sort_key))["value"]
