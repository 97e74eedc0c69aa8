"""Arithmetic on amounts that may be null, NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from invoicemill.functions import ColumnOrName, as_column

RANKING_DECIMALS = 6


def is_finite(amount: ColumnOrName) -> Column:
    """Check if the amount is finite, propagating nulls. NaN fails as Spark sorts it above inf."""
    return F.abs(as_column(amount).cast("double")) < math.inf


def finite_or_null(amount: ColumnOrName) -> Column:
    """Cast the amount to double, replacing non-finite values with null."""
    return when(is_finite(amount), as_column(amount).cast("double"))


def sum_or_zero(amount: ColumnOrName) -> Column:
    """Sum the amounts, returning 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0))


def finite_sum(amount: ColumnOrName) -> Column:
    """Sum the finite amounts, returning 0 if there are none."""
    return sum_or_zero(finite_or_null(amount))


def round_for_ranking(amount: ColumnOrName) -> Column:
    """Round a sum for ranking, removing floating-point noise caused by summation order."""
    return F.round(amount, RANKING_DECIMALS)
