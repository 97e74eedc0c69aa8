"""DataFrame union, join and filter helpers."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null

_MAX_IN_FILTER_KEYS = 100


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name."""
    result_df, *other_dfs = dfs
    for df in other_dfs:
        result_df = result_df.unionByName(df)
    return result_df


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys`, keeping the left key columns. Null matches null, as in `groupBy`."""
    aliases = {name: f"_their_{name}" for name in keys}
    conditions = [
        equal_null(left_key, right_key) for left_key, right_key in aliases.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key appears in `keys_df`, which should be materialized.

    The keys are pushed down to the scan as an IN filter, or as a range filter if there are many,
    so that it can skip files and pages that cannot contain them.
    """
    key_values = [row[0] for row in keys_df.select(key).take(_MAX_IN_FILTER_KEYS + 1)]
    if len(key_values) <= _MAX_IN_FILTER_KEYS:
        return df.filter(col(key).isin(key_values))
    in_range = col(key).between(*keys_df.agg(F.min(key), F.max(key)).first())
    return df.filter(in_range).join(keys_df.select(key), key, "left_semi")
