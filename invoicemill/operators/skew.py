"""Hot key detection and salted joins for skewed data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from invoicemill.operators.frames import null_safe_join
from invoicemill.session import (
    run_concurrently,
    write_scratch_table,
    get_shuffle_partitions,
)

HOT_KEY_ROWS = 20_000
HOT_KEY_PLACES = 1_024
_MIN_HOT_KEY_SAMPLE_COUNT = 20


def _max_hot_keys(rows: DataFrame) -> int:
    """Return the hot key limit; keys beyond it are smaller than an average shuffle partition."""
    return max(HOT_KEY_PLACES, get_shuffle_partitions(rows.sparkSession))


def find_hot_values(rows: DataFrame, value: Column) -> list:
    """Find high-frequency values from a small sample, as range partitioning does.

    Each returned value occurs many times in the sample, so it is guaranteed to have duplicates.
    Collects at most `HOT_KEY_PLACES` values, or one per shuffle partition if that is greater.
    """
    top_values = (
        rows.select(value.alias("value"))
        .sample(min(1.0, _MIN_HOT_KEY_SAMPLE_COUNT / HOT_KEY_ROWS), seed=0)
        .groupBy("value")
        .count()
        .filter(isnotnull("value") & (col("count") >= _MIN_HOT_KEY_SAMPLE_COUNT))
        .orderBy(desc("count"))
        .take(_max_hot_keys(rows))
    )
    return [row.value for row in top_values]


@dataclass(frozen=True, eq=False)
class HotKeys:
    """Key columns and a predicate matching their skewed values; `is_hot` is None without skew.

    The choice of hot keys only affects how work is distributed across tasks, never the result.
    """

    keys: Sequence[str]
    is_hot: Column | None

    @classmethod
    def find(cls, rows: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect the hot keys of `rows`, identified by hash. Other keys get no skew handling."""
        key_hash = xxhash64(*keys)
        hot_hashes = find_hot_values(rows, key_hash)
        return cls(keys, key_hash.isin(hot_hashes) if hot_hashes else None)

    @classmethod
    def among(cls, key_counts: DataFrame, keys: Sequence[str], count: str) -> "HotKeys":
        """Detect hot keys from precomputed row counts per key."""
        key_hash = xxhash64(*keys)
        top_keys = key_counts.filter(col(count) >= HOT_KEY_ROWS).orderBy(desc(count))
        hot_hashes = [
            row[0] for row in top_keys.select(key_hash).take(_max_hot_keys(key_counts))
        ]
        return cls(keys, key_hash.isin(hot_hashes) if hot_hashes else None)

    def parts(self, rows: DataFrame) -> list[tuple[DataFrame, "HotKeys"]]:
        """Split `rows` into non-hot and hot subsets, with `HotKeys` matching no and all keys.

        This lets several keyed operations reuse one shuffle of the non-hot rows.
        """
        if self.is_hot is None:
            return [(rows, self)]
        return [
            (rows.filter(~self.is_hot), HotKeys(self.keys, None)),
            (rows.filter(self.is_hot), HotKeys(self.keys, lit(True))),
        ]

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Null-safe join `rows` to `lookup`, which should have few rows per key.

        Rows with a hot key are salted, and the matching lookup rows are replicated for every salt.
        The salt comes from the source partition ID, so it spreads even exact duplicates and is
        stable across task retries. `how` is inner, left, left_semi or left_anti.
        """
        if self.is_hot is None:
            return null_safe_join(rows, lookup, self.keys, how)
        num_salts = get_shuffle_partitions(rows.sparkSession)
        salts_per_key = when(self.is_hot, num_salts).otherwise(1)
        rows = rows.withColumn("_salt", pmod(spark_partition_id(), salts_per_key))
        lookup = lookup.withColumn(
            "_salt", explode(sequence(lit(0), salts_per_key - 1))
        )
        return null_safe_join(rows, lookup, [*self.keys, "_salt"], how).drop("_salt")


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to `lookup`, salting hot keys detected by an extra scan of the key columns.

    `lookup` is materialized concurrently, so it should contain only the required columns.
    """
    hot_keys, materialized_lookup = run_concurrently(
        rows.sparkSession,
        [lambda: HotKeys.find(rows, keys), lambda: write_scratch_table(lookup)],
    )
    return hot_keys.join(rows, materialized_lookup, how)
