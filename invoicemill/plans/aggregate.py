"""Stage 3: aggregate validated invoices into the five gold tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from invoicemill.operators.frames import union_all
from invoicemill.operators.gold import (
    GOLD_INPUTS,
    GOLD_TABLES,
    TABLES_BY_KEYS,
    aggregate_measures,
)
from invoicemill.session import cached, run_concurrently
from invoicemill.sources.files import require_no_overlap
from invoicemill.sources.layers import read_layer, write_layer


def aggregate(
    spark: SparkSession, processed: str, gold: str, cache: bool = False
) -> dict[str, DataFrame]:
    """Overwrite the five gold tables, each at `<gold>/<table name>`.

    Each aggregation scans only the two to four columns it needs, so `cache` only helps on slow
    storage. Returns the written tables, keyed by name.
    """
    require_no_overlap(spark, processed, gold)
    with cached(read_layer(spark, processed).select(*GOLD_INPUTS), cache) as invoices:
        jobs = (partial(_write_tables, invoices, keys, gold) for keys in TABLES_BY_KEYS)
        results = run_concurrently(spark, jobs)
    return {name: df for tables in results for name, df in tables.items()}


def _write_tables(
    invoices: DataFrame, keys: tuple[str, ...], gold: str
) -> dict[str, DataFrame]:
    """Write the tables grouped by `keys` from one aggregation, caching it if it is reused."""
    tables = TABLES_BY_KEYS[keys]
    with cached(aggregate_measures(invoices, keys), len(tables) > 1) as aggregated_df:
        return {
            table.name: write_layer(table.select(aggregated_df), f"{gold}/{table.name}")
            for table in tables
        }


def stack_gold_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union all five gold tables, labelling each row with `gold_table` and `group_key`."""
    return union_all(table.stacked(tables[table.name]) for table in GOLD_TABLES)
