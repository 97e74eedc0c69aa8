"""Stage 4: load the validated invoices and the gold tables into the warehouse."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from invoicemill.operators.frames import union_all
from invoicemill.operators.gold import GOLD_TABLES
from invoicemill.schemas import TOTAL
from invoicemill.session import run_concurrently
from invoicemill.sources.layers import read_layer
from invoicemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Warehouse targets: (schema, table) for the invoices, and the schema for the gold tables.
INVOICES_TABLE = ("sales", "invoices")
GOLD_SCHEMA = "insights"


def load_tables(
    spark: SparkSession,
    tables: Mapping[tuple[str, str], DataFrame],
    warehouse: Warehouse,
) -> None:
    """Overwrite tables keyed by (schema, table). Loads nothing if any target is incompatible."""
    for name, df in tables.items():
        warehouse.prepare(df, *name)
    log.info("loading %s", ", ".join(map(".".join, tables)))
    run_concurrently(
        spark,
        (partial(warehouse.replace_rows, df, *name) for name, df in tables.items()),
    )


def read_sources(
    spark: SparkSession, processed: str, gold: str
) -> dict[tuple[str, str], DataFrame]:
    """Read the lake sources for the six warehouse tables, keyed by (schema, table)."""
    readers = {INVOICES_TABLE: partial(read_layer, spark, processed)}
    for table in GOLD_TABLES:
        path = f"{gold}/{table.name}"
        readers[GOLD_SCHEMA, table.name] = partial(
            read_layer, spark, path, table.schema
        )
    return dict(zip(readers, run_concurrently(spark, readers.values())))


def publish(
    spark: SparkSession, processed: str, gold: str, warehouse: Warehouse
) -> None:
    """Overwrite the six warehouse tables from the processed layer and the gold tables.

    Nothing is loaded unless all six sources are fully written and match their declared schemas.
    """
    load_tables(spark, read_sources(spark, processed, gold), warehouse)


def read_published_gold_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the five gold tables from the warehouse, keyed by name."""
    return {
        table.name: warehouse.read(GOLD_SCHEMA, table.name) for table in GOLD_TABLES
    }


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute each table's row count and control total. The five monetary totals should match."""
    control_columns = {INVOICES_TABLE: TOTAL}
    control_columns |= {
        (GOLD_SCHEMA, table.name): table.control_column for table in GOLD_TABLES
    }
    return union_all(
        warehouse.read(schema, table).agg(
            lit(schema).alias("schema_name"),
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            F.sum(column).cast("double").alias("control_total"),
        )
        for (schema, table), column in control_columns.items()
    )
