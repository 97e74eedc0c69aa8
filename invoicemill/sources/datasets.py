"""Dataset tables, stored as `<name>.parquet` in one directory or mapped to individual paths.

Each package's `queries` module runs that package's queries on a dataset. Datasets are read-only;
anything a query writes goes to a new directory under `spark.checkpoint.dir`.
"""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from invoicemill import schemas
from invoicemill.sources.layers import read_layer

Dataset = str | Mapping[str, str]

# Default reference timestamp for evaluating a dataset.
AS_OF = datetime(2026, 1, 1, tzinfo=UTC)

BRONZE = "bronze_invoices"
CSV_LINES = "bronze_csv_lines"
PREPROCESSED = "preprocessed_invoices"
PROCESSED = "processed_invoices"
CORRECTIONS = "invoice_corrections"
QUALITY_RULES = "quality_rules"

TABLE_SCHEMAS = {
    BRONZE: schemas.BRONZE_SCHEMA,
    CSV_LINES: schemas.CSV_LINE_SCHEMA,
    PREPROCESSED: schemas.INVOICE_SCHEMA,
    PROCESSED: schemas.INVOICE_SCHEMA,
    CORRECTIONS: schemas.CORRECTION_SCHEMA,
    QUALITY_RULES: schemas.RULE_SCHEMA,
}


def table_path(dataset: Dataset, table: str) -> str:
    """Return the path of a dataset table, which may be a single file or a directory."""
    if not isinstance(dataset, Mapping):
        return f"{dataset}/{table}.parquet"
    if table not in dataset:
        raise ValueError(f"the dataset names no path for the table {table}")
    return dataset[table]


def read_table(spark: SparkSession, dataset: Dataset, table: str) -> DataFrame:
    """Read a dataset table and validate it against its declared schema."""
    return read_layer(spark, table_path(dataset, table), TABLE_SCHEMAS[table])
