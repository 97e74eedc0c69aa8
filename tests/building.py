"""Building small tables. Every name, number and fault in them is made up for the tests."""

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from invoicemill.schemas import INVOICE_SCHEMA, RAW_COLUMNS


def utc_datetime(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


RUN_TIME = utc_datetime("2026-01-01")


def raw_row(invoiceno: str | None = "1", **changes) -> dict:
    """Build a valid raw row with optional overrides. The defaults parse to `make_invoice()`."""
    values = "A,mug,Home,4,2024-03-09 14:05,2.5,7,Xland,0.5,Card,3,Online,Not Returned,Post,North,Low"
    return (
        dict(zip(RAW_COLUMNS, [invoiceno, *values.split(",")], strict=True)) | changes
    )


def make_invoice(key: str | None = "1", **changes) -> dict:
    """Build a valid parsed invoice with optional overrides."""
    values = (
        key,
        "A",
        "mug",
        "Home",
        4,
        utc_datetime("2024-03-09 14:05"),
        2.5,
        "7",
        "Xland",
        0.5,
        "Card",
    )
    values += (3.0, "Online", False, "Post", "North", 1, 8.0)
    return dict(zip(INVOICE_SCHEMA.names, values, strict=True)) | changes


def make_correction(change_id: int, key: str, day: int = 2, **changes) -> dict:
    """Build a correction log entry dated the given day of January 2026."""
    metadata = {
        "change_id": change_id,
        "changed_at": utc_datetime(f"2026-01-{day:02}"),
        "is_deleted": False,
    }
    return metadata | make_invoice(key) | changes


def make_withdrawal(change_id: int, key: str, day: int = 2) -> dict:
    """Build a correction log entry that deletes an invoice (a tombstone)."""
    null_fields = dict.fromkeys(INVOICE_SCHEMA.names[1:])
    return make_correction(change_id, key, day, is_deleted=True, **null_fields)


def _to_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType = INVOICE_SCHEMA
) -> DataFrame:
    """Create a DataFrame from the rows."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_parquet(
    path: Path, rows: Iterable[Mapping], schema: StructType = INVOICE_SCHEMA
) -> str:
    """Write the rows as one Parquet file, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)
    return str(path)


def csv_text(rows: Iterable[Mapping], columns: Iterable[str] = RAW_COLUMNS) -> str:
    """Format rows as CSV with a header. Values must not require quoting."""
    columns = list(columns)
    lines = [
        columns,
        *([row.get(name.lower()) or "" for name in columns] for row in rows),
    ]
    return "".join(",".join(line) + "\n" for line in lines)
