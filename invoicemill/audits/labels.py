"""Detect label spelling variants, which split one group in a gold table into several."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, desc, first, isnotnull, lower, trim

from invoicemill.functions.text import normalize_nfc
from invoicemill.schemas import LABEL_COLUMNS


def build_spelling_map(
    invoices: DataFrame, columns: tuple[str, ...] = LABEL_COLUMNS
) -> DataFrame:
    """Map each spelling to its most frequent variant, ignoring case, padding and Unicode form."""
    spellings = (
        invoices.unpivot([], list(columns), "column_name", "raw_value")
        .filter(isnotnull("raw_value"))
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("row_count"))
        .withColumn("label", lower(normalize_nfc(trim("raw_value"))))
    )
    # Each window partition holds only the distinct spellings of a label, not its invoice rows.
    window = Window.partitionBy("column_name", "label").orderBy(
        desc("row_count"), "raw_value"
    )
    canonical = first("raw_value").over(window).alias("standard_value")
    return spellings.select("column_name", "raw_value", canonical, "row_count")
