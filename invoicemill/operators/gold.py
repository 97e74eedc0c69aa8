"""Definitions of the five gold tables: their grouping keys and measures."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    format_string,
    lit,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from invoicemill.functions import utc
from invoicemill.schemas import DOUBLE, INT, LONG, STRING, TOTAL, build_schema

MONTH_KEYS = ("year", "month")
# The invoice columns required to build the gold tables.
GOLD_INPUTS = (
    "category",
    "fkid_customer",
    "date_of_invoice",
    "product_sku",
    "quantity",
    "is_returned",
    TOTAL,
)
MEASURE_TYPES = {
    "sales_total": DOUBLE,
    "sales_mean": DOUBLE,
    "units": LONG,
    "num_orders": LONG,
    "returns": LONG,
    "return_rate": DOUBLE,
}


def with_group_keys(invoices_df: DataFrame) -> DataFrame:
    """Add the derived grouping keys `year` and `month`."""
    return invoices_df.withColumns(utc.year_and_month("date_of_invoice"))


def aggregate_measures(invoices_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate all measures by `keys`. Spark prunes unselected measures and their inputs."""
    return (
        with_group_keys(invoices_df)
        .groupBy(*keys)
        .agg(
            F.sum(TOTAL).alias("sales_total"),
            avg(TOTAL).alias("sales_mean"),
            F.sum("quantity").alias("units"),
            count("*").alias("num_orders"),
            count_if("is_returned").alias("returns"),
        )
        .withColumn("return_rate", try_divide("returns", "num_orders"))
    )


@dataclass(frozen=True, eq=False)
class GoldTable:
    """A gold table's grouping keys, column-to-measure mapping and reconciliation column."""

    name: str
    keys: tuple[str, ...]
    columns: Mapping[str, str]
    control_column: str

    @property
    def schema(self) -> StructType:
        key_types = {key: INT if key in MONTH_KEYS else STRING for key in self.keys}
        measure_types = {
            column: MEASURE_TYPES[measure] for column, measure in self.columns.items()
        }
        return build_schema(**key_types, **measure_types)

    def select(self, measures_df: DataFrame) -> DataFrame:
        """Project the output of `aggregate_measures` onto this table's schema."""
        return measures_df.select(*self.keys, *self.columns.values()).toDF(
            *self.schema.names
        )

    def build(self, invoices_df: DataFrame) -> DataFrame:
        """Build this table from a batch or stream of validated invoices."""
        return self.select(aggregate_measures(invoices_df, self.keys))

    def stacked(self, df: DataFrame) -> DataFrame:
        """Convert this table's rows to a common schema so all five gold tables can be unioned."""
        group_key = col(self.keys[0])
        if self.keys == MONTH_KEYS:
            group_key = when(
                group_key.isNotNull(), format_string("%04d-%02d", *MONTH_KEYS)
            )
        col_by_measure = {measure: column for column, measure in self.columns.items()}
        measures = [
            col_by_measure.get(measure) or lit(None).cast(dtype)
            for measure, dtype in MEASURE_TYPES.items()
        ]
        stacked_df = df.select(lit(self.name), group_key, *measures)
        return stacked_df.toDF("gold_table", "group_key", *MEASURE_TYPES)


# The published names of the gold tables and of their columns.
SALES_BY_CATEGORY = GoldTable(
    "total_sales_by_category",
    keys=("category",),
    columns={"total_sales": "sales_total", "total_quantity": "units"},
    control_column="total_sales",
)
ORDERS_BY_CUSTOMER = GoldTable(
    "avg_order_by_customer",
    keys=("fkid_customer",),
    columns={
        "avg_order_value": "sales_mean",
        "num_orders": "num_orders",
        "total_revenue": "sales_total",
    },
    control_column="total_revenue",
)
SALES_BY_MONTH = GoldTable(
    "sales_by_month",
    keys=MONTH_KEYS,
    columns={"monthly_sales": "sales_total", "avg_order_value": "sales_mean"},
    control_column="monthly_sales",
)
SALES_BY_PRODUCT = GoldTable(
    "sales_by_product",
    keys=("product_sku",),
    columns={"total_quantity_sold": "units", "total_sales": "sales_total"},
    control_column="total_sales",
)
RETURNS_BY_PRODUCT = GoldTable(
    "returns_by_product",
    keys=("product_sku",),
    columns={
        "returns": "returns",
        "total_orders": "num_orders",
        "return_rate": "return_rate",
    },
    control_column="returns",
)
GOLD_TABLES = (
    SALES_BY_CATEGORY,
    ORDERS_BY_CUSTOMER,
    SALES_BY_MONTH,
    SALES_BY_PRODUCT,
    RETURNS_BY_PRODUCT,
)

# Tables with the same grouping keys share one aggregation.
TABLES_BY_KEYS = {
    table.keys: [other for other in GOLD_TABLES if other.keys == table.keys]
    for table in GOLD_TABLES
}
