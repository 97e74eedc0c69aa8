"""Model the validated invoices as a star schema, which most BI tools expect.

A narrow fact table holds the measures and references dimension tables by integer surrogate keys.
Dimensions are append-only, so surrogate keys are stable across loads.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from invoicemill.operators.frames import null_safe_join
from invoicemill.operators.running import count_before, with_running_aggregates
from invoicemill.operators.skew import HotKeys
from invoicemill.schemas import LONG, concat_schemas, build_schema
from invoicemill.session import run_concurrently
from invoicemill.sources import files
from invoicemill.sources.layers import append_layer, read_layer, write_layer

FACT_TABLE = "sales_facts"


@dataclass(frozen=True)
class Dimension:
    """A dimension table with a surrogate key per combination of `columns`, including nulls."""

    name: str
    key: str
    columns: tuple[str, ...]

    def extend(self, invoices: DataFrame, star: str) -> DataFrame:
        """Assign surrogate keys to new members, append them, and return the full dimension."""
        spark = invoices.sparkSession
        path = f"{star}/{self.name}"
        members = invoices.select(*self.columns).distinct()
        max_key = 0
        reader = spark.read.schema(
            concat_schemas(build_schema(**{self.key: LONG}), members.schema)
        )
        if files.exists(spark, path):
            existing_members = reader.parquet(path)
            members = null_safe_join(
                members, existing_members, self.columns, "left_anti"
            )
            max_key = existing_members.agg(zeroifnull(F.max(self.key))).first()[0]
        indexed_members = with_running_aggregates(
            members, [], self.columns, place=count_before()
        )
        surrogate_key = (col("place") + max_key + 1).alias(self.key)
        append_layer(indexed_members.select(surrogate_key, *self.columns), path)
        return reader.parquet(path)


# Smallest first: each join replaces strings with an integer key, so later joins shuffle less data.
DIMENSIONS = (
    Dimension(
        "terms", "terms_key", ("payment_method", "slaes_channel", "order_priority")
    ),
    Dimension(
        "routes", "route_key", ("shipment_provider", "warehouse_location", "country")
    ),
    Dimension(
        "products", "product_key", ("product_sku", "product_description", "category")
    ),
    Dimension("customers", "customer_key", ("fkid_customer",)),
)


def build_star(spark: SparkSession, processed: str, star: str) -> DataFrame:
    """Append new dimension members from `processed` and overwrite the fact table under `star`.

    Returns the written fact table. Concurrent writers are not supported.
    """
    files.require_no_overlap(spark, processed, star)
    invoices = read_layer(spark, processed)

    def prepare_join(dimension: Dimension) -> tuple[HotKeys, DataFrame]:
        return HotKeys.find(invoices, dimension.columns), dimension.extend(
            invoices, star
        )

    fact_df = invoices
    for hot_keys, dim_df in run_concurrently(
        spark, (partial(prepare_join, d) for d in DIMENSIONS)
    ):
        fact_df = hot_keys.join(fact_df, dim_df).drop(*hot_keys.keys)
    return write_layer(fact_df, f"{star}/{FACT_TABLE}")
