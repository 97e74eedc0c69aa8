"""Approximate distinct customer and product counts using mergeable HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    when,
    xxhash64,
)

from invoicemill.functions import utc

# 2**13 registers take 4 KB and give a standard error of about 1.1%.
HLL_LG_CONFIG_K = 13
DISTINCT_COUNT_COLUMNS = {"customers": "fkid_customer", "products": "product_sku"}
MONTH_KEYS = ["country", "year", "month"]


def _build_hll_sketch(column: str) -> Column:
    # HLL sketches ignore empty strings, so hash the values first to include them in the count.
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), HLL_LG_CONFIG_K)


def build_monthly_sketches(invoices: DataFrame) -> DataFrame:
    """Return the order count and the customer and product sketches per country and month."""
    return (
        invoices.filter(isnotnull("date_of_invoice"))
        .withColumns(utc.year_and_month("date_of_invoice"))
        .groupBy(MONTH_KEYS)
        .agg(
            count("*").alias("num_orders"),
            *(
                _build_hll_sketch(column).alias(name)
                for name, column in DISTINCT_COUNT_COLUMNS.items()
            ),
        )
    )


def roll_up(sketches: DataFrame) -> DataFrame:
    """Merge sketches into estimates at each `grain`: `month` and `year` per country, and `all`."""
    grain = when(grouping("year") == 1, "all").when(grouping("month") == 1, "year")
    return (
        sketches.groupingSets([MONTH_KEYS, ["country", "year"], []], *MONTH_KEYS)
        .agg(
            grain.otherwise("month").alias("grain"),
            F.sum("num_orders").alias("num_orders"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in DISTINCT_COUNT_COLUMNS
            ),
        )
        .select("grain", *MONTH_KEYS, "num_orders", *DISTINCT_COUNT_COLUMNS)
    )
