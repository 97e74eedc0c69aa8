"""Sales reports by period, category and route."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    get,
    getbit,
    isnotnull,
    lit,
    regr_slope,
    try_divide,
    when,
    year,
)

from invoicemill.functions import utc
from invoicemill.functions.amounts import finite_or_null, finite_sum, sum_or_zero
from invoicemill.operators.quantiles import describe
from invoicemill.schemas import CUSTOMER, PRODUCT, TOTAL
from invoicemill.session import checkpoint, get_shuffle_partitions

CUBE_DIMENSIONS = ("year", "category", "country", "slaes_channel")
CUBE_INVOICES_PER_TASK = 100_000
ROUTE_KEYS = ("shipment_provider", "warehouse_location", "country", "order_priority")


def _repartition_by_customer(cells: DataFrame, num_invoices: int) -> DataFrame:
    """Repartition cube cells by customer, scaling the partition count with `num_invoices`.

    Spark would size partitions from the shuffled data, before its 16-fold expansion. Automatic
    sizing is therefore used only when all cells would fit in one task.
    """
    if num_invoices <= CUBE_INVOICES_PER_TASK:
        return cells.repartition(CUSTOMER)
    spark = cells.sparkSession
    min_partitions = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return cells.repartition(
        max(min_partitions, math.ceil(num_invoices / CUBE_INVOICES_PER_TASK)), CUSTOMER
    )


def cube(invoices: DataFrame) -> DataFrame:
    """Aggregate orders, exact distinct customers and sales for every subset of `CUBE_DIMENSIONS`.

    The built-in `cube` with a distinct count would shuffle 16 copies of each customer's cells.
    Instead, cells are repartitioned by customer once, then exploded and aggregated within each
    partition. Skew is bounded: even the largest customer has fewer cells than the result has rows.
    """
    # Each grouping set is a bitmask in which bit n is set if dimension n is included.
    grouping_set_names = [
        ",".join(name for bit, name in enumerate(CUBE_DIMENSIONS) if mask >> bit & 1)
        for mask in range(2 ** len(CUBE_DIMENSIONS))
    ]
    masked_dimensions = {
        name: when(getbit("subset", lit(bit)) == 1, col(name))
        for bit, name in enumerate(CUBE_DIMENSIONS)
    }
    return (
        invoices.withColumns(utc.year_and_month("date_of_invoice"))
        .groupBy(CUSTOMER, *CUBE_DIMENSIONS)
        .agg(count("*").alias("orders"), finite_sum(TOTAL).alias("sales"))
        .transform(_repartition_by_customer, invoices.count())
        .withColumn("subset", explode(lit(list(range(len(grouping_set_names))))))
        .withColumns(masked_dimensions)
        .groupBy(CUSTOMER, "subset", *CUBE_DIMENSIONS)
        .agg(F.sum("orders").alias("orders"), F.sum("sales").alias("sales"))
        .groupBy("subset", *CUBE_DIMENSIONS)
        .agg(
            F.sum("orders").alias("num_orders"),
            count(CUSTOMER).alias("customers"),
            F.sum("sales").alias("total_sales"),
        )
        .select(get(lit(grouping_set_names), "subset").alias("grouped_by"), "*")
        .drop("subset")
    )


def monthly_growth(invoices: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year ratios and year-to-date sales per category."""
    monthly = (
        invoices.filter(isnotnull("date_of_invoice"))
        .withColumns(utc.year_and_month("date_of_invoice"))
        .groupBy("category", "year", "month")
        .agg(finite_sum(TOTAL).alias("monthly_sales"))
    )
    month_window = Window.partitionBy("category").orderBy(
        col("year") * 12 + col("month")
    )
    ytd_window = Window.partitionBy("category", "year").orderBy("month")

    def growth_ratio(lag_months: int) -> Column:
        baseline = F.sum("monthly_sales").over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )
        return try_divide("monthly_sales", baseline)

    return monthly.withColumns(
        {
            "month_ratio": growth_ratio(1),
            "year_ratio": growth_ratio(12),
            "year_to_date": F.sum("monthly_sales").over(ytd_window),
        }
    )


def sales_bridge(invoices: DataFrame) -> DataFrame:
    """Decompose each category's year-over-year change in gross sales into four additive effects.

    For products sold in both years, `volume_effect` is the change in units at the prior year's
    mean price, and `price_effect` is the remainder. A category present in only one of the two
    years has sales of 0 in the other. Only the first year of the dataset is omitted.
    """
    price = finite_or_null("unity_price")
    is_sale = isnotnull("date_of_invoice") & (col("quantity") > 0)
    yearly = checkpoint(
        invoices.filter(is_sale & price.isNotNull())
        .groupBy("category", PRODUCT, year(utc.day("date_of_invoice")).alias("year"))
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(price * col("quantity")).alias("sales"),
        )
    )
    first_year, last_year = yearly.agg(F.min("year"), F.max("year")).first()
    # Emit each year's totals twice: as its own current values and as the next year's prior values.
    year_pairs = (
        yearly.withColumn("lag", explode(lit([0, 1])))
        .groupBy("category", PRODUCT, (col("year") + col("lag")).alias("year"))
        .agg(
            *(
                F.sum(when(col("lag") == lag, col(measure))).alias(
                    f"{measure}_{period}"
                )
                for lag, period in enumerate(("now", "before"))
                for measure in ("units", "sales")
            )
        )
    )
    current_sales = col("sales_now")
    prior_sales = col("sales_before")
    sales_at_prior_price = col("units_now") * (prior_sales / col("units_before"))
    return (
        year_pairs.groupBy("category", "year")
        .agg(
            sum_or_zero(prior_sales).alias("sales_before"),
            sum_or_zero(sales_at_prior_price - prior_sales).alias("volume_effect"),
            sum_or_zero(current_sales - sales_at_prior_price).alias("price_effect"),
            sum_or_zero(when(prior_sales.isNull(), current_sales)).alias(
                "new_products_effect"
            ),
            sum_or_zero(when(current_sales.isNull(), -prior_sales)).alias(
                "lost_products_effect"
            ),
            sum_or_zero(current_sales).alias("sales_now"),
        )
        .filter((col("year") > lit(first_year)) & (col("year") <= lit(last_year)))
    )


def net_sales(invoices: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Compute monthly sales per category net of discounts, alongside the stored totals.

    Stored totals are computed from the raw strings and multiply by the discount instead of
    subtracting it. `mismatched_rows` counts totals that differ by more than `tolerance` when
    recomputed from the typed columns. Rows with a null or non-finite amount are skipped.
    """
    gross = finite_or_null("unity_price") * col("quantity")
    discount = finite_or_null("percentage_discount")
    shipping = finite_or_null("shipping_cost")
    deviation = F.abs(gross * discount + shipping - finite_or_null(TOTAL))
    is_priced = deviation.isNotNull()
    amounts = {
        "gross_sales": gross,
        "net_sales": gross * (1 - discount) + shipping,
        "reported_sales": col(TOTAL),
    }
    return (
        invoices.withColumns(utc.year_and_month("date_of_invoice"))
        .groupBy("year", "month", "category")
        .agg(
            count_if(is_priced).alias("priced_rows"),
            count_if(~is_priced).alias("skipped_rows"),
            *(
                sum_or_zero(when(is_priced, value)).alias(name)
                for name, value in amounts.items()
            ),
            count_if(deviation > tolerance).alias("mismatched_rows"),
        )
    )


def discount_response(invoices: DataFrame, min_orders: int = 30) -> DataFrame:
    """Compute the least-squares slope of order quantity on discount per category."""
    discount = col("percentage_discount").cast("double")
    can_fit = (count("*") >= min_orders) & (F.min(discount) < F.max(discount))
    return (
        invoices.filter(isnotnull("quantity") & discount.between(0, 1))
        .groupBy("category")
        .agg(
            count("*").alias("num_orders"),
            avg(discount).alias("mean_discount"),
            avg("quantity").alias("mean_quantity"),
            when(can_fit, regr_slope("quantity", discount)).alias("slope"),
        )
    )


def route_costs(invoices: DataFrame) -> DataFrame:
    """Compute the mean, exact median and 95th percentile of shipping cost per route."""
    costs = describe(
        invoices,
        ROUTE_KEYS,
        finite_or_null("shipping_cost"),
        median_cost=0.5,
        p95_cost=0.95,
    )
    return costs.withColumnsRenamed(
        {
            "row_count": "shipments",
            "value_count": "costed_shipments",
            "mean": "mean_cost",
        }
    )
