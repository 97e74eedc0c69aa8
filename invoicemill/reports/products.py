"""Product reports: master data, sales rankings, price indexes and SKU alias groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    isnotnull,
    log,
    max_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from invoicemill.functions import utc
from invoicemill.functions.amounts import round_for_ranking, finite_or_null, finite_sum
from invoicemill.functions.groups import most_frequent
from invoicemill.functions.text import normalize_text
from invoicemill.operators.components import connected_components
from invoicemill.operators.quantiles import describe
from invoicemill.operators.running import (
    count_before,
    group_sum,
    sum_before,
    with_running_aggregates,
)
from invoicemill.operators.skew import salted_join
from invoicemill.schemas import KEY, PRODUCT, TOTAL
from invoicemill.session import checkpoint


def _drop_null_products(invoices: DataFrame) -> DataFrame:
    return invoices.filter(isnotnull(PRODUCT))


def _product_sales(invoices: DataFrame) -> DataFrame:
    return (
        _drop_null_products(invoices)
        .groupBy(PRODUCT)
        .agg(finite_sum(TOTAL).alias("total_sales"))
    )


def build_product_master(invoices: DataFrame) -> DataFrame:
    """Return each product's most frequent description and category, date range and latest price."""
    sales = _drop_null_products(invoices)
    description, category = (
        when(col("attribute") == name, col("value"))
        for name in ("product_description", "category")
    )
    attributes = (
        sales.unpivot(
            PRODUCT, ["product_description", "category"], "attribute", "value"
        )
        .groupBy(PRODUCT, "attribute", "value")
        .count()
        .groupBy(PRODUCT)
        .agg(
            most_frequent(description, "count").alias("product_description"),
            most_frequent(category, "count").alias("category"),
            count(description).alias("description_count"),
            count(category).alias("category_count"),
        )
    )
    has_date_and_price = isnotnull("date_of_invoice") & isnotnull("unity_price")
    recency_key = when(has_date_and_price, struct("date_of_invoice", KEY))
    history = sales.groupBy(PRODUCT).agg(
        F.min("date_of_invoice").alias("first_sold"),
        F.max("date_of_invoice").alias("last_sold"),
        max_by("unity_price", recency_key).alias("latest_price"),
    )
    return attributes.join(history, PRODUCT)


def best_sellers(invoices: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products by sales in each category, with their return rates.

    Spark also applies the row number limit before the shuffle, so it avoids shuffling an entire
    category into one partition.
    """
    by_sales = Window.partitionBy("category").orderBy(
        round_for_ranking("total_sales").desc(), PRODUCT
    )
    return (
        _drop_null_products(invoices)
        .groupBy("category", PRODUCT)
        .agg(
            finite_sum(TOTAL).alias("total_sales"),
            count("*").alias("total_orders"),
            (count_if("is_returned") / count("*")).alias("return_rate"),
        )
        .withColumn("sales_rank", row_number().over(by_sales))
        .filter(col("sales_rank") <= top_n)
        .select(
            "category",
            "sales_rank",
            PRODUCT,
            "total_sales",
            "total_orders",
            "return_rate",
        )
    )


def abc_classes(
    invoices: DataFrame, a_share: float = 0.8, b_share: float = 0.95
) -> DataFrame:
    """Rank products by sales and assign ABC classes by the sales share of higher-ranked products."""
    ranked = with_running_aggregates(
        _product_sales(invoices).filter(col("total_sales") > 0),
        keys=[],
        order=[round_for_ranking("total_sales").desc(), PRODUCT],
        products_above=count_before(),
        sales_above=sum_before("total_sales"),
        all_sales=group_sum("total_sales"),
    )
    share_above = col("sales_above") / col("all_sales")
    cumulative_share = (col("sales_above") + col("total_sales")) / col("all_sales")
    abc_class = (
        when(share_above < a_share, "A").when(share_above < b_share, "B").otherwise("C")
    )
    return ranked.select(
        PRODUCT,
        "total_sales",
        (col("products_above") + 1).alias("sales_rank"),
        cumulative_share.alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def price_index(invoices: DataFrame) -> DataFrame:
    """Compute a monthly price index (base 100) per category, unaffected by product mix.

    This is a chained Jevons index: each month's change is the geometric mean of the price ratios
    of products sold in both that month and the previous one. Monthly median prices limit the
    effect of outliers such as typos. Both windows run over one row per calendar month.
    """
    month_no = col("year") * 12 + col("month")
    previous_month = (
        Window.partitionBy("category", PRODUCT).orderBy(month_no).rangeBetween(-1, -1)
    )
    log_ratio = col("change")
    log_index = F.sum(zeroifnull(log_ratio)).over(
        Window.partitionBy("category").orderBy(month_no)
    )
    sales = (
        _drop_null_products(invoices)
        .filter(isnotnull("date_of_invoice") & (finite_or_null("unity_price") > 0))
        .withColumns(utc.year_and_month("date_of_invoice"))
    )
    return (
        describe(
            sales,
            ["category", PRODUCT, "year", "month"],
            finite_or_null("unity_price"),
            price=0.5,
        )
        .withColumn("change", log(col("price") / F.max("price").over(previous_month)))
        .groupBy("category", "year", "month")
        .agg(count(log_ratio).alias("matched_products"), avg(log_ratio).alias("change"))
        .withColumns(
            {"price_ratio": exp(log_ratio), "price_index": 100 * exp(log_index)}
        )
        .drop("change")
    )


def find_alias_groups(invoices: DataFrame) -> DataFrame:
    """Group SKUs into connected components by shared descriptions, with total sales per group."""
    edges = (
        invoices.select(PRODUCT, normalize_text("product_description"))
        .toDF("node", "link")
        .dropna()
    )
    components = connected_components(edges).toDF(PRODUCT, "component")
    members = checkpoint(
        _product_sales(invoices)
        .join(components, PRODUCT, "left")
        .withColumn("component", coalesce("component", PRODUCT))
    )
    groups = members.groupBy("component").agg(
        F.min(PRODUCT).alias("group_sku"),
        count("*").alias("group_size"),
        F.sum("total_sales").alias("group_sales"),
    )
    return salted_join(members, groups, ["component"]).drop("component", "total_sales")
