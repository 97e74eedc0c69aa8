"""Market basket analysis on the multi-line invoices that validation discards."""

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    flatten,
    lit,
    size,
    sort_array,
    try_divide,
)

from invoicemill.operators.skew import HotKeys, salted_join
from invoicemill.schemas import KEY, PRODUCT
from invoicemill.session import checkpoint, write_scratch_table

BASKET_KEYS = [KEY, "date_of_invoice"]


def find_frequent_itemsets(
    invoices: DataFrame,
    min_support: float = 0.0005,
    min_baskets: int = 3,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of two to `max_size` products in multi-product baskets.

    MLlib's PrefixSpan grows itemsets from frequent prefixes, which avoids exploding baskets into
    pairs. Unlike FP-growth, it stops at `max_size`; otherwise one large basket ordered three times
    would generate all of its subsets. Infrequent products are filtered out before `collect_list`,
    which bounds each list at the mean basket size divided by `min_support`.
    """
    items = invoices.select(*BASKET_KEYS, PRODUCT).dropna()
    is_multi_product = (F.min(PRODUCT) != F.max(PRODUCT)).alias("is_mixed")
    multi_product_keys = write_scratch_table(
        items.groupBy(BASKET_KEYS).agg(is_multi_product).filter("is_mixed")
    )
    basket_items = checkpoint(
        HotKeys.find(items, BASKET_KEYS)
        .join(items, multi_product_keys, "left_semi")
        .distinct()
    )
    num_baskets = multi_product_keys.count()
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * num_baskets))

    frequent_products = (
        basket_items.groupBy(PRODUCT).count().filter(col("count") >= min_count)
    )
    baskets = checkpoint(
        salted_join(basket_items, frequent_products, [PRODUCT], "left_semi")
        .groupBy(BASKET_KEYS)
        .agg(collect_list(PRODUCT).alias("products"))
        .filter(size("products") > 1)
        .select(array("products").alias("sequence"))
    )
    # MLlib rounds fractional support up to a whole count; subtracting 0.5 gives exactly min_count.
    adjusted_support = min(1.0, (min_count - 0.5) / max(baskets.count(), 1))
    prefix_span = PrefixSpan(minSupport=adjusted_support, maxPatternLength=max_size)
    products = sort_array(flatten("sequence"))
    return (
        prefix_span.findFrequentSequentialPatterns(baskets)
        .select(products, size(products), "freq", try_divide("freq", lit(num_baskets)))
        .toDF("products", "set_size", "baskets", "support")
        .filter((col("set_size") > 1) & (col("baskets") >= min_count))
    )
