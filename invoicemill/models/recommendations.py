"""Popularity-based product recommendations, weighted towards each customer's top category.

Products are ranked by time-decayed popularity, both per category and globally; the `shelf` column
identifies the ranking. A customer's candidates come from the top of the global ranking and of
their top category's, read just deep enough to skip products they have already purchased. The
result is exact, and cost scales with purchases rather than a customer-product cross join.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    equal_null,
    explode,
    isnull,
    least,
    lit,
    rint,
    row_number,
    sequence,
    try_divide,
    when,
)

from invoicemill.functions import utc
from invoicemill.functions.amounts import round_for_ranking
from invoicemill.functions.groups import most_frequent
from invoicemill.functions.text import normalize_text
from invoicemill.operators.running import (
    count_before,
    group_sum,
    max_before,
    sum_before,
    with_running_aggregates,
)
from invoicemill.operators.skew import HotKeys, salted_join
from invoicemill.schemas import CUSTOMER, PRODUCT
from invoicemill.session import checkpoint, write_scratch_table, get_shuffle_partitions

HALF_LIFE_DAYS = 180
# Weight of global popularity, expressed as an equivalent number of the customer's own orders.
GLOBAL_PRIOR_STRENGTH = 2
FRONT = 32
CHUNK = 4_096


def aggregate_purchases(invoices: DataFrame) -> DataFrame:
    """Return one row per customer and product, with its `category`, `orders` and `last_bought`."""
    return (
        invoices.dropna(subset=[CUSTOMER, PRODUCT, "date_of_invoice"])
        .groupBy(CUSTOMER, PRODUCT)
        .agg(
            F.min("category").alias("category"),
            F.count("*").alias("orders"),
            F.max("date_of_invoice").alias("last_bought"),
        )
    )


def recommend(purchases: DataFrame, as_of: datetime, count: int = 10) -> DataFrame:
    """Return the top `count` unpurchased products per customer in `aggregate_purchases` output."""
    rankings = checkpoint(_rank_products_by_popularity(purchases, as_of))
    candidate_ranks = _get_candidate_ranks(purchases, rankings, count)
    candidates = HotKeys(["shelf", "place"], is_hot=col("place") < FRONT).join(
        candidate_ranks, rankings
    )
    # Round off floating-point noise, which depends on the order in which popularity was summed.
    score = rint(F.sum("score") * 1e12).alias("score")
    scores = (
        candidates.select(
            CUSTOMER, PRODUCT, (col("taste") * col("chance")).alias("score")
        )
        .unionByName(
            purchases.select(CUSTOMER, PRODUCT, "orders"), allowMissingColumns=True
        )
        .groupBy(CUSTOMER, PRODUCT)
        .agg(score, F.count("orders").alias("owned"))
        .filter(col("owned") == 0)
    )
    top_products = _top_n_per_customer(scores, [desc("score"), col(PRODUCT)], count)
    return top_products.select(CUSTOMER, "list_rank", PRODUCT)


def count_hits(recommended: DataFrame, holdout_invoices: DataFrame) -> int:
    """Count the recommendations that were purchased in the holdout period."""
    holdout_pairs = holdout_invoices.select(CUSTOMER, PRODUCT).distinct()
    return recommended.join(holdout_pairs, [CUSTOMER, PRODUCT]).count()


def count_baseline_hits(
    purchases: DataFrame, holdout_invoices: DataFrame, count: int = 10
) -> int:
    """Count hits for a baseline that recommends the top `count` unpurchased products by buyers.

    The lists are never materialized: a product counts as recommended if fewer than `count`
    products that the customer has not purchased rank above it.
    """
    buyer_counts = purchases.groupBy(PRODUCT).count()
    ranking = with_running_aggregates(
        buyer_counts, [], [desc("count"), PRODUCT], place=count_before()
    )
    holdout_pairs = (
        holdout_invoices.select(CUSTOMER, PRODUCT, lit(0)).dropna().distinct()
    )
    pairs = purchases.select(CUSTOMER, PRODUCT, lit(1).alias("owned")).union(
        holdout_pairs
    )
    ranked = with_running_aggregates(
        HotKeys.find(purchases, [PRODUCT]).join(
            pairs, write_scratch_table(ranking.drop("count"))
        ),
        HotKeys.find(purchases, [CUSTOMER]),
        order=["place", desc("owned")],
        owned_above=sum_before("owned"),
        last_owned_place=max_before(when(col("owned") == 1, col("place"))),
        all_owned=group_sum("owned"),
    )
    is_new_purchase = (col("owned") == 0) & ~equal_null("place", "last_owned_place")
    is_recommended = (col("all_owned") > 0) & (
        col("place") - col("owned_above") < count
    )
    return ranked.filter(is_new_purchase & is_recommended).count()


def _rank_products_by_popularity(purchases: DataFrame, as_of: datetime) -> DataFrame:
    """Rank products by time-decayed popularity, per category and globally (null `shelf`).

    `place` is the 0-based rank and `chance` is the product's share of that ranking's popularity.
    """
    age_days = datediff(utc.day(utc.as_timestamp(as_of)), utc.day("last_bought"))
    products = checkpoint(
        purchases.groupBy(PRODUCT, normalize_text("category").alias("category"))
        .agg(F.sum(F.pow(0.5, age_days / HALF_LIFE_DAYS)).alias("popularity"))
        .groupBy(PRODUCT)
        .agg(
            coalesce(most_frequent("category", "popularity"), lit("")).alias(
                "category"
            ),
            F.sum("popularity").alias("popularity"),
        )
        .select(
            explode(array("category", lit(None))).alias("shelf"), PRODUCT, "popularity"
        )
    )
    ranked = with_running_aggregates(
        products,
        keys=["shelf"],
        order=[round_for_ranking("popularity").desc(), PRODUCT],
        place=count_before(),
        shelf_popularity=group_sum("popularity"),
    )
    popularity_share = try_divide("popularity", "shelf_popularity").alias("chance")
    return ranked.select("shelf", "place", PRODUCT, popularity_share)


def _get_candidate_ranks(
    purchases: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """List enough ranks in each customer's two rankings to cover `count` unpurchased products."""
    purchased_in_top = count_if(col("place") < FRONT)
    num_to_skip = when(purchased_in_top + count <= FRONT, purchased_in_top)
    customer_stats = (
        salted_join(purchases, rankings.drop("chance"), [PRODUCT])
        .groupBy(CUSTOMER, "shelf")
        .agg(
            F.sum("orders").alias("orders"),
            (num_to_skip.otherwise(F.count("*")) + count).alias("depth"),
        )
    )
    customer_stats = _top_n_per_customer(
        customer_stats, [desc("orders"), col("shelf")], 2
    )
    affinity = when(isnull("shelf"), GLOBAL_PRIOR_STRENGTH).otherwise(col("orders"))

    # Chunk the rank range so that a customer with millions of products is spread over many tasks.
    chunk_starts = sequence(lit(0), col("depth") - 1, lit(CHUNK))
    chunk_end = least(col("start") + CHUNK, col("depth")) - 1
    return (
        customer_stats.withColumn("start", explode(chunk_starts))
        .repartition(get_shuffle_partitions(purchases.sparkSession), CUSTOMER, "start")
        .select(CUSTOMER, "shelf", affinity, explode(sequence("start", chunk_end)))
        .toDF(CUSTOMER, "shelf", "taste", "place")
    )


def _top_n_per_customer(rows: DataFrame, order: list[Column], count: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy(CUSTOMER).orderBy(*order))
    return rows.withColumn("list_rank", rank).filter(col("list_rank") <= count)
