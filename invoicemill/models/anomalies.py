"""Anomaly scoring of invoices against their product, customer and route peer groups.

Each feature is predicted with a one-way random-effects model: the leave-one-out group mean,
shrunk towards the global mean for small groups. Residuals are divided by the predictive standard
deviation, so a first order is not flagged just for lacking history. Leaving the invoice out of
its group mean stops an outlier from masking itself.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    rint,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from invoicemill.functions import ColumnOrName, as_column
from invoicemill.functions.amounts import RANKING_DECIMALS, finite_or_null
from invoicemill.operators.running import count_before, with_running_aggregates
from invoicemill.operators.skew import HotKeys
from invoicemill.reports.sales import ROUTE_KEYS
from invoicemill.schemas import KEY
from invoicemill.session import run_concurrently, write_scratch_table

# Maps each peer group's grouping keys to the features compared within that group.
PEER_GROUPS = {
    ROUTE_KEYS: ("shipping",),
    ("product_sku",): ("price", "discount"),
    ("fkid_customer",): ("units", "spending"),
}
MIN_VARIANCE = 1e-6


def _build_features() -> dict[str, Column]:
    """Build the features, scaling multiplicative amounts by asinh (log-like but defined at 0)."""
    price = finite_or_null("unity_price")
    return {
        "price": asinh(price),
        "discount": finite_or_null("percentage_discount"),
        "units": asinh("quantity"),
        "spending": asinh(price * col("quantity")),
        "shipping": finite_or_null("shipping_cost"),
    }


def _fit_peer_groups(
    invoices: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> tuple[HotKeys, DataFrame, dict[str, Column]]:
    """Return the hot keys, group statistics and z-score expressions to apply after the join."""
    aggs = [
        struct(
            count(name).alias("n"),
            F.sum(name).alias("sum"),
            var_pop(name).alias("variance"),
        ).alias(f"{name}_peers")
        for name in features
    ]
    group_stats = write_scratch_table(invoices.groupBy(*keys).agg(*aggs))
    components = group_stats.agg(
        *(_variance_components(col(f"{name}_peers")) for name in features)
    ).first()
    z_scores = {
        name: _z_score(name, *params) for name, params in zip(features, components)
    }
    return HotKeys.find(invoices, keys), group_stats, z_scores


def _variance_components(peer_stats: Column) -> Column:
    """Estimate the global mean, within-group variance and between-group variance."""
    n = peer_stats["n"]
    total_count = F.sum(peer_stats["n"])
    mean = try_divide(F.sum(peer_stats["sum"]), total_count)
    sum_squares_within = F.sum(n * peer_stats["variance"])
    sum_squares = sum_squares_within + F.sum(try_divide(peer_stats["sum"] ** 2, n))
    within_var = zeroifnull(
        try_divide(sum_squares_within, total_count - count_if(n > 0))
    )
    between_var = try_divide(sum_squares, total_count) - mean**2 - within_var
    floor = lit(MIN_VARIANCE)
    return array(
        zeroifnull(mean), greatest(within_var, floor), greatest(between_var, floor)
    )


def _z_score(
    feature: str, mean: float, within_var: float, between_var: float
) -> Column:
    value = col(feature)
    peer_stats = col(f"{feature}_peers")
    prior_weight = within_var / between_var
    effective_count = peer_stats["n"] - 1 + prior_weight
    expected = (peer_stats["sum"] - value + prior_weight * mean) / effective_count
    return zeroifnull((value - expected) / sqrt(within_var * (1 + 1 / effective_count)))


def _fast_round(value: ColumnOrName) -> Column:
    """Round with `rint`; Spark's `round` converts via decimal strings and is too slow per row."""
    return rint(as_column(value) * 10**RANKING_DECIMALS) / 10**RANKING_DECIMALS


def score_anomalies(invoices: DataFrame) -> DataFrame:
    """Return each invoice's `anomaly_score`, 1-based `anomaly_rank` and per-feature z-scores.

    The score is the L2 norm of the z-scores, which are returned as `<feature>_surprise`.
    `main_reason` is the feature with the largest absolute z-score. Missing values score 0.
    """
    features = _build_features()
    with_features = invoices.withColumns(features)
    fit_results = run_concurrently(
        invoices.sparkSession,
        (
            lambda group=group: _fit_peer_groups(with_features, *group)
            for group in PEER_GROUPS.items()
        ),
    )
    scored = with_features
    for hot_keys, group_stats, z_scores in fit_results:
        scored = hot_keys.join(scored, group_stats).withColumns(z_scores)

    top_feature = greatest(
        *(
            struct(F.abs(name).alias("size"), lit(name).alias("aspect"))
            for name in features
        )
    )
    scored = scored.select(
        KEY,
        _fast_round(sqrt(sum(col(name) ** 2 for name in features))).alias(
            "anomaly_score"
        ),
        when(top_feature["size"] > 0, top_feature["aspect"]).alias("main_reason"),
        *(_fast_round(name).alias(f"{name}_surprise") for name in features),
    )
    order = [desc("anomaly_score"), KEY]
    ranked = with_running_aggregates(
        write_scratch_table(scored), [], order, odder=count_before()
    )
    return ranked.select(
        KEY, (col("odder") + 1).alias("anomaly_rank"), *scored.columns[1:]
    )
