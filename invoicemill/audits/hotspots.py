"""Find the days and sources with unusually high rule violation rates."""

from datetime import datetime
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    get,
    greatest,
    grouping,
    isnull,
    lit,
    log,
    map_from_arrays,
    row_number,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from invoicemill.functions import utc
from invoicemill.functions.amounts import round_for_ranking
from invoicemill.functions.text import join_matching_names
from invoicemill.operators.rules import FUTURE_DATE, MISSING_FIELD, build_row_rules
from invoicemill.session import checkpoint

# Dimensions that identify the source system or shift that produced a row.
SLICE_COLUMNS = ("invoice_day", "warehouse_location", "slaes_channel", "payment_method")


def _log_likelihood_ratio(flagged: Column, total: Column, base_rate: Column) -> Column:
    """Return the binomial log-likelihood ratio of a slice's observed rate against the base rate."""

    def term(observed: Column, expected: Column) -> Column:
        return zeroifnull(observed * log(try_divide(observed, expected)))

    return term(flagged, total * base_rate) + term(
        total - flagged, total * (1 - base_rate)
    )


def find_violation_hotspots(
    invoices: DataFrame, run_time: datetime, min_surprise: float = 12
) -> DataFrame:
    """Find slices by one or two `SLICE_COLUMNS` with significant excess violations of a row rule.

    Under the base rate (`usual_rate`), the probability of that many flagged rows is at most
    exp(-`surprise`). The base rate is the rule's overall rate or, for a two-column slice, the
    highest of that and its two marginal rates. Slices whose day itself violates the rule are
    uninformative and excluded. Columns not listed in `sliced_by` are null. Invoices are scanned
    once and pre-aggregated, so only the aggregated counts are expanded into grouping sets.
    """
    rules = build_row_rules(run_time)
    rule_names = [rule.name for rule in rules]
    counts = checkpoint(
        invoices.withColumn("invoice_day", utc.day("date_of_invoice"))
        .groupBy(*SLICE_COLUMNS)
        .agg(
            count("*").alias("total_rows"),
            *(count_if(rule.broken).alias(rule.name) for rule in rules),
        )
    )
    rates = (try_divide(F.sum(name), F.sum("total_rows")) for name in rule_names)
    rate_by_rule = counts.agg(map_from_arrays(lit(rule_names), array(*rates))).scalar()
    subsets = [
        list(subset) for size in (1, 2) for subset in combinations(SLICE_COLUMNS, size)
    ]
    slice_keys = (
        when(grouping(x) == 0, array(col(x).cast("string"))) for x in SLICE_COLUMNS
    )
    slices = counts.groupingSets(subsets, *SLICE_COLUMNS).agg(
        array(*slice_keys).alias("halves"),
        join_matching_names(
            {name: grouping(name) == 0 for name in SLICE_COLUMNS}
        ).alias("sliced_by"),
        *(F.sum(name).alias(name) for name in ("total_rows", *rule_names)),
    )

    flagged = col("flagged_rows")
    total = col("total_rows")
    base_rate = col("usual_rate")
    id_columns = ["sliced_by", *SLICE_COLUMNS, "total_rows"]
    rank_window = Window.partitionBy("rule_name").orderBy(
        round_for_ranking("surprise").desc(), *id_columns
    )
    rule, slice_keys = col("rule_name"), array_compact("halves")
    is_date_check = (rule == FUTURE_DATE) | (
        (rule == MISSING_FIELD) & isnull("invoice_day")
    )
    marginal_windows = (
        Window.partitionBy(rule, "sliced_by", get(slice_keys, i)) for i in (0, 1)
    )
    marginal_rates = (
        when(
            F.size(slice_keys) == 2,
            F.sum(flagged).over(window) / F.sum(total).over(window),
        )
        for window in marginal_windows
    )
    overall_rate = try_element_at(rate_by_rule, rule)
    return (
        slices.unpivot([*id_columns, "halves"], rule_names, "rule_name", "flagged_rows")
        .filter(~(col("sliced_by").contains("invoice_day") & is_date_check))
        .withColumn("usual_rate", overall_rate)
        .withColumn("usual_rate", greatest(base_rate, *marginal_rates))
        .withColumn("surprise", _log_likelihood_ratio(flagged, total, base_rate))
        .filter((flagged > total * base_rate) & (col("surprise") >= min_surprise))
        .withColumn("hotspot_rank", row_number().over(rank_window))
        .select(
            "rule_name", "hotspot_rank", *id_columns, flagged, base_rate, "surprise"
        )
    )
