"""Second job: quarantine rows that fail validation and write the valid invoices."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from invoicemill.operators.rules import (
    DUPLICATE_KEY,
    Rule,
    find_violations,
    build_row_rules,
)
from invoicemill.operators.validation import candidates, find_duplicate_keys
from invoicemill.schemas import INVALID_KEY, KEY
from invoicemill.session import cached, run_concurrently
from invoicemill.sources import keyed
from invoicemill.sources.files import require_no_overlap
from invoicemill.sources.layers import read_layer, write_layer
from invoicemill.sources.quarantine import Quarantine


def quarantine_rule(
    invoices: DataFrame, quarantine: Quarantine, run_time: datetime, rule_name: str
) -> DataFrame:
    """Write the quarantine set for one built-in rule and return the stored result.

    The duplicate key set holds distinct invoice numbers; the other sets hold full rows.
    """
    if rule_name == DUPLICATE_KEY:
        violations = find_duplicate_keys(invoices).toDF(INVALID_KEY)
    else:
        rules_by_name = {rule.name: rule for rule in build_row_rules(run_time)}
        violations = invoices.filter(rules_by_name[rule_name].broken)
    return quarantine.replace_set(violations, run_time, rule_name)


def quarantine_violations(
    invoices: DataFrame,
    rules: Sequence[Rule],
    quarantine: Quarantine,
    run_time: datetime,
) -> DataFrame:
    """Quarantine all row-level rule violations in one pass and duplicate keys in another.

    Returns the stored duplicate keys so that callers do not have to recompute them.
    """
    violations = find_violations(invoices, rules)
    duplicate_keys, _ = run_concurrently(
        invoices.sparkSession,
        [
            lambda: quarantine_rule(invoices, quarantine, run_time, DUPLICATE_KEY),
            lambda: quarantine.replace_sets(
                violations, run_time, [rule.name for rule in rules]
            ),
        ],
    )
    return duplicate_keys.toDF(KEY)


def validate_and_quarantine(
    invoices: DataFrame,
    quarantine: Quarantine,
    run_time: datetime,
    extra_rules: Sequence[Rule] = (),
) -> DataFrame:
    """Quarantine the invalid rows in `invoices` and return the valid ones."""
    rules = [*build_row_rules(run_time), *extra_rules]
    duplicate_keys, candidate_rows = run_concurrently(
        invoices.sparkSession,
        [
            lambda: quarantine_violations(invoices, rules, quarantine, run_time),
            lambda: candidates(invoices, rules),
        ],
    )
    return candidate_rows.join(duplicate_keys, KEY, "left_anti")


def validate(
    spark: SparkSession,
    preprocessed: str,
    processed: str,
    quarantine: str,
    run_time: datetime,
    num_files: int | None = None,
    cache: bool = False,
    by_key: bool = False,
) -> DataFrame:
    """Validate preprocessed invoices, overwriting the day's quarantine and the processed layer.

    The input is fully scanned twice, but `cache` only helps on slow storage. `by_key` buckets the
    output by key, which avoids shuffling it in later joins with deliveries and corrections.
    """
    if by_key and num_files is not None:
        raise ValueError(
            "a layer by key has one file per shuffle partition, not `num_files`"
        )
    require_no_overlap(spark, preprocessed, processed)
    require_no_overlap(spark, preprocessed, quarantine)
    require_no_overlap(spark, quarantine, processed)
    with cached(read_layer(spark, preprocessed), cache) as invoices:
        valid = validate_and_quarantine(
            invoices, Quarantine(spark, quarantine), run_time
        )
        if by_key:
            return keyed.lay_out(valid, processed)
        return write_layer(valid, processed, num_files)
