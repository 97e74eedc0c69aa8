"""Tests for data quality rules, the quarantine and the processed layer."""

import math
from datetime import timedelta, timezone

import pytest
from pyspark.sql.functions import col, isnull, lit

from invoicemill.operators.rules import RULE_NAMES, Rule
from invoicemill.plans import configured_rules
from invoicemill.plans.configured_rules import check_configured_rules
from invoicemill.plans.validate import validate_and_quarantine, validate
from invoicemill.plans.whole_invoices import validate_whole_invoices
from invoicemill.schemas import (
    INVALID_KEY_SCHEMA,
    INVOICE_SCHEMA,
    KEY,
    RULE_SCHEMA,
    SchemaError,
)
from invoicemill.sources.quarantine import Quarantine, run_date
from tests.building import (
    RUN_TIME,
    utc_datetime,
    create_df,
    make_invoice,
    write_parquet,
)
from tests.comparing import assert_rows_equal

# Each case is (row, expected quarantine sets, is_valid).
CASES = [
    (make_invoice("flawless"), [], True),
    (make_invoice("", shipping_cost=None, category=None), [], True),
    (make_invoice("no discount", percentage_discount=-0.0), [], True),
    (make_invoice("full discount", percentage_discount=1.0), [], True),
    (make_invoice("NaN price", unity_price=math.nan), [], True),
    (make_invoice("just in time", date_of_invoice=RUN_TIME), [], True),
    (make_invoice("no customer", fkid_customer=None), ["null_rows"], True),
    (
        make_invoice("return of nothing", is_returned=True, quantity=None),
        ["null_rows"],
        True,
    ),
    (
        make_invoice("too early", date_of_invoice=utc_datetime("2026-01-01 00:00:01")),
        ["unvalid_dates"],
        False,
    ),
    (make_invoice("high discount", percentage_discount=1.5), ["wrong_discount"], False),
    (
        make_invoice("NaN discount", percentage_discount=math.nan),
        ["wrong_discount"],
        False,
    ),
    (
        make_invoice("surcharge", percentage_discount=-0.25),
        ["wrong_discount", "negative_values"],
        False,
    ),
    (
        make_invoice("credit note", is_returned=True, quantity=-1),
        ["negative_values"],
        False,
    ),
    (
        make_invoice("return", is_returned=True, quantity=0),
        ["logical_constistency"],
        False,
    ),
    (make_invoice(None), ["null_invoice"], False),
    (
        make_invoice(None, shipping_cost=-1.0),
        ["null_invoice", "negative_values"],
        False,
    ),
    (make_invoice("twice"), [], False),
    (make_invoice("twice"), [], False),
    (make_invoice("Twice"), [], True),
]
ROWS = [row for row, _, _ in CASES]
VALID_ROWS = [row for row, _, is_valid in CASES if is_valid]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that validates rows, reusing the same processed and quarantine paths."""

    def run_validation(rows, run_time=RUN_TIME, **options):
        source_path = write_parquet(tmp_path / "typed.parquet", rows)
        processed_path = str(tmp_path / "processed")
        quarantine_path = str(tmp_path / "quarantine")
        return validate(
            spark, source_path, processed_path, quarantine_path, run_time, **options
        )

    return run_validation


@pytest.fixture
def quarantine(spark, tmp_path) -> Quarantine:
    return Quarantine(spark, str(tmp_path / "quarantine"))


def test_routes_rows_to_processed_layer_and_quarantine(spark, run, quarantine):
    assert_rows_equal(run(ROWS), create_df(spark, VALID_ROWS))
    for rule_name in set(RULE_NAMES) - {"duplicates_invoice"}:
        expected_rows = [
            row for row, violated_rules, _ in CASES if rule_name in violated_rules
        ]
        assert_rows_equal(
            quarantine.read_set(RUN_TIME, rule_name), create_df(spark, expected_rows)
        )
    duplicate_keys_df = quarantine.read_set(RUN_TIME, "duplicates_invoice")
    assert duplicate_keys_df.schema == INVALID_KEY_SCHEMA
    assert_rows_equal(duplicate_keys_df, [("twice",), (None,)])


def test_valid_rows_pass_revalidation(spark, run):
    assert_rows_equal(run(VALID_ROWS), create_df(spark, VALID_ROWS))


def test_rerun_overwrites_only_its_own_date_partition(run, quarantine):
    previous_day = RUN_TIME - timedelta(days=1)
    run(ROWS, previous_day)
    run(ROWS)
    run([make_invoice("high discount", percentage_discount=2.0)])
    counts_df = quarantine.set_sizes(
        [previous_day, RUN_TIME], ["wrong_discount", "null_invoice"]
    )
    assert_rows_equal(
        counts_df,
        [
            ("25-12-31", "wrong_discount", 3),
            ("25-12-31", "null_invoice", 2),
            ("26-01-01", "wrong_discount", 1),
            ("26-01-01", "null_invoice", 0),
        ],
    )
    assert quarantine.set_names(RUN_TIME) == sorted(RULE_NAMES)
    assert quarantine.read_set(RUN_TIME, "null_invoice").schema == INVOICE_SCHEMA


def test_run_date_uses_utc():
    assert run_date(RUN_TIME.astimezone(timezone(timedelta(hours=-5)))) == "26-01-01"
    assert run_date(RUN_TIME.replace(tzinfo=None)) == "26-01-01"


def test_releases_cache_and_respects_num_files(spark, run):
    valid_df = run(
        [make_invoice(str(number)) for number in range(60)], num_files=3, cache=True
    )
    assert (valid_df.count(), len(valid_df.inputFiles())) == (60, 3)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_rejects_source_with_mismatched_schema(spark, tmp_path):
    source_path = str(tmp_path / "typed")
    mismatched_df = (
        create_df(spark, ROWS).drop("country").withColumn("quantity", lit("4"))
    )
    mismatched_df.write.parquet(source_path)
    with pytest.raises(
        SchemaError, match="quantity is string, not int; country is missing"
    ):
        validate(
            spark,
            source_path,
            str(tmp_path / "processed"),
            str(tmp_path / "sets"),
            RUN_TIME,
        )


def test_rules_can_be_added_in_code(spark, quarantine):
    rows = [
        make_invoice("1"),
        make_invoice("2", quantity=900),
        make_invoice("3", country=None),
    ]
    extra_rules = [
        Rule("bulk_order", col("quantity") > 100),
        Rule("no_country", isnull("country"), rejects=False),
    ]
    valid_df = validate_and_quarantine(
        create_df(spark, rows), quarantine, RUN_TIME, extra_rules
    )
    assert_rows_equal(valid_df.select(KEY), [("1",), ("3",)])
    violations_df = quarantine.read_invoices().select("rule_name", KEY)
    assert_rows_equal(violations_df, [("bulk_order", "2"), ("no_country", "3")])


def _run_configured_rules(spark, tmp_path, quarantine, rule_configs):
    rows = [
        make_invoice("1"),
        make_invoice("2", quantity=900, country=None),
        make_invoice("3", country=None),
    ]
    source_path = write_parquet(tmp_path / "typed.parquet", rows)
    rules_path = write_parquet(tmp_path / "rules.parquet", rule_configs, RULE_SCHEMA)
    output_path = str(tmp_path / "kept")
    return check_configured_rules(
        spark, source_path, rules_path, output_path, quarantine.root, RUN_TIME
    )


MAX_QUANTITY_RULE = {
    "rule_id": 1,
    "target_column": "quantity",
    "check_kind": "range",
    "max_value": 100.0,
    "rejects": True,
}
COUNTRY_NOT_NULL_RULE = {
    "rule_id": 2,
    "target_column": "country",
    "check_kind": "not_null",
}


def test_configured_rules_reflect_rule_table_changes(spark, tmp_path, quarantine):
    counts_df = _run_configured_rules(
        spark, tmp_path, quarantine, [MAX_QUANTITY_RULE, COUNTRY_NOT_NULL_RULE]
    )
    assert_rows_equal(counts_df, [(1, True, 1, 0), (2, True, 2, 1)])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "kept")).select(KEY), [("1",), ("3",)]
    )

    assert_rows_equal(
        _run_configured_rules(spark, tmp_path, quarantine, [COUNTRY_NOT_NULL_RULE]),
        [(2, True, 2, 2)],
    )
    assert quarantine.read_set(RUN_TIME, "configured_1").isEmpty()


def test_hundreds_of_rules_are_checked_in_one_pass(spark, tmp_path, quarantine):
    rule_configs = [
        MAX_QUANTITY_RULE | {"rule_id": n, "max_value": 897.0 + n} for n in range(300)
    ]
    counts_df = _run_configured_rules(spark, tmp_path, quarantine, rule_configs)
    assert_rows_equal(counts_df, [(n, True, int(n < 3), 0) for n in range(300)])


def test_large_rule_table_is_checked_in_multiple_passes(
    spark, tmp_path, quarantine, monkeypatch
):
    monkeypatch.setattr(configured_rules, "RULES_PER_PASS", 1)
    rule_configs = [
        COUNTRY_NOT_NULL_RULE,
        MAX_QUANTITY_RULE,
        COUNTRY_NOT_NULL_RULE | {"rule_id": 3},
    ]
    counts_df = _run_configured_rules(spark, tmp_path, quarantine, rule_configs)
    assert_rows_equal(counts_df, [(1, True, 1, 0), (2, True, 2, 1), (3, True, 2, 1)])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "kept")).select(KEY), [("1",), ("3",)]
    )


def test_invoice_lines_are_accepted_or_quarantined_together(
    spark, tmp_path, quarantine
):
    rows = [
        make_invoice("lines"),
        make_invoice("lines"),
        make_invoice("lines", product_sku="B"),
        make_invoice(None),
    ]
    rows += [
        make_invoice("faulty"),
        make_invoice("faulty"),
        make_invoice("faulty", quantity=-1),
    ]
    rows += [make_invoice("reused"), make_invoice("reused", fkid_customer=None)]
    source_path = write_parquet(tmp_path / "typed.parquet", rows)
    accepted_df = validate_whole_invoices(spark, source_path, quarantine.root, RUN_TIME)
    assert_rows_equal(
        accepted_df, [("lines", "7", utc_datetime("2024-03-09 14:05"), 2, 8, 16.0)]
    )
    assert_rows_equal(
        quarantine.read_set(RUN_TIME, "refused_invoice").select(KEY, "refusal"),
        [("faulty", "faulty_line")] * 3 + [("reused", "several_customers")] * 2,
    )
    assert_rows_equal(
        quarantine.read_set(RUN_TIME, "null_invoice"),
        create_df(spark, [make_invoice(None)]),
    )
