"""Tests that audits and reports detect injected anomalies and that their totals reconcile."""

import random
from datetime import date, timedelta

import pytest

from invoicemill.audits.hotspots import find_violation_hotspots
from invoicemill.audits.plausibility import (
    compute_delivery_drift,
    check_benford_conformity,
    find_misdated_invoices,
)
from invoicemill.plans.configured_rules import check_configured_rules
from invoicemill.plans.suggested_rules import suggest_rules
from invoicemill.reports.customers import count_active_customers, find_overdue_customers
from invoicemill.reports.products import price_index
from invoicemill.reports.sales import sales_bridge
from invoicemill.schemas import KEY
from tests.building import (
    RUN_TIME,
    utc_datetime,
    create_df,
    make_invoice,
    write_parquet,
)
from tests.comparing import assert_rows_equal


@pytest.fixture
def usual_invoices() -> list[dict]:
    """Return 100 baseline invoices per day for January, numbered chronologically."""
    rng = random.Random(0)
    return [
        make_invoice(
            str(10_000 + index),
            date_of_invoice=utc_datetime("2024-01-01") + timedelta(days=index // 100),
            warehouse_location=rng.choice(["North", "South"]),
            slaes_channel=rng.choice(["Online", "In-store"]),
            payment_method=rng.choice(["Card", "Cash"]),
            unity_price=rng.choice([2.5, 10.0, 40.0]),
        )
        for index in range(3_100)
    ]


def test_hotspots_flag_clustered_violations_and_ignore_scattered_ones(
    spark, usual_invoices
):
    for row in random.Random(1).sample(usual_invoices, 100):
        row["quantity"] = -1
    for row in usual_invoices[1_400:1_500]:
        if row["warehouse_location"] == "South":
            row["percentage_discount"] = 15.0
    for row, day in zip(usual_invoices[:200], [None, utc_datetime("2099-01-01")] * 100):
        row["date_of_invoice"] = day
    hotspots_df = find_violation_hotspots(create_df(spark, usual_invoices), RUN_TIME)
    assert_rows_equal(
        hotspots_df.select(
            "rule_name", "hotspot_rank", "invoice_day", "warehouse_location"
        ),
        [
            ("wrong_discount", 1, date(2024, 1, 15), None),
            ("wrong_discount", 2, date(2024, 1, 15), "South"),
        ],
    )


def test_suggested_rules_pass_baseline_rows_and_flag_outliers(
    spark, tmp_path, usual_invoices
):
    rules_path, valid_path, quarantine_path = (
        str(tmp_path / name) for name in ("rules", "kept", "quarantine")
    )
    rules_df = suggest_rules(
        spark, write_parquet(tmp_path / "good.parquet", usual_invoices), rules_path
    )
    outlier = make_invoice(
        "7", unity_price=4000.0, slaes_channel="Postal", country=None
    )
    delivery_path = write_parquet(
        tmp_path / "delivery.parquet", [*usual_invoices, outlier]
    )
    checks_df = check_configured_rules(
        spark, delivery_path, rules_path, valid_path, quarantine_path, RUN_TIME
    )
    assert checks_df.filter("NOT applicable").isEmpty()
    violated_rules_df = checks_df.filter("violating_rows > 0").join(rules_df, "rule_id")
    assert_rows_equal(
        violated_rules_df.select("rule_name", "violating_rows"),
        [
            ("pkid_invoice_length", 1),
            ("unity_price_range", 1),
            ("slaes_channel_allowed", 1),
            ("country_not_null", 1),
        ],
    )


def test_drift_flags_prices_delivered_in_cents(spark, usual_invoices):
    rows_in_cents = [
        row | {"unity_price": row["unity_price"] * 100} for row in usual_invoices[::3]
    ]
    drift_df = compute_delivery_drift(
        create_df(spark, rows_in_cents), create_df(spark, usual_invoices)
    )
    assert_rows_equal(
        drift_df.filter("is_suspect").select("column_name", "drift"),
        [("unity_price", 1.0)],
    )


def test_detects_mistyped_year_from_adjacent_invoices(spark, usual_invoices):
    usual_invoices[250]["date_of_invoice"] = utc_datetime("2023-01-03")
    misdated_df = find_misdated_invoices(create_df(spark, usual_invoices)).select(
        KEY, "expected_day", "days_off"
    )
    assert_rows_equal(misdated_df, [("10250", date(2024, 1, 3), -365)])


def test_sales_bridge_effects_sum_to_year_over_year_change(spark):
    sales = [
        ("kept", 2023, 10, 2.0),
        ("kept", 2024, 12, 3.0),
        ("lost", 2023, 1, 7.0),
        ("new", 2024, 5, 1.0),
    ]
    rows = [
        make_invoice(
            product_sku=sku,
            date_of_invoice=utc_datetime(f"{year}-06-01"),
            quantity=qty,
            unity_price=price,
        )
        for sku, year, qty, price in sales
    ]
    bridge_df = sales_bridge(create_df(spark, rows))
    assert_rows_equal(bridge_df, [("Home", 2024, 27.0, 4.0, 12.0, 5.0, -7.0, 41.0)])


def test_active_customers_are_counted_once_per_rolling_window(spark):
    orders = [("a", 1), ("a", 1), ("a", 2), ("b", 2), ("a", 6)]
    rows = [
        make_invoice(
            fkid_customer=customer, date_of_invoice=utc_datetime(f"2024-01-0{day}")
        )
        for customer, day in orders
    ]
    active_df = count_active_customers(
        create_df(spark, rows), utc_datetime("2024-01-07"), spans=[3]
    )
    expected = {1: 1, 2: 2, 3: 2, 4: 2, 5: 0, 6: 1, 7: 1}
    assert_rows_equal(
        active_df, [(date(2024, 1, day), count) for day, count in expected.items()]
    )


def test_misdated_audit_handles_sparse_prefixed_and_isolated_keys(spark):
    rows = [
        make_invoice(
            f"INV-{n * 1_000}", date_of_invoice=utc_datetime(f"2024-01-{n + 10}")
        )
        for n in range(12)
    ]
    rows[5]["date_of_invoice"] = utc_datetime("2023-01-15")
    misdated_df = find_misdated_invoices(
        create_df(spark, [*rows, make_invoice("alone")])
    ).select(KEY, "expected_day")
    assert_rows_equal(misdated_df, [("INV-5000", date(2024, 1, 14)), ("alone", None)])


def test_sales_bridge_includes_new_and_discontinued_categories(spark):
    rows = [
        make_invoice(
            category="Old", date_of_invoice=utc_datetime("2023-06-01"), quantity=40
        ),
        make_invoice(
            category="New", date_of_invoice=utc_datetime("2024-06-01"), quantity=200
        ),
    ]
    assert_rows_equal(
        sales_bridge(create_df(spark, rows)),
        [
            ("Old", 2024, 100.0, 0.0, 0.0, 0.0, -100.0, 0.0),
            ("New", 2024, 0.0, 0.0, 0.0, 500.0, 0.0, 500.0),
        ],
    )


def test_price_index_tracks_large_changes_and_ignores_outlier(spark):
    prices = [(1, 10.0), (2, 20.0), (3, 14.0), (3, 14.0), (3, 1400.0), (4, 10.0)]
    rows = [
        make_invoice(
            date_of_invoice=utc_datetime(f"2024-0{month}-01"), unity_price=price
        )
        for month, price in prices
    ]
    index_df = price_index(create_df(spark, rows)).select("month", "price_index")
    assert_rows_equal(index_df, [(1, 100.0), (2, 200.0), (3, 140.0), (4, 100.0)])


def test_overdue_report_skips_one_time_customer_and_flags_inactive_daily_customer(
    spark,
):
    rows = [
        make_invoice(fkid_customer="once", date_of_invoice=utc_datetime("2023-01-01"))
    ] * 5
    rows += [
        make_invoice(date_of_invoice=utc_datetime(f"2024-01-0{day}"))
        for day in (1, 2, 3, 4, 5, 5)
    ]
    assert_rows_equal(
        find_overdue_customers(create_df(spark, rows), utc_datetime("2024-01-09")),
        [("7", 6, 5, 48.0, 1.0, 4)],
    )


def test_benford_check_extracts_leading_digit_of_any_positive_amount(spark):
    amounts = {
        "7": (0.7, 10),
        "3": (0.03, 1),
        "2": (2e30, 1),
        "1": (0.1, 10),
        "9": (9.99, 1),
    }
    rows = [
        make_invoice(warehouse_location=digit, unity_price=price, quantity=quantity)
        for digit, (price, quantity) in amounts.items()
    ]
    result_df = check_benford_conformity(create_df(spark, rows)).select(
        "warehouse_location", "most_overused_digit"
    )
    assert_rows_equal(result_df, [(digit, int(digit)) for digit in amounts])
