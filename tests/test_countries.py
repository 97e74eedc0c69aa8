"""Tests for grouping a customer's consecutive orders to the same country into periods."""

import math
from datetime import timedelta

from invoicemill.reports.countries import build_country_periods
from tests.building import utc_datetime, create_df, make_invoice
from tests.comparing import assert_rows_equal

JANUARY, FEBRUARY, MARCH = (utc_datetime(f"2024-0{month}-01") for month in (1, 2, 3))


def test_new_period_starts_on_return_to_country_but_not_on_spelling_variant(spark):
    rows = [
        make_invoice(
            "1", country="Peru\N{COMBINING ACUTE ACCENT}", date_of_invoice=JANUARY
        ),
        make_invoice("10", country=" PERÚ ", date_of_invoice=FEBRUARY),
        make_invoice(
            "11", country="Chile", date_of_invoice=FEBRUARY, total_cost_invoice=math.nan
        ),
        make_invoice("9", country="Perú", date_of_invoice=FEBRUARY),
        make_invoice("20", country=" ", date_of_invoice=MARCH),
        make_invoice("21", country="Chile", date_of_invoice=None),
        make_invoice("22", country="Chile", fkid_customer=None),
    ]
    assert_rows_equal(
        build_country_periods(create_df(spark, rows)),
        [
            ("7", 1, "perú", JANUARY, FEBRUARY, False, 2, 16.0),
            ("7", 2, "chile", FEBRUARY, FEBRUARY, False, 1, 0.0),
            ("7", 3, "perú", FEBRUARY, None, True, 1, 8.0),
        ],
    )


def test_periods_span_slices_of_skewed_customer(spark, as_if_large):
    hours = [JANUARY + timedelta(hours=n) for n in range(300)]
    rows = [
        make_invoice(str(n), country="aba"[n // 100], date_of_invoice=hours[n])
        for n in range(300)
    ]
    assert_rows_equal(
        build_country_periods(create_df(spark, rows)),
        [
            ("7", 1, "a", hours[0], hours[100], False, 100, 800.0),
            ("7", 2, "b", hours[100], hours[200], False, 100, 800.0),
            ("7", 3, "a", hours[200], None, True, 100, 800.0),
        ],
    )
