"""Test that the churn model outperforms its baselines and does not leak future data."""

import json
from datetime import date, timedelta

import pytest

from invoicemill.models import churn, scoring
from invoicemill.models.metrics import area_under_roc
from invoicemill.models.queries import customer_churn_model
from invoicemill.schemas import CUSTOMER
from invoicemill.sources.datasets import PROCESSED, table_path
from tests.building import utc_datetime, create_df, make_invoice
from tests.comparing import assert_rows_equal

START = date(2025, 7, 1)


def create_order_days_df(spark, orders):
    rows = (
        make_invoice(fkid_customer=str(customer), date_of_invoice=x)
        for customer, x in orders
    )
    return churn.aggregate_order_days(create_df(spark, rows))


def get_churn_risks(order_days_df) -> dict[str, float]:
    scored_df = churn.ChurnModel.fit(order_days_df, START, 184).score(
        order_days_df, START
    )
    return dict(scored_df.select(CUSTOMER, "churn_risk").collect())


def test_model_outperforms_baselines_and_reproduces_scores_after_reload(
    spark, large_dataset, tmp_path
):
    model_dir = str(tmp_path / "model")
    scored_df = customer_churn_model(spark, large_dataset, folder=model_dir)
    metrics = json.loads((tmp_path / "model/quality.json").read_text())
    assert metrics["area_under_roc"] >= metrics["baseline_area_under_roc"] + 0.02
    assert metrics["squared_error"] <= 0.75 * metrics["baseline_squared_error"]
    layer_path = table_path(large_dataset, PROCESSED)
    rescored_df = scoring.score_churn(
        spark,
        model_dir,
        layer_path,
        str(tmp_path / "again"),
        utc_datetime("2025-07-01"),
    )
    assert_rows_equal(
        rescored_df.select(CUSTOMER, "churn_risk"),
        scored_df.select(CUSTOMER, "churn_risk"),
    )


def test_churn_horizon_uses_whole_utc_days(spark, foreign_session):
    last_order = utc_datetime("2025-06-30 23:59:59")
    future_orders = {
        "a": "2025-07-01",
        "b": "2025-12-31 23:59:59",
        "c": "2026-01-01",
        "new": "2025-08-01",
    }
    orders = [(customer, last_order) for customer in "aabc"] + [
        (customer, utc_datetime(x)) for customer, x in future_orders.items()
    ]
    histories_df = churn.build_customer_histories(
        create_order_days_df(spark, orders), START, 184
    )
    assert_rows_equal(
        histories_df.select(CUSTOMER, "last_order", "num_orders", "churned"),
        [
            ("a", last_order, 2, False),
            ("b", last_order, 1, False),
            ("c", last_order, 1, True),
        ],
    )


def test_future_orders_do_not_affect_churn_risk(spark):
    cutoff = utc_datetime("2025-07-01")
    past_orders = [
        (n, cutoff - timedelta(1 + 9 * n + 70 * k))
        for n in range(40)
        for k in range(n % 5 + 1)
    ]
    future_orders = [(n, cutoff + timedelta(n)) for n in range(0, 60, 3)]
    assert get_churn_risks(
        create_order_days_df(spark, past_orders + future_orders)
    ) == pytest.approx(get_churn_risks(create_order_days_df(spark, past_orders)))


def test_scores_customer_with_single_order(spark):
    assert get_churn_risks(
        create_order_days_df(spark, [("new", utc_datetime("2025-06-01"))])
    ) == {"new": 0.5}
    assert (
        0.5
        < get_churn_risks(
            create_order_days_df(spark, [("gone", utc_datetime("2020-01-01"))])
        )["gone"]
        < 1
    )


def test_area_under_roc_counts_ties_as_half(spark):
    df = spark.createDataFrame(
        [(1, False), (2, False), (2, True), (3, True)], ["x", "hit"]
    )
    assert area_under_roc(df, "x", "hit") == 3.5 / 4
    assert area_under_roc(df.filter("hit"), "x", "hit") is None
