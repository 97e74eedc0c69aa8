"""Test that models beat their baselines on held-out data, avoid leakage and handle edge cases."""

import json
import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, when

from invoicemill.models import queries, recommendations, scoring, shipping_cost
from invoicemill.models.anomalies import score_anomalies
from invoicemill.models.baskets import find_frequent_itemsets
from invoicemill.models.forecast import forecast_daily_orders
from invoicemill.models.segments import RFM_COLUMNS
from invoicemill.schemas import KEY, TOTAL
from invoicemill.session import with_settings
from invoicemill.sources.datasets import PREPROCESSED, PROCESSED, read_table, table_path
from tests.building import (
    RUN_TIME,
    utc_datetime,
    create_df,
    make_invoice,
    write_parquet,
)
from tests.comparing import assert_rows_equal, collect_rows, run_sql

AFTER_CUTOFF_FILTER = "date_of_invoice >= '2025-07-01'"


def read_quality_report(model_dir) -> dict:
    return json.loads((model_dir / "quality.json").read_text())


def score_unseen_batch(spark, scoring_job, model_dir, column: str) -> list:
    """Return the saved model's predictions for a batch of out-of-distribution rows."""
    unseen_rows = [
        {},
        make_invoice(category="Unseen", unity_price=math.nan, percentage_discount=9.0),
        make_invoice(country="Unseen", product_description="zither", quantity=-(2**31)),
    ]
    batch_path = write_parquet(model_dir / "delivery.parquet", unseen_rows)
    predictions_df = scoring_job(
        spark, str(model_dir), batch_path, str(model_dir / "scored")
    ).select(column)
    assert predictions_df.count() == len(unseen_rows)
    return [prediction for (prediction,) in collect_rows(predictions_df)]


def write_modified_dataset(
    spark, dataset, table, path, condition, **overrides
) -> dict[str, str]:
    """Write a single-table dataset, overriding column values in rows that match the condition."""
    df = read_table(spark, dataset, table)
    for name, expression in overrides.items():
        updated_col = when(expr(condition), expr(expression)).otherwise(col(name))
        df = df.withColumn(name, updated_col.cast(df.schema[name].dataType))
    df.write.parquet(str(path))
    return {table: str(path)}


class TestReturnRisk:
    def test_meets_auc_and_calibration_thresholds(self, spark, large_dataset, tmp_path):
        scored_pdf = queries.return_risk_model(
            spark, large_dataset, folder=str(tmp_path)
        ).toPandas()
        is_returned = scored_pdf.is_returned.to_numpy(bool)
        n_positive = is_returned.sum()
        n_negative = (~is_returned).sum()
        u_statistic = (
            scored_pdf.return_risk.rank()[is_returned].sum()
            - n_positive * (n_positive + 1) / 2
        )
        auc = u_statistic / (n_positive * n_negative)
        assert (
            auc >= 0.62
            and abs(scored_pdf.return_risk.mean() - is_returned.mean()) <= 0.03
        )
        assert read_quality_report(tmp_path)["area_under_roc"] == pytest.approx(
            auc, abs=1e-3
        )

        risks = score_unseen_batch(
            spark, scoring.score_returns, tmp_path, "return_risk"
        )
        assert all(0 < risk < 1 for risk in risks)

    def test_has_no_target_leakage(self, spark, awkward_dataset, tmp_path):
        overrides = {
            "is_returned": f"is_returned != ({AFTER_CUTOFF_FILTER})",
            "quantity": "-1",
            TOTAL: "0",
        }
        modified = write_modified_dataset(
            spark, awkward_dataset, PREPROCESSED, tmp_path / "t", "true", **overrides
        )
        risk_dfs = [
            queries.return_risk_model(spark, dataset)
            for dataset in (awkward_dataset, modified)
        ]
        assert_rows_equal(
            *(df.select(KEY, F.round("return_risk", 6)) for df in risk_dfs)
        )
        query = f"""
            SELECT pkid_invoice, date_of_invoice, is_returned FROM preprocessed_invoices
            WHERE is_returned IS NOT NULL AND {AFTER_CUTOFF_FILTER} AND date_of_invoice <= '2026-01-01'
        """
        expected = collect_rows(run_sql(query, awkward_dataset))
        assert_rows_equal(
            risk_dfs[0].where("return_risk BETWEEN 0 AND 1").drop("return_risk"),
            expected,
        )


class TestShippingCost:
    def test_beats_mean_baseline(self, spark, large_dataset, tmp_path):
        estimated_df = queries.impute_shipping_cost(
            spark, large_dataset, folder=str(tmp_path)
        )
        held_out_pdf = estimated_df.where("row_kind = 'held_out'").toPandas()
        query = f"""
            SELECT avg(shipping_cost) FROM processed_invoices
            WHERE isfinite(shipping_cost) AND ({AFTER_CUTOFF_FILTER}) IS NOT TRUE
        """
        [(mean_cost,)] = collect_rows(run_sql(query, large_dataset))
        mae = (held_out_pdf.estimated_cost - held_out_pdf.shipping_cost).abs().mean()
        assert mae <= 0.6 * (held_out_pdf.shipping_cost - mean_cost).abs().mean()
        assert read_quality_report(tmp_path)["mean_absolute_error"] == pytest.approx(
            mae
        )

        costs = score_unseen_batch(
            spark, scoring.estimate_shipping, tmp_path, "estimated_cost"
        )
        assert all(0 <= cost < math.inf for cost in costs)

    def test_fits_every_shipping_lane_at_high_cardinality(self, spark):
        costs = np.random.default_rng(0).uniform(5, 45, size=(40, 50))
        rows = [
            make_invoice(
                warehouse_location=f"W{origin}",
                country=f"C{country}",
                shipping_cost=cost,
            )
            for (origin, country), cost in np.ndenumerate(costs)
        ]
        train_df = create_df(spark, rows).withColumn(
            "copy", explode(lit(list(range(100))))
        )
        estimated_df = shipping_cost.estimate(
            create_df(spark, rows), shipping_cost.train(train_df)
        )
        assert estimated_df.where("abs(estimated_cost - shipping_cost) > 0.5").isEmpty()

    def test_held_out_costs_do_not_leak(self, spark, awkward_dataset, tmp_path):
        overrides = {"shipping_cost": "shipping_cost * 9", TOTAL: "0"}
        modified = write_modified_dataset(
            spark,
            awkward_dataset,
            PROCESSED,
            tmp_path / "t",
            AFTER_CUTOFF_FILTER,
            **overrides,
        )
        cost_dfs = [
            queries.impute_shipping_cost(spark, dataset)
            for dataset in (awkward_dataset, modified)
        ]
        assert_rows_equal(
            *(df.select(KEY, F.round("estimated_cost", 6)) for df in cost_dfs)
        )
        query = f"""
            SELECT pkid_invoice, if(isfinite(shipping_cost), 'held_out', 'missing') AS row_kind
            FROM processed_invoices WHERE row_kind = 'missing' OR {AFTER_CUTOFF_FILTER}
        """
        valid_df = (
            cost_dfs[0]
            .where("estimated_cost BETWEEN 0 AND 1e9")
            .select(KEY, "row_kind")
        )
        assert_rows_equal(valid_df, collect_rows(run_sql(query, awkward_dataset)))


class TestCategories:
    def test_meets_held_out_accuracy_threshold(self, spark, large_dataset, tmp_path):
        predicted_df = queries.impute_category(
            spark, large_dataset, folder=str(tmp_path)
        )
        held_out_pdf = predicted_df.dropna().toPandas()
        accuracy = (
            held_out_pdf.known_category == held_out_pdf.predicted_category
        ).mean()
        assert accuracy >= 0.8 and read_quality_report(tmp_path)[
            "accuracy"
        ] == pytest.approx(accuracy)
        predictions = score_unseen_batch(
            spark, scoring.predict_categories, tmp_path, "predicted_category"
        )
        assert set(predictions) <= set(held_out_pdf.known_category)

    def test_predicts_known_category_for_every_description(
        self, spark, as_if_large, tmp_path
    ):
        def make_sale(key, description, category, day="2024-01-01"):
            return make_invoice(
                key,
                product_description=description,
                category=category,
                date_of_invoice=utc_datetime(day),
            )

        rows = [make_sale(f"mug{n}", f"blue mug {n}", " Kitchen") for n in range(30)]
        rows += [
            make_sale("rake", "blue rake", "GARDEN"),
            make_sale("blank", "  ", None),
        ]
        rows += [
            make_sale("held out", "Rake, long", "Toys", "2025-07-01"),
            make_sale("last word", "filler " * 5000 + "rake", ""),
            make_sale("unseen", "zither", None),
            make_sale("no words", "?!", None),
        ]
        dataset = {PROCESSED: write_parquet(tmp_path / "processed.parquet", rows)}
        assert_rows_equal(
            queries.impute_category(spark, dataset),
            [
                ("held out", "toys", "garden"),
                ("last word", None, "garden"),
                ("unseen", None, "kitchen"),
                ("no words", None, "kitchen"),
            ],
        )


class TestSegments:
    def test_produces_five_compact_clusters(self, spark, large_dataset, tmp_path):
        segmented_df = queries.customer_segments(
            spark, large_dataset, folder=str(tmp_path)
        )
        customers_pdf = segmented_df.toPandas()
        features = np.log1p(customers_pdf[list(RFM_COLUMNS)].to_numpy(float))
        features = (features - features.mean(0)) / features.std(0)
        segments = customers_pdf.segment.to_numpy()
        assert set(segments) == set(range(5))
        centroids = np.array(
            [features[segments == segment].mean(0) for segment in range(5)]
        )
        sq_distances = ((features[:, None] - centroids) ** 2).sum(2)
        assert (sq_distances.argmin(1) == segments).mean() >= 0.97
        assert (
            sq_distances[np.arange(len(features)), segments].sum()
            <= 0.4 * (features**2).sum()
        )
        input_path = table_path(large_dataset, PROCESSED)
        output_path = str(tmp_path / "assigned")
        assigned_df = scoring.assign_segments(
            spark, str(tmp_path), input_path, output_path, RUN_TIME
        )
        assert_rows_equal(assigned_df, segmented_df)

    def test_rfm_metrics_handle_edge_cases(
        self, spark, foreign_session, awkward_dataset
    ):
        query = """
            SELECT fkid_customer, DATE '2026-01-01' - max(date_of_invoice)::DATE, count(*),
                sum(total_cost_invoice)
            FROM processed_invoices
            WHERE fkid_customer IS NOT NULL AND date_of_invoice <= '2026-01-01'
                AND isfinite(total_cost_invoice) AND total_cost_invoice >= 0
            GROUP BY fkid_customer
        """
        segmented_df = queries.customer_segments(spark, awkward_dataset)
        rfm_df = segmented_df.where("segment BETWEEN 0 AND 4").drop("segment")
        assert_rows_equal(rfm_df, collect_rows(run_sql(query, awkward_dataset)))

    def test_identical_customers_share_a_segment(self, spark, tmp_path):
        rows = [make_invoice(str(n), fkid_customer=str(n)) for n in range(9)]
        dataset = {PROCESSED: write_parquet(tmp_path / "processed.parquet", rows)}
        assert_rows_equal(
            queries.customer_segments(spark, dataset).select("segment"), [(0,)] * 9
        )


class TestForecast:
    def test_beats_daily_mean_baseline(self, spark, large_dataset, tmp_path):
        forecast_pdf = queries.daily_order_forecast(
            spark, large_dataset, folder=str(tmp_path)
        ).toPandas()
        query = """
            SELECT lower(trim(category)) AS name,
                count(*) / (DATE '2025-10-01' - min(min(date_of_invoice)) OVER ()::DATE)
            FROM processed_invoices WHERE name <> '' AND date_of_invoice < '2025-10-01'
            GROUP BY name
        """
        baseline = forecast_pdf.category.map(
            dict(collect_rows(run_sql(query, large_dataset)))
        )
        baseline_mae = (baseline - forecast_pdf.actual_orders).abs().mean()
        assert (
            forecast_pdf.forecast_orders - forecast_pdf.actual_orders
        ).abs().mean() <= 0.92 * baseline_mae
        assert read_quality_report(tmp_path)["baseline_error"] == pytest.approx(
            baseline_mae
        )

    def test_forecast_quarter_does_not_leak(
        self, spark, foreign_session, awkward_dataset, tmp_path
    ):
        quarter_filter = "date_of_invoice >= TIMESTAMP '2025-10-01 00:00:00Z'"
        modified = write_modified_dataset(
            spark,
            awkward_dataset,
            PROCESSED,
            tmp_path / "t",
            quarter_filter,
            category="'c0'",
        )
        forecast_dfs = [
            queries.daily_order_forecast(spark, dataset)
            for dataset in (awkward_dataset, modified)
        ]
        rounded_forecast = F.round("forecast_orders", 6)
        assert_rows_equal(
            *(
                df.select("category", "forecast_day", rounded_forecast)
                for df in forecast_dfs
            )
        )
        query = """
            WITH sold AS (
                SELECT lower(trim(category)) AS name, date_of_invoice::DATE AS day
                FROM processed_invoices WHERE name <> ''
            ), wanted AS (
                SELECT name, DATE '2025-10-01' + unnest(range(92))::INT AS day
                FROM (SELECT DISTINCT name FROM sold WHERE day < '2025-10-01')
            )
            SELECT name, wanted.day, count(sold.day) FROM wanted LEFT JOIN sold USING (name, day)
            GROUP BY ALL
        """
        valid_df = (
            forecast_dfs[0]
            .where("forecast_orders BETWEEN 0 AND 1e9")
            .drop("forecast_orders")
        )
        assert_rows_equal(valid_df, collect_rows(run_sql(query, awkward_dataset)))

    def test_is_independent_of_summation_order(self, spark, awkward_dataset):
        coalesced_df = queries.daily_order_forecast(spark, awkward_dataset)
        with with_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            assert_rows_equal(
                queries.daily_order_forecast(spark, awkward_dataset), coalesced_df
            )

    def test_outlier_date_does_not_mask_downward_trend(self, spark):
        start = date(2025, 10, 1)
        declining_rows = [
            ("home", start - timedelta(n), round(100 * 1.001**n))
            for n in range(1, 1_000)
        ]
        rows = [*declining_rows, ("home", date(1025, 3, 1), 1)]
        orders_df = spark.createDataFrame(rows, ["category", "day", "orders"])
        assert forecast_daily_orders(
            orders_df, start, start
        ).first().forecast_orders == pytest.approx(100, abs=1)

    def test_predicts_mean_for_short_history(self, spark, tmp_path):
        rows = [
            make_invoice(str(n), date_of_invoice=utc_datetime("2025-09-29"))
            for n in range(6)
        ]
        dataset = {PROCESSED: write_parquet(tmp_path / "processed.parquet", rows)}
        day = date(2025, 10, 1)
        [forecast] = collect_rows(
            queries.daily_order_forecast(spark, dataset, day, day)
        )
        assert forecast == ("home", day, 0, pytest.approx(3, rel=0.02))


def get_purchases_by_customer(dataset: str, condition: str) -> dict[str, set[str]]:
    query = f"""
        SELECT fkid_customer, list(product_sku) FROM processed_invoices
        WHERE fkid_customer IS NOT NULL AND product_sku IS NOT NULL AND {condition} GROUP BY 1
    """
    return {
        customer: set(products)
        for customer, products in collect_rows(run_sql(query, dataset))
    }


def collect_ranked_recommendations(recommendations_df) -> dict[str, list[str]]:
    ranked = defaultdict(list)
    for customer, rank, product in sorted(collect_rows(recommendations_df)):
        ranked[customer].append(product)
        assert rank == len(ranked[customer])
    return ranked


class TestRecommendations:
    def test_beats_popularity_baseline(self, spark, large_dataset, tmp_path):
        history, held_out = (
            get_purchases_by_customer(large_dataset, condition)
            for condition in (f"NOT {AFTER_CUTOFF_FILTER}", AFTER_CUTOFF_FILTER)
        )
        buyer_counts = Counter(
            product for purchased in history.values() for product in purchased
        )
        popular = sorted(
            buyer_counts, key=lambda product: (-buyer_counts[product], product)
        )
        recommended = collect_ranked_recommendations(
            queries.product_recommendations(spark, large_dataset, folder=str(tmp_path))
        )
        hits = baseline_hits = 0
        for customer, purchased in history.items():
            baseline = [
                product
                for product in popular[: len(purchased) + 10]
                if product not in purchased
            ]
            baseline_hits += len(
                held_out.get(customer, set()).intersection(baseline[:10])
            )
            hits += len(
                held_out.get(customer, set()).intersection(recommended[customer])
            )
        assert hits >= 1.1 * baseline_hits
        assert read_quality_report(tmp_path) == {
            "hits": hits,
            "baseline_hits": baseline_hits,
        }

    def test_returns_full_lists_of_unpurchased_products(
        self, spark, as_if_large, awkward_dataset, monkeypatch
    ):
        monkeypatch.setattr(recommendations, "FRONT", 12)
        monkeypatch.setattr(recommendations, "CHUNK", 5)
        history = get_purchases_by_customer(
            awkward_dataset, f"NOT {AFTER_CUTOFF_FILTER}"
        )
        catalogue = set().union(*history.values())
        recommended = collect_ranked_recommendations(
            queries.product_recommendations(spark, awkward_dataset)
        )
        assert set(recommended) <= set(history)
        for customer, purchased in history.items():
            candidates = catalogue - purchased
            assert set(recommended[customer]) <= candidates
            assert (
                len(recommended[customer])
                == len(set(recommended[customer]))
                == min(10, len(candidates))
            )


def test_itemset_size_is_capped_for_large_repeated_baskets(spark):
    rows = [
        make_invoice(str(n), product_sku=sku)
        for n in range(3)
        for sku in "ABCDEFGHIJKLMNOPQRST"
    ]
    rows += [make_invoice("0000", product_sku=f"rare{n}") for n in range(5000)]
    size_counts_df = (
        find_frequent_itemsets(create_df(spark, rows))
        .groupBy("set_size", "baskets", "support")
        .count()
    )
    assert_rows_equal(
        size_counts_df, [(size, 3, 0.75, math.comb(20, size)) for size in (2, 3, 4)]
    )


class TestAnomalies:
    def test_injected_anomalies_rank_highest_with_correct_reason(
        self, spark, as_if_large
    ):
        rng = np.random.default_rng(0)
        rows = [
            make_invoice(
                str(n),
                product_sku=f"P{n % 10}",
                fkid_customer=f"U{n % 23}",
                unity_price=(10 + n % 10) * rng.uniform(0.95, 1.05),
                quantity=int(rng.integers(2, 6)),
                percentage_discount=rng.uniform(0, 0.2),
                shipping_cost=rng.uniform(3, 5),
                date_of_invoice=utc_datetime("2024-01-01") + timedelta(hours=n),
            )
            for n in range(1000)
        ]
        rows[1]["unity_price"] *= 3
        rows[2]["percentage_discount"] = 0.95
        rows[3]["shipping_cost"] = 40.0
        top_anomalies_df = score_anomalies(create_df(spark, rows)).where(
            "anomaly_rank <= 3"
        )
        expected = [("1", "price"), ("2", "discount"), ("3", "shipping")]
        assert_rows_equal(top_anomalies_df.select(KEY, "main_reason"), expected)

    def test_edge_case_rows_have_finite_scores_and_unique_ranks(
        self, spark, awkward_dataset
    ):
        scored_pdf = queries.invoice_anomaly_scores(spark, awkward_dataset).toPandas()
        scored_pdf = scored_pdf.sort_values("anomaly_rank")
        assert scored_pdf.anomaly_rank.tolist() == list(range(1, 1001))
        assert scored_pdf[KEY].is_unique and np.isfinite(scored_pdf.anomaly_score).all()
        assert scored_pdf.anomaly_score.is_monotonic_decreasing
