"""Tests that evaluate the models on holdout data and compare them with brute-force reference implementations."""

import re
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.building import make_fact, make_order_line
from tests.comparing import (
    assert_same_rows,
    connect_duckdb,
    plan_of,
    collect_rows,
    run_sql,
)
from tillframe.coffee.tables import CoffeeTables
from tillframe.models import cross_sell
from tillframe.models.forecast import forecast_against_budget, monthly_sales_forecast
from tillframe.models.marketing_response import marketing_response_fit
from tillframe.models.return_risk import return_risk_model, score_orders
from tillframe.models.segments import FEATURES, area_segments
from tillframe.retail.tables import RetailTables
from tillframe.sources.versions import VersionedOutput

JOINED_FACTS_SQL = """
    coffee_facts JOIN coffee_areas USING (area_id) JOIN coffee_states USING (state_id)
    JOIN coffee_products USING (product_id)
"""
SINGLE_AREA_TABLES = {
    "coffee_states": [(1, "Alder", "North")],
    "coffee_areas": [(1, 1)],
}


class TestMarketingResponse:
    @pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
    def test_matches_numpy_least_squares(self, spark, request, folder):
        data_dir = request.getfixturevalue(folder)
        groups = run_sql(
            data_dir,
            f"""SELECT state_name, prod_type, list([1, act_marketing, bud_sales, act_sales]::DOUBLE[])
            FROM {JOINED_FACTS_SQL} WHERE act_marketing + bud_sales + act_sales IS NOT NULL GROUP BY ALL""",
        )
        fits = {
            row[:2]: row[2:]
            for row in collect_rows(marketing_response_fit(spark, data_dir))
        }
        assert len(fits) == len(groups)
        for state, product_type, rows in groups:
            features = np.array(rows)[:, :3]
            sales = np.array(rows)[:, 3]
            coefficients, _, rank, _ = np.linalg.lstsq(features, sales)
            r_squared = (
                1 - np.var(sales - features @ coefficients) / np.var(sales)
                if np.ptp(sales)
                else np.nan
            )
            expected = (*coefficients, r_squared) if rank == 3 else (np.nan,) * 4
            actual = np.array(fits[state, product_type], dtype=float)
            np.testing.assert_allclose(
                actual, (len(rows), *expected), rtol=1e-6, atol=1e-6
            )

    def test_distinguishes_collinear_from_nearly_collinear_features(
        self, spark, tables
    ):
        groups = {
            "collinear": [(1e8, 1e9, 5), (2e8, 2e9, 6), (3e8, 3e9, 9)],
            "nearly": [(1e8, 1e9, 5), (2e8, 2e9, 6), ("300000000.0001", 3e9, 9)],
            "flat": [(1, 0, 7), (0, 1, 7), (1, 1, 7)],
        }
        data_dir = tables(
            **SINGLE_AREA_TABLES,
            coffee_products=[(key, "Pot", name) for key, name in enumerate(groups)],
            coffee_facts=[
                make_fact(
                    1,
                    2012,
                    key,
                    act_marketing=marketing,
                    bud_sales=budget,
                    act_sales=sales,
                )
                for key, rows in enumerate(groups.values())
                for marketing, budget, sales in rows
            ],
        )
        assert_same_rows(
            marketing_response_fit(spark, data_dir).drop("state_name", "fact_rows"),
            [
                ("collinear", None, None, None, None),
                ("nearly", 4.0, 20000.0, -1999.999999999, 1.0),
                ("flat", 7.0, 0.0, 0.0, None),
            ],
        )


def roc_area(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


class TestReturnRisk:
    @pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
    def test_outperforms_discount_baseline_and_writes_metrics(
        self, spark, request, folder, output_dir
    ):
        data_dir = request.getfixturevalue(folder)
        with connect_duckdb(data_dir) as connection:
            orders = connection.sql(
                """SELECT order_id, status IS NOT DISTINCT FROM 'Returned' AS returned,
                    coalesce(avg(discount), 0) AS discount
                FROM order_headers JOIN order_lines USING (order_id)
                GROUP BY ALL HAVING year(min(order_date)) >= 2013"""
            ).df()
        scores = return_risk_model(spark, data_dir, output_dir).toPandas()
        scored = orders.merge(scores, on=["order_id", "returned"])
        assert len(scored) == len(scores) == len(orders) > 1000

        auc = roc_area(scored.returned, scored.return_probability)
        assert auc > roc_area(scored.returned, scored.discount)
        assert scored.return_probability.mean() == pytest.approx(
            scored.returned.mean(), abs=0.03
        )
        metrics = VersionedOutput(spark, output_dir).read("quality").first()
        assert (metrics.orders, metrics.roc_area) == pytest.approx((len(orders), auc))

    def test_holdout_labels_do_not_leak_into_scores(self, spark, awkward_dir):
        retail = RetailTables.read(spark, awkward_dir)
        scores = dict(collect_rows(score_orders(retail, 2011).drop("returned")))
        status = when(col("order_id").isin(list(scores)), "Returned").otherwise(
            col("status")
        )
        relabeled = retail.replace(
            order_headers=retail.order_headers.withColumn("status", status)
        )
        assert scores and all(0 <= probability <= 1 for probability in scores.values())
        assert (
            dict(collect_rows(score_orders(relabeled, 2011).drop("returned"))) == scores
        )

    def test_predicts_low_constant_when_training_data_has_no_returns(
        self, spark, tables
    ):
        data_dir = tables(
            order_headers=[(1, None), (2, "Open"), (3, "Returned"), (4, "Returned")],
            order_lines=[
                make_order_line(1, 1, 1, order_date="2012-12-31"),
                make_order_line(1, 1, 2, order_date="2013-06-01"),
                make_order_line(2, 1, 1, order_date="2012-01-01"),
                make_order_line(3, None, None, order_date="2013-01-01"),
                make_order_line(4, 1, 1),
            ],
        )
        assert collect_rows(return_risk_model(spark, data_dir)) == [(3, True, 0.25)]


class TestSegments:
    @pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
    def test_assigns_areas_to_nearest_centroid(self, spark, request, folder):
        data_dir = request.getfixturevalue(folder)
        result = area_segments(spark, data_dir)
        features_sql = """
            SELECT area_id, coalesce(sum(act_profit), 0) / sum(act_sales),
                coalesce(sum(act_marketing), 0) / sum(act_sales),
                coalesce(sum(act_sales) FILTER (prod_line = 'Leaves'), 0) / sum(act_sales)
            FROM coffee_facts JOIN coffee_areas USING (area_id) JOIN coffee_products USING (product_id)
            GROUP BY ALL HAVING sum(act_sales) > 0
        """
        assert_same_rows(result.drop("segment"), run_sql(data_dir, features_sql))

        areas = result.toPandas()
        points = areas[list(FEATURES)] / areas[list(FEATURES)].std(ddof=0)
        centroids = points.groupby(areas.segment).mean()
        distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
            axis=2
        )
        assert (
            list(centroids.index) == [0, 1, 2, 3]
            and centroids.margin.is_monotonic_increasing
        )
        assert (distances.argmin(axis=1) == areas.segment).mean() >= 0.95

        def inertia(labels: pd.Series) -> float:
            return (
                ((points - points.groupby(labels).transform("mean")) ** 2)
                .to_numpy()
                .sum()
            )

        assert inertia(areas.segment) < inertia(
            pd.qcut(areas.margin.rank(method="first"), 4, labels=False)
        )

    @pytest.mark.parametrize(
        "profits, segments", [([1, 1, 1], [0, 0, 0]), ([2, 1, 2], [1, 0, 1])]
    )
    def test_handles_fewer_distinct_points_than_segments(
        self, spark, tables, profits, segments
    ):
        data_dir = tables(
            coffee_areas=[(0,), (1,), (2,)],
            coffee_products=[(1,)],
            coffee_facts=[
                make_fact(area, 2012, act_sales=3, act_profit=profit)
                for area, profit in enumerate(profits)
            ],
        )
        assert_same_rows(
            area_segments(spark, data_dir).select("area_id", "segment"),
            enumerate(segments),
        )


class TestForecast:
    def test_outperforms_prior_year_monthly_average(self, spark, large_dir):
        forecast = monthly_sales_forecast(spark, large_dir).collect()
        baseline_rows = run_sql(
            large_dir,
            f"""SELECT market, product_id, coalesce(sum(act_sales) FILTER (year(sale_date) = 2012), 0) / 12
            FROM {JOINED_FACTS_SQL} WHERE year(sale_date) < 2013 GROUP BY ALL""",
        )
        baseline = {
            (market, product): monthly_avg
            for market, product, monthly_avg in baseline_rows
        }
        assert Counter(row[:2] for row in forecast) == dict.fromkeys(baseline, 12)
        error = sum(abs(row.forecast_sales - row.actual_sales) for row in forecast)
        assert error <= 0.85 * sum(
            abs(baseline[row[:2]] - row.actual_sales) for row in forecast
        )

    def test_edge_case_data_gives_valid_forecasts_without_leakage(
        self, spark, awkward_dir
    ):
        result = monthly_sales_forecast(spark, awkward_dir)
        monthly_totals_sql = f"""
            SELECT market, product_id, make_date(2013, month, 1) AS first_day,
                coalesce(sum(act_sales) FILTER (date_trunc('month', sale_date) = first_day), 0)::DOUBLE,
                coalesce(sum(bud_sales) FILTER (date_trunc('month', sale_date) = first_day), 0)::DOUBLE
            FROM (SELECT *, unnest(range(1, 13)) AS month FROM {JOINED_FACTS_SQL})
            GROUP BY market, product_id, first_day HAVING year(min(sale_date)) < 2013
        """
        assert_same_rows(
            result.drop("forecast_sales"), run_sql(awkward_dir, monthly_totals_sql)
        )
        assert all(0 <= row.forecast_sales < float("inf") for row in result.collect())
        past_only = forecast_against_budget(
            CoffeeTables.read(spark, awkward_dir).in_years(2011, 2012), 2013
        )
        assert_same_rows(
            *(df.drop("actual_sales", "budget_sales") for df in (result, past_only))
        )

    def test_forecasts_full_year_for_new_product_and_zero_for_discontinued(
        self, spark, tables
    ):
        new_product_facts = [
            {**make_fact(1, 2012, 1, act_sales=50), "sale_date": date(2012, month, 3)}
            for month in (10, 11, 12)
        ]
        data_dir = tables(
            **SINGLE_AREA_TABLES,
            coffee_products=[(1, "Pot", "Tea"), (2, "Urn", "Chai")],
            coffee_facts=[*new_product_facts, make_fact(1, 2011, 2, act_sales=99)],
        )
        forecast = monthly_sales_forecast(spark, data_dir).select(
            "product_id", "forecast_sales"
        )
        assert_same_rows(forecast, [(1, 50.0), (2, 0.0)] * 12)


class PurchaseHistory:
    """Brute-force reference recommender built from the purchases made before the given year."""

    def __init__(self, data_dir: str, year: int):
        purchases = run_sql(
            data_dir,
            f"""SELECT DISTINCT cust_id, prod_id, subcategory, year(order_date) < {year}
            FROM order_lines JOIN customers USING (cust_id) JOIN products USING (prod_id)
            WHERE order_date IS NOT NULL""",
        )
        train_rows = [row[:3] for row in purchases if row[3]]
        self.later = {row[:2] for row in purchases if not row[3]}
        self.subcategory = {
            product: subcategory for _, product, subcategory in train_rows
        }
        self.buyers = Counter(product for _, product, _ in train_rows)
        self.shelf = Counter(subcategory for *_, subcategory in train_rows)
        self.taste = Counter(
            (customer, subcategory) for customer, _, subcategory in train_rows
        )
        self.total = len(train_rows)
        self.owned = defaultdict(set)
        for customer, product, _ in train_rows:
            self.owned[customer].add(product)

    def score(self, customer: int, product: int) -> float:
        subcategory = self.subcategory[product]
        buyer_count = self.buyers[product]
        affinity = self.taste[customer, subcategory] * (
            buyer_count / self.shelf[subcategory]
        )
        return affinity + cross_sell.PRIOR_PURCHASES * (buyer_count / self.total)

    def offers(self, score_fn) -> list[tuple[int, int, int]]:
        offers = []
        for customer, owned in self.owned.items():
            top_products = sorted(
                (-score_fn(customer, product), product)
                for product in self.buyers
                if product not in owned
            )[:5]
            offers += [
                (customer, rank, product)
                for rank, (_, product) in enumerate(top_products, start=1)
            ]
        return offers

    def hits(self, offers: list[tuple[int, int, int]]) -> int:
        return sum((customer, product) in self.later for customer, _, product in offers)


class TestCrossSell:
    def test_matches_brute_force_and_outperforms_popularity_baseline(
        self, spark, sample_dir
    ):
        history = PurchaseHistory(sample_dir, 2013)
        offers = collect_rows(cross_sell.cross_sell_recommendations(spark, sample_dir))
        assert_same_rows(offers, history.offers(history.score))
        assert history.hits(offers) > history.hits(
            history.offers(lambda _, product: history.buyers[product])
        )

    def test_handles_customers_who_own_most_of_the_catalogue(
        self, spark_without_broadcasts, tables
    ):
        purchases = {1: range(12), 2: range(10), 3: [0], 4: [11, 3]}
        data_dir = tables(
            customers=[(key,) for key in range(1, 6)],
            products=[
                (key, "Pen", None, ["Filing", None, "Seating"][key % 3])
                for key in range(13)
            ],
            order_lines=[
                make_order_line(1, key, item, order_date="2012-01-01")
                for key, items in purchases.items()
                for item in items
            ]
            + [
                make_order_line(2, 5, 12, order_date="2013-01-01"),
                make_order_line(3, 3, 12),
                make_order_line(4, 99, 12, order_date="2012-01-01"),
            ],
        )
        history = PurchaseHistory(data_dir, 2013)
        offers = collect_rows(
            cross_sell.cross_sell_recommendations(spark_without_broadcasts, data_dir)
        )
        assert Counter(customer for customer, *_ in offers) == {2: 2, 3: 5, 4: 5}
        assert_same_rows(offers, history.offers(history.score))

    def test_partitions_scale_with_candidates_for_short_and_long_product_lists(
        self, spark, tables, monkeypatch
    ):
        monkeypatch.setattr(cross_sell, "SHELF_FRONT", 8, raising=False)
        monkeypatch.setattr(cross_sell, "CANDIDATES_PER_TASK", 10, raising=False)
        purchases = {key: range(key, 3 * key) for key in range(1, 11)}
        data_dir = tables(
            customers=[(key,) for key in purchases],
            products=[
                (key, "Pen", None, ["Filing", None][key % 2]) for key in range(30)
            ],
            order_lines=[
                make_order_line(1, key, item, order_date="2012-01-01")
                for key in purchases
                for item in purchases[key]
            ],
        )
        history = PurchaseHistory(data_dir, 2013)
        offers = cross_sell.cross_sell_recommendations(spark, data_dir)
        assert_same_rows(offers, history.offers(history.score))

        # Each purchase adds a candidate from two popularity rankings (its subcategory and overall), and each
        # customer gets five extra candidates from each of the three rankings.
        num_candidates = 2 * history.total + 5 * 3 * len(purchases)
        partition_match = re.search(
            r"hashpartitioning\(cust_id\S+ prod_id\S+ (\d+)\), REPARTITION_BY_NUM",
            plan_of(offers),
        )
        assert partition_match and num_candidates / int(partition_match[1]) <= 10
