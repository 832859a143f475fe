import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    make_raw_df,
    measure_shuffle_rows,
)
from tests.shops import EDGE_CASE_LINES, make_invoice_line, run_sql, run_reference_query
from tillroll.operators import cleaning, forecasting, products
from tillroll.queries import customers, marketing, statements
from tillroll.sources.schemas import RFM_METRICS
from tillroll.sources.tables import create_small_table


@pytest.fixture(scope="module")
def everyone(larger_shop):
    return run_reference_query("segment_customers", larger_shop)


def iter_sorted_first_halves(segment_pdf):
    for sort_columns in (["customer_id"], ["monetary", "customer_id"]):
        yield segment_pdf.sort_values(sort_columns).head(len(segment_pdf) // 2)


@pytest.mark.parametrize(
    "query", [marketing.scatter_sample, customers.recent_transactions]
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample_shop, query):
    limit_nodes = [
        node
        for node in get_physical_plan(query(spark, sample_shop)).splitlines()
        if "WindowGroupLimit" in node
    ]
    assert any(node.endswith("Partial") for node in limit_nodes)


def load_examples(data_dir, days_back):
    sql = f"""-- uses: purchases
        SELECT customer_id,
            floor(epoch(cutoff - max(invoice_date) FILTER (before)) / 86400)::BIGINT AS recency,
            count(DISTINCT invoice) FILTER (before) AS frequency,
            sum(total_price) FILTER (before)::DOUBLE AS monetary,
            coalesce(sum(total_price) FILTER (after), 0)::DOUBLE AS actual_spend,
            NOT bool_or(after) AS churned
        FROM (
            SELECT *, max(invoice_date) OVER () - INTERVAL {days_back - 1} DAY AS cutoff,
                invoice_date < cutoff AS before,
                NOT before AND invoice_date < cutoff + INTERVAL 90 DAY AS after
            FROM purchases
        )
        GROUP BY customer_id, cutoff HAVING bool_or(before) ORDER BY customer_id"""
    return run_sql(statements.expand_dependencies(sql), data_dir).to_pandas()


def predict_least_squares(train_pdf, target, test_pdf):
    def build_design_matrix(pdf):
        return np.c_[
            np.ones(len(pdf)), np.log1p(pdf[list(RFM_METRICS)].to_numpy(float))
        ]

    return (
        build_design_matrix(test_pdf)
        @ np.linalg.lstsq(build_design_matrix(train_pdf), np.asarray(target, float))[0]
    )


@pytest.mark.parametrize("shop", ["sample_shop", "larger_shop"])
def test_spend_forecast_rmse_is_no_worse_than_baseline_on_test_period(
    spark, request, shop
):
    data_dir = request.getfixturevalue(shop)
    train_pdf = load_examples(data_dir, 180)
    test_pdf = load_examples(data_dir, 90)
    result = (
        marketing.future_spend_regression(spark, data_dir)
        .orderBy("customer_id")
        .toPandas()
    )
    assert_same_rows(
        result.iloc[:, :5].itertuples(index=False),
        test_pdf.drop(columns="churned").itertuples(index=False),
    )

    def compute_rmse(log_spend):
        return np.sqrt(np.mean((log_spend - np.log1p(test_pdf.actual_spend)) ** 2))

    assert result.predicted_spend.between(0, 1e30).all()
    assert compute_rmse(np.log1p(result.predicted_spend)) <= 1.001 * compute_rmse(
        predict_least_squares(train_pdf, np.log1p(train_pdf.actual_spend), test_pdf)
    )


@pytest.mark.parametrize("shop", ["sample_shop", "larger_shop"])
def test_churn_forecast_brier_score_is_no_worse_than_baseline_on_test_period(
    spark, request, shop
):
    data_dir = request.getfixturevalue(shop)
    train_pdf = load_examples(data_dir, 180)
    test_pdf = load_examples(data_dir, 90)
    result = (
        marketing.churn_prediction(spark, data_dir).orderBy("customer_id").toPandas()
    )
    assert_same_rows(
        result.iloc[:, :5].itertuples(index=False),
        test_pdf.drop(columns="actual_spend").itertuples(index=False),
    )
    baseline = predict_least_squares(train_pdf, train_pdf.churned, test_pdf).clip(0, 1)
    assert result.churn_probability.between(0, 1).all()
    brier_score = np.mean((result.churn_probability - test_pdf.churned) ** 2)
    assert brier_score <= np.mean((baseline - test_pdf.churned) ** 2) + 0.01


@pytest.mark.parametrize(
    "forecast", [forecasting.forecast_spend, forecasting.forecast_churn]
)
class TestForecastEdges:
    @staticmethod
    def predict(spark, forecast, raw_lines):
        examples = forecasting.build_train_test_split(
            cleaning.clean_lines(make_raw_df(spark, raw_lines))
        )
        return [row[-1] for row in sorted(forecast(examples).predictions.collect())]

    def test_no_data_leakage_from_test_period(self, spark, forecast):
        holdout_lines = [
            make_invoice_line(customer_id, "late", "2024-12-15 10:00:00", quantity=500)
            for customer_id in range(10, 30)
        ]
        assert self.predict(
            spark, forecast, EDGE_CASE_LINES + holdout_lines
        ) == pytest.approx(self.predict(spark, forecast, EDGE_CASE_LINES))

    def test_predicts_null_without_training_examples(self, spark, forecast):
        predictions = self.predict(
            spark,
            forecast,
            [
                make_invoice_line(date="2024-08-01 10:00:00"),
                make_invoice_line(date="2024-12-01 10:00:00"),
            ],
        )
        assert predictions == [None]

    def test_handles_single_training_example(self, spark, forecast):
        expected = 1.0 if forecast is forecasting.forecast_churn else 0.0
        predictions = self.predict(
            spark,
            forecast,
            [
                make_invoice_line(date="2024-01-01 10:00:00"),
                make_invoice_line(date="2024-12-01 10:00:00"),
            ],
        )
        assert predictions == [expected]


ITEMS_SCHEMA = "customer_id bigint, invoice string, stock_code string"
RELATED_SCHEMA = "stock_code string, place int, related_code string, similarity double"


def make_random_items(num_customers, num_products, max_basket_size):
    rng = np.random.default_rng(4)
    baskets = itertools.product(range(num_customers), "ab")
    return [
        (*basket, f"p{code}")
        for basket in baskets
        for code in set(rng.integers(num_products, size=max_basket_size).tolist())
    ]


def reference_related_products(items):
    baskets = defaultdict(list)
    candidates_by_code = defaultdict(list)
    product_counts = Counter(code for *_, code in items)
    for customer_id, invoice, code in items:
        if invoice is not None:
            baskets[customer_id, invoice].append(code)
    pair_counts = Counter(
        pair for codes in baskets.values() for pair in itertools.permutations(codes, 2)
    )
    for (code, related_code), pair_count in pair_counts.items():
        candidates_by_code[code].append(
            (
                -pair_count
                / (product_counts[code] + product_counts[related_code] - pair_count),
                related_code,
            )
        )
    return [
        (code, rank, related_code, -neg_similarity)
        for code, candidates in candidates_by_code.items()
        for rank, (neg_similarity, related_code) in enumerate(
            sorted(candidates)[:10], 1
        )
    ]


def reference_recommendations(items, related):
    for customer_id in {customer_id for customer_id, *_ in items}:
        purchased_codes, best_offers = {
            code for buyer_id, _, code in items if buyer_id == customer_id
        }, {}
        for neg_similarity, related_code, code in sorted(
            (-similarity, related_code, code)
            for code, _, related_code, similarity in related
            if code in purchased_codes
        ):
            if related_code not in purchased_codes:
                best_offers.setdefault(
                    related_code, (customer_id, related_code, code, -neg_similarity)
                )
        yield from (
            (*offer, rank) for rank, offer in zip((1, 2, 3), best_offers.values())
        )


def test_candidate_offers_are_not_shuffled(spark):
    items = make_random_items(600, 300, 4)
    related = reference_related_products(items)
    input_dfs = create_small_table(spark, items, ITEMS_SCHEMA), create_small_table(
        spark, related, RELATED_SCHEMA
    )
    offers, max_shuffle_rows = measure_shuffle_rows(
        spark, lambda: products.product_offers(*input_dfs).collect()
    )
    assert_same_rows(offers, reference_recommendations(items, related))
    assert max_shuffle_rows <= len(items)


def test_offers_match_reference_for_whole_and_chunked_baskets_without_broadcast(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(products, "_PIECE_PRODUCTS", 5)
    items = [*make_random_items(30, 25, 6), (1, None, "p1"), (1, None, "p2")]
    items_df = create_small_table(spark, items, ITEMS_SCHEMA)
    related = products.related_products(items_df).collect()
    assert_same_rows(related, reference_related_products(items))
    assert_same_rows(
        products.product_offers(
            items_df, create_small_table(spark, related, RELATED_SCHEMA)
        ),
        reference_recommendations(items, related),
    )
