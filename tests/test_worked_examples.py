"""Tests that compare reports on a five-customer dataset with hand-calculated results.

With five customers, each score equals a rank. As of 2 December 2024, one day after the last purchase:

    customer  country  recency  invoices  spend   r f m  fm  segment
    1         Sudland  92       3         500     1 4 5  4   Can't Lose
    2         Norland  62       1          10     2 1 1  1   Hibernating
    3         Sudland  31       1          20     3 2 2  2   Promising
    4         Norland  17       1          60     4 3 4  4   Champions
    5         Norland   1       3          50     5 5 3  4   Champions
"""

import math
from datetime import date, datetime

import numpy as np
import pytest

from tests.helpers import assert_same_rows
from tests.shops import make_invoice_line, make_feed_message, write_dataset
from tillroll.errors import MissingColumnsError
from tillroll.operators import history, segments
from tillroll.sources.catalog import build_default_catalog
from tillroll.sources.tables import create_small_table

SEPTEMBER, OCTOBER, NOVEMBER, DECEMBER = (
    date(2024, month, 1) for month in range(9, 13)
)
JUNE_START = date(2024, 6, 1)


def make_sale(customer_id, invoice, month_day, price, stock_code, quantity=1):
    country = "Sudland" if customer_id in (1, 3) else "Norland"
    return make_invoice_line(
        customer_id,
        invoice,
        f"2024-{month_day} 00:00:00",
        quantity,
        float(price),
        stock_code,
        country=country,
    )


LINES = [
    make_sale(1, "11", "06-01", 100, "A"),
    make_sale(1, "12", "06-02", 150, "A"),
    make_sale(1, "13", "09-01", 250, "B"),
    make_sale(2, "21", "10-01", 10, "A"),
    make_sale(3, "31", "11-01", 5, "A"),
    make_sale(3, "31", "11-01", 15, "C"),
    make_sale(4, "41", "11-15", 30, "C"),
    make_sale(4, "41", "11-15", 30, "C"),
    make_sale(5, "51", "06-20", 10, "C"),
    make_sale(5, "52", "11-20", 15, "B"),
    make_sale(5, "52", "11-20", 5, "C"),
    make_sale(5, "53", "12-01", 20, "D"),
    make_sale(1, "C1", "09-02", 300, "B", quantity=-2),
]

# Purchases on day 0, at the end of day 29 and on day 30 of the campaign; the first is delivered twice.
FEED = [
    *[
        make_feed_message(
            1,
            "2025-01-01",
            customer=4,
            invoice="42",
            date="2025-01-01 00:00:00",
            price=8.0,
        )
    ]
    * 2,
    make_feed_message(
        2, "2025-01-31", customer=2, invoice="22", date="2025-01-30 23:59:59", price=3.0
    ),
    make_feed_message(
        3, "2025-01-31", customer=5, invoice="54", date="2025-01-31 00:00:00", price=1.0
    ),
]

EXPECTED = {
    "campaign_lift": [
        ("new year", "Champions", 1, 1, 1.0, 0.0, 8.0, 0.0, 1.0, 8.0),
        ("new year", "Hibernating", 1, 0, 1.0, None, 3.0, None, None, None),
    ],
    # As of 1 July, only customers 1 and 5 have purchases, so they get the minimum and maximum scores.
    "segment_migration": [
        ("Can't Lose", "Can't Lose", 1, 100.0),
        ("Recent Customers", "Champions", 1, 100.0),
        *[
            ("New", segment, 1, 100 / 3)
            for segment in ("Hibernating", "Promising", "Champions")
        ],
    ],
    "segments_within_country": [
        (1, "Sudland", 1, 5, 5, "Can't Lose", "Can't Lose"),
        (3, "Sudland", 5, 1, 1, "Recent Customers", "Promising"),
        (2, "Norland", 1, 1, 1, "Lost", "Hibernating"),
        (4, "Norland", 3, 3, 5, "Loyal Customers", "Champions"),
        (5, "Norland", 5, 5, 3, "Champions", "Champions"),
    ],
    # Customer 1 has a net spend of -100 and ranks last, which raises every other monetary rank by one.
    "net_of_returns_segments": [
        (1, 500.0, 600.0, 0.0, 0.0, "Can't Lose", "Lost"),
        (2, 10.0, 0.0, 10.0, math.log(11), "Hibernating", "Hibernating"),
        (3, 20.0, 0.0, 20.0, math.log(21), "Promising", "Promising"),
        (4, 60.0, 0.0, 60.0, math.log(61), "Champions", "Champions"),
        (5, 50.0, 0.0, 50.0, math.log(51), "Champions", "Champions"),
    ],
    "repeated_lines_impact": [(4, 1, 60.0, 30.0, "Champions", "Loyal Customers")],
    "segment_monthly_revenue": [
        (JUNE_START, "Can't Lose", 1, 2, 250.0, 125.0, 100 * 250 / 260),
        (JUNE_START, "Champions", 1, 1, 10.0, 10.0, 100 * 10 / 260),
        (SEPTEMBER, "Can't Lose", 1, 1, 250.0, 250.0, 100.0),
        (OCTOBER, "Hibernating", 1, 1, 10.0, 10.0, 100.0),
        (NOVEMBER, "Promising", 1, 1, 20.0, 20.0, 20.0),
        (NOVEMBER, "Champions", 2, 2, 80.0, 40.0, 80.0),
        (DECEMBER, "Champions", 1, 1, 20.0, 20.0, 100.0),
    ],
    "segment_top_products": [
        ("Can't Lose", 1, "A", 1, 2, 250.0),
        ("Can't Lose", 2, "B", 1, 1, 250.0),
        ("Hibernating", 1, "A", 1, 1, 10.0),
        ("Promising", 1, "C", 1, 1, 15.0),
        ("Promising", 2, "A", 1, 1, 5.0),
        ("Champions", 1, "C", 2, 4, 75.0),
        ("Champions", 2, "D", 1, 1, 20.0),
        ("Champions", 3, "B", 1, 1, 15.0),
    ],
    "winback_audience": [(1, "Can't Lose", 92, 500.0, "No action available.", "A", 1)],
    # A appears in four baskets, B in two and C in four; C co-occurs once with A and once with B.
    "related_product_offers": [
        (1, 1, "Can't Lose", "C", "B", 1 / 5),
        (2, 1, "Hibernating", "C", "A", 1 / 7),
        (3, 1, "Promising", "B", "C", 1 / 5),
        (4, 1, "Champions", "B", "C", 1 / 5),
        (4, 2, "Champions", "A", "C", 1 / 7),
        (5, 1, "Champions", "A", "C", 1 / 7),
    ],
    "score_matrix": [
        (1, 0, 0, 0, 1, 0),
        (2, 1, 0, 0, 0, 0),
        (3, 0, 1, 0, 0, 0),
        (4, 0, 0, 0, 1, 0),
        (5, 0, 0, 0, 1, 0),
    ],
    # The five ranks map to quartiles 1, 1, 2, 3, 4; the mean of the F and M quartiles is rounded down.
    "quartile_matrix": [
        (1, 0, 0, 1, 0),
        (2, 1, 0, 0, 0),
        (3, 1, 0, 0, 0),
        (4, 0, 1, 1, 0),
    ],
    "headline_kpis": [(5, 640.0, 640 / 9, 2, "Jun 2024", "Dec 2024")],
    "revenue_concentration": [
        (20, 1, 500.0, 500.0, 78.125, 78.125),
        (40, 1, 60.0, 60.0, 9.375, 87.5),
        (60, 1, 50.0, 50.0, 7.8125, 95.3125),
        (80, 1, 20.0, 20.0, 3.125, 98.4375),
        (100, 1, 10.0, 10.0, 1.5625, 100.0),
    ],
    "cohort_retention": [
        (JUNE_START, JUNE_START, 2, 260.0, 100.0),
        (JUNE_START, SEPTEMBER, 1, 250.0, 50.0),
        (JUNE_START, NOVEMBER, 1, 20.0, 50.0),
        (JUNE_START, DECEMBER, 1, 20.0, 50.0),
        (OCTOBER, OCTOBER, 1, 10.0, 100.0),
        (NOVEMBER, NOVEMBER, 2, 80.0, 100.0),
    ],
}


@pytest.fixture(scope="module")
def small_shop(tmp_path_factory):
    arms = {2: "treatment", 4: "treatment", 5: "control"}
    contacts = [
        (customer_id, "new year", float(customer_id), arm, datetime(2025, 1, 1))
        for customer_id, arm in arms.items()
    ]
    return write_dataset(
        tmp_path_factory.mktemp("small"),
        invoice_lines=LINES,
        line_feed=FEED,
        campaign_contacts=contacts,
    )


@pytest.mark.parametrize(
    "name",
    [
        pytest.param(name, marks=pytest.mark.query(name, "small_shop"))
        for name in EXPECTED
    ],
)
def test_report_matches_expected_rows(answer, name):
    assert_same_rows(answer, EXPECTED[name])


@pytest.mark.query("measure_skewness", "small_shop")
def test_skewness_of_metric_with_two_distinct_values(answer):
    # Two of the five customers have the higher value, with or without the log transform.
    skewness = 0.2 / np.sqrt(0.24)
    kurtosis = 1 / 0.24 - 6
    assert answer.filter("metric = 'frequency'").first()[1:] == pytest.approx(
        (skewness, skewness, kurtosis, kurtosis)
    )


@pytest.mark.query("score_drift", "small_shop")
def test_score_drift_against_baseline_thresholds(answer):
    # Each threshold is its bucket's maximum: 1, 17, 31 and 62 days for recency; 10, 20, 50 and 60 for monetary.
    # After applying the feed, recency is 1, 1, 31, 91 and 152, and monetary is 13, 20, 51, 68 and 500.
    for metric, shares in {
        "recency": (40, 0, 20, 0, 40),
        "monetary": (0, 40, 0, 20, 40),
    }.items():
        expected = [
            (metric, bucket, 20.0, float(share), 40.0)
            for bucket, share in enumerate(shares, 1)
        ]
        assert_same_rows(answer.filter(answer.metric == metric), expected)


def test_returning_to_previous_segment_starts_new_validity_period(spark):
    segment_names = ["Lost", "Lost", "Champions", "Lost"]
    rows = [
        (1, segment, datetime(2024, month, 1))
        for month, segment in enumerate(segment_names, 9)
    ]
    history_df = history.build_segment_history(
        create_small_table(
            spark, rows, "customer_id long, segment string, cutoff timestamp_ntz"
        )
    )
    assert_same_rows(
        history_df.drop("customer_id"),
        [
            ("Lost", SEPTEMBER, NOVEMBER, 2),
            ("Champions", NOVEMBER, DECEMBER, 1),
            ("Lost", DECEMBER, None, 1),
        ],
    )


def test_reports_support_custom_grouping_column(spark):
    rows = [(0, 1, 2, 10.0), (0, 3, 2, 20.0), (1, 5, 2, 30.0)]
    customers_df = create_small_table(
        spark, rows, "cluster int, recency long, frequency long, monetary double"
    )
    assert_same_rows(
        segments.segment_revenue(customers_df, "cluster"),
        [(0, 30.0, 50.0), (1, 30.0, 50.0)],
    )
    zscores = {0: (-0.5, 0.0, -0.5), 1: (1.0, 0.0, 1.0)}
    expected = [
        (cluster, *metric_zscore)
        for cluster in zscores
        for metric_zscore in zip(customers_df.columns[1:], zscores[cluster])
    ]
    assert_same_rows(
        segments.compute_segment_zscores(customers_df, "cluster"), expected
    )

    catalog_df = build_default_catalog(spark)
    assert (
        segments.build_segment_summary(customers_df, catalog_df, "cluster")
        .first()
        .recommendation
        == "No recommendation"
    )
    with pytest.raises(MissingColumnsError, match="region"):
        segments.group_report(customers_df, catalog_df, ["cluster", "region"])
