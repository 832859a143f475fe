import math
from datetime import UTC, datetime
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.helpers import collect_column, get_physical_plan, make_raw_df, to_tuples
from tests.shops import EDGE_CASE_LINES, make_invoice_line, run_reference_query
from tillroll.errors import SettingsError
from tillroll.functions import scoring
from tillroll.functions.arithmetic import rounded_ratio
from tillroll.operators import cleaning, distributions, rfm, segments
from tillroll.queries import customers
from tillroll.queries.common import load_purchases
from tillroll.settings import ClusteringSettings, ScoringSettings
from tillroll.sources.schemas import RFM_METRICS
from tillroll.sources.tables import create_small_table


def run_segmentation(spark, raw_lines, **settings):
    return rfm.segment_customers(
        cleaning.clean_lines(make_raw_df(spark, raw_lines)), ScoringSettings(**settings)
    )


def make_monetary_df(spark, *values):
    return create_small_table(
        spark,
        enumerate(map(Decimal, values)),
        "customer_id bigint, monetary decimal(38,4)",
    )


def test_recency_counts_elapsed_days_not_calendar_dates(spark):
    dates = ["2024-12-08 09:00:00", "2024-12-10 09:00:00", "2024-10-26 08:00:00", None]
    customers_df = run_segmentation(
        spark,
        [
            make_invoice_line(customer_id, date=date)
            for customer_id, date in enumerate(dates)
        ],
        analysis_date=datetime(2024, 12, 10, 8),
    )
    assert collect_column(customers_df, "recency") == [1, -1, 45, None]
    assert collect_column(customers_df, "recency_log") == pytest.approx(
        [math.log(2), None, math.log(46), None]
    )
    assert collect_column(customers_df, "segment")[3] == "Other"


def test_scores_single_customer(spark):
    customers_df = run_segmentation(
        spark,
        [
            make_invoice_line(),
            make_invoice_line(invoice=None),
            make_invoice_line(invoice="nan"),
        ],
    )
    actual_df = customers_df.select(*RFM_METRICS, "rfm_score", "segment")
    assert to_tuples(actual_df) == [(1, 2, 7.5, "511", "Recent Customers")]
    assert [
        row.mean_z for row in segments.compute_segment_zscores(customers_df).collect()
    ] == [0.0] * 3


def test_monetary_ties_are_unaffected_by_float_error(spark):
    customers_df = run_segmentation(
        spark,
        [
            make_invoice_line(1, price=0.1),
            make_invoice_line(1, price=0.2),
            make_invoice_line(2, price=0.3),
        ],
    )
    assert collect_column(customers_df, "m_score") == [1, 5]


def test_segmentation_is_independent_of_row_order_and_partitioning(spark):
    shuffled_df = cleaning.clean_lines(
        make_raw_df(spark, EDGE_CASE_LINES[::-1]).repartition(5)
    )
    assert sorted(rfm.segment_customers(shuffled_df).collect()) == sorted(
        run_segmentation(spark, EDGE_CASE_LINES).collect()
    )


def test_customer_totals_preaggregate_by_invoice_before_shuffle(spark, odd_shop):
    plan_lines = get_physical_plan(
        rfm.compute_customer_totals(load_purchases(spark, odd_shop))
    ).splitlines()[::-1]
    first_shuffle_index = next(
        index for index, line in enumerate(plan_lines) if "Exchange" in line
    )
    assert (
        "invoice#" in plan_lines[first_shuffle_index]
        and "partial_sum" in plan_lines[first_shuffle_index - 1]
    )


def test_fm_score_rounds_half_to_even(spark):
    scores_df = spark.range(1, 5).select(scoring.fm_score(col("id"), col("id") + 1))
    assert to_tuples(scores_df) == [(2,), (2,), (4,), (4,)]


def test_every_score_pair_maps_to_expected_segment(spark, empty_shop):
    rules = [
        *to_tuples(run_reference_query("segment_rules", empty_shop)),
        (9, 7, "Champions"),
        (None, 5, "Other"),
    ]
    rules_df = create_small_table(spark, rules, "r int, fm int, segment string")
    assert (
        to_tuples(rules_df.select("r", "fm", scoring.segment_name(col("r"), col("fm"))))
        == rules
    )


def test_rounded_ratio_rounds_half_to_even_without_double_rounding(spark):
    pairs = [
        (1, 8),
        (3, 8),
        (1349999996, 10**10),
        (1250000001, 10**10),
        (10**24 + 1, 3),
        (0, 5),
    ]
    df = create_small_table(
        spark,
        [(Decimal(a), b) for a, b in [*pairs, (1, 0)]],
        "a decimal(38,4), b bigint",
    )
    actual = [
        row[0] for row in df.select(rounded_ratio(col("a"), col("b"), 2)).collect()
    ]
    assert actual == [*(float(round(Fraction(a, b), 2)) for a, b in pairs), None]


def test_quartiles_are_interpolated_and_rounded_half_to_even(spark):
    assert to_tuples(
        distributions.describe_measures(
            make_monetary_df(spark, 1, 2, 3, 10), ["monetary"]
        )
    ) == [("monetary", 4, 4.0, 4.08, 1, 1.75, 2.5, 4.75, 10)]
    tie_stats = distributions.describe_measures(
        make_monetary_df(spark, "-92.52", "-92.53"), ["monetary"]
    ).first()
    assert (tie_stats.mean_value, float(tie_stats.p50)) == (-92.52, -92.52)


@pytest.mark.parametrize(
    ("values", "expected"),
    [(("0", "0.0059", "0.006", "0.3"), {1: 2, 2: 1, 50: 1}), (("7", "7"), {26: 2})],
)
def test_histogram_bin_edges(spark, values, expected):
    bins = distributions.compute_histograms(
        make_monetary_df(spark, *values), ["monetary"]
    ).collect()
    assert len(bins) == 50
    assert {row.bin_no: row.customers for row in bins if row.customers} == expected


def test_approx_quantiles_are_within_rank_error_bound(spark, larger_shop):
    exact_pdf = run_reference_query("rfm_metrics", larger_shop).to_pandas()
    estimates = customers.approx_rfm_quantiles(spark, larger_shop).collect()
    assert len(estimates) == 21
    for metric, pct, count, estimate in estimates:
        values = np.sort(exact_pdf[metric].dropna())
        ranks = np.flatnonzero(values == estimate) + 1
        assert count == len(values)
        assert np.abs(ranks - pct * count / 100).min() <= 0.001 * count + 1


def test_approx_scores_assign_equal_values_to_same_bucket(spark, larger_shop):
    scored_pdf = customers.approx_rfm_scores(spark, larger_shop).toPandas()
    assert (scored_pdf.recency.isna() == (scored_pdf.segment == "Other")).all()
    for metric, bucket in zip(
        RFM_METRICS, (6 - scored_pdf.r_score, scored_pdf.f_score, scored_pdf.m_score)
    ):
        buckets_by_value = bucket.groupby(scored_pdf[metric])
        assert (
            buckets_by_value.nunique() == 1
        ).all() and buckets_by_value.first().is_monotonic_increasing
        edges = scored_pdf[metric].quantile([0.2, 0.4, 0.6, 0.8]).to_numpy()
        assert (bucket != 1 + np.searchsorted(edges, scored_pdf[metric]))[
            bucket.notna()
        ].sum() <= 8


def test_rejects_invalid_settings():
    for invalid_kwargs in ({"levels": 1}, {"analysis_date": datetime.now(UTC)}):
        with pytest.raises(SettingsError):
            ScoringSettings(**invalid_kwargs)
    for invalid_kwargs in (
        {"k_values": (1,)},
        {"eps_values": (0,)},
        {"min_samples_values": ()},
    ):
        with pytest.raises(SettingsError):
            ClusteringSettings(**invalid_kwargs)
