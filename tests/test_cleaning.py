import math
import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.helpers import get_physical_plan, make_raw_df, to_tuples
from tests.shops import EDGE_CASE_LINES, make_invoice_line, run_sql
from tillroll.errors import MissingColumnsError
from tillroll.operators import cleaning, profiling
from tillroll.queries import lines, statements
from tillroll.queries.common import load_purchases
from tillroll.sources.schemas import CLEAN_LINES_SCHEMA
from tillroll.sources.tables import create_small_table


def collect_cleaned_column(spark, column_name, raw_lines):
    return [
        row[column_name]
        for row in cleaning.clean_lines(make_raw_df(spark, raw_lines)).collect()
    ]


def test_invalid_date_becomes_null_without_dropping_row(spark):
    invalid_dates = [
        None,
        "",
        "junk",
        "2023-02-29 10:15:00",
        "2024-06-11 24:00:00",
        "2024-05-06",
        "2024-08-19T11:20:00",
    ]
    almost_valid_dates = [
        "2024-01-01 1:2:3.45",
        "2024-01-01 10:10:1Z",
        "2024-01-01 10:10:10\n",
        "2024-01-01 10:10:60",
    ]
    year_zero_dates = ["0000-00-00 00:00:00", "0000-01-01 00:00:00"]
    assert (
        collect_cleaned_column(
            spark,
            "invoice_date",
            [
                make_invoice_line(date=date)
                for date in invalid_dates + almost_valid_dates + year_zero_dates
            ],
        )
        == [None] * 13
    )


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    dst_gap_time = datetime(2024, 3, 31, 1, 30)
    assert collect_cleaned_column(
        spark, "invoice_date", [make_invoice_line(date=str(dst_gap_time))]
    ) == [dst_gap_time]
    custom_format_df = cleaning.parse_dates(
        make_raw_df(
            spark,
            [make_invoice_line(date="3/31/2024 1:30"), make_invoice_line(date="junk")],
        ),
        "M/d/yyyy H:mm",
    )
    assert to_tuples(custom_format_df.select("invoice_date")) == [
        (dst_gap_time,),
        (None,),
    ]


def test_ids_are_truncated_toward_zero_and_must_fit_64_bits(spark):
    ids = [7.75, -7.75, 2.0**40, -(2.0**63), 2.0**63, math.nan, -math.inf, None]
    assert collect_cleaned_column(
        spark, "customer_id", [make_invoice_line(customer_id) for customer_id in ids]
    ) == [7, -7, 2**40, -(2**63)]


def test_casts_string_customer_ids(spark):
    string_ids_df = create_small_table(
        spark,
        [("12346.0",), (str(2**53 + 1),), ("guest",), ("NaN",)],
        "customer_id string",
    )
    assert to_tuples(
        cleaning.cast_customer_id(cleaning.drop_anonymous(string_ids_df))
    ) == [(12346,), (2**53 + 1,)]


def test_only_uppercase_c_prefix_marks_credit_note(spark):
    invoices = ["C12", "c12", " C12", "", None]
    assert collect_cleaned_column(
        spark, "invoice", [make_invoice_line(invoice=invoice) for invoice in invoices]
    ) == ["c12", " C12", "", "nan"]


def test_line_totals_are_exact(spark):
    raw_lines = [
        make_invoice_line(quantity=3, price=0.1),
        make_invoice_line(price=1.00005),
        make_invoice_line(quantity=2**63 - 1, price=9.9e13),
    ]
    assert collect_cleaned_column(spark, "total_price", raw_lines) == [
        Decimal("0.3"),
        Decimal("1.0001"),
        (2**63 - 1) * 99 * 10**12,
    ]


def test_line_totals_match_decimal_arithmetic_across_magnitudes(spark):
    rng = random.Random(0)
    pairs = [
        (
            rng.randrange(1, 10 ** rng.randint(1, 12)),
            rng.randrange(1, 10 ** rng.randint(1, 13)) / 10 ** rng.randint(0, 6),
        )
        for _ in range(3000)
    ]
    expected = [
        quantity * Decimal(str(price)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        for quantity, price in pairs
    ]
    actual = collect_cleaned_column(
        spark,
        "total_price",
        [
            make_invoice_line(quantity=quantity, price=price)
            for quantity, price in pairs
        ],
    )
    assert actual == expected


def test_clean_and_rejected_counts_sum_to_raw_count(spark):
    raw_df = make_raw_df(spark, EDGE_CASE_LINES)
    assert cleaning.clean_lines(raw_df).count() + cleaning.get_rejected_lines(
        raw_df
    ).count() == len(EDGE_CASE_LINES)
    assert (
        cleaning.clean_lines(raw_df).schema.simpleString()
        == CLEAN_LINES_SCHEMA.simpleString()
    )


def test_accepts_typed_input_with_only_required_columns(spark):
    schema = "invoice int, quantity int, invoice_date timestamp_ntz, price decimal(8,2), customer_id bigint"
    raw_df = create_small_table(
        spark, [(5, 2, datetime(2024, 1, 1), Decimal("1.10"), 2**53 + 1)], schema
    )
    assert to_tuples(cleaning.clean_lines(raw_df)) == [
        ("5", 2, datetime(2024, 1, 1), Decimal("1.1"), 2**53 + 1, Decimal("2.2"))
    ]


def test_error_lists_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="quantity, price"):
        cleaning.clean_lines(make_raw_df(spark, []).drop("price", "quantity"))


def test_overview_metrics_are_null_for_missing_columns(spark):
    overview_df = profiling.dataset_overview(
        make_raw_df(spark, [make_invoice_line()]).drop("country", "invoice_date")
    )
    assert to_tuples(overview_df) == [(1, 6, None, None, 1, 1, None)]


@pytest.mark.parametrize("shop", ["larger_shop", "odd_shop", "empty_shop"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    exact_sql = statements.expand_dependencies("""-- uses: judged_lines
        SELECT coalesce(period, 'all'), count(*), count(DISTINCT customer_id) FILTER (NOT isnan(customer_id)),
            count(DISTINCT invoice), count(DISTINCT country)
        FROM (SELECT *, coalesce(strftime(bought_at, '%Y-%m'), 'undated') AS period FROM judged_lines)
        WHERE message_id IS NULL GROUP BY ROLLUP (period)""")
    estimates = sorted(to_tuples(lines.approx_distinct_overview(spark, data_dir)))
    for estimate, expected in zip(
        estimates, sorted(to_tuples(run_sql(exact_sql, data_dir))), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.03)


def test_cleaning_filters_are_pushed_down_to_scan(spark, sample_shop, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = get_physical_plan(
        load_purchases(spark, sample_shop).select("customer_id", "total_price")
    )
    assert "Exchange" not in plan and "description" not in plan
    assert "GreaterThan(quantity,0)" in plan and "IsNotNull(customer_id)" in plan
