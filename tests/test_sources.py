"""Tests for CSV parsing and export, ingestion and table loading. The malformed records are synthetic."""

import itertools

import pytest

from tests.helpers import assert_same_rows, to_tuples
from tests.shops import EDGE_CASE_RECORDS
from tillroll.errors import MissingColumnsError, MissingInputError
from tillroll.functions.scoring import SEGMENT_GRID
from tillroll.operators import rfm
from tillroll.queries.common import load_purchases
from tillroll.sources import csv_records, schemas
from tillroll.sources.catalog import build_default_catalog
from tillroll.sources.csv_tables import write_csv
from tillroll.sources.customer_table import (
    get_feature_columns,
    unpivot_features,
    read_customer_table,
)
from tillroll.sources.landing import load_or_ingest
from tillroll.sources.tables import read_table, create_small_table, write_table


def make_records_df(spark, lines):
    return create_small_table(
        spark, [("a.csv", line) for line in lines], "file_name string, line_text string"
    )


def test_valid_records_are_parsed_but_not_cleaned(spark):
    mug_row = (
        "a.csv",
        "1",
        "A1",
        "MUG",
        2,
        "2024-01-01 10:00:00",
        2.5,
        17.0,
        "Norland",
    )
    assert to_tuples(
        csv_records.parse_valid_records(make_records_df(spark, EDGE_CASE_RECORDS))
    ) == [
        mug_row,
        mug_row,
        ("a.csv", "2", None, '9" PAN, RED', -3, "junk", None, None, " NA "),
        ("a.csv", "3", "A\\", '"', None, None, None, None, None),
    ]


def test_invalid_records_include_raw_text_and_rejection_reason(spark):
    invalid_rows = csv_records.get_invalid_records(
        make_records_df(spark, EDGE_CASE_RECORDS)
    ).collect()
    assert [row.line_text for row in invalid_rows] == EDGE_CASE_RECORDS[7:]
    assert [row.reason for row in invalid_rows] == ["bad_fields"] * 4 + [
        "bad_number"
    ] * 12


def test_parses_very_long_quoted_field(spark):
    valid_df = csv_records.parse_valid_records(
        make_records_df(spark, ['1,A,"' + 'x"",' * 100_000 + '",1,,,,'])
    )
    assert valid_df.first().description == 'x",' * 100_000


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    tokens = ["", "a", " ", "\t", ",", '"', "\\", "\r", "\n", "#", "é", "\ufeff", "\0"]
    texts = sorted(
        {"".join(combination) for combination in itertools.product(tokens, repeat=3)}
    ) + ["NA", "null", "x" * 50_000]
    df = create_small_table(
        spark,
        [(text, index, text) for index, text in enumerate(texts)],
        "a string, n int, z string",
    )
    expected = [(text or None, index, text or None) for index, text in enumerate(texts)]
    assert_same_rows(write_csv(df, str(tmp_path / "texts")), expected)


def test_customer_table_round_trips_through_csv_after_overwrite(
    spark, odd_shop, tmp_path
):
    customers_df = rfm.segment_customers(load_purchases(spark, odd_shop))
    path = str(tmp_path / "customers.csv")
    write_csv(customers_df, path)
    write_csv(customers_df, path)
    loaded_df = read_customer_table(spark, [path])
    assert loaded_df.dtypes == customers_df.dtypes
    assert sorted(loaded_df.collect()) == sorted(customers_df.collect())


class TestLanding:
    @pytest.fixture
    def land(self, spark, tmp_path):
        sources = {
            name: str(tmp_path / name) for name in ("primary", "mirror", "archive")
        }

        def run_ingestion(force=False):
            ingested_df = load_or_ingest(
                spark,
                sources,
                str(tmp_path / "landed"),
                str(tmp_path / "quarantine"),
                force,
            )
            return sorted(to_tuples(ingested_df.select("origin", "invoice")))

        return run_ingestion

    @staticmethod
    def deliver(source_dir, *invoices):
        source_dir.mkdir(exist_ok=True)
        for invoice in invoices:
            (source_dir / f"{invoice}.csv").write_text(
                f"{csv_records.HEADER}\r\n{invoice},A,MUG,1,,2,3,X\r\ncut short\r\n"
            )

    def test_ingests_only_first_available_source(self, spark, land, tmp_path):
        self.deliver(tmp_path / "primary")
        self.deliver(tmp_path / "mirror", "1", "2")
        self.deliver(tmp_path / "archive", "3")
        assert land() == [("mirror", "1"), ("mirror", "2")]
        quarantined_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
            "line_text"
        )
        assert to_tuples(quarantined_df) == [("cut short",)] * 2

    def test_reuses_existing_table_unless_forced(self, land, tmp_path):
        self.deliver(tmp_path / "mirror", "1")
        land()
        self.deliver(tmp_path / "primary", "2")
        assert land() == [("mirror", "1")]
        assert land(force=True) == [("primary", "2")]

    def test_reingests_after_incomplete_write(self, land, tmp_path):
        self.deliver(tmp_path / "archive", "1")
        (tmp_path / "landed").mkdir()
        (tmp_path / "landed" / "part-0.parquet").write_text("half a file")
        assert land() == [("archive", "1")]

    def test_raises_when_no_source_is_available(self, land):
        with pytest.raises(MissingInputError, match="primary.*mirror.*archive"):
            land()


def test_reads_fallback_table_only_when_primary_is_missing(spark, tmp_path):
    paths = [str(tmp_path / "primary"), str(tmp_path / "older.csv")]
    with pytest.raises(MissingInputError):
        read_customer_table(spark, paths)
    (tmp_path / "older.csv").write_text(
        "Customer ID,Recency,Segment,Spend_LOG\n7,,Lost,1.5\n"
    )
    features_df = unpivot_features(read_customer_table(spark, paths))
    assert to_tuples(features_df) == [(7, "recency", None), (7, "spend_log", 1.5)]
    write_table(
        create_small_table(spark, [(8, 3)], "customer_id bigint, frequency bigint"),
        paths[0],
    )
    assert to_tuples(unpivot_features(read_customer_table(spark, paths))) == [
        (8, "frequency", 3.0)
    ]


def test_prefers_log_features_when_all_are_present():
    assert get_feature_columns(schemas.CUSTOMERS_SCHEMA.names) == schemas.LOG_FEATURES
    assert get_feature_columns(["customer_id", "monetary", "LogSpend", "segment"]) == (
        "monetary",
        "LogSpend",
    )
    with pytest.raises(MissingColumnsError):
        get_feature_columns(["customer_id", "segment"])


def test_read_with_explicit_schema_raises_on_missing_column(spark, odd_shop):
    with pytest.raises(MissingColumnsError, match="total_price"):
        read_table(
            spark,
            f"{odd_shop}/invoice_lines.parquet",
            "clean lines",
            schemas.CLEAN_LINES_SCHEMA,
        )


def test_default_catalog_covers_every_named_segment(spark):
    catalog_segments = sorted(
        row.segment for row in build_default_catalog(spark).collect()
    )
    assert catalog_segments == sorted(set(sum(SEGMENT_GRID, ())))
