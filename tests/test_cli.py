"""End-to-end tests that run the jobs through the CLI, as a scheduler would."""

import csv

import pytest
from pyspark.ml import PipelineModel
from tests.shops import EDGE_CASE_RECORDS
from tillroll.cli.main import main
from tillroll.queries import jobs
from tillroll.queries.registry import get_all_queries
from tillroll.sources.schemas import CUSTOMERS_SCHEMA

SMALL_GRID_ARGS = "--k-range 2 3 --eps 0.5 --min-samples 3"


@pytest.fixture
def command(spark, capsys):
    def run(command_line, status=0):
        assert main(command_line.split()) == status
        captured = capsys.readouterr()
        return captured.out + captured.err

    return run


@pytest.fixture(scope="module")
def staged(spark, odd_shop, tmp_path_factory):
    """Run the cleaning and scoring stages and return their output directory."""
    output_dir = tmp_path_factory.mktemp("staged")
    raw_path = f"{odd_shop}/invoice_lines.parquet"
    assert (
        main(f"clean --raw {raw_path} --output {output_dir} --keep-rejected".split())
        == 0
    )
    assert (
        main(f"score --clean {output_dir}/clean_lines --output {output_dir}".split())
        == 0
    )
    return output_dir


def test_clean_accepts_custom_date_format_and_exports_csv(odd_shop, command, tmp_path):
    raw_path = f"{odd_shop}/invoice_lines.parquet"
    command(
        f"clean --raw {raw_path} --output {tmp_path} --date-format yyyy-MM-dd --export-csv"
    )
    [export_path] = (tmp_path / "clean_lines.csv").glob("*.csv")
    with export_path.open(newline="", encoding="utf-8") as csv_file:
        assert {row["invoice_date"] for row in csv.DictReader(csv_file)} == {
            "",
            "2024-05-06 00:00:00",
        }


def test_every_query_is_listed_with_a_description(command):
    output = command("list-queries")
    assert all(
        name in output and query.__doc__ in output
        for name, query in get_all_queries().items()
    )


def test_dashboard_totals_reconcile_and_model_scores_stream(
    spark, odd_shop, command, tmp_path
):
    command(
        f"dashboard --raw {odd_shop}/invoice_lines.parquet --output {tmp_path} {SMALL_GRID_ARGS}"
    )
    [headline], segment_sizes, segment_revenues = (
        spark.read.parquet(f"{tmp_path}/reports/{name}").collect()
        for name in ("headline", "segment_distribution", "segment_revenue")
    )
    assert sum(row.customers for row in segment_sizes) == headline.customers
    assert sum(row.revenue for row in segment_revenues) == headline.revenue

    input_args = f"--feed {odd_shop}/line_feed.parquet --clean {tmp_path}/clean_lines --analysis-date 2025-03-01"
    output = command(
        f"stream-buyers {input_args} --model {tmp_path}/kmeans_model --output {tmp_path}"
    )
    assert all(title in output for title in ("Scores", "Alerts", "Clusters"))


def test_cluster_reads_legacy_export_from_fallback_path(
    spark, staged, command, tmp_path
):
    legacy_df = spark.read.parquet(f"{staged}/customers").select(
        "customer_id", "recency", "monetary_log"
    )
    legacy_df.write.csv(f"{tmp_path}/older.csv", header=True)
    output = command(
        f"cluster --customers {tmp_path}/none {tmp_path}/older.csv --output {tmp_path} {SMALL_GRID_ARGS}"
    )
    assert "monetary_log_z" in output and "K-Means" in output
    assert [
        row.customer_id for row in spark.read.parquet(f"{tmp_path}/set_aside").collect()
    ] == [4]


def test_exploration_report_lists_each_metric_once(spark, odd_shop):
    report_rows = jobs.exploration_report(spark, odd_shop).collect()
    metrics = {
        (row.section, row.item, row.figure): (row.number_value, row.text_value)
        for row in report_rows
    }
    assert len(metrics) == len(report_rows)
    assert metrics["dataset_overview", "all", "column_count"] == (8, None)
    assert metrics["marketing_actions", "Champions", "recommended_action"] == (
        None,
        'Say "thanks", twice.',
    )
    assert {row.section_no for row in report_rows} == set(range(1, 19))


def test_profile_reads_landed_data(command, tmp_path):
    (tmp_path / "a.csv").write_text("\n".join(EDGE_CASE_RECORDS))
    assert "|mirror|4" in command(
        f"land --sources primary={tmp_path}/none mirror={tmp_path}/a.csv --output {tmp_path}/out"
    )
    assert "Norland" in command(
        f"profile --raw {tmp_path}/out/raw_lines --output {tmp_path}/out"
    )


def test_run_requires_sources_only_on_first_or_forced_run(spark, command, tmp_path):
    (tmp_path / "a.csv").write_text("\n".join(EDGE_CASE_RECORDS))
    common_args = f"--output {tmp_path}/out {SMALL_GRID_ARGS}"
    assert "no CSV source" in command(
        f"run --sources mirror={tmp_path}/none {common_args}", status=1
    )
    command(f"run --sources mirror={tmp_path}/a.csv {common_args}")
    command(f"run --sources mirror={tmp_path}/none {common_args}")
    assert "no CSV source" in command(
        f"run --sources mirror={tmp_path}/none --force {common_args}", status=1
    )
    assert spark.read.parquet(f"{tmp_path}/out/customers")[
        "customer_id", "monetary"
    ].collect() == [(17, 10)]


def test_stages_exchange_csv_and_report_malformed_file(spark, command, tmp_path):
    header = (
        "Invoice,StockCode,Description,Quantity,InvoiceDate,Customer ID,Price,Country"
    )
    (tmp_path / "raw.csv").write_text(
        f'{header}\n1,A,"two\nlines",2,2024-01-01 10:00:00,12346.0,2.5,X\n'
    )
    command(f"clean --raw {tmp_path}/raw.csv --output {tmp_path}")
    command(f"score --clean {tmp_path}/clean_lines.csv --output {tmp_path}")
    assert spark.read.parquet(f"{tmp_path}/customers")[
        "customer_id", "monetary"
    ].collect() == [(12346, 5)]

    (tmp_path / "bad.csv").write_text(f"{header}\n1,A,MUG,12 pcs,,12346.0,2.5,X\n")
    assert "bad.csv" in command(
        f"clean --raw {tmp_path}/bad.csv --output {tmp_path}/other", status=1
    )


def test_lookup_reports_status_per_customer_id(staged, command):
    output = command(
        f"lookup --ids 11.0 999 abc --customers {staged}/customers --clean {staged}/clean_lines"
    )
    assert all(
        fragment in output for fragment in ("|found", "|not_found", "|invalid", "|11-3")
    )


def test_forecast_models_can_be_reloaded(staged, command, tmp_path):
    assert "brier_score" in command(
        f"forecast --clean {staged}/clean_lines --output {tmp_path}"
    )
    assert (
        len(PipelineModel.load(f"{tmp_path}/churn/model").stages[-1].coefficients) == 3
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("backfill --clean {staged}/clean_lines --months 2024-06-01", "2024-06-01"),
        (
            "merge --clean {staged}/clean_lines --feed {shop}/line_feed.parquet",
            "updated",
        ),
        ("send-changes --clean {staged}/clean_lines", "inserted"),
        (
            "campaign --clean {staged}/clean_lines --customers {staged}/customers.csv",
            "control",
        ),
        (
            "offers --clean {staged}/clean_lines --customers {staged}/customers",
            "Champions",
        ),
        (
            "group-report --customers {staged}/customers --by r_score segment",
            "|r_score",
        ),
        ("stream-feed --feed {shop}/line_feed.parquet", "Quality"),
        ("stream-metrics --raw {shop}/invoice_lines.parquet", "|49"),
        ("query --name top_countries --tables {shop}", "Sudland"),
    ],
    ids=lambda value: value.split()[0],
)
def test_other_commands_print_expected_output(
    odd_shop, staged, command, tmp_path, text, expected
):
    assert expected in command(
        f"{text.format(staged=staged, shop=odd_shop)} --output {tmp_path}"
    )


def test_user_errors_exit_with_message_instead_of_traceback(
    odd_shop, staged, command, tmp_path
):
    output_arg = f"--output {tmp_path}"
    assert "Found no clean lines" in command(
        f"score --clean {tmp_path}/none {output_arg}", status=1
    )
    assert "Found no customer table" in command(
        f"cluster --customers {tmp_path}/a {tmp_path}/b {output_arg}", status=1
    )
    assert "Columns missing" in command(
        f"clean --raw {odd_shop}/lookup_requests.parquet {output_arg}", status=1
    )
    assert "at least 2 levels" in command(
        f"score --clean {staged}/clean_lines --levels 1 {output_arg}", status=1
    )
