"""Tests that streaming jobs match their batch results despite out-of-order input and crashes."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import assert_same_rows, to_tuples
from tests.shops import (
    EDGE_CASE_FEED,
    make_feed_message,
    run_reference_query,
    write_rows,
)
from tillroll.queries.common import cast_decimals_to_double, load_purchases
from tillroll.runtime.session import configure_shuffle_partitions
from tillroll.sources.keyed_table import KeyedTable
from tillroll.sources.schemas import LINE_FEED_SCHEMA, RAW_LINES_SCHEMA
from tillroll.streaming import customers, feed
from tillroll.streaming.baseline import Baseline
from tillroll.streaming.connectors import (
    SinkConfig,
    read_stream,
    compute_state_partitions,
)


class StreamHarness:
    """A file source directory and sink configuration for testing a streaming job."""

    def __init__(self, spark, folder, schema=LINE_FEED_SCHEMA):
        self.folder = folder / "inbox"
        self.schema = schema
        self.folder.mkdir()
        self.stream = read_stream(spark, str(self.folder), schema, files_per_batch=1)
        self.destination = SinkConfig(str(folder / "job"))

    def deliver(self, rows):
        write_rows(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
            rows,
            self.schema,
        )


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure("spark.sql.shuffle.partitions", 2)


@pytest.fixture(scope="module")
def baseline(spark, odd_shop, tmp_path_factory):
    return Baseline.freeze(
        load_purchases(spark, odd_shop), str(tmp_path_factory.mktemp("baseline"))
    )


@pytest.fixture
def run_with_a_crash(monkeypatch):
    """Deliver half the rows, crash between the sink write and Spark's commit, then deliver the rest and restart."""

    def run(harness, rows, start_job, num_redelivered=0):
        shuffled_rows = random.Random(4).sample(rows, len(rows))
        midpoint = len(rows) // 2
        harness.deliver(shuffled_rows[:midpoint])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="ZeroDivisionError"
        ):
            patch.setattr(KeyedTable, "compact", lambda table: 1 / 0)
            start_job(harness.stream, harness.destination).result()
        harness.deliver(shuffled_rows[midpoint - num_redelivered :])
        return cast_decimals_to_double(
            start_job(harness.stream, harness.destination).result()
        )

    return run


@pytest.mark.parametrize(
    ("name", "start"),
    [
        ("stream_daily_kpis", feed.track_daily_figures),
        ("stream_cleaning_monitor", feed.monitor_quality),
    ],
)
def test_feed_metrics_match_batch_result_after_crash(
    spark, tmp_path, odd_shop, run_with_a_crash, name, start
):
    result_df = run_with_a_crash(StreamHarness(spark, tmp_path), EDGE_CASE_FEED, start)
    assert_same_rows(result_df, run_reference_query(name, odd_shop))


def test_late_message_with_earlier_date_replaces_alert(spark, tmp_path, baseline):
    harness = StreamHarness(spark, tmp_path)
    lost_customer = baseline.customers.filter("segment = 'Lost'").first()
    for message_id, date in (
        (5, "2025-01-09 10:00:00"),
        (6, "2025-01-02 10:00:00"),
        (1, str(lost_customer.last_purchase)),
    ):
        harness.deliver(
            [
                make_feed_message(
                    message_id,
                    "2025-02-01",
                    customer=lost_customer.customer_id,
                    date=date,
                )
            ]
        )
    alerts_df = customers.alert_on_reactivations(
        harness.stream, baseline.customers, harness.destination
    ).result()
    assert to_tuples(alerts_df.select("customer_id", "message_id")) == [
        (lost_customer.customer_id, 6)
    ]


def test_deduplicates_messages_redelivered_after_restart(spark, tmp_path, odd_shop):
    harness = StreamHarness(spark, tmp_path)
    for rows in (EDGE_CASE_FEED[20:], EDGE_CASE_FEED[:40]):
        harness.deliver(rows)
        result_df = feed.clean_stream(harness.stream, harness.destination).result()
    assert_same_rows(
        cast_decimals_to_double(result_df),
        run_reference_query("stream_clean_lines", odd_shop),
    )


def test_clean_stream_recovers_from_mid_batch_crash_and_uses_no_python_udfs(
    spark, tmp_path, odd_shop, capsys
):
    harness = StreamHarness(spark, tmp_path)
    harness.deliver(EDGE_CASE_FEED[20:])
    feed.clean_stream(harness.stream, harness.destination).result()
    harness.deliver(EDGE_CASE_FEED[:40])
    failing_stream = harness.stream.filter(
        "assert_true(message_id != 15, 'simulated crash') IS NULL"
    )
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        feed.clean_stream(failing_stream, harness.destination).result()

    job = feed.clean_stream(harness.stream, harness.destination)
    assert_same_rows(
        cast_decimals_to_double(job.result()),
        run_reference_query("stream_clean_lines", odd_shop),
    )
    job.query.explain()
    plan = capsys.readouterr().out
    assert (
        "StreamingDeduplicate" in plan and "Arrow" not in plan and "Python" not in plan
    )


def test_state_partitions_scale_with_input_size_not_core_count(spark):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    assert [
        compute_state_partitions(session, size)
        for size in (None, 0, 2**40, 100 * 2**40)
    ] == [200, 8, 32_768, 50_000]
    configure_shuffle_partitions(session, 100 * 2**40)
    assert compute_state_partitions(session, None) == 50_000


def test_running_job_processes_file_with_old_modification_time(
    spark, tmp_path, odd_shop
):
    harness = StreamHarness(spark, tmp_path)
    harness.deliver(EDGE_CASE_FEED[:30])
    job = feed.clean_stream(
        harness.stream, harness.destination._replace(interval="100 milliseconds")
    )
    try:
        job.query.processAllAvailable()
        write_rows(tmp_path / "old.parquet", EDGE_CASE_FEED[30:], LINE_FEED_SCHEMA)
        os.utime(tmp_path / "old.parquet", (10**9, 10**9))
        (tmp_path / "old.parquet").rename(harness.folder / "old.parquet")
        # Call twice: the first call may return based on a file listing that started before the file arrived.
        job.query.processAllAvailable()
        job.query.processAllAvailable()
    finally:
        job.query.stop()
    assert_same_rows(
        cast_decimals_to_double(job.read()),
        run_reference_query("stream_clean_lines", odd_shop),
    )


def test_existing_baseline_is_reused_when_history_changes(spark, sample_shop, baseline):
    reloaded_baseline = Baseline.freeze(
        load_purchases(spark, sample_shop), baseline.folder
    )
    assert reloaded_baseline.customers.count() == 49


def test_starting_job_leaves_session_conf_unchanged(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path)
    original_conf = spark.conf.getAll
    assert feed.monitor_quality(harness.stream, harness.destination).result().isEmpty()
    assert spark.conf.getAll == original_conf
