from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql.types import StructType

from tests.helpers import assert_same_rows, get_physical_plan, make_raw_df
from tests.shops import EDGE_CASE_FEED, make_invoice_line, run_reference_query
from tillroll.errors import MissingInputError
from tillroll.operators import cleaning, history
from tillroll.operators.joins import LookupTable
from tillroll.plans import incremental, snapshots
from tillroll.queries.common import cast_decimals_to_double, load_purchases
from tillroll.sources import files
from tillroll.sources.keyed_table import KeyedTable
from tillroll.sources.schemas import LINE_FEED_SCHEMA
from tillroll.sources.tables import create_small_table


def list_data_files(directory):
    return {path.relative_to(directory) for path in directory.rglob("*.parquet")}


class TestKeyedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = KeyedTable(
            spark, str(tmp_path), StructType.fromDDL("id int, value string"), ["id"]
        )
        assert table.latest_version() is None and table.read().isEmpty()
        for version, rows in enumerate([[(1, "a"), (2, "b")], [(2, None), (3, "c")]]):
            table.upsert(create_small_table(spark, rows, table.schema), version)
        return table

    def test_read_returns_latest_version_per_key(self, table):
        assert_same_rows(table.read(), [(1, "a"), (2, None), (3, "c")])
        assert_same_rows(table.read(as_of=0), [(1, "a"), (2, "b")])

    def test_open_requires_only_path_and_key(self, spark, table):
        assert KeyedTable.open(spark, table.folder, ["id"]) == table
        with pytest.raises(MissingInputError):
            KeyedTable.open(spark, f"{table.folder}/none", ["id"])

    def test_ignores_partially_written_version(self, table, tmp_path):
        (tmp_path / "000000000002-000000000002").mkdir()
        (tmp_path / "000000000002-000000000002" / "part-0.parquet").write_text(
            "half a file"
        )
        assert table.latest_version() == 1 and table.read().count() == 3

    def test_compaction_preserves_rows_and_reduces_files_read(self, spark, table):
        for version in range(2, 7):
            table.upsert(
                create_small_table(
                    spark, [(3, str(version)), (10 + version, "x")], table.schema
                ),
                version,
            )
            table.compact(fan_in=2)
        assert_same_rows(
            table.read(),
            [(1, "a"), (2, None), (3, "6"), *((n, "x") for n in range(12, 17))],
        )
        assert_same_rows(
            table.read(as_of=3), [(1, "a"), (2, None), (3, "3"), (12, "x"), (13, "x")]
        )
        version_dirs = {path.split("/")[-2] for path in table.read().inputFiles()}
        assert version_dirs == {
            f"{first:012d}-{last:012d}" for first, last in ((0, 0), (1, 4), (5, 6))
        }


def test_merge_recovers_from_partial_failure_and_is_idempotent(
    spark, odd_shop, tmp_path, monkeypatch
):
    store = incremental.CustomerTotalsStore(spark, str(tmp_path))
    first_batch, second_batch = (
        create_small_table(spark, rows, LINE_FEED_SCHEMA)
        for rows in (EDGE_CASE_FEED[20:], EDGE_CASE_FEED[:40])
    )
    with pytest.raises(MissingInputError):
        store.merge(first_batch)
    store.start(load_purchases(spark, odd_shop))

    original_upsert = KeyedTable.upsert
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            KeyedTable,
            "upsert",
            lambda table, *args: (
                1 / 0 if table is store.totals else original_upsert(table, *args)
            ),
        )
        store.merge(second_batch)
    store.merge(first_batch)
    store.merge(second_batch)

    files_before_replay = list_data_files(tmp_path)
    store.start(load_purchases(spark, odd_shop))
    store.merge(first_batch)
    assert list_data_files(tmp_path) == files_before_replay
    assert_same_rows(
        cast_decimals_to_double(store.totals.read()),
        run_reference_query("merge_customer_metrics", odd_shop),
    )


def test_merge_lists_each_table_once_and_pushes_down_key_range_filters(
    spark, odd_shop, tmp_path, monkeypatch
):
    store = incremental.CustomerTotalsStore(spark, str(tmp_path))
    batch = create_small_table(spark, EDGE_CASE_FEED[2:5], LINE_FEED_SCHEMA)
    store.start(load_purchases(spark, odd_shop))
    monkeypatch.setattr(files, "children", Mock(wraps=files.children))
    store.merge(batch)
    assert files.children.call_count == 3

    batch_keys = LookupTable(cleaning.clean_lines(batch))
    for table, lower_bound in (
        (store.messages, "2025-01-02T12:10"),
        (store.orders, "N10"),
        (store.totals, "10"),
    ):
        stored_df = incremental.read_rows_for_batch_keys(table, 1, batch_keys)
        assert (
            f"GreaterThanOrEqual({table.sorted_by},{lower_bound})"
            in get_physical_plan(stored_df).split("PushedFilters")[1]
        )
        assert stored_df.filter("_version = 1").count() == 3


def test_split_by_time_preserves_all_messages(spark):
    batches = incremental.split_by_time(
        create_small_table(spark, EDGE_CASE_FEED, LINE_FEED_SCHEMA), 3
    )
    timestamps = [[row.sent_at for row in batch.collect()] for batch in batches]
    assert sum(map(len, timestamps)) == len(EDGE_CASE_FEED)
    assert max(timestamps[0]) < min(timestamps[1]) and max(timestamps[1]) < min(
        timestamps[2]
    )


def test_change_set_is_published_only_once(spark, tmp_path):
    def make_segments_df(*segments):
        schema = "customer_id bigint, recency bigint, frequency bigint, monetary double, segment string"
        return create_small_table(
            spark,
            [
                (customer_id, 1, 1, 1.0, segment)
                for customer_id, segment in enumerate(segments)
            ],
            schema,
        )

    store = incremental.SegmentChangeStore(spark, str(tmp_path))
    rescored_df = make_segments_df("Lost", "Champions", "Other")
    store.start(make_segments_df("Lost", "Promising"))
    changes_df = store.publish_changes(rescored_df).select(
        "customer_id", "old_segment", "change_type"
    )
    assert_same_rows(changes_df, [(1, "Promising", "updated"), (2, None, "inserted")])
    files_before_replay = list_data_files(tmp_path)
    store.apply_change_sets()
    assert list_data_files(tmp_path) == files_before_replay
    assert store.publish_changes(rescored_df).isEmpty()
    assert_same_rows(
        store.segments.read(), rescored_df.select("customer_id", "segment")
    )


def test_backfill_handles_min_and_max_supported_dates(spark, tmp_path):
    raw_df = make_raw_df(
        spark,
        [
            make_invoice_line(date="0001-01-01 00:00:00"),
            make_invoice_line(date="9999-12-31 23:59:59"),
        ],
    )
    snapshots_df = snapshots.backfill_snapshots(
        cleaning.clean_lines(raw_df), str(tmp_path)
    )
    assert_same_rows(
        snapshots_df.select("month_start", "recency"),
        [(date(1, 1, 1), 31), (date(9999, 12, 1), 0)],
    )
