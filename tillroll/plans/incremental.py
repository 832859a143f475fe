"""Incremental updates to stored tables as new lines arrive, without a full rebuild from history."""

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit, when
from pyspark.sql.types import StructType

from tillroll.errors import MissingInputError
from tillroll.functions import clock
from tillroll.operators import cleaning, rfm
from tillroll.operators.joins import LookupTable, build_key_range_filter
from tillroll.runtime.checkpoints import materialize, materialize_with_count
from tillroll.runtime.concurrency import run_concurrently
from tillroll.sources import files
from tillroll.sources.keyed_table import KeyedTable
from tillroll.sources.schemas import RFM_METRICS
from tillroll.sources.tables import write_table

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

_TOTALS_SCHEMA = (
    "customer_id bigint, last_purchase timestamp_ntz, frequency bigint, monetary decimal(38,4), "
    "line_count bigint, change_type string"
)
_ORDERS_SCHEMA = "customer_id bigint, invoice string"
_MESSAGES_SCHEMA = "message_id bigint, sent_at timestamp_ntz"


class CustomerTotalsStore:
    """Stores running customer totals and tracks the invoices and messages already merged into them.

    Each batch writes its messages and invoices first and the totals last, all under one version. The totals
    write acts as the commit: the other two tables are only read up to the totals version, so a partially
    written batch is ignored. Only rows affected by the batch are written. The message and order tables are
    sorted by send time and invoice number, which span a narrow range per batch, so reads are pruned to that range.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        def open_table(
            name: str, schema: str, *key_cols: str, sorted_by: str
        ) -> KeyedTable:
            return KeyedTable(
                spark,
                f"{folder}/{name}",
                StructType.fromDDL(schema),
                key_cols,
                sorted_by,
            )

        self.totals = open_table(
            "totals", _TOTALS_SCHEMA, "customer_id", sorted_by="customer_id"
        )
        self.orders = open_table(
            "orders", _ORDERS_SCHEMA, "customer_id", "invoice", sorted_by="invoice"
        )
        self.messages = open_table(
            "messages", _MESSAGES_SCHEMA, "message_id", sorted_by="sent_at"
        )

    def start(self, historical_lines: DataFrame) -> None:
        """Initialize the totals from clean historical lines. Does nothing if already initialized."""
        if self.totals.latest_version() is None:
            orders_df = materialize(_compute_order_totals(historical_lines))
            self.orders.upsert(orders_df, 0)
            initial_df = orders_df.withColumns(
                {"frequency": lit(1), "change_type": lit(UNCHANGED)}
            )
            self.totals.upsert(_add_up(initial_df), 0)

    def merge(self, batch: DataFrame) -> None:
        """Merge a batch of raw feed messages. Previously merged messages are skipped, so replays are idempotent."""
        with self.totals.listed_once(), self.orders.listed_once(), self.messages.listed_once():
            self._merge(batch)

    def _merge(self, batch: DataFrame) -> None:
        version = self.totals.latest_version()
        if version is None:
            raise MissingInputError(
                f"No starting totals in {self.totals.folder}; give the history first."
            )
        messages_df = cleaning.clean_messages(batch).select(
            "message_id", "sent_at", *rfm.RFM_INPUT_COLUMNS
        )
        new_messages_df, new_count = materialize_with_count(
            _with_is_new(messages_df, self.messages, version).filter("is_new")
        )
        if not new_count:
            return

        orders_df = materialize(
            _with_is_new(_compute_order_totals(new_messages_df), self.orders, version)
        )
        increments_df = orders_df.withColumns(
            {"frequency": col("is_new").cast("bigint"), "change_type": lit(INSERTED)}
        )
        stored_df = read_rows_for_batch_keys(
            self.totals,
            version,
            LookupTable(orders_df.select("customer_id").distinct()),
        )
        existing_df = self.totals.resolve(stored_df).replace(
            UNCHANGED, UPDATED, "change_type"
        )
        run_concurrently(
            lambda: self.messages.upsert(new_messages_df, version + 1),
            lambda: self.orders.upsert(orders_df.filter("is_new"), version + 1),
        )
        self.totals.upsert(
            _add_up(existing_df.unionByName(increments_df.select(existing_df.columns))),
            version + 1,
        )
        for table in (self.messages, self.orders, self.totals):
            table.compact()


def read_rows_for_batch_keys(
    table: KeyedTable, version: int, batch: LookupTable
) -> DataFrame:
    """Read a sorted table's rows for a batch's keys. The keys are the broadcast side, as the table is much larger."""
    in_range_df = table.history(version).filter(
        build_key_range_filter(batch.table, table.sorted_by)
    )
    return in_range_df.join(batch.hinted, list(table.key), "semi")


def split_by_time(feed: DataFrame, batches: int) -> list[DataFrame]:
    """Split a feed into batches covering equal ``sent_at`` intervals, in chronological order."""
    min_sent_at, max_sent_at = feed.agg(F.min("sent_at"), F.max("sent_at")).first()
    if min_sent_at is None:
        return []
    lower_bound_filters = [
        col("sent_at")
        >= clock.timestamp_ntz_lit(
            min_sent_at + (max_sent_at - min_sent_at) * i / batches
        )
        for i in range(batches)
    ]
    return [
        feed.filter(start & ~end)
        for start, end in itertools.pairwise([*lower_bound_filters, lit(False)])
    ]


class SegmentChangeStore:
    """Stores each customer's segment as last published to the downstream customer system, and the change sets."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = StructType.fromDDL("customer_id bigint, segment string")
        self.spark = spark
        self.change_sets = f"{folder}/change_sets"
        self.segments = KeyedTable(
            spark, f"{folder}/customer_segments", schema, ["customer_id"]
        )

    def start(self, customers: DataFrame) -> None:
        """Initialize the store with the downstream system's current segments. Does nothing if already initialized."""
        if self.segments.latest_version() is None:
            self.segments.upsert(customers, 0)

    def publish_changes(self, rescored: DataFrame) -> DataFrame:
        """Write the next change set under ``change_sets``, apply it and return it. A rerun yields an empty set."""
        # A change set from an interrupted run may already have been consumed, so apply it rather than overwrite it.
        self.apply_change_sets()
        version = (self.segments.latest_version() or 0) + 1
        published_df = self.segments.read().withColumnRenamed("segment", "old_segment")
        changes_df = (
            rescored.withColumnRenamed("segment", "new_segment")
            .join(published_df, "customer_id", "left")
            .filter(~col("old_segment").eqNullSafe(col("new_segment")))
            .withColumn(
                "change_type", when(isnull("old_segment"), INSERTED).otherwise(UPDATED)
            )
            .select(
                "customer_id", *RFM_METRICS, "old_segment", "new_segment", "change_type"
            )
        )
        saved_df = write_table(changes_df, f"{self.change_sets}/{version:012d}")
        self.apply_change_sets()
        return saved_df

    def apply_change_sets(self) -> None:
        """Upsert pending change sets in order. Each set's number is its table version, so none is applied twice."""
        applied_version = self.segments.latest_version() or 0
        for dir_name in files.list_complete_subdirs(self.spark, self.change_sets):
            if int(dir_name) > applied_version:
                changes_df = self.spark.read.parquet(f"{self.change_sets}/{dir_name}")
                self.segments.upsert(
                    changes_df.withColumnRenamed("new_segment", "segment"),
                    int(dir_name),
                )
        self.segments.compact()


def _compute_order_totals(lines: DataFrame) -> DataFrame:
    column_mapping = {"invoice_date": "last_purchase", "total_price": "monetary"}
    return rfm.compute_order_totals(lines).withColumnsRenamed(column_mapping)


def _add_up(partial_totals: DataFrame) -> DataFrame:
    is_updated = bool_or(col("change_type") == UPDATED)
    is_inserted = bool_or(col("change_type") == INSERTED)
    return partial_totals.groupBy("customer_id").agg(
        F.max("last_purchase").alias("last_purchase"),
        *(F.sum(name).alias(name) for name in ("frequency", "monetary", "line_count")),
        when(is_updated, UPDATED)
        .when(is_inserted, INSERTED)
        .otherwise(UNCHANGED)
        .alias("change_type"),
    )


def _with_is_new(df: DataFrame, state_table: KeyedTable, version: int) -> DataFrame:
    """Add an ``is_new`` column flagging rows whose key is not yet in the state table."""
    batch = LookupTable(df)
    key_cols = list(state_table.key)
    existing_keys_df = read_rows_for_batch_keys(state_table, version, batch).select(
        *key_cols, "_version"
    )
    return (
        batch.table.join(existing_keys_df, key_cols, "left")
        .withColumn("is_new", isnull("_version"))
        .drop("_version")
    )
