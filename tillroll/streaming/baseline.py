"""An immutable snapshot of historical data, so that streaming jobs score consistently across restarts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import buckets, rfm
from tillroll.sources import files
from tillroll.sources.tables import write_table
from tillroll.streaming.connectors import read_stream


@dataclass(frozen=True)
class Baseline:
    """A persisted snapshot of historical ``orders``, scored ``customers`` and their score ``thresholds``."""

    folder: str
    orders: DataFrame
    thresholds: DataFrame
    customers: DataFrame

    @classmethod
    def freeze(cls, lines_df: DataFrame, folder: str) -> "Baseline":
        """Build and persist the baseline from cleaned lines, or load it if ``folder`` already has a complete one."""
        if files.is_complete(lines_df.sparkSession, f"{folder}/customers"):
            return cls.load(lines_df.sparkSession, folder)
        orders_df = write_table(rfm.compute_order_totals(lines_df), f"{folder}/orders")
        metrics = rfm.compute_customer_metrics(orders_df)
        thresholds_df = write_table(
            rfm.compute_score_boundaries(metrics), f"{folder}/thresholds"
        )
        scored_df = rfm.with_scores(
            metrics.table, buckets.Cuts.collect(thresholds_df).bucket_by_rank
        )
        customers_df = write_table(
            rfm.with_log_features(scored_df), f"{folder}/customers"
        )
        return cls(folder, orders_df, thresholds_df, customers_df)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Baseline":
        tables = [
            spark.read.parquet(f"{folder}/{name}")
            for name in ("orders", "thresholds", "customers")
        ]
        return cls(folder, *tables)

    def as_streams(self) -> tuple[DataFrame, DataFrame]:
        """Return the orders and customers as streams that deliver all rows in a job's first micro-batch."""
        spark = self.orders.sparkSession
        return (
            read_stream(
                spark, f"{self.folder}/orders", self.orders.schema, bytes_per_batch=None
            ),
            read_stream(
                spark,
                f"{self.folder}/customers",
                self.customers.schema,
                bytes_per_batch=None,
            ),
        )
