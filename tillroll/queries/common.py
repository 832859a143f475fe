"""Data loaders and helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

from tillroll.operators import cleaning, rfm
from tillroll.sources.shop import ShopTables


def load_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the historical invoice lines."""
    return cleaning.clean_lines(ShopTables(spark, data_dir).invoice_lines)


def load_metrics(spark: SparkSession, data_dir: str) -> rfm.RfmMetrics:
    """Return recency, frequency and monetary value per customer from the historical data."""
    return rfm.compute_customer_metrics(load_purchases(spark, data_dir))


def load_metrics_before_and_after_feed(
    spark: SparkSession, data_dir: str
) -> tuple[rfm.RfmMetrics, rfm.RfmMetrics]:
    """Return RFM metrics for the historical data alone and for the historical data combined with the feed."""
    messages = cleaning.clean_messages(ShopTables(spark, data_dir).line_feed)
    return rfm.compute_metrics_before_and_after(
        load_purchases(spark, data_dir), messages
    )


def load_scored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers in the historical data with their RFM scores and segments."""
    return rfm.score(load_metrics(spark, data_dir))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})
