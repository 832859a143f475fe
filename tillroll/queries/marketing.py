"""Queries for marketing audiences, campaign A/B tests and forecasts."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import campaigns, cleaning, forecasting, rfm
from tillroll.plans import marketing
from tillroll.queries.common import (
    cast_decimals_to_double,
    load_metrics,
    load_purchases,
    load_scored_customers,
)
from tillroll.runtime.checkpoints import new_scratch_folder
from tillroll.sources.shop import ShopTables


def winback_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export high-value lapsed customers with their recommended action and favourite product."""
    lines_df = load_purchases(spark, data_dir)
    catalog_df = ShopTables(spark, data_dir).segment_catalog
    customers_df = load_scored_customers(spark, data_dir)
    return cast_decimals_to_double(
        marketing.export_winback_audience(
            lines_df, customers_df, catalog_df, new_scratch_folder(spark, "winback")
        )
    )


def related_product_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three products per customer that are frequently bought together with their purchases."""
    customers_df = load_scored_customers(spark, data_dir)
    output_dir = new_scratch_folder(spark, "offers")
    return marketing.save_product_recommendations(
        load_purchases(spark, data_dir), customers_df, output_dir
    )


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of 200 customers per segment for the scatter plot."""
    return cast_decimals_to_double(
        campaigns.sample_segments(load_scored_customers(spark, data_dir))
    )


def campaign_ab_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split each segment into treatment and control groups."""
    metrics = load_metrics(spark, data_dir)
    return marketing.save_test_split(
        rfm.score(metrics), new_scratch_folder(spark, "split"), rows=metrics.rows
    )


def campaign_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test campaign's conversion and spend lift per segment over its first 30 days."""
    tables = ShopTables(spark, data_dir)
    feed_purchases_df = cleaning.clean_messages(tables.line_feed)
    return campaigns.campaign_lift(
        tables.campaign_contacts,
        feed_purchases_df,
        load_scored_customers(spark, data_dir),
    )


def future_spend_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted and actual spend for the last 90 days of historical data."""
    forecast = forecasting.forecast_spend(
        forecasting.build_train_test_split(load_purchases(spark, data_dir))
    )
    return cast_decimals_to_double(
        marketing.save_forecast(forecast, new_scratch_folder(spark, "spend")).table
    )


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted and actual churn (no purchase in the last 90 days of historical data)."""
    forecast = forecasting.forecast_churn(
        forecasting.build_train_test_split(load_purchases(spark, data_dir))
    )
    return cast_decimals_to_double(
        marketing.save_forecast(forecast, new_scratch_folder(spark, "churn")).table
    )
