"""Jobs that produce marketing outputs: audiences, offers, A/B test splits and forecasts."""

from pyspark.sql import DataFrame

from tillroll.operators import campaigns, products
from tillroll.operators.forecasting import Forecast
from tillroll.plans.outputs import JobResult, publish_reports
from tillroll.runtime.concurrency import run_concurrently
from tillroll.sources.csv_tables import write_csv
from tillroll.sources.tables import write_table


def export_winback_audience(
    lines: DataFrame, customers: DataFrame, catalog: DataFrame, folder: str
) -> DataFrame:
    """Write the ``winback_audience`` table and a CSV copy for the mailing tool."""
    audience_df = write_table(
        campaigns.winback_audience(lines, customers, catalog),
        f"{folder}/winback_audience",
    )
    write_csv(audience_df, f"{folder}/winback_audience.csv")
    return audience_df


def save_product_recommendations(
    lines: DataFrame, customers: DataFrame, folder: str
) -> DataFrame:
    """Write ``related_products`` for each product and ``product_offers`` with the top three offers per customer."""
    basket_items_df = products.get_basket_items(lines)
    related_df = write_table(
        products.related_products(basket_items_df), f"{folder}/related_products"
    )
    offers_df = products.product_offers(basket_items_df, related_df).join(
        customers.select("customer_id", "segment"), "customer_id"
    )
    output_df = offers_df.select(
        "customer_id", "place", "segment", "stock_code", "because_of", "similarity"
    )
    return write_table(output_df, f"{folder}/product_offers")


def save_test_split(
    customers: DataFrame, folder: str, seed: int = 42, rows: int | None = None
) -> DataFrame:
    """Write ``test_arms``. Use a different seed per campaign, or the same customers always form the holdout group."""
    return write_table(
        campaigns.assign_test_arms(customers, seed, rows), f"{folder}/test_arms"
    )


def save_forecast(forecast: Forecast, folder: str) -> JobResult:
    """Write ``predictions`` and the MLlib ``model``, and report the error on the test period."""
    write_tasks = [
        lambda: write_table(forecast.predictions, f"{folder}/predictions"),
        lambda: publish_reports(folder, test_error=forecast.error),
    ]
    if forecast.model is not None:
        write_tasks.append(
            lambda: forecast.model.write().overwrite().save(f"{folder}/model")
        )
    predictions_df, reports, *_ = run_concurrently(*write_tasks)
    return JobResult(predictions_df, reports)
