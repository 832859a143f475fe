"""Load a saved customer table, which may be a legacy export with fewer columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.errors import MissingColumnsError
from tillroll.sources import files
from tillroll.sources.csv_tables import read_csv
from tillroll.sources.schemas import (
    CUSTOMERS_SCHEMA,
    LOG_FEATURES,
    RFM_METRICS,
    require_columns,
)
from tillroll.sources.tables import find_first_available


def read_customer_table(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """Read the customer table from the first existing location, as Parquet or CSV with a header row."""
    location = find_first_available(spark, locations, "customer table")
    is_parquet = files.holds_parquet(spark, location)
    customers_df = (
        spark.read.parquet(location)
        if is_parquet
        else _cast_known_columns(read_csv(spark, location))
    )
    require_columns(customers_df, ["customer_id"], f"the customer table at {location}")
    return customers_df


def get_feature_columns(columns: Sequence[str]) -> tuple[str, ...]:
    """Return the three log features for clustering, falling back to any available RFM metrics and log columns."""
    if all(name in columns for name in LOG_FEATURES):
        return LOG_FEATURES
    fallback_columns = tuple(
        name for name in columns if name in RFM_METRICS or "log" in name.lower()
    )
    if not fallback_columns:
        raise MissingColumnsError(
            f"No column can serve as a clustering feature: {', '.join(columns)}."
        )
    return fallback_columns


def unpivot_features(customers_df: DataFrame) -> DataFrame:
    """Unpivot to one row per customer and clustering feature, keeping null values."""
    feature_columns = list(get_feature_columns(customers_df.columns))
    features_df = customers_df.select(
        "customer_id", *(col(name).cast("double") for name in feature_columns)
    )
    return features_df.unpivot(
        "customer_id", feature_columns, "feature", "feature_value"
    )


def _cast_known_columns(raw_df: DataFrame) -> DataFrame:
    """Normalize headers such as ``Customer ID`` to snake_case and cast known columns to their schema types."""
    renamed_df = raw_df.toDF(
        *(name.strip().lower().replace(" ", "_") for name in raw_df.columns)
    )
    known_fields = [
        field for field in CUSTOMERS_SCHEMA if field.name in renamed_df.columns
    ]
    return renamed_df.withColumns(
        {field.name: col(field.name).cast(field.dataType) for field in known_fields}
    )
