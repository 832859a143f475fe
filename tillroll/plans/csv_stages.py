"""Cleaning and scoring for deployments where stages exchange data only through CSV files with headers."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import rfm
from tillroll.operators.cleaning import clean_lines
from tillroll.plans import cleaning, scoring
from tillroll.settings import ScoringSettings


def clean_csv(spark: SparkSession, raw_location: str, folder: str) -> str:
    """From raw lines to ``clean_lines.csv`` in one pass; returns its location."""
    cleaning.export_clean_lines(
        clean_lines(cleaning.load_raw_lines(spark, raw_location)), folder
    )
    return f"{folder}/clean_lines.csv"


def score_csv(
    spark: SparkSession,
    clean_location: str,
    folder: str,
    settings: ScoringSettings = ScoringSettings(),
) -> DataFrame:
    """From clean lines to ``customers.csv``, which is returned as read back."""
    lines = cleaning.load_clean_lines(spark, clean_location)
    return scoring.export_customers(rfm.segment_customers(lines, settings), folder)
