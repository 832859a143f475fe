"""Shared CLI options, and the context that resolves them to DataFrames and settings."""

import argparse
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import parse_dates
from tillroll.plans.cleaning import land_raw_lines, load_clean_lines, load_raw_lines
from tillroll.queries.registry import get_all_queries
from tillroll.settings import ClusteringSettings, ScoringSettings
from tillroll.sources import files, schemas
from tillroll.sources.catalog import build_default_catalog
from tillroll.sources.customer_table import read_customer_table
from tillroll.sources.tables import read_table
from tillroll.streaming.connectors import SinkConfig, read_stream

_STREAM_GROWTH_FACTOR = 10


def _parse_named_location(text: str) -> tuple[str, str]:
    name, _, location = text.partition("=")
    if not name or not location:
        raise argparse.ArgumentTypeError(f"'{text}' is not of the form NAME=LOCATION")
    return name, location


OPTIONS = {
    "raw": dict(help="raw invoice lines, as Parquet or headed CSV"),
    "date-format": dict(
        help="Spark pattern of the raw dates, if not yyyy-MM-dd HH:mm:ss"
    ),
    "clean": dict(
        help="clean lines as the clean command writes them, in Parquet or headed CSV"
    ),
    "customers": dict(
        nargs="+", help="the customer table, then any alternate locations"
    ),
    "catalog": dict(help="Parquet segment catalog; by default a built-in one"),
    "feed": dict(help="Parquet table or folder of feed messages"),
    "model": dict(help="the kmeans_model that the cluster command wrote"),
    "tables": dict(help="folder with the shop's tables, each as <name>.parquet"),
    "output": dict(help="folder to write to"),
    "sources": dict(
        nargs="+",
        type=_parse_named_location,
        help="CSV exports as NAME=LOCATION, preferred first",
    ),
    "force": dict(
        action="store_true", help="land again even if a complete table exists"
    ),
    "keep-rejected": dict(
        action="store_true", help="also write the removed lines, with reasons"
    ),
    "export-csv": dict(
        action="store_true",
        help="also write the clean lines as CSV, as is done for CSV input",
    ),
    "analysis-date": dict(
        type=datetime.fromisoformat, help="the moment that recency is measured from"
    ),
    "levels": dict(type=int, default=ScoringSettings.levels, help="the highest score"),
    "k-range": dict(
        type=int, nargs=2, metavar=("LOW", "HIGH"), help="K-Means sizes to try"
    ),
    "seed": dict(
        type=int, default=ClusteringSettings.seed, help="seed for anything random"
    ),
    "eps": dict(
        type=float,
        nargs="+",
        default=ClusteringSettings.eps_values,
        help="DBSCAN radii to try",
    ),
    "min-samples": dict(
        type=int,
        nargs="+",
        default=ClusteringSettings.min_samples_values,
        help="DBSCAN densities to try",
    ),
    "months": dict(
        nargs="+", type=date.fromisoformat, help="first days of the months to rebuild"
    ),
    "resume": dict(action="store_true", help="skip months that are complete"),
    "horizon-days": dict(type=int, default=90, help="how far ahead to predict"),
    "by": dict(nargs="+", help="columns of the customer table to group by"),
    "ids": dict(nargs="+", help="customer ids"),
    "interval": dict(
        help="keep running, with a batch this often, e.g. '1 minute'; else stop when caught up"
    ),
    "files-per-batch": dict(
        type=int, default=1000, help="the most input files in one batch"
    ),
    "expected-gb": dict(
        type=float, help="the input that a stream will ever see, which sizes its state"
    ),
    "name": dict(
        choices=sorted(get_all_queries()),
        metavar="QUERY",
        help="a name from list-queries",
    ),
}


@dataclass(frozen=True)
class Invocation:
    """The Spark session and parsed options for one command. Inputs are loaded lazily, on access."""

    spark: SparkSession
    options: argparse.Namespace

    @property
    def output(self) -> str:
        return self.options.output

    @property
    def input_bytes(self) -> int:
        """The size in bytes of the command's largest input."""
        args = vars(self.options)
        locations = [
            *map(args.get, ("raw", "clean", "feed", "tables")),
            *args.get("customers", ()),
        ]
        locations += dict(args.get("sources") or ()).values()
        return max(
            (
                files.get_total_bytes(self.spark, location)
                for location in locations
                if location
            ),
            default=0,
        )

    @property
    def raw(self) -> DataFrame:
        lines = (
            load_raw_lines(self.spark, self.options.raw)
            if self.options.raw
            else self.landed.drop("origin")
        )
        return (
            parse_dates(lines, self.options.date_format)
            if self.options.date_format
            else lines
        )

    @property
    def landed(self) -> DataFrame:
        return land_raw_lines(
            self.spark, dict(self.options.sources), self.output, self.options.force
        )

    @property
    def lines(self) -> DataFrame:
        return load_clean_lines(self.spark, self.options.clean)

    @property
    def customers(self) -> DataFrame:
        return read_customer_table(self.spark, self.options.customers)

    @property
    def catalog(self) -> DataFrame:
        if self.options.catalog is None:
            return build_default_catalog(self.spark)
        return read_table(
            self.spark,
            self.options.catalog,
            "segment catalog",
            schemas.SEGMENT_CATALOG_SCHEMA,
        )

    @property
    def feed_batch(self) -> DataFrame:
        return read_table(
            self.spark, self.options.feed, "feed", schemas.LINE_FEED_SCHEMA
        )

    @property
    def feed_stream(self) -> DataFrame:
        return read_stream(
            self.spark,
            self.options.feed,
            schemas.LINE_FEED_SCHEMA,
            self.options.files_per_batch,
        )

    @property
    def raw_stream(self) -> DataFrame:
        return read_stream(
            self.spark,
            self.options.raw,
            schemas.RAW_LINES_SCHEMA,
            self.options.files_per_batch,
        )

    @property
    def scoring(self) -> ScoringSettings:
        return ScoringSettings(self.options.analysis_date, self.options.levels)

    @property
    def clustering(self) -> ClusteringSettings:
        options = self.options
        k_bounds = options.k_range or ClusteringSettings.k_values
        k_values = tuple(range(k_bounds[0], k_bounds[-1] + 1))
        return ClusteringSettings(
            k_values, options.seed, tuple(options.eps), tuple(options.min_samples)
        )

    def destination(self, job_name: str) -> SinkConfig:
        """Build the sink config for a streaming job.

        State is sized from ``--expected-gb`` if given. Otherwise a catch-up run is sized for ten times the
        current input, and a long-running stream is sized like a regular shuffle.
        """
        expected_bytes = (
            self.options.expected_gb or 0
        ) * 1e9 or _STREAM_GROWTH_FACTOR * self.input_bytes
        is_unbounded = self.options.interval and not self.options.expected_gb
        return SinkConfig(
            f"{self.output}/{job_name}",
            self.options.interval,
            None if is_unbounded else int(expected_bytes),
        )
