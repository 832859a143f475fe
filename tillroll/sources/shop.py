"""The shop's input tables, stored in one directory as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.sources import schemas


@dataclass(frozen=True)
class ShopTables:
    """Reads the input tables with explicit schemas, which avoids a Spark job to read the Parquet footers."""

    spark: SparkSession
    folder: str

    def location(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    @property
    def invoice_lines(self) -> DataFrame:
        """Raw historical data, one row per invoice line."""
        return self._read("invoice_lines", schemas.RAW_LINES_SCHEMA)

    @property
    def line_feed(self) -> DataFrame:
        """New invoice lines as messages, with at-least-once delivery."""
        return self._read("line_feed", schemas.LINE_FEED_SCHEMA)

    @property
    def export_records(self) -> DataFrame:
        """Unparsed CSV exports, one row per line of text."""
        return self._read("export_records", schemas.EXPORT_RECORDS_SCHEMA)

    @property
    def lookup_requests(self) -> DataFrame:
        """Customer search queries as entered by staff."""
        return self._read("lookup_requests", schemas.LOOKUP_REQUESTS_SCHEMA)

    @property
    def campaign_contacts(self) -> DataFrame:
        """Enrolments in the treatment and control arms of campaign A/B tests."""
        return self._read("campaign_contacts", schemas.CAMPAIGN_CONTACTS_SCHEMA)

    @property
    def segment_catalog(self) -> DataFrame:
        """The description, recommendation, colour and icon of each named segment."""
        return self._read("segment_catalog", schemas.SEGMENT_CATALOG_SCHEMA)

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.location(table_name))
