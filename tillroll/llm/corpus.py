"""Readers for a corpus and its related tables, stored in one folder as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import files

# Text processing costs far more per byte than a scan, so even this small an input justifies its own task.
_BYTES_PER_CORE = 4 * 1024 * 1024


@dataclass(frozen=True)
class Corpus:
    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """Corpus documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._texts("documents", "doc_id")

    @property
    def pages(self) -> DataFrame:
        """Raw web pages: ``page_id``, ``url`` and ``html``."""
        return self._texts("pages", "page_id")

    @property
    def benchmark(self) -> DataFrame:
        """Evaluation items that must not be trained on: ``item_id`` and ``text``."""
        return self.spark.read.parquet(self._location("benchmark"))

    @property
    def labels(self) -> DataFrame:
        """Labels for a subset of the documents: ``doc_id``, ``quality`` and ``toxic``."""
        return self.spark.read.parquet(self._location("labels"))

    def _location(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _texts(self, table: str, partition_key: str) -> DataFrame:
        """Read a table, repartitioning it across all cores if it is too small for Spark to split."""
        df = self.spark.read.parquet(self._location(table))
        num_cores = self.spark.sparkContext.defaultParallelism
        is_small = (
            files.get_total_bytes(self.spark, self._location(table))
            < num_cores * _BYTES_PER_CORE
        )
        return df.repartition(num_cores, partition_key) if is_small else df
