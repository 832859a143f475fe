"""A versioned Parquet table that supports upserts."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from tillroll.errors import MissingInputError
from tillroll.sources import files
from tillroll.sources.tables import create_small_table


class _TablePart(NamedTuple):
    """A directory holding the rows changed in an inclusive range of versions."""

    first: int
    last: int


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table. Each upsert writes its rows to a new part, and reads return the latest row per key.

    A part is visible only once committed, so readers never see a partial upsert and an interrupted one can be
    retried. Nothing is deleted: parts superseded by compaction can be left to a retention policy.
    With ``sorted_by``, each part is sorted by that column, so filters on it benefit from data skipping.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    key: Sequence[str]
    sorted_by: str | None = None
    _listings: list[list[_TablePart]] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    @classmethod
    def open(cls, spark: SparkSession, folder: str, key: Sequence[str]) -> "KeyedTable":
        """Open an existing table, reading the schema from its latest committed part."""
        table = cls(spark, folder, StructType(), key)
        latest_part = next(table._live_parts(), None)
        if latest_part is None:
            raise MissingInputError(f"No complete version of a table in {folder}.")
        return replace(
            table,
            schema=spark.read.parquet(table._location(latest_part))
            .drop("_version")
            .schema,
        )

    @contextmanager
    def listed_once(self) -> Iterator[None]:
        """Cache the directory listing for one batch, since it grows with every version. Assumes a single writer."""
        self._listings.append(self._parts())
        try:
            yield
        finally:
            self._listings.pop()

    def latest_version(self) -> int | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return next((part.last for part in self._live_parts()), None)

    def upsert(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as the given version. Its keys must be unique."""
        self._write(df, _TablePart(version, version))

    def history(self, as_of: float = math.inf) -> DataFrame:
        """Return all stored rows with their ``_version``, including superseded ones. Filter before ``resolve``."""
        return self._read(list(self._live_parts(as_of)))

    def resolve(self, history_df: DataFrame) -> DataFrame:
        """Return the latest row for each key."""
        latest_row = max_by(struct(self.schema.names), "_version").alias("row")
        return history_df.groupBy(*self.key).agg(latest_row).select("row.*")

    def read(self, as_of: float = math.inf) -> DataFrame:
        """Return the current snapshot of the table, or the snapshot at version ``as_of``."""
        parts = list(self._live_parts(as_of))
        return (
            self.resolve(self._read(parts))
            if len(parts) > 1
            else self._read(parts).drop("_version")
        )

    def compact(self, fan_in: int = 16) -> None:
        """Run tiered compaction: merge every ``fan_in`` versions into one part, every ``fan_in`` of those, and so on.

        This keeps both the number of parts per read and write amplification low. Version 0, which holds
        the initial load, is never rewritten.
        """
        last_version, span = self.latest_version() or 0, 1
        while last_version and last_version % (span * fan_in) == 0:
            span *= fan_in
        parts = [
            part for part in self._live_parts() if part.first > last_version - span
        ]
        if len(parts) > 1:
            self._write(
                self.resolve(self._read(parts)),
                _TablePart(parts[-1].first, last_version),
            )

    def _read(self, parts: Sequence[_TablePart]) -> DataFrame:
        schema = StructType([*self.schema]).add("_version", "long")
        if not parts:
            return create_small_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*map(self._location, parts))

    def _write(self, df: DataFrame, part: _TablePart) -> None:
        versioned_df = df.select(
            *self.schema.names, lit(part.last).cast("bigint").alias("_version")
        )
        output_df = (
            versioned_df.orderBy(self.sorted_by, *self.key)
            if self.sorted_by
            else versioned_df
        )
        output_df.write.mode("overwrite").parquet(self._location(part))
        for listing in self._listings:
            listing.append(part)

    def _location(self, part: _TablePart) -> str:
        return f"{self.folder}/{part.first:012d}-{part.last:012d}"

    def _parts(self) -> list[_TablePart]:
        for listing in self._listings[-1:]:
            return list(listing)
        return [
            _TablePart(*map(int, name.split("-")))
            for name in files.children(self.spark, self.folder)
        ]

    def _live_parts(self, as_of: float = math.inf) -> Iterator[_TablePart]:
        """Yield the minimal set of committed parts covering all versions up to ``as_of``, newest first."""
        for part in sorted(self._parts(), key=lambda part: (-part.last, part.first)):
            if part.last <= as_of and files.is_complete(
                self.spark, self._location(part)
            ):
                as_of = part.first - 1
                yield part
