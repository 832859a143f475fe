"""Helpers for exact distinct counts on streams.

Structured Streaming does not support distinct aggregates, and a set per group would grow without bound under
a single state key. Values are instead deduplicated and then counted, so each has its own state row.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_values(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Suits narrow, highly duplicated rows."""
    return preaggregate_by_key(stream_df, stream_df.columns).dropDuplicates()


def preaggregate_by_key(
    stream_df: DataFrame, key_columns: Sequence[str], **aggregates: str
) -> DataFrame:
    """Pre-aggregate rows by key within each Arrow batch, using the Arrow aggregate named for each column.

    Streaming deduplication has no map-side combine and shuffles every row, so a hot key would overload one task.
    """
    projected_df = stream_df.select(*key_columns, *aggregates)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            aggregated = (
                pa.table(batch)
                .group_by(key_columns, use_threads=False)
                .aggregate(list(aggregates.items()))
            )
            yield from aggregated.rename_columns(batch.schema.names).cast(
                batch.schema
            ).to_batches()

    return projected_df.mapInArrow(aggregate_batches, projected_df.schema)


def deduplicate_messages(lines_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate a stream of lines by ``message_id`` and select the given columns."""
    return (
        lines_df.select("message_id", *columns)
        .dropDuplicates(["message_id"])
        .select(*columns)
    )


def union_streams(*streams: DataFrame) -> DataFrame:
    """Union streams by column name, filling missing columns with nulls, so they can feed a single aggregation."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), streams
    )
