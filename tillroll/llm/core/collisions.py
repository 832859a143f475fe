"""Distributed detection of shared hash keys, for workloads with far more keys than documents.

An entry pairs a key with its holder: the integer columns that identify where the key occurs. Entries are
shuffled as packed binary records, about 20 bytes each, to the shard that sorts them. Results for colliding
keys are shuffled back to their owners in the same format, and only then unpacked into rows.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.core.sequences import find_run_offsets, splitmix64
from tillroll.llm.core.stages import SHARD_KEYS
from tillroll.runtime.session import get_shuffle_partitions

# Values of an entry's ``state``: its key's only holder so far, the first of several in sort order, or a later one.
ALONE, FIRST, LATER = 0, 1, 2

_BITMAP_BITS = 2**21
_PACKED_RECORDS_SCHEMA = "shard bigint, layout string, records binary"


def entries(keys: np.ndarray, **holder: np.ndarray) -> np.ndarray:
    """Build one record per key, with the integer columns that identify and order its holder."""
    return _to_record_array(
        {
            "key": keys.astype(np.uint64),
            **holder,
            "state": np.full(len(keys), ALONE, np.uint8),
        }
    )


def find_collisions(
    df: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    expected_entries: float,
    owner_cols: Sequence[str],
    result_fn: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Return one row per owner, with the distinct ``result_fn`` values of its colliding entries in ``found``.

    ``owner_cols`` are the leading holder columns. Each task resolves collisions within its own blocks first,
    and sends only a key's first holder to that key's shard. Later holders are salted by owner to avoid skew,
    so a hot key adds only one entry per block to its shard.
    """
    spark = df.sparkSession
    keys_per_shard = SHARD_KEYS.of(spark)
    num_shards = max(
        math.ceil(expected_entries / keys_per_shard), get_shuffle_partitions(spark)
    )

    def partition_entries(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(
            itertools.chain.from_iterable(map(extract_entries, batches)), keys_per_shard
        ):
            deduplicated = _deduplicate_entries(block)
            partition_keys = deduplicated["key"].copy()
            is_later = deduplicated["state"] == LATER
            partition_keys[is_later] ^= _partition_keys(
                deduplicated.compress(is_later), owner_cols
            )
            yield _pack_by_shard(deduplicated, partition_keys, num_shards)

    def resolve_shard(packed: pa.Table) -> pa.Table:
        deduplicated = _deduplicate_entries(_unpack_records(packed))
        colliding = deduplicated.compress(deduplicated["state"] != ALONE)
        results = pa.table(
            {
                **{name: colliding[name] for name in owner_cols},
                "found": result_fn(colliding).astype(np.int64),
            }
        )
        distinct = results.group_by(results.column_names, use_threads=False).aggregate(
            []
        )
        records = _to_record_array(
            {name: distinct[name].to_numpy() for name in results.column_names}
        )
        # Keep each owner's records contiguous, which greatly improves shuffle compression.
        partition_keys = _partition_keys(records, owner_cols)
        order = partition_keys.argsort()
        return pa.table(
            _pack_by_shard(records.take(order), partition_keys[order], num_shards)
        )

    def aggregate_by_owner(packed: pa.Table) -> pa.Table:
        records = _unpack_records(packed)
        grouped = pa.table(
            {name: records[name] for name in records.dtype.names}
        ).group_by(owner_cols, use_threads=False)
        return grouped.aggregate([("found", "distinct")]).rename_columns(
            {"found_distinct": "found"}
        )

    # An entry's shard depends on its block, so sort the rows to keep task retries deterministic.
    sharded_df = df.sortWithinPartitions(df.columns).mapInArrow(
        partition_entries, _PACKED_RECORDS_SCHEMA
    )
    resolved_df = sharded_df.groupBy("shard").applyInArrow(
        resolve_shard, _PACKED_RECORDS_SCHEMA
    )
    schema = ", ".join(
        [*(f"{name} bigint" for name in owner_cols), "found array<bigint>"]
    )
    return resolved_df.groupBy("shard").applyInArrow(aggregate_by_owner, schema)


def _iter_blocks(chunks: Iterable[np.ndarray], block_size: int) -> Iterator[np.ndarray]:
    buffer, num_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_buffered += len(chunk)
        if num_buffered >= block_size:
            yield np.frombuffer(b"".join(buffer), chunk.dtype)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield np.frombuffer(b"".join(buffer), buffer[0].dtype)


def _deduplicate_entries(block: np.ndarray) -> np.ndarray:
    """Update each entry's ``state`` and drop duplicate entries for each key's first holder."""
    # Sorting only the keys is cheap, and a bitmap of the repeated ones lets most entries skip collision resolution.
    keys = np.sort(block["key"]).view(np.int64)
    repeat_bitmap = np.zeros(_BITMAP_BITS, bool)
    repeat_bitmap[keys[1:][keys[1:] == keys[:-1]] & _BITMAP_BITS - 1] = True
    is_candidate = repeat_bitmap.take(block["key"].view(np.int64) & _BITMAP_BITS - 1)
    return np.frombuffer(
        b"".join(
            [
                block.compress(~is_candidate),
                _resolve_collisions(block.compress(is_candidate)),
            ]
        ),
        block.dtype,
    )


def _resolve_collisions(block: np.ndarray) -> np.ndarray:
    block = block.take(np.ascontiguousarray(block["key"]).argsort())
    offsets = find_run_offsets(block["key"])
    starts, lengths = offsets[:-1], np.diff(offsets)
    is_first = block["state"] != LATER
    for name in block.dtype.names[1:-1]:
        values = np.where(is_first, block[name], np.iinfo(block[name].dtype).max)
        is_first &= values == np.minimum.reduceat(values, starts).repeat(lengths)

    has_collision = np.logical_or.reduceat(
        ~is_first | (block["state"] != ALONE), starts
    ).repeat(lengths)
    block["state"] = np.where(is_first, np.where(has_collision, FIRST, ALONE), LATER)
    first_indices = np.flatnonzero(is_first)
    keep_mask = ~is_first
    keep_mask[first_indices[find_run_offsets(block["key"][first_indices])[:-1]]] = True
    return block.compress(keep_mask)


def _to_record_array(columns: Mapping[str, np.ndarray]) -> np.ndarray:
    records = np.empty(
        len(next(iter(columns.values()))),
        [(name, values.dtype) for name, values in columns.items()],
    )
    for name, values in columns.items():
        records[name] = values
    return records


def _partition_keys(records: np.ndarray, owner_cols: Sequence[str]) -> np.ndarray:
    hashes = np.zeros(len(records), np.uint64)
    for name in owner_cols:
        hashes = splitmix64(hashes + records[name].astype(np.uint64))
    return hashes


def _pack_by_shard(
    records: np.ndarray, partition_keys: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Partition the records by key and serialize them into one binary row per shard."""
    shard_ids = (partition_keys % num_shards).astype(np.min_scalar_type(num_shards))
    order = shard_ids.argsort(kind="stable")
    offsets = find_run_offsets(shard_ids[order])
    buffers = map(
        pa.py_buffer,
        [
            (offsets * records.itemsize).astype(np.int32),
            records.take(order).view(np.uint8),
        ],
    )
    return pa.record_batch(
        {
            "shard": shard_ids[order[offsets[:-1]]].astype(np.int64),
            "layout": pa.repeat(
                " ".join(map(":".join, records.dtype.descr)), len(offsets) - 1
            ),
            "records": pa.Array.from_buffers(
                pa.binary(), len(offsets) - 1, [None, *buffers]
            ),
        }
    )


def _unpack_records(packed: pa.Table) -> np.ndarray:
    dtype = [tuple(field.split(":")) for field in packed["layout"][0].as_py().split()]
    return np.frombuffer(b"".join(packed["records"].to_pylist()), dtype)
