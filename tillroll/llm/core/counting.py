"""Map-side aggregation of counts, so that only each task's partial totals are shuffled."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from tillroll.llm.core.sequences import find_run_offsets

_MAX_BUFFERED_ROWS = 1_000_000


def count_keys(label: int, keys: np.ndarray) -> pa.Table:
    """Return ``(label, key, count)`` for each distinct key."""
    sorted_keys = np.sort(keys.astype(np.int64))
    offsets = find_run_offsets(sorted_keys)
    labels = np.full(len(offsets) - 1, label, np.int32)
    return pa.table(
        {"label": labels, "key": sorted_keys[offsets[:-1]], "count": np.diff(offsets)}
    )


def merge_counts(partial_counts: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Merge partial counts in bounded memory. A key may still appear more than once in the output."""
    buffer, num_rows = [], 0
    for counts in partial_counts:
        buffer.append(counts)
        num_rows += len(counts)
        if num_rows > _MAX_BUFFERED_ROWS:
            merged = _merge(buffer)
            buffer, num_rows = [merged], len(merged)
            if num_rows > _MAX_BUFFERED_ROWS * 2 // 3:
                yield from merged.to_batches()
                buffer, num_rows = [], 0
    if buffer:
        yield from _merge(buffer).to_batches()


def _merge(partial_counts: list[pa.Table]) -> pa.Table:
    grouped = pa.concat_tables(partial_counts).group_by(
        ["label", "key"], use_threads=False
    )
    return grouped.aggregate([("count", "sum")]).rename_columns({"count_sum": "count"})
