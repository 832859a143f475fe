"""Connected components of verified matches within candidate buckets, without materializing all pairs.

Each bucket is compared in tiles of bounded size. An oversized bucket is first split into random blocks, and
comparisons run within each block. Near-duplicates share many buckets, each split differently, so this pass
already connects them in linear time. A second pass compares the residual members, those outside their bucket's
largest component, with every block, so no match is missed.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tillroll.llm.core.sequences import find_run_offsets
from tillroll.llm.core.stages import (
    BLOCK_BYTES,
    settle,
    materialize_with_count,
    materialize_with_metrics,
)
from tillroll.llm.core.union_find import connected_components

# Takes a tile's row slice and returns a predicate for which candidates match a probe (indices are tile-relative).
TilePredicate = Callable[[slice], Callable[[int, np.ndarray], np.ndarray]]

# Preprocesses the payloads of several tiles in one batch and returns their ``TilePredicate``.
Verifier = Callable[[pa.Array], TilePredicate]

_PREPARED_BYTES = 256 * 1024
_MAX_BROADCAST_BUCKETS = 1_000_000


def find_bucket_components(members: DataFrame, verifier: Verifier) -> DataFrame:
    """Return ``(node, component)`` for every node with a verified match in one of its buckets.

    ``members`` has one row per ``bucket`` and ``node``, with the node's ``payload``, its size in ``bytes``,
    and ``is_probe``. Pairs in which neither member is a probe may be skipped.
    """
    block_bytes = BLOCK_BYTES.of(members.sparkSession)
    is_split = col("blocks") > 1
    buckets, metrics = materialize_with_metrics(
        _deduplicate_buckets(members, block_bytes), split=count_if(is_split)
    )
    tile_columns = {
        "tile": xxhash64("bucket", _block_id("blocks")),
        "label": col("node"),
    }
    components = connected_components(
        _find_verified_edges(
            members.join(buckets, "bucket").withColumns(tile_columns), verifier
        )
    )
    if not metrics.split:
        return components

    split_buckets = buckets.filter(is_split)
    split_members = members.join(
        (
            broadcast(split_buckets)
            if metrics.split <= _MAX_BROADCAST_BUCKETS
            else split_buckets
        ),
        "bucket",
    )
    labelled = settle(
        split_members.join(components, "node", "left").withColumn(
            "label", coalesce("component", "node")
        )
    )
    residual_edges, num_edges = materialize_with_count(
        _find_verified_edges(_build_residual_tiles(labelled, block_bytes), verifier)
    )
    return (
        connected_components(components.toDF("source", "target").union(residual_edges))
        if num_edges
        else components
    )


def find_direct_matches(
    members: DataFrame,
    payloads: DataFrame,
    match_fn: Callable[[pa.Table], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Return each node's direct (non-transitive) matches among the nodes that share a bucket with it.

    ``members`` is as in ``find_bucket_components``, except that each node's ``payload`` is in ``payloads``.
    ``match_fn`` receives complete tiles, with the node as ``label``, and returns results for their probes. Its
    output must include ``node`` and ``is_final``, which is true if further comparisons cannot add anything.
    Nodes without a final result are compared with every member of their buckets.
    """
    block_bytes = BLOCK_BYTES.of(members.sparkSession)
    is_split = col("blocks") > 1
    buckets, metrics = materialize_with_metrics(
        _deduplicate_buckets(members, block_bytes), split=count_if(is_split)
    )
    labelled = settle(members.join(buckets, "bucket").withColumn("label", col("node")))
    tile_columns = {
        "tile": xxhash64("bucket", _block_id("blocks")),
        "is_probe": lit(True),
    }
    matches = settle(
        _map_tiles(
            labelled.join(payloads, "node").withColumns(tile_columns), match_fn, schema
        )
    )
    if not metrics.split:
        return matches

    resolved_nodes = matches.filter("is_final").select("node", "is_final").distinct()
    split_members = settle(
        labelled.filter(is_split)
        .join(resolved_nodes, "node", "left")
        .withColumn("is_probe", isnull("is_final"))
    )
    num_probe_blocks = _num_blocks(count("*"), F.sum("bytes"), block_bytes).alias(
        "stray_blocks"
    )
    pending_members = split_members.join(
        settle(
            split_members.filter("is_probe").groupBy("bucket").agg(num_probe_blocks)
        ),
        "bucket",
    )
    cross_tiles = _build_cross_tiles(
        pending_members.join(payloads, "node"), col("is_probe")
    )
    return matches.union(settle(_map_tiles(cross_tiles, match_fn, schema).distinct()))


def _deduplicate_buckets(members: DataFrame, block_bytes: int) -> DataFrame:
    """Return ``(bucket, blocks)`` for buckets with multiple members and at least one probe.

    Single-block buckets with identical members are deduplicated.
    """
    bucket_stats = members.groupBy("bucket").agg(
        count("*").alias("members"),
        F.sum("bytes").alias("bytes"),
        bool_or("is_probe").alias("has_probe"),
        bit_xor(xxhash64("node", "is_probe")).alias("roster"),
    )
    candidate_buckets = bucket_stats.filter("members > 1 AND has_probe")
    sized_buckets = candidate_buckets.withColumn(
        "blocks", _num_blocks(col("members"), col("bytes"), block_bytes)
    )
    dedup_key = when(col("blocks") == 1, col("roster")).otherwise(col("bucket"))
    return sized_buckets.groupBy(dedup_key, "bytes", "blocks").agg(
        F.min("bucket").alias("bucket")
    )["bucket", "blocks"]


def _build_residual_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Pair each block of residual members (outside the bucket's largest component) with each block of the bucket.

    Every remaining pair also contains a probe, so the probes are replicated instead when they total fewer bytes.
    """
    component_stats = members.groupBy("bucket", "label").agg(
        count("*").alias("size"),
        F.sum("bytes").alias("bytes"),
        F.sum(col("bytes") * col("is_probe").cast("int")).alias("probe_bytes"),
    )
    largest = F.max(struct("size", "bytes", "label"))
    residual_bytes = F.sum("bytes") - largest["bytes"]
    probe_bytes = F.sum("probe_bytes")
    buckets = component_stats.groupBy("bucket").agg(
        when(residual_bytes <= probe_bytes, largest["label"]).alias("main"),
        _num_blocks(
            F.sum("size") - largest["size"],
            least(residual_bytes, probe_bytes),
            block_bytes,
        ).alias("stray_blocks"),
    )
    should_probe = coalesce(col("label") != col("main"), "is_probe")
    return _build_cross_tiles(
        members.join(settle(buckets.filter("stray_blocks > 0")), "bucket"), should_probe
    )


def _build_cross_tiles(members: DataFrame, should_probe: Column) -> DataFrame:
    """Replicate members into a grid of ``stray_blocks`` by ``blocks`` tiles per bucket.

    Every member is a candidate in one grid column. Those matching ``should_probe`` are also probes in one grid row.
    """

    def assign_tiles(
        count_col: str, tile_id_fn: Callable[[Column], Column], is_probe: bool
    ) -> Column:
        def build_assignment(index: Column) -> Column:
            return struct(
                tile_id_fn(index).alias("tile"), lit(is_probe).alias("is_probe")
            )

        return transform(sequence(lit(0), col(count_col) - 1), build_assignment)

    candidate_tiles = assign_tiles(
        "stray_blocks", lambda row: xxhash64("bucket", row, _block_id("blocks")), False
    )
    probe_tiles = assign_tiles(
        "blocks",
        lambda column: xxhash64("bucket", _block_id("stray_blocks"), column),
        True,
    )
    assignments = when(should_probe, concat(candidate_tiles, probe_tiles)).otherwise(
        candidate_tiles
    )
    return members.select("label", "payload", "bytes", inline(assignments))


def _num_blocks(num_members: Column, total_bytes: Column, block_bytes: int) -> Column:
    return least(ceil(total_bytes / block_bytes), ceil(num_members / 2))


def _block_id(count_col: str) -> Column:
    return pmod(xxhash64("node", "bucket"), col(count_col))


def _find_verified_edges(tiled_df: DataFrame, verifier: Verifier) -> DataFrame:
    """Return the edges of a spanning forest of the verified matches between labels in each tile."""

    def compare_tiles(tiles: pa.Table) -> pa.RecordBatch:
        tile_predicate = verifier(tiles["payload"].combine_chunks())
        labels = tiles["label"].to_numpy()
        is_probe = tiles["is_probe"].to_numpy()
        edges = [
            edge
            for tile in itertools.starmap(
                slice, itertools.pairwise(find_run_offsets(tiles["tile"].to_numpy()))
            )
            for edge in _iter_spanning_edges(
                labels[tile].copy(), is_probe[tile], tile_predicate(tile)
            )
        ]
        endpoints = np.sort(np.array(edges, np.int64).reshape(-1, 2))
        return pa.record_batch({"source": endpoints[:, 0], "target": endpoints[:, 1]})

    return _map_tiles(tiled_df, compare_tiles, "source bigint, target bigint")


def _map_tiles(
    tiled_df: DataFrame, func: Callable[[pa.Table], pa.RecordBatch], schema: str
) -> DataFrame:
    """Repartition and sort by tile, then apply ``func`` to small batches of complete tiles."""
    projected_df = tiled_df.select("tile", "label", "is_probe", "bytes", "payload")
    sorted_df = projected_df.repartition("tile").sortWithinPartitions(
        "tile", "label", "is_probe", "payload"
    )
    return sorted_df.mapInArrow(
        lambda batches: map(func, _rebatch_by_tile(batches)), schema
    )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by tile into small tables, splitting only at tile boundaries."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        tile_starts = find_run_offsets(table["tile"].to_numpy())[:-1]
        split_offsets = tile_starts[
            find_run_offsets(
                table["bytes"].to_numpy().cumsum()[tile_starts] // _PREPARED_BYTES
            )[:-1]
        ]
        yield from (
            table[start:end] for start, end in itertools.pairwise(split_offsets)
        )
        pending = table[split_offsets[-1] :].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _iter_spanning_edges(
    labels: np.ndarray,
    is_probe: np.ndarray,
    is_match: Callable[[int, np.ndarray], np.ndarray],
) -> Iterator[tuple[int, int]]:
    """Yield spanning edges by comparing each probe with members outside its component, merging labels in place.

    If every member is a probe, those already connected to the first member are skipped, since all the other
    probes are compared against them anyway.
    """
    is_unvisited = np.ones(len(labels), bool)
    all_are_probes = is_probe.all()
    for probe in is_probe.nonzero()[0].tolist():
        label = labels[probe]
        if all_are_probes and probe and label == labels[0]:
            continue
        is_unvisited[probe] = False
        candidates = (is_unvisited & (labels != label)).nonzero()[0]
        if len(candidates):
            for matched_label in sorted(
                set(labels[candidates[is_match(probe, candidates)]].tolist())
            ):
                labels[labels == matched_label] = label
                yield label, matched_label
