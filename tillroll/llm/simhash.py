"""Near-duplicate detection with SimHash (Charikar 2002) and an anchor-point similarity join (Afrati et al. 2012).

The anchors are the codewords of a Hamming code, which has covering radius 1. Each fingerprint is replicated to
every anchor within that radius plus the distance threshold, so it shares a bucket with each near fingerprint at
that fingerprint's home (nearest) anchor. A code over all 64 bits would need about 10,000 replicas per fingerprint
for a distance of 3. Instead, the bits are split into enough parts that near fingerprints differ by at most one bit
in some part, and the code is applied to each part: 32 replicas, spread over 2^27 anchors.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    struct,
    xxhash64,
)

from tillroll.errors import SettingsError
from tillroll.llm.core.buckets import TilePredicate, find_bucket_components
from tillroll.llm.core.documents import (
    DOC_KEY_COLUMNS,
    join_on_document_key,
    document_key,
    unpack_row,
    sanitized_text,
)
from tillroll.llm.core.stages import settle
from tillroll.llm.core.union_find import with_representative

_BITS = 64
_SEED = 42
_MEMBER_BYTES = 16
_SHINGLES_PER_BATCH = 65_536


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text from the XXH64 hashes of its word shingles.

    A bit is set if it is set in more than half of the hashes, counting repeated shingles. ASCII letters are
    lowercased first. A text shorter than ``shingle_words`` is a single shingle, and one with no words gives zero.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprint((text.as_py() or b"").lower().split(), shingle_words)
            for text in texts
        ]
        return pa.array(fingerprints, pa.int64())

    return simhash(text.cast("binary"))


def explode_anchors(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Explode each fingerprint ``node`` into one row per ``part`` and ``anchor`` within Hamming distance 2.

    ``is_home`` flags the home anchor of each part. Bit i of a part has parity-check column i, so bit 0 is
    unconstrained and the syndrome is the index of the bit to flip to reach the home anchor. Flipping any two
    bits whose indices XOR to the syndrome gives another anchor.
    """
    if not 0 <= max_distance < _BITS // 2:
        raise SettingsError(f"The bit distance must be from 0 to {_BITS // 2 - 1}.")
    num_parts = max_distance // 2 + 1
    num_checks = (_BITS // num_parts).bit_length() - 1
    part_bits = 2**num_checks

    def to_bitmask(bits: range | list[int]) -> int:
        return int(np.uint64(sum(1 << bit for bit in bits)).view(np.int64))

    word = col("word")
    syndrome = col("syndrome")
    flip = col("flip")
    parity_masks = [
        to_bitmask([bit for bit in range(part_bits) if bit >> check & 1])
        for check in range(num_checks)
    ]
    bit_flips = (
        nodes.select(
            "node", explode(sequence(lit(0), lit(num_parts - 1))).alias("part")
        )
        .withColumn("word", expr(f"shiftrightunsigned(node, part * {part_bits})"))
        .withColumn(
            "syndrome",
            sum(
                bit_count(word.bitwiseAND(mask)) % 2 * 2**i
                for i, mask in enumerate(parity_masks)
            ),
        )
        .withColumn("flip", explode(sequence(lit(0), lit(part_bits - 1))))
        .filter((flip == 0) | (flip < flip.bitwiseXOR(syndrome)))
    )
    anchor = expr("word ^ shiftleft(1L, flip) ^ shiftleft(1L, flip ^ syndrome)")
    return bit_flips.select(
        "node",
        "part",
        anchor.bitwiseAND(to_bitmask(range(1, part_bits))).alias("anchor"),
        (flip == 0).alias("is_home"),
    )


def link_fingerprints(nodes: DataFrame, max_distance: int = 3) -> DataFrame:
    """Return ``(node, component)`` for each distinct fingerprint within ``max_distance`` bits of another."""

    def make_hamming_predicate(payloads: pa.Array) -> TilePredicate:
        def predicate_for_tile(tile: slice) -> Callable[[int, np.ndarray], np.ndarray]:
            hashes = payloads[tile].to_numpy().view(np.uint64)
            return (
                lambda probe, candidates: np.bitwise_count(
                    hashes[candidates] ^ hashes[probe]
                )
                <= max_distance
            )

        return predicate_for_tile

    bucket_members = explode_anchors(nodes, max_distance).select(
        xxhash64("part", "anchor").alias("bucket"),
        "node",
        col("is_home").alias("is_probe"),
        lit(_MEMBER_BYTES).alias("bytes"),
        col("node").alias("payload"),
    )
    return find_bucket_components(bucket_members, make_hamming_predicate)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row, labelling components by their lowest id.

    Two documents are connected if their fingerprints differ in at most ``max_distance`` bits, and no such pair
    is missed. Texts are never truncated. Null texts and texts with no words have fingerprint zero, so they match
    each other. Duplicate rows are preserved, and a component with only null ids has a null id. Other columns
    are ignored, and empty input gives an empty result.
    """
    components = _assign_components(docs, shingle_words, max_distance)
    return components.select(
        "at.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the lowest-id row, with all its columns, of each ``find_near_duplicate_groups`` component."""
    representatives = (
        _assign_components(docs, shingle_words, max_distance)
        .filter("at = keeper")
        .select("at.doc", "at.version")
    )
    return unpack_row(
        join_on_document_key(docs, settle(representatives), "semi").dropDuplicates(
            DOC_KEY_COLUMNS
        )
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key (``at``), its fingerprint and the key of its component's representative (``keeper``)."""
    row_key = struct(*document_key(), "doc_id")
    fingerprints = settle(
        docs.select(
            row_key.alias("at"),
            fingerprint(sanitized_text(), shingle_words).alias("node"),
        )
    )
    nodes = settle(
        fingerprints.groupBy("node").agg(
            F.min("at").alias("first"), count("*").alias("copies")
        )
    )
    linked = nodes.join(link_fingerprints(nodes, max_distance), "node", "left")
    clustered = linked.filter("copies > 1 OR component IS NOT NULL")
    representatives = with_representative(
        clustered.select(
            "node", "first", coalesce("component", "node").alias("component")
        )
    )
    return fingerprints.join(representatives, "node", "left").select(
        "at", col("node").alias("fingerprint"), coalesce("keeper", "at").alias("keeper")
    )


def _compute_fingerprint(words: list[bytes], shingle_words: int) -> int:
    shingle_size = min(shingle_words, len(words))
    num_shingles = len(words) - shingle_size + 1 if words else 0
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_BATCH):
        shifted_words = (
            words[start + offset : start + offset + _SHINGLES_PER_BATCH]
            for offset in range(shingle_size)
        )
        hashes = b"".join(
            [
                xxhash.xxh64_digest(shingle, _SEED)
                for shingle in map(b" ".join, zip(*shifted_words))
            ]
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(hashes, np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )
