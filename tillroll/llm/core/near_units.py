"""Cluster near-duplicate lines or paragraphs in a corpus with MinHash LSH."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    size,
    split,
    struct,
    transform,
)

from tillroll.llm.core.buckets import find_bucket_components
from tillroll.llm.core.collisions import find_collisions, entries
from tillroll.llm.core.documents import DOC_KEY_COLUMNS, document_key, sanitized_text
from tillroll.llm.core.minhash import (
    compute_band_keys,
    make_jaccard_predicate,
    tune_bands,
)
from tillroll.llm.core.sequences import Sequences, iter_text_slices
from tillroll.llm.core.stages import settle, materialize_with_count
from tillroll.llm.core.union_find import with_representative

# The two halves of a 128-bit hash, used in place of a unit's text for equality comparisons.
_DIGEST_COLUMNS = ["digest", "second_digest"]
_OCCURRENCES_SCHEMA = (
    "doc bigint, version bigint, place int, digest bigint, second_digest bigint"
)
_MEMBER_BYTES = 64
_SPLIT_BYTES = 4 * 1024 * 1024


def cluster_units(
    docs: DataFrame,
    pattern: str,
    shingle_fn: Callable[[pa.Array], Sequences],
    threshold: float,
    recall: float,
) -> DataFrame:
    """Return the units that have an exact or near duplicate.

    The result has the document key, ``place``, ``keeper`` (the cluster's earliest unit) and ``is_removed``.

    A unit is a line that contains a match for ``pattern``, and ``place`` is its zero-based line number. Two
    units are linked if their shingle sets have a Jaccard similarity of at least ``threshold``. A pair exactly
    at the threshold is found with probability at least ``recall``, and pairs below it are never linked.
    Identical texts are deduplicated before clustering, and only texts with a band collision are compared.
    """
    banding = tune_bands(threshold, recall)

    def compute_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            units.drop_columns("text")
            for batch in batches
            for units in _extract_units(batch, pattern)
        )

    def compute_band_entries(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for units in _extract_units(batch, pattern):
            digests, first_indices = np.unique(
                units["digest"].to_numpy(), return_index=True
            )
            distinct_texts = units["text"].take(first_indices)
            for chunk in iter_text_slices(distinct_texts):
                keys = compute_band_keys(shingle_fn(distinct_texts[chunk]), banding)
                yield entries(keys.ravel(), digest=digests[chunk].repeat(banding.bands))

    texts = docs.select(*document_key(), sanitized_text().alias("text"))
    unit_digests = texts.mapInArrow(compute_digests, _OCCURRENCES_SCHEMA).select(
        struct(*DOC_KEY_COLUMNS, "place").alias("at"), *_DIGEST_COLUMNS
    )
    occurrences, unit_count = materialize_with_count(unit_digests)
    band_collisions = find_collisions(
        texts,
        compute_band_entries,
        unit_count * banding.bands,
        ["digest"],
        lambda collisions: collisions["key"],
    )
    distinct_units = settle(
        occurrences.groupBy(*_DIGEST_COLUMNS)
        .agg(F.min("at").alias("first"), (F.min("at") != F.max("at")).alias("has_copy"))
        .join(band_collisions, "digest", "left")
        .filter("has_copy OR found IS NOT NULL")
        .withColumn("node", monotonically_increasing_id())
    )
    members = _build_bucket_members(texts, distinct_units.filter("found IS NOT NULL"))
    components = find_bucket_components(
        members, lambda units: make_jaccard_predicate(shingle_fn(units), threshold)
    )

    clustered = distinct_units.join(components, "node", "left").filter(
        "has_copy OR component IS NOT NULL"
    )
    representatives = with_representative(
        clustered.select(
            *_DIGEST_COLUMNS, "first", coalesce("component", "node").alias("component")
        )
    )
    is_removed = col("at") != col("keeper")
    return occurrences.join(representatives, _DIGEST_COLUMNS).select(
        "at.*", "keeper", is_removed.alias("is_removed")
    )


def _extract_units(docs: pa.RecordBatch, pattern: str) -> Iterator[pa.RecordBatch]:
    """Yield the documents' units with line numbers and digests. Arrow splits much faster than Spark's regex."""
    for chunk in iter_text_slices(docs["text"], _SPLIT_BYTES):
        lines = pc.split_pattern(docs["text"][chunk], "\n")
        match_indices = (
            pc.indices_nonzero(pc.match_substring_regex(lines.values, pattern))
            .to_numpy()
            .astype(np.int64)
        )
        texts, doc_indices = (
            lines.values.take(match_indices),
            lines.value_parent_indices().to_numpy()[match_indices],
        )
        hashes = b"".join(
            map(xxhash.xxh3_128_digest, texts.cast(pa.large_binary()).to_pylist())
        )
        yield pa.record_batch(
            {
                **{
                    name: docs[name][chunk].take(doc_indices)
                    for name in DOC_KEY_COLUMNS
                },
                "place": (match_indices - lines.offsets.to_numpy()[doc_indices]).astype(
                    np.int32
                ),
                **dict(
                    zip(
                        _DIGEST_COLUMNS,
                        np.frombuffer(hashes, np.int64).reshape(-1, 2).T,
                    )
                ),
                "text": texts,
            }
        )


def _build_bucket_members(texts: DataFrame, colliding_units: DataFrame) -> DataFrame:
    """Return one row per distinct unit and colliding band, with the text of the unit's first occurrence."""

    def with_text(unit: Column) -> Column:
        return unit.withField("payload", col("lines")[unit["place"]])

    units = collect_list(struct("first.place", "node", "found")).alias("units")
    units_by_doc = colliding_units.groupBy("first.doc", "first.version").agg(units)
    doc_lines = (
        texts.join(units_by_doc, DOC_KEY_COLUMNS)
        .dropDuplicates(DOC_KEY_COLUMNS)
        .withColumn("lines", split("text", "\n"))
    )
    # Also selecting the line count stops Spark from inlining the split and re-evaluating it for every unit.
    candidates = settle(
        doc_lines.select(transform("units", with_text).alias("units"), size("lines"))
    )
    return candidates.select(inline("units")).select(
        explode("found").alias("bucket"),
        "node",
        lit(True).alias("is_probe"),
        (octet_length("payload") + _MEMBER_BYTES).alias("bytes"),
        "payload",
    )
