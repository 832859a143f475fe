"""Score document quality with a support vector machine on Naive Bayes features (Wang and Manning 2012).

Each document is represented as a set of hashed n-grams: word unigrams and bigrams, plus n-grams of up to four
word shapes, which generalize to words not seen in training. Each indicator is scaled by its log-count ratio
between the classes, and a linear hinge-loss model is fitted by dual coordinate descent (Hsieh et al. 2008).
"""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from tillroll.llm.core.documents import sanitized_text, with_struct_fields
from tillroll.llm.core.sequences import (
    Sequences,
    hash_ngrams,
    hash_rows,
    find_run_offsets,
    iter_text_slices,
    split_word_bytes,
)
from tillroll.operators.joins import LookupTable

_FEATURE_BITS = 18
NUM_FEATURES = 2**_FEATURE_BITS

_WORD_NGRAMS = (1, 2)
_SHAPE_NGRAMS = (1, 2, 4)

# A word's shape encodes which of these character classes it contains and whether it repeats the previous word.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&|<>",
    "-_/\\@=+()[]{}'\"",
)
_OTHER_CLASS = 1 << len(_CHARACTER_CLASSES)

# With this slope, a document on the margin boundary scores 0.88 or 0.12.
_SCORE_SLOPE = 2.0


class QualityModel(NamedTuple):
    """Linear model with a bias and one weight per hashed n-gram, premultiplied by its log-count ratio."""

    weights: np.ndarray
    bias: float


def ngram_indicators(texts: pa.Array) -> Sequences:
    """Return the distinct feature indices of each text."""
    word_bytes, offsets = split_word_bytes(texts)
    word_hashes = Sequences(hash_rows(word_bytes), offsets)
    byte_classes = np.full(256, _OTHER_CLASS, np.uint8)
    for bit, chars in enumerate(_CHARACTER_CLASSES):
        byte_classes[list(chars.encode())] = 1 << bit
    repeats_previous = (word_hashes.values == np.roll(word_hashes.values, 1)) & (
        word_hashes.places > 0
    )
    word_shapes = (
        np.bitwise_or.reduceat(
            byte_classes.take(word_bytes.values), word_bytes.bounds[:-1]
        )
        * np.uint8(2)
        + repeats_previous
    )

    ngrams = [hash_ngrams(word_hashes, size) for size in _WORD_NGRAMS]
    ngrams += [
        hash_ngrams(Sequences(word_shapes, offsets), size) for size in _SHAPE_NGRAMS
    ]
    flat_indices = [
        hashes.rows << _FEATURE_BITS | hashes.values.view(np.int64) & NUM_FEATURES - 1
        for hashes in ngrams
    ]
    flat_indices = np.sort(np.concatenate(flat_indices))
    flat_indices = flat_indices[find_run_offsets(flat_indices)[:-1]]
    return Sequences(
        flat_indices & NUM_FEATURES - 1,
        np.searchsorted(flat_indices, np.arange(len(offsets)) << _FEATURE_BITS),
    )


def log_count_ratios(examples: DataFrame, smoothing: float = 1.0) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in rows with ``label`` 1 to that in rows with 0."""

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * NUM_FEATURES, np.int64)
        for batch in batches:
            for chunk in iter_text_slices(batch["text"]):
                features = ngram_indicators(batch["text"][chunk])
                np.add.at(
                    counts,
                    batch["label"][chunk].to_numpy()[features.rows] * NUM_FEATURES
                    + features.values,
                    1,
                )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "count": counts[nonzero_indices]}
        )

    partial_counts = examples.select("label", "text").mapInArrow(
        count_features, "cell bigint, count bigint"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((2, NUM_FEATURES))
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    frequencies = (counts + smoothing) / (counts + smoothing).sum(axis=1, keepdims=True)
    return np.log(frequencies[1] / frequencies[0])


def fit_linear_svm(
    rows: list[np.ndarray],
    signs: np.ndarray,
    scales: np.ndarray,
    cost: float,
    epochs: int,
    tolerance: float = 0.01,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize half their squared L2 norm plus ``cost`` times the hinge loss.

    Example i has the value ``scales[j]`` for each feature j in ``rows[i]``. Each step solves the dual exactly
    for one example's multiplier. Training stops once no projected gradient exceeds ``tolerance``.
    """
    weights = np.zeros(len(scales))
    bias = 0.0
    alphas = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        max_violation = 0.0
        for i in rng.permutation(len(rows)):
            features = rows[i]
            sign = signs[i]
            old_alpha = alphas[i]
            values = scales.take(features)
            gradient = sign * (weights.take(features) @ values + bias) - 1
            new_alpha = min(
                max(old_alpha - gradient / (values @ values + 1), 0.0), cost
            )
            if new_alpha != old_alpha:
                max_violation = max(max_violation, abs(gradient))
                alphas[i] = new_alpha
                weights[features] += (new_alpha - old_alpha) * sign * values
                bias += (new_alpha - old_alpha) * sign
        if max_violation <= tolerance:
            break
    return weights, float(bias)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 10_000,
    sample_features: int = 30_000_000,
    cost: float = 0.1,
    epochs: int = 30,
) -> QualityModel:
    """Train the model on ``labels``, which maps a subset of ``doc_id`` values to a ``label`` of 0 or 1.

    The log-count ratios are computed from all labeled documents. The SVM is fitted in a single task on a bounded
    sample of whole documents: ``sample_rows`` of them, or fewer if they reach ``sample_features`` n-grams in
    total. The sample is selected by a hash of the ID, so the model does not depend on partitioning.

    Labels that are null, have another value or match no document are ignored. Duplicate rows are counted
    separately in the ratios but deduplicated in the sample. With no training examples, every document scores 0.5.
    """
    valid_labels = labels.select("doc_id", col("label").cast("int")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    texts = docs.select("doc_id", sanitized_text().alias("text"))
    ratios = log_count_ratios(texts.join(LookupTable(valid_labels).hinted, "doc_id"))

    @arrow_udf("array<int>")
    def extract_features(texts: pa.Array) -> pa.Array:
        feature_chunks = (
            ngram_indicators(texts[chunk]) for chunk in iter_text_slices(texts)
        )
        return pa.concat_arrays(
            [
                pa.ListArray.from_arrays(
                    features.bounds, features.values.astype(np.int32)
                )
                for features in feature_chunks
            ]
        )

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        signs = []
        remaining_features = sample_features
        for features, label in (
            row for batch in batches for row in zip(batch["features"], batch["label"])
        ):
            if remaining_features > 0:
                rows.append(features.values.to_numpy().copy())
                signs.append(2 * label.as_py() - 1)
                remaining_features -= len(features)
        weights, bias = fit_linear_svm(rows, np.array(signs), ratios, cost, epochs)
        yield pa.record_batch(
            {"weights": [(weights * ratios).tobytes()], "bias": [bias]}
        )

    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "semi")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "label").limit(
        sample_rows
    )
    sample = texts.join(broadcast(sampled_labels), "doc_id").select(
        "doc_id", "label", extract_features("text").alias("features")
    )
    examples = sample.groupBy("doc_id", "label").agg(
        F.max("features").alias("features")
    )
    sorted_examples = examples.repartition(1).sortWithinPartitions(
        xxhash64("doc_id"), "label"
    )
    model_row = sorted_examples.mapInArrow(fit, "weights binary, bias double").first()
    if model_row is None:
        return QualityModel(np.zeros(NUM_FEATURES), 0.0)
    return QualityModel(np.frombuffer(model_row.weights), model_row.bias)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1, increasing with the margin) and ``predicted`` (1 if the score is at least 0.5).

    The score depends only on the full, untruncated text, so duplicate rows score the same. Null and empty texts
    are scored from the bias alone. Other columns and empty input follow the package conventions.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf("score double, predicted int")
    def predict(texts: pa.Array) -> pa.Array:
        weights, bias = broadcast_model.value
        feature_chunks = (
            ngram_indicators(texts[chunk]) for chunk in iter_text_slices(texts)
        )
        weight_sums = [
            np.bincount(
                features.rows, weights.take(features.values), len(features.lengths)
            )
            for features in feature_chunks
        ]
        scores = (
            1 + np.tanh(_SCORE_SLOPE * (np.concatenate(weight_sums) + bias) / 2)
        ) / 2
        return pa.StructArray.from_arrays(
            [scores, (scores >= 0.5).astype(np.int32)], ["score", "predicted"]
        )

    return with_struct_fields(docs, predict(sanitized_text()), ["score", "predicted"])
