"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash functions and store
one bit per language in each slot, so a few lookups return every language that contains an n-gram. A text is
assigned the language with the most hits, after correcting for each filter's false positive rate.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    expr,
    shiftright,
)

from tillroll.errors import SettingsError
from tillroll.llm.core.counting import merge_counts, count_keys
from tillroll.llm.core.documents import sanitized_text, with_struct_fields
from tillroll.llm.core.sequences import (
    Sequences,
    to_code_points,
    hash_ngrams,
    iter_text_slices,
)
from tillroll.llm.core.stages import settle

UNDETERMINED = "und"

# At the maximum of 2^20 slots, the filters for this many languages take 64 MB.
MAX_LANGUAGES = 512

# Each probe uses a separate 20 bits of the n-gram's hash.
_PROBE_SHIFTS = (0, 20, 40)
_MAX_SLOTS = 2**20
_SLOTS_PER_NGRAM = 8

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


class LanguageFilters(NamedTuple):
    """Per-language Bloom filters, most frequent language first. Bit i of ``planes[j, slot]`` is language 8j + i."""

    languages: list[str]
    ngram_sizes: Sequence[int]
    planes: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Return, per language, the probability that an n-gram not in its filter passes all probes."""
        set_bit_counts = np.concatenate(
            [np.bincount(plane, minlength=256) @ _BYTE_TO_BITS for plane in self.planes]
        )
        return (set_bit_counts[: len(self.languages)] / self.planes.shape[1]) ** len(
            _PROBE_SHIFTS
        )

    def hits(self, ngrams: Sequences) -> np.ndarray:
        """Count, for each row and language, the n-grams that pass that language's filter."""
        probes = [
            (ngrams.values.view(np.int64) >> shift) & (self.planes.shape[1] - 1)
            for shift in _PROBE_SHIFTS
        ]
        row_offsets = ngrams.rows * 256
        num_rows = len(ngrams.lengths)
        counts = []
        for plane in self.planes:
            masks = np.bitwise_and.reduce([plane.take(slots) for slots in probes])
            counts.append(
                np.bincount(row_offsets + masks, minlength=num_rows * 256).reshape(
                    num_rows, 256
                )
                @ _BYTE_TO_BITS
            )
        return np.hstack(counts)[:, : len(self.languages)]


def learn_languages(
    docs: DataFrame,
    ngram_sizes: Sequence[int] = (2, 4),
    min_share: float = 1e-5,
    dominance: float = 0.4,
) -> LanguageFilters:
    """Train the filters on the full ``text`` of every row with a non-null ``lang``.

    An n-gram is characteristic of a language if its relative frequency there is at least ``min_share``, which
    bounds the filter size, and at least ``dominance`` times its relative frequency in any other language, which
    excludes foreign quotations. Duplicate rows are counted each time. With no labelled rows, the filters
    contain no languages.
    """
    labelled = docs.select(
        col("lang").cast("string"), sanitized_text().alias("text")
    ).filter("lang IS NOT NULL")
    language_counts = labelled.groupBy("lang").count().orderBy(desc("count"), "lang")
    languages = [row.lang for row in language_counts.take(MAX_LANGUAGES + 1)]
    if len(languages) > MAX_LANGUAGES:
        raise SettingsError(
            f"Found more than {MAX_LANGUAGES} different values of lang."
        )

    counts = settle(_count_ngrams(labelled, languages, ngram_sizes))
    totals = broadcast(counts.groupBy("label").agg(F.sum("count").alias("total")))
    shares = counts.join(totals, "label").select(
        "label", "key", expr("count / total").alias("share")
    )
    frequent_ngrams = shares.filter(col("share") >= min_share).select(
        "*", F.max("share").over(Window.partitionBy("key")).alias("top")
    )
    selected_ngrams = settle(
        frequent_ngrams.filter(col("share") >= dominance * col("top")).select(
            "label", "key"
        )
    )
    return LanguageFilters(
        languages,
        tuple(ngram_sizes),
        _build_bit_planes(selected_ngrams, len(languages)),
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the text's n-grams characteristic of that language.

    The prediction depends only on the text, which is never truncated, so duplicate rows get the same result.
    A text that is null or has no letters gets ``und`` with score 0, as does every text if the filters contain
    no languages. Ties go to the language with more training rows. Other columns and empty inputs follow the
    package conventions.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(tuple(filters))

    @arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = LanguageFilters(*broadcast_filters.value)
        is_letter = _build_letter_table()
        false_positive_rates = model.false_positive_rates()
        for texts in batches:
            letter_chunks = (
                _extract_letter_runs(texts[chunk], is_letter)
                for chunk in iter_text_slices(texts)
            )
            yield pa.concat_arrays(
                [
                    _predict_language(model, false_positive_rates, letters)
                    for letters in letter_chunks
                ]
            )

    return with_struct_fields(docs, predict(sanitized_text()), ["lang_pred", "score"])


def _count_ngrams(
    labelled: DataFrame, languages: list[str], ngram_sizes: Sequence[int]
) -> DataFrame:
    """Count n-grams per language as ``(label, key, count)``, where ``label`` is an index into ``languages``."""

    def iter_partial_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        is_letter = _build_letter_table()
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for chunk in iter_text_slices(texts):
                    letters = _extract_letter_runs(texts[chunk], is_letter)
                    ngrams = np.concatenate(
                        [hash_ngrams(letters, size).values for size in ngram_sizes]
                    )
                    yield count_keys(languages.index(language.as_py()), ngrams)

    partial_counts = labelled.mapInArrow(
        lambda batches: merge_counts(iter_partial_counts(batches)),
        "label int, key long, count long",
    )
    return partial_counts.groupBy("label", "key").agg(F.sum("count").alias("count"))


def _build_bit_planes(ngrams: DataFrame, language_count: int) -> np.ndarray:
    """Build the filter bit planes from ``ngrams``. Only the bounded-size filter is collected to the driver."""
    max_ngram_count = (
        ngrams.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    )
    num_slots = min(_MAX_SLOTS, 2 ** (max_ngram_count * _SLOTS_PER_NGRAM).bit_length())
    probes = array(
        *(shiftright("key", shift).bitwiseAND(num_slots - 1) for shift in _PROBE_SHIFTS)
    )
    label_slots = ngrams.select("label", explode(probes).alias("slot"))
    grouped_by_cell = label_slots.groupBy(
        expr(f"int(label div 8 * {num_slots} + slot)").alias("cell")
    )
    cell_bits = grouped_by_cell.agg(
        expr("smallint(bit_or(shiftleft(1, label % 8)))").alias("bits")
    ).toArrow()
    planes = np.zeros((language_count // 8 + 1, num_slots), np.uint8)
    planes.flat[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()
    return planes


def _predict_language(
    filters: LanguageFilters, false_positive_rates: np.ndarray, letters: Sequences
) -> pa.StructArray:
    ngrams_by_size = [hash_ngrams(letters, size) for size in filters.ngram_sizes]
    hit_rates = (
        sum(map(filters.hits, ngrams_by_size))
        / np.maximum(1, sum(ngrams.lengths for ngrams in ngrams_by_size))[:, None]
    )
    corrected_rates = (hit_rates - false_positive_rates) / np.maximum(
        1 - false_positive_rates, 1e-9
    )
    undetermined_scores = np.where(letters.lengths > 1, -np.inf, np.inf)
    candidate_scores = np.column_stack([corrected_rates, undetermined_scores])
    best_indices = candidate_scores.argmax(axis=1)
    scores = np.where(
        best_indices < len(filters.languages),
        candidate_scores.max(axis=1).clip(0, 1),
        0,
    )
    predictions = pa.array([*filters.languages, UNDETERMINED]).take(best_indices)
    return pa.StructArray.from_arrays(
        [predictions, pa.array(scores)], ["lang_pred", "score"]
    )


def _build_letter_table() -> np.ndarray:
    """Build a lookup table of whether each code point is a Unicode letter."""
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def _extract_letter_runs(texts: pa.Array, is_letter: np.ndarray) -> Sequences:
    """Return each text's lowercased runs of letters, with a single space before, between and after them."""
    space, empty_string = (pa.scalar(value, texts.type) for value in (" ", ""))
    padded = to_code_points(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty_string)
    )
    letter_mask = is_letter.take(padded.values)
    keep_mask = letter_mask | np.roll(letter_mask, 1)
    keep_mask[padded.bounds[:-1]] = True
    keep_indices = np.flatnonzero(keep_mask)
    return Sequences(
        np.where(letter_mask, padded.values, ord(" ")).take(keep_indices),
        np.searchsorted(keep_indices, padded.bounds),
    )
