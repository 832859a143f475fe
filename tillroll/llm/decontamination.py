"""Detect benchmark contamination in a corpus with a prefix-filtered set join, using only built-in functions.

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency. For full
containment, the prefix filter needs only the first element of the set (Chaudhuri et al. 2006), so a window is
checked only where its rarest shingle occurs. That shingle's position determines the candidate's start (Xiao et
al. 2008). Candidates that fit within the document are then verified by an exact comparison of their words.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    translate,
    try_mod,
    upper,
    xxhash64,
)

from tillroll.errors import SettingsError
from tillroll.llm.core.documents import (
    DOC_KEY_COLUMNS,
    join_on_document_key,
    document_key,
    unpack_row,
    sanitized_text,
)
from tillroll.llm.core.stages import settle
from tillroll.operators.joins import LookupTable

# Non-alphanumeric ASCII characters separate words.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER_CASE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x7F]+"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` (zero-based positions) and matched ``item_ids`` for every row.

    ``benchmark`` must have ``item_id`` and ``text``. A window is ``window_words`` consecutive words of an item,
    or the whole item if it is shorter, with A-Z lowercased. Every word in an occurrence of a window is a hit.

    Null texts and texts without words never match, on either side, and long texts are not truncated. An item
    with a null ID produces hits but is omitted from ``item_ids``; items that share an ID are listed once.
    Duplicate rows are preserved and other columns are ignored. Empty ``docs`` gives an empty result, and an
    empty ``benchmark`` gives no hits.
    """
    word_counts, hits = _find_benchmark_hits(
        docs, benchmark, window_words, shingle_words
    )
    return word_counts.join(hits, DOC_KEY_COLUMNS, "left").select(
        "doc_id",
        col("n_words").cast("bigint"),
        *(coalesce(name, array()).alias(name) for name in ("hit_words", "item_ids")),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
) -> DataFrame:
    """Return the rows for which ``find_contamination`` reports no hits, preserving all columns."""
    _, hits = _find_benchmark_hits(docs, benchmark, window_words, shingle_words)
    return unpack_row(
        join_on_document_key(docs, settle(hits.select(DOC_KEY_COLUMNS)), "anti")
    )


def _find_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int, shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return the word count of every input row, and the hits of each contaminated document."""
    if min(window_words, shingle_words) < 1:
        raise SettingsError("Windows and shingles need at least one word.")
    windows = LookupTable(_build_benchmark_windows(benchmark, window_words))
    window_shingles = _explode_window_shingles(windows.table, shingle_words)
    doc_shingles = settle(_match_shingles(docs, window_shingles, shingle_words))
    candidates = settle(
        _find_candidate_spans(doc_shingles.filter("is_wanted"), window_shingles)
    )

    def with_window_text(span: Column) -> Column:
        return span.withField(
            "window",
            array_join(F.slice("words", span["start"] + 1, span["length"]), " "),
        )

    # Also selecting the word count stops Spark from inlining the tokenization and re-evaluating it for every span.
    texts = (
        docs.select(*document_key(), "text")
        .join(candidates, DOC_KEY_COLUMNS)
        .withColumn("words", _lower_case_words())
    )
    span_texts = settle(
        texts.select(
            *DOC_KEY_COLUMNS,
            transform("spans", with_window_text).alias("spans"),
            F.size("words"),
        )
    )
    verified_spans = windows.join_to(
        span_texts.select(*DOC_KEY_COLUMNS, inline("spans")), "window"
    )

    def collect_sorted_union(arrays: Column) -> Column:
        return array_sort(array_distinct(flatten(collect_set(arrays))))

    hit_positions = sequence("start", col("start") + col("length") - 1)
    hits = verified_spans.groupBy(DOC_KEY_COLUMNS).agg(
        collect_sorted_union(hit_positions).alias("hit_words"),
        collect_sorted_union(col("item_ids")).alias("item_ids"),
    )
    return doc_shingles.filter("is_first"), hits


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct ``window`` as space-separated words, with the ``item_ids`` that contain it."""
    items = benchmark.select("item_id", _lower_case_words().alias("words")).filter(
        F.size("words") > 0
    )
    starts = sequence(lit(1), greatest(F.size("words") - window_words + 1, lit(1)))
    windows = transform(
        starts, lambda start: array_join(F.slice("words", start, window_words), " ")
    )
    exploded = items.select("item_id", explode(windows).alias("window"))
    return exploded.groupBy("window").agg(collect_set("item_id").alias("item_ids"))


def _explode_window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per ``window`` and ``shingle``, with the window's ``length`` and the shingle's ``offset``."""
    tokenized = windows.select(
        "window", _upper_case_words(col("window")).alias("words")
    )
    shingles = F.slice(
        _shingle_hashes(shingle_words),
        1,
        greatest(F.size("words") - shingle_words + 1, lit(1)),
    )
    return tokenized.select(
        "window",
        F.size("words").alias("length"),
        posexplode(shingles).alias("offset", "shingle"),
    )


def _match_shingles(
    docs: DataFrame, window_shingles: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the document shingles that occur in any window, plus each row's first shingle so no row is lost.

    An item shorter than a shingle forms one shorter shingle, so documents are also hashed at those sizes.
    """
    shingle_sizes = [
        row[0]
        for row in window_shingles.select(least("length", lit(shingle_words)))
        .distinct()
        .collect()
    ]
    key_columns = [*DOC_KEY_COLUMNS, "doc_id"]
    hashed = docs.select(
        *document_key(), "doc_id", _upper_case_words(sanitized_text()).alias("words")
    ).select(
        *key_columns,
        F.size("words").alias("n_words"),
        concat(*map(_shingle_hashes, shingle_sizes or [1])).alias("shingles"),
    )
    exploded = hashed.select(
        *key_columns, "n_words", posexplode_outer("shingles").alias("number", "shingle")
    )
    shingle_lookup = LookupTable(
        window_shingles.select("shingle", lit(True).alias("is_wanted")).distinct()
    )
    flagged = shingle_lookup.join_to(exploded, "shingle", "left").withColumns(
        {
            "position": try_mod("number", "n_words"),
            "is_first": coalesce("number", lit(0)) == 0,
        }
    )
    return flagged.filter("is_wanted OR is_first").drop("number")


def _find_candidate_spans(matches: DataFrame, window_shingles: DataFrame) -> DataFrame:
    """Return, per document key, the word ``spans`` that pass the prefix, position and length filters."""
    shingle_counts = window_shingles.join(
        matches.groupBy("shingle").count(), "shingle", "left"
    ).fillna({"count": 0})
    rarest = shingle_counts.groupBy("window", "length").agg(
        F.min(struct("count", "shingle", "offset")).alias("rarest")
    )
    prefixes = (
        rarest.filter("rarest.count > 0")
        .select("rarest.shingle", "rarest.offset", "length")
        .distinct()
    )

    start = col("position") - col("offset")
    prefix_matches = LookupTable(prefixes).join_to(matches, "shingle")
    in_bounds = prefix_matches.filter(
        (start >= 0) & (start + col("length") <= col("n_words"))
    )
    return in_bounds.groupBy(DOC_KEY_COLUMNS).agg(
        collect_set(struct(start.alias("start"), "length")).alias("spans")
    )


def _lower_case_words() -> Column:
    return regexp_extract_all(
        translate(sanitized_text(), _UPPER_CASE, _UPPER_CASE.lower()),
        lit(_WORD_PATTERN),
        0,
    )


def _upper_case_words(text: Column) -> Column:
    """Tokenize like ``_lower_case_words`` but uppercase all letters: far cheaper, and precise enough for a filter."""
    return regexp_extract_all(upper(text), lit(_UPPER_CASE_WORD_PATTERN), 0)


def _shingle_hashes(size: int) -> Column:
    """Hash the ``size`` words starting at each position of ``words``, or the remaining words near the end."""

    def hash_shingle(word: Column, position: Column) -> Column:
        return xxhash64(
            word, *(get("words", position + offset) for offset in range(1, size))
        )

    return transform("words", hash_shingle)
