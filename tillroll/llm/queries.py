"""Predefined corpus reports, each a function of ``(spark, data_dir)`` that queries the ``Corpus`` tables."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_sort,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from tillroll.llm.corpus import Corpus
from tillroll.llm.decontamination import find_contamination
from tillroll.llm.language import identify_languages, learn_languages
from tillroll.llm.line_dedup import dedup_lines
from tillroll.llm.mixing import plan_mix
from tillroll.llm.quality_classifier import score_quality, train_quality_model
from tillroll.llm.quality_rules import MEASURES, apply_quality_rules
from tillroll.llm.simhash import find_near_duplicate_groups
from tillroll.llm.substring_dedup import dedup_substrings
from tillroll.llm.warc.normalise import normalise_archives
from tillroll.llm.warc.pages import parse_pages, write_pages
from tillroll.llm.warc.records import read_records
from tillroll.runtime.checkpoints import new_scratch_folder

# These weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)


def load_sql(name: str) -> str:
    """Load a report's DuckDB query from ``sql/``. It covers as much of the report as SQL can express."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        Corpus(spark, data_dir).documents, shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, normalize and index the archives, and return the records read back."""
    scratch_dir = new_scratch_folder(spark, "archives")
    write_pages(
        Corpus(spark, data_dir).pages, f"{scratch_dir}/written", revisit_bytes=1000
    )
    index = normalise_archives(
        spark, f"{scratch_dir}/written", f"{scratch_dir}/indexed"
    )
    pages = parse_pages(read_records(index, f"{scratch_dir}/indexed"))
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's measures, whether it fails on length or repetition, and whether it passes all rules."""
    evaluated = apply_quality_rules(
        Corpus(spark, data_dir).documents.select("doc_id", "text"), measures=MEASURES
    )
    base_failed = expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return evaluated.select(
        "doc_id", *MEASURES, base_failed.alias("base_failed"), "kept"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the two thirds that are not held out."""
    docs = Corpus(spark, data_dir).documents
    predictions = identify_languages(
        docs.select("doc_id", "text"), learn_languages(docs.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words are covered by benchmark 10-grams, and which items they match."""
    corpus = Corpus(spark, data_dir)
    contamination = find_contamination(
        corpus.documents, corpus.benchmark, window_words=10
    )
    item_ids_csv = array_join(array_sort(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("bigint").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the labels of the two thirds that are not held out."""
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents.select("doc_id", "text")
    labels = corpus.labels.filter(~_is_held_out()).select(
        "doc_id", col("quality").alias("label")
    )
    scored = score_quality(docs, train_quality_model(docs, labels))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix capped at three epochs."""
    plan = plan_mix(
        Corpus(spark, data_dir).documents, SOURCE_WEIGHTS, budget=1.0, max_epochs=3
    )
    sampled_words = col("size") * col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that occur earlier, and report each document's repeated and removed character counts."""
    deduplicated = dedup_substrings(
        Corpus(spark, data_dir).documents.select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        (size("repeated_spans") > 0).alias("has_repeat"),
        _span_chars("repeated_spans").alias("repeated_chars"),
        size("removed_spans").cast("bigint").alias("n_removed_spans"),
        _span_chars("removed_spans").alias("removed_chars"),
        "text",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier ones, and report the number removed per document."""
    deduplicated = dedup_lines(
        Corpus(spark, data_dir).documents.select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_lines",
        size("removed_lines").cast("bigint").alias("n_removed"),
        "text",
    )


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def _span_chars(spans_col: str) -> Column:
    return aggregate(
        spans_col,
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
