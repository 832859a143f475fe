"""CLI for the corpus operators. Each command reads ``INPUT`` and writes a new ``OUTPUT``."""

import argparse
import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.errors import SettingsError, TillrollError
from tillroll.llm import (
    decontamination,
    language,
    line_dedup,
    mixing,
    models,
    quality_classifier,
    quality_rules,
    simhash,
    substring_dedup,
    token_counts,
)
from tillroll.llm.warc import normalise
from tillroll.runtime.session import build_session, configure_shuffle_partitions
from tillroll.sources import files
from tillroll.sources.schemas import require_columns
from tillroll.sources.tables import find_first_available, read_table


@dataclass(frozen=True)
class Job:
    """The Spark session and parsed options for one command."""

    spark: SparkSession
    options: argparse.Namespace

    def table(self, option: str, *required_columns: str) -> DataFrame:
        location = getattr(self.options, option)
        df = read_table(self.spark, location, f"{option} table")
        require_columns(df, required_columns, f"the {option} table at {location}")
        return df

    def documents(self, *extra_columns: str) -> DataFrame:
        return self.table("input", "doc_id", "text", *extra_columns)

    def write(self, df: DataFrame) -> None:
        df.write.parquet(self.options.output)


def filter_quality(job: Job) -> None:
    """Keep the documents that no quality rule rejects."""
    blocklist_rules = (
        [quality_rules.blocklist_rule(job.options.block)] if job.options.block else []
    )
    job.write(
        quality_rules.drop_low_quality(
            job.documents(), [*quality_rules.DEFAULT_RULES, *blocklist_rules]
        )
    )


def train_quality(job: Job) -> None:
    """Fit and save a quality classifier."""
    labels = job.table("labels", "doc_id", "quality").select(
        "doc_id", col("quality").alias("label")
    )
    model = quality_classifier.train_quality_model(job.documents(), labels)
    models.save_quality_model(job.spark, model, job.options.output)


def score_quality(job: Job) -> None:
    """Add each document's score from a saved quality classifier."""
    model = models.load_quality_model(job.spark, job.options.model)
    job.write(quality_classifier.score_quality(job.documents(), model))


def learn_languages(job: Job) -> None:
    """Build and save language filters from the documents that have a lang."""
    models.save_language_filters(
        job.spark, language.learn_languages(job.documents("lang")), job.options.output
    )


def identify_languages(job: Job) -> None:
    """Add each document's language from saved filters."""
    filters = models.load_language_filters(job.spark, job.options.model)
    job.write(language.identify_languages(job.documents(), filters))


def dedup_documents(job: Job) -> None:
    """Keep one document of each group of near-equal SimHash fingerprints."""
    job.write(
        simhash.drop_near_duplicates(
            job.documents(), max_distance=job.options.max_distance
        )
    )


def dedup_lines(job: Job) -> None:
    """Keep the first of near-equal lines."""
    job.write(line_dedup.dedup_lines(job.documents(), threshold=job.options.threshold))


def dedup_passages(job: Job) -> None:
    """Cut long passages that occur earlier, word for word or nearly."""
    options = job.options
    job.write(
        substring_dedup.dedup_substrings(
            job.documents(), options.min_words, threshold=options.threshold
        )
    )


def decontaminate(job: Job) -> None:
    """Drop the documents that hold a window of a benchmark item."""
    benchmark = job.table("benchmark", "item_id", "text")
    job.write(
        decontamination.drop_contaminated(
            job.documents(), benchmark, job.options.window_words
        )
    )


def mix(job: Job) -> None:
    """Resample the sources to their weights; a source without one is left out."""
    options = job.options
    job.write(
        mixing.mix_sources(
            job.documents("source"),
            dict(options.weights),
            options.budget,
            options.max_epochs,
        )
    )


def count_tokens(job: Job) -> None:
    """Add each document's token count, and the tree that apply-edits needs."""
    job.write(
        token_counts.count_tokens(
            job.documents(), token_counts.read_ranks(folder=job.options.tokenizers)
        )
    )


def apply_edits(job: Job) -> None:
    """Apply an edit log to counted documents, and update their token counts."""
    counted_docs = job.documents("n_tokens", "tree_chars", "tree_tokens")
    edit_log = job.table("edits", "doc_id", "edit_no", "start", "deleted", "inserted")
    job.write(
        token_counts.apply_edit_log(
            counted_docs,
            edit_log,
            token_counts.read_ranks(folder=job.options.tokenizers),
        )
    )


def normalise_archives(job: Job) -> None:
    """Rewrite gzipped WARC files with one member per record, and index them."""
    source = find_first_available(job.spark, [job.options.input], "archives")
    normalise.normalise_archives(job.spark, source, job.options.output)


def source_weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


OPTIONS = {
    "benchmark": dict(required=True, help="table of item_id and text"),
    "block": dict(
        nargs="+",
        metavar="WORD",
        help="also reject texts in which these words are frequent",
    ),
    "budget": dict(
        type=float, default=1.0, help="size of the mix, as a multiple of the corpus"
    ),
    "edits": dict(
        required=True, help="table of doc_id, edit_no, start, deleted and inserted"
    ),
    "labels": dict(required=True, help="table of doc_id and quality, 0 or 1"),
    "max-distance": dict(
        type=int, default=3, help="most bits in which linked fingerprints differ"
    ),
    "max-epochs": dict(type=int, default=3, help="most copies of one document"),
    "min-words": dict(
        type=int, default=50, help="length of the shortest passage to cut"
    ),
    "model": dict(required=True, help="where the model was saved"),
    "threshold": dict(
        type=float, default=0.8, help="least Jaccard similarity of near copies"
    ),
    "tokenizers": dict(help="folder of the vocabulary files; TOKENIZER_DIR by default"),
    "weights": dict(
        required=True,
        nargs="+",
        type=source_weight,
        metavar="SOURCE=WEIGHT",
        help="shares of the mix",
    ),
    "window-words": dict(
        type=int, default=10, help="consecutive words that count as a leak"
    ),
}

COMMANDS = {
    filter_quality: ["block"],
    train_quality: ["labels"],
    score_quality: ["model"],
    learn_languages: [],
    identify_languages: ["model"],
    dedup_documents: ["max-distance"],
    dedup_lines: ["threshold"],
    dedup_passages: ["min-words", "threshold"],
    decontaminate: ["benchmark", "window-words"],
    mix: ["weights", "budget", "max-epochs"],
    count_tokens: ["tokenizers"],
    apply_edits: ["edits", "tokenizers"],
    normalise_archives: [],
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillroll.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for handler, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "input",
            metavar="INPUT",
            help="Parquet table of documents, or folder of archives",
        )
        subparser.add_argument(
            "output", metavar="OUTPUT", help="a location that does not exist yet"
        )
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = build_parser().parse_args(argv)
    spark = build_session(f"tillroll.llm {options.command}")
    configure_shuffle_partitions(spark, files.get_total_bytes(spark, options.input))
    try:
        if files.has_data(spark, options.output):
            raise SettingsError(
                f"{options.output} already holds data; name a new location."
            )
        options.run(Job(spark, options))
        return 0
    except TillrollError as error:
        print(f"tillroll.llm {options.command}: {error}", file=sys.stderr)
        return 1
