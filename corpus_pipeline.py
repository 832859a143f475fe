"""Build a training mix from raw documents: filter, deduplicate, decontaminate and resample.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and returns the retained rows.
"""

import argparse
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from tillroll.llm.core.documents import WORD
from tillroll.llm.core.stages import shuffle_cleanup_enabled
from tillroll.llm.corpus import Corpus
from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.line_dedup import dedup_lines
from tillroll.llm.mixing import mix_sources
from tillroll.llm.quality_rules import (
    DEFAULT_RULES,
    DEFAULT_BLOCKLIST,
    blocklist_rule,
    drop_low_quality,
)
from tillroll.llm.queries import SOURCE_WEIGHTS
from tillroll.llm.simhash import drop_near_duplicates
from tillroll.runtime.checkpoints import new_scratch_folder
from tillroll.runtime.session import build_session, configure_shuffle_partitions
from tillroll.sources import files


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality or blocklist rule, including null and empty documents."""
    return drop_low_quality(docs, [*DEFAULT_RULES, blocklist_rule(DEFAULT_BLOCKLIST)])


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each group of near-duplicate lines, update ``n_chars``, and drop documents with no words left."""
    deduped_df = dedup_lines(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("rest"))
    )
    row_struct = (
        col("rest")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("bigint"))
    )
    non_empty_df = deduped_df.filter(col("text").rlike(WORD)).select(
        row_struct.alias("row")
    )
    return non_empty_df.select(*(col("row")[name].alias(name) for name in docs.columns))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each SimHash near-duplicate group. Exact duplicate rows are also removed."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_overlap(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or the whole item if it is shorter."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark, window_words=10)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting up to three rows per document, numbered by ``copy_no``."""
    return mix_sources(docs, SOURCE_WEIGHTS, budget=1.0, max_epochs=3)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_overlap),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str, work_folder: str | None = None) -> DataFrame:
    """Run the stages in order on the corpus documents, each reading the previous stage's Parquet output.

    Pass the ``work_folder`` of an interrupted run to resume after its last completed stage.
    Extra columns, including their nulls, pass through every stage. Empty input produces an empty mix.
    """
    work_dir = work_folder or new_scratch_folder(spark, "corpus")
    docs = Corpus(spark, sf_dir).documents
    for stage_name, stage in STAGES:
        completed_dirs = files.list_complete_subdirs(spark, f"{work_dir}/{stage_name}")
        stage_path = f"{work_dir}/{stage_name}/{completed_dirs[0] if completed_dirs else uuid.uuid4().hex}"
        if not completed_dirs:
            with shuffle_cleanup_enabled(spark):
                stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="folder for every stage's table; give the same one to resume"
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus pipeline")
    configure_shuffle_partitions(spark, files.get_total_bytes(spark, args.corpus))
    mix_df = run(spark, args.corpus, args.output)
    print(
        f"Wrote a mix of {mix_df.count()} documents under {args.output}/{STAGES[-1][0]}."
    )


if __name__ == "__main__":
    main()
