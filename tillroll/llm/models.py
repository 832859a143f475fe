"""Persist fitted models as small Parquet tables so that later batches of a crawl can reuse them."""

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillroll.llm.language import LanguageFilters
from tillroll.llm.quality_classifier import QualityModel
from tillroll.sources.tables import read_table, create_small_table

_LANGUAGE_FILTERS_SCHEMA = (
    "plane int, slots binary, languages array<string>, ngram_sizes array<int>"
)
_QUALITY_MODEL_SCHEMA = "weights array<double>, bias double"


def save_language_filters(
    spark: SparkSession, filters: LanguageFilters, path: str
) -> None:
    """Write the filters to a new path, with one row per plane of eight languages."""
    rows = [
        (plane_index, plane.tobytes(), filters.languages, list(filters.ngram_sizes))
        for plane_index, plane in enumerate(filters.planes)
    ]
    create_small_table(spark, rows, _LANGUAGE_FILTERS_SCHEMA).write.parquet(path)


def load_language_filters(spark: SparkSession, path: str) -> LanguageFilters:
    """Load the language filters exactly as they were saved."""
    rows = sorted(
        read_table(
            spark, path, "language model", StructType.fromDDL(_LANGUAGE_FILTERS_SCHEMA)
        ).collect()
    )
    planes = np.stack([np.frombuffer(row.slots, np.uint8) for row in rows])
    return LanguageFilters(rows[0].languages, tuple(rows[0].ngram_sizes), planes)


def save_quality_model(spark: SparkSession, model: QualityModel, path: str) -> None:
    """Write the model to a new path as a single row."""
    create_small_table(spark, [model], _QUALITY_MODEL_SCHEMA).write.parquet(path)


def load_quality_model(spark: SparkSession, path: str) -> QualityModel:
    """Load the quality model exactly as it was saved."""
    table = read_table(
        spark, path, "quality model", StructType.fromDDL(_QUALITY_MODEL_SCHEMA)
    ).toArrow()
    return QualityModel(table["weights"][0].values.to_numpy(), table["bias"][0].as_py())
