"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

import json
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import count, lit

from tillroll.errors import SettingsError

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to compute it once and truncate its lineage."""
    _get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize_observing(df: DataFrame, **aggregates: Column) -> tuple[DataFrame, Row]:
    """Materialize ``df`` and compute aggregates in the same pass. Each must return a number, string or array."""
    observed_df = df.observe(
        "seen", *(column.alias(name) for name, column in aggregates.items())
    )
    materialized_df = materialize(observed_df)
    # In Spark 4.1 an Observation leaves the session unserializable, which breaks fitted MLlib models.
    metrics = observed_df._jdf.queryExecution().observedMetrics().apply("seen")
    return materialized_df, Row(**json.loads(metrics.json()))


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows in the same pass."""
    materialized_df, metrics = materialize_observing(df, rows=count(lit(1)))
    return materialized_df, metrics.rows


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, for jobs run without an explicit output folder."""
    return f"{_get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _get_checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            spark.conf.get(_CHECKPOINT_DIR_KEY, None)
            or _create_local_temp_folder(spark)
        )
    return sc.getCheckpointDir()


def _create_local_temp_folder(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise SettingsError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    return tempfile.mkdtemp(prefix="tillroll-")
