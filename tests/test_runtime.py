from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillroll.errors import SettingsError
from tillroll.runtime.checkpoints import materialize_observing, new_scratch_folder
from tillroll.runtime.concurrency import run_concurrently
from tillroll.runtime.session import configure_shuffle_partitions

INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def mock_cluster_session(conf):
    """Return a mock cluster session with no checkpoint directory set."""
    checkpoint_dirs = [None]
    spark_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_cluster_requires_shared_checkpoint_dir():
    configured_session = mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///scratch"}
    )
    assert new_scratch_folder(configured_session, "run").startswith(
        "hdfs:///scratch/run-"
    )
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        new_scratch_folder(mock_cluster_session({}), "run")


@pytest.mark.parametrize(("rows", "expected"), [(10, (10, 9)), (0, (0, None))])
def test_materialize_observing_returns_observed_metrics(spark, rows, expected):
    df = spark.range(10).filter(col("id") < rows).groupBy("id").count()
    materialized_df, metrics = materialize_observing(
        df, rows=count("id"), highest=F.max("id")
    )
    assert (
        metrics.rows,
        metrics.highest,
    ) == expected and materialized_df.count() == rows


def test_run_concurrently_preserves_order_and_propagates_properties_and_errors(spark):
    spark_context = spark.sparkContext
    spark_context.setLocalProperty("team", "retail")
    try:
        assert run_concurrently(
            lambda: 1, lambda: spark_context.getLocalProperty("team")
        ) == [1, "retail"]
    finally:
        spark_context.setLocalProperty("team", None)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(lambda: 1, lambda: 1 / 0)


def test_shuffle_partitions_are_set_only_for_large_inputs_and_not_overridden(spark):
    session = spark.newSession()
    for input_bytes, expected in ((2**20, None), (2**40, "8192"), (2**50, "8192")):
        configure_shuffle_partitions(session, input_bytes)
        assert session.conf.get(INITIAL_PARTITIONS_KEY, None) == expected
