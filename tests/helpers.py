"""Helpers for building test inputs and comparing results."""

import math
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.operators.clustering.points import Points
from tillroll.sources.schemas import RAW_LINES_SCHEMA
from tillroll.sources.tables import create_small_table


def make_raw_df(spark, lines):
    return create_small_table(spark, lines, RAW_LINES_SCHEMA)


def make_points_df(spark, positions, **columns):
    """Build ``Points`` from coordinates, using row numbers as ids."""
    positions = np.asarray(positions, dtype=float).reshape(len(positions), -1)
    feature_columns = {
        f"x{axis}": positions[:, axis] for axis in range(positions.shape[1])
    }
    df = spark.createDataFrame(
        pa.table(
            {"customer_id": np.arange(len(positions)), **feature_columns, **columns}
        )
    )
    return Points.of(df.coalesce(3), list(feature_columns))


def make_skewed_points(dimensions=3):
    """Generate dense and sparse clusters, uniform noise, an outlier, and one point repeated in a third of the rows."""
    rng = np.random.default_rng(5)
    parts = [
        rng.normal(0, 0.05, (150, dimensions)),
        rng.normal(1.5, 0.4, (150, dimensions)),
        rng.uniform(-3, 3, (99, dimensions)),
        np.full((1, dimensions), 40.0),
        np.full((200, dimensions), -1.0),
    ]
    return rng.permutation(np.vstack(parts))


def collect_column(df, column_name):
    """Collect a column's values, ordered by customer id."""
    return [
        row[column_name]
        for row in sorted(df.select("customer_id", column_name).collect())
    ]


def to_tuples(result):
    if isinstance(result, DataFrame):
        return [tuple(row) for row in result.collect()]
    if isinstance(result, pa.Table):
        return [tuple(row.values()) for row in result.to_pylist()]
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected):
    """Assert that both results have the same rows, ignoring order and floating-point rounding error."""
    actual, expected = (
        sorted(to_tuples(result), key=_sort_key) for result in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_rows(spark, action):
    """Run ``action`` and return its result and the maximum number of shuffle records written by any of its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    attempts = map(store.lastStageAttempt, filter(tracker.getStageInfo, stage_ids))
    return result, max(attempt.shuffleWriteRecords() for attempt in attempts)


def _sort_key(row):
    return [
        f"{value:.5e}" if isinstance(value, float) else repr(value) for value in row
    ]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
