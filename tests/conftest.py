import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import shops
from tests.helpers import get_physical_plan
from tillroll.queries.registry import get_all_queries
from tillroll.runtime import limits
from tillroll.runtime.checkpoints import materialize
from tillroll.runtime.session import SESSION_SETTINGS


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in a time zone with daylight saving. Results must not depend on the time zone."""
    # Thousands of tiny jobs run faster without the JVM's optimizing JIT compiler.
    os.environ.setdefault(
        "JDK_JAVA_OPTIONS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Europe/London")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure):
    """Lower the size thresholds so that small tables exercise the large-table code paths."""
    configure(limits.MAX_BROADCAST_BYTES.key, 0)
    configure(limits.MAX_WINDOW_ROWS.key, 0)
    configure(limits.MAX_TILE_POINTS.key, 40)
    configure(limits.MAX_DISTANCE_SUMS.key, 0)
    configure(limits.REGION_POINTS.key, 40)
    configure(limits.ITERATION_POINTS.key, 40)
    configure("spark.sql.shuffle.partitions", 3)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def get_test_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_shop():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_shop():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory):
    return shops.write_dataset(tmp_path_factory.mktemp("odd"), **shops.EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return shops.write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def answers(spark, request):
    """Return result futures for the module's ``query`` marks. Planning dominates runtime, so they run concurrently."""

    def run_query(name, data_dir):
        result_df = get_all_queries()[name](spark, data_dir)
        plan = get_physical_plan(result_df)
        assert not any(
            node in plan
            for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        )
        return materialize(result_df)

    tests = [test for test in request.session.items if test.module is request.module]
    query_args = sorted(
        {mark.args for test in tests for mark in test.iter_markers("query")}
    )
    with ThreadPoolExecutor(4) as pool:
        return {
            (name, dataset): pool.submit(
                run_query, name, request.getfixturevalue(dataset)
            )
            for name, dataset in query_args
        }


@pytest.fixture
def answer(answers, request):
    """Return the result of the query named by the test's ``query`` mark."""
    return answers[request.node.get_closest_marker("query").args].result()
