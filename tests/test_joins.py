import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.helpers import get_physical_plan
from tillroll.operators.joins import LookupTable, join_lookup
from tillroll.runtime import limits


@pytest.fixture
def facts(spark):
    """Skewed fact table where a third of the rows have join key 7 and a third have a null key."""
    return spark.range(0, 30_000, numPartitions=32).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def names(spark):
    return spark.range(1, 20_000, 2).selectExpr("int(id) AS key", "string(id) AS name")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(as_if_huge, facts, names, how):
    salted_df = join_lookup(facts, names, "key", how)
    unsalted_df = facts.join(names, "key", how)
    assert salted_df.columns == unsalted_df.columns
    assert salted_df.toArrow().sort_by("id") == unsalted_df.toArrow().sort_by("id")


def test_hot_and_null_keys_are_distributed_across_partitions(
    as_if_huge, configure, facts, names
):
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    partition_sizes_df = (
        join_lookup(facts, names, "key", "left").groupBy(spark_partition_id()).count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 5000


def test_small_lookup_is_broadcast_without_shuffling_facts(facts, names):
    plan = get_physical_plan(join_lookup(facts, names, "key"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_broadcast_threshold_uses_bytes_not_row_count(spark, configure):
    configure(limits.MAX_BROADCAST_BYTES.key, 10_000)
    assert LookupTable(spark.range(100)).is_small
    assert not LookupTable(
        spark.range(1).selectExpr("id", "struct(array(repeat('x', 20000))) AS nested")
    ).is_small
