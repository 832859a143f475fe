import itertools
import random
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from tests.helpers import assert_same_rows, collect_column
from tillroll.operators import buckets
from tillroll.operators.order_statistics import select_values_at_positions
from tillroll.operators.ranking import compute_ordinal_ranks, with_rank
from tillroll.runtime import limits
from tillroll.sources.tables import create_small_table


def make_spend_df(spark, amounts, data_type="decimal(38,4)"):
    return create_small_table(
        spark, enumerate(amounts), f"customer_id bigint, monetary {data_type}"
    )


@pytest.mark.parametrize("group_rows", [600, None], ids=["window", "ranges"])
def test_ranks_within_skewed_groups(spark, configure, group_rows):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 6 + ["a", "b", None]), rng.randrange(4), row_id)
        for row_id in range(600)
    ]
    groups = [
        sorted(row for row in rows if row[0] == name)
        for name in ("hot", "a", "b", None)
    ]
    expected = [
        (*row, rank, len(group))
        for group in groups
        for rank, row in enumerate(group, 1)
    ]
    df = create_small_table(spark, rows, "name string, value int, id int")
    assert_same_rows(with_rank(df, ["value", "id"], ["name"], group_rows), expected)


def test_rank_distributes_constant_value_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    ranked_df = with_rank(
        spark.range(8000).withColumn("value", lit(1)), ["value", "id"]
    )
    assert ranked_df.where("rank != id + 1").isEmpty()
    assert (
        ranked_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 2000
    )


@pytest.mark.parametrize(
    "window_rows", [100_000, 2000, 20], ids=["no sample", "fair sample", "tiny sample"]
)
def test_values_at_positions_are_independent_of_sample_size(
    spark, configure, window_rows
):
    configure(limits.MAX_WINDOW_ROWS.key, window_rows)
    df = spark.range(30_000).selectExpr(
        "id AS customer_id",
        "CASE WHEN id < 3 THEN 'few' WHEN id % 5 > 0 THEN 'hot' END AS name",
        "id % 3 AS tied",
        "nullif(pmod(hash(id), 5000), 7) AS spread",
    )
    rows, expected = df.collect(), []
    for name, measure in itertools.product(("few", "hot", None), ("tied", "spread")):
        sorted_values = sorted(
            (row[measure], row.customer_id)
            for row in rows
            if row.name == name and row[measure] is not None
        )
        size = len(sorted_values)
        expected += [
            (name, measure, size, slot, *sorted_values[position])
            for slot, position in enumerate((0, size // 3, size // 2, -1))
        ]
    positions = ["0", "group_size DIV 3", "group_size DIV 2", "group_size - 1"]
    assert_same_rows(
        select_values_at_positions(df, ["tied", "spread"], positions, ["name"]),
        expected,
    )


@pytest.mark.parametrize(
    ("size", "expected"),
    [(1, [1]), (2, [1, 5]), (3, [1, 3, 5]), (7, [1, 1, 2, 3, 4, 5, 5])],
)
def test_ties_are_broken_by_customer_id(spark, size, expected):
    tiers_df = buckets.with_tiers(
        make_spend_df(spark, [Decimal(5)] * size), "monetary", "abcde", rows=size
    )
    assert collect_column(tiers_df, "bucket_no") == expected


@pytest.mark.parametrize("size", [12, 101, 4312])
def test_buckets_match_pandas_qcut_on_ranks(spark, size):
    rng = random.Random(size)
    amounts = [rng.randrange(50) / 10 for _ in range(size)]
    expected = pd.qcut(
        pd.Series(amounts).rank(method="first", ascending=False),
        5,
        labels=list("abcde"),
    )
    tiers_df = buckets.with_tiers(
        make_spend_df(spark, amounts, "double"), "monetary", "abcde", ascending=False
    )
    assert collect_column(tiers_df, "tier") == list(expected)


def test_ranks_distinguish_decimals_beyond_double_precision(spark):
    amounts = [
        Decimal("1000000000000000.0002"),
        Decimal("1000000000000000.0001"),
        Decimal(1),
        Decimal(1),
    ]
    ranks_df = compute_ordinal_ranks(make_spend_df(spark, amounts), ["monetary"])
    assert sorted(ranks_df.collect()) == [(0, 4, 1), (1, 3, 2), (2, 1, 3), (3, 2, 4)]


def test_duplicate_boundaries_produce_empty_value_bucket(spark):
    df = make_spend_df(spark, [1, 1, 1, 1, 1, 2, 3, 9, None], "bigint")
    bucketed_df = buckets.with_value_buckets(df, ["monetary"], 4)
    assert collect_column(bucketed_df, "monetary_bucket") == [
        1,
        1,
        1,
        1,
        1,
        3,
        4,
        4,
        None,
    ]
