from collections import Counter

import pytest

from tests.llm.texts import documents, keeps_extra_columns
from tillroll.errors import SettingsError
from tillroll.llm import queries
from tillroll.llm.mixing import mix_sources, plan_mix


def make_docs_with_source(spark, rows):
    """Build a documents DataFrame from ``(doc_id, num_words, source)`` tuples."""
    doc_rows = [
        (doc_id, None if num_words is None else "w " * num_words, source)
        for doc_id, num_words, source in rows
    ]
    return documents(spark, doc_rows, ", source string")


def assert_near_targets(rows):
    for source in {row.source for row in rows}:
        source_rows = [row for row in rows if row.source == source]
        expected_copies = source_rows[0].target / max(1, source_rows[0].source_size)
        assert all(abs(row.copies - expected_copies) < 1 for row in source_rows)
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - expected_copies * len(source_rows)
            )
            < 1 + 1e-6
        )
        assert abs(
            sum(row.size * row.copies for row in source_rows) - source_rows[0].target
        ) <= max(row.size for row in source_rows)


def test_sample_meets_source_targets(spark, larger_shop):
    rows = queries.source_mix(spark, larger_shop).collect()
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        sum(row.size for row in rows)
    )
    assert all(row.taken == row.size * row.copies for row in rows)
    assert_near_targets(rows)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Weights 1, 2, 3, 1 give targets of 100, 200, 300, 100. Capping "é" at 30 pushes "a" over its cap of 240.
    docs = make_docs_with_source(
        spark, [(1, 310, "Z"), (2, 80, "a"), (3, 10, "é"), (4, 300, None)]
    )
    targets = {row.source: row.target for row in plan_mix(docs, (1, 2, 3)).collect()}
    assert targets == pytest.approx({"Z": 215, "a": 240, "é": 30, None: 215})


def test_plan_for_skewed_source_is_independent_of_partitioning(spark, configure):
    rows = [(i, i % 37, "hot" if i % 3 else f"s{i % 5}") for i in range(1500)]
    baseline = plan_mix(make_docs_with_source(spark, rows), (1, 2, 3)).collect()
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 7)
    assert sorted(
        plan_mix(make_docs_with_source(spark, rows[::-1]), (1, 2, 3)).collect()
    ) == sorted(baseline)
    assert sorted(
        plan_mix(make_docs_with_source(spark, rows), (1, 2, 3), seed=1).collect()
    ) != sorted(baseline)
    assert_near_targets(baseline)


def test_mix_upsamples_edge_case_rows_as_planned(spark):
    rows = [
        (1, 5, "a"),
        (1, 5, "a"),
        (1, 5, "unweighted"),
        (None, 5, None),
        (2, None, "empty"),
        (3, 0, "empty"),
    ]
    docs = make_docs_with_source(spark, [*rows, (4, 100_000, "unweighted")]).selectExpr(
        "*", "'x' AS copy_no"
    )
    mixed_rows = mix_sources(docs, {"a": 1, None: 2, "empty": 1, "absent": 5}).collect()
    assert Counter((row.doc_id, row.source) for row in mixed_rows) == {
        (1, "a"): 6,
        (None, None): 3,
    }
    assert sorted(row.copy_no for row in mixed_rows if row.doc_id is None) == [1, 2, 3]
    assert all(map(keeps_extra_columns, mixed_rows))


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_sources(make_docs_with_source(spark, []), (1, 2, 3)).isEmpty()
    with pytest.raises(SettingsError):
        plan_mix(make_docs_with_source(spark, []), {"a": -1})
