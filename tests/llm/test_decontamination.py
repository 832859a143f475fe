import pytest

from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.texts import documents, keeps_extra_columns, make_text, run_sql
from tillroll.llm import queries
from tillroll.llm.decontamination import drop_contaminated, find_contamination
from tillroll.sources.tables import create_small_table

# Synthetic benchmark items.
BENCHMARK_ITEMS = [
    (10, "a b c d e f g h i j k l"),
    (9, "Who wrote it?"),
    (9, "who, wrote it"),
    (8, "m n o p q r s"),
    (7, "É"),
    (None, "secret answer"),
    (6, None),
    (5, "?!"),
]


def benchmark(spark, items):
    return create_small_table(spark, items, "item_id bigint, text string").selectExpr(
        "*", "1 AS doc_id", "2 AS words"
    )


def test_sample_matches_reference_sql_without_python_udfs(spark, larger_shop):
    result_df = queries.benchmark_overlap(spark, larger_shop)
    assert not any(
        node in get_physical_plan(result_df)
        for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )
    assert_same_rows(
        result_df, run_sql(queries.load_sql("benchmark_overlap"), larger_shop)
    )


@pytest.mark.parametrize("joins", ["few_partitions", "as_if_huge"])
def test_handles_ngram_windows_short_items_and_edge_cases(spark, request, joins):
    request.getfixturevalue(joins)
    cases = [
        (1, "x B-C d e f g h i j K y", 12, list(range(1, 11)), [10]),
        (2, "a b c d e f g h i x k l", 12, [], []),
        (3, "d e f g h i j k l", 9, [], []),
        (4, "WHO wrote it: m n o p q r s", 10, list(range(10)), [8, 9]),
        (5, "m n o p q r é", 7, [], []),
        (6, "É secret answer", 3, [0, 1, 2], [7]),
        (6, "É secret answer", 3, [0, 1, 2], [7]),
        (
            7,
            make_text(50_000, 1) + " who wrote it",
            50_003,
            [50_000, 50_001, 50_002],
            [9],
        ),
        (8, None, 0, [], []),
        (8, "who wrote ıt, ſecret anſwer, ß", 6, [], []),
        (9, "", 0, [], []),
        (None, "secret answer", 2, [0, 1], []),
    ]
    docs = documents(spark, [case[:2] for case in cases])
    assert_same_rows(
        find_contamination(docs, benchmark(spark, BENCHMARK_ITEMS)),
        [(case[0], *case[2:]) for case in cases],
    )


def test_drops_contaminated_documents(spark):
    docs = documents(spark, [(1, "who wrote it"), (1, "who read it"), (2, None)])
    clean_rows = drop_contaminated(docs, benchmark(spark, BENCHMARK_ITEMS)).collect()
    assert {row.text for row in clean_rows} == {"who read it", None} and all(
        map(keeps_extra_columns, clean_rows)
    )


def test_handles_empty_benchmark_and_empty_input(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, "who wrote it")]), benchmark(spark, [])
        ).count()
        == 1
    )
    assert find_contamination(
        documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
    ).isEmpty()
