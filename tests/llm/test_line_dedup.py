import random

from tests.llm.texts import (
    documents,
    reference_components,
    jaccard,
    keeps_extra_columns,
    make_text,
    shingle_set,
    add_typos,
)
from tillroll.llm import queries
from tillroll.llm.line_dedup import dedup_lines


def is_near(left, right):
    return len(left) < 2 * len(right) < 4 * len(left) and jaccard(left, right) >= 0.8


def reference_dedup_lines(rows):
    lines = [
        (doc_id, line) for doc_id, text in sorted(rows) for line in text.split("\n")
    ]
    shingle_sets = [shingle_set(line.strip().lower(), 5) for _, line in lines]
    roots = reference_components(shingle_sets, is_near)
    unique_lines = [
        entry for position, entry in enumerate(lines) if roots[position] == position
    ]
    return {
        doc_id: "\n".join(
            line for line_doc_id, line in unique_lines if line_doc_id == doc_id
        )
        for doc_id, _ in rows
    }


def test_sample_matches_brute_force(spark, sample_shop):
    rows = spark.read.parquet(f"{sample_shop}/documents.parquet")[
        "doc_id", "text"
    ].collect()
    assert dict(
        queries.deduplicated_lines(spark, sample_shop)["doc_id", "text"].collect()
    ) == reference_dedup_lines(rows)


def test_many_duplicates_near_duplicates_and_near_misses_match_brute_force(
    spark, tiny_tasks
):
    rng, footer = random.Random(3), make_text(30, 0)
    rows = [
        (
            doc_id,
            "\n".join(
                [
                    "Accept all cookies",
                    make_text(12, doc_id),
                    add_typos(footer, rng.randint(0, 4), doc_id),
                ]
            ),
        )
        for doc_id in range(1, 90)
    ]
    assert dict(
        dedup_lines(documents(spark, rows))["doc_id", "text"].collect()
    ) == reference_dedup_lines(rows)


def test_short_lines_differing_by_one_character_are_near_duplicates(spark):
    # Synthetic footer text.
    first, second = (
        f"This page was last revised in {year} by our shop's editors"
        for year in (2023, 2024)
    )
    deduped_df = dedup_lines(documents(spark, [(1, first), (2, f"mine\n{second}")]))
    assert dict(deduped_df["doc_id", "text"].collect()) == {1: first, 2: "mine"}


def test_handles_edge_case_rows(spark):
    long_text = make_text(60_000, 1)
    cases = [
        (1, None, None, []),
        (2, "", "", []),
        (3, "Home\n\n \nHome\nabout", "Home\n\n \nabout", [3]),
        (4, "  HOME\r\n\n日本語", "\n日本語", [0]),
        (5, "about\n日本語", "", [0, 1]),
        (6, long_text, long_text, []),
        (7, f"mine\n{add_typos(long_text, 50, 1)}", "mine", [1]),
        (8, "twice\nHome", "twice", [1]),
        (8, "twice\nHome", "twice", [1]),
        (8, "Home\nanother text", "another text", [0]),
        (None, "about\nno id", "no id", [0]),
    ]
    result_rows = dedup_lines(
        documents(spark, [case[:2] for case in cases]).selectExpr("*", "'x' AS n_lines")
    ).collect()
    actual = [(row.doc_id, row.text, row.removed_lines) for row in result_rows]
    assert sorted(actual, key=repr) == sorted(
        ((doc_id, *expected) for doc_id, _, *expected in cases), key=repr
    )
    assert {
        row.doc_id: row.n_lines for row in result_rows if row.doc_id in (1, 2, 3)
    } == {1: 0, 2: 0, 3: 5}
    assert all(map(keeps_extra_columns, result_rows))


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
