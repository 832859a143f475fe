import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.texts import documents, keeps_extra_columns, make_text
from tillroll.llm.token_counts import (
    apply_edit_log,
    apply_edits,
    count_tokens,
    group_edits_by_document,
    read_ranks,
)
from tillroll.llm.token_tree import PRE_TOKEN_PATTERN, TokenTree
from tillroll.sources.tables import create_small_table

TEXT_FRAGMENTS = [*"  \n\t\xa0\x1c'sé日。7½_.\u0301\U0001f600", "ll", "the"]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
EDITS_STRATEGY = st.lists(
    st.tuples(
        st.integers(0, 50),
        st.integers(0, 15),
        st.one_of(st.sampled_from(["", *TEXT_FRAGMENTS]), TEXT_STRATEGY),
    )
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


@pytest.fixture(scope="module")
def count(ranks):
    encoding = tiktoken.Encoding(
        "whole", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


@settings(max_examples=1000, deadline=None)
@given(text=TEXT_STRATEGY, edits=EDITS_STRATEGY, leaf_chars=st.integers(1, 8))
def test_token_tree_matches_full_recount_after_every_edit(
    count, text, edits, leaf_chars
):
    tree = TokenTree(text, count, leaf_chars)
    assert tree.n_tokens == count(text)
    for start, deleted, inserted in edits:
        text = text[:start] + inserted + text[start + deleted :]
        tree.edit(start, deleted, inserted)
        assert (tree.text, tree.n_tokens, tree.chars[1]) == (
            text,
            count(text),
            len(text),
        )


def test_edge_case_token_counts_stay_correct_across_repeated_edits(spark, ranks, count):
    long_text = make_text(60_000, 1)
    rows = [
        (1, None),
        (2, ""),
        *[(3, "<|endoftext|>")] * 2,
        (4, long_text),
        (5, None),
        (None, "a b"),
    ]
    counted_df = count_tokens(
        documents(spark, rows).selectExpr("*", "'x' AS n_tokens"), ranks
    )
    assert all(row.n_tokens == count(row.text) for row in counted_df.collect())

    edit_log = [
        (1, 1, 9, 9, "new"),
        (2, 1, None, 1, "x"),
        (3, 2, 0, 1, None),
        (3, 1, -4, None, "ab"),
        (4, 1, 9000, 3, "é"),
    ]
    edits_df = group_edits_by_document(
        create_small_table(
            spark,
            edit_log,
            "doc_id long, edit_no int, start int, deleted int, inserted string",
        )
    )
    edited_df = apply_edits(
        counted_df.join(edits_df, "doc_id", "left"), col("edits"), ranks
    )
    actual = edited_df.collect()
    expected = {
        1: "new",
        2: "",
        3: "b<|endoftext|>",
        4: f"{long_text[:9000]}é{long_text[9003:]}",
        5: None,
        None: "a b",
    }
    assert (
        len(actual) == len(rows)
        and {row.doc_id: row.text for row in actual} == expected
    )
    assert all(
        row.n_tokens == count(row.text) and row.encoded_chars < 300 for row in actual
    )
    assert all(map(keeps_extra_columns, actual))
    assert all(
        row.n_tokens == count(row.text)
        for row in apply_edits(edited_df, col("edits"), ranks).collect()
    )


def test_edit_log_updates_only_matching_documents(spark, ranks, count):
    docs_df = documents(
        spark, [(1, "a cat"), (2, "a dog"), (3, None), (None, "a hen")]
    ).selectExpr("*", "7 AS edits")
    edit_log = [
        (1, 1, 2, 3, "caterpillar's"),
        (1, 1, 2, 3, "caterpillar's"),
        (None, 1, 0, 1, "x"),
        (9, 1, 0, 1, "x"),
    ]
    edit_log_df = create_small_table(
        spark,
        edit_log,
        "doc_id long, edit_no int, start int, deleted int, inserted string",
    )
    actual = apply_edit_log(count_tokens(docs_df, ranks), edit_log_df, ranks).collect()
    assert {row.doc_id: row.text for row in actual} == {
        1: "a caterpillar's",
        2: "a dog",
        3: None,
        None: "a hen",
    }
    assert all(
        row.n_tokens == count(row.text) and (row.encoded_chars > 0) == (row.doc_id == 1)
        for row in actual
    )
    assert len(actual) == 4 and all(
        row.edits == 7 and keeps_extra_columns(row) for row in actual
    )


def test_handles_empty_input(spark, ranks):
    assert apply_edits(
        count_tokens(documents(spark, []), ranks), lit(None), ranks
    ).isEmpty()
