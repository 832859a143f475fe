import numpy as np
import pytest

from tests.llm.texts import documents, keeps_extra_columns, make_text
from tillroll.llm import models, queries
from tillroll.llm.core.sequences import Sequences, splitmix64
from tillroll.llm.language import identify_languages, learn_languages


def make_language_text(language_id, num_words, seed):
    """Generate text in a synthetic language. Each language uses its own range of CJK code points."""
    return make_text(num_words, seed).translate(
        {code: 0x4E00 + 32 * language_id + code for code in range(97, 123)}
    )


@pytest.fixture(scope="module")
def filters(spark):
    rows = [(i, make_language_text(i, 2000, i), f"l{i}") for i in range(11)]
    rows += [(11, None, "l3"), (12, make_text(500, 1), None)]
    return learn_languages(documents(spark, rows, ", lang string"))


def test_held_out_accuracy(spark, larger_shop):
    docs = spark.read.parquet(f"{larger_shop}/documents.parquet")
    rows = (
        queries.predicted_languages(spark, larger_shop)
        .join(docs, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert len(rows) > 250 and sum(
        row.lang == row.lang_pred for row in rows
    ) > 0.98 * len(rows)
    assert all(0 <= row.score <= 1 for row in rows)


def test_supports_more_than_eight_languages(spark, filters):
    docs = documents(spark, [(i, make_language_text(i, 20, 99)) for i in range(11)])
    predictions = identify_languages(docs, filters).collect()
    assert all(
        row.lang_pred == f"l{row.doc_id}" and row.score > 0.8 for row in predictions
    )


def test_false_positive_rates_match_hit_rates_on_unseen_ngrams(filters):
    unseen_ngrams = Sequences(splitmix64(np.arange(200_000)), np.array([0, 200_000]))
    assert filters.hits(unseen_ngrams)[0] / 200_000 == pytest.approx(
        filters.false_positive_rates(), rel=0.15
    )


def test_nearly_saturated_bloom_filter_does_not_bias_prediction(spark, filters):
    planes = filters.planes.copy()
    planes[0] |= np.random.default_rng(0).random(planes.shape[1]) < 0.9
    mixed_language_df = documents(
        spark, [(1, make_language_text(5, 300, 1) + " " + make_text(300, 2))]
    )
    prediction = identify_languages(
        mixed_language_df, filters._replace(planes=planes)
    ).first()
    assert (prediction.lang_pred, prediction.score) == (
        "l5",
        pytest.approx(0.5, abs=0.07),
    )


def test_filters_round_trip_through_save_and_load(spark, filters, tmp_path):
    models.save_language_filters(spark, filters, f"{tmp_path}/model")
    loaded = models.load_language_filters(spark, f"{tmp_path}/model")
    assert loaded[:2] == filters[:2] and np.array_equal(loaded.planes, filters.planes)


def test_handles_edge_case_rows(spark, filters):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ½ _ \U0001f600"),
        (4, "Ж"),
        (None, make_language_text(1, 60_000, 1)),
    ] * 2
    result_rows = identify_languages(
        documents(spark, rows).selectExpr("*", "'x' AS score"), filters
    ).collect()
    predictions = {row.doc_id: (row.lang_pred, row.score) for row in result_rows}
    assert predictions[1] == predictions[2] == predictions[3] == ("und", 0)
    assert predictions[4][0] in filters.languages and predictions[None][0] == "l1"
    assert len(result_rows) == 2 * len(set(result_rows)) == 10 and all(
        map(keeps_extra_columns, result_rows)
    )


def test_handles_empty_training_set_and_empty_input(spark):
    empty_df = documents(spark, [], ", lang string")
    empty_filters = learn_languages(empty_df)
    assert (
        identify_languages(documents(spark, [(1, "word")]), empty_filters)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(empty_df, empty_filters).isEmpty()
