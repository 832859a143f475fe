from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.texts import documents, keeps_extra_columns, make_text, run_sql
from tillroll.llm import queries
from tillroll.llm import quality_rules as rules
from tillroll.llm.quality_rules import QualityRule, TextMeasures

CLEAN_TEXT = make_text(60, 1)

# Synthetic low-quality and abusive texts, keyed by the rule that should reject them.
JUNK_TEXT_BY_RULE = {
    "too_few_words": make_text(9, 1),
    "repeated_phrases": f"{CLEAN_TEXT} {make_text(10, 1)}",
    "odd_word_length": " ".join(word * 8 for word in CLEAN_TEXT.split()),
    "many_symbols": CLEAN_TEXT.replace(" ", "# "),
    "repeated_lines": "\n".join(f"{word}\nmenu\nmenu" for word in CLEAN_TEXT.split()),
    "few_letters": " ".join(map(str, range(1000, 1060))),
    "shouting": CLEAN_TEXT.upper(),
    "stuttering": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
    "blocked_words": f"Idiot, {CLEAN_TEXT} moron.",
}


def test_each_rule_rejects_low_quality_text_and_accepts_clean_text():
    for rule in (*rules.DEFAULT_RULES, rules.blocklist_rule(rules.DEFAULT_BLOCKLIST)):
        assert rule.rejects(
            TextMeasures(JUNK_TEXT_BY_RULE[rule.name].encode())
        ), rule.name
        assert not rule.rejects(
            TextMeasures(f"{CLEAN_TEXT} take out the trash".encode())
        ), rule.name


def test_metrics_match_reference_sql_and_filter_agrees_with_labels(spark, larger_shop):
    result_df = queries.quality_verdicts(spark, larger_shop)
    assert_same_rows(
        result_df.drop("kept"),
        run_sql(queries.load_sql("quality_measures"), larger_shop),
    )
    labeled_rows = result_df.join(
        spark.read.parquet(f"{larger_shop}/labels.parquet"), "doc_id"
    ).collect()
    assert not any(row.kept and row.base_failed for row in labeled_rows)
    assert sum(row.kept == bool(row.quality) for row in labeled_rows) > 0.95 * len(
        labeled_rows
    )


def test_rules_are_ordered_by_rejections_per_cost_on_remaining_documents(spark):
    docs = documents(
        spark,
        [(num_words, make_text(num_words, num_words)) for num_words in range(100)],
    )
    cascade = [
        QualityRule("never", lambda text: sum(range(200_000)) < 0),
        QualityRule("slow", lambda text: sum(range(50_000)) > 0 and text.n_words < 75),
        QualityRule(
            "covered", lambda text: sum(range(5_000)) > 0 and text.n_words < 40
        ),
        QualityRule("cheap", lambda text: text.n_words < 50),
    ]
    plan = [
        (estimate.rule.name, estimate.rejection_rate)
        for estimate in rules.plan_cascade(docs, cascade)
    ]
    assert plan == [("cheap", 0.5), ("slow", 0.5), ("covered", 0), ("never", 0)]


def test_cascade_runs_once_and_short_circuits_on_first_rejection(spark):
    call_counter = spark.sparkContext.accumulator(0)
    cascade = [
        QualityRule("counted", lambda text: bool(call_counter.add(1))),
        QualityRule("short", lambda text: text.n_words < 30),
    ]
    filtered_df = rules.drop_low_quality(
        documents(
            spark, [(num_words, make_text(num_words, 1)) for num_words in range(40)]
        ),
        cascade,
    )
    call_counter.value = 0
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert len(filtered_df.collect()) == call_counter.value == 10


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, CLEAN_TEXT),
        (3, "é|\n \né|\n \n"),
        (4, make_text(80_000, 4)),
        (5, CLEAN_TEXT),
        (5, CLEAN_TEXT),
    ]
    docs = documents(spark, rows).selectExpr("*", "'x' AS kept", "'x' AS original")
    result_rows = rules.apply_quality_rules(docs, measures=rules.MEASURES).collect()
    assert sorted(row.doc_id or 0 for row in result_rows if row.kept) == [0, 4, 5, 5]
    metrics = {
        row.doc_id: [row[name] for name in rules.MEASURES] for row in result_rows
    }
    assert metrics[1] == metrics[2] == [0] * 5 and metrics[3] == [2, 4, 2, 1, 0]
    assert all(
        (row.rejected_by is None) == row.kept and keeps_extra_columns(row)
        for row in result_rows
    )
    assert {
        (row.kept, row.original) for row in rules.drop_low_quality(docs).collect()
    } == {("x", "x")}


def test_handles_empty_input(spark):
    assert rules.drop_low_quality(documents(spark, [])).isEmpty()
