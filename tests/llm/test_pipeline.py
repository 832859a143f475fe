import corpus_pipeline
from tests.llm.texts import documents, keeps_extra_columns, make_text
from tillroll.sources.tables import create_small_table

# Synthetic benchmark item.
BENCHMARK_QUESTION = make_text(14, 100)


def write_corpus(spark, corpus_dir, texts):
    rows = [(doc_id, text, None, None, len(text or "")) for doc_id, text in texts]
    docs = documents(spark, rows, ", lang string, source string, n_chars bigint")
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    create_small_table(
        spark, [(1, BENCHMARK_QUESTION)], "item_id bigint, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return docs


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    long_text = make_text(30_000, 5)
    texts = [
        (1, f"{make_text(40, 1)}\nAll rights reserved"),
        (2, f"{make_text(40, 2)}\nAll rights reserved."),
        (3, make_text(40, 1)),
        (4, make_text(40, 4).replace(" ", " | ")),
        (5, long_text),
        (
            6,
            " ".join(
                word + "\n" * (i % 1000 == 999)
                for i, word in enumerate(long_text.split())
            ),
        ),
        (7, f"{make_text(40, 7)} {BENCHMARK_QUESTION}"),
        (8, make_text(40, 8)),
        (8, make_text(40, 8)),
        (9, None),
        (10, ""),
        (None, make_text(40, 11)),
    ]
    docs = write_corpus(spark, tmp_path, texts)
    mix_df = corpus_pipeline.run(spark, str(tmp_path))
    assert mix_df.columns == [*docs.columns, "copy_no"]
    rows = sorted(mix_df.collect(), key=lambda row: row.doc_id or 99)
    assert [row[:2] for row in rows] == [
        texts[0],
        (2, make_text(40, 2)),
        texts[4],
        texts[7],
        texts[-1],
    ]
    assert all(
        row.n_chars == len(row.text) and keeps_extra_columns(row) for row in rows
    )


def test_handles_empty_input_and_skips_completed_stages_on_rerun(
    spark, tmp_path, capsys, monkeypatch
):
    write_corpus(spark, tmp_path, [])
    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/work"])
    assert "a mix of 0 documents" in capsys.readouterr().out

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert (
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work").columns[-1]
        == "copy_no"
    )
