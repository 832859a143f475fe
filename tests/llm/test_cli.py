import gzip
import itertools

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.texts import make_text
from tillroll.llm import cli
from tillroll.llm.warc.normalise import read_index

# Synthetic documents: a clean text, its exact duplicate, spam, and a text in an invented second language.
TEXTS = [
    make_text(60, 1),
    make_text(60, 1),
    make_text(60, 2).replace(" ", " $$$ "),
    " ".join(f"жу{n}ра" for n in range(60)),
]


@pytest.fixture
def write(tmp_path):
    def write_table(name, **columns):
        pq.write_table(pa.table(columns), tmp_path / name)
        return str(tmp_path / name)

    return write_table


@pytest.fixture
def docs(write):
    return write(
        "docs",
        doc_id=range(4),
        text=TEXTS,
        lang=["a", "a", None, "b"],
        source=["x", "y", "y", "z"],
    )


@pytest.fixture
def run(spark, tmp_path):
    output_paths = (f"{tmp_path}/output{i}" for i in itertools.count())

    def run_command(name, input_path, *options):
        output_path = next(output_paths)
        assert cli.main([name, input_path, output_path, *options]) == 0
        return output_path

    return run_command


def values(path, column):
    return pq.read_table(path).sort_by("doc_id")[column].to_pylist()


def test_filter_and_mix_commands_select_expected_documents(run, docs, write):
    benchmark_path = write("benchmark", item_id=[1], text=[TEXTS[3]])
    assert values(
        run("filter-quality", docs, "--block", "жу1ра", "жу2ра"), "doc_id"
    ) == [0, 1]
    assert values(run("dedup-documents", docs), "doc_id") == [0, 2, 3]
    assert values(
        run("decontaminate", docs, "--benchmark", benchmark_path), "doc_id"
    ) == [0, 1, 2]
    assert values(
        run("mix", docs, "--weights", "x=1", "z=1", "--max-epochs", "2"), "doc_id"
    ) == [0, 0, 3, 3]


@pytest.mark.parametrize("command", ["dedup-lines", "dedup-passages"])
def test_dedup_commands_remove_duplicate_text(run, docs, command):
    assert values(run(command, docs), "text") == [TEXTS[0], "", *TEXTS[2:]]


def test_saved_models_are_reused_by_later_commands(run, docs, write):
    language_model_path = run("learn-languages", docs)
    assert values(
        run("identify-languages", docs, "--model", language_model_path), "lang_pred"
    ) == ["a", "a", "a", "b"]
    quality_model_path = run(
        "train-quality",
        docs,
        "--labels",
        write("labels", doc_id=[0, 2], quality=[1, 0]),
    )
    assert values(
        run("score-quality", docs, "--model", quality_model_path), "predicted"
    )[:3] == [1, 1, 0]


def test_apply_edits_updates_saved_token_counts(run, docs, write):
    counts_path = run("count-tokens", docs)
    edits_path = write(
        "edits",
        doc_id=[2],
        edit_no=[1],
        start=[0],
        deleted=[len(TEXTS[2])],
        inserted=[TEXTS[0]],
    )
    first, *_, last = values(counts_path, "n_tokens")
    assert values(
        run("apply-edits", counts_path, "--edits", edits_path), "n_tokens"
    ) == [first, first, first, last]


def test_archives_are_indexed(spark, run, tmp_path):
    # Synthetic WARC archive with two records.
    (tmp_path / "crawl.gz").write_bytes(
        gzip.compress(b"WARC/1.1\r\nContent-Length: 1\r\n\r\nx\r\n\r\n" * 2)
    )
    assert (
        read_index(spark, run("normalise-archives", f"{tmp_path}/crawl.gz")).count()
        == 2
    )


def test_invalid_arguments_report_errors_without_overwriting_data(
    spark, docs, write, tmp_path, capsys
):
    error_cases = {
        "already holds data": [docs, docs],
        "Found no input table": [f"{tmp_path}/absent", f"{tmp_path}/new"],
        "text": [write("ids", doc_id=[1]), f"{tmp_path}/new"],
    }
    for message, paths in error_cases.items():
        assert cli.main(["dedup-lines", *paths]) == 1
        assert message in capsys.readouterr().err
    assert values(docs, "text") == TEXTS
