import itertools
import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    documents,
    reference_components,
    jaccard,
    keeps_extra_columns,
    make_text,
    shingle_set,
    add_typos,
)
from tillroll.llm import line_runs, queries
from tillroll.llm.core import minhash, sequences
from tillroll.llm.line_runs import find_near_duplicate_runs
from tillroll.llm.passages import find_repeated_windows
from tillroll.llm.substring_dedup import dedup_substrings, find_paragraph_clusters


def reference_repeated_windows(rows, window_size):
    """Return the ``(doc_id, start)`` occurrences of each repeated word window, earliest first."""
    occurrences_by_window = defaultdict(list)
    for doc_id, text in sorted(rows):
        words = text.encode().split()
        for start in range(len(words) - window_size + 1):
            occurrences_by_window[tuple(words[start : start + window_size])].append(
                (doc_id, start)
            )
    return [
        occurrences
        for occurrences in occurrences_by_window.values()
        if len(occurrences) > 1
    ]


def wrap_with_edits(text, width, edit_positions=(), replacement="changed"):
    """Wrap the text at ``width`` words per line, replacing the words at ``edit_positions``."""
    words = [
        replacement if i in edit_positions else word
        for i, word in enumerate(text.split())
    ]
    return "\n".join(map(" ".join, itertools.batched(words, width)))


def reference_line_runs(rows):
    """Return the document ID, per-word line numbers and ordered shingles of each line run's first occurrence."""
    runs = {}
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        for start, end in itertools.combinations(range(len(lines) + 1), 2):
            numbered_words = [
                (line_no, word)
                for line_no in range(start, end)
                for word in lines[line_no].split()
            ]
            if (
                len(numbered_words) >= 50
                and numbered_words[49][0] >= numbered_words[-50][0]
            ):
                line_numbers, words = zip(*numbered_words)
                shingles = [words[i : i + 5] for i in range(len(words) - 4)]
                runs.setdefault(
                    tuple(lines[start : line_numbers[-1] + 1]),
                    (doc_id, line_numbers, shingles),
                )
    return list(runs.values())


def test_removes_near_duplicates_spanning_short_paragraphs(spark):
    first = make_text(72, 1)
    second = make_text(72, 2)
    third = make_text(72, 3)
    verse = make_text(300, 4)
    notice = make_text(20, 5)

    def make_uneven_lines(edit_positions):
        words = wrap_with_edits(make_text(96, 13), 96, edit_positions).split()
        return "\n".join(
            " ".join(words[start:end])
            for start, end in itertools.pairwise([0, 25, 73, 75, 96])
        )

    cases = [
        (1, wrap_with_edits(first, 24), None),
        (2, f"top\n{wrap_with_edits(first, 24, [36])}\nend", "top\n\nend"),
        (3, wrap_with_edits(first, 72, [30]), ""),
        (4, second, None),
        (5, wrap_with_edits(second.upper(), 36, [40]).replace("\n", "\n\n"), ""),
        (6, f"{make_text(30, 6)}\n{third}", None),
        (
            7,
            f"mine\n{wrap_with_edits(make_text(30, 6), 30, [20])}\n{wrap_with_edits(third, 72, [36])}",
            "mine\n",
        ),
        (8, wrap_with_edits(verse, 3), None),
        (9, wrap_with_edits(verse, 3, range(49, 300, 50)), ""),
        (10, f"{notice}\n{make_text(40, 10)}", None),
        (11, f"{notice}\n{make_text(40, 11)}", None),
        (
            12,
            f"{wrap_with_edits(make_text(72, 12), 24)}\n{wrap_with_edits(make_text(72, 12), 24, [36])}",
            f"{wrap_with_edits(make_text(72, 12), 24)}\n",
        ),
        (13, make_uneven_lines([]), None),
        (14, make_uneven_lines([25, 46]), ""),
        (15, f"{make_text(200, 15)}\nthe {make_text(9, 16)}", None),
        (
            16,
            f"{make_text(200, 15)}\nThe {make_text(9, 17)}",
            f"\nThe {make_text(9, 17)}",
        ),
    ]
    actual = {
        row.doc_id: row
        for row in dedup_substrings(
            documents(spark, [case[:2] for case in cases])
        ).collect()
    }
    expected = {
        doc_id: text if remaining_text is None else remaining_text
        for doc_id, text, remaining_text in cases
    }
    assert {doc_id: row.text for doc_id, row in actual.items()} == expected
    assert (
        actual[1].repeated_spans == [(0, len(first))]
        and actual[10].repeated_spans == []
    )


def test_near_duplicate_runs_match_brute_force(spark, tiny_tasks):
    rng = random.Random(5)
    rows = []
    shared_lines = defaultdict(set)
    for doc_id in range(30):
        edit_positions = rng.sample(range(84), rng.randint(0, 2))
        text = wrap_with_edits(
            make_text(84, rng.randrange(2)),
            rng.choice([4, 14, 28, 84]),
            edit_positions,
            f"edit{doc_id}",
        )
        rows.append((doc_id, f"{make_text(3, 100 + doc_id)}\n{text}"))
    for (doc, lines, shingles), (
        other_doc,
        other_lines,
        other_shingles,
    ) in itertools.permutations(reference_line_runs(rows), 2):
        if (doc != other_doc or not set(lines) & set(other_lines)) and jaccard(
            set(shingles), set(other_shingles)
        ) >= 0.8:
            shared_windows = [
                lines[i : i + 5]
                for i, shingle in enumerate(shingles)
                if shingle in other_shingles
            ]
            covered_lines = {
                line
                for window in shared_windows
                for line in window
                if 2 * window.count(line) >= min(5, lines.count(line))
            }
            shared_lines[
                doc, lines, (other_doc, other_lines) < (doc, lines)
            ] |= covered_lines
    expected = sorted(
        (doc, min(lines), max(lines), is_later)
        for (doc, _, is_later), lines in shared_lines.items()
    )
    actual = (
        find_near_duplicate_runs(documents(spark, rows), 50, 5, 0.8, 0.999)
        .drop("version")
        .collect()
    )
    assert sorted(row for row in actual if row.is_removed) == [
        span for span in expected if span[3]
    ]
    flagged_lines = {
        (row.doc, line) for row in actual for line in range(row.place, row.last + 1)
    }
    assert flagged_lines == {
        (doc, line)
        for doc, first_line, last_line, _ in expected
        for line in range(first_line, last_line + 1)
    }


@pytest.mark.parametrize("shape", ["refrain", "long line among short ones"])
def test_run_banding_has_bounded_peak_memory(shape):
    # Both texts are synthetic.
    texts = {
        "refrain": "buy it now\n" * 300,
        "long line among short ones": "\n".join(
            [*make_text(40, 1).split(), make_text(5000, 2), *make_text(40, 3).split()]
        ),
    }
    banding = minhash.tune_bands(0.8, 0.999)
    tracemalloc.start()
    try:
        run_count = sum(
            len(batch.keys)
            for batch in line_runs._iter_run_batches(
                pa.array([texts[shape]]), 50, 5, banding
            )
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert run_count > 1500 and peak_bytes < 32 * 2**20


@pytest.mark.parametrize("min_words", [3, 50])
def test_overlapping_run_band_keys_match_independent_hashing(min_words):
    texts = [
        wrap_with_edits(make_text(400, 1), 2),
        "",
        "la la\n" * 60,
        f"{make_text(900, 2)}\n\n{wrap_with_edits(make_text(200, 3), 17)}",
    ]
    banding = minhash.tune_bands(0.8, 0.999)
    batches = list(line_runs._iter_run_batches(pa.array(texts), min_words, 5, banding))
    spans = [
        span for batch in batches for span in zip(batch.rows, batch.places, batch.lasts)
    ]
    run_texts = pa.array(
        [
            " ".join(texts[row].lower().split("\n")[first_line : last_line + 1])
            for row, first_line, last_line in spans
        ]
    )
    expected = minhash.compute_band_keys(
        sequences.hash_ngrams(sequences.words(run_texts), 5, keep_short=True), banding
    )
    assert np.array_equal(
        np.vstack([batch.keys for batch in batches]), expected.view(np.int64)
    )


def test_paragraph_clusters_match_brute_force(spark, tiny_tasks):
    rng = random.Random(2)
    texts = [
        add_typos(make_text(120, rng.randrange(3)), rng.randint(0, 4), seed)
        for seed in range(45)
    ]
    roots = reference_components(
        [shingle_set(text.split(), 5) for text in texts],
        lambda a, b: jaccard(a, b) >= 0.8,
    )
    clusters_df = find_paragraph_clusters(
        documents(
            spark, [(doc_id, f"Title\n{text}") for doc_id, text in enumerate(texts)]
        )
    )
    expected = [
        (doc_id, 1, root, root != doc_id)
        for doc_id, root in enumerate(roots)
        if roots.count(root) > 1
    ]
    assert (
        sorted(clusters_df.select("doc", "place", "keeper.doc", "is_removed").collect())
        == expected
    )


@pytest.mark.parametrize("size", [1, 7, 12])
def test_repeated_windows_match_brute_force(spark, tiny_tasks, size):
    rng = random.Random(size)
    rows = [
        (doc_id, " ".join(rng.choices("abc", [6, 2, 1], k=rng.randrange(60))))
        for doc_id in range(60)
    ]
    actual = find_repeated_windows(documents(spark, rows), size).collect()
    expected = reference_repeated_windows(rows, size)
    assert {(row.doc, start) for row in actual for start in row.twice} == {
        location for occurrences in expected for location in occurrences
    }
    assert {(row.doc, start) for row in actual for start in row.before} == {
        location for occurrences in expected for location in occurrences[1:]
    }


def test_deduplicated_sample_has_no_long_repeats(spark, sample_shop):
    before = spark.read.parquet(f"{sample_shop}/documents.parquet")[
        "doc_id", "text"
    ].collect()
    after = queries.repeated_passages(spark, sample_shop).collect()
    ids_with_repeats = {
        doc_id
        for occurrences in reference_repeated_windows(before, 50)
        for doc_id, _ in occurrences
    }
    assert ids_with_repeats and ids_with_repeats <= {
        row.doc_id for row in after if row.has_repeat
    }
    assert not reference_repeated_windows([(row.doc_id, row.text) for row in after], 50)
    assert all(
        len(dict(before)[row.doc_id]) == len(row.text) + row.removed_chars
        for row in after
    )


def test_removes_duplicate_passages_and_handles_edge_cases(spark):
    passage = make_text(51, 1)
    short_text = make_text(49, 2)
    paragraph = make_text(95, 3)
    long_text = make_text(60_000, 4)
    reworded = " ".join(
        "changed" if i == 47 else word for i, word in enumerate(paragraph.split())
    )
    cases = [
        (1, f"É {passage} one {short_text} 1", None),
        (
            2,
            f"日本 {passage} two {short_text} {make_text(40, 5)}",
            f"日本  two {short_text} {make_text(40, 5)}",
        ),
        (3, "3 " + passage.replace(" ", "\n", 30), "3 "),
        (4, paragraph, None),
        (5, f"top\n{reworded}\nend", "top\n\nend"),
        (6, long_text, None),
        (7, f"{long_text} tail", ""),
        (8, f"{make_text(60, 8)} and {make_text(60, 8)}", f"{make_text(60, 8)} and "),
        (9, make_text(70, 9), None),
        (9, make_text(70, 9), None),
        (10, "", None),
        (11, None, None),
        (None, f"no id\n{passage}", "no id\n"),
    ]
    actual = dedup_substrings(documents(spark, [case[:2] for case in cases])).collect()
    expected = [
        (doc_id, text if remaining_text is None else remaining_text)
        for doc_id, text, remaining_text in cases
    ]
    assert sorted(((row.doc_id, row.text) for row in actual), key=repr) == sorted(
        expected, key=repr
    )
    spans = {row.doc_id: (row.repeated_spans, row.removed_spans) for row in actual}
    assert spans[1] == ([(2, 2 + len(passage))], []) and spans[9] == spans[11] == (
        [],
        [],
    )
    assert all(map(keeps_extra_columns, actual))


def test_handles_empty_input(spark):
    assert dedup_substrings(documents(spark, [])).isEmpty()
