"""Synthetic text generators and reference implementations for testing the operators."""

import itertools
import random

import duckdb

from tillroll.sources.tables import create_small_table

_SYLLABLES = "ka lo mi ter van su pel dor shi an ek ul bra no ti gu fa ze".split()

# Column names that the operators use internally, plus one containing a dot.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "version",
    "result",
    "place",
    "node",
    "words",
    "lines",
    "removed",
    "copies",
    "a.b",
)


def make_text(num_words, seed):
    """Generate random text that shares no long substring with text from another seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def add_typos(text, num_typos, seed):
    rng, chars = random.Random(seed), list(text)
    for position in rng.sample(
        [i for i, char in enumerate(text) if char.isalpha()], num_typos
    ):
        chars[position] = rng.choice("qxyw")
    return "".join(chars)


def documents(spark, rows, extra_schema=""):
    """Create a two-partition ``(doc_id, text, ...)`` DataFrame with ``CONFLICTING_COLUMNS`` appended."""
    df = create_small_table(
        spark, rows, f"doc_id bigint, text string{extra_schema}"
    ).repartition(2)
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def keeps_extra_columns(row):
    return all(row[name] == name for name in CONFLICTING_COLUMNS)


def reference_components(items, is_similar):
    """Label each item with the lowest index in its connected component, using ``is_similar`` to define edges."""
    roots = list(range(len(items)))
    for left, right in itertools.combinations(range(len(items)), 2):
        if roots[left] != roots[right] and is_similar(items[left], items[right]):
            min_root, max_root = sorted((roots[left], roots[right]))
            roots = [min_root if root == max_root else root for root in roots]
    return roots


def shingle_set(sequence, size):
    return {
        tuple(sequence[start : start + size])
        for start in range(max(1, len(sequence) - size + 1))
    }


def jaccard(left, right):
    return len(left & right) / len(left | right)


def run_sql(statement, data_dir):
    connection = duckdb.connect()
    for table in ("documents", "pages", "benchmark"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.sql(statement).fetchall()
