"""Exact token counts with incremental updates, whose cost scales with the edits rather than the document size."""

import base64
import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_sort,
    arrow_udf,
    col,
    collect_set,
    lit,
    make_valid_utf8,
    struct,
    transform,
)

from tillroll.errors import SettingsError
from tillroll.llm.core.documents import sanitized_text, with_struct_fields
from tillroll.llm.core.sequences import iter_text_slices
from tillroll.llm.token_tree import PRE_TOKEN_PATTERN, TokenTree
from tillroll.operators.joins import LookupTable

Ranks = dict[bytes, int]

EDITS_DDL = "array<struct<start: bigint, deleted: bigint, inserted: string>>"

_TREE_FIELDS = {
    "n_tokens": pa.int64(),
    "tree_chars": pa.list_(pa.int32()),
    "tree_tokens": pa.list_(pa.int32()),
}
_TREE_DDL = "n_tokens bigint, tree_chars array<int>, tree_tokens array<int>"
_EDIT_RESULT_FIELDS = {**_TREE_FIELDS, "text": pa.string(), "encoded_chars": pa.int64()}


def read_ranks(
    filename: str = "byte_bpe_50k.tiktoken", folder: str | None = None
) -> Ranks:
    """Load a byte-level BPE vocabulary from a rank file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if folder is None:
        raise SettingsError(
            "Name the folder of the tokenizer files, or set TOKENIZER_DIR."
        )
    lines = Path(folder, filename).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def count_tokens(docs: DataFrame, ranks: Ranks, leaf_chars: int = 128) -> DataFrame:
    """Add ``n_tokens`` and the segment tree (``tree_chars``, ``tree_tokens``) needed for incremental updates.

    Each row is counted independently and in full, regardless of id or length, so duplicate rows get the same
    count. Null and empty texts have zero tokens, and special tokens are encoded as ordinary text. Other columns
    and empty input follow the package conventions.
    """
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)

    @arrow_udf(_TREE_DDL)
    def build_trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_counter = _make_token_counter(broadcast_ranks.value)
        for texts in batches:
            trees = (
                TokenTree(text.as_py(), token_counter, leaf_chars) for text in texts
            )
            yield pa.array(
                [(tree.n_tokens, tree.chars, tree.tokens) for tree in trees],
                pa.struct(_TREE_FIELDS),
            )

    return with_struct_fields(docs, build_trees(sanitized_text()), _TREE_FIELDS)


def apply_edits(
    counted_docs: DataFrame, edits: Column, ranks: Ranks, leaf_chars: int = 128
) -> DataFrame:
    """Apply edits to the output of ``count_tokens``, updating each text, token count and segment tree.

    ``edits`` is an array of ``(start, deleted, inserted)`` per row. Edits apply sequentially, each to the result
    of the previous one. Positions are zero-based character offsets, clamped to the text. A null array, edit or
    ``start`` is a no-op; a null ``deleted`` or ``inserted`` deletes or inserts nothing. A null text is treated as
    empty, and stays null if the result is empty.

    ``encoded_chars`` reports how many characters were re-encoded. The output can be edited again.
    """
    broadcast_ranks = counted_docs.sparkSession.sparkContext.broadcast(ranks)

    def apply_row_edits(row: dict, token_counter: Callable[[str], int]) -> tuple:
        tree = TokenTree(
            row["text"] or "",
            token_counter,
            leaf_chars,
            (row["tree_chars"], row["tree_tokens"]),
        )
        for edit in row["edits"] or ():
            if edit and edit["start"] is not None:
                tree.edit(edit["start"], edit["deleted"] or 0, edit["inserted"] or "")
        text = tree.text if tree.text or row["text"] is not None else None
        return tree.n_tokens, tree.chars, tree.tokens, text, tree.encoded_chars

    @arrow_udf(f"{_TREE_DDL}, text string, encoded_chars bigint")
    def update_trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_counter = _make_token_counter(broadcast_ranks.value)
        for rows in batches:
            chunks = (
                rows[row_slice].to_pylist()
                for row_slice in iter_text_slices(rows.field("text").fill_null(""))
            )
            yield pa.concat_arrays(
                [
                    pa.array(
                        [apply_row_edits(row, token_counter) for row in chunk],
                        pa.struct(_EDIT_RESULT_FIELDS),
                    )
                    for chunk in chunks
                ]
            )

    text = make_valid_utf8("text").alias("text")
    udf_input = struct(
        text, "tree_chars", "tree_tokens", edits.cast(EDITS_DDL).alias("edits")
    )
    return with_struct_fields(
        counted_docs, update_trees(udf_input), _EDIT_RESULT_FIELDS
    )


def apply_edit_log(
    counted_docs: DataFrame, edit_log: DataFrame, ranks: Ranks, leaf_chars: int = 128
) -> DataFrame:
    """Run ``apply_edits`` on an edit log; see ``group_edits_by_document`` for the log's schema.

    Every row is returned, but only documents with edits go through the Python UDF. Duplicate log entries are
    applied once, and entries with a null or unknown ``doc_id`` are ignored. If the log fits within the broadcast
    threshold, the corpus is not shuffled.
    """
    edits_col = f"edits_{uuid.uuid4().hex}"
    edits_by_doc = LookupTable(
        group_edits_by_document(edit_log.filter("doc_id IS NOT NULL")).toDF(
            "doc_id", edits_col
        )
    ).hinted
    unchanged_docs = counted_docs.join(edits_by_doc, "doc_id", "anti").withColumn(
        "encoded_chars", lit(0).cast("bigint")
    )
    edited_docs = apply_edits(
        counted_docs.join(edits_by_doc, "doc_id"), col(edits_col), ranks, leaf_chars
    )
    return unchanged_docs.unionByName(edited_docs.drop(edits_col))


def group_edits_by_document(edit_log: DataFrame) -> DataFrame:
    """Group ``(doc_id, edit_no, start, deleted, inserted)`` rows into an ordered ``edits`` array per ``doc_id``."""
    sorted_edits = array_sort(
        collect_set(struct("edit_no", "start", "deleted", "inserted"))
    )
    return edit_log.groupBy("doc_id").agg(
        transform(sorted_edits, lambda edit: edit.dropFields("edit_no")).alias("edits")
    )


def _make_token_counter(ranks: Ranks) -> Callable[[str], int]:
    encoding = tiktoken.Encoding(
        "corpus", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text))
