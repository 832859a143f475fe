import gzip
import hashlib
import random

import pytest
from pyspark.errors import PythonException

from tests.helpers import assert_same_rows
from tests.llm.texts import run_sql
from tillroll.llm import queries
from tillroll.llm.warc.normalise import normalise_archives
from tillroll.llm.warc.pages import parse_pages, write_pages
from tillroll.llm.warc.records import read_records
from tillroll.sources.tables import create_small_table


def make_warc_record(record_type, block):
    """Build a synthetic WARC record with one folded header line."""
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nNote: one\r\n two\r\ncontent-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def round_trip(spark, rows, base_dir):
    pages_df = create_small_table(
        spark, rows, "page_id bigint, url string, html string"
    )
    write_pages(
        pages_df.selectExpr("*", "1 AS digest", "2 AS size"), f"{base_dir}/written"
    )
    return parse_pages(
        read_records(
            normalise_archives(spark, f"{base_dir}/written", f"{base_dir}/out"),
            f"{base_dir}/out",
        )
    )


def test_archived_pages_match_reference_sql(spark, larger_shop):
    expected = run_sql(queries.load_sql("archived_pages"), larger_shop)
    assert_same_rows(queries.archived_pages(spark, larger_shop), expected)


def test_writes_one_gzip_member_per_record_at_indexed_offset(spark, tmp_path):
    blocks = {
        "warcinfo": b"",
        "resource": random.Random(1).randbytes(5_000_000),
        "metadata": make_warc_record("inner", b"x"),
    }
    records = [make_warc_record(*entry) for entry in blocks.items()]
    source = tmp_path / "crawl 1"
    target = tmp_path / "50% done"
    source.mkdir()
    (source / "whole.warc.gz").write_bytes(
        gzip.compress(b"".join(records[:2])) + gzip.compress(records[2])
    )
    (source / "empty.warc.gz").write_bytes(gzip.compress(b""))

    normalise_archives(spark, str(source), str(target))
    index_df = normalise_archives(spark, str(source), str(target))
    entries = sorted(index_df.collect())
    archive_bytes = (target / entries[0].archive).read_bytes()
    assert [
        gzip.decompress(archive_bytes[entry.offset :][: entry.length])
        for entry in entries
    ] == records
    assert gzip.decompress(archive_bytes) == b"".join(records)

    fetched = read_records(
        index_df.filter("record_type != 'warcinfo'"), str(target)
    ).collect()
    assert {row.block for row in fetched} == {blocks["resource"], blocks["metadata"]}
    assert fetched[0].headers["note"] == "one two"


# Deliberately corrupt archives: a truncated gzip stream, a truncated record, and a non-gzip file.
@pytest.mark.parametrize(
    "damaged",
    [
        gzip.compress(make_warc_record("resource", b"x" * 99))[:-12],
        gzip.compress(make_warc_record("resource", b"x" * 99)[:-9]),
        b"text",
    ],
    ids=["stream", "record", "text"],
)
def test_corrupt_archive_raises_with_filename_and_is_not_published(
    spark, tmp_path, damaged
):
    (tmp_path / "bad.warc.gz").write_bytes(damaged)
    with pytest.raises(PythonException, match="bad.warc.gz"):
        normalise_archives(spark, str(tmp_path / "bad.warc.gz"), str(tmp_path / "out"))
    assert not list(tmp_path.glob("out/*.gz*"))


def test_round_trips_revisit_records_and_edge_case_pages(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    adversarial_html = "\r\n\r\nWARC/1.1\r\n\x00" + "y" * 3_000_000
    cases = [
        (1, "http://example.com/a\r\nWARC-Type: x", large_html, "revisit", 10),
        (10, None, large_html, "response", None),
        (None, "", large_html, "revisit", 10),
        (-2, "u", small_html, "response", None),
        (3, "u", small_html, "response", None),
        (3, "u", small_html, "response", None),
        (4, "u", None, "response", None),
        (5, "u", "", "response", None),
        (6, "u", adversarial_html, "response", None),
    ]
    actual_df = round_trip(spark, [case[:3] for case in cases], tmp_path)
    expected = [
        (
            page_id,
            record_type,
            original_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
        )
        for page_id, _, html, record_type, original_id in cases
        for payload in [(html or "").encode()]
    ]
    assert_same_rows(actual_df.drop("url", "payload"), expected)
    rows_by_id = {row.page_id: row for row in actual_df.collect()}
    assert (rows_by_id[1].url, rows_by_id[1].payload) == (
        "http://example.com/a%0D%0AWARC-Type: x",
        None,
    )
    assert (rows_by_id[10].url, rows_by_id[10].payload) == (None, large_html.encode())


def test_handles_empty_input(spark, tmp_path):
    assert round_trip(spark, [], tmp_path).isEmpty()
