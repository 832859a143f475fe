"""Test reading CSV files by column name. All input files, including malformed ones, are synthetic."""

import gzip

import pytest

from tests.helpers import assert_same_rows
from tillroll.errors import MissingColumnsError, MissingInputError, UnreadableInputError
from tillroll.plans import cleaning
from tillroll.sources.csv_records import HEADER

REORDERED_HEADER = "Country,Customer ID,Price,Channel,InvoiceDate,Quantity,Description,StockCode,Invoice"


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    standard_csv = (
        f'{HEADER}\n1,A,"two\r\n""lines""",2,soon,2.5,17.0, NA \n,,,,,NaN,,\n'
    )
    (tmp_path / "a [1].csv").write_bytes(standard_csv.encode())
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(f"{REORDERED_HEADER}\nnull,18,1e300,web,,-3,a\\,B,nan\n".encode())
    )
    (tmp_path / "more").mkdir()
    (tmp_path / "more" / "c.csv").write_bytes(
        f'\ufeff{REORDERED_HEADER}\r\nX,19,1,web,,1,"a\r\nb\nc",C,3\r\n'.encode()
    )
    assert_same_rows(
        cleaning.load_raw_lines(spark, str(tmp_path)),
        [
            ("1", "A", 'two\r\n"lines"', 2, "soon", 2.5, 17.0, " NA "),
            (None,) * 8,
            ("nan", "B", "a\\", -3, None, 1e300, 18.0, "null"),
            ("3", "C", "a\r\nb\nc", 1, None, 1.0, 19.0, "X"),
        ],
    )


@pytest.mark.parametrize(
    ("name", "content", "error"),
    [
        ("short.csv", b"Invoice,Price\n1,2\n", MissingColumnsError),
        ("twice.csv", HEADER.encode() + b",Price\n", MissingColumnsError),
        ("binary.csv", b"\xff\xfe\x00", UnreadableInputError),
        ("plain.csv.gz", HEADER.encode(), UnreadableInputError),
    ],
)
def test_invalid_file_fails_fast_with_filename_in_error(
    spark, tmp_path, name, content, error
):
    with pytest.raises(MissingInputError):
        cleaning.load_raw_lines(spark, str(tmp_path))
    (tmp_path / "good.csv").write_text(f"{HEADER}\n")
    (tmp_path / name).write_bytes(content)
    with pytest.raises(error, match=name):
        cleaning.load_raw_lines(spark, str(tmp_path))
