"""Small retail datasets for the tests. All rows are synthetic, and the invalid ones are intentional."""

import math
from datetime import datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.queries import statements
from tillroll.sources import schemas
from tillroll.sources.csv_records import HEADER

TABLE_SCHEMAS = {
    "invoice_lines": schemas.RAW_LINES_SCHEMA,
    "line_feed": schemas.LINE_FEED_SCHEMA,
    "export_records": schemas.EXPORT_RECORDS_SCHEMA,
    "lookup_requests": schemas.LOOKUP_REQUESTS_SCHEMA,
    "campaign_contacts": schemas.CAMPAIGN_CONTACTS_SCHEMA,
    "segment_catalog": schemas.SEGMENT_CATALOG_SCHEMA,
}


def make_invoice_line(
    customer=1,
    invoice="100",
    date="2024-06-01 10:00:00",
    quantity=1,
    price=2.5,
    code="A1",
    text="MUG",
    country="Norland",
):
    """Build a raw invoice line tuple."""
    customer_id = None if customer is None else float(customer)
    return invoice, code, text, quantity, date, price, customer_id, country


def make_feed_message(message_id, sent_at, **fields):
    """Build a ``line_feed`` message tuple."""
    return (message_id, datetime.fromisoformat(sent_at), *make_invoice_line(**fields))


def write_rows(path, rows, schema):
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_dataset(folder, **rows):
    """Write all six tables as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(folder / f"{name}.parquet", rows.get(name, ()), schema)
    return str(folder)


def run_reference_query(name, folder):
    """Run a query's reference SQL in DuckDB and return the result as an Arrow table."""
    return run_sql(statements.load_statement(name), folder)


def run_sql(sql, folder):
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(sql))


def _make_repeat_customer_lines():
    """Build invoice lines for 40 customers with many ties in order count and spend."""
    latest = datetime(2024, 12, 20, 9)
    return [
        make_invoice_line(
            customer,
            f"{customer}-{order}",
            str(
                latest
                - timedelta(days=11 * (customer * 7 % 40) + 45 * order, hours=customer)
            ),
            quantity=1 + customer % 3,
            price=1.25 * (1 + customer % 5),
            code=f"P{(customer + order) % 14}",
            country="Norland" if customer % 4 else "Sudland",
        )
        for customer in range(10, 50)
        for order in range(1 + customer % 4)
    ]


EDGE_CASE_LINES = [
    *_make_repeat_customer_lines(),
    # Skewed key: a reseller with a third of all lines.
    *[
        make_invoice_line(
            1, f"9{i % 30}", f"2024-12-{1 + i % 30:02} 12:00:00", code=f"P{i % 14}"
        )
        for i in range(90)
    ],
    # Two customers who share an invoice and whose spend is equal only in decimal arithmetic.
    *[
        make_invoice_line(2, price=0.1),
        make_invoice_line(2, price=0.2),
        make_invoice_line(3, price=0.3),
    ],
    # A customer without any valid date.
    *[
        make_invoice_line(4, None, date)
        for date in (
            None,
            "junk",
            "2023-02-29 10:15:00",
            "2024-05-06",
            " 2024-09-02 16:45:00",
        )
    ],
    # Invoice numbers that look cancelled or missing but are retained, timestamped in a daylight-saving gap.
    *[
        make_invoice_line(5.75, invoice, "2024-03-31 01:30:00", country=None)
        for invoice in ("c12", " C12", "", "nan", None)
    ],
    # Unusual IDs, strings and amounts that all pass cleaning.
    *[
        make_invoice_line(2**40, text=text, code=None)
        for text in (
            '9" PAN, "RED"',
            "a\\",
            "two\r\nlines",
            "\rx",
            " pad\t",
            "NA",
            "",
            None,
        )
    ],
    *[
        make_invoice_line(-6.5, country=country)
        for country in ("é", "e\u0301", "", "norland ")
    ],
    make_invoice_line(7, quantity=10**12, price=9.99995),
    make_invoice_line(8, price=0.00004),
    # Lines that cleaning removes.
    *[make_invoice_line(customer) for customer in (None, math.nan, math.inf, 2.0**63)],
    *[
        make_invoice_line(price=price)
        for price in (None, math.nan, math.inf, 0.0, -1.0, 1e14)
    ],
    *[make_invoice_line(quantity=quantity) for quantity in (None, 0, -3)],
    *[
        make_invoice_line(customer, "C77", quantity=quantity, price=40.0)
        for customer, quantity in ((11, -2), (15, 1), (9, -1), (12, None))
    ],
    (None,) * 8,
]

EDGE_CASE_FEED = [
    *[
        make_feed_message(
            message_id,
            f"2025-01-{1 + message_id % 9:02} 12:{message_id:02}:00",
            customer=message_id,
            invoice=f"N{message_id % 25}",
            date=f"2025-01-{1 + message_id % 4:02} 12:20:00",
        )
        for message_id in (*range(8, 56), 11, 11, 23)
    ],
    make_feed_message(
        60,
        "2025-01-20 08:00:00.250",
        customer=1,
        invoice="91",
        date="2024-12-02 12:00:00",
    ),
    make_feed_message(
        61,
        "2025-01-20 08:00:00.250",
        customer=1,
        invoice="91",
        date="2024-12-02 12:00:00",
    ),
    make_feed_message(
        62,
        "2025-03-30 01:30:00",
        customer=2,
        invoice=None,
        date="2025-03-30 01:15:00",
        country=None,
    ),
    make_feed_message(63, "2025-02-01 00:00:00", customer=70, date="soon"),
    make_feed_message(64, "2025-02-01 00:00:00", customer=None),
    make_feed_message(65, "2025-02-01 00:00:00", invoice="C1"),
    *[make_feed_message(66, "2025-02-01 00:59:59", price=math.nan)] * 2,
]

EDGE_CASE_RECORDS = [
    HEADER,
    "1,A1,MUG,2,2024-01-01 10:00:00,2.50,17.0,Norland",
    "1,A1,MUG,2,2024-01-01 10:00:00,2.50,17.0,Norland",
    '"2","","9"" PAN, RED","-3",junk,"NaN",NaN, NA ',
    '3,A\\,"""",,,,,',
    "",
    HEADER,
    # All remaining records are malformed.
    "4,A1,MUG,2,2024-01-01 10:00:00,2.50,17.0",
    "5,A1,MUG,2,2024-01-01 10:00:00,2.50,17.0,Norland,",
    '6,A1,9" PAN,2,2024-01-01 10:00:00,2.50,17.0,Norland',
    '7,A1,"MUG" ,2,2024-01-01 10:00:00,2.50,17.0,Norland',
    *[
        f"8,A1,MUG,{quantity},,2.50,17,Norland"
        for quantity in ("12 pcs", "+2", "2.0", "1" * 19, "NaN", "２")
    ],
    *[
        f"9,A1,MUG,2,,{price},17,Norland"
        for price in ('"3,45"', "1e3", ".5", "5.", " 5", "nan")
    ],
]

RAW_CUSTOMER_IDS = [
    *(
        None,
        "",
        "  ",
        "1",
        "1",
        " 011.9\t",
        "+12",
        "130e-1",
        "4.",
        "-6",
        ".5",
        "999",
        "1099511627776",
    ),
    *(
        "nan",
        "inf",
        "1,200",
        "12d",
        "1e400",
        "9223372036854775808",
        "1 2",
        ".",
        "e5",
        "１２",
        "1;" * 3000,
    ),
]

EDGE_CASE_TABLES = {
    "invoice_lines": EDGE_CASE_LINES,
    "line_feed": EDGE_CASE_FEED,
    "export_records": [
        (i, "mirror", "a.csv", i + 1, text) for i, text in enumerate(EDGE_CASE_RECORDS)
    ],
    "lookup_requests": [
        (i, datetime(2025, 1, 1), raw_id) for i, raw_id in enumerate(RAW_CUSTOMER_IDS)
    ],
    "campaign_contacts": [
        *[
            (
                i,
                "spring",
                float(i),
                ("treatment", "control")[i % 2],
                datetime(2025, 1, 2, 12, 20),
            )
            for i in range(5, 58)
        ],
        (60, "spring", 10.0, "control", datetime(2025, 1, 2, 12, 20)),
        (61, "spring", 11.5, "treatment", datetime(2025, 1, 1)),
        (62, "spring", 12.0, "Treatment", datetime(2025, 1, 1)),
        (63, "autumn", 12.0, "control", datetime(2024, 12, 2, 12, 20)),
        (64, "autumn", None, "control", datetime(2025, 1, 1)),
        (65, "autumn", 13.0, None, datetime(2025, 1, 1)),
    ],
    "segment_catalog": [
        ("Champions", "The best.", 'Say "thanks", twice.', "#111111", "🥇"),
        ("Can't Lose", "Once the best.", "Phone.", "#222222", "📞"),
        ("lost", "Not a segment: the case differs.", "Nothing.", "#333333", "🍂"),
    ],
}
