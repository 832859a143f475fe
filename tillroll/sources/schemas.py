"""Explicit schemas. Schema inference would cost an extra scan and parse codes such as ``rfm_score`` as numbers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillroll.errors import MissingColumnsError

RFM_METRICS = ("recency", "frequency", "monetary")
LOG_FEATURES = ("recency_log", "frequency_log", "monetary_log")

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampNTZType()
_PRICE = DecimalType(18, 4)
_AMOUNT = DecimalType(38, 4)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_LINES_SCHEMA = _build_schema(
    invoice=_TEXT,
    stock_code=_TEXT,
    description=_TEXT,
    quantity=_LONG,
    invoice_date=_TEXT,
    price=_DOUBLE,
    customer_id=_DOUBLE,
    country=_TEXT,
)

CLEAN_LINES_SCHEMA = _build_schema(
    invoice=_TEXT,
    stock_code=_TEXT,
    description=_TEXT,
    quantity=_LONG,
    invoice_date=_TIME,
    price=_PRICE,
    customer_id=_LONG,
    country=_TEXT,
    total_price=_AMOUNT,
)

CUSTOMERS_SCHEMA = _build_schema(
    customer_id=_LONG,
    recency=_LONG,
    frequency=_LONG,
    monetary=_AMOUNT,
    r_score=_INT,
    f_score=_INT,
    m_score=_INT,
    rfm_score=_TEXT,
    fm_score=_INT,
    segment=_TEXT,
    recency_log=_DOUBLE,
    frequency_log=_DOUBLE,
    monetary_log=_DOUBLE,
)

LINE_FEED_SCHEMA = StructType(
    [*_build_schema(message_id=_LONG, sent_at=_TIME), *RAW_LINES_SCHEMA]
)
EXPORT_RECORDS_SCHEMA = _build_schema(
    record_id=_LONG, origin=_TEXT, file_name=_TEXT, line_no=_INT, line_text=_TEXT
)
LOOKUP_REQUESTS_SCHEMA = _build_schema(
    request_id=_LONG, requested_at=_TIME, typed_id=_TEXT
)
CAMPAIGN_CONTACTS_SCHEMA = _build_schema(
    contact_id=_LONG, campaign=_TEXT, customer_id=_DOUBLE, arm=_TEXT, enrolled_at=_TIME
)
SEGMENT_CATALOG_SCHEMA = _build_schema(
    segment=_TEXT, description=_TEXT, recommendation=_TEXT, color=_TEXT, icon=_TEXT
)


def require_columns(
    df: DataFrame, required_columns: Iterable[str], description: str
) -> None:
    """Fail fast with a ``MissingColumnsError`` that lists any required columns missing from ``df``."""
    missing_columns = [name for name in required_columns if name not in df.columns]
    if missing_columns:
        raise MissingColumnsError(
            f"Columns missing from {description}: {', '.join(missing_columns)}. Found: {', '.join(df.columns)}."
        )
