"""Clean raw invoice lines into valid purchases by known customers.

Every step is a filter or a projection, so the chain runs in the scan stage, in batch or streaming mode.
Duplicate lines are kept, text is never trimmed or case-folded, and credit notes are dropped, not netted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StringType

from tillroll.functions import parsing
from tillroll.sources.schemas import require_columns

# Lines with a null invoice number are kept and all share this placeholder.
MISSING_INVOICE_PLACEHOLDER = "nan"

_CREDIT_NOTE_PREFIX = "C"
REQUIRED_COLUMNS = ("invoice", "quantity", "invoice_date", "price", "customer_id")


def clean_lines(raw_lines: DataFrame) -> DataFrame:
    """Apply all cleaning steps. Other columns pass through unchanged."""
    require_columns(raw_lines, REQUIRED_COLUMNS, "the raw invoice lines")
    return (
        raw_lines.transform(parse_dates)
        .transform(drop_anonymous)
        .transform(cast_customer_id)
        .transform(drop_cancellations)
        .transform(keep_positive)
        .transform(add_line_total)
    )


def clean_messages(messages: DataFrame) -> DataFrame:
    """Clean the invoice lines of a feed and deduplicate redelivered messages by ``message_id``."""
    return clean_lines(messages).dropDuplicates(["message_id"])


def parse_dates(
    lines: DataFrame, date_format: str = parsing.TIMESTAMP_FORMAT
) -> DataFrame:
    """Convert ``invoice_date`` to ``timestamp_ntz``. Lines with an invalid date are kept with a null date."""
    require_columns(lines, ["invoice_date"], "the raw invoice lines")
    invoice_date = col("invoice_date")
    if isinstance(lines.schema["invoice_date"].dataType, StringType):
        return lines.withColumn(
            "invoice_date", parsing.parse_timestamp(invoice_date, date_format)
        )
    return lines.withColumn("invoice_date", invoice_date.cast("timestamp_ntz"))


def drop_anonymous(lines: DataFrame) -> DataFrame:
    """Drop lines without a valid customer id."""
    return lines.filter(_has_customer())


def cast_customer_id(lines: DataFrame) -> DataFrame:
    """Truncate customer ids, which arrive as ``12346.0``, to integers."""
    return lines.withColumn("customer_id", parsing.to_customer_id(col("customer_id")))


def drop_cancellations(lines: DataFrame) -> DataFrame:
    """Drop credit notes. The original sales that they cancel are kept."""
    filled_lines = lines.withColumn(
        "invoice", coalesce(_invoice_text(), lit(MISSING_INVOICE_PLACEHOLDER))
    )
    return filled_lines.filter(~_is_credit_note())


def keep_positive(lines: DataFrame) -> DataFrame:
    """Keep lines whose quantity and price are both above zero."""
    return lines.filter(_has_positive_quantity_and_price())


def add_line_total(lines: DataFrame) -> DataFrame:
    """Cast ``price`` to an exact decimal and add ``total_price``."""
    quantity = col("quantity").cast("bigint")
    price = col("price")
    return lines.withColumns(
        {
            "price": parsing.to_money(price),
            "total_price": parsing.line_total(quantity, price),
        }
    )


def rejection_reason() -> Column:
    """Return the first cleaning rule that a raw line fails, or null if the line is valid."""
    return (
        when(~_has_customer().eqNullSafe(True), "anonymous")
        .when(_is_credit_note(), "cancelled")
        .when(~_has_positive_quantity_and_price().eqNullSafe(True), "not_positive")
    )


def get_rejected_lines(raw_lines: DataFrame) -> DataFrame:
    """Return the raw lines that cleaning rejects, unchanged except for an added ``reason`` column."""
    return raw_lines.withColumn("reason", rejection_reason()).filter(
        col("reason").isNotNull()
    )


def get_return_lines(raw_lines: DataFrame) -> DataFrame:
    """Return the credit-note lines of known customers, with the refund amount as ``total_price``."""
    is_priced = col("quantity").isNotNull() & parsing.is_positive_price(col("price"))
    return_lines = raw_lines.filter(_has_customer() & _is_credit_note() & is_priced)
    return add_line_total(cast_customer_id(return_lines)).withColumn(
        "total_price", F.abs("total_price")
    )


def _has_customer() -> Column:
    return parsing.is_valid_customer_id(col("customer_id"))


def _invoice_text() -> Column:
    return col("invoice").cast("string")


def _is_credit_note() -> Column:
    return _invoice_text().startswith(_CREDIT_NOTE_PREFIX)


def _has_positive_quantity_and_price() -> Column:
    return (col("quantity") > 0) & parsing.is_positive_price(col("price"))
