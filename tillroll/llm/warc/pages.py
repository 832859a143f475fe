"""Convert web pages to and from WARC response and revisit records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    decode,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    replace,
    sha1,
    substring_index,
    when,
)

from tillroll.llm.core.stages import shuffle_cleanup_enabled, settle
from tillroll.llm.warc.streams import RECORD_END

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_BLANK_LINE = RECORD_END.decode()


def write_pages(
    pages: DataFrame,
    folder: str,
    revisit_bytes: int = 1000,
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one WARC record per ``(page_id, url, html)`` row to a new folder, as whole-file gzip archives.

    The archives use Spark's text writer, so they are committed like any other table; run ``normalise_archives``
    to make them splittable. Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the
    highest id becomes the response, and the others become revisit records that refer to it and have no payload.
    Every record's ``WARC-Date`` is ``date``.

    Null HTML becomes an empty payload, and long HTML is never truncated. A null or empty URL is omitted, and
    line breaks in a URL are percent-encoded. A page with a null id becomes a revisit of a duplicate that has an
    id, if one exists. Duplicate rows produce duplicate records. Other columns are ignored, and empty input
    produces an empty archive.
    """
    html = coalesce("html", lit(""))
    payloads = pages.select(
        "page_id",
        "url",
        html.alias("html"),
        sha1(html).alias("digest"),
        octet_length(html).alias("size"),
    )
    by_digest = payloads.filter(col("size") >= revisit_bytes).groupBy("digest")
    duplicates = by_digest.agg(
        F.max("page_id").alias("original"), count("*").alias("copies")
    ).filter("copies > 1")
    records = payloads.join(settle(duplicates), "digest", "left").withColumn(
        "date", lit(date)
    )
    with shuffle_cleanup_enabled(pages.sparkSession):
        writer = records.select(_format_record()).write.option(
            "zlib.compress.level", "BEST_SPEED"
        )
        writer.text(folder, compression="gzip", lineSep=_BLANK_LINE)


def parse_pages(records: DataFrame) -> DataFrame:
    """Parse the response and revisit records from ``read_records`` into pages.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload``, ``payload_bytes`` and
    ``payload_digest``. For a response, the size and SHA-1 are computed from the stored payload. A revisit has no
    payload, so it reports the original's size and digest from its headers. Ids are null for third-party archives.
    """
    headers = col("headers")
    http_header_bytes = length(
        substring_index(decode("block", "ISO-8859-1"), _BLANK_LINE, 1)
    )
    http_messages = records.filter(
        headers["warc-type"].isin("response", "revisit")
    ).select(
        headers,
        col("block").substr(lit(1), http_header_bytes).cast("string").alias("head"),
        col("block")
        .substr(http_header_bytes + len(_BLANK_LINE) + 1, length("block"))
        .alias("body"),
    )
    is_response = headers["warc-type"] == "response"
    declared_bytes = regexp_extract(
        "head", r"(?i)\ncontent-length:\s*(\d+)", 1
    ).try_cast("bigint")
    declared_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    return http_messages.select(
        _parse_page_id(headers["warc-record-id"]).alias("page_id"),
        headers["warc-target-uri"].alias("url"),
        headers["warc-type"].alias("record_type"),
        _parse_page_id(headers["warc-refers-to"]).alias("refers_to"),
        when(is_response, col("body")).alias("payload"),
        when(is_response, length("body"))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        when(is_response, sha1("body"))
        .otherwise(declared_digest)
        .alias("payload_digest"),
    )


def _format_record() -> Column:
    """Serialise a page as a WARC record, without the trailing record terminator."""
    original_id = col("original")
    is_revisit = original_id.isNotNull() & ~original_id.eqNullSafe(col("page_id"))
    http_header = concat(
        lit(_HTTP_HEADER), col("size").cast("string"), lit(_BLANK_LINE)
    )
    payload = when(is_revisit, "").otherwise(col("html"))
    escaped_url = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _format_record_id(col("page_id")),
        "WARC-Date": col("date"),
        "WARC-Target-URI": nullif(escaped_url, lit("")),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _format_record_id(original_id)),
        "Content-Type": lit("application/http;msgtype=response"),
        "Content-Length": (octet_length(http_header) + octet_length(payload)).cast(
            "string"
        ),
    }
    header_lines = (concat(lit(f"{name}: "), value) for name, value in fields.items())
    return concat(
        concat_ws("\r\n", lit("WARC/1.1"), *header_lines),
        lit(_BLANK_LINE),
        http_header,
        payload,
    )


def _format_record_id(page_id: Column) -> Column:
    page_id_str = coalesce(page_id.cast("string"), lit("none"))
    return concat(lit("<urn:page:"), page_id_str, lit(":"), "digest", lit(">"))


def _parse_page_id(record_id: Column) -> Column:
    return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("bigint")
