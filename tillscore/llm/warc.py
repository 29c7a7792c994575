"""Deduplicated web archives that store each payload once and write duplicates as revisit records.

Only headers are shuffled by payload digest, and they are partially aggregated to one original per
digest before the shuffle, so even a payload that makes up a third of the crawl causes no skew.
Payloads are shuffled at most once, by row key, before writing; revisits are written from their
headers alone.

A *capture* is a row of `page_id`, `url`, `captured_at` (a WARC date), `http_headers` and `payload`.
"""

from __future__ import annotations

import string
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    sha1,
    struct,
    substring_index,
    translate,
    upper,
    when,
)

from tillscore.llm.columns import column, join_rows_by_key, row_key, text_or_empty
from tillscore.llm.warc_files import read_records, serialize_record, write_records
from tillscore.operators.joins import skew_safe_join
from tillscore.storage.workspace import materialise

# The WARC 1.1 profile URI for a revisit with an identical payload digest.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CAPTURE_COLUMNS = ["page_id", "url", "captured_at", "http_headers", "payload"]


def build_page_captures(
    pages_df: DataFrame,
    captured_at: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Build one capture per page, timestamped `captured_at` (default: now).

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Ids must be integers or
    null. Other columns are ignored.
    """
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    payload = text_or_empty(html_col).cast("binary")
    http_headers = concat(
        lit(
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
        ),
        octet_length(payload).cast("string"),
        lit("\r\n\r\n"),
    )
    warc_date = lit(capture_time.strftime("%Y-%m-%dT%H:%M:%SZ"))
    metadata_cols = [
        column(id_col).cast("long"),
        column(url_col),
        warc_date,
        http_headers.cast("binary"),
    ]
    return pages_df.select(*metadata_cols, payload).toDF(*_CAPTURE_COLUMNS)


def write_archives(
    captures_df: DataFrame,
    folder: str,
    min_bytes: int = 0,
    records_per_archive: int = 5000,
) -> None:
    """Write one record per capture, with new WARC headers, to .warc.gz files in a new directory.

    Payloads of at least `min_bytes` are deduplicated: the capture with the smallest id is written
    as a response and the rest as revisits. Smaller payloads are always written as responses. Null
    ids sort last, and a row hash breaks ties between equal ids. Duplicate rows each get their own
    record. A null URL is written as about:blank, and whitespace in URLs is percent-encoded. Empty
    input produces a directory with no records.
    """
    captures_df = captures_df.select(*_CAPTURE_COLUMNS)
    headers_df = materialise(_generate_headers(captures_df), "headers")
    sort_key = struct(
        col("key.id").isNull(), "key", "record_id", "target", "captured_at"
    )
    originals_df = (
        headers_df.filter(col("payload_bytes") >= min_bytes)
        .groupBy("digest")
        .agg(F.min(sort_key).alias("original"))
    )
    revisit_target = when(
        col("original.record_id") != col("record_id"), col("original")
    )
    plan_df = skew_safe_join(headers_df, originals_df, ["digest"]).withColumn(
        "original", revisit_target
    )
    is_revisit = col("original").isNotNull()
    responses_df = join_rows_by_key(
        captures_df, "page_id", plan_df.filter(~is_revisit).drop(*_CAPTURE_COLUMNS)
    )
    revisits_df = plan_df.filter(is_revisit).withColumn("payload", lit(b""))
    records_df = responses_df.select(_build_capture_record()).union(
        revisits_df.select(_build_capture_record())
    )
    write_records(records_df, folder, records_per_archive)


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Index the response and revisit records from `read_records`, omitting their payloads.

    Each row has `page_id`, `url`, `record_type`, and the `payload_bytes` and `payload_digest` of
    the full payload; a response's digest is computed from its bytes. For a revisit, `refers_to` is
    the page id of the referenced response, falling back to the first response with the same digest.
    If neither exists, `resolved` is false and `payload_bytes` and `refers_to` are null.
    """
    headers_df = materialise(
        _parse_record_headers(records_df).drop("http_headers", "payload"), "headers"
    )
    is_revisit = col("record_type") == "revisit"
    return _with_originals(headers_df).select(
        "page_id",
        col("original.payload_bytes").alias("payload_bytes"),
        col("digest").alias("payload_digest"),
        "record_type",
        when(is_revisit, col("original.page_id")).alias("refers_to"),
        "url",
        col("original").isNotNull().alias("resolved"),
    )


def restore_captures(records_df: DataFrame) -> DataFrame:
    """Rebuild captures from `read_records` output, filling in each revisit's original payload.

    If a revisit's payload is missing from all archives, the job fails rather than dropping the page.
    """
    parsed_df = _parse_record_headers(records_df)
    responses_df = parsed_df.filter(col("record_type") == "response")
    payloads_df = responses_df.select("digest", "payload").dropDuplicates(["digest"])
    revisits_df = skew_safe_join(
        parsed_df.filter(col("record_type") == "revisit").drop("payload"),
        payloads_df,
        ["digest"],
    )
    missing_error = raise_error(
        concat_ws(" ", lit("no original for the revisit of"), "url")
    )
    revisits_df = revisits_df.withColumn("payload", coalesce("payload", missing_error))
    return responses_df.select(*_CAPTURE_COLUMNS).unionByName(
        revisits_df.select(*_CAPTURE_COLUMNS)
    )


def deduplicate_archives(
    spark: SparkSession, path: str, folder: str, min_bytes: int = 0
) -> None:
    """Rewrite the responses and revisits of multiple crawls, deduplicating payloads across them."""
    captures_df = materialise(restore_captures(read_records(spark, path)), "captures")
    write_archives(captures_df, folder, min_bytes)


def _generate_headers(captures_df: DataFrame) -> DataFrame:
    target_uri = coalesce("url", lit("about:blank"))
    for char in string.whitespace:
        target_uri = replace(target_uri, lit(char), lit(f"%{ord(char):02X}"))
    headers_df = captures_df.select(
        row_key(captures_df, "page_id"),
        *("page_id", "captured_at", "http_headers"),
        target_uri.alias("target"),
        sha1("payload").alias("digest"),
        octet_length("payload").alias("payload_bytes"),
    )
    # Distinguishes duplicate rows. Headers are materialised before use, so retries see the same ids.
    row_id = monotonically_increasing_id().cast("string")
    record_hash = sha1(
        concat_ws(" ", col("key").cast("string"), "target", "digest", row_id)
    )
    record_id = regexp_replace(
        record_hash,
        "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-5$3-8$4-$5>",
    )
    return headers_df.withColumns(
        {"record_id": record_id, "digest": _hex_to_base32(col("digest"))}
    )


def _build_capture_record() -> Column:
    is_revisit = col("original").isNotNull()
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": col("captured_at"),
        "WARC-Target-URI": col("target"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": col("original.record_id"),
        "WARC-Refers-To-Target-URI": col("original.target"),
        "WARC-Refers-To-Date": col("original.captured_at"),
        "Page-ID": col("page_id"),
        "Content-Type": when(
            octet_length("http_headers") > 0, "application/http;msgtype=response"
        ),
    }
    return serialize_record(headers, concat("http_headers", "payload")).alias("record")


def _hex_to_base32(sha1_hex: Column) -> Column:
    """Convert a hex SHA-1 digest to base32, mapping every ten hex digits to eight base32 digits."""
    groups = (
        lpad(conv(sha1_hex.substr(pos, 10), 16, 32), 8, "0") for pos in (1, 11, 21, 31)
    )
    digits = (string.digits + string.ascii_uppercase)[:32]
    return translate(concat(*groups), digits, string.ascii_uppercase + "234567")


def _parse_record_headers(records_df: DataFrame) -> DataFrame:
    headers = col("headers")
    records_df = records_df.filter(headers["warc-type"].isin("response", "revisit"))
    header_digest = upper(substring_index(headers["warc-payload-digest"], ":", -1))
    digest = when(
        headers["warc-type"] == "response", _hex_to_base32(col("sha1"))
    ).otherwise(header_digest)
    return records_df.withColumn("sha1", sha1("payload")).select(
        headers["page-id"].try_cast("long").alias("page_id"),
        headers["warc-target-uri"].alias("url"),
        headers["warc-date"].alias("captured_at"),
        headers["warc-type"].alias("record_type"),
        headers["warc-record-id"].alias("record_id"),
        headers["warc-refers-to"].alias("named_id"),
        digest.alias("digest"),
        octet_length("payload").cast("long").alias("payload_bytes"),
        *("http_headers", "payload"),
    )


def _with_originals(headers_df: DataFrame) -> DataFrame:
    """Add an `original` struct for the response with each record's payload (itself, if a response)."""
    self_reference = struct(
        col("page_id").isNull().alias("unnumbered"), "page_id", "payload_bytes"
    )
    responses_df = headers_df.filter(col("record_type") == "response").withColumn(
        "original", self_reference
    )
    by_record_id_df = responses_df.groupBy(
        "digest", col("record_id").alias("named_id")
    ).agg(F.min("original").alias("named"))
    by_digest_df = responses_df.groupBy("digest").agg(F.min("original").alias("first"))
    revisits_df = skew_safe_join(
        headers_df.filter(col("record_type") == "revisit"), by_digest_df, ["digest"]
    )
    revisits_df = skew_safe_join(revisits_df, by_record_id_df, ["digest", "named_id"])
    revisits_df = revisits_df.withColumn("original", coalesce("named", "first"))
    return responses_df.unionByName(revisits_df.drop("named", "first"))
