import zlib
from base64 import b32encode
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha1
from pathlib import Path

import pytest
from pyspark.sql.functions import col, when

from tests.support import read_table
from tillscore.llm import queries, warc
from tillscore.llm.warc_files import read_records

# Synthetic page content that mimics the boundary between two WARC records.
FAKE_WARC_HEADER_TEXT = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"


def digest(html):
    return b32encode(sha1((html or "").encode()).digest()).decode()


def round_trip_warc(spark, archive_dir, pages, **settings):
    pages_df = spark.createDataFrame(
        pages, "page_id long, url string, html string"
    ).coalesce(2)
    captures_df = warc.build_page_captures(pages_df, datetime(2024, 3, 1, tzinfo=UTC))
    warc.write_archives(captures_df, str(archive_dir), **settings)
    return read_records(spark, str(archive_dir))


def iter_gzip_members(archive_dir):
    for path in Path(archive_dir).glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            yield decompressor.decompress(remaining)
            assert decompressor.eof
            remaining = decompressor.unused_data


def test_query_round_trips_every_page(spark, data_dir):
    expected = [
        (
            page["page_id"],
            len(page["html"].encode()),
            digest(page["html"]),
            "response",
            None,
        )
        for page in read_table(data_dir, "pages")
    ]
    rows = queries.archived_pages(spark, data_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)


@pytest.mark.parametrize("min_bytes", [0, 4])
def test_duplicate_payloads_become_revisits_and_are_restored(
    spark, tmp_path, min_bytes
):
    texts = [
        FAKE_WARC_HEADER_TEXT,
        "abc",
        None,
        "abc",
        "",
        *["<p>hot</p>", FAKE_WARC_HEADER_TEXT] * 20,
    ]
    pages = [(n, f"http://example.com/{n}", html) for n, html in enumerate(texts)]
    archive_dir = tmp_path / "archives"
    records_df = round_trip_warc(
        spark, archive_dir, pages[::-1], min_bytes=min_bytes, records_per_archive=9
    )

    payloads = [(html or "").encode() for html in texts]
    index_rows = sorted(warc.resolve_revisits(records_df).collect())
    for row, payload in zip(index_rows, payloads, strict=True):
        original_id = (
            payloads.index(payload) if len(payload) >= min_bytes else row.page_id
        )
        type_and_ref = (
            ("response", None)
            if original_id == row.page_id
            else ("revisit", original_id)
        )
        assert row[1:5] == (len(payload), digest(payload.decode()), *type_and_ref)
    assert [
        row.payload for row in sorted(warc.restore_captures(records_df).collect())
    ] == payloads

    members = list(iter_gzip_members(archive_dir))
    assert (
        len(members) == len(pages)
        and sum(b"<p>hot</p>" in member for member in members) == 1
    )
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )
    assert len({row.headers["warc-record-id"] for row in records_df.collect()}) == len(
        pages
    )


@pytest.mark.parametrize("min_bytes, responses", [(0, 1), (5, 30)])
def test_duplicate_rows_get_distinct_records(spark, tmp_path, min_bytes, responses):
    records_df = round_trip_warc(
        spark, tmp_path / "archives", [(7, "u", "same")] * 30, min_bytes=min_bytes
    )
    index_df = warc.resolve_revisits(records_df).select(
        "record_type", "refers_to", "payload_bytes"
    )
    expected = [("response", None, 4)] * responses + [("revisit", 7, 4)] * (
        30 - responses
    )
    assert Counter(index_df.collect()) == Counter(expected)
    assert len({row.headers["warc-record-id"] for row in records_df.collect()}) == 30


def test_deduplicates_across_crawls(spark, tmp_path):
    round_trip_warc(spark, tmp_path / "crawl1", [(5, "u", "same"), (6, "v", "same")])
    round_trip_warc(spark, tmp_path / "crawl2", [(1, "w", "same"), (2, "x", "new")])
    warc.deduplicate_archives(spark, f"{tmp_path}/crawl*", f"{tmp_path}/merged")
    index_df = warc.resolve_revisits(read_records(spark, f"{tmp_path}/merged"))
    assert dict(index_df.select("page_id", "refers_to").collect()) == {
        1: None,
        2: None,
        5: 1,
        6: 1,
    }


def test_external_archives_with_orphaned_revisits_or_truncation(spark, tmp_path):
    # Synthetic records in the older WARC/1.0 format; the second file is deliberately truncated.
    content = (
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
        b"WARC/1.0\r\nwarc-type: revisit\r\nWARC-Target-URI: u\r\nNote: two\r\n lines\r\n"
        b"WARC-Payload-Digest: sha1:AAAA\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    )
    (tmp_path / "whole.warc").write_bytes(content)
    (tmp_path / "cut.warc").write_bytes(content[:-6])
    records_df = read_records(spark, f"{tmp_path}/whole.warc")
    assert warc.resolve_revisits(records_df).collect() == [
        (None, None, "AAAA", "revisit", None, "u", False)
    ]
    with pytest.raises(Exception, match="no original"):
        warc.restore_captures(records_df).collect()
    with pytest.raises(Exception, match="cut.warc is damaged"):
        read_records(spark, f"{tmp_path}/cut.warc").collect()


def test_handles_edge_case_and_empty_tables(spark, tmp_path, awkward):
    url = when(col("doc_id") > 3, "http://example.com/a b\r\nWARC-Type: x")
    captures_df = warc.build_page_captures(
        awkward.withColumn("url", url), id_col="doc_id", html_col="text"
    )
    warc.write_archives(captures_df, f"{tmp_path}/odd")
    rows = warc.resolve_revisits(read_records(spark, f"{tmp_path}/odd")).collect()
    expected = Counter((row.doc_id, digest(row.text)) for row in awkward.collect())
    assert Counter((row.page_id, row.payload_digest) for row in rows) == expected
    revisits = {
        row.page_id: row.refers_to for row in rows if row.record_type == "revisit"
    }
    assert revisits == {1: 0, None: 0, 101: 101}
    assert {r.url for r in rows} == {
        "about:blank",
        "http://example.com/a%20b%0D%0AWARC-Type:%20x",
    }
    assert (
        warc.resolve_revisits(round_trip_warc(spark, tmp_path / "empty", [])).count()
        == 0
    )
