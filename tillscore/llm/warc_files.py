"""Read and write WARC 1.1 files (ISO 28500) on any file system that Spark supports."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, concat, concat_ws, lit, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillscore.llm.batches import BATCH_BYTES
from tillscore.storage import files

RECORD_SCHEMA = (
    "archive string, headers map<string, string>, http_headers binary, payload binary"
)

_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n|\Z")


def serialize_record(headers: Mapping[str, Column], block: Column) -> Column:
    """Serialize a WARC record to bytes, omitting null headers. Values must not contain newlines."""
    fields = {**headers, "Content-Length": octet_length(block)}
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    header_bytes = concat_ws("\r\n", lit("WARC/1.1"), *lines).cast("binary")
    return concat(header_bytes, lit(b"\r\n\r\n"), block, lit(b"\r\n\r\n"))


def write_records(
    records_df: DataFrame, output_dir: str, records_per_archive: int
) -> None:
    """Write the binary `record` column to .warc.gz files in a new directory, one gzip member each.

    Uses Spark's text writer so that failed or retried tasks leave no orphaned files. That writer
    appends a separator to every row, so each member's trailing zero byte is stripped and then
    restored by the separator.
    """

    def compress(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_gzip_member(record.as_py())[:-1] for record in batch], pa.binary()
        )

    gzip_members = arrow_udf(compress, "binary")("record").cast("string")
    writer = records_df.select(gzip_members).write.option(
        "maxRecordsPerFile", records_per_archive
    )
    writer.text(output_dir, compression="none", lineSep="\0")

    spark = records_df.sparkSession
    for name in files.list_names(spark, output_dir, "part-"):
        files.rename(
            spark,
            f"{output_dir}/{name}",
            f"{output_dir}/{name.removesuffix('.txt')}.warc.gz",
        )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all records from the .warc and .warc.gz files at `path`, using `RECORD_SCHEMA`.

    Header names are lowercased. A block containing an HTTP message is split into `http_headers` and
    `payload`; any other block goes entirely into `payload`. Each task holds one compressed archive
    in memory at a time. A corrupt archive fails the job with an error that names the file.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for archive_path, content in zip(
                batch["path"].to_pylist(), batch["content"]
            ):
                for row in _parse_archive(archive_path, content.as_py()):
                    rows.append(row)
                    buffered_bytes += len(row["payload"]) + sum(
                        map(len, row["headers"].values())
                    )
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return (
        reader.load(path)
        .select("path", "content")
        .mapInArrow(parse_batches, RECORD_SCHEMA)
    )


def _gzip_member(content: bytes) -> bytes:
    """Gzip `content`, ensuring that the output ends with a zero byte.

    A gzip member ends with the most significant byte of its uncompressed size. If that byte is
    nonzero, an empty member is appended.
    """
    member = gzip.compress(content, compresslevel=6, mtime=0)
    return member if member.endswith(b"\0") else member + gzip.compress(b"", mtime=0)


def _parse_archive(archive_path: str, content: bytes) -> Iterator[dict]:
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for version_line in filter(bytes.strip, stream):
            if not version_line.startswith(b"WARC/"):
                raise ValueError("a record does not start with a WARC version")
            yield {"archive": archive_path, **_read_record(stream)}
    except (ValueError, KeyError, EOFError, gzip.BadGzipFile) as error:
        raise ValueError(f"{archive_path} is damaged: {error!r}") from error


def _read_record(stream: io.BufferedIOBase) -> dict:
    headers, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            headers[name] += " " + line.strip(" \t")
        else:
            name, value = line.split(":", 1)
            headers[name := name.lower()] = value.strip(" \t")
    content_length = int(headers["content-length"])
    block = stream.read(content_length)
    if len(block) != content_length:
        raise EOFError("a record is cut off")
    is_http = headers.get("content-type", "").startswith("application/http")
    payload_start = _END_OF_HEADERS.search(block).end() if is_http else 0
    return {
        "headers": headers,
        "http_headers": block[:payload_start],
        "payload": block[payload_start:],
    }
