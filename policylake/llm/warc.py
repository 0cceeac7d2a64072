"""Store pages in WARC 1.1 archives (ISO 28500), with one gzip member per record for random access.

Payloads are deduplicated: a page with the same payload as an earlier page becomes a revisit record.
Page IDs are stored in two extension fields, WARC-Page-ID and WARC-Refers-To-Page-ID.
"""

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, sha2, unhex, when

from policylake.llm.binary_files import (
    create_output_dir,
    new_file,
    open_file,
    get_task_file_name,
)
from policylake.llm.frames import (
    CHUNK_BYTES,
    iter_rows,
    column,
    join_narrow,
    map_batches,
    stored,
    sanitize_text,
)
from policylake.session import get_shuffle_partitions
from policylake.storage import Location

MIN_REVISIT_BYTES = 100
FILE_BYTES = 2**30
FILE_RECORDS = 200_000
STRETCH_BYTES = 2**20
COMPRESSION_LEVEL = 4
NO_URL = "about:blank"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURE_SCHEMA = "url string, page_id bigint, file string, offset bigint, length bigint"
RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint,"
    " payload_bytes bigint, payload_digest string, payload binary"
)


def encode_target_uri(url: str | None) -> str:
    """Percent-encode the URL as printable ASCII so it cannot corrupt a header or index line."""
    return quote(url or NO_URL, safe="%/:?#[]@!$&'()*+,;=~")


def write_archives(
    pages: DataFrame,
    folder: Location,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one WARC record per row and return the record locations as CAPTURE_SCHEMA rows.

    Among pages with an identical payload of at least `min_revisit_bytes`, the one with the lowest
    ID is written as the response and the rest as revisits. Rows sharing that ID are all responses,
    and null IDs sort last. Null HTML becomes an empty payload, and a null or empty URL becomes
    about:blank. Payloads are never truncated. Other columns are ignored, and empty input writes no
    files. The folder must be new or empty. A naive `captured_at` is treated as UTC.
    """
    uri = create_output_dir(folder)
    captured_at_utc = captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
    date = f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}"
    payload = coalesce(column(html_col).cast("binary"), lit(b""))
    pages = pages.select(
        column(id_col).cast("bigint").alias("page_id"),
        sanitize_text(url_col).alias("url"),
        unhex(sha2(payload, 256)).alias("digest"),
        payload.alias("payload"),
    )
    originals = pages.filter(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    originals = originals.agg(
        F.min("page_id").alias("original"), count("*").alias("copies")
    )
    pages = join_narrow(pages, originals.filter("copies > 1").drop("copies"), "digest")
    refers_to = when(~col("original").eqNullSafe(col("page_id")), col("original"))
    records = pages.select(
        "page_id",
        "url",
        "digest",
        refers_to.alias("refers_to"),
        F.length("payload").alias("size"),
        when(refers_to.isNull(), col("payload")).alias("payload"),
    )
    max_file_bytes = FILE_BYTES
    max_file_records = FILE_RECORDS

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        rows = iter_rows(batches)
        row, file_index = next(rows, None), 0
        while row:
            file_name = f"{get_task_file_name()}-{file_index:03d}.warc.gz"
            captures = []
            offset = 0
            with new_file(uri, file_name) as file:
                while (
                    row and offset < max_file_bytes and len(captures) < max_file_records
                ):
                    member = gzip.compress(
                        _serialize_record(date, *row), COMPRESSION_LEVEL, mtime=0
                    )
                    file.write(member)
                    captures.append(
                        (
                            encode_target_uri(row[1]),
                            row[0],
                            file_name,
                            offset,
                            len(member),
                        )
                    )
                    row, offset = next(rows, None), offset + len(member)
            yield list(zip(*captures))
            file_index += 1

    # Sort deterministically so that task retries write identical files.
    sorted_df = records.sortWithinPartitions("page_id", "url", "digest")
    return stored(map_batches(sorted_df, write_partition, CAPTURE_SCHEMA))


def read_records(folder: Location, captures: DataFrame) -> DataFrame:
    """Fetch each capture's record with a range read and return RECORD_SCHEMA rows.

    Response payloads are verified against their digests. Revisit records have the size and digest
    of the full payload, but a null payload.
    """
    uri = folder.uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        records, buffered_bytes = [], 0
        for file_name, file_ranges in groupby(iter_rows(batches), itemgetter(0)):
            with open_file(uri, file_name) as file:
                for _, offset, length in file_ranges:
                    record = gzip.decompress(file.read_at(length, offset))
                    records.append(parse_record(record))
                    if (
                        buffered_bytes := buffered_bytes + len(record)
                    ) >= 4 * CHUNK_BYTES:
                        yield list(zip(*records))
                        records, buffered_bytes = [], 0
        if records:
            yield list(zip(*records))

    byte_ranges = captures.select("file", "offset", "length")
    # Set the partition count explicitly, since Spark would derive it from the small input size.
    num_partitions = get_shuffle_partitions(folder.spark)
    partitioned_df = byte_ranges.repartition(
        num_partitions, "file", expr(f"offset DIV {STRETCH_BYTES}")
    )
    return map_batches(
        partitioned_df.sortWithinPartitions("file", "offset"),
        read_partition,
        RECORD_SCHEMA,
    )


def parse_record(record: bytes) -> tuple:
    """Parse an uncompressed record written by this module into a RECORD_SCHEMA tuple."""
    fields, body = _split_header(record)
    http_headers, payload = _split_header(body[: int(fields["content-length"])])
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    is_response = fields["warc-type"] == "response"
    if is_response and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"the payload of {fields['warc-record-id']} does not match its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("warc-page-id", "warc-refers-to-page-id")
    )
    size = len(payload) if is_response else int(http_headers["content-length"])
    url = fields["warc-target-uri"]
    record_type = fields["warc-type"]
    return (
        page_id,
        url,
        record_type,
        refers_to,
        size,
        digest,
        payload if is_response else None,
    )


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(b"\r\n\r\n")
    fields = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _derive_record_id(page_id: int | None, digest: bytes) -> str:
    """Return a deterministic record ID, so a revisit can reference a response in another file."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest.hex()}')}>"


def _serialize_record(
    date: str,
    page_id: int | None,
    url: str,
    digest: bytes,
    refers_to: int | None,
    size: int,
    payload: bytes | None,
) -> bytes:
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}"
    block = f"{http_header}\r\n\r\n".encode() + (payload or b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _derive_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": encode_target_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha256:{digest.hex()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _derive_record_id(refers_to, digest)
        fields["WARC-Refers-To-Page-ID"] = refers_to
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"
