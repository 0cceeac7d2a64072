"""Tests for WARC files and the capture index. All pages and URLs are synthetic."""

import gzip
import hashlib
import re
from datetime import datetime
from pathlib import Path

import pytest

from policylake.llm import warc
from policylake.llm.capture_index import CaptureIndex, IndexShard, url_key, write_index
from policylake.llm.warc import parse_record, read_records, write_archives
from policylake.session import session_settings
from policylake.storage import Location
from tests.llm.support import table, with_conflicting_columns
from tests.support import to_sorted_tuples

SHARED_TEXT = "é" * 50
HOSTS = ("example.com", "shop.example.com:8080", "example.community", "example.org")
PAGES = [
    (1, None, None),
    (2, "", ""),
    (3, "http://example.net/a b\r\nWARC-Type: forged/é", "x" * 99),
    (4, "not an address", "x" * 99),
    (5, "http://example.net/long", "\r\n\r\nWARC/1.1\r\n" * 400_000),
    *[(6, "http://example.net/twice", SHARED_TEXT)] * 2,
    (None, "http://example.net/nameless", SHARED_TEXT),
    *((n, "https://hot.example.net/", SHARED_TEXT) for n in range(100, 200)),
    *((n, f"https://{HOSTS[n % 4]}/{n}", f"<p>{n}</p>") for n in range(200, 400)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Location:
    archive_dir = Location(spark, str(tmp_path_factory.mktemp("archive")))
    rows = (dict(zip(("page_id", "url", "html"), page)) for page in PAGES)
    pages_df = with_conflicting_columns(table(spark, "pages", rows))
    with (
        pytest.MonkeyPatch.context() as patch,
        session_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
        ),
    ):
        patch.setattr(warc, "FILE_RECORDS", 60)
        captures_df = write_archives(
            pages_df, archive_dir / "records", datetime(2025, 1, 2, 3, 4, 5)
        )
        write_index(captures_df, archive_dir / "index", block_lines=7)
    return archive_dir


def read_records_sequentially(records_dir: Location) -> list[bytes]:
    """Read all WARC records sequentially without the index, as external tools do."""
    records = []
    for path in Path(records_dir.path).glob("*.warc.gz"):
        content = gzip.decompress(path.read_bytes())
        while content:
            header = content[: content.index(b"\r\n\r\n") + 4]
            end = (
                len(header) + int(re.search(rb"\nContent-Length: (\d+)", header)[1]) + 4
            )
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and content[end - 4 : end] == b"\r\n\r\n"
            )
            records.append(content[:end])
            content = content[end:]
    return records


@pytest.mark.parametrize(
    "url, key",
    [
        ("https://www.Example.com/A?y=2&x=1#top", "com,example)/a?x=1&y=2"),
        ("http://someone@a.b.example.org:80", "org,example,b,a)/"),
        ("http://example.com:443/é", "com,example:443)/%c3%a9"),
        ("http://192.0.2.1/x", "192.0.2.1)/x"),
        ("#", ")/"),
    ],
)
def test_url_key_returns_canonical_surt_form(url, key):
    assert url_key(url) == key


def test_all_pages_round_trip_through_index(spark, archive):
    urls_df = with_conflicting_columns(
        spark.createDataFrame([page[1:2] for page in PAGES], "url string")
    )
    records_df = read_records(
        archive / "records", CaptureIndex(archive / "index").find_urls(urls_df)
    )
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        is_revisit = html == SHARED_TEXT and page_id != 6
        size_and_digest = (len(payload), hashlib.sha256(payload).hexdigest())
        fields = (
            ("revisit", 6, *size_and_digest, None)
            if is_revisit
            else ("response", None, *size_and_digest, payload)
        )
        expected.append((page_id, *fields))
    assert to_sorted_tuples(records_df.drop("url")) == sorted(
        expected, key=lambda row: row[0] or 0
    )


def test_files_are_valid_warc_and_revisits_reference_original_response(archive):
    records = read_records_sequentially(archive / "records")
    headers = b"".join(record.partition(b"\r\n\r\n")[0] + b"\r\n" for record in records)
    assert len((archive / "records").names()) > 3
    assert len(records) == headers.count(b"\nWARC-Type: ") == len(PAGES)
    assert headers.count(b"\nWARC-Date: 2025-01-02T03:04:05Z\r") == len(PAGES)
    (referenced_id,) = set(re.findall(rb"\nWARC-Refers-To: (\S+)", headers))
    assert {
        parse_record(record)[0]
        for record in records
        if b"WARC-Record-ID: " + referenced_id in record
    } == {6}


def test_corrupt_payload_fails_digest_check(archive):
    (record,) = (
        candidate
        for candidate in read_records_sequentially(archive / "records")
        if b"<p>200<" in candidate
    )
    with pytest.raises(ValueError, match="digest"):
        parse_record(record.replace(b"<p>200<", b"<p>201<"))


def test_lookups_return_only_matching_url_key_or_domain(spark, archive):
    index = CaptureIndex(archive / "index")
    lookup_urls = [
        "HTTP://www.example.com/200#x",
        "example.com/20",
        "a.a",
        "z.zz",
        "hot.example.net",
    ]
    captures_df = index.find_urls(
        spark.createDataFrame([(url,) for url in lookup_urls], "url string")
    )
    assert to_sorted_tuples(captures_df, "page_id") == [(n,) for n in range(100, 201)]
    domain_page_ids = [(n,) for n in range(200, 400) if n % 4 < 2]
    assert (
        to_sorted_tuples(index.find_domain("example.com"), "page_id") == domain_page_ids
    )


def test_index_is_sorted_and_lookup_avoids_full_shard_scan(archive):
    shard_paths = sorted(Path(archive.path, "index").glob("*.cdx.gz"))
    lines = [
        line
        for path in shard_paths
        for line in gzip.decompress(path.read_bytes()).splitlines()
    ]
    keys = [line.split()[0].decode() for line in lines]
    assert len(shard_paths) > 3 and len(keys) == len(PAGES) and keys == sorted(keys)

    content = shard_paths[-1].read_bytes()
    read_sizes = []

    def read_at(length: int, offset: int) -> bytes:
        read_sizes.append(length)
        return content[offset : offset + length]

    shard = IndexShard(
        Path(str(shard_paths[-1]).replace(".cdx.gz", ".idx")).read_bytes(), read_at
    )
    assert [capture[1] for capture in shard.between(keys[-1], keys[-1] + " ")] == [399]
    assert len(read_sizes) <= 2 and sum(read_sizes) < len(content) / 2
