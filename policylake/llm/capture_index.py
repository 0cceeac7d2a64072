"""A two-level index from URLs to web archive records.

Captures are sorted by a reversed-host key, so a site's pages are contiguous. Each task writes one
range-partitioned shard:

    part-N.cdx.gz    blocks of lines "key url page_id file offset length", each a gzip member
    part-N.idx       the sparse index: "first key, offset, length" for each block

The Parquet table `shards`, written last, stores each shard's first and last key. A lookup finds its
shards and then its blocks by binary search, and reads only those byte ranges.
"""

import gzip
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from policylake.llm.binary_files import (
    create_output_dir,
    new_file,
    open_file,
    get_task_file_name,
)
from policylake.llm.frames import (
    CHUNK_ROWS,
    annotate_text,
    iter_rows,
    broadcast,
    map_batches,
    stored,
    sanitize_text,
)
from policylake.llm.warc import CAPTURE_SCHEMA, encode_target_uri
from policylake.operators.sizes import repartition_by_range
from policylake.session import create_small_df
from policylake.storage import Location

BLOCK_LINES = 1000

_URL = re.compile(
    r"(?:([a-z][a-z0-9+.-]*)://)?(?:[^/?#]*@)?([^/?#]*)([^?#]*)(?:\?([^#]*))?"
)
_DEFAULT_PORTS = {"http": ":80", "https": ":443"}


def url_key(url: str | None) -> str:
    """The sort key of a URL: https://www.Example.com/A?y=2&x=1#top gives com,example)/a?x=1&y=2.

    Scheme, user, default port, a leading www, fragment, case and the order of the arguments make no
    difference. Any string has a key.
    """
    scheme, host, path, query = _URL.match(encode_target_uri(url).lower()).groups()
    host = host.removesuffix(_DEFAULT_PORTS.get(scheme, ""))
    host, port = re.fullmatch(r"(.*?)(:\d+)?", host).groups("")
    labels = host.removeprefix("www.").rstrip(".").split(".")
    is_ip_address = all(label.isdigit() for label in labels)
    host = ".".join(labels) if is_ip_address else ",".join(reversed(labels))
    sorted_query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{host}{port}){path or '/'}{sorted_query}"


def write_index(
    captures_df: DataFrame, output_dir: Location, block_lines: int = BLOCK_LINES
) -> None:
    """Write an index of the captures returned by write_archives to a new or empty directory.

    Writes one line per row. A hot key can span multiple blocks and shards. Empty input produces a
    valid, empty index.
    """
    uri = create_output_dir(output_dir)
    sort_columns = ["key", "file", "offset"]
    fields = (
        "key",
        "url",
        coalesce(col("page_id").cast("string"), lit("-")),
        *sort_columns[1:],
    )
    keyed_df = stored(
        _with_url_keys(captures_df.select("url", "page_id", "file", "offset", "length"))
    )
    lines_df = repartition_by_range(keyed_df, sort_columns).sortWithinPartitions(
        sort_columns
    )
    lines_df = lines_df.select("key", concat_ws(" ", *fields, "length"))

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = iter_rows(batches)
        name = get_task_file_name()
        if not (block := list(islice(rows, block_lines))):
            return
        first_key, offset = block[0][0], 0
        with new_file(uri, f"{name}.cdx.gz") as cdx_file, new_file(
            uri, f"{name}.idx"
        ) as idx_file:
            while block:
                member = gzip.compress(
                    "".join(f"{line}\n" for _, line in block).encode(), mtime=0
                )
                cdx_file.write(member)
                idx_file.write(f"{block[0][0]} {offset} {len(member)}\n".encode())
                last_key, offset = block[-1][0], offset + len(member)
                block = list(islice(rows, block_lines))
        yield [name], [first_key], [last_key]

    shards_df = map_batches(
        lines_df, write_shard, "shard string, first_key string, last_key string"
    )
    shards_df.write.parquet((output_dir / "shards").path)


class CaptureIndex:
    """Index reader. Lookups return each matching capture once, using CAPTURE_SCHEMA."""

    def __init__(self, folder: Location) -> None:
        self.folder = folder
        # Safe to collect: one row per writer task.
        shards = sorted(folder.spark.read.parquet((folder / "shards").path).collect())
        self.shards = broadcast(
            folder.spark, [[row[i] for row in shards] for i in range(3)]
        )

    def find_urls(self, urls_df: DataFrame, url_col: str = "url") -> DataFrame:
        """Return the captures whose key matches an input URL. Supports any number of URLs.

        URLs are deduplicated, null matches pages without a URL, and other columns are ignored.
        """
        keys_df = (
            _with_url_keys(urls_df.select(sanitize_text(url_col).alias("url")))
            .select("key")
            .distinct()
        )
        # Keys never contain a space or any lower character, so this range matches exactly one key.
        return self._find(keys_df.selectExpr("key AS low", "concat(key, ' ') AS high"))

    def find_domain(self, domain: str) -> DataFrame:
        """Return the captures for a domain and all its subdomains, on any port."""
        host = url_key(domain).partition(")")[0]
        key_ranges = [
            {"low": host + sep, "high": host + chr(ord(sep) + 1)} for sep in "),:"
        ]
        schema = {"low": "string", "high": "string"}
        return self._find(create_small_df(self.folder.spark, key_ranges, schema))

    def _find(self, key_ranges_df: DataFrame) -> DataFrame:
        """Return the captures with low <= key < high for each key range."""
        shards, uri = self.shards, self.folder.uri()

        def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            names, first_keys, last_keys = shards.value
            return _iter_column_batches(
                (name, low, high)
                for low, high in iter_rows(batches)
                for name in names[
                    bisect_left(last_keys, low) : bisect_left(first_keys, high)
                ]
            )

        def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for name, lookups in groupby(iter_rows(batches), itemgetter(0)):
                with open_file(uri, f"{name}.idx") as file:
                    sparse_index = file.read()
                with open_file(uri, f"{name}.cdx.gz") as file:
                    shard = IndexShard(sparse_index, file.read_at)
                    yield from _iter_column_batches(
                        capture
                        for _, low, high in lookups
                        for capture in shard.between(low, high)
                    )

        routed_df = map_batches(
            key_ranges_df, route_to_shards, "shard string, low string, high string"
        )
        sorted_df = repartition_by_range(
            routed_df, ["shard", "low"]
        ).sortWithinPartitions("shard", "low")
        return map_batches(sorted_df, search_shards, CAPTURE_SCHEMA)


class IndexShard:
    """Reader for one shard that uses its sparse index to load blocks on demand."""

    def __init__(
        self, sparse_index: bytes, read_at: Callable[[int, int], bytes]
    ) -> None:
        entries = [line.split(" ") for line in sparse_index.decode().splitlines()]
        self.first_keys = [key for key, _, _ in entries]

        # Lookups arrive in key order and rarely revisit a block, so a small cache is enough.
        @lru_cache(maxsize=2)
        def read_block(block_idx: int) -> list[list[str]]:
            _, offset, length = entries[block_idx]
            lines = (
                gzip.decompress(read_at(int(length), int(offset))).decode().splitlines()
            )
            return [line.split(" ") for line in lines]

        self.block = read_block

    def between(self, low: str, high: str) -> Iterator[tuple]:
        """Yield the captures with low <= key < high. Matches may start in the preceding block."""
        start_block = max(bisect_left(self.first_keys, low) - 1, 0)
        for block_idx in range(start_block, bisect_left(self.first_keys, high)):
            lines = self.block(block_idx)
            start, end = (
                bisect_left(lines, key, key=itemgetter(0)) for key in (low, high)
            )
            for _, url, page_id, file, offset, length in lines[start:end]:
                yield url, None if page_id == "-" else int(page_id), file, int(
                    offset
                ), int(length)


def _url_keys(urls: pa.Array) -> tuple[list[str]]:
    return ([url_key(url) for url in urls.to_pylist()],)


def _with_url_keys(df: DataFrame) -> DataFrame:
    return annotate_text(df, col("url"), _url_keys, "key string")


def _iter_column_batches(rows: Iterator[tuple]) -> Iterator[list]:
    while batch := list(islice(rows, CHUNK_ROWS)):
        yield list(zip(*batch))
