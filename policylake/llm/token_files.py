"""Store a corpus as a single token ID stream in Simple-8b files with random access for training.

Each task writes one file for its range of documents. A file is a sequence of segments, each
containing whole documents, with this little-endian layout:

    "S8BTOKS1", uint64 document count, uint64 token count, uint64 encoded size in bytes
    (int64 doc_id, uint32 has_id, uint32 n_tokens) x document count
    token IDs, encoded by simple8b.encode

The Parquet table `manifest` is written last and records each file's offset in the stream.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import cached_property
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from policylake.llm import simple8b
from policylake.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    row_sums,
)
from policylake.llm.binary_files import (
    create_output_dir,
    new_file,
    open_file,
    get_task_file_name,
)
from policylake.llm.frames import (
    iter_rows,
    broadcast,
    iter_chunk_slices,
    column,
    map_batches,
    sanitize_text,
)
from policylake.llm.pieces import (
    WHITESPACE,
    PieceCache,
    supports_splitting,
    split_distinct_pieces,
    build_letter_translation_table,
    load_tokenizer,
)
from policylake.operators.sizes import repartition_by_range
from policylake.session import create_small_df
from policylake.storage import Location

MAGIC = b"S8BTOKS1"
MANIFEST_SCHEMA = {"file": "string", "start": "bigint", "n_tokens": "bigint"}

_HEADER = struct.Struct("<8sQQQ")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "<u4"), ("n_tokens", "<u4")])


class CachingEncoder:
    """Produces the same IDs as the tokenizers library, calling it only for uncached pieces."""

    def __init__(self, tokenizer_path: Path | str, end_id: int) -> None:
        self.tokenizer = load_tokenizer(tokenizer_path)
        self.end_id = end_id
        self.cut, self.spellings = supports_splitting(
            self.tokenizer
        ), build_letter_translation_table(self.tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token IDs, with `end_id` after each text, and per-text counts."""
        pieces, piece_indices, offsets = split_distinct_pieces(texts, self.cut)
        starts, sizes = (values[piece_indices] for values in self._cache.lookup(pieces))
        counts = row_sums(sizes, offsets)
        token_ids = self._cache.values[concat_ranges(starts, sizes)]
        return np.insert(token_ids, np.cumsum(counts), self.end_id), counts + 1

    @cached_property
    def _cache(self) -> PieceCache:
        tokenizer = self.tokenizer
        translation_table = self.spellings
        tokenize_word = tokenizer.model.tokenize
        letters = frozenset(map(chr, translation_table))

        def encode_piece(piece: str) -> list[int]:
            # Pass plain words directly to the model, which cuts encoding time by two thirds.
            if (word := piece.lstrip(WHITESPACE)) and letters.issuperset(word):
                return [
                    token.id
                    for token in tokenize_word(word.translate(translation_table))
                ]
            return tokenizer.encode(piece, add_special_tokens=False).ids

        def tokenize(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
            ids = list(map(encode_piece, pieces))
            return np.fromiter(chain(*ids), np.uint32), np.fromiter(
                map(len, ids), np.intp
            )

        return PieceCache(tokenize)


def write_token_files(
    documents: DataFrame,
    folder: Location,
    tokenizer_path: Path | str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize each text in full, append `end_id`, and write the token IDs ordered by `id_col`.

    A null or empty text produces only `end_id`. Null document IDs sort first. Rows with duplicate
    IDs are all written, ordered by text hash. Other columns are ignored. Empty input produces an
    empty manifest. The folder must be new or empty.
    """
    spark = documents.sparkSession
    uri = create_output_dir(folder)
    encoder = broadcast(spark, CachingEncoder(tokenizer_path, end_id))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in iter_chunk_slices(batch["text"])
        )
        if (first_chunk := next(chunks, None)) is None:
            return
        file_name = f"{get_task_file_name()}.s8b"
        total_tokens = 0
        with new_file(uri, file_name) as file:
            for chunk in chain([first_chunk], chunks):
                token_ids, counts = encoder.value.encode(chunk["text"])
                file.write(_encode_segment(chunk["doc_id"], counts, token_ids))
                total_tokens += len(token_ids)
        yield [file_name], [total_tokens]

    sort_cols = ["doc_id", "tie"]
    texts = documents.select(
        column(id_col).cast("bigint").alias("doc_id"), column(text_col).alias("text")
    )
    sorted_df = repartition_by_range(
        texts.withColumn("tie", xxhash64("text")), sort_cols
    )
    sorted_df = sorted_df.sortWithinPartitions(sort_cols).select(
        "doc_id", sanitize_text("text").alias("text")
    )
    # Collects only one row per task.
    file_stats = sorted(
        map_batches(
            sorted_df, write_partition, "file string, n_tokens bigint"
        ).collect()
    )
    starts = accumulate((row.n_tokens for row in file_stats), initial=0)
    entries = [
        {**row.asDict(), "start": start} for row, start in zip(file_stats, starts)
    ]
    create_small_df(spark, entries, MANIFEST_SCHEMA).coalesce(1).write.parquet(
        (folder / "manifest").path
    )


def read_token_files(folder: Location, with_ids: bool = True) -> DataFrame:
    """Decode the files into the columns doc_id, start, n_tokens, ids_crc32 and optionally ids.

    `start` is the document's token offset in the stream. The checksum covers its token IDs,
    including the end token, as little-endian 32-bit integers.
    """
    uri = folder.uri()
    manifest = _read_manifest(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for file_name, start, _ in iter_rows(batches):
            with open_file(uri, file_name) as file:
                for doc_table, byte_offset, size in _iter_segments(file):
                    token_ids = simple8b.decode(file.read_at(size, byte_offset))
                    offsets = sizes_to_offsets(doc_table["n_tokens"])
                    columns = [
                        pa.array(doc_table["doc_id"], mask=doc_table["has_id"] == 0),
                        start + offsets[:-1],
                        np.diff(offsets),
                        [
                            zlib.crc32(tokens)
                            for tokens in np.split(token_ids, offsets[1:-1])
                        ],
                    ]
                    yield (
                        [*columns, to_list_array(token_ids, offsets)]
                        if with_ids
                        else columns
                    )
                    start += len(token_ids)

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    files_df = manifest.repartition(max(manifest.count(), 1))
    return map_batches(
        files_df, read_partition, f"{schema}, ids array<bigint>" if with_ids else schema
    )


def read_token_range(folder: Location, start: int, stop: int) -> np.ndarray:
    """Read tokens in [start, stop), e.g. a training sequence, decoding only the blocks needed."""
    overlaps_range = (col("start") < stop) & (col("start") + col("n_tokens") > start)
    chunks = [np.empty(0, np.uint32)]
    for file_name, segment_start, _ in sorted(
        _read_manifest(folder).filter(overlaps_range).collect()
    ):
        with open_file(folder.uri(), file_name) as file:
            for doc_table, byte_offset, size in _iter_segments(file):
                segment_end = segment_start + int(doc_table["n_tokens"].sum())
                if segment_end > start:
                    encoded = file.read_at(size, byte_offset)
                    chunks.append(
                        simple8b.decode(
                            encoded, max(start - segment_start, 0), stop - segment_start
                        )
                    )
                if (segment_start := segment_end) >= stop:
                    break
    return np.concatenate(chunks)


def _read_manifest(folder: Location) -> DataFrame:
    return folder.spark.read.parquet((folder / "manifest").path).select(
        *MANIFEST_SCHEMA
    )


def _encode_segment(
    doc_ids: pa.Array, counts: np.ndarray, token_ids: np.ndarray
) -> bytes:
    doc_table = np.empty(len(counts), _DOCUMENT_DTYPE)
    doc_table["doc_id"], doc_table["has_id"] = doc_ids.fill_null(0), doc_ids.is_valid()
    doc_table["n_tokens"] = counts
    encoded = simple8b.encode(token_ids)
    return (
        _HEADER.pack(MAGIC, len(doc_table), len(token_ids), len(encoded))
        + doc_table.tobytes()
        + encoded
    )


def _iter_segments(file: pa.NativeFile) -> Iterator[tuple[np.ndarray, int, int]]:
    """Yield each segment's document table and the byte offset and size of its encoded tokens."""
    offset = 0
    while offset < file.size():
        magic, num_docs, _, size = _HEADER.unpack(file.read_at(_HEADER.size, offset))
        if magic != MAGIC:
            raise ValueError(f"no segment of token ids begins at byte {offset}")
        table_bytes = file.read_at(
            num_docs * _DOCUMENT_DTYPE.itemsize, offset + _HEADER.size
        )
        offset += _HEADER.size + len(table_bytes)
        yield np.frombuffer(table_bytes, _DOCUMENT_DTYPE), offset, size
        offset += size
