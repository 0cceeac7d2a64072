"""Detect and remove benchmark contamination in training text.

Benchmark items and documents are tokenized by lowercasing A-Z and splitting on non-alphanumeric
ASCII characters. Each item yields sliding windows of a fixed word count; a shorter item is a single
window. The windows are broadcast as a hash index, every corpus n-gram is probed against it, and each
candidate match is verified word for word. The corpus is never shuffled.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_union,
    concat,
    concat_ws,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    substring,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from policylake.llm.arrays import to_list_array, offsets_to_row_indices, concat_ranges
from policylake.llm.frames import annotate_text, column, stored, row_struct
from policylake.llm.words import ALPHANUMERIC, Words

WINDOW_WORDS = 10
# Maximum benchmark text per broadcast. Its window index takes about 15 times as much memory.
WINDOW_INDEX_TEXT_BYTES = 16 * 2**20

_SPAN_TYPE = (
    "struct<first_word: bigint, end_word: bigint, first_byte: bigint, end_byte: bigint>"
)
_CONTAMINATION_SCHEMA = (
    f"n_words bigint, spans array<{_SPAN_TYPE}>, items array<string>"
)


class WindowIndex:
    """An index of distinct benchmark windows, sorted by hash, with a bitmap prefilter."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window_words: int) -> None:
        words = Words(texts, ALPHANUMERIC)
        windows = words.windows(window_words)
        table = pa.table(
            {
                "hash": windows.hashes,
                "phrase": words.phrases(windows.firsts, windows.lengths),
                "item": offsets_to_row_indices(windows.bounds),
            }
        )
        table = (
            table.group_by(["hash", "phrase"])
            .aggregate([("item", "distinct")])
            .sort_by("hash")
        )
        self.item_ids = item_ids
        self.lengths = set(np.unique(windows.lengths).tolist())
        self.hashes = table["hash"].to_numpy()
        self.phrases = table["phrase"].combine_chunks()
        self.items = table["item_distinct"].combine_chunks()
        self.shift = 64 - max(len(self.hashes).bit_length() + 3, 19)
        self.bitmap = np.zeros(1 << 64 - self.shift, bool)
        self.bitmap[self.hashes >> self.shift] = True

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Return each text's word count, matched spans and matched benchmark item ids."""
        words = Words(texts, ALPHANUMERIC)
        matches = [np.empty((4, 0), np.int64)]
        for length, hashes in words.rolling_hashes(max(self.lengths, default=0)):
            if length in self.lengths:
                matches.append(self._confirmed(words, length, hashes))
        matches = np.concatenate(matches, axis=1)
        text_idx, starts, ends, window_idx = matches[
            :, np.argsort(matches[1], kind="stable")
        ]
        items = self._items(len(texts), text_idx, window_idx)
        return (
            np.diff(words.bounds),
            _matches_to_spans(words, text_idx, starts, ends),
            items,
        )

    def _confirmed(self, words: Words, length: int, hashes: np.ndarray) -> np.ndarray:
        """Return the text index, start, end and window index of verified matches of this length."""
        starts = np.flatnonzero(self.bitmap[(hashes >> self.shift).view(np.int64)])
        low, high = (
            self.hashes.searchsorted(hashes[starts], side) for side in ("left", "right")
        )
        starts, window_idx = np.repeat(starts, high - low), concat_ranges(
            low, high - low
        )
        text_idx = np.searchsorted(words.bounds, starts, "right") - 1
        phrases = words.phrases(starts, np.full(len(starts), length))
        is_match = np.asarray(pc.equal(phrases, self.phrases.take(window_idx)))
        in_bounds = starts + length <= words.bounds[text_idx + 1]
        return np.stack([text_idx, starts, starts + length, window_idx])[
            :, is_match & in_bounds
        ]

    def _items(
        self, n_texts: int, text_idx: np.ndarray, window_idx: np.ndarray
    ) -> pa.Array:
        text_idx, window_idx = np.divmod(np.unique(text_idx << 32 | window_idx), 2**32)
        items = self.items.take(window_idx)
        pairs = (
            text_idx[pc.list_parent_indices(items).to_numpy()] << 32
            | items.flatten().to_numpy()
        )
        text_idx, item_idx = np.divmod(np.unique(pairs), 2**32)
        return to_list_array(
            self.item_ids.take(item_idx),
            np.searchsorted(text_idx, np.arange(n_texts + 1)),
        )


def _matches_to_spans(
    words: Words, text_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Merge overlapping matches into spans. Matches must be sorted by start word."""
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] >= np.maximum.accumulate(ends)[:-1]
    text_idx = text_idx[is_span_start]
    starts = starts[is_span_start]
    ends = np.maximum.reduceat(ends, np.flatnonzero(is_span_start))
    spans = pa.record_batch(
        {
            "first_word": starts - words.bounds[text_idx],
            "end_word": ends - words.bounds[text_idx],
            "first_byte": words.starts[starts] - words.offsets[text_idx],
            "end_byte": words.ends[ends - 1] - words.offsets[text_idx],
        }
    )
    return to_list_array(
        spans.to_struct_array(), np.searchsorted(text_idx, np.arange(len(words.bounds)))
    )


class Benchmark:
    """A set of benchmark items, with methods to decontaminate a corpus against them.

    Null and empty texts have no words, in both items and documents. Items that share an id are
    reported once. An item with a null id still matches but is not listed. Each document is evaluated
    on its full text alone, so null ids, duplicate rows and extra columns have no effect. An empty
    benchmark matches nothing, and an empty corpus returns no rows.

    If the total item text exceeds `set_text_bytes`, the items are hash-partitioned into several
    sets, each requiring its own pass over the corpus.
    """

    def __init__(
        self,
        items: DataFrame,
        window_words: int = WINDOW_WORDS,
        id_col: str = "item_id",
        text_col: str = "text",
        set_text_bytes: int = WINDOW_INDEX_TEXT_BYTES,
    ) -> None:
        if window_words < 1:
            raise ValueError("a window needs at least one word")
        self.window_words = window_words
        self.items = items.select(
            column(id_col).cast("string").alias("item_id"),
            column(text_col).alias("text"),
        ).distinct()
        total_bytes = self.items.agg(
            F.sum(octet_length(concat_ws("", "item_id", "text")))
        ).first()[0]
        self.sets = max(math.ceil((total_bytes or 0) / set_text_bytes), 1)

    def find(
        self, documents: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return doc_id, n_words, n_hit, the sorted ids of the matched `items`, and `spans`.

        Each span locates a run of matched words as zero-based, half-open word and UTF-8 byte ranges.
        """
        texts_df = documents.select(
            column(id_col).alias("doc_id"), column(text_col).alias("text")
        )
        n_matched_words = aggregate(
            "spans", expr("0L"), lambda acc, span: acc + span.end_word - span.first_word
        )
        items = sort_array(array_distinct(array_compact("items")))
        return self._scan(texts_df, F.col("text")).select(
            "doc_id",
            "n_words",
            n_matched_words.alias("n_hit"),
            items.alias("items"),
            "spans",
        )

    def remove_documents(
        self, documents: DataFrame, text_col: str = "text"
    ) -> DataFrame:
        """Drop documents that match any benchmark window and return the rest unchanged."""
        scanned_df = self._scan(documents.select(row_struct()), F.col("row")[text_col])
        return scanned_df.filter(size("spans") == 0).select("row.*")

    def remove_spans(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Replace each matched span with a newline, keeping all rows and all unmatched text."""
        text = F.col("row")[text_col]
        spans = F.col("spans")
        starts = concat(array(expr("0L")), spans.end_byte)
        ends = concat(spans.first_byte, array(octet_length(text).cast("bigint")))
        clean_segments = zip_with(
            starts,
            ends,
            lambda start, end: substring(text.cast("binary"), start + 1, end - start),
        )
        clean_text = array_join(clean_segments.cast("array<string>"), "\n")
        clean_row = F.col("row").withField(
            f"`{text_col}`", when(text.isNotNull(), clean_text)
        )
        scanned_df = self._scan(documents.select(row_struct()), text)
        return scanned_df.select(clean_row.alias("row")).select("row.*")

    def _scan(self, df: DataFrame, text: Column) -> DataFrame:
        df = annotate_text(df, text, self._window_set(0).scan, _CONTAMINATION_SCHEMA)
        for set_idx in range(1, self.sets):
            # Materialize between passes so that no task holds more than one window index.
            previous_df = df.withColumnsRenamed(
                {"spans": "old_spans", "items": "old_items"}
            )
            previous_df = stored(previous_df.drop("n_words"))
            scanned_df = annotate_text(
                previous_df, text, self._window_set(set_idx).scan, _CONTAMINATION_SCHEMA
            )
            merged_columns = {
                "spans": _merge_overlapping_spans(concat("old_spans", "spans")),
                "items": array_union("old_items", "items"),
            }
            df = scanned_df.withColumns(merged_columns).drop("old_spans", "old_items")
        return df

    def _window_set(self, set_idx: int) -> WindowIndex:
        in_set = pmod(xxhash64("item_id", "text"), lit(self.sets)) == set_idx
        item_ids, texts = (
            col.combine_chunks() for col in self.items.filter(in_set).toArrow()
        )
        return WindowIndex(item_ids, texts, self.window_words)


def _merge_overlapping_spans(spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        merged = last.withField("end_word", greatest(last.end_word, span.end_word))
        merged = merged.withField("end_byte", greatest(last.end_byte, span.end_byte))
        extended = array_append(F.slice(acc, 1, size(acc) - 1), merged)
        return when(span.first_word < last.end_word, extended).otherwise(
            array_append(acc, span)
        )

    return aggregate(sort_array(spans), F.slice(spans, 1, 0), merge_span)
