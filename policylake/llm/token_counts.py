"""Exact token counting that skips BPE merges for strings verified to encode as a single token."""

from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length
from tokenizers import Tokenizer

from policylake.llm.arrays import row_sums
from policylake.llm.frames import annotate_text, column, sanitize_text
from policylake.llm.pieces import (
    PieceCache,
    supports_splitting,
    split_distinct_pieces,
    load_tokenizer,
)


class SingleTokenVocabulary(NamedTuple):
    """Vocabulary entries that encode to a single token on their own, in text and pre-token form."""

    texts: pa.Array
    pre_tokens: frozenset[str]


def build_single_token_vocabulary(tokenizer: Tokenizer) -> SingleTokenVocabulary:
    """Find single-token entries by encoding each one, as some may be unreachable through merges."""
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    pre_tokens = {token.removesuffix(suffix) for token in vocabulary}
    texts = {
        tokenizer.decode([token_id]).removesuffix(suffix)
        for token_id in vocabulary.values()
    }
    verified = [
        text
        for text in texts
        if len(tokenizer.encode(text, add_special_tokens=False)) == 1
    ]
    return SingleTokenVocabulary(
        pa.array(verified, pa.large_string()),
        frozenset(
            token for token in pre_tokens if len(tokenizer.model.tokenize(token)) == 1
        ),
    )


class PieceTokenCounter:
    """Counts tokens per piece, running merges only on pre-tokens not known to be a single token."""

    def __init__(self, tokenizer: Tokenizer, single_tokens: frozenset[str]) -> None:
        self.tokenizer = tokenizer
        self.whole = single_tokens
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        self.merge = tokenizer.model.tokenize
        self.added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]

    def __call__(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return np.fromiter(map(self._count, pieces), np.uint32), np.ones(
            len(pieces), np.intp
        )

    def _count(self, piece: str) -> int:
        normalized = self.normalizer.normalize_str(piece) if self.normalizer else piece
        if self.splitter is None or any(
            token in piece or token in normalized for token in self.added
        ):
            return len(self.tokenizer.encode(piece, add_special_tokens=False))
        return sum(
            1 if pre_token in self.whole else len(self.merge(pre_token))
            for pre_token, _ in self.splitter.pre_tokenize_str(normalized)
        )


class TokenCounter:
    """Counts tokens using a single-token vocabulary that is built once, before any task runs."""

    def __init__(self, tokenizer_path: Path | str) -> None:
        self.tokenizer = load_tokenizer(tokenizer_path)
        self.cut = supports_splitting(self.tokenizer)
        self.whole = build_single_token_vocabulary(self.tokenizer)

    def count(self, texts: pa.Array) -> tuple[np.ndarray]:
        pieces, piece_idx, offsets = split_distinct_pieces(texts, self.cut)
        unmatched_idx = np.flatnonzero(pc.invert(pc.is_in(pieces, self.whole.texts)))
        cache_offsets, _ = self._cache.lookup(pieces.take(unmatched_idx))
        counts = np.ones(len(pieces), np.int64)
        counts[unmatched_idx] = self._cache.values[cache_offsets]
        return (row_sums(counts[piece_idx], offsets),)

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(PieceTokenCounter(self.tokenizer, self.whole.pre_tokens))


def count_tokens(
    documents: DataFrame,
    tokenizer_path: Path | str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return doc_id, n_bytes and n_tokens for each row, in one scan without a shuffle.

    Counts match the tokenizers library on the full text, with no truncation and no special tokens
    added. A special token's string within a text counts as that token. A null or empty text has
    zero bytes and zero tokens. Null and duplicate ids pass through, other columns are ignored, and
    empty input returns an empty DataFrame.
    """
    texts = documents.select(
        column(id_col).alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    count_fn = TokenCounter(tokenizer_path).count
    return annotate_text(texts, col("text"), count_fn, "n_tokens bigint").select(
        "doc_id", octet_length("text").cast("bigint").alias("n_bytes"), "n_tokens"
    )
