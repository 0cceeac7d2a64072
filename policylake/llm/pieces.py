"""Split texts at safe token boundaries so that each distinct piece is tokenized only once."""

import json
import os
from collections.abc import Callable
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from policylake.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    concat_bytes,
    pack_leading_bytes,
    mix64,
)

WHITESPACE = " \n"
PUNCTUATION = ".,!?;:"

# Tokenizer pipeline steps whose output is unchanged when a text is split before whitespace that
# follows a visible character, or before punctuation that follows a letter.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

_BLANK = 1
_STOP = 2
_LETTER = 4
_VISIBLE = 8
_CONTINUATION = 16
_BYTE_CLASSES = bytes(
    _BLANK * (chr(byte) in WHITESPACE)
    | _STOP * (chr(byte) in PUNCTUATION)
    | _LETTER * (chr(byte) in ascii_letters)
    | _VISIBLE * (0x21 <= byte <= 0x7E)
    | _CONTINUATION * (0x80 <= byte <= 0xBF)
    for byte in range(256)
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: Path | str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def supports_splitting(tokenizer: Tokenizer) -> bool:
    """Return whether encoding piece by piece is known to match encoding the whole text."""
    config = json.loads(tokenizer.to_str())
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    pre_tokenizers = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    return (
        all(step in _LOCAL_NORMALIZERS for step in normalizers)
        and (
            pre_tokenizers[0] == _WORD_SPLIT
            or pre_tokenizers[0].get("use_regex", False)
        )
        and all(
            step == _WORD_SPLIT
            or (step["type"] == "ByteLevel" and not step["add_prefix_space"])
            for step in pre_tokenizers
        )
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(WHITESPACE + PUNCTUATION)
            for token in config["added_tokens"]
        )
    )


def build_letter_translation_table(tokenizer: Tokenizer) -> dict[int, str]:
    """Map Latin, Greek and Cyrillic letters to their pre-tokenized form, for use with str.translate.

    The table is empty unless a run of these letters is known to reach the model as one pre-token,
    mapped letter by letter and without leading whitespace.
    """
    pre_tokenizer = json.loads(tokenizer.to_str())["pre_tokenizer"] or {}
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    splits_words = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[0] == _WORD_SPLIT
    if (
        not supports_splitting(tokenizer)
        or not splits_words
        or any(map(str.isalpha, added_tokens))
    ):
        return {}
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    letters = (code for code in range(0x500) if chr(code).isalpha())
    pre_tokens = {
        code: tokenizer.pre_tokenizer.pre_tokenize_str(normalize(chr(code)))
        for code in letters
    }
    return {code: parts[0][0] for code, parts in pre_tokens.items() if len(parts) == 1}


def split_distinct_pieces(
    texts: pa.Array, split: bool
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into pieces and return the distinct pieces, piece indices and per-text offsets.

    If `split` is false, each text is a single piece.
    """
    data, offsets = concat_bytes(texts)
    split_mask = np.zeros(len(data) + 1, bool)
    if split:
        split_mask[:-1] = _safe_split_mask(data)
    split_mask[offsets] = True
    piece_offsets = np.flatnonzero(split_mask)
    encoded = to_binary_array(data, piece_offsets).dictionary_encode()
    piece_idx = encoded.indices.to_numpy().astype(np.intp)
    return (
        encoded.dictionary.cast(pa.large_string()),
        piece_idx,
        np.searchsorted(piece_offsets, offsets),
    )


def _safe_split_mask(data: bytes) -> np.ndarray:
    padded = bytes(3) + data
    raw, classes = (
        np.frombuffer(buffer, np.uint8)
        for buffer in (padded, padded.translate(_BYTE_CLASSES))
    )
    current, previous = classes[3:], classes[2:-1]
    # In UTF-8, non-ASCII whitespace is two bytes with lead byte C2, or three with lead byte E1 to E3.
    maybe_whitespace = (raw[1:-2] == 0xC2) | ((raw[:-3] >= 0xE1) & (raw[:-3] <= 0xE3))
    after_visible = (previous & _VISIBLE > 0) | (
        (previous & _CONTINUATION > 0) & ~maybe_whitespace
    )
    return ((current & _BLANK > 0) & after_visible) | (
        (current & _STOP > 0) & (previous & _LETTER > 0)
    )


class PieceCache:
    """Caches a short list of integers for each of up to a million pieces, in 60 MB.

    The cache is direct-mapped, with one entry per hash slot. The key is the piece's raw bytes, so
    hash collisions never cause false hits. Pieces too long for the key are recomputed each time.
    """

    KEY_WORDS = 3
    BATCH = 2048

    def __init__(
        self,
        compute: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        slots: int = 2**20,
        capacity: int = 6 * 2**20,
    ) -> None:
        """`compute` returns the concatenated values for a batch of pieces and the count per piece."""
        self.compute, self.capacity = compute, capacity
        self.keys = np.zeros((slots, self.KEY_WORDS), np.uint64)
        self.places = np.zeros((slots, 2), np.int32)
        self.values = np.empty(2 * capacity, np.uint32)
        self.used = 0

    def lookup(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's offset and length in `values`, valid until the next lookup."""
        if self.used > self.capacity:
            self.keys[:], self.used = 0, 0
        keys, slots, cacheable = self._keys(pieces)
        spans = self.places.take(slots, axis=0)
        misses = np.flatnonzero(
            ~cacheable | (self.keys.take(slots, axis=0) != keys).any(axis=1)
        )
        for start in range(0, len(misses), self.BATCH):
            batch_idx = misses[start : start + self.BATCH]
            spans[batch_idx] = self._append(
                *self.compute(pieces.take(batch_idx).to_pylist())
            )
        inserts = misses[cacheable[misses]]
        inserts = inserts[np.unique(slots[inserts], return_index=True)[1]]
        self.keys[slots[inserts]], self.places[slots[inserts]] = (
            keys[inserts],
            spans[inserts],
        )
        return spans[:, 0].astype(np.intp), spans[:, 1].astype(np.intp)

    def _keys(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, offsets = concat_bytes(pieces)
        sizes = np.diff(offsets)
        key_size = 8 * self.KEY_WORDS
        words = [
            pack_leading_bytes(data, offsets[:-1] + pos, sizes - pos)
            for pos in range(0, key_size, 8)
        ]
        # The last byte stores the size, to distinguish trailing zero bytes from padding.
        words[-1] |= sizes.astype(np.uint64) << 56
        hashes = np.zeros(len(pieces), np.uint64)
        for word in words:
            hashes = mix64(hashes + word)
        return (
            np.stack(words, axis=1),
            (hashes % len(self.keys)).astype(np.intp),
            sizes < key_size,
        )

    def _append(self, values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        start, self.used = self.used, self.used + len(values)
        if self.used > len(self.values):
            self.values = np.resize(self.values, self.used + self.used // 8)
        self.values[start : self.used] = values
        return np.stack([start + sizes_to_offsets(sizes)[:-1], sizes], axis=1)
