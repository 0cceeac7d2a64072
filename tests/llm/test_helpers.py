"""Tests for word splitting, varint encoding, the piece cache and the Spark helpers."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from policylake.llm import frames, varints
from policylake.llm.arrays import sizes_to_offsets
from policylake.llm.binary_files import new_file
from policylake.llm.pieces import PieceCache
from policylake.llm.words import ALPHANUMERIC, NON_WHITESPACE, Words
from policylake.session import session_settings
from tests.llm.support import edge_case_texts
from tests.support import get_final_plan, to_sorted_tuples

PATTERNS = {NON_WHITESPACE: rb"[^ \t-\r]+", ALPHANUMERIC: rb"[0-9a-z\x80-\xff]+"}


@given(
    st.lists(st.none() | edge_case_texts, max_size=5), st.sampled_from(list(PATTERNS))
)
def test_word_windows_match_regex_reference(texts, char_classes):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:], char_classes)
    windows = words.windows(3)
    phrases = words.phrases(windows.firsts, windows.lengths).to_pylist()
    for text, (start, end) in zip(texts, pairwise(windows.bounds), strict=True):
        tokens = re.findall(PATTERNS[char_classes], (text or "").encode().lower())
        window_starts = range(max(len(tokens) - 2, bool(tokens)))
        assert phrases[start:end] == [
            b" ".join(tokens[i : i + 3]) for i in window_starts
        ]
    pairs = set(zip(phrases, windows.hashes))
    assert len(pairs) == len(set(phrases)) == len(set(windows.hashes))


def test_every_byte_of_a_long_word_changes_its_hash():
    variants = ["a" * i + "b" + "a" * (40 - i) for i in range(41)]
    variants += ["a" + "\x00" * size for size in range(20)]
    assert len(set(Words(pa.array(variants), NON_WHITESPACE).hashes)) == len(variants)


@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1)), max_size=5))
def test_varints_round_trip(rows):
    values = np.array(sum(rows, []), np.int64)
    offsets = sizes_to_offsets(list(map(len, rows)))
    unpacked = varints.unpack(varints.pack(values, offsets))
    assert [array.tolist() for array in unpacked] == [values.tolist(), offsets.tolist()]


@given(
    st.lists(
        st.sets(st.text("a\x00é", min_size=1, max_size=26), max_size=12), max_size=8
    )
)
def test_cache_returns_correct_values_despite_slot_collisions(batches):
    def encode_code_points(pieces):
        return np.array([ord(c) for p in pieces for c in p]), np.array(
            list(map(len, pieces))
        )

    cache = PieceCache(encode_code_points, slots=4, capacity=40)
    for pieces in map(list, batches * 2):
        spans = zip(*cache.lookup(pa.array(pieces, pa.string())))
        assert [
            "".join(map(chr, cache.values[start : start + n])) for start, n in spans
        ] == pieces


def test_cache_encodes_only_on_miss():
    encoded_pieces = []

    def encode_spy(pieces):
        encoded_pieces.extend(pieces)
        return np.zeros(len(pieces)), np.ones(len(pieces), int)

    cache = PieceCache(encode_spy)
    for pieces in (["one", "two"], ["two", "three"]):
        cache.lookup(pa.array(pieces))
    assert encoded_pieces == ["one", "two", "three"]


def test_chunks_are_bounded_without_splitting_texts():
    texts = pa.array(["ab", None, "cd", "x" * 9, "e", "fgh", "i"])
    assert [
        (chunk.start, chunk.stop) for chunk in frames.iter_chunk_slices(texts, 4)
    ] == [
        (0, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]


@pytest.mark.parametrize(
    "bound, join", [(5, "BroadcastHashJoin"), (4, "SortMergeJoin")]
)
def test_broadcasts_only_within_row_limit(spark, monkeypatch, bound, join):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", bound)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined = frames.join_narrow(
            spark.range(3, 7), spark.range(5).selectExpr("*", "1"), "id"
        )
        assert join in get_final_plan(joined)
        assert to_sorted_tuples(joined) == [(3, 1), (4, 1), (5, None), (6, None)]


def test_failed_write_leaves_no_visible_file(tmp_path):
    with pytest.raises(InterruptedError), new_file(tmp_path.as_uri(), "out") as file:
        file.write(b"half")
        raise InterruptedError
    assert not (tmp_path / "out").exists()
    for _ in range(2):
        with new_file(tmp_path.as_uri(), "out") as file:
            file.write(b"whole")
    assert (tmp_path / "out").read_bytes() == b"whole"
