"""Tests for Simple-8b, token files and token counts, with the tokenizers library as reference."""

import struct
import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from policylake.llm import simple8b
from policylake.llm.pieces import (
    supports_splitting,
    load_tokenizer,
    resolve_tokenizer_path,
)
from policylake.llm.queries import COUNTING_TOKENIZER, TRAINING_TOKENIZER
from policylake.llm.token_counts import (
    TokenCounter,
    count_tokens,
    build_single_token_vocabulary,
)
from policylake.llm.token_files import (
    CachingEncoder,
    read_token_files,
    read_token_range,
    write_token_files,
)
from policylake.session import session_settings
from policylake.storage import Location
from tests.llm.support import (
    make_document,
    make_edge_case_documents,
    generate_text,
    make_documents_with_invalid_ids,
    table,
    edge_case_texts,
    with_conflicting_columns,
)
from tests.support import get_final_plan, to_sorted_tuples

TOKENIZERS = (TRAINING_TOKENIZER, COUNTING_TOKENIZER)

# Generate runs of IDs with one bit width per run to cover every selector and the escape path.
id_streams = st.lists(
    st.tuples(st.integers(0, 32), st.sampled_from([1, 2, 7, 70, 600]))
).map(
    lambda runs: np.concatenate(
        [np.empty(0, np.uint32)]
        + [
            np.random.default_rng(n).integers(0, 2**bits, n, np.uint32)
            for bits, n in runs
        ]
    )
)


@cache
def loaded(name: str) -> tuple[Tokenizer, CachingEncoder, TokenCounter]:
    path = resolve_tokenizer_path(name)
    return load_tokenizer(path), CachingEncoder(path, 1), TokenCounter(path)


def encode_reference_ids(name: str, text: str | None) -> list[int]:
    return loaded(name)[0].encode(text or "", add_special_tokens=False).ids


@given(id_streams, st.integers(0, 3000), st.integers(0, 3000))
def test_simple8b_round_trips_any_range(ids, start, stop):
    encoded = simple8b.encode(ids)
    assert len(encoded) % 8 == 0
    assert np.array_equal(simple8b.decode(encoded), ids)
    assert np.array_equal(simple8b.decode(encoded, start, stop), ids[start:stop])


@pytest.mark.parametrize("selector", range(15))
def test_simple8b_packs_full_selector_into_one_word(selector):
    count = simple8b.COUNTS[selector]
    width = simple8b.WIDTHS[selector]
    word = selector << 60 | (1 << count * width) - 1
    encoded = simple8b.encode(np.full(count, (1 << width) - 1, np.uint32))
    assert encoded == struct.pack("<Q4IQ", count, 0, 0, 1, 0, word)


def test_simple8b_escapes_outlier_without_splitting_word():
    ids = np.ones(60, np.uint32)
    ids[31] = 2**32 - 1
    word = 2 << 60 | (1 << 60) - 1 - (1 << 31)
    assert simple8b.encode(ids) == struct.pack(
        "<Q4IQHI2x", 60, 0, 0, 1, 1, word, 31, 2**32 - 1
    )


@pytest.mark.parametrize("value", [-1, 2**32])
def test_simple8b_rejects_ids_outside_uint32_range(value):
    with pytest.raises(ValueError):
        simple8b.encode(np.array([value]))


@pytest.mark.parametrize("name", TOKENIZERS)
@given(st.lists(edge_case_texts, min_size=1, max_size=20))
def test_chunked_tokenization_matches_full_text_ids_and_counts(name, texts):
    _, encoder, counter = loaded(name)
    expected = [encode_reference_ids(name, text) for text in texts]
    ids, lengths = encoder.encode(pa.array(texts))
    assert encoder.cut and ids.tolist() == [
        token_id for token_ids in expected for token_id in (*token_ids, 1)
    ]
    assert lengths.tolist() == [len(token_ids) + 1 for token_ids in expected]
    assert counter.count(pa.array(texts))[0].tolist() == list(map(len, expected))


def test_encoder_fast_path_matches_reference_for_all_letter_pairs():
    _, encoder, _ = loaded(TRAINING_TOKENIZER)
    letters = list(map(chr, encoder.spellings))
    assert (
        len(letters) > 900
        and "İ" not in letters
        and not loaded(COUNTING_TOKENIZER)[1].spellings
    )
    text = " ".join(
        letter.join(["", *letters[i:], ""]) for i, letter in enumerate(letters)
    )
    ids, _ = encoder.encode(pa.array([text]))
    assert ids[:-1].tolist() == encode_reference_ids(TRAINING_TOKENIZER, text)


def test_single_token_vocabulary_excludes_entries_unreachable_by_bpe_merges(tmp_path):
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "small.json"))
    assert build_single_token_vocabulary(tokenizer).pre_tokens == {
        "a",
        "b",
        "c",
        "ab",
        "bc",
    }
    assert not supports_splitting(tokenizer)
    assert TokenCounter(tmp_path / "small.json").count(pa.array(["abc ab"]))[
        0
    ].tolist() == [3]


def test_count_tokens_handles_edge_case_rows(spark):
    rows = make_edge_case_documents() + make_documents_with_invalid_ids()
    documents_df = with_conflicting_columns(table(spark, "documents", rows))
    counts_df = count_tokens(documents_df, resolve_tokenizer_path(COUNTING_TOKENIZER))
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": len((row["text"] or "").encode()),
            "n_tokens": len(encode_reference_ids(COUNTING_TOKENIZER, row["text"])),
        }
        for row in rows
    ]
    assert to_sorted_tuples(counts_df) == to_sorted_tuples(
        pa.Table.from_pylist(expected)
    )


def test_count_tokens_avoids_shuffle_and_handles_invalid_utf8(spark):
    # The second byte is deliberately invalid UTF-8.
    documents_df = spark.range(1).selectExpr("id AS doc_id", "string(X'61FF') AS text")
    counts_df = count_tokens(documents_df, resolve_tokenizer_path(COUNTING_TOKENIZER))
    assert "Exchange" not in get_final_plan(counts_df)
    assert counts_df.first().n_tokens == len(
        encode_reference_ids(COUNTING_TOKENIZER, "a�")
    )


def test_token_files_round_trip_edge_case_rows_in_doc_id_order(spark, tmp_path):
    rows = make_edge_case_documents() + make_documents_with_invalid_ids()
    rows += [make_document(n, generate_text(n)) for n in range(99, 40, -1)]
    documents_df = with_conflicting_columns(table(spark, "documents", rows))
    output_dir = Location(spark, str(tmp_path / "token files"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        write_token_files(
            documents_df,
            output_dir,
            resolve_tokenizer_path(TRAINING_TOKENIZER),
            end_id=1,
        )
    assert len(output_dir.names()) > 3

    actual = read_token_files(output_dir).orderBy("start").collect()
    expected = [
        (row["doc_id"], [*encode_reference_ids(TRAINING_TOKENIZER, row["text"]), 1])
        for row in rows
    ]
    assert sorted((str(row.doc_id), row.ids) for row in actual) == sorted(
        (str(doc_id), ids) for doc_id, ids in expected
    )
    assert [row.doc_id for row in actual] == [None] * 3 + sorted(
        row.doc_id for row in actual[3:]
    )
    assert [row.start for row in actual[1:]] == list(
        accumulate(row.n_tokens for row in actual[:-1])
    )
    assert all(row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4")) for row in actual)
    token_stream = np.concatenate([row.ids for row in actual])
    for start, stop in [
        (0, 1),
        (700, 5000),
        (len(token_stream) - 9000, len(token_stream) + 5),
        (5, 5),
    ]:
        assert np.array_equal(
            read_token_range(output_dir, start, stop), token_stream[start:stop]
        )
    with pytest.raises(FileExistsError):
        write_token_files(
            documents_df,
            output_dir,
            resolve_tokenizer_path(TRAINING_TOKENIZER),
            end_id=1,
        )
