"""Tests for language ID output codes, decoding and accuracy on held-out texts."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from policylake.llm.language_id import (
    LanguageModel,
    build_codewords,
    fit_language_model,
    identify_languages,
    filter_identified_documents,
    extract_ngram_features,
)
from tests.llm.support import (
    SYLLABLES,
    make_document,
    make_edge_case_documents,
    generate_text,
    make_documents_with_invalid_ids,
    table,
    edge_case_texts,
    with_conflicting_columns,
)
from tests.support import get_final_plan, to_sorted_tuples


@pytest.fixture(scope="module")
def model(spark):
    languages = ["north"] * 300 + ["south"] * 30 + ["east"] * 3
    rows = [
        make_document(n, generate_text(n, 60, lang), lang=lang)
        for n, lang in enumerate(languages)
    ]
    invalid_rows = [
        make_document(1, None, lang="none"),
        make_document(2, "12", lang="digits"),
    ]
    labelled_df = with_conflicting_columns(
        table(spark, "documents", rows + invalid_rows + rows[:1] * 500)
    )
    return fit_language_model(labelled_df, sample_rows=90)


@pytest.mark.parametrize(
    "languages, least_distance", [(2, 1), (4, 4), (6, 16), (40, 14)]
)
def test_codewords_meet_minimum_hamming_distance(languages, least_distance):
    codewords = build_codewords(languages)
    assert (
        min((left != right).sum() for left, right in combinations(codewords, 2))
        >= least_distance
    )
    assert len(codewords) == languages and (np.ptp(codewords, axis=0) == 2).all()


def test_decode_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codewords = build_codewords(4)
    uniform_model = LanguageModel(
        list("abcd"), codewords, np.full(codewords.shape, 1 / 7), np.empty(0)
    )
    assert set(uniform_model.decode(codewords[2] * (1 - 2 * np.eye(7)))[0]) == {2}

    flipped_bits = np.flatnonzero(codewords[0] != codewords[2])[:2]
    ambiguous_code = codewords[[2]].copy()
    ambiguous_code[0, flipped_bits] *= -1
    assert uniform_model.decode(ambiguous_code)[2] == pytest.approx(0)
    bit_weights = uniform_model.trust.copy()
    bit_weights[2], bit_weights[2, flipped_bits] = 1 / 5, 0
    nearest, _, margin = LanguageModel(
        list("abcd"), codewords, bit_weights, np.empty(0)
    ).decode(ambiguous_code)
    assert nearest == 2 and margin > 0.5


@given(st.lists(edge_case_texts, min_size=1, max_size=4))
def test_ngram_features_are_independent_of_other_texts_in_batch(texts):
    features, values, offsets = extract_ngram_features(pa.array(texts))
    for text, (start, end) in zip(texts, pairwise(offsets), strict=True):
        expected = extract_ngram_features(pa.array([text]))
        assert np.array_equal(features[start:end], expected[0])
        assert np.array_equal(values[start:end], expected[1])


def test_learns_rare_languages_from_small_sample(spark, model):
    languages = list(SYLLABLES) * 50
    rows = (
        make_document(n, generate_text(1000 + n, 8, lang), lang="wrong")
        for n, lang in enumerate(languages)
    )
    predictions_df = identify_languages(table(spark, "documents", rows), model)
    assert model.languages == sorted(SYLLABLES)
    assert to_sorted_tuples(predictions_df, "doc_id", "lang_pred", "ambiguous") == [
        (n, lang, False) for n, lang in enumerate(languages)
    ]


def test_distinguishes_many_languages_with_shared_alphabet(spark):
    def make_text(doc_id: int) -> str:
        language_rng = random.Random(doc_id % 12)
        text_rng = random.Random(doc_id)
        syllables = [
            "".join(language_rng.choices("aeioubdgklmnst ", k=3)) for _ in range(30)
        ]
        return "".join(text_rng.choices(syllables, k=60))

    documents_df = table(
        spark,
        "documents",
        (make_document(n, make_text(n), lang=f"l{n % 12}") for n in range(480)),
    )
    model = fit_language_model(documents_df.filter("doc_id < 240"))
    predictions_df = identify_languages(documents_df.filter("doc_id >= 240"), model)
    assert to_sorted_tuples(predictions_df, "doc_id", "lang_pred") == [
        (n, f"l{n % 12}") for n in range(240, 480)
    ]


def test_predict_uses_full_text_and_gives_low_margin_for_mixed_languages(model):
    texts = [
        f"{generate_text(1, 200, 'north')} {generate_text(2, n_words, 'south')}"
        for n_words in range(0, 2000, 10)
    ]
    languages, scores, margins = model.predict(pa.array(texts))
    assert (languages[0].as_py(), languages[-1].as_py()) == ("north", "south")
    assert (
        margins.min() < 0.05 < 0.5 < margins[0] and scores.min() < 0.6 < 0.9 < scores[0]
    )


def test_handles_edge_case_rows(spark, model):
    rows = (
        make_edge_case_documents()
        + make_documents_with_invalid_ids()
        + [make_document(40, "€ 😀 ½")]
    )
    documents_df = with_conflicting_columns(table(spark, "documents", rows))
    predictions = identify_languages(documents_df, model).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    undetermined = {
        row.doc_id: row[2:] for row in predictions if row.lang_pred == "und"
    }
    assert undetermined == dict.fromkeys([None, 0, 1, 2, 3, 40], (0, 0, True))

    filtered_df = filter_identified_documents(documents_df, model)
    assert (
        filtered_df.dtypes == documents_df.dtypes
        and get_final_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert Counter(to_sorted_tuples(filtered_df, "doc_id", "lang")) == Counter(
        (row.doc_id, row.lang_pred) for row in predictions if not row.ambiguous
    )
    assert {(-7, "north"), (20, "north"), (None, "north")} <= set(
        to_sorted_tuples(filtered_df, "doc_id", "lang")
    )


@pytest.mark.parametrize(
    "lang, expected", [(None, ("und", 0.0)), ("north", ("north", 1.0))]
)
def test_fits_model_with_zero_or_one_language(spark, lang, expected):
    documents_df = table(spark, "documents", [make_document(1, "a", lang=lang)])
    predictions_df = identify_languages(documents_df, fit_language_model(documents_df))
    assert to_sorted_tuples(predictions_df, "lang_pred", "score") == [expected]
