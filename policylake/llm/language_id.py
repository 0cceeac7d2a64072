"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword. Each bit has a linear classifier over the hashed byte n-grams of the
full text. The nearest codeword is found by loss-weighted decoding (Escalera, Pujol and Radeva, "On
the Decoding Process in Ternary Error-Correcting Output Codes"): for each language, a bit's loss is
weighted by its classifier's accuracy on that language.
"""

import math
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    row_number,
    size,
)

from policylake.llm.arrays import (
    to_list_array,
    concat_bytes,
    row_sums,
    find_run_offsets,
)
from policylake.llm.frames import (
    annotate_text,
    column,
    deterministic_uniform,
    sanitize_text,
    row_struct,
)
from policylake.session import create_small_df

UNDETERMINED = "und"
NGRAM_BYTES = (2, 3, 4)
FEATURE_BITS = 18
MAX_LANGUAGES = 1000
# A text is ambiguous if the relative gap between its two lowest codeword distances is at most this.
MIN_MARGIN = 0.05

_EPOCHS = 5
_PENALTY = 0.05
_FEATURE_SCHEMA = "features array<int>, values array<float>"
_PREDICTION_SCHEMA = "lang_pred string, score double, margin double"
_SPACE = ord(" ")
_LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)
)


def extract_ngram_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed n-grams in CSR form: indices, square-rooted relative frequencies and offsets.

    Texts are lowercased, and each run of non-letter ASCII characters is collapsed to one space.
    """
    data, offsets = concat_bytes(pc.utf8_lower(texts))
    cleaned = np.frombuffer(data.translate(_LETTERS), np.uint8)
    padded = np.insert(cleaned, offsets.repeat(2), _SPACE)[1:-1]
    offsets = offsets + 2 * np.arange(len(offsets))
    is_extra_space = np.zeros(len(padded), bool)
    is_extra_space[1:] = (padded[1:] == _SPACE) & (padded[:-1] == _SPACE)
    is_extra_space[offsets[:-1]] = False
    sizes = np.diff(offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets))
    text_bytes = padded[~is_extra_space].astype(np.uint32)

    row_prefixes = np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
    prefix = np.repeat(row_prefixes[:-1], sizes)
    ngrams = text_bytes
    keys = []
    for n in range(2, max(NGRAM_BYTES) + 1):
        ngrams = ngrams[:-1] << 8 | text_bytes[n - 1 :]
        if n in NGRAM_BYTES:
            hashes = ngrams * np.uint32(0x9E3779B1) >> 32 - FEATURE_BITS
            keys.append(
                (hashes | prefix[n - 1 :])[prefix[: len(ngrams)] == prefix[n - 1 :]]
            )
    keys = np.concatenate(keys)
    keys.sort()
    run_offsets = find_run_offsets(keys)
    keys = keys[run_offsets[:-1]]
    counts = np.diff(run_offsets).astype(np.float32)
    row_offsets = np.searchsorted(keys, row_prefixes)
    totals = np.repeat(
        np.diff(run_offsets[row_offsets]).astype(np.float32), np.diff(row_offsets)
    )
    return (
        (keys & 2**FEATURE_BITS - 1).astype(np.intp),
        np.sqrt(counts / totals),
        row_offsets,
    )


def build_codewords(n_languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per language: an exhaustive code up to six, else by random search."""
    if n_languages <= 6:
        splits = [
            (1, *rest) for rest in product((1, -1), repeat=max(n_languages - 1, 0))
        ][1:]
        return np.array(splits or [[1] * n_languages], np.float32).T
    rng = np.random.default_rng(0)
    n_bits = math.ceil(10 * math.log2(n_languages))
    balanced_code = np.resize(np.float32([1, -1]), n_languages)[:, None].repeat(
        n_bits, axis=1
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


@dataclass(frozen=True)
class LanguageModel:
    """An ECOC model: languages, codewords, decoding weights (`trust`) and feature weights."""

    languages: list[str]
    code: np.ndarray
    trust: np.ndarray
    weights: np.ndarray

    def decode(self, outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nearest codeword index, score and margin per row of classifier outputs."""
        losses = (
            np.exp(-outputs * code) * weight
            for code, weight in zip(self.code, self.trust)
        )
        distances = np.stack([loss.sum(axis=1) for loss in losses], axis=1)
        sorted_distances = np.sort(distances, axis=1)
        second_best = sorted_distances[:, 1] if len(self.languages) > 1 else np.inf
        # Sharpen the score: plain inverse distances are underconfident at the target output of 1.
        score = 1 / ((sorted_distances[:, :1] / sorted_distances) ** 4).sum(axis=1)
        return distances.argmin(axis=1), score, 1 - sorted_distances[:, 0] / second_best

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        scorable = np.asarray(pc.match_substring_regex(texts, r"\pL")) & bool(
            self.languages
        )
        labels = np.full(len(texts), len(self.languages))
        score, margin = np.zeros((2, len(texts)))
        if scorable.any():
            features, values, offsets = extract_ngram_features(texts.filter(scorable))
            outputs = [
                row_sums(weights[features] * values, offsets)
                for weights in self.weights
            ]
            outputs = np.stack(outputs, axis=1, dtype=np.float64)
            labels[scorable], score[scorable], margin[scorable] = self.decode(outputs)
        return pa.array([*self.languages, UNDETERMINED]).take(labels), score, margin


def fit_language_model(
    labelled_df: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    sample_rows: int = 4000,
    sample_features: int = 8_000_000,
) -> LanguageModel:
    """Fit a model on labelled texts that contain a letter. Other rows and columns are ignored.

    The classifiers are trained on a hash-based sample of distinct, untruncated texts. The sample
    has at most `sample_rows` texts and about `sample_features` features, split evenly across
    languages, with at least one text each. Input without labels yields a model with no languages.
    """
    texts = labelled_df.select(
        column(lang_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    )
    texts = texts.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    texts = texts.withColumn("draw", deterministic_uniform(col("text")))
    stats = texts.groupBy("lang").agg(approx_count_distinct("draw"), F.min("draw"))
    stats = sorted(stats.take(MAX_LANGUAGES + 1))
    if len(stats) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} holds more than {MAX_LANGUAGES} languages")

    share = 1 / max(len(stats), 1)
    quota = max(int(sample_rows * share), 1)
    rates = [
        {"lang": lang, "rate": min_draw + 1.25 * quota / n}
        for lang, n, min_draw in stats
    ]
    rates = create_small_df(
        labelled_df.sparkSession, rates, {"lang": "string", "rate": "double"}
    )
    candidates = texts.join(broadcast(rates), "lang").filter("draw <= rate").distinct()
    candidates = annotate_text(
        candidates, col("text"), _extract_feature_arrays, _FEATURE_SCHEMA
    )
    window = Window.partitionBy("lang").orderBy("draw")
    preceding_features = F.sum(size("features")).over(window) - size("features")
    in_budget = (row_number().over(window) <= quota) & (
        preceding_features < sample_features * share
    )
    sample = candidates.select(
        "lang", "draw", "features", "values", in_budget.alias("fits")
    ).filter("fits")
    return _train([row.lang for row in stats], sample.toArrow())


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    min_margin: float = MIN_MARGIN,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return doc_id, lang_pred, score, margin and ambiguous for each row, using its full text.

    Texts that are null, empty or have no letters are labelled `und` and ambiguous with score 0, as
    are all texts if the model has no languages. Ties resolve alphabetically and are ambiguous. Null
    and duplicate ids pass through, other columns are ignored, and empty input yields empty output.
    """
    texts = documents.select(
        column(id_col).alias("doc_id"), column(text_col).alias("text")
    )
    predictions = annotate_text(
        texts, sanitize_text("text"), model.predict, _PREDICTION_SCHEMA
    ).drop("text")
    return predictions.withColumn("ambiguous", col("margin") <= min_margin)


def filter_identified_documents(
    documents: DataFrame,
    model: LanguageModel,
    min_margin: float = MIN_MARGIN,
    lang_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """Drop rows that identify_languages marks ambiguous, and set `lang_col` to the prediction."""
    text = coalesce(make_valid_utf8(col("row")[text_col]), lit(""))
    predictions = annotate_text(
        documents.select(row_struct()), text, model.predict, _PREDICTION_SCHEMA
    )
    labelled_row = col("row").withField(f"`{lang_col}`", col("lang_pred")).alias("row")
    return (
        predictions.filter(col("margin") > min_margin)
        .select(labelled_row)
        .select("row.*")
    )


def _extract_feature_arrays(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    features, values, offsets = extract_ngram_features(texts)
    return to_list_array(features, offsets), to_list_array(values, offsets)


def _train(languages: list[str], sample: pa.Table) -> LanguageModel:
    """Train all bit classifiers together as squared-hinge SVMs, using dual coordinate descent."""
    examples = sorted(
        _build_training_examples(languages, sample), key=lambda example: example[:2]
    )
    code = build_codewords(len(languages))
    weights = np.zeros((2**FEATURE_BITS, code.shape[1]), np.float32)
    duals = np.zeros((len(examples), code.shape[1]), np.float32)
    correct = np.ones(code.shape)
    for epoch in range(_EPOCHS):
        for idx in np.random.default_rng(epoch).permutation(len(examples)):
            label, _, features, values = examples[idx]
            active_weights = weights.take(features, axis=0)
            margins = code[label] * (values @ active_weights)
            # Progressive validation: the first epoch scores each example before training on it.
            correct[label] += (margins > 0) * (epoch == 0)
            unclipped_step = (1 - margins - _PENALTY * duals[idx]) / (1 + _PENALTY)
            step = np.maximum(unclipped_step, -duals[idx])
            if step.any():
                duals[idx] += step
                weights[features] = active_weights + np.outer(
                    values, step * code[label]
                )
    return LanguageModel(
        languages, code, correct / correct.sum(1, keepdims=True), weights.T.copy()
    )


def _build_training_examples(languages: list[str], sample: pa.Table) -> list[tuple]:
    """Return (language index, draw, features, values) for each text, using zero-copy views."""
    examples = []
    for batch in sample.to_batches():
        features, values = (
            batch[name].values.to_numpy() for name in ("features", "values")
        )
        spans = pairwise(batch["features"].offsets.to_pylist())
        examples += [
            (languages.index(lang), draw, features[start:end], values[start:end])
            for lang, draw, (start, end) in zip(
                batch["lang"].to_pylist(), batch["draw"].to_pylist(), spans
            )
        ]
    return examples
