"""Score documents by the cross-entropy difference between a target and a background model.

See Moore and Lewis, "Intelligent Selection of Language Model Training Data" (ACL 2010). Both are
n-gram models of the same order, interpolated with lower orders, and share the full corpus
vocabulary. Background counts cover the whole corpus and are scaled down to the target size, so
smoothing affects both models equally. Scoring is leave-one-out: a document's own counts are excluded.

The n-gram counts are never pruned or collected on a single node:

1. Texts are encoded into chunks of token ids.
2. Each chunk sends its distinct n-grams and local counts to the shards that own them. This
   pre-aggregation limits even the most frequent n-gram to one entry per chunk.
3. Each shard aggregates the counts and returns the totals to every chunk, in request order.
4. Each chunk is cogrouped with its responses and its documents are scored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from policylake.llm import varints
from policylake.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    offsets_to_row_indices,
    row_sums,
    find_run_offsets,
    mix64,
)
from policylake.llm.frames import (
    make_batch_builder,
    broadcast,
    iter_chunk_slices,
    column,
    join_narrow,
    map_batches,
    stored,
)
from policylake.llm.words import WORDS_AND_PUNCTUATION, Words

# Frequent tokens get short ids, which are bit-packed into n-gram keys. This only saves space: all
# other tokens and n-grams use a 62-bit hash. No id is 0, so keys are distinct across orders.
ID_BITS = 20
BOUNDARY, FIRST_WORD = 1, 2
SHORT_IDS = 2**ID_BITS - FIRST_WORD
CHUNK_BYTES = 2_200_000
SHARD_NGRAMS = 1_000_000

_CHUNK_SCHEMA = "doc_ids array<bigint>, in_target array<boolean>, tokens binary, sizes array<bigint>"
_COUNT_REQUEST_SCHEMA = (
    "shard bigint, chunk bigint, keys binary, target binary, corpus binary"
)
_COUNT_RESPONSE_SCHEMA = "chunk bigint, shard bigint, target binary, corpus binary"
_SCORE_SCHEMA = (
    "doc_id bigint, in_target boolean, n_tokens bigint,"
    " target_bits double, background_bits double, score double"
)


class Vocabulary:
    """The vocabulary size and the hashes of tokens with short ids, most frequent first."""

    def __init__(self, texts_df: DataFrame) -> None:
        def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in batches:
                texts = batch["text"]
                hashes = [
                    Words(texts[chunk], WORDS_AND_PUNCTUATION).hashes
                    for chunk in iter_chunk_slices(texts)
                ]
                yield np.unique(
                    np.concatenate(hashes).view(np.int64), return_counts=True
                )

        counts_df = map_batches(
            texts_df.select("text"), count_tokens, "word bigint, count bigint"
        )
        rarity_df = counts_df.groupBy("word").agg(
            expr("smallint(-8 * log2(sum(count))) AS rarity")
        )
        rarity_df = stored(rarity_df)
        # Safe to collect: there are at most 512 rarity buckets.
        bucket_sizes = dict(sorted(rarity_df.groupBy("rarity").count().collect()))
        cumulative_sizes = zip(bucket_sizes, accumulate(bucket_sizes.values()))
        max_rarity = max(
            (rarity for rarity, n_words in cumulative_sizes if n_words <= SHORT_IDS),
            default=None,
        )
        frequent_words = rarity_df.where(col("rarity") <= max_rarity).toArrow()
        self.size = sum(bucket_sizes.values()) + 1
        self.words = frequent_words.sort_by("rarity")["word"].to_numpy()

    def encode(self, texts: pa.Array) -> np.ndarray:
        """Encode texts as a flat array of token ids, with BOUNDARY after each text."""
        words = Words(texts, WORDS_AND_PUNCTUATION)
        ids = self._index.get_indexer(words.hashes.view(np.int64)) + FIRST_WORD
        rare_idx = np.flatnonzero(ids < FIRST_WORD)
        ids[rare_idx] = _hashes_to_long_ids(words.hashes[rare_idx])
        return np.insert(ids, words.bounds[1:], BOUNDARY)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.words)


def _hashes_to_long_ids(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 2 | 1 << 62).view(np.int64)


class NgramChunk:
    """The n-grams of one row of the chunk table.

    `keys` holds the distinct n-gram keys, sorted by shard and key. `ngrams` maps each order and
    token position to the index in `keys` of the n-gram ending at that position.
    """

    def __init__(self, row: pa.RecordBatch, order: int, n_shards: int) -> None:
        self.doc_ids = row["doc_ids"].flatten()
        self.in_target = np.asarray(row["in_target"].flatten())
        tokens, _ = varints.unpack(row["tokens"])
        self.bounds = np.append(0, np.flatnonzero(tokens == BOUNDARY) + 1)
        keys, prev_tokens = [tokens], tokens
        for length in range(1, order):
            prev_tokens = np.roll(prev_tokens, 1)
            prev_tokens[self.bounds[:-1]] = BOUNDARY
            rare_idx = np.flatnonzero((prev_tokens | keys[-1]) >> 62)
            prefix, suffix = (
                part[rare_idx].view(np.uint64) for part in (prev_tokens, keys[-1])
            )
            keys.append(prev_tokens << ID_BITS * length | keys[-1])
            keys[-1][rare_idx] = _hashes_to_long_ids(mix64(mix64(prefix) + suffix))
        codes, keys = pd.factorize(np.concatenate(keys))
        shard_ids = (mix64(keys.view(np.uint64)) % n_shards).astype(
            np.min_scalar_type(n_shards)
        )
        by_key = np.argsort(keys)
        sort_idx = by_key[np.argsort(shard_ids[by_key], kind="stable")]
        positions = np.empty(len(keys), np.intp)
        positions[sort_idx] = np.arange(len(keys))
        self.keys = keys[sort_idx]
        self.shards = shard_ids[sort_idx].astype(np.int64)
        self.ngrams = positions[codes].reshape(order, -1)

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Count each key in this chunk's target documents and in all of its documents."""
        target_ngrams = self.ngrams[:, np.repeat(self.in_target, np.diff(self.bounds))]
        return tuple(
            np.bincount(ngrams.ravel(), minlength=len(self.keys))
            for ngrams in (target_ngrams, self.ngrams)
        )

    def own_counts(self) -> Iterator[np.ndarray]:
        """For each order, yield the within-document count of the n-gram ending at each token."""
        doc_prefix = offsets_to_row_indices(self.bounds) << 32
        for ngrams in self.ngrams:
            codes, _ = pd.factorize(doc_prefix | ngrams)
            yield np.bincount(codes)[codes]


@dataclass(frozen=True)
class NgramModel:
    """A model's corpus statistics and smoothing parameters. N-gram counts are stored separately."""

    documents: int
    tokens: int
    weight: float
    symbols: int
    smoothing: float

    def bits(
        self,
        chunk: NgramChunk,
        counts: np.ndarray,
        doc_counts_by_order: list[np.ndarray],
        in_training: np.ndarray,
    ) -> np.ndarray:
        """Return each document's loss in bits per token, leave-one-out for training documents."""
        doc_lengths = np.diff(chunk.bounds)
        training_mask = np.repeat(in_training, doc_lengths)
        context_counts = np.repeat(self.tokens - doc_lengths * in_training, doc_lengths)
        prob = 1 / self.symbols
        prior_weight = self.symbols / 2
        for ngrams, doc_counts in zip(chunk.ngrams, doc_counts_by_order):
            ngram_counts = counts[ngrams] - doc_counts * training_mask
            prob = (self.weight * ngram_counts + prior_weight * prob) / (
                self.weight * context_counts + prior_weight
            )
            # Each n-gram is the context of the following token at the next higher order.
            context_counts = np.roll(ngram_counts, 1)
            prior_weight = self.smoothing
            context_counts[chunk.bounds[:-1]] = self.documents - in_training
        return -row_sums(np.log2(prob), chunk.bounds) / doc_lengths


def cross_entropy_difference(
    documents: DataFrame,
    target_ids: DataFrame,
    order: int = 2,
    smoothing: float = 200.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return doc_id, in_target, n_tokens, target_bits, background_bits and score for each row.

    The target set is the documents whose id is in id_col of `target_ids`. The score is target minus
    background cross-entropy in bits per token; lower means more similar to the target.

    Tokens are alphanumeric runs (with A-Z lowercased), runs of other visible characters, and an
    end-of-text token. `smoothing` is the pseudo-count given to the lower-order distribution in
    each context.

    Null or empty text has only the end-of-text token. A null id is never in the target. Duplicate
    rows are each counted and scored, while target ids are deduplicated. If the target is empty,
    every score is 0. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if not 1 <= order <= 3 or smoothing <= 0:
        raise ValueError("the order must be 1, 2 or 3, and the smoothing positive")
    doc_id = column(id_col).cast("bigint").alias("doc_id")
    texts_df = documents.select(doc_id, column(text_col).alias("text"))
    vocabulary = Vocabulary(texts_df)
    targets_df = target_ids.select(doc_id, lit(True).alias("in_target")).distinct()
    chunks_df = _build_chunk_table(
        join_narrow(texts_df, targets_df, "doc_id"), vocabulary
    )

    totals = chunks_df.select([F.sum(col("sizes")[i]) for i in range(4)]).first()
    target_documents, target_tokens, all_documents, all_tokens = (
        total or 0 for total in totals
    )
    shared_params = (vocabulary.size, smoothing)
    target = NgramModel(target_documents, target_tokens, 1.0, *shared_params)
    background = NgramModel(
        all_documents, all_tokens, target_tokens / max(all_tokens, 1), *shared_params
    )
    n_shards = max(math.ceil(order * all_tokens / SHARD_NGRAMS), 1)
    build_batch = make_batch_builder(_SCORE_SCHEMA)

    def score_chunk(row: pa.Table, responses: pa.Table) -> pa.Table:
        chunk = NgramChunk(row.combine_chunks().to_batches()[0], order, n_shards)
        responses, doc_counts_by_order = responses.sort_by("shard"), list(
            chunk.own_counts()
        )
        target_counts, corpus_counts = (
            local_counts + varints.unpack(responses[name].combine_chunks())[0]
            for name, local_counts in zip(("target", "corpus"), chunk.counts())
        )
        target_bits = target.bits(
            chunk, target_counts, doc_counts_by_order, chunk.in_target
        )
        background_bits = background.bits(
            chunk, corpus_counts, doc_counts_by_order, np.ones_like(chunk.in_target)
        )
        columns = (
            chunk.doc_ids,
            chunk.in_target,
            np.diff(chunk.bounds),
            target_bits,
            background_bits,
            target_bits - background_bits,
        )
        return pa.table(build_batch(columns))

    responses_df = _resolve_count_requests(
        _build_count_requests(chunks_df, order, n_shards)
    )
    return (
        chunks_df.groupBy("chunk")
        .cogroup(responses_df.groupBy("chunk"))
        .applyInArrow(score_chunk, _SCORE_SCHEMA)
    )


def _build_chunk_table(texts_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode texts into one row per chunk.

    `sizes` holds the counts [target documents, target tokens, all documents, all tokens].
    """
    broadcast_vocab = broadcast(texts_df.sparkSession, vocabulary)

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for chunk in (
                batch[chunk_slice]
                for chunk_slice in iter_chunk_slices(batch["text"], CHUNK_BYTES)
            ):
                tokens = broadcast_vocab.value.encode(chunk["text"])
                doc_lengths = np.diff(np.flatnonzero(tokens == BOUNDARY), prepend=-1)
                in_target = np.asarray(chunk["in_target"].is_valid())
                single_row_offsets = sizes_to_offsets([len(chunk)])
                yield (
                    to_list_array(chunk["doc_id"], single_row_offsets),
                    to_list_array(in_target, single_row_offsets),
                    varints.pack(tokens, sizes_to_offsets([len(tokens)])),
                    [
                        [
                            in_target.sum(),
                            doc_lengths[in_target].sum(),
                            len(chunk),
                            len(tokens),
                        ]
                    ],
                )

    encoded_df = map_batches(texts_df, encode_chunks, _CHUNK_SCHEMA)
    # Materialize the generated chunk ids so they stay stable across later actions.
    return stored(encoded_df.withColumn("chunk", monotonically_increasing_id()))


def _build_count_requests(table: DataFrame, order: int, n_shards: int) -> DataFrame:
    """Build one request per chunk and shard, with delta-encoded keys and the chunk's counts."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for row in (
            batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)
        ):
            chunk = NgramChunk(row, order, n_shards)
            offsets = find_run_offsets(chunk.shards)
            deltas = np.diff(chunk.keys, prepend=0)
            deltas[offsets[:-1]] = chunk.keys[offsets[:-1]]
            yield (
                chunk.shards[offsets[:-1]],
                np.repeat(row["chunk"].to_numpy(), len(offsets) - 1),
                *(
                    varints.pack(values, offsets)
                    for values in (deltas, *chunk.counts())
                ),
            )

    return map_batches(table, build_requests, _COUNT_REQUEST_SCHEMA)


def _resolve_count_requests(requests_df: DataFrame) -> DataFrame:
    """Return each request's n-gram counts summed over all other chunks. Most counts are 0.

    A shard with a frequent n-gram gets a request from every chunk, so tasks hold only the totals in
    memory. Requests are duplicated after the shuffle: one pass aggregates, the second responds.
    """

    def resolve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        parts = (
            batch[start:end]
            for batch in batches
            for start, end in pairwise(
                find_run_offsets(
                    2 * batch["shard"].to_numpy() + np.asarray(batch["again"])
                )
            )
        )
        for _, shard_parts in groupby(parts, lambda part: part["shard"][0]):
            yield from _resolve_shard_requests(shard_parts)

    is_second_pass = expr("explode(array(false, true))")
    two_pass_df = requests_df.repartition("shard").withColumn("again", is_second_pass)
    return map_batches(
        two_pass_df.sortWithinPartitions("shard", "again"),
        resolve_partition,
        _COUNT_RESPONSE_SCHEMA,
    )


def _resolve_shard_requests(parts: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    key_index, totals = pd.Index([], np.int64), np.empty((2, 0), np.int64)
    for part in parts:
        deltas, offsets = varints.unpack(part["keys"])
        # The prefix sums may overflow, but their differences are still correct.
        prefix_sums = np.cumsum(deltas)
        keys = prefix_sums - np.repeat(
            (prefix_sums - deltas)[offsets[:-1]], np.diff(offsets)
        )
        counts = np.stack(
            [varints.unpack(part[name])[0] for name in ("target", "corpus")]
        )
        if part["again"][0].as_py():
            other_chunk_counts = (
                totals.take(key_index.get_indexer(keys), axis=1) - counts
            )
            yield part["chunk"], part["shard"], *(
                varints.pack(values, offsets) for values in other_chunk_counts
            )
        else:
            codes, key_index = key_index.append(pd.Index(keys)).factorize()
            totals = [
                np.bincount(codes, weights) for weights in np.hstack([totals, counts])
            ]
            totals = np.array(totals, np.int64)
