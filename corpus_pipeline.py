"""Corpus pipeline: language ID, deduplication, decontamination, mixing and tokenization.

Each stage consumes the full output of the previous one. All but the last preserve their input
columns, including extra ones. Every stage operates on whole documents and returns an empty
DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from policylake.llm.decontamination import Benchmark
from policylake.llm.frames import stored
from policylake.llm.language_id import fit_language_model, filter_identified_documents
from policylake.llm.minhash import MinHash
from policylake.llm.mixing import Mixture, build_corpus_marginals, word_count
from policylake.llm.near_duplicates import drop_near_duplicates
from policylake.llm.pieces import resolve_tokenizer_path
from policylake.llm.queries import EOS_TOKEN_ID, TRAINING_TOKENIZER, read_table
from policylake.llm.token_files import read_token_files, write_token_files
from policylake.session import build_session
from policylake.storage import Location, create_temp_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and reassign `lang` for every document.

    Drops null and empty texts, texts without letters, and texts whose language is ambiguous. If no
    document is labelled, all are dropped. Duplicate rows are kept or dropped together.
    """
    return filter_identified_documents(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest doc_id in each cluster of documents sharing 80% of their five-word shingles.

    Null ids sort last. Duplicate rows are reduced to one. Texts without words are not clustered.
    """
    return drop_near_duplicates(docs, MinHash(threshold=0.8, shingle_words=5))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing ten consecutive words of a benchmark item, or all of a shorter one.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return Benchmark(read_table(spark, sf_dir, "benchmark")).remove_documents(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the corpus by word count, flattening source, language and topic distributions.

    A null source or language is its own category. Null and empty texts have zero weight. Duplicate
    rows are kept or dropped together.
    """
    return Mixture(docs, build_corpus_marginals(), word_count(col("text"))).sample(docs)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write token files to `output` (default: a temporary directory) and list their documents.

    A null or empty text is encoded as just the EOS token. Null ids sort first. Duplicate rows are
    all written.
    """
    output_dir = Location(spark, output) if output else create_temp_dir(spark)
    write_token_files(
        docs, output_dir, resolve_tokenizer_path(TRAINING_TOKENIZER), EOS_TOKEN_ID
    )
    return read_token_files(output_dir, with_ids=False)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, write_stage) = STAGES
    for _, stage in filter_stages:
        docs = stored(stage(spark, docs, sf_dir))
    return stored(write_stage(spark, docs, sf_dir, output))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token files")
    args = parser.parse_args()
    encoded = run(build_session("corpus-pipeline"), args.data, args.output)
    encoded.agg(count("*").alias("documents"), F.sum("n_tokens").alias("tokens")).show()
