"""Queries that run each operator with its standard settings over the full tables in a directory.

The directory contains documents, embeddings, pages, benchmark and labels, each as <name>.parquet.
Queries that write files use a temporary directory in shared storage.
"""

from datetime import UTC, datetime
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from policylake.llm.capture_index import CaptureIndex, write_index
from policylake.llm.cross_entropy import cross_entropy_difference
from policylake.llm.decontamination import Benchmark
from policylake.llm.language_id import fit_language_model, identify_languages
from policylake.llm.minhash import MinHash
from policylake.llm.mixing import Mixture, build_corpus_marginals, word_count
from policylake.llm.near_duplicates import find_near_duplicate_groups
from policylake.llm.neighbours import find_nearest_neighbours
from policylake.llm.pieces import resolve_tokenizer_path
from policylake.llm.token_counts import count_tokens
from policylake.llm.token_files import read_token_files, write_token_files
from policylake.llm.warc import read_records, write_archives
from policylake.storage import Location, create_temp_dir

TRAINING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet((Location(spark, data_dir) / f"{name}.parquet").path)


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL for the named query. It is not designed to scale."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def is_held_out(row_id: Column) -> Column:
    """Return whether a row is in the 20% holdout set excluded from model training."""
    return crc32(row_id.cast("string")) % 5 == 0


def packed_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as Simple-8b token files and read back a summary per document."""
    output_dir = create_temp_dir(spark)
    tokenizer_path = resolve_tokenizer_path(TRAINING_TOKENIZER)
    write_token_files(
        read_table(spark, sf_dir, "documents"), output_dir, tokenizer_path, EOS_TOKEN_ID
    )
    return read_token_files(output_dir, with_ids=False)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding, with a target recall of 0.95."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 50 = 0"), k=5, recall=0.95
    )


def raked_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return sampling decisions that keep half the words and rebalance source, language and topic."""
    documents = read_table(spark, sf_dir, "documents")
    return Mixture(
        documents, build_corpus_marginals(), word_count(col("text"))
    ).decisions(documents)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents that share at least 85% of their five-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), MinHash(threshold=0.85)
    )


def quality_likeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference between the high-quality set and the corpus."""
    high_quality = read_table(spark, sf_dir, "labels").filter("quality = 1")
    return cross_entropy_difference(
        read_table(spark, sf_dir, "documents"), high_quality
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on the non-holdout documents."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = is_held_out(col("doc_id"))
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark, as matched words and items."""
    benchmark = Benchmark(read_table(spark, sf_dir, "benchmark"))
    return benchmark.find(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive and index all pages, then look up every URL and return the matching WARC records."""
    pages = read_table(spark, sf_dir, "pages")
    output_dir = create_temp_dir(spark)
    archive_dir = output_dir / "archives"
    index_dir = output_dir / "index"
    write_index(write_archives(pages, archive_dir, datetime.now(UTC)), index_dir)
    records = read_records(archive_dir, CaptureIndex(index_dir).find_urls(pages))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context length."""
    documents = read_table(spark, sf_dir, "documents")
    counts = count_tokens(documents, resolve_tokenizer_path(COUNTING_TOKENIZER))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)
