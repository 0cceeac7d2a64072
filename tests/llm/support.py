"""Test data helpers for the corpus tests. All text is synthetic."""

import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession

TABLE_SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
}

SYLLABLES = {
    "north": ("sk", "or", "ång", "vi", "ll", "ø", "ke", "tt"),
    "south": ("ca", "mi", "ño", "za", "lu", "pe", "ía", "do"),
    "east": ("жа", "ко", "ви", "ны", "ст", "ро", "ль", "да"),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "row_key",
        "cell",
        "draw",
        "node",
        "root",
        "group",
        "score",
        "margin",
        "spans",
    ),
    *(
        "items",
        "n_tokens",
        "probability",
        "sampled",
        "digest",
        "key",
        "id",
        "leaf",
        "_key_hash",
    ),
    *("lang_pred", "in_target", "tie", "_source", "with.dot"),
)

# Characters that are easy to mishandle when tokenising, normalising and lower-casing.
_EDGE_CASE_CHARS = (
    *" \n\t\r\x0b\x0c\x1c\x00\x85\xa0 ᠎   　​",
    *"aAzZsté.,!?;:'0_9-́̌İΣß日本あ😀",
    *(
        "  ",
        "\n\n",
        "'s",
        "'ll",
        " the",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
)
edge_case_texts = strategies.lists(
    strategies.sampled_from(_EDGE_CASE_CHARS) | strategies.characters(codec="utf-8"),
    max_size=30,
).map("".join)


def generate_text(seed: int, words: int = 60, language: str = "north") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def replace_random_words(text: str, seed: int, edits: int) -> str:
    """Return the text with `edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_document(doc_id: int | None, text: str | None, **overrides) -> dict:
    defaults = {
        "lang": "north",
        "source": "web",
        "n_chars": None if text is None else len(text),
    }
    return {"doc_id": doc_id, "text": text, **defaults, **overrides}


def make_edge_case_documents() -> list[dict]:
    """Return edge-case documents with unique IDs."""
    texts = [
        None,
        "",
        " \n\t",
        "1 2 3",
        "One",
        "ONE",
        "a\x00b   É<|endoftext|>",
        "x" * 3000,
    ]
    return [
        *(make_document(doc_id, text) for doc_id, text in enumerate(texts)),
        make_document(-7, generate_text(1), lang=None, source=None),
        make_document(2**62, generate_text(1)),
        make_document(20, generate_text(2, words=450_000)),
    ]


def make_documents_with_invalid_ids() -> list[dict]:
    """Return documents with null or duplicate IDs."""
    return [
        *[make_document(30, generate_text(3))] * 3,
        make_document(30, generate_text(4)),
        make_document(None, generate_text(5)),
        make_document(None, generate_text(3)),
        make_document(None, None, lang=None, source=None),
    ]


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a three-partition DataFrame with a corpus table's schema. Missing values are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), TABLE_SCHEMAS[name])
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def write_corpus(data_dir: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Write all corpus tables and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(list(rows_by_table.get(name, ())), schema)
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()
