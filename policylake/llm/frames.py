"""Shared Spark utilities for the corpus operators."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from importlib.resources import files
from importlib.resources.abc import Traversable
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    inline,
    lit,
    lpad,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from policylake.llm.arrays import sizes_to_offsets
from policylake.operators.joins import lookup
from policylake.storage import create_temp_dir

T = TypeVar("T")
Arrays = Sequence[pa.Array | np.ndarray | Sequence]

# Maximum amount of text a task processes at once. A longer text gets its own chunk.
CHUNK_BYTES = 2**19
CHUNK_ROWS = 4096
BATCH_BYTES = 4 * 2**20
MAX_BROADCAST_ROWS = 1_000_000

_initialized_contexts = weakref.WeakSet()


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return col("`" + name.replace("`", "``") + "`")


def sanitize_text(name: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with the replacement character."""
    return coalesce(make_valid_utf8(column(name)), lit(""))


def row_struct() -> Column:
    """Pack all input columns into a `row` struct to avoid collisions with internal columns."""
    return struct("*").alias("row")


def deterministic_uniform(*cols: Column) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(2**53)


def hash128(*cols: Column) -> Column:
    """Return a 128-bit hash of the columns, wide enough to use as a surrogate key at scale."""
    hashes = (xxhash64(lit(seed), *cols) for seed in (1, 2))
    return concat(*(unhex(lpad(F.hex(hash64), 16, "0")) for hash64 in hashes))


def stored(df: DataFrame) -> DataFrame:
    """Materialize to Parquet in shared storage, which, unlike a checkpoint, supports pruning."""
    path = (create_temp_dir(df.sparkSession) / "rows").path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_narrow(
    wide_df: DataFrame, narrow_df: DataFrame, on: str, how: str = "left"
) -> DataFrame:
    """Join wide text rows to a lookup table with a few fixed-width columns and unique join keys.

    The lookup table is materialized and counted first. If small enough, it is broadcast to avoid
    shuffling the text. Otherwise both sides are shuffled, with hot keys split.
    """
    narrow_df = stored(narrow_df)
    if narrow_df.count() <= MAX_BROADCAST_ROWS:
        return wide_df.join(F.broadcast(narrow_df), on, how)
    return lookup(wide_df, narrow_df, [on], how)


def annotate_text(
    df: DataFrame, text: Column, func: Callable[[pa.Array], Arrays], schema: str
) -> DataFrame:
    """Apply `func` to each chunk of texts and append its output columns, without a shuffle.

    Only the text column is sent to Python. `func` is broadcast, so it can be a method of a
    bounded-size model, and the model's caches persist across tasks.
    """
    broadcast_func = broadcast(df.sparkSession, func)
    build_batch = make_batch_builder(schema)

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_chunk_slices(texts):
                yield build_batch(broadcast_func.value(texts[chunk])).to_struct_array()

    # inline blocks predicate pushdown, which would otherwise evaluate the UDF twice.
    return df.select("*", inline(array(arrow_udf(annotate_batches, schema)(text))))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Arrays]],
    schema: str,
) -> DataFrame:
    """Run mapInArrow with a function that yields array-like columns instead of record batches."""
    prepare_executors(df.sparkSession)
    build_batch = make_batch_builder(schema)
    return df.mapInArrow(lambda batches: map(build_batch, func(batches)), schema)


def make_batch_builder(schema: str) -> Callable[[Arrays], pa.RecordBatch]:
    """Return an executor-side function that converts columns to a record batch with this schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_batch(columns: Arrays) -> pa.RecordBatch:
        arrays = [
            (
                values.cast(dtype)
                if isinstance(values, pa.Array)
                else pa.array(values, dtype)
            )
            for values, dtype in zip(columns, arrow_schema.types, strict=True)
        ]
        return pa.record_batch(arrays, schema=arrow_schema)

    return build_batch


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of a batch, bounded by bytes and row count. Individual texts are never split."""
    offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + chunk_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + CHUNK_ROWS)
        yield slice(start, stop)
        start = stop


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as Python tuples, converting a small slice of each batch at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, 1024):
            yield from zip(
                *(values.to_pylist() for values in batch.slice(start, 1024).columns)
            )


def broadcast(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a bounded-size value that may depend on this library's classes."""
    prepare_executors(spark)
    return spark.sparkContext.broadcast(value)


def prepare_executors(spark: SparkSession) -> None:
    """Ship this package to executors once per context, and cap the Arrow batch size if unset."""
    batch_bytes_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(batch_bytes_key, None) is None:
        spark.conf.set(batch_bytes_key, BATCH_BYTES)
    if spark.sparkContext in _initialized_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        _add_sources(archive, files("policylake"), "policylake")
    zip_path = create_temp_dir(spark) / f"policylake-{uuid.uuid4().hex}.zip"
    zip_path.save(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.uri())
    _initialized_contexts.add(spark.sparkContext)


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, name: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{name}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{name}/{entry.name}", entry.read_bytes())
