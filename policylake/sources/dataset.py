"""Read input tables from a directory that stores each one as <name>.parquet."""

import re
from collections.abc import Callable, Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from policylake.schemas import (
    INPUT_TABLES,
    ORDER_TABLES,
    PRODUCT_TABLES,
    Columns,
    to_ddl,
)
from policylake.storage import Location


class LazyTables(Mapping[str, DataFrame]):
    """A mapping of table names to DataFrames, loaded on access so unused tables need not exist."""

    def __init__(self, loaders: Mapping[str, Callable[[], DataFrame]]) -> None:
        self.openers = loaders

    def __getitem__(self, name: str) -> DataFrame:
        return self.openers[name]()

    def __iter__(self) -> Iterator[str]:
        return iter(self.openers)

    def __len__(self) -> int:
        return len(self.openers)


class Dataset(LazyTables):
    """The input tables in a directory, read with their declared schemas."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        super().__init__({name: partial(self._open, name) for name in INPUT_TABLES})
        self.spark = spark
        self.folder = Location(spark, base_path)

    def _open(self, name: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
            self.location(name).path
        )

    def location(self, name: str) -> Location:
        return self.folder / f"{name}.parquet"

    def as_stored(self, name: str) -> DataFrame:
        """Read the table with the schema of its Parquet files instead of the declared schema."""
        return self.spark.read.parquet(self.location(name).path)

    def stream(self, name: str) -> DataFrame:
        """Stream the table's existing and newly arriving files."""
        return stream_files(self.location(name), INPUT_TABLES[name])

    def order_tables(self) -> dict[str, DataFrame]:
        """Return the financial table and the four product tables, keyed by table name."""
        return {name: self[name] for name in ORDER_TABLES}

    def products(self) -> dict[str, DataFrame]:
        """Return the four product tables, keyed by product type."""
        return {product: self[name] for product, name in PRODUCT_TABLES.items()}


def stream_files(
    location: Location, columns: Columns, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a single Parquet file, or a directory of them recursively."""
    reader = location.spark.readStream.schema(to_ddl(columns)).option(
        "recursiveFileLookup", True
    )
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The streaming file source only accepts a single file if its path is a glob pattern.
    path = (
        re.sub(r"(.)\Z", r"[\1]", location.path)
        if location.is_file()
        else location.path
    )
    return reader.parquet(path)
