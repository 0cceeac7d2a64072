"""Read and write relational tables over JDBC. The JDBC driver JAR must be on the classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col

from policylake.schemas import Columns
from policylake.sources.tables import ColumnMismatchError
from policylake.storage import snapshot

FETCH_ROWS = 10_000
INSERT_ROWS = 5_000


@dataclass(frozen=True)
class Database:
    """JDBC connection settings, including the maximum number of concurrent connections.

    `options` (credentials, isolation level, etc.) are passed through to Spark's JDBC source.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def table(self, name: str) -> "DatabaseTable":
        return DatabaseTable(self, name)

    def query(self, sql: str) -> DataFrame:
        """Load the result of a query written in the database's SQL dialect."""
        return self.reader().option("query", sql).load()

    def reader(self) -> DataFrameReader:
        defaults = {"fetchsize": FETCH_ROWS, "preferTimestampNTZ": True}
        return self.spark.read.format("jdbc").options(
            **{**defaults, **self.options}, url=self.url
        )


@dataclass(frozen=True)
class DatabaseTable:
    """An existing database table."""

    database: Database
    name: str

    def as_stored(self) -> DataFrame:
        """Read the table with the schema reported by the database."""
        return self.database.reader().option("dbtable", self.name).load()

    def read(
        self, columns: Columns, partition_column: str, above: int | None = None
    ) -> DataFrame:
        """Read the declared columns in parallel, range-partitioned on an integer column.

        If set, `above` is an exclusive lower bound on that column, and the partition ranges
        cover only the matching rows.
        """
        reader = self.database.reader().option("dbtable", self.name)
        min_value, max_value = self.bounds(partition_column)
        if max_value is not None:
            reader = reader.options(
                partitionColumn=partition_column,
                lowerBound=(
                    min_value
                    if above is None
                    else min(max(min_value, above), max_value)
                ),
                upperBound=max_value,
                numPartitions=self.database.connections,
            )
        df = (
            reader.load()
            if above is None
            else reader.load().filter(col(partition_column) > above)
        )
        return df.select(
            *(col(name).cast(dtype).alias(name) for name, dtype in columns.items())
        )

    def bounds(self, column: str) -> tuple[int | None, int | None]:
        """Return a column's minimum and maximum, pushing the aggregation down to the database."""
        sql = f"SELECT MIN({column}) AS low_value, MAX({column}) AS high_value FROM {self.name}"
        return tuple(self.database.query(sql).first())

    def append(self, df: DataFrame) -> None:
        """Insert rows by column name; omitted columns get their defaults.

        Task retries insert duplicate rows, so the table must deduplicate by key.
        """
        self._write(df, "append")

    def replace(self, df: DataFrame) -> None:
        """Materialize the DataFrame, then overwrite the table with it.

        Spark truncates MySQL and PostgreSQL tables. If it cannot truncate safely, it drops and
        recreates the table.
        """
        self._write(snapshot(df), "overwrite")

    def _write(self, df: DataFrame, mode: str) -> None:
        table_columns = {name.lower() for name in self.as_stored().columns}
        unknown_columns = [
            name for name in df.columns if name.lower() not in table_columns
        ]
        if unknown_columns:
            raise ColumnMismatchError(
                f"{self.name} has no column named {', '.join(unknown_columns)}"
            )
        options = {
            "batchsize": INSERT_ROWS,
            "numPartitions": self.database.connections,
            "truncate": True,
            **self.database.options,
        }
        writer = df.write.format("jdbc").options(**options, url=self.database.url)
        writer.option("dbtable", self.name).mode(mode).save()
