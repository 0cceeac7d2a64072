"""Parquet tables with a declared schema and partition layout.

Streams and backfills deliver rows at least once. Writers append instead of updating files in place,
and readers deduplicate to the latest version of each key, which makes every write idempotent.

Spark's file committer does not isolate concurrent writers to one directory, so a table supports one
writer at a time. The exception is a load that writes directly to the month partition directories
while a stream is running.
"""

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import reduce
from operator import or_
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import asc, coalesce, col, desc, lit, sha1, when

from policylake.functions.times import (
    timestamp_lit,
    to_year_month,
    month_of,
    shift_clamped,
    utc_now,
    in_time_range,
)
from policylake.operators.sizes import repartition_by_range
from policylake.operators.versions import first_by_key
from policylake.schemas import TIME, Columns, to_ddl
from policylake.session import create_small_df
from policylake.sources.dataset import stream_files
from policylake.storage import COMPRESSION, Location, snapshot

AUDIT_COLUMNS = {
    "run_no": "int",
    "batch_no": "bigint",
    "ingested_at": TIME,
    "deleted": "boolean",
}
MAX_SCANNED_RANGES = 64


class ColumnMismatchError(ValueError):
    """Raised when column names or types do not match the target schema."""


class Replaceable(Protocol):
    """The target of a full load: a stored table or a database table."""

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with the given rows."""


@dataclass(frozen=True)
class MonthPartitioning:
    """Partitioning by the calendar month of a timestamp column."""

    column: str
    name = "month"
    kind = "int"

    def of(self, value: Column) -> Column:
        return month_of(value)


@dataclass(frozen=True)
class ValuePartitioning:
    """Partitioning by the value of a string column.

    Values other than short lowercase words are hashed, because Spark would convert '' to null
    and some file systems are case-insensitive.
    """

    column: str
    name = "part"
    kind = "string"

    def of(self, value: Column) -> Column:
        return when(value.rlike(r"\A[a-z]{1,32}\z"), value).otherwise(sha1(value))


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key and file layout.

    Deduplication keeps the highest version of each key, or the lowest if `keeps_first` is set.
    """

    columns: Columns
    key: tuple[str, ...] = ()
    version: tuple[str, ...] = ()
    keeps_first: bool = False
    folders: MonthPartitioning | ValuePartitioning | None = None
    sort_by: tuple[str, ...] = ()
    bloom_filter_on: str | None = None


def get_distinct_months(df: DataFrame, time_col: str) -> list[int]:
    """Return the sorted distinct months of a timestamp column as yyyyMM."""
    return sorted(
        month for (month,) in df.select(month_of(time_col)).distinct().collect()
    )


def align_to_schema(df: DataFrame, columns: Columns, target: str) -> DataFrame:
    """Reorder columns to match the target schema. Raise on a name or type mismatch."""
    _validate_columns(dict(df.dtypes), columns, f"rows for {target}")
    return df.selectExpr(*(f"`{name}`" for name in columns))


class StoredTable:
    """A directory of Parquet files that share the declared schema."""

    def __init__(self, location: Location, spec: TableSpec) -> None:
        self.spark = location.spark
        self.location = location
        self.spec = spec
        self.columns = dict(spec.columns)
        self.rank = spec.version
        self._state = location / "_state.json"
        self._verified = False

    def exists(self) -> bool:
        """Return whether anything has been written to the table."""
        return self.location.any_name() is not None

    def run_no(self) -> int:
        """Return the number of runs (loads, new streams and repairs) started on this table."""
        return self._state.load_state().get("run_no", 0)

    def begin_run(self) -> int:
        """Increment and return the run number."""
        run_no = self.run_no() + 1
        self._state.save_state({"run_no": run_no})
        return run_no

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read all stored rows, or a time range using month partition pruning."""
        if start is None and end is None:
            return self._scan()
        month = col(MonthPartitioning.name)
        predicate = in_time_range(self.spec.folders.column, start, end)
        if start is not None:
            predicate &= month >= month_of(timestamp_lit(start))
        if end is not None:
            predicate &= month <= month_of(
                timestamp_lit(end - timedelta(microseconds=1))
            )
        return self._scan(predicate)

    def read_months(self, months: Collection[int]) -> DataFrame:
        """Read the given month partitions (yyyyMM)."""
        return self._scan(col(MonthPartitioning.name).isin(list(months)))

    def read_periods(
        self, starts: Collection[datetime], length_seconds: int
    ) -> DataFrame:
        """Read a superset of the rows whose partitioning timestamp falls in the given periods.

        Month partitions are pruned and the ranges are pushed down, so sorted files between periods
        are skipped. If there are too many ranges, they are merged across the shortest gaps.
        """
        lower_bounds = sorted(starts)
        length = timedelta(seconds=length_seconds)
        upper_bounds = [
            shift_clamped(lower, length - timedelta.resolution)
            for lower in lower_bounds
        ]
        gaps = sorted(
            (lower_bounds[i] - upper_bounds[i - 1], i)
            for i in range(1, len(lower_bounds))
        )
        splits = sorted(
            i for gap, i in gaps[1 - MAX_SCANNED_RANGES :] if gap > timedelta.resolution
        )
        time_col = col(self.spec.folders.column)
        range_predicates = (
            time_col.between(
                timestamp_lit(lower_bounds[start]), timestamp_lit(upper_bounds[end - 1])
            )
            & col(MonthPartitioning.name).between(
                to_year_month(lower_bounds[start]), to_year_month(upper_bounds[end - 1])
            )
            for start, end in zip([0, *splits], [*splits, len(lower_bounds)])
            if end
        )
        return self._scan(reduce(or_, range_predicates, lit(False)))

    def read_value(self, value: str) -> DataFrame:
        """Read the rows whose partitioning column equals `value`."""
        partitioning = self.spec.folders
        partition_filter = col(partitioning.name) == partitioning.of(lit(value))
        return self._scan(partition_filter & (col(partitioning.column) == value))

    def months(self) -> list[int]:
        """List the existing month partitions."""
        return [int(name.partition("=")[2]) for name in self.location.names()]

    def as_stored(self) -> DataFrame:
        """Read the table with the schema inferred from its files instead of the declared one."""
        return self.spark.read.parquet(self.location.path)

    def tail(self) -> DataFrame:
        """Stream the existing rows and any that are appended later."""
        self.location.make_folder()
        return stream_files(self.location, self.columns)

    def merged(self, df: DataFrame) -> DataFrame:
        """Deduplicate to the current row per key. `df` must include all versions of its keys."""
        order = map(asc if self.spec.keeps_first else desc, self.rank)
        return first_by_key(df, self.spec.key, order) if self.spec.key else df

    def current(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Return the deduplicated view of the table, with one row per key."""
        return self.merged(self.read(start, end))

    def append(self, df: DataFrame, bulk: bool = False) -> None:
        """Append rows. Bulk loads are sorted across files, other writes only within each file."""
        self._writer(df, bulk).mode("append").parquet(self.location.path)

    def append_by_month(self, df: DataFrame) -> None:
        """Bulk append with one job per month, avoiding a concurrent stream's staging files."""
        time_col = self.spec.folders.column
        partition_spec = replace(self.spec, columns=self.columns, folders=None)
        for month in get_distinct_months(df, time_col):
            partition = StoredTable(
                self.location / f"{MonthPartitioning.name}={month}", partition_spec
            )
            partition.append(df.filter(month_of(time_col) == month), bulk=True)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table. Existing data is kept until the new rows are fully computed."""
        run_no = self.run_no() + 1
        if not self.exists():
            self.append(df, bulk=True)
        elif self.spec.folders:
            self._replace_folders(df, self.location.names())
        else:
            self._writer(snapshot(df), bulk=True).mode("overwrite").parquet(
                self.location.path
            )
        self._state.save_state({"run_no": run_no})

    def replace_months(self, df: DataFrame, months: Collection[int]) -> None:
        """Overwrite the given month partitions, leaving the others untouched."""
        if months:
            self._replace_folders(
                df, [f"{MonthPartitioning.name}={month}" for month in months]
            )

    def _scan(self, predicate: Column | None = None) -> DataFrame:
        if not self.exists():
            return create_small_df(self.spark, [], self.columns)
        partitioning = self.spec.folders
        columns = (
            {**self.columns, partitioning.name: partitioning.kind}
            if partitioning
            else self.columns
        )
        df = self.spark.read.schema(to_ddl(columns)).parquet(self.location.path)
        df = df if predicate is None else df.filter(predicate)
        return df.selectExpr(*(f"`{name}`" for name in self.columns))

    def _replace_folders(self, df: DataFrame, partition_names: list[str]) -> None:
        """Overwrite partitions. Spark stages the new files and commits them once all are written."""
        old_files = {
            name: (self.location / name).any_name() for name in partition_names
        }
        writer = self._writer(df, bulk=True).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.location.path)
        # Dynamic overwrite skips partitions with no new rows, so clear those explicitly.
        for name, old_file in old_files.items():
            if old_file and (self.location / name / old_file).exists():
                empty_df = create_small_df(self.spark, [], self.columns)
                empty_df.write.mode("overwrite").parquet((self.location / name).path)

    def _writer(self, df: DataFrame, bulk: bool) -> DataFrameWriter:
        self._verify_target()
        df = align_to_schema(df, self.columns, self.location.path)
        partitioning = self.spec.folders
        sort_cols = list(self.spec.sort_by)
        if partitioning:
            df = df.withColumn(
                partitioning.name, partitioning.of(col(partitioning.column))
            )
            sort_cols.insert(0, partitioning.name)
        if bulk and self.spec.sort_by:
            df = repartition_by_range(df, sort_cols)
        writer = (df.sortWithinPartitions(*sort_cols) if sort_cols else df).write
        writer = writer.option("compression", COMPRESSION)
        if self.spec.bloom_filter_on:
            writer = writer.options(**_bloom_filter_options(self.spec.bloom_filter_on))
        return writer.partitionBy(partitioning.name) if partitioning else writer

    def _verify_target(self) -> None:
        """Validate the stored schema to avoid appending to or overwriting unrelated data."""
        if not self._verified and self.exists():
            stored_columns = dict(self.as_stored().dtypes)
            if self.spec.folders:
                stored_columns.pop(self.spec.folders.name, None)
            _validate_columns(
                stored_columns, self.columns, f"the files in {self.location.path}"
            )
        self._verified = True


class VersionedTable(StoredTable):
    """A merge-on-read table that is updated by appending newer versions of its keys.

    Audit columns record the table's run number at write time, the batch number and the ingest time.
    A later run takes precedence even though batch numbers reset when a stream loses its checkpoint.
    A stream that continues after a backfill adopts that run number, so its rows are not superseded.
    """

    def __init__(self, location: Location, spec: TableSpec) -> None:
        super().__init__(location, spec)
        self.columns.update(AUDIT_COLUMNS)
        self.rank = ("run_no", *spec.version, "batch_no", "ingested_at")

    def merged(self, df: DataFrame) -> DataFrame:
        return super().merged(df).filter("NOT deleted").drop("deleted")

    def current_sql(self) -> str:
        """Return a SQL query for the current rows that lists the table's files on each execution.

        If the table has no files, an empty one is written so that the query can infer the schema.
        """
        if not self.exists():
            partition_dir = self.location / f"{self.spec.folders.name}=0"
            create_small_df(self.spark, [], self.columns).write.parquet(
                partition_dir.path
            )
        key = ", ".join(self.spec.key)
        order_by = ", ".join(f"{name} DESC" for name in self.rank)
        return f"""SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) AS place
            FROM parquet.`{self.location.path.replace("`", "``")}`
        ) WHERE place = 1 AND NOT deleted"""

    def contents(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Return the current rows without audit columns."""
        return self.current(start, end).drop(*AUDIT_COLUMNS)

    def upsert(self, df: DataFrame, batch_no: int = -1) -> None:
        """Append rows as new versions. A row with `deleted` set is a tombstone for its key."""
        self.append(_add_audit_columns(df, self.run_no(), batch_no))

    def load(self, df: DataFrame, beside_stream: bool = False) -> int:
        """Bulk upsert rows in a new run and return the run number."""
        run_no = self.begin_run()
        if beside_stream:
            self.append_by_month(_add_audit_columns(df, run_no))
        else:
            self.append(_add_audit_columns(df, run_no), bulk=True)
        return run_no

    def reload(self, df: DataFrame) -> None:
        """Overwrite the table in a new run."""
        self.replace(_add_audit_columns(df, self.run_no() + 1))

    def apply(self, changes: DataFrame, batch_no: int = -1) -> None:
        """Apply the inserts, updates and deletes produced by `diff_by_key`.

        These rows have no source message, so their version columns are null.
        """
        upserts = (
            changes.filter("merge_action != 'keep'")
            .withColumn("values", coalesce("new", "old"))
            .selectExpr(
                *self.spec.key,
                "values.*",
                *(
                    f"cast(NULL AS {self.columns[name]}) AS {name}"
                    for name in self.spec.version
                ),
                "merge_action = 'delete' AS deleted",
            )
        )
        self.upsert(upserts, batch_no)

    def compact(self, months: Collection[int] | None = None) -> None:
        """Rewrite the table or the given months, dropping superseded versions and tombstones."""
        stored_df = self.read() if months is None else self.read_months(months)
        current_df = self.merged(stored_df).withColumn("deleted", lit(False))
        if months is None:
            self.replace(current_df)
        else:
            self.replace_months(current_df, months)


class DimensionTable:
    """A table that can be fully refreshed while streams are reading it.

    Each load is written to its own directory and published only when complete, so readers never
    see a partial load. Older directories are retained for readers that are still using them.
    """

    def __init__(self, location: Location, spec: TableSpec) -> None:
        self.location = location
        self.spec = spec
        self._state = location / "_state.json"

    def load_no(self) -> int:
        """Return the current load number (1-based), or 0 before the first load."""
        return self._state.load_state().get("load_no", 0)

    def latest(self) -> StoredTable:
        """Return the table for the latest published load."""
        return self._load(self.load_no())

    def read(self) -> DataFrame:
        """Read the latest load. The result remains readable after subsequent loads."""
        return self.latest().read()

    def replace(self, df: DataFrame) -> None:
        """Replace the table by writing and publishing a new load."""
        load_no = self.load_no() + 1
        self._load(load_no).replace(df)
        self._state.save_state({"load_no": load_no})

    def _load(self, load_no: int) -> StoredTable:
        return StoredTable(self.location / f"load={load_no}", self.spec)


class StreamBuffer:
    """A buffer between two streams. Each batch is published atomically and exactly once."""

    def __init__(self, location: Location, columns: Columns) -> None:
        self.location, self.columns = location, columns

    def pass_on(self, df: DataFrame, batch_no: int) -> None:
        batch_dir = self.location.numbered("batch", batch_no)
        # Older warehouses store batches without a group directory.
        if (
            not batch_dir.exists()
            and not (self.location / f"batch={batch_no}").exists()
        ):
            with batch_dir.drafted() as staging_dir:
                align_to_schema(df, self.columns, self.location.path).write.parquet(
                    staging_dir.path
                )

    def read(self) -> DataFrame:
        if self.location.any_name() is None:
            return create_small_df(self.location.spark, [], self.columns)
        reader = self.location.spark.read.schema(to_ddl(self.columns))
        return reader.option("recursiveFileLookup", True).parquet(self.location.path)

    def tail(self) -> DataFrame:
        return StoredTable(self.location, TableSpec(self.columns)).tail()


def _add_audit_columns(df: DataFrame, run_no: int, batch_no: int = -1) -> DataFrame:
    """Add any missing audit columns. A `batch_no` of -1 indicates a batch job."""
    defaults = {
        "run_no": lit(run_no),
        "batch_no": lit(batch_no).cast("bigint"),
        "ingested_at": timestamp_lit(utc_now()),
        "deleted": lit(False),
    }
    existing_cols = df.columns
    return df.withColumns(
        {name: defaults[name] for name in defaults if name not in existing_cols}
    )


def _validate_columns(actual: Columns, expected: Columns, subject: str) -> None:
    missing = {
        name: dtype for name, dtype in expected.items() if actual.get(name) != dtype
    }
    extra = {
        name: dtype for name, dtype in actual.items() if expected.get(name) != dtype
    }
    if missing or extra:
        raise ColumnMismatchError(
            f"{subject} lack [{to_ddl(missing)}] and have [{to_ddl(extra)}]"
        )


def _bloom_filter_options(column: str) -> dict[str, str]:
    """Return writer options for a Bloom filter per row group with a 1% false positive rate.

    Dictionary encoding is disabled because Parquet omits the filter for dictionary-encoded columns.
    """
    return {
        f"parquet.bloom.filter.enabled#{column}": "true",
        f"parquet.bloom.filter.fpp#{column}": "0.01",
        "parquet.bloom.filter.adaptive.enabled": "true",
        f"parquet.enable.dictionary#{column}": "false",
    }
