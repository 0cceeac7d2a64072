"""Shared storage for checkpoints, temp directories and state files on any Hadoop file system."""

import json
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

# Above this many subdirectories Spark launches a listing job, which a stream would run on every poll.
GROUPED_FOLDERS = 32

# Spark's default, Snappy, barely compresses the hashes and IDs that make up most of the stored data.
COMPRESSION = "zstd"

_checkpoint_lock = threading.RLock()


@dataclass(frozen=True)
class Location:
    """A file or directory accessible from every node."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, as required by libraries other than Spark."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.isFile(path)

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def numbered(self, name: str, number: int) -> "Location":
        """Return the location of a numbered subdirectory, creating its parent group directory."""
        group_dir = self / f"{name}_group={number // GROUPED_FOLDERS}"
        group_dir.make_folder()
        return group_dir / f"{name}={number}"

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory. The target must not exist."""
        fs, path = self._resolve()
        if target.exists() or not fs.rename(path, target._resolve()[1]):
            raise OSError(f"could not move {self.path} to {target.path}")

    @contextmanager
    def drafted(self) -> Iterator["Location"]:
        """Yield a hidden staging location and rename it to this path when the block succeeds."""
        staging = (
            Location(self.spark, self.path.rpartition("/")[0])
            / f"_draft-{uuid.uuid4().hex}"
        )
        yield staging
        staging.move_to(self)

    def remove(self) -> None:
        """Recursively delete a directory. Use only on those the caller created in this run."""
        fs, path = self._resolve()
        fs.delete(path, True)

    def names(self) -> list[str]:
        """List the entries visible to Spark, or return an empty list if the directory is missing."""
        return sorted(self._entries())

    def any_name(self) -> str | None:
        """Return one visible entry name, if any, without listing the entire directory."""
        return next(self._entries(), None)

    def load_state(self) -> dict[str, Any]:
        """Load the state last written by `save_state`, or an empty dict if there is none."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return {}
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def save_state(self, state: dict[str, Any]) -> None:
        """Save a small state dict as JSON."""
        self.save(json.dumps(state).encode())

    def save(self, content: bytes) -> None:
        """Write a small file atomically."""
        fs, path = self._resolve()
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        staging_path = hadoop.Path(path.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = fs.create(staging_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        options = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        file_context.rename(staging_path, path, options)

    def _entries(self) -> Iterator[str]:
        fs, path = self._resolve()
        if fs.exists(path):
            listing = fs.listStatusIterator(path)
            while listing.hasNext():
                name = listing.next().getPath().getName()
                if not name.startswith(("_", ".")):
                    yield name

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def get_shared_dir(spark: SparkSession) -> Location:
    """The folder named by spark.checkpoint.dir. Only a local session may do without one."""
    sc = spark.sparkContext
    with _checkpoint_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that every node can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="policylake-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return Location(spark, checkpoint_dir)


def create_temp_dir(spark: SparkSession) -> Location:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    temp_dir = get_shared_dir(spark) / f"policylake-{uuid.uuid4().hex}"
    fs, path = temp_dir._resolve()
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return temp_dir


def snapshot(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    # Re-alias the columns: Spark can fail to join a checkpoint to a DataFrame sharing its attributes.
    return rows.toDF(*rows.columns).checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for a block with multiple actions. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
