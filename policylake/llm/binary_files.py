"""Task-side file I/O on shared storage, for formats that Spark has no writer for."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext

from policylake.storage import Location


def create_output_dir(output_dir: Location) -> str:
    """Create the output directory and return its URI. Never overwrites existing output."""
    if output_dir.any_name() is not None:
        raise FileExistsError(f"{output_dir.path} is not empty")
    output_dir.make_folder()
    return output_dir.uri()


def get_task_file_name() -> str:
    """Return a file name for this partition that is stable across task attempts."""
    return f"part-{TaskContext.get().partitionId():07d}"


@contextmanager
def new_file(dir_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success.

    A lost executor leaves no partial file under the final name. The content must be deterministic,
    since any task attempt may be the last to commit.
    """
    fs, dir_path = FileSystem.from_uri(dir_uri)
    temp_path = f"{dir_path}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    fs.move(temp_path, f"{dir_path}/{name}")


def open_file(dir_uri: str, name: str) -> pa.NativeFile:
    """Open a file for range reads."""
    fs, dir_path = FileSystem.from_uri(dir_uri)
    return fs.open_input_file(f"{dir_path}/{name}")
