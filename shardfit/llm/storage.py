"""File I/O helpers for tasks that read and write a directory shared by all executors."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from shardfit.runtime import new_run_dir


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and a path within it."""
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory in shared storage and delete it when the ``with`` block exits."""
    directory = new_run_dir(spark, purpose)
    filesystem, path = locate(directory)
    filesystem.create_dir(path)
    try:
        yield directory
    finally:
        filesystem.delete_dir(path)


class AtomicFile:
    """A file written under a unique hidden name and renamed on commit, so readers never see a partial write."""

    def __init__(self, directory: str):
        self._system, self._folder = locate(directory)
        self._system.create_dir(self._folder)
        self._path = f"{self._folder}/.{uuid.uuid4().hex}.pending"
        self.stream = self._system.open_output_stream(self._path, compression=None)

    def commit(self, name: str) -> None:
        """Close the file and rename it to ``name``, overwriting any output from an earlier attempt."""
        self.stream.close()
        self._system.move(self._path, f"{self._folder}/{name}")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading raw bytes, without decompression."""
    filesystem, path = locate(uri)
    return filesystem.open_input_file(path)


def write_arrays(directory: str, name: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write named arrays, flattened, to a single uncompressed Arrow IPC file."""
    batch = pa.record_batch(
        {
            key: pa.LargeListArray.from_arrays([0, a.size], a.ravel())
            for key, a in arrays.items()
        }
    )
    file = AtomicFile(directory)
    with pa.ipc.new_file(file.stream, batch.schema) as writer:
        writer.write_batch(batch)
    file.commit(name)


def mmap_arrays(directory: str, name: str) -> dict[str, np.ndarray]:
    """Load arrays written by :func:`write_arrays`. Local files are memory-mapped and remote files are downloaded."""
    filesystem, path = locate(f"{directory}/{name}")
    with (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    ) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {key: batch[key].values.to_numpy() for key in batch.schema.names}
