"""Binary file I/O for tasks, on storage shared by all executors.

An *array file* stores named little-endian arrays, each aligned to 8 bytes, with the first at byte 0. The footer is
a JSON index ``{name: [type, length, offset]}``, the index size as a 4-byte integer, and the magic bytes ``DMA1``.
"""

import json
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from daymill.filesystem import get_hadoop_path, qualify_path

_MAGIC = b"DMA1"


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its fully qualified URI. Raise ``FileExistsError`` if it is not empty."""
    file_system, path = get_hadoop_path(spark, folder)
    if file_system.exists(path) and file_system.listStatusIterator(path).hasNext():
        raise FileExistsError(f"{folder} is not empty")
    file_system.mkdirs(path)
    return qualify_path(spark, folder)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    if uri.startswith("file:") or "://" not in uri:
        return LocalFileSystem(use_mmap=True), re.sub("^file:/+", "/", uri)
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access."""
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_file(path)


@contextmanager
def published(uri: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file, renamed on success so a failed task leaves no partial file at ``uri``."""
    file_system, path = _resolve_uri(uri)
    folder, name = posixpath.split(path)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


@contextmanager
def array_file(uri: str) -> Iterator[Callable[[str, np.ndarray], None]]:
    """Yield a function that appends a named array to a new file. Repeating the last name extends that array."""
    index: dict[str, list] = {}

    def append(name: str, values: np.ndarray) -> None:
        if name not in index:
            stream.write(bytes(-stream.tell() % 8))
            index[name] = [values.dtype.str, 0, stream.tell()]
        index[name][1] += values.size
        stream.write(values.tobytes())

    with published(uri) as stream:
        yield append
        footer = json.dumps(index).encode()
        stream.write(footer + len(footer).to_bytes(4, "little") + _MAGIC)


def load_arrays(uri: str) -> dict[str, np.ndarray]:
    """Load the arrays in a file. They are memory-mapped on a mounted file system, and read into memory otherwise."""
    with open_file(uri) as file:
        data = file.read_buffer()
    trailer = data[-8:].to_pybytes()
    if not trailer.endswith(_MAGIC):
        raise ValueError(f"{uri} is not a complete array file")
    index = json.loads(
        data[-8 - int.from_bytes(trailer[:4], "little") : -8].to_pybytes()
    )
    return {name: np.frombuffer(data, *entry) for name, entry in index.items()}
