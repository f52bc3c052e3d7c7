"""Binary files in a folder that all executors share, opened from inside tasks."""

from __future__ import annotations

from typing import BinaryIO

import numpy as np


def _file_system(path: str):
    from pyarrow import fs

    if "://" not in path and not path.startswith("file:"):
        return fs.LocalFileSystem(), path
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def write_file(path: str) -> BinaryIO:
    """A new file to write to; its folder is made where the file system has folders."""
    system, inner = _file_system(path)
    system.create_dir(inner.rpartition("/")[0], recursive=True)
    return system.open_output_stream(inner)


def open_mapped(path: str, dtype: str) -> np.ndarray:
    """The file as a flat array: memory-mapped on a mounted file system, else read from the store."""
    system, inner = _file_system(path)
    if system.type_name == "local":
        size = system.get_file_info(inner).size
        return np.memmap(inner, dtype, "r") if size else np.empty(0, dtype)
    with system.open_input_stream(inner) as source:
        return np.frombuffer(source.read(), dtype)


def read_parquet_file(path: str, columns: list[str] | None = None):
    """One Parquet file of a table, as an Arrow table."""
    import pyarrow.parquet as pq

    system, inner = _file_system(path)
    with system.open_input_file(inner) as source:
        return pq.ParquetFile(source).read(columns)
