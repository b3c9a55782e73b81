"""Binary files on the shared work folder, read and written by tasks.

Spark's writers store tables, not archives or raw id payloads.  Tasks write
those through pyarrow's file systems, which know local mounts, HDFS and the
object stores, under a name of their own for every attempt.  Only names that
reach a stored result count, so a repeated or lost task leaves no half-written
file in use.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs


def unique_path(folder: str, stem: str, suffix: str) -> str:
    return f"{folder}/{stem}-{uuid.uuid4().hex}{suffix}"


def write_stream(uri: str) -> pa.NativeFile:
    """Open a new file for writing, bytes as they are; its folder is made if missing."""
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None, buffer_size=1 << 20)


def read_stream(uri: str) -> pa.NativeFile:
    """Open a file for reading from its start to its end, bytes as they are."""
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_stream(path, compression=None, buffer_size=1 << 20)


def read_at(uri: str) -> pa.NativeFile:
    """Open a file for reading at any offset."""
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_file(path)
