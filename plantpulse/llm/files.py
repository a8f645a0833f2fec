"""Binary files that tasks write to and read from the shared folder.

Spark's writers have no format for raw bytes, so tasks write them through
pyarrow's file systems (local, HDFS, S3, GCS).  A task names its file anew at
each attempt and reports it in a row.  The stored rows are the list of valid
files; what a failed attempt left behind is in no list and never read.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark import TaskContext


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def create(uri: str):
    system, path = _resolve(uri)
    return system.open_output_stream(path, compression=None)  # else it compresses again by suffix


def open_for_seeking(uri: str):
    system, path = _resolve(uri)
    return system.open_input_file(path)


def attempt_file(folder: str, suffix: str) -> str:
    """A path for this attempt of the running task."""
    return f"{folder}/part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}{suffix}"
