"""Binary files that tasks write to and read from the shared work folder."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark import TaskContext


def create(folder: str, suffix: str) -> tuple[str, "fs.NativeFile"]:
    """A new file for the running task attempt: its path and an open stream.

    Each attempt has a file of its own, so what a lost executor left is never taken for a result.
    """
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}{suffix}"
    return f"{folder}/{name}", store.open_output_stream(f"{path}/{name}", compression=None)


def open_file(path: str) -> "fs.NativeFile":
    store, inner = fs.FileSystem.from_uri(path)
    return store.open_input_file(inner)
