"""Binary files in shared storage, as tasks read and write them."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem


@contextmanager
def create(path: str) -> Iterator[pa.NativeFile]:
    """Write a file that gets its name only when it is complete.

    A lost task leaves at most a hidden draft behind, and its next attempt writes the file anew.
    """
    system, location = FileSystem.from_uri(path)
    folder = posixpath.dirname(location)
    draft = f"{folder}/.{uuid.uuid4().hex}.draft"
    system.create_dir(folder)
    with system.open_output_stream(
        draft, compression=None, buffer_size=1024 * 1024
    ) as stream:
        yield stream
    system.move(draft, location)


def open_file(path: str) -> pa.NativeFile:
    system, location = FileSystem.from_uri(path)
    return system.open_input_file(location)
