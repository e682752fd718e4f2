"""Files that tasks write and read themselves in the folder all executors share.

Spark's own readers and writers handle tables; these helpers are for files in
other formats, such as archives and lookup arrays. Paths are URIs as Spark
writes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyarrow import fs


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a URI; a path without a scheme is a mounted folder."""
    scheme, separator, rest = uri.partition("://")
    if not separator:
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(f"{scheme.replace('s3a', 's3')}://{rest}")


def remove_folder(uri: str) -> None:
    """Delete a folder of intermediate files that this run wrote and no longer reads."""
    system, path = open_folder(uri)
    system.delete_dir(path)


def publish(uri: str, write: Callable) -> int:
    """Write a file under a passing name and move it into place, so that repeated attempts leave one whole file."""
    system, path = open_folder(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    passing = f"{path}.{uuid.uuid4().hex}"
    with system.open_output_stream(passing, compression=None) as out:
        write(out)
        size = out.tell()
    system.move(passing, path)
    return size
