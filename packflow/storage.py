"""Filesystem helpers for accessing Spark's input and output directories from Python."""

import os
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import suppress
from urllib.parse import urlsplit

from pyarrow import fs
from pyspark.sql import SparkSession

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def to_absolute_location(location: str) -> str:
    """Return ``location`` as an absolute path or URI."""
    return (
        location.rstrip("/") if urlsplit(location).scheme else os.path.abspath(location)
    )


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path or URI to a filesystem and the path within it."""
    parts = urlsplit(location)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(
            parts.path if parts.scheme else location
        )
    scheme = _ARROW_SCHEMES.get(parts.scheme, parts.scheme)
    return fs.FileSystem.from_uri(parts._replace(scheme=scheme).geturl().rstrip("/"))


def exists(filesystem: fs.FileSystem, path: str) -> bool:
    """Return whether a file or directory exists."""
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def children(
    filesystem: fs.FileSystem, path: str, recursive: bool = False
) -> list[fs.FileInfo]:
    """List a directory's entries, or return an empty list if it does not exist."""
    selector = fs.FileSelector(path, allow_not_found=True, recursive=recursive)
    return filesystem.get_file_info(selector)


def walk(
    filesystem: fs.FileSystem, path: str, recursive: bool
) -> Iterator[tuple[str, int | None]]:
    """Yield the path and size of each directory entry; the size is ``None`` for subdirectories.

    Local and mounted disks are listed lazily. Other stores list one full directory at a time.
    """
    for entry, size in _entries(filesystem, path):
        yield entry, size
        if recursive and size is None:
            yield from walk(filesystem, entry, recursive)


def _entries(filesystem: fs.FileSystem, path: str) -> Iterator[tuple[str, int | None]]:
    if not isinstance(filesystem, fs.LocalFileSystem):
        yield from ((entry.path, entry.size) for entry in children(filesystem, path))
        return
    with suppress(FileNotFoundError, NotADirectoryError), os.scandir(path) as entries:
        for entry in entries:
            # The transport may rename a file while its directory is being listed.
            with suppress(FileNotFoundError):
                yield entry.path, entry.stat().st_size if entry.is_file() else None


def create_if_absent(spark: SparkSession, location: str, content: bytes) -> bool:
    """Atomically create a file unless it exists; only one concurrent writer succeeds.

    Uses a hard link on local and mounted disks. Elsewhere it uses Hadoop's rename, which never
    overwrites. The rename is atomic on HDFS, but not on every object store.
    """
    filesystem, target = resolve_filesystem(location)
    temp_suffix = f".{uuid.uuid4().hex}.draft"
    filesystem.create_dir(posixpath.dirname(target))
    with filesystem.open_output_stream(target + temp_suffix) as stream:
        stream.write(content)
    if not isinstance(filesystem, fs.LocalFileSystem):
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_fs = hadoop_path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        return hadoop_fs.rename(
            hadoop_path(location + temp_suffix), hadoop_path(location)
        )
    try:
        os.link(target + temp_suffix, target)
    except FileExistsError:
        return False
    finally:
        os.unlink(target + temp_suffix)
    return True
