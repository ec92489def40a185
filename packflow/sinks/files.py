"""Publish files under exact names, which Spark's built-in writers do not support.

Executors write each file to a spool directory, then move it to its target path. Devices never see
a partially written file, and because the move removes the spooled copy, a retried task or resumed
job cannot publish a file twice. The spool must be on the same filesystem as the target.
"""

import codecs
import hashlib
import posixpath
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, partial
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from packflow import storage
from packflow.session import capped, materialize

_FILES_PER_BATCH = 1000
_SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": 1 << 22}


def spool_files(
    parts: DataFrame, keys: Sequence[str], spool_dir: str, code_page: str = "utf-8"
) -> DataFrame:
    """Group ``file_text`` parts by the string columns ``keys`` and spool one file per group.

    Parts are streamed in ``part_no`` order, so a file need not fit in memory. Returns the keys,
    ``spooled`` (the path relative to the spool), ``byte_count`` and ``sha256``. Writing is lazy and
    each evaluation writes under new names, so materialize the result once.
    """
    codecs.lookup(code_page)
    string_cols = [*keys, "spooled", "sha256"]
    schema = ", ".join(
        [*(f"{name} string" for name in string_cols), "byte_count bigint"]
    )
    write_partition = partial(
        _spool, keys=list(keys), spool_dir=spool_dir, code_page=code_page
    )
    return (
        parts.select(*keys, "part_no", "file_text")
        .repartition(*keys)
        .sortWithinPartitions(*keys, "part_no")
        .mapInArrow(write_partition, schema)
    )


def release_files(
    files: DataFrame,
    spool_dir: str,
    root: str,
    queue: Sequence[str] = ("path",),
    order: Sequence[str] = (),
) -> None:
    """Move each ``spooled`` file to its ``path`` under ``root``, overwriting any existing file.

    Files with the same values in the ``queue`` columns are moved sequentially, sorted by ``order``.
    """
    if not storage.exists(*storage.resolve_filesystem(spool_dir)):
        raise FileNotFoundError(
            f"the spool {spool_dir} is lost, and with it any file that was not yet published; "
            "restore it, or create it empty to give those files up"
        )
    num_partitions = files.sparkSession.sparkContext.defaultParallelism
    sorted_df = files.repartition(num_partitions, *queue).sortWithinPartitions(
        *queue, *order
    )
    move = partial(
        _release, spool_dir=spool_dir, root=storage.to_absolute_location(root)
    )
    moved_df = sorted_df.select("spooled", "path").mapInArrow(
        move, "spooled string, path string"
    )
    moved_df.write.format("noop").mode("append").save()


class Spool:
    """A unique, hidden staging directory under ``parent_dir`` for a single run's files."""

    def __init__(self, parent_dir: str):
        self.name = uuid.uuid4().hex
        self.folder = f"{storage.to_absolute_location(parent_dir)}/.spool-{self.name}"
        filesystem, path = storage.resolve_filesystem(self.folder)
        filesystem.create_dir(path)

    def remove(self) -> None:
        """Delete the directory, including any files left by failed task attempts."""
        filesystem, path = storage.resolve_filesystem(self.folder)
        filesystem.delete_dir(path)


def publish_files(
    parts: DataFrame,
    root: str,
    code_page: str = "utf-8",
    paths: DataFrame | None = None,
) -> DataFrame:
    """Write each file's parts to its ``path`` under ``root``, then clean up the spool.

    ``part_no`` is optional for single-row files. Returns each file's ``path``, ``byte_count`` and
    ``sha256``.

    Alternatively, parts can identify their file by string key columns that ``paths`` maps to a
    ``path``. Parts already partitioned by those keys are not shuffled again.
    """
    keys = ["path"] if paths is None else paths.drop("path").columns
    if "part_no" not in parts.columns:
        parts = parts.withColumn("part_no", lit(0))
    spool = Spool(root)
    try:
        with capped(parts.sparkSession, _SMALL_BATCH_SETTINGS):
            files = materialize(spool_files(parts, keys, spool.folder, code_page))
        if paths is not None:
            files = files.join(paths, keys).drop(*keys)
        release_files(files, spool.folder, root)
    finally:
        spool.remove()
    return files.drop("spooled")


def _spool(
    batches: Iterator[pa.RecordBatch], keys: list[str], spool_dir: str, code_page: str
) -> Iterator[pa.RecordBatch]:
    filesystem, spool_path = storage.resolve_filesystem(spool_dir)
    attempt_id = uuid.uuid4().hex
    filesystem.create_dir(f"{spool_path}/{attempt_id}", recursive=False)

    def write_file(
        name: str, key_values: list[str], file_parts: Iterable[dict]
    ) -> dict:
        encoder = codecs.getincrementalencoder(code_page)(errors="replace")
        digest, size = hashlib.sha256(), 0
        with filesystem.open_output_stream(f"{spool_path}/{name}") as stream:
            for part in file_parts:
                data = encoder.encode(part["file_text"], final=True)
                digest.update(data)
                size += stream.write(data)
        return dict(
            zip(keys, key_values),
            spooled=name,
            sha256=digest.hexdigest(),
            byte_count=size,
        )

    parts = (part for batch in batches for part in _iter_parts(batch))
    files = groupby(parts, lambda part: [part[key] for key in keys])
    file_metadata = (
        write_file(f"{attempt_id}/{index}", *file) for index, file in enumerate(files)
    )
    for rows in batched(file_metadata, _FILES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(rows))


def _iter_parts(batch: pa.RecordBatch) -> Iterator[dict]:
    """Yield rows, converting ``file_text`` lazily: a Python string can be 4x its encoded size."""
    for part, text in zip(
        batch.drop_columns("file_text").to_pylist(), batch["file_text"]
    ):
        yield {**part, "file_text": text.as_py()}


def _release(
    batches: Iterator[pa.RecordBatch], spool_dir: str, root: str
) -> Iterator[pa.RecordBatch]:
    filesystem, spool_path = storage.resolve_filesystem(spool_dir)
    _, root_path = storage.resolve_filesystem(root)
    create_dir = cache(filesystem.create_dir)
    for batch in batches:
        for spooled, path in zip(*batch.to_pydict().values()):
            source = f"{spool_path}/{spooled}"
            target = posixpath.normpath(f"{root_path}/{path}")
            if not target.startswith(f"{root_path}/"):
                raise ValueError(f"{path!r} lies outside {root}")
            if storage.exists(filesystem, source):
                create_dir(posixpath.dirname(target))
                filesystem.move(source, target)
        yield batch
