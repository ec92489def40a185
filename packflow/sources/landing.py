"""Ingestion from the landing directory, where the transport copies every file it transfers.

:func:`packflow.functions.paths.landing_path` defines the naming convention. Misnamed or undecodable
files are reported and left in place, so a later run can still ingest them.

An append-only directory must be listed in full on every run. For a large fleet, the transport
should therefore write files in *drops*: timestamped directories such as ``drop=20240220T0805``, each
with the layout of a landing directory. The transport marks a drop as complete by writing a
non-empty marker file of the same name to ``@arrivals``. Each ingestion job then processes a drop
once. Create ``@arrivals`` before starting a stream.
"""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index

from packflow import storage
from packflow.domain.routing import TXT_RESULT_FILE
from packflow.functions.paths import (
    ARRIVALS,
    DROP_PREFIX,
    is_temporary,
    parse_landing_path,
)
from packflow.operators.files import received
from packflow.operators.keyed import with_pushdown_barrier, first_per_key
from packflow.session import scratch_table
from packflow.sources import folders
from packflow.sources.feeds import file_stream_reader
from packflow.warehouse import Warehouse, Write, append

UNREADABLE_FILES = "unreadable_files"
VISITED_DROPS = "visited_drops"
TXT_PULLS = f"*{TXT_RESULT_FILE}"

_WHOLE_FILE_BYTES = 1 << 23


class Drops(NamedTuple):
    """The drops that a job scans for files matching the glob ``pattern``."""

    names: Sequence[str]
    pattern: str


class Landing:
    """A snapshot of a landing directory, selected ``drops``, or already ``listed`` files.

    ``manifest`` has one row per validly named file, including empty and temporary ones. The id,
    device, order, direction, name and timestamp are parsed from the path without opening the file.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        code_page: str = "utf-8",
        listed: DataFrame | None = None,
        drops: Drops | None = None,
    ):
        self._folder = landing_dir
        self._code_page = code_page
        self._drops = drops
        if listed is None:
            listed = folders.list_files(
                spark, landing_dir, drops.names if drops else [""]
            )
        listed = listed.filter(~col("path").startswith(f"{ARRIVALS}/"))
        parsed = with_pushdown_barrier(listed, **parse_landing_path())
        if has_drops(landing_dir):
            # A retried transfer may land the same file in two drops.
            deduplicated = first_per_key(parsed, ["file_id", "file_name"], ["path"])
            parsed = deduplicated.select(*parsed.columns)
        parsed = scratch_table(parsed)
        self.manifest = parsed.filter("saved_at is not null")
        self._left_out = parsed.filter("saved_at is null").selectExpr(
            "path", "'misnamed' reason"
        )

    @classmethod
    def news(
        cls,
        warehouse: Warehouse,
        landing_dir: str,
        pattern: str = "*",
        code_page: str = "utf-8",
        seen: DataFrame | None = None,
    ) -> "Landing":
        """Return the snapshot to process for a job that loads files matching the glob ``pattern``.

        It covers the completed drops that the job has not processed, or the entire directory if
        drops are not used. A stream passes its :func:`watch_landing` micro-batch as ``seen`` to
        restrict the snapshot to that batch.
        """
        spark = warehouse.spark
        if not has_drops(landing_dir):
            return cls(spark, landing_dir, code_page, listed=seen)
        names = (
            _drop_names(spark, _list_announced_drops(landing_dir))
            if seen is None
            else seen
        )
        if warehouse.has(VISITED_DROPS):
            processed = warehouse.table(VISITED_DROPS).filter(col("pattern") == pattern)
            names = names.join(processed, "name", "left_anti")
        drops = Drops(sorted(row.name for row in names.collect()), pattern)
        return cls(spark, landing_dir, code_page, drops=drops)

    def txt_pulls(self) -> DataFrame:
        """Return the manifest of fixed-width result files, with ``result_lines`` column names."""
        pulls = self.manifest.filter(received(TXT_RESULT_FILE)).drop(
            "direction", "file_name"
        )
        return pulls.withColumnsRenamed({"file_id": "pull_id", "saved_at": "loaded_at"})

    def read_files(self, files: DataFrame) -> DataFrame:
        """Add ``file_text`` to the given manifest ``files``, skipping undecodable ones."""
        contents = folders.read_files(files, self._folder, self._code_page)
        self._leave_out(contents.filter("file_text is null"))
        return contents.filter("file_text is not null").drop("path", "byte_count")

    def read_lines(self, files: DataFrame) -> DataFrame:
        """Read numbered lines from manifest ``files``, skipping files with any decoding error."""
        lines, undecodable = folders.read_lines(
            files, self._folder, self._code_page, _WHOLE_FILE_BYTES
        )
        self._leave_out(undecodable)
        return lines

    def warn(self) -> None:
        """Log the files skipped so far."""
        folders.log_skipped_files(self._left_out, self._folder)

    def report(self, warehouse: Warehouse) -> list[Write]:
        """Return the writes that record newly skipped files and mark the drops as processed.

        A drop with an undecodable file stays pending, so it can be retried with the right code page.
        """
        skipped = self._left_out
        if warehouse.has(UNREADABLE_FILES):
            skipped = skipped.join(
                warehouse.table(UNREADABLE_FILES), skipped.columns, "left_anti"
            )
        writes = [append(UNREADABLE_FILES, skipped)]
        if self._drops:
            undecodable = self._left_out.filter("reason = 'undecodable'")
            pending = undecodable.select(substring_index("path", "/", 1).alias("name"))
            processed = _drop_names(warehouse.spark, self._drops.names).join(
                pending, "name", "anti"
            )
            drop_records = processed.withColumn("pattern", lit(self._drops.pattern))
            writes.append(append(VISITED_DROPS, drop_records))
        return writes

    def _leave_out(self, undecodable: DataFrame) -> None:
        self._left_out = self._left_out.union(
            undecodable.selectExpr("path", "'undecodable'")
        )


def has_drops(landing_dir: str) -> bool:
    """Return whether a landing directory uses drops. Raise if mixed with other data directories."""
    entries = storage.children(*storage.resolve_filesystem(landing_dir))
    names = {entry.base_name for entry in entries if not entry.is_file}
    drop_dirs = {name for name in names if name.startswith((DROP_PREFIX, ARRIVALS))}
    if drop_dirs and (
        unexpected := [
            name for name in names - drop_dirs if not name.startswith((".", "_"))
        ]
    ):
        raise ValueError(
            f"{landing_dir} is filled in drops, but also has the folder {min(unexpected)}"
        )
    return bool(drop_dirs)


def watch_landing(
    spark: SparkSession, landing_dir: str, pattern: str, batch_files: int | None = None
) -> DataFrame:
    """Stream the ``name`` of each completed drop.

    If drops are not used, stream the ``path`` and ``byte_count`` of each non-empty file matching
    the glob ``pattern``. In that case, Spark lists the entire directory on every trigger.
    """
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = file_stream_reader(spark, batch_files).format("binaryFile").schema(schema)
    if has_drops(landing_dir):
        files = reader.load(f"{landing_dir}/{ARRIVALS}")
        names = files.select(substring_index("path", "/", -1).alias("name"))
        return names.filter(_is_drop_marker())
    files = reader.load(landing_dir, pathGlobFilter=pattern)
    return files.select(substring_index("path", "/", -4), "length").toDF(
        "path", "byte_count"
    )


def read_exchange_files(
    warehouse: Warehouse,
    landing_dir: str | None,
    predicate: Column,
    code_page: str = "utf-8",
    of_orders: DataFrame | None = None,
) -> DataFrame:
    """Read the files currently in ``landing_dir`` that match ``predicate``.

    Falls back to the ``exchange_files`` table if ``landing_dir`` is ``None``. If ``of_orders`` is
    given, only files with a matching ``order_id`` are opened.
    """

    def filter_files(files: DataFrame) -> DataFrame:
        files = files.filter(predicate)
        return (
            files
            if of_orders is None
            else files.join(of_orders, "order_id", "left_semi")
        )

    if landing_dir is None:
        return filter_files(warehouse.table("exchange_files"))
    landing = Landing(warehouse.spark, landing_dir, code_page)
    files = landing.read_files(filter_files(landing.manifest))
    landing.warn()
    return files


def _list_announced_drops(landing_dir: str) -> list[str]:
    entries = storage.children(*storage.resolve_filesystem(f"{landing_dir}/{ARRIVALS}"))
    return [entry.base_name for entry in entries]


def _drop_names(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    names_df = spark.createDataFrame(pa.table({"name": pa.array(names, pa.string())}))
    return names_df.filter(_is_drop_marker())


def _is_drop_marker() -> Column:
    return col("name").startswith(DROP_PREFIX) & ~is_temporary("name")
