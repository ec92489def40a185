"""File-based table storage with atomic commits.

Plain Parquet cannot be updated in place, so a job writes its rows to new folders and then records,
in one small commit file, which folders now make up each table. A job that fails before committing
leaves every table unchanged, and no job ever deletes or overwrites stored rows.
"""

import json
import logging
import posixpath
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import chain, filterfalse
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, to_date

from packflow import storage
from packflow.domain.schemas import TABLE_SCHEMAS
from packflow.session import run_concurrently, scratch_folder

logger = logging.getLogger(__name__)

DayFilter = Callable[[str], bool]

# Partition column that records the number of Spark buckets in a folder.
KEY_BUCKETS = "key_buckets"

_COMMITS = "_commits"
_COMMIT_FOLDER = re.compile(r"/([0-9]{10})-[0-9a-f]{8}(?:/\w+=[^/]+)*$")
_PARTITION = re.compile(r"/(\w+)=([^/]+)(?=(?:/\w+=[^/]+)*$)")


class ConcurrentCommitError(RuntimeError):
    """Another job changed the warehouse after this one read it."""


@dataclass(frozen=True)
class Write:
    """Rows to add to a table, and which of its existing folders they supersede.

    Rows are shuffled by partition unless ``in_place`` is set. ``derived`` builds additional writes
    for the same commit from the stored rows, to avoid recomputing them.
    """

    table: str
    rows: DataFrame | None
    supersedes: Callable[[str], bool] = lambda folder: False
    partitions: Mapping[str, Column] = field(default_factory=dict)
    file_format: str = "parquet"
    in_place: bool = False
    derived: Callable[[DataFrame], list["Write"]] = lambda stored: []
    save: Callable[[DataFrameWriter, str], None] = DataFrameWriter.save


# A write, its output folders, and the rows stored in them.
_StoredWrite = tuple[Write, list[str], DataFrame | None]


def replace(table: str, rows: DataFrame, **partitions: Column) -> Write:
    """Overwrite the table with ``rows``, partitioned by ``partitions``."""
    return Write(table, rows, lambda folder: True, partitions)


def append(table: str, rows: DataFrame, **partitions: Column) -> Write:
    """Append ``rows`` to the table, partitioned by ``partitions``."""
    return Write(table, rows, partitions=partitions)


def replace_days(
    table: str, rows: DataFrame, day_filter: DayFilter, **partitions: Column
) -> Write:
    """Overwrite exactly the data that ``Warehouse.table(table, day_filter)`` reads with ``rows``."""
    return Write(
        table, rows, lambda folder: _matches_day_filter(folder, day_filter), partitions
    )


def truncate(table: str, day_filter: DayFilter = lambda day: True) -> Write:
    """Remove all rows from the table, or only those ``Warehouse.table(table, day_filter)`` reads."""
    return Write(table, None, lambda folder: _matches_day_filter(folder, day_filter))


def day_partition(timestamp: Column | str) -> Column:
    """Return the ``day`` partition of a date or timestamp: ``yyyy-MM-dd``, or ``none`` for null."""
    return coalesce(to_date(timestamp).cast("string"), lit("none"))


def folder_values(folder: str) -> dict[str, str]:
    """Parse the partition values from a folder path."""
    return {name: unquote(value) for name, value in _PARTITION.findall(folder)}


def get_commit_version(folder: str) -> int:
    """Return the version of the commit that added a folder, or 0 for a seed."""
    match = _COMMIT_FOLDER.search(folder)
    return int(match[1]) if match else 0


def _matches_day_filter(folder: str, day_filter: DayFilter) -> bool:
    day = folder_values(folder).get("day")
    return day is None or day_filter(day)


class Warehouse:
    """A snapshot of the tables at one commit. Supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, root: str, version: int, state: dict):
        self.spark = spark
        self.root = storage.to_absolute_location(root)
        self.version = version
        self._state = state

    @classmethod
    def create(
        cls, spark: SparkSession, root: str, seed_dir: str | None = None
    ) -> "Warehouse":
        """Create a warehouse seeded with the ``<name>.parquet`` input tables in ``seed_dir``.

        Seeds are read in place and must not change. A table without a seed starts empty.
        """
        if cls.exists(root):
            raise FileExistsError(f"{root} is a warehouse already")
        warehouse = cls(spark, root, 0, _seeded_state(seed_dir))
        warehouse.commit()
        return warehouse

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> "Warehouse":
        """Open a warehouse at its latest commit.

        A plain folder of input tables is never written to. It opens as a scratch warehouse, which
        keeps whatever the job stores or publishes under ``spark.checkpoint.dir``.
        """
        version = _latest_version(data_dir)
        if not version:
            return cls(
                spark, scratch_folder(spark, "warehouse"), 0, _seeded_state(data_dir)
            )
        filesystem, commit_path = storage.resolve_filesystem(
            _commit_file_path(data_dir, version)
        )
        with filesystem.open_input_stream(commit_path) as stream:
            return cls(spark, data_dir, version, json.load(stream))

    @staticmethod
    def exists(root: str) -> bool:
        """Return whether the folder contains a warehouse."""
        return _latest_version(root) > 0

    def path(self, name: str) -> str:
        """Return the location of a folder under the warehouse root, such as ``outbox``."""
        return f"{self.root}/{name}"

    def has(self, table: str) -> bool:
        """Return whether the table was seeded or has been written."""
        return table in self._state["tables"]

    def folders(self, table: str) -> list[str]:
        """Return the locations that make up the table."""
        entry = self._state["tables"].get(table, {})
        return [*entry.get("seeds", []), *map(self.path, entry.get("folders", []))]

    def table(
        self,
        name: str,
        day_filter: DayFilter | None = None,
        where: Callable[[str], bool] | None = None,
    ) -> DataFrame:
        """Read a table, pruning folders that ``day_filter`` or ``where`` rejects."""
        entry = self._state["tables"].get(name, {})
        schema = TABLE_SCHEMAS.get(name) or entry.get("schema")
        if schema is None:
            raise LookupError(f"no job has written the table {name!r} in {self.root}")
        folders = [
            f
            for f in self.folders(name)
            if day_filter is None or _matches_day_filter(f, day_filter)
        ]
        return self._read(
            list(filter(where, folders)), schema, entry.get("format", "parquet")
        )

    def mark(self, name: str) -> Any:
        """Return a progress marker stored by an earlier commit, or ``None``."""
        return self._state["marks"].get(name)

    def commit(self, *writes: Write, **marks: Any) -> dict[str, DataFrame]:
        """Atomically apply all writes and marks, and return the newly written rows by table."""
        tables, written = dict(self._state["tables"]), {}
        for write, new_folders, rows in self._store_all(writes):
            entry = dict(tables.get(write.table, {}))
            for kind in ("seeds", "folders"):
                entry[kind] = list(filterfalse(write.supersedes, entry.get(kind, [])))
            entry["folders"] += new_folders
            if rows is not None:
                entry.update(schema=rows.schema.toDDL(), format=write.file_format)
                written[write.table] = rows
            tables[write.table] = entry
        self._record({"tables": tables, "marks": {**self._state["marks"], **marks}})
        logger.info("commit %d in %s wrote %s", self.version, self.root, list(written))
        return written

    def compact(self, table: str) -> None:
        """Compact the small files from many commits, preserving the table's partitioning."""
        if self._state["tables"].get(table, {}).get("format") != "parquet":
            raise ValueError(f"{table!r} is not a Parquet table that a job has written")
        partition_specs = {
            tuple(folder_values(folder)) for folder in self.folders(table)
        }
        rows, columns = self.table(table), (
            partition_specs.pop() if len(partition_specs) == 1 else ()
        )
        path, columns = col("_metadata.file_path"), [
            name for name in columns if name != KEY_BUCKETS
        ]
        partitions = {
            name: regexp_extract(path, f".*/{name}=([^/]+)", 1) for name in columns
        }
        self.commit(
            replace(table, rows if columns else rows.hint("rebalance"), **partitions)
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced data folders, which are safe to remove while no job is running."""
        referenced = {
            folder for table in self._state["tables"] for folder in self.folders(table)
        }
        return sorted(set(map(self.path, self._data_folders("tables"))) - referenced)

    def _read(self, folders: list[str], schema: str, file_format: str) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.load(folders, format=file_format, schema=schema)

    def _store_all(self, writes: Sequence[Write]) -> list[_StoredWrite]:
        def store(write: Write) -> list[_StoredWrite]:
            if write.rows is None:
                return [(write, [], None)]
            new_folders = self._store(write)
            schema = write.rows.drop(*write.partitions).schema.toNullable().toDDL()
            rows = self._read(
                list(map(self.path, new_folders)), schema, write.file_format
            )
            return [(write, new_folders, rows), *self._store_all(write.derived(rows))]

        return list(
            chain(
                *run_concurrently(
                    self.spark, *(partial(store, write) for write in writes)
                )
            )
        )

    def _store(self, write: Write) -> list[str]:
        folder = f"tables/{write.table}/{self.version + 1:010d}-{uuid.uuid4().hex[:8]}"
        rows = write.rows.withColumns(dict(write.partitions))
        if write.partitions and not write.in_place:
            # Rebalancing avoids small files while still splitting a skewed partition across tasks.
            rows = rows.hint("rebalance", *write.partitions)
        writer = rows.write.format(write.file_format).partitionBy(*write.partitions)
        if write.file_format == "parquet":
            writer = writer.option("compression", "zstd")
        write.save(writer, self.path(folder))
        filesystem, root = storage.resolve_filesystem(self.root)
        paths = [f"{root}/{folder}"]
        for _ in write.partitions:
            entries = (
                entry for path in paths for entry in storage.children(filesystem, path)
            )
            paths = [entry.path for entry in entries if "=" in entry.base_name]
        return sorted(path.removeprefix(f"{root}/") for path in paths)

    def _data_folders(self, folder: str) -> list[str]:
        """List folders with completed data files under ``folder``. All paths are relative to the root."""
        filesystem, root = storage.resolve_filesystem(self.root)
        entries = storage.children(filesystem, f"{root}/{folder}", recursive=True)
        paths = (entry.path.removeprefix(f"{root}/") for entry in entries)
        data_files = (
            path for path in paths if "/part-" in path and "/_temporary/" not in path
        )
        return sorted(set(map(posixpath.dirname, data_files)))

    def _record(self, state: dict) -> None:
        commit_path = _commit_file_path(self.root, self.version + 1)
        if not storage.create_if_absent(
            self.spark, commit_path, json.dumps(state, indent=1).encode()
        ):
            raise ConcurrentCommitError(
                f"{self.root} has changed since commit {self.version}"
            )
        self.version, self._state = self.version + 1, state


def _commit_file_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{_COMMITS}/{version:010d}.json"


def _latest_version(root: str) -> int:
    commits = storage.children(
        *storage.resolve_filesystem(f"{root.rstrip('/')}/{_COMMITS}")
    )
    names = [commit.base_name for commit in commits if commit.extension == "json"]
    return max((int(name.removesuffix(".json")) for name in names), default=0)


def _seeded_state(seed_dir: str | None) -> dict:
    tables = {}
    if seed_dir is not None:
        seed_names = {
            entry.base_name
            for entry in storage.children(*storage.resolve_filesystem(seed_dir))
        }
        tables = {
            name: {
                "seeds": [f"{storage.to_absolute_location(seed_dir)}/{name}.parquet"]
            }
            for name in TABLE_SCHEMAS
            if f"{name}.parquet" in seed_names
        }
        if not tables:
            raise FileNotFoundError(
                f"{seed_dir} holds neither a warehouse nor any input table"
            )
    return {"tables": tables, "marks": {}}
