"""Distributed listing and selective reading of directories with many small files.

Spark's built-in file sources skip zero-byte files and read every file they list. This module
returns the listing as a DataFrame, so a job can filter and join it and open only the files it needs.
"""

import codecs
import logging
import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    decode,
    expr,
    lit,
    posexplode,
    position,
    replace,
    split,
    substr,
    try_validate_utf8,
    url_decode,
    when,
)

from packflow import storage
from packflow.operators.keyed import union_all
from packflow.session import scratch_table, clone_session

logger = logging.getLogger(__name__)

# By default, Spark launches one task per input path just to look up the file size.
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_FILES_PER_SCAN = 50_000
_ENTRIES_PER_BATCH = 2000
_OPEN_COST_BYTES = 1 << 16
_BATCH_BYTES = 1 << 24
_TASK_BYTES = 1 << 27
_ENTRY = pa.schema([("path", pa.string()), ("byte_count", pa.int64())])
_RAW_LINE = r"if(endswith(line, '\r'), left(line, length(line) - 1), line) as raw_line"
_SCAN_SETTINGS = {
    "spark.sql.files.openCostInBytes": _OPEN_COST_BYTES,
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}


def list_files(
    spark: SparkSession, root: str, folders: Sequence[str] = ("",)
) -> DataFrame:
    """List the relative ``path`` and ``byte_count`` of every file under ``root``.

    Pass ``folders`` to list only those subdirectories. The listing is repartitioned after each of
    the first two directory levels (area and device) to distribute the walk across the cluster.
    """
    if not storage.exists(*storage.resolve_filesystem(root)):
        raise FileNotFoundError(f"the folder {root} does not exist")

    def expand_entries(entries: DataFrame, recursive: bool = False) -> DataFrame:
        walk = partial(
            _expand_folders,
            root=storage.to_absolute_location(root),
            recursive=recursive,
        )
        return entries.mapInArrow(walk, "path string, byte_count bigint")

    entries = spark.createDataFrame(
        pa.table([folders, [None] * len(folders)], schema=_ENTRY)
    )
    for _ in range(2):
        entries = expand_entries(entries).repartition(
            spark.sparkContext.defaultParallelism
        )
    return expand_entries(entries, recursive=True).dropna(subset="byte_count")


def read_files(files: DataFrame, root: str, code_page: str = "utf-8") -> DataFrame:
    """Add each listed file's full content as ``file_text``, or null if decoding fails.

    CSV files are always UTF-8; ``code_page`` applies to all other files. Files are opened on the
    executors, so no single process holds the full file list.
    """
    text = _decode_content("content", code_page, named_by="path").alias("file_text")
    return scratch_table(
        _fetch_files(files, root).select(*files.columns, text), files.sparkSession
    )


def read_lines(
    files: DataFrame, root: str, code_page: str = "utf-8", small_file_bytes: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Return the lines of all decodable files, and the ``path`` of each undecodable file.

    Each row has a 1-based ``line_no`` and a ``raw_line`` without the line ending or byte order mark.
    Files of up to ``small_file_bytes`` are read whole on the executors to avoid shuffling lines.
    """
    if not small_file_bytes:
        return _read_lines_by_split(files, root, code_page)
    size = col("byte_count")
    small = files.filter(size.between(1, small_file_bytes))
    large = files.filter(size > small_file_bytes)
    results = [_read_lines_by_file(small, root, code_page)]
    if not large.isEmpty():
        results.append(_read_lines_by_split(large, root, code_page))
    lines, undecodable = map(union_all, zip(*results))
    return lines, undecodable


def _read_lines_by_file(
    files: DataFrame, root: str, code_page: str
) -> tuple[DataFrame, DataFrame]:
    lineage = files.drop("path", "byte_count").columns
    line = col("line")
    without_bom = expr(
        "if(startswith(content, x'EFBBBF'), substring(content, 4), content)"
    )
    line_array = split(_decode_content("content", code_page, named_by="path"), "\n")
    trimmed = expr(
        "slice(pieces, 1, array_size(pieces) - int(element_at(pieces, -1) = ''))"
    )
    # An undecodable file produces a single row with a null line and the file's path.
    numbered = posexplode(coalesce(trimmed, array(lit(None)))).alias("place", "line")
    lines = scratch_table(
        _fetch_files(files, root)
        .withColumn("content", without_bom)
        .select(*lineage, "path", line_array.alias("pieces"))
        .select(*lineage, "path", numbered)
        .withColumn("path", when(line.isNull(), col("path")))
        .selectExpr(*lineage, "place + 1 as line_no", _RAW_LINE, "path"),
        files.sparkSession,
    )
    return lines.filter("path is null").drop("path"), lines.select("path").dropna()


def _read_lines_by_split(
    files: DataFrame, root: str, code_page: str
) -> tuple[DataFrame, DataFrame]:
    """Read lines with Spark's text source, which splits large files across tasks.

    Each line records its position within its task. A join to a per-split summary converts that
    position to a line number within the file and adds the columns from the file listing.
    """

    def scan(reader: DataFrameReader, paths: list[str]) -> DataFrame:
        text_df = reader.text(paths, lineSep="\n")
        return text_df.withColumn(
            "line", _decode_content("value", code_page)
        ).selectExpr(
            "_metadata.file_path as location",
            "_metadata.file_block_start as split",
            "monotonically_increasing_id() as place",
            _RAW_LINE,
        )

    lineage = files.drop("path", "byte_count").columns
    empty_df = files.limit(0)
    if not (scans := _read(files, root, scan)):
        return empty_df.selectExpr(
            *lineage, "0 line_no", "'' raw_line"
        ), empty_df.select("path")
    lines = union_all(scans)
    file_window = Window.partitionBy("location")
    splits = lines.groupBy("location", "split").agg(
        _relative_path(col("location"), root),
        (F.sum(F.count("*")).over(file_window.orderBy("split")) - F.max("place")).alias(
            "shift"
        ),
        F.min(F.count("raw_line") == F.count("*")).over(file_window).alias("decodes"),
    )
    splits = scratch_table(splits.join(files, "path"))
    numbered = lines.join(splits.filter("decodes"), ["location", "split"])
    return (
        numbered.selectExpr(*lineage, "int(place + shift) as line_no", "raw_line"),
        splits.filter("split = 0 and not decodes").select("path"),
    )


def log_skipped_files(files: DataFrame, root: str) -> None:
    """Log the number of skipped files per ``reason``, with an example ``path``."""
    for reason, count, path in (
        files.groupBy("reason").agg(F.count("*"), F.min("path")).collect()
    ):
        logger.warning(
            "left out %d %s files under %s, such as %s", count, reason, root, path
        )


def _expand_folders(
    batches: Iterator[pa.RecordBatch], root: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each directory (an entry with a null ``byte_count``) with its contents."""
    filesystem, base = storage.resolve_filesystem(root)
    for batch in batches:
        yield batch.filter(batch["byte_count"].is_valid()).cast(_ENTRY)
        for folder in batch["path"].filter(batch["byte_count"].is_null()).to_pylist():
            listing = storage.walk(
                filesystem, f"{base}/{folder}".rstrip("/"), recursive
            )
            for entries in batched(listing, _ENTRIES_PER_BATCH):
                paths = [path.removeprefix(f"{base}/") for path, _ in entries]
                yield pa.record_batch(
                    [paths, [size for _, size in entries]], schema=_ENTRY
                )


def _fetch_files(files: DataFrame, root: str) -> DataFrame:
    """Add each file's binary ``content``, using a session configured to decode it."""
    spark = files.sparkSession
    listing = scratch_table(files, clone_session(spark, _SCAN_SETTINGS))
    count, size = listing.agg(
        F.count("*"), F.sum(col("byte_count") + _OPEN_COST_BYTES)
    ).first()
    num_tasks = max(
        min(count, spark.sparkContext.defaultParallelism),
        (size or 0) // _TASK_BYTES + 1,
    )
    return listing.repartition(num_tasks, "path").mapInArrow(
        partial(_add_contents, root=storage.to_absolute_location(root)),
        f"{listing.schema.toDDL()}, content binary",
    )


def _add_contents(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """Add each listed file's bytes, yielding size-bounded batches. Empty files are not opened."""
    filesystem, base = storage.resolve_filesystem(root)

    def read_bytes(path: str) -> bytes:
        with filesystem.open_input_stream(f"{base}/{path}", compression=None) as stream:
            return stream.read()

    for batch in batches:
        contents, buffered_bytes = [], 0
        entries = zip(batch["path"].to_pylist(), batch["byte_count"].to_pylist())
        for files_read, (path, byte_count) in enumerate(entries, start=1):
            contents.append(read_bytes(path) if byte_count else b"")
            buffered_bytes += byte_count
            if buffered_bytes >= _BATCH_BYTES or files_read == len(batch):
                rows = batch[files_read - len(contents) : files_read]
                yield rows.append_column("content", pa.array(contents, pa.binary()))
                contents, buffered_bytes = [], 0


def _read(
    files: DataFrame, root: str, scan: Callable[[DataFrameReader, list[str]], DataFrame]
) -> list[DataFrame]:
    """Read non-empty files with ``scan`` and materialize the results as scratch tables.

    A file source holds all its paths in one process, so paths are passed in bounded batches.
    """
    spark, root = files.sparkSession, storage.to_absolute_location(root)
    listing_conf = {LISTING_TASKS_SETTING: spark.sparkContext.defaultParallelism}
    reader = clone_session(spark, _SCAN_SETTINGS | listing_conf).read
    non_empty = files.filter("byte_count > 0").select("path")
    names = (row.path for row in non_empty.toLocalIterator(prefetchPartitions=True))
    paths = (re.sub(r"[][{}*?\\]", r"\\\g<0>", f"{root}/{name}") for name in names)
    path_batches = batched(paths, _FILES_PER_SCAN)
    return [scratch_table(scan(reader, list(batch)), spark) for batch in path_batches]


def _relative_path(location: Column, root: str) -> Column:
    """Convert Spark's percent-encoded file location to a ``path`` relative to ``root``."""
    base = f"{storage.resolve_filesystem(root)[1]}/"
    decoded = url_decode(replace(location, lit("+"), lit("%2B")))
    return substr(decoded, position(lit(base), decoded) + len(base)).alias("path")


def _decode_content(
    column: str, code_page: str, named_by: str = "_metadata.file_name"
) -> Column:
    as_utf8 = try_validate_utf8(col(column).cast("string"))
    codec_name = codecs.lookup(code_page).name
    if codec_name == "utf-8":
        return as_utf8
    charset = re.sub(r"\Acp(874|9[345]\d|125\d)\Z", r"windows-\1", codec_name)
    text = decode(col(column).cast("binary"), charset)
    is_csv = col(named_by).endswith(".csv")
    return when(is_csv, as_utf8).when(~text.contains("�"), text)
