"""SparkSession configuration and scratch storage shared by all executors."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from urllib.parse import urlsplit

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from packflow import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A job generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SMALL_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 1 << 23,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1 << 24,
}

# Per (session, config key): the original value, followed by the active overrides in order.
_CONF_OVERRIDES: dict[tuple[str, str], dict[object, str | int | None]] = {}
_CONF_OVERRIDES_LOCK = threading.Lock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for packflow. Jobs also run on any other session."""
    builder = SparkSession.builder.appName("packflow").config(
        map={**_SETTINGS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session-wide config value.

    Overrides may overlap across threads: the most recent active one applies, and the last to exit
    restores the original value. Use :func:`clone_session` for configs that affect query results.
    """
    key = (spark._jsparkSession.sessionUUID(), name)
    token = object()
    with _CONF_OVERRIDES_LOCK:
        overrides = _CONF_OVERRIDES.setdefault(key, {None: spark.conf.get(name, None)})
        spark.conf.set(name, value)
        overrides[token] = value
    try:
        yield
    finally:
        with _CONF_OVERRIDES_LOCK:
            del overrides[token]
            if (latest_value := next(reversed(overrides.values()))) is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, latest_value)
            if len(overrides) == 1:
                del _CONF_OVERRIDES[key]


@contextmanager
def capped(spark: SparkSession, sizes: Mapping[str, int]) -> Iterator[None]:
    """Temporarily cap byte-size configs at the limits in ``sizes``."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with ExitStack() as stack:
        for name, limit in sizes.items():
            stack.enter_context(
                setting(spark, name, min(limit, parse_bytes(spark.conf.get(name))))
            )
        yield


def use_small_partitions(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap partition sizes, for sorting rows much larger in memory than on disk."""
    return capped(spark, _SMALL_TASK_BYTES)


def clone_session(
    spark: SparkSession, overrides: Mapping[str, str | int]
) -> SparkSession:
    """Clone the session and apply config overrides to the clone only."""
    cloned = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for name, value in overrides.items():
        cloned.conf.set(name, value)
    return cloned


def stored_bytes(df: DataFrame) -> int:
    """Return the size in bytes of a table's underlying files."""
    return df._jdf.queryExecution().analyzed().stats().sizeInBytes()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the auto-broadcast join threshold."""
    size = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps in separate threads so that their Spark jobs share the cluster."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="packflow-")
    checkpoint_dir = storage.to_absolute_location(checkpoint_dir)
    if urlsplit(checkpoint_dir).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(
    rows: DataFrame, read_session: SparkSession | None = None
) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table in the shared checkpoint directory.

    A checkpoint inherits its plan's size estimate, which joins can inflate without bound, whereas
    a table reports its actual size. Spark can therefore broadcast a small result, avoiding a
    shuffle of the other side of the join, and fall back to a shuffle for a large one.

    The table is deleted when the enclosing ``scratch_scope`` exits, or otherwise on application
    exit. It is read back with ``read_session``, which defaults to the session of ``rows``.
    """
    return _write_table(rows, _ACTIVE_SCRATCH_SCOPE.get(), read_session)


class ScratchScope:
    """Tracks the scratch tables created within one ``scratch_scope`` block."""

    def __init__(self, outer: "ScratchScope | None"):
        self.outer = outer
        self.tables: list[tuple[JavaObject, JavaObject]] = []

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a scratch table that outlives this scope."""
        return _write_table(rows, self.outer)


_ACTIVE_SCRATCH_SCOPE: ContextVar[ScratchScope | None] = ContextVar(
    "scratch_scope", default=None
)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[ScratchScope]:
    """Clean up the shuffle files and scratch tables created within the block.

    Spark removes each query's shuffle files when the query finishes. Scratch tables are deleted
    when the block exits.
    """
    scope = ScratchScope(_ACTIVE_SCRATCH_SCOPE.get())
    token = _ACTIVE_SCRATCH_SCOPE.set(scope)
    try:
        with setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
            yield scope
    finally:
        _ACTIVE_SCRATCH_SCOPE.reset(token)
        for filesystem, path in scope.tables:
            filesystem.delete(path, True)


def _write_table(
    rows: DataFrame,
    scope: ScratchScope | None,
    read_session: SparkSession | None = None,
) -> DataFrame:
    spark = rows.sparkSession
    table_dir = scratch_folder(spark, "table")
    rows.write.parquet(table_dir, compression="zstd")
    path = spark._jvm.org.apache.hadoop.fs.Path(table_dir)
    filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if scope:
        scope.tables.append((filesystem, path))
    else:
        filesystem.deleteOnExit(path)
    return (read_session or spark).read.schema(rows.schema).parquet(table_dir)
