"""Exactly-once streaming writes to a warehouse."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from packflow.session import scratch_scope
from packflow.warehouse import Warehouse, Write

Update = Callable[[Warehouse, DataFrame], list[Write]]


def run_stream(
    stream: DataFrame,
    target: Warehouse | str,
    name: str,
    update: Update,
    every: str | None = None,
    extra_streams: Mapping[str, tuple[DataFrame, Update]] | None = None,
) -> Warehouse:
    """Commit the writes that ``update`` returns for each micro-batch, and return the warehouse.

    Each commit records its batch ID, which makes it idempotent: Spark replays a batch if it stopped
    before checkpointing it. Any ``extra_streams`` run concurrently with the main one. Commits are
    serialized by a lock, and all queries stop when any of them terminates.
    """
    warehouse = (
        Warehouse.open(stream.sparkSession, target)
        if isinstance(target, str)
        else target
    )
    if not warehouse.version:
        warehouse.commit()
    streams = {name: (stream, update), **(extra_streams or {})}
    commit_lock = threading.Lock()
    with ExitStack() as stack:
        queries = [
            stack.enter_context(
                _running_query(warehouse, stream_name, *spec, every, commit_lock)
            )
            for stream_name, spec in streams.items()
        ]
        while not any(query.awaitTermination(1) for query in queries):
            pass
    latest = Warehouse.open(warehouse.spark, warehouse.root)
    if latest.mark(name) is None:
        empty_batch = warehouse.spark.createDataFrame([], stream.schema)
        latest.commit(*update(latest, empty_batch), **{name: -1})
    return latest


@contextmanager
def _running_query(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    update: Update,
    every: str | None,
    turn: AbstractContextManager,
) -> Iterator[StreamingQuery]:
    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with turn, scratch_scope(batch.sparkSession):
            current = Warehouse.open(warehouse.spark, warehouse.root)
            last_batch_id = current.mark(name)
            if last_batch_id is not None and batch_id <= last_batch_id:
                # Stateful operators only save their state when their output is consumed.
                batch.write.format("noop").mode("append").save()
            elif writes := update(current, batch):
                current.commit(*writes, **{name: batch_id})

    query = (
        stream.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", warehouse.path(f"_streams/{name}"))
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )
    try:
        yield query
    finally:
        query.stop()
