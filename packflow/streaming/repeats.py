"""Streaming deduplication of re-pulled lines, using expiring entries in Spark's state store.

Each state key costs one Python call, so an entry stores a whole shard of a production day,
compressed. A micro-batch reads only the entries that its lines map to, and a high-volume device is
spread across many entries.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, substring, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from packflow.domain.schemas import DEVICE_KEY
from packflow.functions import clock
from packflow.functions.result_formats import TXT

_OUTPUT_SCHEMA = (
    "area string, device_id string, record_text string, occurrence int, at bigint"
)
_STATE_SCHEMA = "passed binary"
_OUTPUT_COLUMNS = [*DEVICE_KEY, "record_text", "occurrence", "at"]
# The state key depends on this value, so changing it invalidates existing checkpoints.
_NUM_SHARDS = 64


def deduplicate_within_horizon(
    lines: DataFrame, horizon_seconds: int, late_seconds: int
) -> DataFrame:
    """Drop lines whose identity was already emitted within the horizon before their load time.

    ``dropDuplicatesWithinWatermark`` evicts state only between micro-batches, so its result depends
    on batch boundaries. Here each line is compared with the time at which it was last emitted.
    """
    hour = substring(TXT.field("label_start"), 1, 2)
    shard = pmod(xxhash64(*DEVICE_KEY, TXT.field("machine_no"), hour), lit(_NUM_SHARDS))
    keyed = lines.withColumn("record_text", TXT.record()).select(
        *DEVICE_KEY,
        xxhash64(TXT.field("process_date"), shard).alias("entry"),
        "pull_id",
        "record_text",
        clock.to_micros("loaded_at").alias("at"),
        clock.to_utc_instant("loaded_at").alias("instant"),
    )
    deduplicated = (
        keyed.withWatermark("instant", f"{late_seconds + 2} seconds")
        .groupBy("entry")
        .applyInPandasWithState(
            partial(_deduplicate_group, horizon_seconds * clock.MICROS_PER_SECOND),
            _OUTPUT_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    return deduplicated.withColumn("loaded_at", clock.from_micros(col("at"))).drop("at")


def _deduplicate_group(
    horizon: int, key: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    if state.hasTimedOut:
        state.remove()
        return
    last_emitted_at = _deserialize_state(state.get[0]) if state.exists else {}
    row_counts, output_rows = Counter(), []
    for batch in batches:
        columns = ("at", "pull_id", *DEVICE_KEY, "record_text")
        row_counts.update(
            zip(*(batch[name].to_numpy(object, na_value=None) for name in columns))
        )
    for row in sorted(row_counts, key=itemgetter(0)):
        at, line = row[0], row[2:]
        for occurrence in range(1, row_counts[row] + 1):
            identity = (*line, occurrence)
            if (
                identity not in last_emitted_at
                or at > last_emitted_at[identity] + horizon
            ):
                last_emitted_at[identity] = at
                output_rows.append((*identity, at))
    watermark = state.getCurrentWatermarkMs()
    unexpired = [
        (*line, at)
        for line, at in last_emitted_at.items()
        if at + horizon >= 1000 * watermark
    ]
    if unexpired:
        state.update((_serialize_state(unexpired),))
        state.setTimeoutTimestamp((max(last_emitted_at.values()) + horizon) // 1000 + 1)
    else:
        state.remove()
    if output_rows:
        yield pd.DataFrame(output_rows, columns=_OUTPUT_COLUMNS)


def _serialize_state(rows: list[tuple]) -> bytes:
    table = pa.table(list(map(pa.array, zip(*rows))), _OUTPUT_COLUMNS)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_state(serialized: bytes) -> dict[tuple, int]:
    *identity, at = pa.ipc.open_stream(serialized).read_all().to_pydict().values()
    return dict(zip(zip(*identity), at))
