"""Processing-time timers for transfer events, so that an idle feed still raises alarms.

The watermark stalls when no events arrive, which is exactly what happens when devices fail. Events
are therefore buffered in Spark's state store with a processing-time timeout. Each state key costs
one Python call, so an entry covers several hours for one shard of the fleet. This spreads a long
backlog across entries and keeps the number of calls independent of fleet size.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, pmod, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, StructField, StructType

from packflow.functions import clock
from packflow.session import clone_session

# Spark drops an event that lies exactly on the watermark, hence the extra seconds.
MAX_OUT_OF_ORDER_SECONDS = clock.SECONDS_PER_HOUR + 2
SLOT_MICROS = 600 * clock.MICROS_PER_SECOND

_STATE_SCHEMA = "events array<struct<at: bigint, kind: string, id: bigint, file_key: string, due: bigint>>"
# The state key depends on these two values, so changing either invalidates existing checkpoints.
_STATE_WINDOW_MICROS = 36 * SLOT_MICROS
_NUM_SHARDS = 16
_RECHECK_MILLIS = 600_000


class Event(NamedTuple):
    """A transfer event. ``at`` is in microseconds; ``overdue`` is true once its timer has expired."""

    at: int
    kind: str
    event_id: int
    file_key: str
    overdue: bool


SlotEvaluator = Callable[[list[Event]], Iterable[tuple]]


def get_timer_session(spark: SparkSession, *, keeps_running: bool) -> SparkSession:
    """Return the session for a stream with timers. An ``availableNow`` run must not wait for them.

    A long-running stream uses the caller's session, so it can be stopped through ``spark.streams``.
    """
    drain_conf = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    return spark if keeps_running else clone_session(spark, drain_conf)


def slot_end(timestamp: Column | str = "event_at") -> Column:
    """Return the end of the time slot containing ``timestamp``, in microseconds."""
    micros = clock.to_micros(timestamp)
    return micros - pmod(micros, lit(SLOT_MICROS)) + SLOT_MICROS


def evaluate_slots(
    events: DataFrame,
    keys: Sequence[str],
    judge: SlotEvaluator,
    fields: str,
    timeout_seconds: int,
) -> DataFrame:
    """Apply ``judge`` to the stream's distinct events, grouped by ``keys`` and ``slot_end``.

    A slot is re-evaluated whenever it receives an event and again ``timeout_seconds`` later, along
    with the other slots in its state entry. Each evaluation emits one row with the slot's keys, its
    ``findings`` (structs with the given ``fields``) and ``settled``, the watermark up to which all
    slots are final. A finalized slot is evicted from state and never emitted again.
    """
    keys = [*keys, "slot_end"]
    keyed = events.select(
        *dict.fromkeys([*keys, "event_kind", "event_id", "file_key"]),
        clock.to_utc_instant("event_at").alias("instant"),
        clock.to_micros("event_at").alias("at"),
        expr(f"slot_end div {_STATE_WINDOW_MICROS}").alias("period"),
        pmod(xxhash64(*keys[:-1]), lit(_NUM_SHARDS)).alias("share"),
    )
    key_schema = events.select(*keys).schema
    slots_type = ArrayType(
        StructType([*key_schema, *StructType.fromDDL(_STATE_SCHEMA)])
    )
    result_schema = StructType.fromDDL(
        f"findings array<struct<{fields}>>, settled bigint"
    )
    output_schema = StructType([*key_schema, *result_schema])
    return (
        keyed.withWatermark(
            "instant", f"{MAX_OUT_OF_ORDER_SECONDS + timeout_seconds} seconds"
        )
        .groupBy("period", "share")
        .applyInPandasWithState(
            partial(_update_slot_state, judge, keys, 1000 * timeout_seconds),
            output_schema,
            StructType([StructField("slots", slots_type)]),
            "append",
            GroupStateTimeout.ProcessingTimeTimeout,
        )
    )


def _update_slot_state(
    judge: SlotEvaluator,
    keys: list[str],
    timeout_millis: int,
    entry: tuple,
    batches: Iterable[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    now = state.getCurrentProcessingTimeMs()
    watermark_micros = 1000 * state.getCurrentWatermarkMs()
    slots = defaultdict(dict)
    for *slot, events in state.get[0] if state.exists else []:
        if slot[-1] > watermark_micros:
            slots[tuple(slot)] = {tuple(event): deadline for *event, deadline in events}
    for batch in [] if state.hasTimedOut else batches:
        events = _iter_tuples(batch, ["at", "event_kind", "event_id", "file_key"])
        for slot, event in zip(_iter_tuples(batch, keys), events):
            if slot[-1] > watermark_micros:
                slots[slot].setdefault(event, now + timeout_millis)
    if not slots:
        state.remove()
        return
    state_rows, output_rows = [], []
    for slot, deadlines in slots.items():
        state_rows.append(
            (*slot, [(*event, deadline) for event, deadline in deadlines.items()])
        )
        findings = judge(
            sorted(
                Event(*event, deadline <= now) for event, deadline in deadlines.items()
            )
        )
        output_rows.append((*slot, list(findings), watermark_micros))
    state.update((state_rows,))
    delays = (
        deadline - now
        for deadlines in slots.values()
        for deadline in deadlines.values()
    )
    state.setTimeoutDuration(
        min((delay for delay in delays if delay > 0), default=_RECHECK_MILLIS)
    )
    yield pd.DataFrame(output_rows, columns=[*keys, "findings", "settled"])


def _iter_tuples(batch: pd.DataFrame, columns: list[str]) -> Iterator[tuple]:
    return zip(*(batch[name].to_numpy(object, na_value=None) for name in columns))
