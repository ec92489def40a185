"""Parse the lines of pulled result files into deduplicated production results.

A *pull* is one fetched file. Lines have no id and devices return the same lines repeatedly, so a
*result* is keyed by its device, its text and its *occurrence*, the line's row number among
identical lines in its pull. A single malformed line marks the whole pull as broken.

``lines`` always has the schema of the ``result_lines`` table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when, xxhash64

from packflow.domain import layouts
from packflow.domain.routing import CSV_RESULT_FILE
from packflow.domain.schemas import DEVICE_KEY
from packflow.functions import clock
from packflow.functions.measures import total
from packflow.functions.result_formats import ResultFormat
from packflow.functions.text import number, second_of_day
from packflow.operators.files import explode_file_lines, received
from packflow.operators.keyed import with_pushdown_barrier, spread
from packflow.operators.ordered import detect_skewed_groups, row_number, scan_groups
from packflow.session import scratch_table

RESULT_IDENTITY_KEY = ["record_text", *DEVICE_KEY, "occurrence"]
LINEAGE_COLUMNS = [*DEVICE_KEY, "order_no", "loaded_at"]

_DEDUP_ORDER = ["loaded_at", "pull_id", "line_no", "order_no"]
_DERIVED_TIME_FIELDS = {"started_at", "ended_at", "seconds"}
_SOURCE_TIME_FIELDS = {"process_date", "label_start", "label_end"}
_FIELD_TYPES = {field.name: field.kind for field in layouts.TXT_RESULT}


def csv_pull_lines(files: DataFrame) -> DataFrame:
    """Explode received CSV result files into physical lines, using the file id as ``pull_id``."""
    renames = {"file_id": "pull_id", "saved_at": "loaded_at", "line_text": "raw_line"}
    lines = explode_file_lines(files.filter(received(CSV_RESULT_FILE)))
    return lines.withColumnsRenamed(renames).drop("direction", "file_name")


def aggregate_by_pull(
    lines: DataFrame, order_cols: list[str], **counts: Column
) -> DataFrame:
    """Return one row per pull with its device, load time, ``order_cols`` and additive ``counts``."""
    keys = ["pull_id", *DEVICE_KEY, "loaded_at"]
    partial = lines.groupBy(*keys, *order_cols).agg(
        *(c.alias(name) for name, c in counts.items())
    )
    # Aggregate again to get one row per pull even if some of its lines have no work order.
    return partial.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in order_cols),
        *(F.sum(name).alias(name) for name in counts),
    )


def summarise_pulls(lines: DataFrame, fmt: ResultFormat) -> DataFrame:
    """Return one row per pull with its lineage, data line count and ``broken`` flag."""
    is_data = fmt.is_data()
    error_count = count_if(is_data & fmt.fault().isNotNull())
    pulls = aggregate_by_pull(
        lines,
        ["order_id", "order_no"],
        data_lines=count_if(is_data),
        broken=error_count,
    )
    return pulls.withColumn("broken", col("broken") > 0)


def with_pull_counts(orders: DataFrame, pulls: DataFrame) -> DataFrame:
    """Add per-order counts of valid pulls, broken pulls and data lines in the valid pulls."""
    is_valid = ~col("broken")
    counts = pulls.groupBy("order_id").agg(
        count_if(is_valid).alias("good_pulls"),
        count_if("broken").alias("broken_pulls"),
        total(when(is_valid, col("data_lines"))).alias("stored_lines"),
    )
    return orders.join(counts, "order_id", "left").fillna(0, counts.columns[1:])


def quarantine_malformed(
    lines: DataFrame,
    fmt: ResultFormat,
    scope: str = "file",
    broken: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split data lines into accepted and quarantined, adding a reason and size to the latter.

    Scope ``file`` quarantines every line of a pull with a malformed line; ``row`` quarantines only
    that line. If the ``broken`` pulls are already known, pass them to skip the scan that finds them.
    """
    if scope not in ("file", "row"):
        raise ValueError(f"scope must be 'file' or 'row', not {scope!r}")
    data_lines = lines.filter(fmt.is_data())
    error = fmt.fault()
    accepted = data_lines.filter(error.isNull())
    rejected = data_lines.filter(error.isNotNull())
    if scope == "file":
        if broken is None:
            broken = scratch_table(rejected.select("pull_id").distinct())
        accepted = data_lines.join(broken, "pull_id", "left_anti")
        rejected = data_lines.join(broken, "pull_id", "left_semi")
    reason = coalesce(error, lit("same_file"))
    return accepted, rejected.withColumns({"reason": reason, "measured": fmt.measure()})


def number_occurrences(
    lines: DataFrame, fmt: ResultFormat, skew_probe: DataFrame | None = None
) -> DataFrame:
    """Add ``record_text`` and ``occurrence`` to data lines."""
    records = lines.withColumn("record_text", fmt.record()).drop("raw_line")
    numbered = scan_groups(
        records,
        ["pull_id", "record_text"],
        ["line_no"],
        weigh=lines.select("pull_id") if skew_probe is None else skew_probe,
        occurrence=row_number(),
    )
    return numbered.withColumn("occurrence", col("occurrence").cast("int"))


def result_copies(lines: DataFrame, fmt: ResultFormat) -> DataFrame:
    """Convert each data line of a valid pull to a result row with ``times_pulled`` set to 1."""
    data_lines = lines.filter(fmt.is_data()).select(
        "pull_id", "line_no", *LINEAGE_COLUMNS, "raw_line"
    )
    is_skewed = None if fmt.read_whole else detect_skewed_groups(lines, ["pull_id"])
    if is_skewed is None:
        copies = _small_pull_copies(data_lines, fmt)
    else:
        accepted, _ = quarantine_malformed(data_lines.filter(is_skewed), fmt)
        copies = _small_pull_copies(data_lines.filter(~is_skewed), fmt).unionByName(
            number_occurrences(accepted, fmt)
        )
    return _init_pull_stats(copies)


def distinct_results(accepted: DataFrame, fmt: ResultFormat) -> DataFrame:
    """Reduce the lines of valid pulls to one row per result; see :func:`deduplicate_results`.

    All copies of a result share a device and lot, so a single shuffle on those covers both numbering
    and deduplication. It also co-locates similar lines, which improves compression. Skewed lots
    that are too large for one task are numbered and deduplicated in separate steps.
    """
    lot = xxhash64(*DEVICE_KEY, fmt.field("product_code"), fmt.field("process_date"))
    records = (
        accepted.filter(fmt.is_data())
        .select(
            "pull_id", "line_no", *LINEAGE_COLUMNS, fmt.record().alias("record_text")
        )
        .withColumn("lot", lot)
    )
    is_skewed = detect_skewed_groups(records, ["lot"])
    non_skewed = spread(
        records if is_skewed is None else records.filter(~is_skewed), "lot"
    )
    occurrence_window = Window.partitionBy("lot", "pull_id", "record_text").orderBy(
        "line_no"
    )
    copies = non_skewed.withColumn("occurrence", F.row_number().over(occurrence_window))
    results = deduplicate_results(_init_pull_stats(copies), "lot")
    if is_skewed is None:
        return results
    skewed = records.filter(is_skewed).withColumnRenamed("record_text", "raw_line")
    return results.unionByName(
        deduplicate_results(_init_pull_stats(number_occurrences(skewed, fmt)))
    )


def _init_pull_stats(copies: DataFrame) -> DataFrame:
    return copies.withColumns(
        {"times_pulled": lit(1).cast("bigint"), "last_loaded_at": col("loaded_at")}
    )


def _small_pull_copies(data_lines: DataFrame, fmt: ResultFormat) -> DataFrame:
    """Validate and number pulls that fit in one task, using a single scan and shuffle."""
    occurrence_window = Window.partitionBy("pull_id", "record_text").orderBy("line_no")
    return (
        data_lines.repartition("pull_id")
        .withColumns({"record_text": fmt.record(), "sound": fmt.fault().isNull()})
        .withColumn("occurrence", F.row_number().over(occurrence_window))
        .withColumn("sound", F.min("sound").over(Window.partitionBy("pull_id")))
        .filter("sound")
        .drop("raw_line", "sound")
    )


def deduplicate_results(copies: DataFrame, *partition_cols: str) -> DataFrame:
    """Return one row per result, keeping the lineage of its earliest copy.

    The output has the same columns as the input, so stored history can be merged with new copies
    in any arrival order. If the input is partitioned by columns that are constant within each
    result, pass them as ``partition_cols`` to avoid a shuffle.
    """
    merged = copies.groupBy(*partition_cols, *RESULT_IDENTITY_KEY).agg(
        F.min(struct(*_DEDUP_ORDER)).alias("first"),
        F.sum("times_pulled").alias("times_pulled"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )
    return merged.select(
        *RESULT_IDENTITY_KEY, "first.*", "times_pulled", "last_loaded_at"
    )


def production_day(fmt: ResultFormat) -> Column:
    """Parse the date from ``record_text``, so it is the same for every copy of a result."""
    return fmt.date(fmt.field("process_date"))


def extract_text_fields(
    records: DataFrame, fmt: ResultFormat, *leading_cols: str
) -> DataFrame:
    """Select ``leading_cols``, each ``record_text`` field as untrimmed text, and the lineage."""
    field_exprs = [
        f"get(cells, {index}) as {name}" for index, name in enumerate(fmt.cell_names)
    ]
    return records.withColumn("cells", fmt.cells()).selectExpr(
        *leading_cols, *field_exprs, *LINEAGE_COLUMNS
    )


def parse_typed_fields(results: DataFrame, fmt: ResultFormat, *names: str) -> DataFrame:
    """Replace ``record_text`` with the named fields as typed columns, null where parsing fails.

    In addition to the layout's fields, ``started_at``, ``ended_at`` and their difference ``seconds``
    are available. An end time earlier than its start time rolls over to the next day.
    """
    other_cols = [name for name in results.columns if name != "record_text"]
    needs_times = not _DERIVED_TIME_FIELDS.isdisjoint(names)
    fields = sorted(
        set(names) - _DERIVED_TIME_FIELDS
        | (_SOURCE_TIME_FIELDS if needs_times else set())
    )
    parsed = results.withColumns({name: fmt.field(name) for name in fields})
    parsed = with_pushdown_barrier(
        parsed, **{name: _parse_field(fmt, name) for name in fields}
    )
    return (parsed.withColumns(_labelling_times()) if needs_times else parsed).select(
        *other_cols, *names
    )


def _parse_field(fmt: ResultFormat, name: str) -> Column:
    field_type, text = _FIELD_TYPES[name], col(name)
    if field_type == "date":
        return fmt.date(text)
    if field_type == "time":
        return second_of_day(text)
    return text if field_type == "text" else number(text, field_type)


def _labelling_times() -> dict[str, Column]:
    midnight = col("process_date").cast("timestamp_ntz")
    start = col("label_start")
    end = col("label_end")
    end = when(end < start, end + clock.SECONDS_PER_DAY).otherwise(end)
    return {
        "started_at": midnight + clock.seconds(start),
        "ended_at": midnight + clock.seconds(end),
        "seconds": when(midnight.isNotNull(), end - start),
    }
