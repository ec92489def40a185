"""Request results from devices and load the returned pulls into the history tables."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from packflow.domain import layouts, period, routing
from packflow.domain.schemas import DEVICE_KEY, DEVICE_FILE_KEY
from packflow.functions import clock
from packflow.functions.measures import total
from packflow.functions.result_formats import CSV, TXT, CsvFormat, ResultFormat
from packflow.functions.text import number
from packflow.operators.commands import (
    to_file_parts,
    collection_offsets,
    result_requests,
)
from packflow.operators.files import received
from packflow.operators.keyed import conform_schema, spread, union_all
from packflow.operators.results import (
    LINEAGE_COLUMNS,
    csv_pull_lines,
    aggregate_by_pull,
    quarantine_malformed,
    summarise_pulls,
    extract_text_fields,
)
from packflow.plans.delivery import Shipment, pending_files
from packflow.plans.history import merge_history, pulled_result_counts
from packflow.session import (
    fits_broadcast,
    materialize,
    scratch_table,
    use_small_partitions,
)
from packflow.sources import production
from packflow.sources.landing import TXT_PULLS, Landing
from packflow.sources.register import read_file_register
from packflow.warehouse import Warehouse, Write, append, replace

RESULT_LOADS = "result_loads"
UNIFIED_RESULTS = "unified_results"
ACCEPTED_LINES = "accepted_lines"
QUARANTINED_LINES = "quarantined_lines"

_UNIFIED_FIELDS = (
    "shift_no",
    "product_code",
    "machine_no",
    "store_code",
    "process_date",
    "pricing_mode",
    "unit_price",
    "actual_qty",
    "actual_weight",
    "actual_amount",
    "started_at",
    "ended_at",
    "unit_cost",
    "expiry_date",
)


def request_results(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Publish and return the result request files for devices with a pending collect order.

    A text device first receives an offset (the number of results to skip), then an empty
    trigger file.
    """
    warehouse = Warehouse.open(spark, data_dir)
    routed = pending_files(warehouse, routing.COLLECT, routing.COLLECT_AND_PURGE)
    requests = materialize(build_collect_requests(warehouse, routed))
    Shipment(warehouse, to_file_parts(requests), routed, as_of).send()
    return requests.select(*DEVICE_FILE_KEY, "start_position", "file_text")


def build_collect_requests(warehouse: Warehouse, routed: DataFrame) -> DataFrame:
    """Build the request files for the collect orders in ``routed``."""
    offset_files = routed.filter(col("file_name") == routing.OFFSET_FILE)
    result_counts = pulled_result_counts(warehouse, offset_files.select(*DEVICE_KEY))
    return result_requests(
        routed, collection_offsets(result_counts, read_file_register(warehouse))
    )


def collect_txt_results(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    code_page: str = "utf-8",
) -> DataFrame:
    """Load fixed-width pulls into the history, and return the history as untrimmed fields.

    Pulls are read from ``landing_dir`` or, for a backfill, from the ``result_lines`` table.
    Previously loaded pulls are skipped without being read. An empty file still counts as a pull
    and as the response to its order.
    """
    warehouse = Warehouse.open(spark, data_dir)
    if landing_dir:
        load_landed_pulls(warehouse, landing_dir, code_page)
    else:
        load_pulls(warehouse, production.read_unloaded_lines(warehouse, TXT), TXT)
    return _history_fields(warehouse, TXT)


def collect_csv_results(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    legacy: bool = False,
) -> DataFrame:
    """Load CSV pulls into the history, and return the history as untrimmed fields.

    Pulls are read from ``landing_dir`` or, for a backfill, from the ``exchange_files`` table.
    Previously loaded pulls are skipped without being read. ``legacy`` also stores empty lines,
    such as the one after a trailing newline, to match older installations.
    """
    warehouse = Warehouse.open(spark, data_dir)
    fmt = CsvFormat(CSV.positions, keep_empty_lines=legacy)
    if landing_dir:
        landing = Landing.news(warehouse, landing_dir, f"*{routing.CSV_RESULT_FILE}")
        files = landing.manifest.filter(received(routing.CSV_RESULT_FILE))
        files = landing.read_files(
            production.filter_unloaded_pulls(warehouse, CSV, files, "file_id")
        )
        load_pulls(warehouse, csv_pull_lines(files), fmt, *landing.report(warehouse))
    else:
        load_pulls(warehouse, production.read_unloaded_lines(warehouse, CSV), fmt)
    return _history_fields(warehouse, CSV).withColumnRenamed("pull_id", "file_id")


def load_landed_pulls(warehouse: Warehouse, landing_dir: str, code_page: str) -> None:
    """Load new fixed-width pulls from a landing directory."""
    landing = Landing.news(warehouse, landing_dir, TXT_PULLS, code_page)
    files = production.filter_unloaded_pulls(warehouse, TXT, landing.txt_pulls())
    lines = landing.read_lines(files)
    load_pulls(warehouse, lines, TXT, *landing.report(warehouse), files=files)


def load_pulls(
    warehouse: Warehouse,
    lines: DataFrame,
    fmt: ResultFormat,
    *extra_writes: Write,
    files: DataFrame | None = None,
) -> None:
    """Stage the lines of new pulls, then merge all staged lines into the history.

    Each step is a single commit, and ``extra_writes`` are included in the first. Rows left in
    staging by an interrupted or failed run are merged by the next run.
    """
    staging_table = production.table_name(fmt, "staging")
    accepted, validation_writes = validate_pulls(lines, fmt, files)
    if isinstance(fmt, CsvFormat):
        staged = _staging_rows(
            warehouse, staging_table, accepted, fmt, "pull_id", "line_no"
        )
    else:
        # Fixed-width fields are already at known offsets, so stage the record unparsed.
        staged = accepted.select(
            "pull_id", "line_no", *LINEAGE_COLUMNS, fmt.record().alias("raw_line")
        )
    warehouse.commit(append(staging_table, staged), *validation_writes, *extra_writes)
    warehouse.commit(*merge_history(warehouse, fmt))


def validate_pulls(
    lines: DataFrame, fmt: ResultFormat, files: DataFrame | None = None
) -> tuple[DataFrame, list[Write]]:
    """Return the accepted lines and the writes that register pulls and quarantine malformed ones.

    If ``files``, the manifest of the source files, is given, empty files are also registered.
    """
    pulls = summarise_pulls(lines, fmt)
    if files is not None:
        empty = files.filter("byte_count = 0").selectExpr(
            "*", "0L as data_lines", "false as broken"
        )
        pulls = pulls.unionByName(empty.select(*pulls.columns))
    pulls = scratch_table(pulls)
    malformed_pulls = pulls.filter("broken").select("pull_id")
    if not fits_broadcast(malformed_pulls):
        # Spark estimates a filtered table at its unfiltered size and would shuffle every line.
        malformed_pulls = scratch_table(malformed_pulls.hint("rebalance"))
    accepted, rejected = quarantine_malformed(lines, fmt, broken=malformed_pulls)
    return accepted, [
        append(production.table_name(fmt, "pulls"), pulls),
        append(production.table_name(fmt, "quarantine"), rejected),
    ]


def stage_result_loads(
    spark: SparkSession, data_dir: str, *, first_before: datetime | None = None
) -> DataFrame:
    """Bulk-append all valid pulls, including re-pulled lines, and return a summary per stored load.

    Loads from before ``first_before`` are committed first. The second pass processes all loads,
    as a retry would, and appends only the missing ones. Every line inherits its load's batch
    (``order_no``), even if its own value is missing.
    """
    warehouse = Warehouse.open(spark, data_dir)
    first_before = first_before or period.two_weeks_ago()
    lines = warehouse.table("result_lines")
    batches = scratch_table(
        lines.groupBy("pull_id").agg(F.max("order_no").alias("order_no"))
    )
    lines = lines.drop("order_no").join(batches, "pull_id")
    for candidate_lines in (
        lines.filter(col("loaded_at") < clock.at(first_before)),
        lines,
    ):
        accepted, _ = quarantine_malformed(
            production.exclude_existing_pulls(warehouse, RESULT_LOADS, candidate_lines),
            TXT,
        )
        staged = _staging_rows(warehouse, RESULT_LOADS, accepted, TXT, "pull_id")
        with use_small_partitions(spark):
            warehouse.commit(append(RESULT_LOADS, staged))
    metrics = {
        "staged_rows": count("*"),
        "distinct_rows": count_distinct("record_text"),
        "packs": total(number(col("actual_qty"))),
    }
    stored = warehouse.table(RESULT_LOADS).withColumn("record_text", TXT.rejoin())
    stored = spread(stored, "pull_id", "record_text")
    return aggregate_by_pull(stored, ["order_no"], **metrics).select(
        "pull_id", *LINEAGE_COLUMNS, *metrics
    )


def quarantine_result_lines(
    spark: SparkSession, data_dir: str, *, scope: str = "file"
) -> DataFrame:
    """Split the result lines of both formats into accepted and quarantined tables.

    With scope ``file``, a malformed line quarantines its entire pull; with ``row``, the remaining
    lines are accepted. Returns the quarantined lines.
    """
    warehouse = Warehouse.open(spark, data_dir)
    accepted, rejected = [], []
    for fmt in (TXT, CSV):
        valid, invalid = quarantine_malformed(
            production.read_raw_lines(warehouse, fmt), fmt, scope
        )
        id_columns = [*_source_ids(lit(fmt.name)), "line_no", *DEVICE_KEY]
        line_text = col("raw_line").alias("line_text")
        accepted.append(valid.select(*id_columns, line_text))
        rejected.append(invalid.select(*id_columns, "reason", "measured", line_text))
    tables = warehouse.commit(
        replace(ACCEPTED_LINES, union_all(accepted)),
        replace(QUARANTINED_LINES, union_all(rejected)),
    )
    return tables[QUARANTINED_LINES]


def unify_results(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_positions: Mapping[str, int] = layouts.CSV_RESULT,
) -> DataFrame:
    """Write and return one typed table with the results of both formats.

    ``csv_positions`` maps each field to its position in a CSV line; unmapped fields are null.
    """
    warehouse = Warehouse.open(spark, data_dir)
    results = production.read_all_results(
        warehouse, *_UNIFIED_FIELDS, csv=CsvFormat(csv_positions)
    )
    ids = _source_ids(col("source"))
    unified = results.select(
        "source", *ids, "line_no", *LINEAGE_COLUMNS, *_UNIFIED_FIELDS
    )
    return warehouse.commit(replace(UNIFIED_RESULTS, unified))[UNIFIED_RESULTS]


def _source_ids(source: Column) -> list[Column]:
    """Return the ID columns: ``pull_id`` for fixed-width pulls and ``file_id`` for CSV pulls."""
    return [
        when(source == TXT.name, col("pull_id")).alias("pull_id"),
        when(source == CSV.name, col("pull_id")).alias("file_id"),
    ]


def _staging_rows(
    warehouse: Warehouse, table: str, lines: DataFrame, fmt: ResultFormat, *ids: str
) -> DataFrame:
    """Parse lines into staging rows, conformed to the schema of ``table`` if it exists."""
    parsed = extract_text_fields(
        lines.withColumn("record_text", fmt.record()), fmt, *ids
    )
    return (
        conform_schema(parsed, warehouse.table(table).schema)
        if warehouse.has(table)
        else parsed
    )


def _history_fields(warehouse: Warehouse, fmt: ResultFormat) -> DataFrame:
    history = warehouse.table(production.table_name(fmt, "history"))
    return extract_text_fields(history, fmt, "pull_id", "line_no", "occurrence")
