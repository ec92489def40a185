"""Reading production results and their pulls from a warehouse.

Data stored by the collect jobs is read as is. Only pulls that have not been loaded yet are computed
from their raw lines, so the output is the same before and after a load.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from packflow.domain.schemas import DEVICE_KEY
from packflow.functions.result_formats import CSV, TXT, CsvFormat, ResultFormat
from packflow.operators.keyed import union_all
from packflow.operators.orders import route_orders
from packflow.operators.results import (
    LINEAGE_COLUMNS,
    deduplicate_results,
    csv_pull_lines,
    result_copies,
    summarise_pulls,
    parse_typed_fields,
)
from packflow.sources.register import expand_replies_to_orders
from packflow.warehouse import Warehouse


def table_name(fmt: ResultFormat, suffix: str) -> str:
    """Return a format's table name for a suffix such as pulls, staging, quarantine or history."""
    return f"{fmt.name}_result_{suffix}"


def read_raw_lines(warehouse: Warehouse, fmt: ResultFormat) -> DataFrame:
    """Read the lines of all pulls in the input tables."""
    if isinstance(fmt, CsvFormat):
        return csv_pull_lines(warehouse.table("exchange_files"))
    return warehouse.table("result_lines")


def exclude_existing_pulls(
    warehouse: Warehouse, table: str, df: DataFrame, key: str = "pull_id"
) -> DataFrame:
    """Filter out rows whose pull already exists in ``table``."""
    if not warehouse.has(table):
        return df
    existing_ids = warehouse.table(table).select(col("pull_id").alias(key)).distinct()
    return df.join(existing_ids, key, "left_anti")


def filter_unloaded_pulls(
    warehouse: Warehouse, fmt: ResultFormat, df: DataFrame, key: str = "pull_id"
) -> DataFrame:
    """Keep only rows from pulls that no collect job has loaded."""
    return exclude_existing_pulls(warehouse, table_name(fmt, "pulls"), df, key)


def read_unloaded_lines(warehouse: Warehouse, fmt: ResultFormat) -> DataFrame:
    """Read the lines in the input tables that no collect job has loaded."""
    return filter_unloaded_pulls(warehouse, fmt, read_raw_lines(warehouse, fmt))


def read_staged_lines(warehouse: Warehouse, fmt: ResultFormat) -> DataFrame:
    """Read the lines that are staged but not yet merged into the history table."""
    staged = warehouse.table(table_name(fmt, "staging"))
    line = fmt.rejoin().alias("raw_line") if isinstance(fmt, CsvFormat) else "raw_line"
    return staged.select("pull_id", "line_no", *LINEAGE_COLUMNS, line)


def read_unmerged_lines(warehouse: Warehouse, fmt: ResultFormat) -> DataFrame:
    """Read all lines not yet merged into the history table, both unloaded and staged."""
    staged = (
        [read_staged_lines(warehouse, fmt)]
        if warehouse.has(table_name(fmt, "staging"))
        else []
    )
    return union_all([read_unloaded_lines(warehouse, fmt), *staged])


def pulls(warehouse: Warehouse, fmt: ResultFormat) -> DataFrame:
    """Return one row per pull of a format, including malformed pulls."""
    pulls_table = table_name(fmt, "pulls")
    new = summarise_pulls(read_unloaded_lines(warehouse, fmt), fmt)
    return (
        new.unionByName(warehouse.table(pulls_table))
        if warehouse.has(pulls_table)
        else new
    )


def read_all_pulls(warehouse: Warehouse) -> DataFrame:
    """Read the pulls of both formats, tagged with ``source`` and ``file_name``."""
    return union_all(
        pulls(warehouse, fmt).withColumns(
            {"source": lit(fmt.name), "file_name": lit(fmt.file_name)}
        )
        for fmt in (TXT, CSV)
    )


def match_pulls_to_orders(
    warehouse: Warehouse, orders: DataFrame, pulls_df: DataFrame
) -> DataFrame:
    """Match each order to its pulls from :func:`read_all_pulls` in its device family's format."""
    expected = route_orders(orders).select(
        "order_id", col("awaited_file").alias("file_name")
    )
    order_pulls = expand_replies_to_orders(warehouse, pulls_df, "loaded_at")
    return order_pulls.join(expected, expected.columns, "left_semi")


def results(warehouse: Warehouse, fmt: ResultFormat = TXT) -> DataFrame:
    """Return results deduplicated to their earliest copy, excluding malformed pulls."""
    history = table_name(fmt, "history")
    unmerged = read_unmerged_lines(warehouse, fmt)
    if not warehouse.has(history):
        return deduplicate_results(result_copies(unmerged, fmt))
    if unmerged.isEmpty():
        return warehouse.table(history)
    return deduplicate_results(
        result_copies(unmerged, fmt).unionByName(warehouse.table(history))
    )


def read_txt_results(warehouse: Warehouse, *fields: str) -> DataFrame:
    """Read the results of txt and smd devices, parsing ``fields`` into typed columns."""
    return parse_typed_fields(results(warehouse, TXT), TXT, *fields)


def read_all_results(
    warehouse: Warehouse, *fields: str, csv: CsvFormat = CSV
) -> DataFrame:
    """Read the results of both formats, tagged with ``source``, with ``fields`` as typed columns."""
    return union_all(
        parse_typed_fields(results(warehouse, fmt), fmt, *fields).withColumn(
            "source", lit(fmt.name)
        )
        for fmt in (TXT, csv)
    )


def read_result_lineage(
    warehouse: Warehouse, keys: list[str] = DEVICE_KEY
) -> DataFrame:
    """Read lineage columns, at least one row per fixed-width result, for cheap group size estimates."""
    tables = ["result_lines", *filter(warehouse.has, [table_name(TXT, "history")])]
    return union_all(warehouse.table(table).select(*keys) for table in tables)
