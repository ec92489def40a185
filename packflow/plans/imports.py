"""Import host tables into an existing warehouse and export tables over JDBC."""

from packflow.sinks.jdbc import bulk_append
from packflow.sinks.tiers import STAGED
from packflow.sources.changes import FEED_MARKS
from packflow.sources.register import EXPIRED_FILES
from packflow.sources.tables import read_table
from packflow.warehouse import Warehouse, append, replace

# Tables that are loaded incrementally (insert-only), mapped to their primary key columns.
_INCREMENTAL_TABLE_KEYS = {
    "work_orders": ["order_id"],
    "instruction_changes": ["change_id"],
    "result_lines": ["pull_id", "line_no"],
    "exchange_files": ["file_id"],
    "transfer_events": ["event_id"],
    "log_lines": ["log_id", "line_no"],
}


def import_table(
    warehouse: Warehouse, source: str, table: str, **jdbc_options: str
) -> None:
    """Update an input table from a directory of Parquet tables or a JDBC URL.

    Incremental tables only receive rows with new keys. This preserves order statuses set by jobs
    and makes the import idempotent. Expired files are not reimported. All other tables are
    overwritten.
    """
    source_rows = read_table(warehouse.spark, source, table, **jdbc_options)
    if table in _INCREMENTAL_TABLE_KEYS:
        new_rows = source_rows.join(
            warehouse.table(table), _INCREMENTAL_TABLE_KEYS[table], "left_anti"
        )
        if table == "exchange_files" and warehouse.has(EXPIRED_FILES):
            new_rows = new_rows.join(
                warehouse.table(EXPIRED_FILES), "file_id", "left_anti"
            )
        warehouse.commit(append(table, new_rows))
    else:
        # Reset the change feed watermarks, which only apply to the staged rows being replaced.
        watermarks = dict.fromkeys(FEED_MARKS) if table == STAGED else {}
        warehouse.commit(replace(table, source_rows), **watermarks)


def export_table(
    warehouse: Warehouse, table: str, url: str, target: str | None = None
) -> None:
    """Append a table's rows to the database table ``target``, which defaults to the same name."""
    bulk_append(warehouse.table(table), url, target or table)
