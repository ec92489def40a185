"""Native Spark bucketing, so that a merge of any size shuffles only the changes.

Spark supports bucketing only for catalog tables, so each update registers its source and target
directories as external tables. Both are dropped after the write. Their data files remain, and all
other jobs read them as plain Parquet.
"""

import dataclasses
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import lit

from packflow.session import fits_broadcast
from packflow.warehouse import KEY_BUCKETS, Warehouse, Write, folder_values


class KeyBuckets:
    """Handles a single update of a table hashed by ``key`` into ``count`` buckets.

    Partitions that are unbucketed or have a different bucket count are shuffled and rebucketed on
    their next update, so the bucket count can be changed at any time.
    """

    def __init__(self, warehouse: Warehouse, key: Sequence[str], count: int):
        self._warehouse = warehouse
        self._key = list(key)
        self._count = count
        prefix = f"packflow_{uuid.uuid4().hex}"
        self._source = f"{prefix}_read"
        self._target = f"{prefix}_written"

    def read(self, table: str, where: Callable[[str], bool]) -> DataFrame:
        """Read the matching partitions, using a bucketed scan if all have this bucket count.

        The result is valid only until the update is written.
        """
        warehouse = self._warehouse
        folders = self._bucketed_folders(table, where)
        if not folders:
            return warehouse.table(table, where=where)
        schema_ddl = warehouse.table(table, where=lambda folder: False).schema.toDDL()
        key = ", ".join(self._key)
        warehouse.spark.sql(
            f"create table {self._source} ({schema_ddl}, folder_no int) using parquet"
            f" partitioned by (folder_no) clustered by ({key}) sorted by ({key})"
            f" into {self._count} buckets location {_quote_sql_string(warehouse.path(f'tables/{table}'))}"
        )
        partition_specs = (
            f"partition (folder_no = {index}) location {_quote_sql_string(folder)}"
            for index, folder in enumerate(folders)
        )
        warehouse.spark.sql(
            f"alter table {self._source} add {' '.join(partition_specs)}"
        )
        return warehouse.spark.table(self._source).drop("folder_no")

    def bucketed(self, write: Write, join_dfs: Sequence[DataFrame]) -> Write:
        """Return a bucketed copy of ``write``, whose rows are ``read`` joined with ``join_dfs``.

        Repartitioning is skipped if the source was bucketed and every joined DataFrame is either
        broadcastable or contains the full bucket key.
        """
        preserves = (
            fits_broadcast(df) or {*self._key} <= {*df.columns} for df in join_dfs
        )
        is_bucketed = self._bucketed_folders(write.table, write.supersedes) and all(
            preserves
        )
        return dataclasses.replace(
            write,
            rows=(
                write.rows
                if is_bucketed
                else write.rows.repartition(self._count, *self._key)
            ),
            partitions={**write.partitions, KEY_BUCKETS: lit(self._count)},
            in_place=True,
            save=self._save,
        )

    def _bucketed_folders(self, table: str, where: Callable[[str], bool]) -> list[str]:
        """Return the matching folders if all have this bucket count, otherwise an empty list."""
        folders = list(filter(where, self._warehouse.folders(table)))
        bucket_counts = {folder_values(folder).get(KEY_BUCKETS) for folder in folders}
        return folders if bucket_counts == {str(self._count)} else []

    def _save(self, writer: DataFrameWriter, folder: str) -> None:
        writer = writer.bucketBy(self._count, self._key).sortBy(self._key)
        try:
            writer.saveAsTable(self._target, path=folder)
        finally:
            for table in (self._source, self._target):
                self._warehouse.spark.sql(f"drop table if exists {table}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
