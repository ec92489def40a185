"""Reading input tables from a directory or database, with schema validation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from packflow.domain.schemas import TABLE_SCHEMAS
from packflow.warehouse import Warehouse


class SchemaMismatchError(ValueError):
    """Raised when an expected column is missing from a source or has the wrong type."""


def read_table(
    spark: SparkSession,
    source: str,
    table: str,
    filters: Mapping[str, object] | None = None,
    like: str | None = None,
    **jdbc_options: str,
) -> DataFrame:
    """Read a table, validate its schema and push ``filters`` down to the source.

    ``source`` is a warehouse, a directory of Parquet tables or a JDBC URL. Each filter is a scalar
    (equality) or a collection (``IN``); ``None`` means no filter. Values are never interpolated
    into SQL text. The table must have the columns declared in ``TABLE_SCHEMAS`` for ``table``, or
    for ``like`` if given. To read a database in parallel, pass Spark's ``partitionColumn``
    options.
    """
    expected = StructType.fromDDL(TABLE_SCHEMAS[like or table])
    df = _scan(spark, source, table, jdbc_options)
    actual = {field.name.lower(): field.dataType for field in df.schema}
    mismatches = [
        field.simpleString()
        for field in expected
        if actual.get(field.name) != field.dataType
    ]
    if mismatches:
        raise SchemaMismatchError(
            f"{table} lacks the declared columns {', '.join(mismatches)}"
        )
    df = df.select(*expected.names)
    for name, value in (filters or {}).items():
        if isinstance(value, (list, tuple, set, frozenset)):
            df = df.filter(col(name).isin(list(value)))
        elif value is not None:
            df = df.filter(col(name) == value)
    return df


def _scan(
    spark: SparkSession, source: str, table: str, options: Mapping[str, str]
) -> DataFrame:
    if source.startswith("jdbc:"):
        return spark.read.jdbc(
            source, table, properties={"preferTimestampNTZ": "true", **options}
        )
    if not Warehouse.exists(source):
        return spark.read.parquet(f"{source}/{table}.parquet")
    warehouse = Warehouse.open(spark, source)
    folders = warehouse.folders(table)
    return spark.read.parquet(*folders) if folders else warehouse.table(table)
