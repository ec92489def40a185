"""JDBC sink for appending rows to a database table."""

from pyspark.sql import DataFrame

from packflow.operators.keyed import conform_schema


def bulk_append(df: DataFrame, url: str, table: str, **jdbc_options: str) -> None:
    """Append ``df`` to an existing table, renaming and casting columns by position to match it.

    Each task inserts its rows in one transaction. If the job fails, rows from completed tasks stay
    committed, so the target should have a unique key or be a staging table that is truncated first.
    """
    options = {"preferTimestampNTZ": "true", **jdbc_options}
    target_schema = df.sparkSession.read.jdbc(url, table, properties=options).schema
    conform_schema(df, target_schema).write.jdbc(
        url, table, mode="append", properties=options
    )
