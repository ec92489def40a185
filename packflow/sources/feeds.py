"""File sources for Structured Streaming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from packflow.domain.schemas import TABLE_SCHEMAS

_DEFAULT_BATCH_FILES = 10_000


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a recursive, oldest-first file reader capped at ``files_per_batch`` per micro-batch."""
    # By default, Spark ignores files modified more than a week before the newest file.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return reader.option("maxFilesPerTrigger", files_per_batch or _DEFAULT_BATCH_FILES)


def read_feed(
    spark: SparkSession, feed_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``feed_dir`` using the schema of the given input table."""
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(TABLE_SCHEMAS[table])
        .parquet(feed_dir)
    )
