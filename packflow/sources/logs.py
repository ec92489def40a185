"""Reading daily log files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, regexp_extract, xxhash64

from packflow.functions.text import long_date
from packflow.session import scratch_table
from packflow.sources.folders import list_files, read_lines, log_skipped_files

# Matches yyyyMMdd.txt, yyyyMMdd~log_id.txt, or a Spark part file in a day=yyyy-MM-dd partition.
_LOG_NAME = r"(?:\A|/)(?:([0-9]{8})(?:~(-?[0-9]+))?|day=([0-9-]{10})/part-[^/]+)\.txt\z"


def read_log_lines(
    spark: SparkSession, log_dir: str, code_page: str = "utf-8"
) -> DataFrame:
    """Read the logs under ``log_dir`` as ``log_lines`` rows, parsing each date from the path.

    If a file name has no log id, a hash of the path is used instead. Files that have no date or
    cannot be decoded are skipped and logged.
    """
    day, log_id, partition_day = (
        regexp_extract("path", _LOG_NAME, index) for index in (1, 2, 3)
    )
    lineage = {
        "log_id": coalesce(log_id.try_cast("bigint"), xxhash64("path")),
        "log_date": coalesce(long_date(day), partition_day.try_cast("date")),
    }
    files = scratch_table(list_files(spark, log_dir).withColumns(lineage))
    lines, undecodable = read_lines(
        files.filter("log_date is not null"), log_dir, code_page
    )
    misnamed = files.filter("log_date is null and endswith(path, '.txt')")
    skipped = misnamed.selectExpr("path", "'misnamed' as reason")
    log_skipped_files(
        skipped.union(undecodable.selectExpr("path", "'undecodable'")), log_dir
    )
    return lines
