"""Corpus table reader and the id, text and column helpers shared by operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    crc32,
    inline,
    lit,
    max_by,
    regexp_extract_all,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Scripts that are written without spaces: Thai, Lao, Burmese, Khmer, kana and Chinese characters.
UNSPACED_SCRIPT_RANGES = (
    "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u9fff\U00020000-\U0003ffff"
)

_SMALL_BYTES_PER_CORE = 1 << 24


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read ``<table>.parquet``, repartitioning it if it is too small to use every core."""
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = df._jdf.queryExecution().analyzed().stats().sizeInBytes()
    if (
        size_bytes < num_cores * _SMALL_BYTES_PER_CORE
        and len(df.inputFiles()) < num_cores
    ):
        return df.repartition(num_cores, df.columns[0])
    return df


def text_or_empty(column: str | Column = "text") -> Column:
    """Replace nulls in a text column with the empty string."""
    return coalesce(column, lit(""))


def split_words(column: str | Column = "text") -> Column:
    """Split text into words on ASCII whitespace. Null yields an empty array."""
    return regexp_extract_all(text_or_empty(column), lit(WORD_PATTERN), 0)


def in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, equals ``fold``."""
    return crc32(col("doc_id").cast("string")) % folds == fold


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` reuse it."""
    return transform(array(value), lambda bound: body(bound))[0]


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return all columns except ``names``, quoted to handle special characters."""
    excluded = {name.lower() for name in names}
    selected = (name for name in df.columns if name.lower() not in excluded)
    return [col("`" + name.replace("`", "``") + "`") for name in selected]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into columns, replacing existing columns with the same names.

    Using a generator stops the optimiser from inlining the struct expression into downstream
    filters and projections, so it is evaluated once per row.
    """
    fields = inline(array(struct))
    return df.select(*columns_except(df, *df.select(fields).columns), fields)


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the maximum ``content_col`` for each id.

    Only the ids are shuffled unless duplicates are found.
    """
    df = df.filter(col(id_col).isNotNull())
    if df.groupBy(id_col).agg(count("*").alias("n")).filter("n > 1").isEmpty():
        return df
    max_row = max_by(F.struct(*columns_except(df)), F.struct(content_col))
    return df.groupBy(id_col).agg(max_row.alias("row")).select("row.*")
