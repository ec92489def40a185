"""The register of files exchanged for each order, whether or not their content is still retained."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from packflow.domain.routing import TEXT_DATASETS
from packflow.domain.schemas import DEVICE_KEY, DEVICE_FILE_KEY, FILE_ORDER
from packflow.functions.text import lookup
from packflow.operators.files import sent
from packflow.operators.keyed import last_per_key, union_all
from packflow.sinks.archive import ARCHIVE
from packflow.warehouse import Warehouse

SHIPMENTS = "shipments"
EXPIRED_FILES = "expired_files"

REGISTER_COLUMNS = [
    "file_id",
    "area",
    "device_id",
    "order_id",
    "direction",
    "file_name",
    "saved_at",
]

_RELEASE_TYPE = "struct<saved_at: timestamp_ntz, turn: bigint>"


def read_file_register(warehouse: Warehouse) -> DataFrame:
    """Return one row per file and order across ``exchange_files``, expired and published files.

    A file published by a job also has a ``release``: its timestamp and a tie-breaking sequence
    number (``turn``). If it serves several orders, it is sent under its ``lead_order_id``. Every
    file has a ``moment``, the sort key from :func:`sending_order`.
    """
    sources = [warehouse.table("exchange_files")]
    if warehouse.has(EXPIRED_FILES):
        sources.append(warehouse.table(EXPIRED_FILES))
    defaults = {
        "release": lit(None).cast(_RELEASE_TYPE),
        "lead_order_id": col("order_id"),
    }
    sources = [files.withColumns(defaults) for files in sources]
    if warehouse.has(SHIPMENTS):
        sources.append(
            _read_published_shipments(warehouse).withColumn("direction", lit("sent"))
        )
    register = union_all(
        files.select(*REGISTER_COLUMNS, *defaults) for files in sources
    )
    if len(sources) > 1:
        max_exprs = (F.max(name).alias(name) for name in ("saved_at", *defaults))
        register = register.groupBy(*REGISTER_COLUMNS[:-1]).agg(*max_exprs)
    return register.withColumn("moment", sending_order())


def sent_files(register: DataFrame) -> DataFrame:
    """Return one row per sent file, with its lead order and send time."""
    lead_rows = register.filter(sent() & expr("order_id <=> lead_order_id"))
    key = ["file_id", *DEVICE_FILE_KEY]
    # The landed copy of a published file is a duplicate, even if its order id is missing.
    files = last_per_key(
        lead_rows.select(*key, "release", "order_id", "moment"), key, ["release"]
    )
    return files.select(*key, "order_id", "moment", "moment.saved_at")


def read_file_batches(warehouse: Warehouse) -> DataFrame:
    """Return the distinct ``file_id`` and ``order_no`` pairs of all exchanged files."""
    tables = ["exchange_files", *filter(warehouse.has, (EXPIRED_FILES, SHIPMENTS))]
    return (
        union_all(map(warehouse.table, tables)).select("file_id", "order_no").distinct()
    )


def read_sent_parts(warehouse: Warehouse, *file_names: str) -> DataFrame:
    """Read the numbered parts of the named sent files, including published files still archived."""
    columns = [
        "file_id",
        *DEVICE_FILE_KEY,
        "saved_at",
        "release",
        "part_no",
        "file_text",
    ]
    columns.append(sending_order().alias("moment"))
    defaults = {"release": lit(None).cast(_RELEASE_TYPE), "part_no": lit(0)}
    files = (
        warehouse.table("exchange_files")
        .filter(sent(*file_names))
        .withColumns(defaults)
    )
    if not warehouse.has(SHIPMENTS):
        return files.select(*columns)
    published = _read_published_shipments(warehouse).filter(
        col("file_name").isin(*file_names)
    )
    releases = published.select("file_id", "saved_at", "release").distinct()
    archived = (
        warehouse.table(ARCHIVE).filter(sent(*file_names)).join(releases, FILE_ORDER)
    )
    unarchived = files.join(archived, "file_id", "left_anti")
    return unarchived.select(*columns).unionByName(archived.select(*columns))


def get_latest_clears(register: DataFrame) -> DataFrame:
    """Return when each ``dataset`` of each text device was last ``cleared``."""
    datasets = {dataset.clear_file: name for name, dataset in TEXT_DATASETS.items()}
    clears = register.filter(sent(*datasets)).withColumn(
        "dataset", lookup("file_name", datasets)
    )
    latest_clear = F.max(sending_order(last_in_ties=True)).alias("cleared")
    return clears.groupBy(*DEVICE_KEY, "dataset").agg(latest_clear)


def sending_order(*, last_in_ties: bool = False) -> Column:
    """Return the sort key for delivery order. Only published files have a known tie-breaker."""
    tie_breaker = lit(2**63 - 1 if last_in_ties else -1)
    return coalesce("release", struct("saved_at", tie_breaker).cast(_RELEASE_TYPE))


def expand_replies_to_orders(
    warehouse: Warehouse, replies: DataFrame, timestamp_col: str = "saved_at"
) -> DataFrame:
    """Fan out each reply to all the orders that its request served.

    A published file may serve several orders, but its reply references only the lead order. A reply
    that predates the file belongs to another request, so it keeps only its original order.
    """
    if not warehouse.has(SHIPMENTS):
        return replies
    order_mapping = (
        _read_published_shipments(warehouse)
        .filter("order_id != lead_order_id")
        .groupBy("lead_order_id", "awaited_file", "order_id")
        .agg(F.min("saved_at"))
        .toDF("order_id", "file_name", "served_id", "shipped_at")
    )
    expanded = replies.join(order_mapping, ["order_id", "file_name"])
    expanded = expanded.filter(col(timestamp_col) >= col("shipped_at"))
    expanded = expanded.withColumn("order_id", col("served_id"))
    return replies.unionByName(expanded.select(*replies.columns))


def get_reply_order_ids(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Return each ``order_id`` that a reply to ``orders`` may reference, including lead orders."""
    ids = orders.select("order_id")
    if not warehouse.has(SHIPMENTS):
        return ids
    return ids.union(
        _read_published_shipments(warehouse)
        .join(ids, "order_id")
        .select("lead_order_id")
    )


def _read_published_shipments(warehouse: Warehouse) -> DataFrame:
    return warehouse.table(SHIPMENTS).filter("publishable")
