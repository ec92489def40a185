"""Request dataset read-backs from text devices and reconcile them with the host's master data."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    equal_null,
    explode,
    expr,
    format_string,
    lit,
    max_by,
    when,
)

from packflow.domain import layouts
from packflow.domain.routing import TEXT_DATASETS, TEXT_FAMILIES
from packflow.domain.schemas import DEVICE_KEY, DEVICE_FILE_KEY, FILE_ORDER
from packflow.functions import clock
from packflow.functions.text import field_at, lookup, number
from packflow.operators.commands import to_file_parts
from packflow.operators.devices import in_scope, build_device_registry
from packflow.operators.files import received, sent, parse_tagged_records
from packflow.operators.instructions import in_tier
from packflow.operators.keyed import last_per_key, union_all
from packflow.plans.delivery import Shipment
from packflow.plans.dispatch import validate_scope
from packflow.session import scratch_table
from packflow.sinks.log import append_log
from packflow.sources.landing import read_exchange_files
from packflow.sources.register import read_file_register
from packflow.warehouse import Warehouse, replace

MASTER_SNAPSHOTS = "master_snapshots"

_DATASET_KEY = [*DEVICE_KEY, "dataset"]
_RECORD_KEY = [*_DATASET_KEY, "record_code"]
_DATASET_BY_REPLY_FILE = {
    files.read_back_reply: name for name, files in TEXT_DATASETS.items()
}


def request_read_backs(
    spark: SparkSession,
    data_dir: str,
    *,
    area: str | None = None,
    device_id: str | None = None,
    dataset: str | None = None,
    regardless: bool = False,
    as_of: datetime | None = None,
) -> DataFrame:
    """Request a read-back of each text device dataset sent or cleared since its last read-back.

    The run can be limited to an area or a single device, and to a single dataset. Set
    ``regardless`` to include unchanged datasets. Publishes, logs and returns the requests.
    """
    validate_scope(area, device_id)
    if dataset is not None and dataset not in TEXT_DATASETS:
        raise ValueError(f"dataset must be one of {sorted(TEXT_DATASETS)}")
    warehouse = Warehouse.open(spark, data_dir)
    scope = in_scope(area, device_id)
    dataset_by_sent_file = {
        file_name: name
        for name, files in TEXT_DATASETS.items()
        for file_name in (*files.data_files, files.clear_file)
    }
    is_change = sent(*dataset_by_sent_file)
    is_read_back = received(*_DATASET_BY_REPLY_FILE)
    last_activity = (
        union_all([read_file_register(warehouse), _stored_read_backs(warehouse)])
        .filter(scope & (is_change | is_read_back))
        .groupBy(
            *DEVICE_KEY,
            lookup("file_name", dataset_by_sent_file | _DATASET_BY_REPLY_FILE).alias(
                "dataset"
            ),
        )
        .agg(
            F.max(when(is_change, col("saved_at"))).alias("last_changed_at"),
            F.max(when(is_read_back, col("saved_at"))).alias("last_read_at"),
        )
    )
    is_stale = expr("last_changed_at >= coalesce(last_read_at, last_changed_at)")
    targets = (
        build_device_registry(warehouse.table("devices").filter(scope))
        .filter(col("usable") & col("device_family").isin(*TEXT_FAMILIES))
        .withColumn(
            "dataset", explode(lit([dataset] if dataset else list(TEXT_DATASETS)))
        )
        .join(last_activity, _DATASET_KEY, "left")
        .filter(is_stale | lit(regardless))
    )
    requests = _publish_requests(warehouse, targets, as_of)
    return requests.select(
        *_DATASET_KEY, "file_name", "last_changed_at", "last_read_at"
    )


def read_back_products(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    code_page: str = "utf-8",
    request_from: Sequence[tuple[str, str]] = (),
    layout: Mapping[str, int] = layouts.TXT_PRODUCT_FIELDS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Compare each text device's latest product read-back with the host's product master.

    A new read-back is requested from each ``(area, device_id)`` in ``request_from``, to be
    processed by a later run. ``layout`` maps field names to positions. Read-backs are loaded from
    ``landing_dir`` if given, otherwise from ``exchange_files``, and are written to
    ``products_snapshots``.
    """
    warehouse = Warehouse.open(spark, data_dir)
    if request_from:
        devices = spark.createDataFrame(
            request_from, "area string, device_id string"
        ).distinct()
        _publish_requests(
            warehouse, devices.withColumn("dataset", lit("products")), as_of
        )
    is_read_back = received(TEXT_DATASETS["products"].read_back_reply)
    files = _latest_files(
        read_exchange_files(warehouse, landing_dir, is_read_back, code_page)
    )
    fields = [field_at(position).alias(name) for name, position in layout.items()]
    records = parse_tagged_records(files, layouts.TXT_RECORD_TAG)
    records = records.select("file_id", "line_no", *DEVICE_KEY, "saved_at", *fields)
    (stored_records,) = warehouse.commit(
        replace("products_snapshots", records)
    ).values()
    snapshot = stored_records.select(
        "file_id",
        "line_no",
        *DEVICE_KEY,
        "product_code",
        col("pricing_mode").alias("device_mode"),
        number(col("unit_price")).alias("device_price"),
        col("product_name").alias("device_name"),
    )
    host_products = warehouse.table("products").withColumn("known", lit(True))
    finding = (
        when(col("known").isNull(), "not_in_master")
        .when(~equal_null("device_mode", "pricing_mode"), "mode_differs")
        .when(~equal_null("device_price", "unit_price"), "price_differs")
        .otherwise("same")
    )
    return snapshot.join(host_products, "product_code", "left").select(
        *snapshot.columns,
        col("unit_price").alias("host_price"),
        finding.alias("finding"),
    )


def read_back_stores(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    code_page: str = "utf-8",
    store_layout: Mapping[str, int] = layouts.TXT_STORE_FIELDS,
    label_layout: Mapping[str, int] = layouts.TXT_LABEL_FIELDS,
) -> DataFrame:
    """Compare each device's latest store, additive and shift read-backs with the host's data.

    Read-backs are loaded from ``landing_dir`` if given, otherwise from ``read_back_files``, and
    are written to ``master_snapshots``. An empty read-back means the device has no records for
    that dataset. The layouts map field names to positions. A device only needs the stores
    referenced by its staged instructions, so no other store is reported as missing.
    """
    warehouse = Warehouse.open(spark, data_dir)
    datasets = ("stores", "additives", "shifts")
    is_read_back = received(*(TEXT_DATASETS[name].read_back_reply for name in datasets))
    if landing_dir:
        files = read_exchange_files(warehouse, landing_dir, is_read_back, code_page)
    else:
        files = _stored_read_backs(warehouse).filter(is_read_back)
    files = _latest_files(files).withColumn(
        "dataset", lookup("file_name", _DATASET_BY_REPLY_FILE)
    )
    files = scratch_table(files.withColumnRenamed("file_id", "read_back_id"))
    records = _master_records(files, store_layout, label_layout)
    (device_records,) = warehouse.commit(replace(MASTER_SNAPSHOTS, records)).values()

    host_records = scratch_table(_host_masters(warehouse))
    read_backs = files.select(*_DATASET_KEY, "read_back_id")
    referenced_stores = (
        warehouse.table("staged_instructions")
        .filter(in_tier())
        .selectExpr(*DEVICE_KEY, "'stores' as dataset", "store_code as record_code")
        .distinct()
        .join(host_records, ["dataset", "record_code"], "left_semi")
    )
    labels = host_records.filter("dataset != 'stores'").select("dataset", "record_code")
    expected = union_all(
        [
            read_backs.join(referenced_stores, _DATASET_KEY),
            read_backs.join(labels, "dataset"),
        ]
    )
    finding = (
        when(col("line_no").isNull(), "host_only")
        .when(col("known").isNull(), "device_only")
        .when(~equal_null("device_seq", "host_seq"), "seq_differs")
        .when(
            expr("coalesce(device_text, '') != coalesce(host_text, '')"), "text_differs"
        )
        .otherwise("same")
    )
    joined = device_records.join(expected, [*_RECORD_KEY, "read_back_id"], "full")
    comparison_columns = ("device_seq", "host_seq", "device_text", "host_text")
    return joined.join(host_records, ["dataset", "record_code"], "left").select(
        *_RECORD_KEY, "read_back_id", *comparison_columns, finding.alias("finding")
    )


def _stored_read_backs(warehouse: Warehouse) -> DataFrame:
    """Return ``read_back_files`` conformed to the schema of received files."""
    files = warehouse.table("read_back_files").withColumnRenamed(
        "read_back_id", "file_id"
    )
    return files.withColumn("direction", lit("received"))


def _latest_files(files: DataFrame) -> DataFrame:
    versions = files.select(*DEVICE_FILE_KEY, *FILE_ORDER, "file_text")
    return last_per_key(versions, DEVICE_FILE_KEY, FILE_ORDER)


def _master_records(
    files: DataFrame, store_layout: Mapping[str, int], label_layout: Mapping[str, int]
) -> DataFrame:
    """Parse master records, keeping the last record per code in each file."""
    is_store = col("dataset") == "stores"

    def extract_field(store_field: str, label_field: str) -> Column:
        label_value = field_at(label_layout[label_field])
        return when(is_store, field_at(store_layout[store_field])).otherwise(
            label_value
        )

    records = parse_tagged_records(files, layouts.TXT_RECORD_TAG).select(
        *_DATASET_KEY,
        extract_field("store_code", "text_code").alias("record_code"),
        "line_no",
        "read_back_id",
        "saved_at",
        when(is_store, number(field_at(store_layout["store_seq"]))).alias("device_seq"),
        extract_field("store_name", "label_text").alias("device_text"),
    )
    return last_per_key(records.filter("record_code != ''"), _RECORD_KEY, ["line_no"])


def _host_masters(warehouse: Warehouse) -> DataFrame:
    """Return the host record for each code. Origins override additives with the same code."""
    dataset_by_text_kind = {
        "origin": "additives",
        "additive": "additives",
        "shift": "shifts",
    }
    labels = (
        warehouse.table("label_texts")
        .filter(col("text_kind").isin(*dataset_by_text_kind))
        .groupBy(
            lookup("text_kind", dataset_by_text_kind).alias("dataset"),
            col("text_code").cast("string").alias("record_code"),
        )
        .agg(max_by("label_text", col("text_kind") == "origin").alias("host_text"))
    )
    stores = warehouse.table("stores").selectExpr(
        "'stores' as dataset",
        "store_code as record_code",
        "store_seq as host_seq",
        "store_name as host_text",
    )
    return union_all([stores, labels]).withColumn("known", lit(True))


def _publish_requests(
    warehouse: Warehouse, targets: DataFrame, as_of: datetime | None
) -> DataFrame:
    """Publish and log an empty read-back trigger file for each device and ``dataset``."""
    request_files = {
        name: files.read_back_request for name, files in TEXT_DATASETS.items()
    }
    columns = {
        "order_id": lit(None).cast("bigint"),
        "order_no": lit(None).cast("string"),
        "order_type": lit(None).cast("int"),
        "step_no": lit(1),
        "file_seq": lit(1),
        "file_name": lookup("dataset", request_files),
        "awaited_file": lookup(
            "dataset", {name: reply for reply, name in _DATASET_BY_REPLY_FILE.items()}
        ),
        "file_text": lit(""),
    }
    requests = scratch_table(targets.withColumns(columns))
    shipment = Shipment(warehouse, to_file_parts(requests), requests, as_of)
    log_entries = requests.select(
        clock.at(shipment.as_of).alias("logged_at"),
        *DEVICE_KEY,
        lit("read_back").alias("step"),
        format_string("%s requested with %s", "dataset", "file_name").alias("message"),
    )
    shipment.send(append_log(log_entries))
    return requests
