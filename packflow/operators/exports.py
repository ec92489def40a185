"""Build the records of the data files that are sent to devices.

Each file type is described by a :class:`RecordFormat`. The staged rows go through the same few joins
regardless of how many formats are requested, and master rows are rendered once, before they fan out
to the devices that need them. ``routed`` always has one row per order and file to send.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    date_add,
    explode,
    expr,
    format_string,
    lit,
    substring,
    when,
)

from packflow.domain import layouts, routing
from packflow.domain.schemas import (
    BATCH_KEY,
    CHANGE,
    DELETE,
    DEVICE_KEY,
    DEVICE_FILE_KEY,
)
from packflow.functions.measures import concat_ordered
from packflow.functions.paths import file_key
from packflow.functions.records import is_well_formed, to_price_fields, render
from packflow.functions.text import lookup
from packflow.operators.instructions import is_on_device, is_unsent
from packflow.operators.keyed import union_all
from packflow.operators.ordered import row_number, scan_groups
from packflow.session import scratch_table

PART_RECORDS = 2000

_SORT_BY_KEY = ("order_no", "shift_no", "product_code", "store_code")
_SORT_BY_STORE_SEQ = ("store_seq", "store_code", "order_no", "shift_no", "product_code")
_SORT_BY_CODE = ("text_code", "text_kind")
_SORT_BY_CODE_AS_TEXT = ("code_text", "text_kind")
_SORT_BY_TRAY = ("text_code", "group_code")
_SORT = "_sort"


@dataclass(frozen=True)
class Datasets:
    """Source tables for the exported files. ``staged`` holds the device tier only."""

    staged: DataFrame
    products: DataFrame
    stores: DataFrame
    label_texts: DataFrame

    def product_rows(self) -> DataFrame:
        """Return products with their price fields, using the product name as the label."""
        return self.products.withColumns(
            {"label": col("product_name"), **to_price_fields()}
        )

    def labelled_product_rows(self) -> DataFrame:
        """Return products with a label built from their name, origin and storage method."""
        products = self.product_rows()
        for kind in ("origin", "storage"):
            texts = self.label_texts.filter(col("text_kind") == kind)
            texts = texts.select("text_code", "label_text").toDF(f"{kind}_code", kind)
            products = products.join(texts, f"{kind}_code", "left")
        return products.withColumn("label", render(products, layouts.CSV_PRODUCT_LABEL))

    def store_rows(self) -> DataFrame:
        """Return the store master."""
        return self.stores

    def text_rows(self) -> DataFrame:
        """Return label texts with their code cast to a string in ``code_text``."""
        return self.label_texts.withColumn("code_text", col("text_code").cast("string"))

    def tray_rows(self) -> DataFrame:
        """Pair every tray with every tray group. The groups are a short, fixed list in the master."""
        group_codes = self.label_texts.filter("text_kind = 'tray_group'").agg(
            collect_list("text_code")
        )
        return (
            self.label_texts.filter("text_kind = 'tray'")
            .withColumn(
                "label_text", substring("label_text", 1, layouts.TRAY_TEXT_LENGTH)
            )
            .withColumn("group_codes", group_codes.scalar())
            .withColumn("group_code", explode("group_codes"))
        )


@dataclass(frozen=True)
class RecordFormat:
    """Record layout and sort order for a set of files. Delete records have their fields trimmed."""

    file_names: Sequence[str]
    layout: str
    order: Sequence[str]
    action: int = CHANGE

    @property
    def routes(self) -> set[tuple[int, str]]:
        """The ``(order_type, file_name)`` pairs that use this format."""
        order_types = (
            routing.CLEAR_TYPES if self.action == DELETE else routing.SEND_TYPES
        )
        all_routes = {(route.order_type, route.file_name) for route in routing.routes()}
        return {
            (kind, name)
            for kind, name in all_routes
            if kind in order_types and name in self.file_names
        }


@dataclass(frozen=True, kw_only=True)
class MasterFormat(RecordFormat):
    """Format for master ``rows`` whose ``code`` is referenced by a device's staged instructions."""

    rows: Callable[[Datasets], DataFrame]
    code: str


@dataclass(frozen=True, kw_only=True)
class LabelFormat(RecordFormat):
    """Format for label files, which hold all texts of their kinds and are the same for every device."""

    rows: Callable[[Datasets], DataFrame] = Datasets.text_rows


_PRODUCT_SOURCE = dict(rows=Datasets.product_rows, code="product_code")
_LABELLED_PRODUCT_SOURCE = dict(
    rows=Datasets.labelled_product_rows, code="product_code"
)
_STORE_SOURCE = dict(rows=Datasets.store_rows, code="store_code")

TXT_INSTRUCTIONS = RecordFormat(
    routing.TXT_INSTRUCTION_FILES, layouts.TXT_INSTRUCTION, _SORT_BY_KEY
)
TXT_PRODUCTS = MasterFormat(
    ["HST0021.TXT"], layouts.TXT_PRODUCT, ["product_code"], **_PRODUCT_SOURCE
)
TXT_STORES = MasterFormat(
    ["HST0022.TXT"], layouts.TXT_STORE, ["store_code"], **_STORE_SOURCE
)
TXT_LABELS = LabelFormat(
    [name for name in layouts.LABEL_KINDS if name.endswith(".TXT")],
    layouts.TXT_LABEL,
    _SORT_BY_CODE,
)
CSV_INSTRUCTIONS = RecordFormat(
    ["SFD001.csv"], layouts.CSV_INSTRUCTION, _SORT_BY_STORE_SEQ
)
CSV_PRODUCTS = MasterFormat(
    ["SFM001.csv"], layouts.CSV_PRODUCT, ["product_code"], **_LABELLED_PRODUCT_SOURCE
)
CSV_STORES = MasterFormat(
    ["SFM002.csv"], layouts.CSV_STORE, ["store_seq", "store_code"], **_STORE_SOURCE
)
CSV_LABELS = (
    LabelFormat(
        ["SFM005.csv", "SFM006.csv", "SFM009.csv"], layouts.CSV_LABEL, _SORT_BY_CODE
    ),
    LabelFormat(["SFM007.csv"], layouts.CSV_SHIFT, _SORT_BY_CODE_AS_TEXT),
    LabelFormat(
        ["SFM008.csv"], layouts.CSV_TRAY, _SORT_BY_TRAY, rows=Datasets.tray_rows
    ),
)
CSV_INSTRUCTION_DELETES = RecordFormat(
    ["SFD001.csv"], layouts.CSV_INSTRUCTION, _SORT_BY_KEY, DELETE
)
CSV_MASTER_DELETES = (
    MasterFormat(
        ["SFM001.csv"], layouts.CSV_PRODUCT, ["product_code"], DELETE, **_PRODUCT_SOURCE
    ),
    MasterFormat(
        ["SFM002.csv"], layouts.CSV_STORE, ["store_code"], DELETE, **_STORE_SOURCE
    ),
    LabelFormat(["SFM005.csv"], layouts.CSV_LABEL, _SORT_BY_CODE_AS_TEXT, DELETE),
    LabelFormat(["SFM007.csv"], layouts.CSV_SHIFT, _SORT_BY_CODE_AS_TEXT, DELETE),
)
ALL_FORMATS = (
    TXT_INSTRUCTIONS,
    TXT_PRODUCTS,
    TXT_STORES,
    TXT_LABELS,
    CSV_INSTRUCTIONS,
    CSV_PRODUCTS,
    CSV_STORES,
    *CSV_LABELS,
    CSV_INSTRUCTION_DELETES,
    *CSV_MASTER_DELETES,
)


def action() -> Column:
    """Return the record action for ``order_type``: delete for clear orders, otherwise change."""
    return when(col("order_type").isin(*routing.CLEAR_TYPES), DELETE).otherwise(CHANGE)


def instructions_for_orders(
    routed: DataFrame,
    data: Datasets,
    formats: Sequence[RecordFormat],
    resend_cleared: bool = False,
) -> DataFrame:
    """Return the staged rows for the given orders, enriched with master data.

    A send selects its batch's new and rejected rows; a clear selects all rows its device may hold.
    With ``resend_cleared``, a send to a device that is also being cleared selects its whole batch.
    ``left_out`` holds the reason a row cannot be sent; text devices need no store master.
    """
    unsent = data.staged.filter(is_unsent())
    on_device = data.staged.filter(is_on_device())
    if resend_cleared:
        clear_orders = routed.filter(col("order_type") == routing.CLEAR_INSTRUCTIONS)
        remaining = data.staged.filter(~is_unsent().eqNullSafe(True))
        unsent = unsent.unionByName(
            remaining.join(clear_orders, DEVICE_KEY, "left_semi")
        )
    products = data.products.select(
        "product_code", "unit_cost", "pricing_mode", "shelf_days"
    )
    stores = data.stores.select("store_code", "store_seq")
    needs_store = col("file_name") == routing.CSV_INSTRUCTION_FILE
    exclusion_reason = when(col("known_product").isNull(), "unknown_product").when(
        needs_store & col("known_store").isNull(), "unknown_store"
    )
    return (
        _join_staged_rows(routed, formats, to_send=unsent, to_clear=on_device)
        .join(products.withColumn("known_product", lit(True)), "product_code", "left")
        .join(stores.withColumn("known_store", lit(True)), "store_code", "left")
        .withColumn("left_out", when(col("action") == CHANGE, exclusion_reason))
    )


def instruction_records(
    instructions: DataFrame, formats: Sequence[RecordFormat]
) -> DataFrame:
    """Render the output of :func:`instructions_for_orders`, skipping rows marked ``left_out``."""
    derived_cols = {
        "shift_text": format_string("%02d", "shift_no"),
        "delivery_date": date_add("process_date", 1),
        "scopes": array(_record_scope()),
        **to_price_fields(),
    }
    valid_df = instructions.filter(col("left_out").isNull()).withColumns(derived_cols)
    keep_cols = (*DEVICE_KEY, "scopes")
    return union_all(
        _render_records(valid_df.filter(_format_predicate([fmt])), fmt, *keep_cols)
        for fmt in formats
    )


def master_records(
    routed: DataFrame, data: Datasets, formats: Sequence[MasterFormat | LabelFormat]
) -> DataFrame:
    """Return the deduplicated master records required by each device's orders."""
    master_formats = [fmt for fmt in formats if isinstance(fmt, MasterFormat)]
    label_formats = [fmt for fmt in formats if isinstance(fmt, LabelFormat)]
    code_dfs = []
    if master_formats:
        code = coalesce(
            *(
                expr(f"if({_format_predicate([fmt])}, {fmt.code}, null)")
                for fmt in master_formats
            )
        )
        staged = _join_staged_rows(
            routed, master_formats, to_send=data.staged, to_clear=data.staged
        )
        code_dfs.append(staged.withColumn("code", code))
    if label_formats:
        code_dfs.append(
            _filter_orders_by_format(routed, label_formats).withColumn("code", lit(""))
        )
    keys = [*DEVICE_FILE_KEY, "action", "code"]
    codes = union_all(
        df.select(*keys, _record_scope().alias("scope")) for df in code_dfs
    ).distinct()
    codes = codes.groupBy(*keys).agg(collect_list("scope").alias("scopes"))
    return codes.join(_master_lines(data, formats), ["file_name", "action", "code"])


def summarise_order_records(routed: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per order that has records, with its first ``malformed_file``, if any."""
    keys = [*DEVICE_FILE_KEY, "action", "scope"]
    by_scope = records.withColumn("scope", explode("scopes")).groupBy(*keys)
    by_scope = by_scope.agg(bool_and("well_formed").alias("well_formed"))
    order_files = routed.withColumn("action", action()).withColumn(
        "scope", _record_scope()
    )
    malformed_file = F.min(when(~col("well_formed"), col("file_name"))).alias(
        "malformed_file"
    )
    return order_files.join(by_scope, keys).groupBy("order_id").agg(malformed_file)


def result_purge_records(products: DataFrame) -> DataFrame:
    """Build one purge record for each device and ``product_code`` in ``products``."""
    fmt = RecordFormat(
        [routing.CSV_PURGE_FILE], layouts.CSV_RESULT_PURGE, ["product_code"], DELETE
    )
    device_products = products.select(*DEVICE_KEY, "product_code").distinct()
    constants = {"file_name": lit(routing.CSV_PURGE_FILE), "action": lit(fmt.action)}
    return _render_records(device_products.withColumns(constants), fmt, *DEVICE_KEY)


def number_records(records: DataFrame, *section_cols: str) -> DataFrame:
    """Add ``line_no`` within each file, ordering by ``section_cols`` and then the format's sort keys."""
    sort_cols = sorted(name for name in records.columns if name.startswith(_SORT))
    numbered = scan_groups(
        records, DEVICE_FILE_KEY, [*section_cols, *sort_cols], line_no=row_number()
    )
    return numbered.withColumn("line_no", col("line_no").cast("int")).drop(*sort_cols)


def pack_parts(lines: DataFrame, part_records: int = PART_RECORDS) -> DataFrame:
    """Concatenate numbered records into file parts, so that no row has to hold an entire file."""
    parts = lines.withColumn("part_no", expr(f"int((line_no - 1) div {part_records})"))
    is_first_csv_part = col("file_name").endswith(".csv") & (col("part_no") == 0)
    preamble = when(is_first_csv_part, layouts.CSV_PREAMBLE).otherwise("")
    body = concat_ordered("line_no", concat("line_text", lit("\n")))
    return parts.groupBy(*DEVICE_FILE_KEY, "part_no").agg(
        concat(preamble, body).alias("file_text"),
        count("*").alias("records"),
        bool_and("well_formed").alias("well_formed"),
    )


def _record_scope() -> Column:
    """Return the record's batch, or an empty string if it applies to any order for the file."""
    is_batch_scoped = (col("action") == CHANGE) & ~col("file_name").isin(
        *layouts.LABEL_KINDS
    )
    return when(is_batch_scoped, col("order_no")).otherwise("")


def _format_predicate(formats: Sequence[RecordFormat]) -> str:
    format_keys = ", ".join(
        f"'{fmt.action}:{name}'" for fmt in formats for name in fmt.file_names
    )
    return f"concat_ws(':', string(action), file_name) in ({format_keys})"


def _filter_orders_by_format(
    routed: DataFrame, formats: Sequence[RecordFormat]
) -> DataFrame:
    return routed.withColumn("action", action()).filter(_format_predicate(formats))


def _join_staged_rows(
    routed: DataFrame,
    formats: Sequence[RecordFormat],
    to_send: DataFrame,
    to_clear: DataFrame,
) -> DataFrame:
    """Join staged rows to each distinct requested file, by batch for sends and by device for clears."""
    joined_dfs = []
    for staged, target_action, join_keys in (
        (to_send, CHANGE, BATCH_KEY),
        (to_clear, DELETE, DEVICE_KEY),
    ):
        if action_formats := [fmt for fmt in formats if fmt.action == target_action]:
            orders = (
                _filter_orders_by_format(routed, action_formats)
                .select(*join_keys, "file_name", "action")
                .distinct()
            )
            joined_dfs.append(staged.join(orders, join_keys))
    return union_all(joined_dfs)


def _master_lines(
    data: Datasets, formats: Sequence[MasterFormat | LabelFormat]
) -> DataFrame:
    """Render all master rows in each format, keyed by file, action and ``code`` (empty for labels)."""

    def render_format(fmt: MasterFormat | LabelFormat) -> DataFrame:
        if isinstance(fmt, MasterFormat):
            code_expr = fmt.code
            file_name = explode(lit(list(fmt.file_names)))
        else:
            file_by_kind = {
                kind: name
                for name in fmt.file_names
                for kind in layouts.LABEL_KINDS[name]
            }
            code_expr = "''"
            file_name = lookup("text_kind", file_by_kind)
        df = (
            fmt.rows(data)
            .withColumn("file_name", file_name)
            .filter("file_name is not null")
        )
        df = df.selectExpr("*", f"{code_expr} as code", f"{fmt.action} as action")
        return _render_records(df.withColumn("file_key", file_key()), fmt, "code")

    return scratch_table(union_all(map(render_format, formats)))


def _render_records(df: DataFrame, fmt: RecordFormat, *keep_cols: str) -> DataFrame:
    """Render each row as a line of text and add its sort keys.

    Sort keys are named by position and type, so formats with different sort orders can share one
    union and one sort.
    """
    dtypes = dict(df.dtypes)
    sort_exprs = [
        f"{name} as {_SORT}{index}_{dtypes[name]}"
        for index, name in enumerate(fmt.order)
    ]
    lines = df.withColumn(
        "line_text", render(df, fmt.layout, trim=fmt.action == DELETE)
    )
    lines = lines.selectExpr(
        *keep_cols, "file_name", "action", "line_text", *sort_exprs
    )
    return lines.withColumn("well_formed", is_well_formed("line_text", fmt.layout))
