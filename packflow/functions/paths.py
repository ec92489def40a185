"""Expressions for building and parsing outbox, archive and landing paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    rlike,
    substring,
    substring_index,
    try_url_decode,
    url_encode,
    when,
    xxhash64,
)

from packflow.functions.clock import compact_time
from packflow.functions.text import lookup

BACKUP_FOLDERS = {"sent": "SendDataBackup", "received": "RcvDataBackup"}
TEMPORARY_SUFFIX = ".tmp"
# Neither value can collide with an escaped area name.
DROP_PREFIX, ARRIVALS = "drop=", "@arrivals"

_EMPTY_PLACEHOLDER = "@"
_SAFE_NAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9._-]*\z"

# [drop=name/]area/device/folder/yyyyMMddHHmmss[.ffffff][~file_id~order_id~order_no~]name
_LANDING_PATH_PATTERN = (
    rf"\A(?:{DROP_PREFIX}[^/]+/)?"
    r"([^/]+)/([^/]+)/([^/]+)/([0-9]{14}(?:\.[0-9]{1,6})?)"
    r"(?:~(-?[0-9]+)~(-?[0-9]*)~([^~/]*)~)?([^/]+)\z"
)


def escape(value: Column | str) -> Column:
    """Encode a string as a single safe path segment, leaving already safe names unchanged.

    Separators are percent-encoded, as is a leading dot or underscore, which could otherwise allow
    path traversal or make Spark treat the path as hidden.
    """
    encoded = replace(url_encode(value), lit("+"), lit("%20"))
    for pattern, replacement in (
        (r"\*", "%2A"),
        (r"\A\.", "%2E"),
        (r"\A_", "%5F"),
        (r"\A\z", _EMPTY_PLACEHOLDER),
    ):
        encoded = regexp_replace(encoded, pattern, replacement)
    return coalesce(when(~rlike(value, lit(_SAFE_NAME_PATTERN)), encoded), value)


def unescape(segment: Column) -> Column:
    """Decode a segment encoded by :func:`escape`. Malformed segments are returned unchanged."""
    decoded = try_url_decode(replace(segment, lit("+"), lit("%2B")))
    return when(segment == _EMPTY_PLACEHOLDER, "").otherwise(coalesce(decoded, segment))


def is_temporary(file_name: str = "file_name") -> Column:
    """Check whether a file belongs to an in-progress or failed transfer."""
    return col(file_name).endswith(TEMPORARY_SUFFIX)


def file_key(file_name: Column | str = "file_name") -> Column:
    """Return the part of the file name before the first dot."""
    return substring_index(file_name, ".", 1)


def outbox_path() -> Column:
    """Build the path a device fetches a file from: ``area/device_id/file_name``."""
    return concat_ws("/", escape("area"), escape("device_id"), escape("file_name"))


def archive_path() -> Column:
    """Build a file's backup path, prefixing the file name with its ``saved_at`` timestamp."""
    backup_name = concat(compact_time(col("saved_at")), "file_name")
    folder = coalesce(
        lookup("direction", BACKUP_FOLDERS), lit(BACKUP_FOLDERS["received"])
    )
    return concat_ws("/", "area", "device_id", folder, backup_name)


def landing_path() -> Column:
    """Build a transferred file's landing path: its backup path plus its ids and batch number."""
    saved_at = col("saved_at")
    name_parts = array(
        concat(compact_time(saved_at), substring(saved_at.cast("string"), 20, 7)),
        col("file_id").cast("string"),
        col("order_id").cast("string"),
        escape("order_no"),
        escape("file_name"),
    )
    folder = escape(coalesce(lookup("direction", BACKUP_FOLDERS), "direction"))
    device_segments = [escape("area"), escape("device_id")]
    return concat_ws("/", *device_segments, folder, array_join(name_parts, "~", ""))


def parse_landing_path(path_col: str = "path") -> dict[str, Column]:
    """Parse file metadata from a landing path. ``saved_at`` is null if the path does not match.

    Plain backup paths are also accepted. Their order fields are null and the id is a path hash.
    """

    def extract_group(index: int) -> Column:
        return regexp_extract(path_col, _LANDING_PATH_PATTERN, index)

    direction_by_folder = {
        folder: direction for direction, folder in BACKUP_FOLDERS.items()
    }
    timestamp_str = regexp_replace(
        extract_group(4), r"\A(....)(..)(..)(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
    )
    return {
        "file_id": coalesce(extract_group(5).try_cast("bigint"), xxhash64(path_col)),
        "area": unescape(extract_group(1)),
        "device_id": unescape(extract_group(2)),
        "order_id": extract_group(6).try_cast("bigint"),
        "order_no": when(extract_group(7) != "", unescape(extract_group(7))),
        "direction": coalesce(
            lookup(extract_group(3), direction_by_folder), unescape(extract_group(3))
        ),
        "file_name": unescape(extract_group(8)),
        "saved_at": timestamp_str.try_cast("timestamp_ntz"),
    }
