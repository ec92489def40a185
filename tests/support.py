"""Helpers for building small test tables and comparing results. All data is synthetic."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from packflow.definitions import build_job_sql
from packflow.domain.layouts import TXT_RESULT
from packflow.domain.schemas import TABLE_SCHEMAS
from packflow.functions.paths import ARRIVALS
from packflow.plans.imports import import_table
from packflow.session import run_concurrently
from packflow.warehouse import Warehouse

NOON = datetime(2024, 2, 20, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_AUTO_INCREMENT_COLUMNS = set(
    "device_row status_row order_id change_id file_id event_id read_back_id".split()
)
_DEFAULTS = {
    "area": "A1",
    "device_id": "D1",
    "order_no": "B1",
    "device_family": "txt",
    "device_version": 1,
    "guid": "g",
    "order_status": 1,
    "shift_no": 1,
    "product_code": "000111",
    "store_code": "000222",
    "process_date": date(2024, 2, 20),
    "action_code": 1,
    "tier": "device",
    "send_state": "new",
    "direction": "received",
    "file_text": "",
    "file_key": "HST0023",
    **dict.fromkeys(
        ["created_at", "changed_at", "loaded_at", "saved_at", "event_at"], NOON
    ),
}
_RESULT_DEFAULTS = {
    "shift_no": 1,
    "product_code": "000111",
    "machine_no": "01",
    "store_code": "000222",
    "actual_qty": 2,
    "process_date": "240220",
    "label_start": "080000",
    "label_end": "080010",
}


def after_noon(**offset: float) -> datetime:
    return NOON + timedelta(**offset)


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an input table from partial rows, filling in auto-increment IDs and default values."""
    columns = dict(column.split() for column in TABLE_SCHEMAS[name].split(", "))
    first_col = next(iter(columns))
    filled_rows = [
        {
            **_DEFAULTS,
            **({first_col: index} if first_col in _AUTO_INCREMENT_COLUMNS else {}),
            **row,
        }
        for index, row in enumerate(rows, start=1)
    ]
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
    )
    return pa.Table.from_pylist(filled_rows, schema)


def write_tables(directory: Path, **tables: list[dict]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def result_line(**fields: int | str) -> str:
    values = {**_RESULT_DEFAULTS, **fields}
    return "".join(
        str(values.get(field.name, 0)).zfill(field.width) for field in TXT_RESULT
    )


def make_pull(pull_id: int, *lines: str, **shared_columns) -> list[dict]:
    return [
        dict(pull_id=pull_id, line_no=line_no, raw_line=line, **shared_columns)
        for line_no, line in enumerate(lines, start=1)
    ]


def sent_file(file_name: str, file_text: str = "", **columns) -> dict:
    return dict(direction="sent", file_name=file_name, file_text=file_text, **columns)


def ack(tag: str, *rows: str, **columns) -> dict:
    text = "".join(
        f"{line}\r\n" for line in ["header", *(f"{tag},{row}" for row in rows)]
    )
    return dict(file_name=f"{tag}_ANS.csv", file_text=text, **columns)


def make_event(event_id: int, kind: str, seconds: float, **columns) -> dict:
    return dict(
        event_id=event_id,
        event_kind=kind,
        event_at=after_noon(seconds=seconds),
        **columns,
    )


def stop(*args, **kwargs):
    """Raise in place of a patched step to simulate an interrupted job."""
    raise RuntimeError("stopped")


def values(rows: DataFrame, *columns: str) -> list:
    """Collect columns as sorted tuples, or sorted scalars for a single column. Nulls sort first."""
    records = [tuple(row) for row in rows.select(*(columns or rows.columns)).collect()]
    records.sort(key=lambda row: [(value is not None, value) for value in row])
    return [value for (value,) in records] if len(columns) == 1 else records


def files_under(directory: Path) -> dict[str, bytes]:
    files = (path for path in directory.rglob("*") if path.is_file())
    return {str(path.relative_to(directory)): path.read_bytes() for path in files}


class Plant:
    """A test warehouse with sibling landing and feed directories."""

    def __init__(self, spark: SparkSession, base_dir: Path, **tables: list[dict]):
        self.spark = spark
        self.root = base_dir / "warehouse"
        self.landing = base_dir / "landing"
        self.feed = base_dir / "feed"
        self.landing.mkdir(parents=True)
        self.feed.mkdir()
        self._numbers = count()
        Warehouse.create(
            spark, str(self.root), write_tables(base_dir / "tables", **tables)
        )

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse.open(self.spark, str(self.root))

    def run(self, job: Callable, **options) -> DataFrame:
        job_kwargs = {
            name: str(v) if isinstance(v, Path) else v for name, v in options.items()
        }
        return job(self.spark, str(self.root), **job_kwargs)

    def stored(self, table: str, *columns: str) -> list:
        return values(self.warehouse.table(table), *columns)

    def add(self, table: str, rows: list[dict]) -> None:
        """Import additional rows, simulating input from the host or the transport layer."""
        source_dir = write_tables(
            self.root.parent / f"import{next(self._numbers)}", **{table: rows}
        )
        import_table(self.warehouse, source_dir, table)

    def contents(self) -> dict[str, Counter]:
        """Return the rows of every non-empty table written by jobs."""
        warehouse = self.warehouse
        names = [path.name for path in (self.root / "tables").iterdir()]
        readers = {
            name: warehouse.table(name).collect for name in names if warehouse.has(name)
        }
        tables = zip(readers, run_concurrently(self.spark, *readers.values()))
        return {name: Counter(map(_plain, rows)) for name, rows in tables if rows}

    @contextmanager
    def unreadable(self, *locations: str) -> Iterator[None]:
        """Temporarily corrupt the Parquet files at the given locations so that reads fail."""
        roots = [Path(location) for location in locations]
        paths = [path for root in roots for path in (root, *root.rglob("*.parquet"))]
        backups = {path: path.read_bytes() for path in paths if path.is_file()}
        assert backups
        for path, content in backups.items():
            path.write_bytes(bytes(len(content)))
        yield
        for path, content in backups.items():
            path.write_bytes(content)

    def take_outbox(self) -> dict[str, bytes]:
        """Return and delete the published files, simulating consumption by the devices."""
        files = files_under(self.root / "outbox")
        for name in files:
            (self.root / "outbox" / name).unlink()
        return files

    def announce(self, drop: str) -> None:
        (self.landing / ARRIVALS).mkdir(exist_ok=True)
        (self.landing / ARRIVALS / drop).write_text("complete")

    def land(
        self,
        file_id: int,
        name: str,
        text: str,
        at=NOON,
        order_id="",
        device="D1",
        drop="",
    ) -> None:
        path = self.landing / drop / "A1" / device / "RcvDataBackup"
        path.mkdir(parents=True, exist_ok=True)
        (path / f"{at:%Y%m%d%H%M%S}~{file_id}~{order_id}~B1~{name}").write_bytes(
            text.encode()
        )

    def deliver(self, table: str, rows: list[dict]) -> None:
        pq.write_table(arrow_table(table, rows), self.feed / ".unfinished")
        (self.feed / ".unfinished").rename(self.feed / f"{next(self._numbers)}.parquet")


def query_duckdb(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a directory of input tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(job: Callable, result_df: DataFrame, data_dir: str) -> int:
    """Assert that a job and its SQL produce the same multiset of rows, and return the row count."""
    columns, sql_rows = query_duckdb(data_dir, build_job_sql(job))
    assert result_df.columns == columns
    actual = Counter(map(_plain, result_df.collect()))
    expected = Counter(map(_plain, sql_rows))
    missing = list(expected - actual)[:3]
    extra = list(actual - expected)[:3]
    assert not missing and not extra, f"missing {missing}, extra {extra}"
    return len(sql_rows)


@contextmanager
def checked_against_sql(
    spark: SparkSession, jobs: Mapping[str, Callable], data_dir: str
) -> Iterator[dict[str, Future]]:
    """Check jobs against their SQL concurrently; one job on tiny tables leaves most cores idle."""

    def check_job(job: Callable) -> int:
        return assert_matches_sql(job, job(spark, data_dir), data_dir)

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(check_job, job) for name, job in jobs.items()}
        pool.shutdown(cancel_futures=True)


def get_selected_jobs(request, jobs: Mapping[str, Callable]) -> dict[str, Callable]:
    """Return the jobs referenced by the ``name`` parameter of the selected tests."""
    callspecs = (
        item.callspec for item in request.session.items if hasattr(item, "callspec")
    )
    names = {callspec.params.get("name") for callspec in callspecs}
    return {name: job for name, job in jobs.items() if name in names}


def _plain(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_plain, value))
    return float(f"{value:.10g}") if isinstance(value, float) else value
