"""Helpers for building small test inputs and comparing results."""

import json
import os
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickweave import schemas
from tickweave.sources.tables import Table
from tickweave.sources.topics import FolderTopic

START = datetime(2024, 1, 1, tzinfo=UTC)


def data_dir(scale: str) -> str:
    """Return the directory containing the sample tables for the given scale."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def timestamp_at(**elapsed: float) -> datetime:
    """Return the UTC timestamp at the given offset from 2024-01-01 (a Monday)."""
    return START + timedelta(**elapsed)


def day(day_offset: int) -> date:
    """Return the date ``day_offset`` days after 2024-01-01."""
    return timestamp_at(days=day_offset).date()


def make_daily_candles(
    pair: str, closes_by_day: dict[float, float | None]
) -> list[tuple]:
    """Build candle table rows for a pair from a mapping of day offset to close price."""
    return [
        (pair, timestamp_at(days=day_offset), close)
        for day_offset, close in closes_by_day.items()
    ]


def snapshot(
    pair: str,
    day_offset: int,
    volume: float | None = 1.0,
    price: float | None = 1.0,
    status: str | None = None,
) -> tuple:
    """Build a market snapshot row for a USD pair on the given day."""
    return (
        pair,
        None,
        "USD",
        None,
        status,
        volume,
        price,
        None,
        timestamp_at(days=day_offset),
        day(day_offset),
    )


def about(*rows: tuple) -> list[tuple]:
    """Wrap the floats in expected rows with ``pytest.approx`` to tolerate rounding errors."""
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]


def to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    """Convert rows to an Arrow table, filling missing trailing values with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema).toNullable())
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=False)) for row in rows], arrow_schema
    )


def write_inputs(folder: Path, **tables: list[tuple]) -> str:
    """Write the input tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.INPUTS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def messages(*payloads: dict | bytes | None, first_offset: int = 0) -> list[tuple]:
    """Build topic rows from payloads, timestamped one second apart on a single partition."""
    encoded = (
        json.dumps(payload).encode() if isinstance(payload, dict) else payload
        for payload in payloads
    )
    with_offsets = enumerate(encoded, first_offset)
    return [
        (offset, 0, timestamp_at(days=400, seconds=offset), None, payload)
        for offset, payload in with_offsets
    ]


def candle(pair: str, timestamp: datetime, close: object, **fields: object) -> dict:
    """Build a candle message payload."""
    return {
        "id": pair,
        "timestamp": int(timestamp.timestamp()),
        "close": close,
        **fields,
    }


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in schemas.INPUTS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timestamps in UTC."""
    selected_df = df.select(*(columns or df.columns))
    return [
        tuple(row.values())
        for row in selected_df.orderBy(*selected_df.columns).toArrow().to_pylist()
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-8,
                atol=1e-12,
                err_msg=field.name,
            )
            actual_col = actual_col.is_null()
            expected_col = expected_col.is_null()
        assert actual_col.equals(expected_col), field.name


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    timestamp_type = pa.timestamp("us", "UTC")
    columns = [
        column.cast(timestamp_type) if pa.types.is_timestamp(column.type) else column
        for column in table
    ]
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return pa.table(columns, table.column_names).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )


def list_data_files(table: Table) -> set[Path]:
    """Return the paths of a table's data files. Every write generates new file names."""
    return set(Path(table.path.removeprefix("file:")).rglob("*.parquet"))


@contextmanager
def unreadable(paths: Iterable[Path]) -> Iterator[None]:
    """Corrupt the given files for the duration of a ``with`` block so that any job reading them fails."""
    original_contents = {path: path.read_bytes() for path in paths}
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in original_contents.items():
        assert path.exists()
        path.write_bytes(content)


def publish_messages(topic: FolderTopic, rows: list[tuple]) -> None:
    """Atomically publish messages to a topic as a single file, preserving their offsets."""
    topic_dir = Path(topic.path)
    topic_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(rows, schemas.MESSAGES), topic_dir / ".incoming")
    (topic_dir / ".incoming").rename(topic_dir / f"{uuid.uuid4().hex}.parquet")
