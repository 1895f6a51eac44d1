"""Helpers for building input tables and comparing results."""

import math
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from lossbook.operators.skew import HOT_KEY_ROWS_SETTING
from lossbook.sources.inputs import SCHEMAS, input_schema

# Force small tables through the large-scale code paths: disable automatic broadcast joins and split hot keys.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS_SETTING: "10",
}


def _coerce_value(value, arrow_type: pa.DataType):
    if value is None:
        return None
    if pa.types.is_decimal(arrow_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_date(arrow_type):
        return date.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_timestamp(arrow_type):
        return datetime.fromisoformat(value).replace(tzinfo=timezone.utc)
    return value


def input_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an input table from partial rows, coercing plain literals to dates, timestamps and decimals."""
    schema = to_arrow_schema(input_schema(name))
    typed_rows = [
        {
            key: _coerce_value(value, schema.field(key).type)
            for key, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def add_file(data_dir: Path | str, name: str, rows: Iterable[Mapping]) -> None:
    """Atomically add a Parquet file to an input table, so a running stream never reads a partial file."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(input_table(name, rows), table_dir / "_incoming")
    (table_dir / "_incoming").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def write_inputs(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to `data_dir`. Tables that are not provided are written empty."""
    for name in SCHEMAS:
        add_file(data_dir, name, tables.pop(name, []))
    assert not tables, f"Not input tables: {list(tables)}"
    return str(data_dir)


def run_sql(statement: str, data_dir: Path | str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _to_normalized_arrow(table: DataFrame | pa.Table) -> pa.Table:
    """Convert to an Arrow table, normalizing timestamps to timezone-naive UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def records(table: DataFrame | pa.Table) -> list[dict]:
    """Return all rows as dictionaries."""
    return _to_normalized_arrow(table).to_pylist()


def rows_by_key(table: DataFrame | pa.Table, *key_cols: str) -> dict:
    """Index all rows by the given key columns, asserting that the key is unique."""
    rows = records(table)
    by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(by_key) == len(rows), f"{key_cols} repeats"
    return by_key


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = _to_normalized_arrow(actual), _to_normalized_arrow(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    order = [
        (f.name, "ascending")
        for f in sorted(actual.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    for ours, theirs in zip(
        actual.sort_by(order).to_pylist(),
        expected.sort_by(order).to_pylist(),
        strict=True,
    ):
        assert ours == theirs or all(
            map(_is_close, ours.values(), theirs.values())
        ), f"{ours} != {theirs}"


def _is_close(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-12, abs_tol=1e-7)
    return ours == theirs
