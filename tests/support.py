"""Helpers to build small input tables and to compare results."""

from __future__ import annotations

import codecs
import csv
import io
import re
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from forumflow.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def at(text):
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def add_parquet_file(data_dir, table, rows):
    """Add one Parquet file to an input table. Columns missing from a row are null."""
    columns = [column.split() for column in SCHEMAS[table].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    name = f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    # Write under a hidden name, then rename, so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(list(rows), schema), table_dir / f"_{name}")
    (table_dir / f"_{name}").rename(table_dir / name)


def write_tables(data_dir, **tables):
    """Write the given input tables, create the others empty, and return the data directory."""
    for table in SCHEMAS:
        add_parquet_file(data_dir, table, tables.get(table, ()))
    return str(data_dir)


def collect_rows(df):
    """Collect a DataFrame's rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def assert_rows(df, expected, tolerance=1e-9):
    """Assert that rows match, ignoring order. Expected rows are tuples or dicts with all columns."""
    assert_table(df.toArrow(), expected, tolerance)


def assert_table(table, expected, tolerance):
    columns = table.column_names

    def normalize(value):
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    def sort_rows(rows):
        values = (
            [row[name] for name in columns] if isinstance(row, dict) else row
            for row in rows
        )
        tuples = [tuple(map(normalize, row)) for row in values]
        return sorted(
            tuples, key=lambda row: repr([v for v in row if not isinstance(v, float)])
        )

    def apply_tolerance(row):
        return tuple(
            pytest.approx(v, rel=tolerance) if isinstance(v, float) else v for v in row
        )

    actual_rows = sort_rows(table.to_pylist())
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == apply_tolerance(expected_row), columns
    assert len(actual_rows) == len(expected_rows)


def get_file_mtimes(directory):
    """Return the modification time of every file under a directory, keyed by path."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def get_explain_output(df, mode="simple"):
    """Return ``explain`` output for the current plan, which is the final plan after execution."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    plan = output.getvalue()
    return plan.split("== Initial Plan ==")[0] if mode == "simple" else plan


def get_shuffled_columns(df):
    inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_explain_output(df, "formatted")
    )
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


def read_csv_file(path):
    """Read the header and records of a CSV file, asserting that it starts with a UTF-8 BOM."""
    assert Path(path).read_bytes().startswith(codecs.BOM_UTF8)
    with Path(path).open(encoding="utf-8-sig", newline="") as file:
        return list(csv.reader(file))
