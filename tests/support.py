"""Helpers for building small test inputs and comparing results."""

import math
import uuid
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tidewell.session import literal_table
from tidewell.sources.tables import SCHEMAS, table_path
from tidewell.sources.workbooks import Workbooks
from tidewell.storage.folders import Folders

NAN, INF = math.nan, math.inf


def table(spark, name, records):
    """Create a DataFrame with the schema of the named landed table."""
    return literal_table(spark, records, SCHEMAS[name])


def write_landed_table(folder, name, records, schema_ddl=None):
    """Append one Parquet file to a landed table, using its declared schema unless ``schema_ddl`` is given."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl or SCHEMAS[name]))
    path = Path(table_path(str(folder), name))
    path.mkdir(parents=True, exist_ok=True)
    data = pa.Table.from_pylist(
        [dict(zip(schema.names, record, strict=True)) for record in records], schema
    )
    # Write to a hidden file and rename it so that a running stream never reads a partial file.
    temp_path = path / f".{uuid.uuid4().hex}.parquet"
    pq.write_table(data, temp_path)
    temp_path.rename(path / temp_path.name[1:])


def make_sheet_records(source, *sheets):
    """Build sheet and cell records from ``(file_id, sheet name, grid)`` triples, where a grid is a list of rows."""
    sheet_records, cell_records = [], []
    for sheet_id, (file_id, name, grid) in enumerate(sheets):
        sheet_records.append(
            (
                sheet_id,
                file_id,
                source,
                sum(record[1] == file_id for record in sheet_records),
                name,
            )
        )
        cell_records += [
            (sheet_id, row_no, col_no, val)
            for row_no, row in enumerate(grid)
            for col_no, val in enumerate(row)
        ]
    return sheet_records, cell_records


def workbooks(spark, source, *sheets):
    sheet_records, cell_records = make_sheet_records(source, *sheets)
    return Workbooks(
        table(spark, "workbook_sheets", sheet_records),
        table(spark, "sheet_cells", cell_records),
    )


def make_html_tables(*grids):
    """Build an HTML page with one table per grid."""

    def render_row(cells):
        return "<tr>" + "".join(f"<td>{cell}</td>" for cell in cells) + "</tr>"

    return "".join(
        "<table>" + "".join(map(render_row, grid)) + "</table>" for grid in grids
    )


def _sort_key(row):
    """Return a sort key with non-float values first, so that floating-point error cannot reorder rows."""
    exact_values = tuple(repr(value) for value in row if not isinstance(value, float))
    return (
        exact_values,
        tuple(
            (math.isnan(value), 0.0 if math.isnan(value) else value)
            for value in row
            if isinstance(value, float)
        ),
    )


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _arrow_to_tuples(arrow_table):
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def rows(df):
    """Collect a DataFrame's rows as tuples, preserving their order."""
    return _arrow_to_tuples(df.toArrow())


def assert_rows_equal(df, expected):
    """Assert that the DataFrame contains exactly the expected rows, including duplicates, in any order."""
    actual = sorted(rows(df), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def evaluate_column_function(spark, function, inputs, schema="text string"):
    """Return a column function's result for each input. Pass tuples for a multi-column function."""
    df = literal_table(
        spark, [item if isinstance(item, tuple) else (item,) for item in inputs], schema
    )
    return [
        value
        for (value,) in rows(df.select(function(*(df[name] for name in df.columns))))
    ]


def run_sql(folder, statement):
    """Run a DuckDB statement against the landed tables in a folder and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(
                f"create view {path.stem} as from '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(statement))


def fetch_sql_rows(folder, statement):
    return _arrow_to_tuples(run_sql(folder, statement))


def assert_matches_sql(df, folder, statement):
    """Assert that the DataFrame has the same column names, types and rows as the SQL result."""
    expected = run_sql(folder, statement)
    assert (
        df.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    assert_rows_equal(df, _arrow_to_tuples(expected))


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration inside a ``with`` block."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


class SimulatedCrash(BaseException):
    """Simulates a killed process. Extends ``BaseException`` so that ``except Exception`` cannot catch it."""


def _patch_commits_to_raise(error):
    return mock.patch.multiple(
        Folders,
        touch=mock.Mock(side_effect=error),
        publish=mock.Mock(side_effect=error),
    )


@contextmanager
def stopped_before_commit():
    """Simulate a process crash after a store writes its files but before it commits them."""
    with _patch_commits_to_raise(SimulatedCrash), pytest.raises(SimulatedCrash):
        yield


@contextmanager
def stream_failing_before_commit():
    """Fail a stream before commit with ``OSError``, as a batch function can only propagate regular exceptions to Spark."""
    with _patch_commits_to_raise(OSError), pytest.raises(StreamingQueryException):
        yield
