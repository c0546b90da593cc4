"""Test helpers for writing small input tables and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from offertrail import storage
from offertrail.definitions import PACKAGE_DIR, load_sql_definition, expand_shared_ctes

_EVENT_DATA_TYPE = pa.struct([("position", pa.int64()), ("value_prop", pa.string())])
_EVENT_FIELDS = [
    ("day", pa.string()),
    ("event_data", _EVENT_DATA_TYPE),
    ("user_id", pa.int64()),
]
_TEXT_EVENT_FIELDS = [
    ("day", pa.string()),
    ("event_data", pa.string()),
    ("user_id", pa.int64()),
]
_PAYMENT_FIELDS = [
    ("pay_date", pa.string()),
    ("total", pa.decimal128(18, 2)),
    ("user_id", pa.int64()),
    ("value_prop", pa.string()),
]
_LINEAGE_FIELDS = [("source_file", pa.string()), ("load_timestamp", pa.timestamp("us"))]
_LANDING_LINE_FIELDS = [
    ("delivery", pa.string()),
    ("file_name", pa.string()),
    ("line_no", pa.int64()),
    ("line_text", pa.string()),
]
TABLE_SCHEMAS = {
    "prints": _EVENT_FIELDS,
    "taps": _EVENT_FIELDS,
    "pays": _PAYMENT_FIELDS,
    "print_loads": _TEXT_EVENT_FIELDS + _LINEAGE_FIELDS,
    "tap_loads": _TEXT_EVENT_FIELDS + _LINEAGE_FIELDS,
    "pay_loads": _PAYMENT_FIELDS + _LINEAGE_FIELDS,
    "landing_lines": _LANDING_LINE_FIELDS,
}


def event(day, user_id, value_prop, position=0):
    """Build a row for the prints or taps table."""
    return day, {"position": position, "value_prop": value_prop}, user_id


def payment(day, user_id, value_prop, total):
    """Build a row for the pays table."""
    return day, None if total is None else Decimal(total), user_id, value_prop


def load(source_file, load_timestamp, rows):
    """Build the rows of one bronze load, adding lineage columns and serializing event data."""
    serialized = [
        tuple(repr(v) if isinstance(v, dict) else v for v in row) for row in rows
    ]
    return [
        (*row, source_file, datetime.fromisoformat(load_timestamp))
        for row in serialized
    ]


def make_landing_lines(delivery, file_name, texts):
    """Build rows for the landing_lines table."""
    return [
        (delivery, file_name, line_no, text) for line_no, text in enumerate(texts, 1)
    ]


def add_rows(data_dir, name, rows):
    """Append rows to a table as a new Parquet file."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(TABLE_SCHEMAS[name])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    )


def write_tables(data_dir, **tables):
    """Write all input tables, empty unless rows are given, and return the directory path."""
    for name in TABLE_SCHEMAS:
        add_rows(data_dir, name, tables.get(name, []))
    return str(data_dir)


def write_landing(landing_dir, lines):
    """Write landing_lines rows as text files and return a glob for the delivery directories."""
    for delivery, file_name, _, text in sorted(lines):
        path = Path(landing_dir) / delivery / file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("a", encoding="utf-8") as out:
            out.write(text + "\n")
    return f"{landing_dir}/*"


def run_sql(data_dir, statement):
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(expand_shared_ctes(statement)).to_arrow_table()


def fetch_sql_rows(data_dir, statement):
    """Return the result of :func:`run_sql` as a list of tuples."""
    return list(
        zip(*[column.to_pylist() for column in run_sql(data_dir, statement).columns])
    )


def to_multiset(rows):
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def assert_matches_reference_sql(result, name, data_dir, sql_dir=PACKAGE_DIR):
    """Assert the result matches the reference SQL, ignoring row order and float rounding error."""
    expected = run_sql(data_dir, load_sql_definition(name, sql_dir))
    common_columns = [
        column for column in result.columns if column in expected.column_names
    ]
    assert common_columns == expected.column_names
    assert set(result.columns) - set(common_columns) <= {"load_timestamp"}
    float_columns = [
        field.name for field in expected.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (column, "ascending")
        for column in sorted(common_columns, key=float_columns.__contains__)
    ]
    actual, expected = result.toArrow().sort_by(sort_keys), expected.sort_by(sort_keys)
    assert actual.num_rows == expected.num_rows
    for column in common_columns:
        assert actual[column].type == expected[column].type, column
        expected_values = expected[column].to_pylist()
        if column in float_columns:
            expected_values = [
                None if value is None else pytest.approx(value, rel=1e-9)
                for value in expected_values
            ]
        assert actual[column].to_pylist() == expected_values, column


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_file_mtimes(directory):
    """Return the modification time of every file under a directory, for detecting rewrites."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@contextmanager
def stopped_before_marker(path_part, text=None):
    """Inject a failure just before a matching marker is written and assert the block raises it.

    A marker matches if its path contains ``path_part`` and its content equals ``text``, if given.
    """
    original_write_marker = storage.write_marker

    def fail_on_matching_marker(spark, path, content=""):
        if path_part in path and text in (None, content):
            raise RuntimeError("simulated stop")
        original_write_marker(spark, path, content)

    with mock.patch.object(storage, "write_marker", fail_on_matching_marker):
        with pytest.raises(Exception, match="simulated stop"):
            yield
