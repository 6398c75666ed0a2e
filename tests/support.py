"""Helpers for building small inputs and comparing results."""

import inspect
import math
import os
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.crosscheck import render_sql
from tillwatch.sources.schemas import SCHEMAS

# Stop AQE from coalescing small shuffles, so data is split across partitions as on a cluster.
DISABLE_COALESCING = ("spark.sql.adaptive.coalescePartitions.enabled", "false")

# Tables whose blank cells are '' rather than null.
_SHEET_TABLES = ("deposit_sheet", "courier_sheet", "case_log")

# The job arguments that the reference SQL queries assume, keyed by parameter name.
SAMPLE_DATE = date(2024, 1, 10)
SAMPLE_ARGUMENTS = {
    "report_date": SAMPLE_DATE,
    "first_date": date(2021, 1, 10),
    "last_date": SAMPLE_DATE,
    "settle_dates": [date(2024, 1, day) for day in range(8, 13)],
    "held_out_sheets": ("December '23", "January '24"),
    "surname": "O'Vrendal",
    "start": datetime(2021, 1, 1),
    "end": datetime(2024, 1, 1),
    "least_cash": Decimal("100.00"),
}


def bind_sample_arguments(job: Callable) -> Callable:
    """Return `job` with the `SAMPLE_ARGUMENTS` it accepts already bound."""
    param_names = SAMPLE_ARGUMENTS.keys() & inspect.signature(job).parameters.keys()
    return partial(job, **{name: SAMPLE_ARGUMENTS[name] for name in param_names})


def get_sample_dir(name: str) -> str:
    """Return the path of a sample dataset under TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_arrow_table(table: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table from `rows` using the input table's schema.

    Dates, timestamps and decimals may be given as strings. Omitted columns default to null
    ('' in sheet tables), except an integer first column, which auto-increments from 1.
    """
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    unknown_columns = {name for row in rows for name in row} - set(schema.names)
    assert not unknown_columns, f"{table} has no columns {unknown_columns}"

    def resolve_value(row: Mapping, field: pa.Field, row_number: int) -> object:
        is_key = field.name == schema.names[0] and pa.types.is_integer(field.type)
        value = row.get(
            field.name, row_number if is_key else "" if table in _SHEET_TABLES else None
        )
        if value is not None and pa.types.is_decimal(field.type):
            return Decimal(str(value))
        if isinstance(value, str) and pa.types.is_timestamp(field.type):
            return datetime.fromisoformat(value)
        if isinstance(value, str) and pa.types.is_date(field.type):
            return date.fromisoformat(value)
        return value

    columns = [
        [resolve_value(row, field, n) for n, row in enumerate(rows, 1)]
        for field in schema
    ]
    return pa.table(columns, schema=schema)


def make_rows(columns: str, *rows: tuple, **defaults: object) -> list[dict]:
    """Build row dicts from space-separated `columns` and value tuples, plus shared `defaults`."""
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in rows]


def write_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables to `data_dir` as Parquet. Tables not passed in are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    assert tables.keys() <= SCHEMAS.keys()
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, selecting only `columns` if given."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def collect_formatted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Like `collect_rows`, with dates and timestamps as strings. Omits zero seconds and midnight."""

    def format_value(value: object) -> object:
        is_temporal = isinstance(value, date)
        return (
            str(value).removesuffix(":00").removesuffix(" 00:00")
            if is_temporal
            else value
        )

    return [tuple(map(format_value, row)) for row in collect_rows(df, *columns)]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Floats only break ties, as they may differ by rounding error."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [(v is not None, 0 if isinstance(v, float) else v) for v in row]
        return exact_values, [v for v in row if isinstance(v, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats to nine digits."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(a, float) and isinstance(b, float)
            is_equal = math.isclose(a, b, abs_tol=1e-12) if both_floats else a == b
            assert (
                is_equal
            ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, may_be_empty: bool = False
) -> None:
    """Assert that `df` has the same schema and rows as DuckDB's result for `sql`."""
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert expected.num_rows or may_be_empty, "the input does not exercise the job"
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def query(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query on the tables in `data_dir`. `{{name}}` expands to a reference query."""
    return connect_duckdb(data_dir).sql(render_sql(sql)).fetchall()


def list_data_files(out_dir: Path, table: str) -> list[Path]:
    """List the data files of a stored table's latest version, in read order."""
    version_dirs = (out_dir / table).iterdir()
    latest_dir = max(
        version_dirs,
        key=lambda path: int(path.name.removeprefix("edition=").split("-")[0]),
    )
    return sorted(latest_dir.rglob("*.parquet"))


def read_parquet_rows(files: Iterable[Path]) -> list[dict]:
    """Read the rows of Parquet files, preserving write order."""
    return [row for path in files for row in pq.ParquetFile(path).read().to_pylist()]


def levenshtein(left: str, right: str) -> int:
    """Return the Levenshtein distance between two strings, in code points."""
    prev_row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        row = [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
        prev_row = row
    return prev_row[-1]


def breadth_first_search(edges: Iterable[tuple], origins: Mapping) -> dict:
    """Map each node reachable via directed `edges` to (distance, smallest nearest-origin label)."""
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    visited, frontier, depth = {}, dict(origins), 0
    while frontier:
        visited |= {node: (depth, label) for node, label in frontier.items()}
        candidates = [
            (label, neighbor)
            for node, label in frontier.items()
            for neighbor in adjacency[node]
        ]
        frontier = {
            neighbor: label
            for label, neighbor in sorted(candidates, reverse=True)
            if neighbor not in visited
        }
        depth += 1
    return visited


def reference_connected_components(nodes: Iterable, edges: Sequence[tuple]) -> dict:
    """Map each node to the smallest node in its connected component. `edges` are undirected."""
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[labels[a]], labels[labels[b]])
    return labels
