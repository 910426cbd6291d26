"""Test helpers for building small DataFrames and comparing results."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakewarden.sources.filesystem import FileSystem

# Columns with run-specific values, which the reference SQL therefore omits.
RUN_CONSTANT_COLUMNS = {
    "source_system",
    "ingested_at",
    "curated_at",
    "submitted_at_utc",
}
IMPLEMENTATION_DEFINED_COLUMNS = {
    "zone_sk",
    "old_zone_sk",
    "new_zone_sk",
    "written_at",
    "recorded_name",
}


def make_arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts; missing columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sort_rows(zip(*values))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Floats only break ties, as they may differ by rounding error."""

    def value_sort_key(value):
        if value is None or value != value:
            return (0 if value is None else 2, 0)
        return (1, value)

    def row_sort_key(row):
        non_float_keys = [
            value_sort_key(None if isinstance(value, float) else value) for value in row
        ]
        return non_float_keys, [value_sort_key(value) for value in row]

    return sorted(rows, key=row_sort_key)


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-11) or (
                left != left and right != right
            )
        return left == right

    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def run_sql(folder: str | Path, sql: str) -> pa.Table:
    return connect_duckdb(folder).sql(sql).to_arrow_table()


def assert_matches_sql(actual: pa.Table, sql: str, folder: str) -> None:
    expected = run_sql(folder, sql)
    expected_columns = expected.column_names
    extra_columns = set(actual.column_names) - set(expected_columns)
    assert extra_columns <= RUN_CONSTANT_COLUMNS | IMPLEMENTATION_DEFINED_COLUMNS
    assert [
        name for name in actual.column_names if name in expected_columns
    ] == expected_columns
    assert [actual[name].type.id for name in expected_columns] == [
        field.type.id for field in expected.schema
    ]
    assert_same_rows(
        collect_sorted_rows(actual, *expected_columns), collect_sorted_rows(expected)
    )
    for name in extra_columns & RUN_CONSTANT_COLUMNS:
        assert len(actual[name].unique()) <= 1 and actual[name].null_count == 0


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final adaptive (AQE) plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class SimulatedCrash(BaseException):
    """Simulates an application crash, bypassing ``except Exception`` handlers."""


@contextmanager
def inject_write_failure(
    path_part: str, after: int = 0, error: type[BaseException] = SimulatedCrash
) -> Iterator[None]:
    """Raise ``error`` on moves to paths containing ``path_part``, except for the first ``after``."""
    original_move = FileSystem.move
    match_counter = count()

    def move_or_raise(fs: FileSystem, source: str, target: str) -> None:
        if path_part in target and next(match_counter) >= after:
            raise error(target)
        original_move(fs, source, target)

    with patch.object(FileSystem, "move", move_or_raise):
        yield


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        diagonal, row[0] = row[0], i
        for j, right_char in enumerate(right, 1):
            substitution_cost = diagonal + (left_char != right_char)
            diagonal, row[j] = row[j], min(
                substitution_cost, row[j] + 1, row[j - 1] + 1
            )
    return row[-1]


def brute_force_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, by brute force."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
