"""Compare results as unordered rows, with a tolerance for floating-point sums."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb

from stopflow.analysis import spatial_sql
from stopflow.analysis import sql as analysis_sql
from stopflow.functions import sql as functions_sql
from stopflow.operators import sql as operators_sql
from stopflow.plans import sql as plans_sql
from stopflow.registry import QUERIES
from stopflow.sinks import sql as sinks_sql
from stopflow.sources import sql as sources_sql
from stopflow.sources.tables import TABLE_SCHEMAS
from stopflow.streaming import sql as streaming_sql

_SQL_MODULES = (
    analysis_sql,
    spatial_sql,
    functions_sql,
    operators_sql,
    plans_sql,
    sinks_sql,
    sources_sql,
    streaming_sql,
)

STATEMENTS = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in _SQL_MODULES
    if hasattr(module, name.upper())
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        if (path := Path(data_dir, f"{name}.parquet")).exists():
            connection.read_parquet(str(path)).create_view(name)
    return connection


def _sort_key_parts(value, floats_only: bool):
    if isinstance(value, (list, tuple)):
        return [part for item in value for part in _sort_key_parts(item, floats_only)]
    if isinstance(value, float):
        return [float(f"{value:.6f}")] if floats_only else ["float"]
    return [] if floats_only else [repr(value)]


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows),
        key=lambda row: (_sort_key_parts(row, False), _sort_key_parts(row, True)),
    )


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_values_match, a, b))
    return type(a) is type(b) and a == b


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that both results contain the same rows, including duplicates, in any order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    columns: list[str], rows: list, statement: str, data_dir: str
) -> None:
    """Assert that the columns and rows match the result of running ``statement`` in DuckDB."""
    expected = connect(data_dir).execute(statement)
    assert columns == [
        column[0] for column in expected.description
    ], expected.description
    assert_same_rows(rows, expected.fetchall())
