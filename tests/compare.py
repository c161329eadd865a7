"""Helpers for running jobs and comparing their results with the reference SQL."""

from __future__ import annotations

import math
from collections.abc import Iterable
from concurrent.futures import Executor, Future, wait
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dockscore import plain_sql
from dockscore.jobs import JOBS


class JobResultCache:
    """Cache of job results under default settings, computed once per job and folder and shared across tests."""

    def __init__(self, spark: SparkSession, pool: Executor):
        self._spark, self._pool = spark, pool
        self._runs: dict[tuple[str, str], Future] = {}

    def start(self, runs: Iterable[tuple[str, str]]) -> None:
        """Submit jobs to run concurrently, since a single job on small tables leaves most cores idle."""
        for run in runs:
            if run not in self._runs:
                self._runs[run] = self._pool.submit(self._run, *run)

    def compute(self, runs: Iterable[tuple[str, str]]) -> None:
        self.start(runs)
        wait(self._runs.values())

    def __call__(self, job: str, folder: str) -> pa.Table:
        self.start([(job, folder)])
        return self._runs[job, folder].result()

    def _run(self, job: str, folder: str) -> pa.Table:
        return JOBS[job](self._spark, folder).toArrow()


def run_sql(name: str, folder: str) -> pa.Table:
    """Run the SQL file ``name`` in DuckDB against the Parquet tables in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection.sql(plain_sql.build_statement(name)).to_arrow_table()


def records(table: pa.Table | DataFrame) -> list[dict]:
    """Return the rows as dictionaries, with timestamps as naive UTC datetimes."""
    rows = (table if isinstance(table, pa.Table) else table.toArrow()).to_pylist()
    return [
        {name: _normalize_value(value) for name, value in row.items()} for row in rows
    ]


def _normalize_value(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return (
        exact_values,
        [value is None for value in row],
        [value for value in row if isinstance(value, float)],
    )


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-10)
    return found == expected


def assert_same_rows(
    found: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that the rows are equal as multisets, comparing decimals exactly and floats to nine significant digits."""
    found_rows, expected_rows = (
        sorted((tuple(row.values()) for row in records(table)), key=_sort_key)
        for table in (found, expected)
    )
    mismatches = [
        (a, b)
        for a, b in zip(found_rows, expected_rows, strict=False)
        if not all(map(_values_match, a, b))
    ]
    assert (
        len(found_rows) == len(expected_rows) and not mismatches
    ), f"{len(found_rows)} against {len(expected_rows)} rows: {mismatches[:2]}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def assert_matches_sql(result: pa.Table | DataFrame, name: str, folder: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as the output of the SQL file ``name``."""
    found = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(name, folder)
    assert _get_column_types(found) == _get_column_types(expected), set(
        _get_column_types(found)
    ) ^ set(_get_column_types(expected))
    assert_same_rows(found, expected)


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    with redirect_stdout(StringIO()) as plan:
        df.explain()
    return plan.getvalue().rsplit("== Initial Plan ==", 1)[0]
