"""Helpers for locating test data, comparing results, and injecting job failures."""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from sendscope.sources.schemas import SCHEMAS
from sendscope.sources.versions import VersionedOutput

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def get_data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, in the order that Spark returns them."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_same_rows(
    actual: DataFrame | Sequence[tuple], expected: DataFrame | Sequence[tuple]
):
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that column names, column types and rows match DuckDB's result for `statement`."""
    connection = connect_duckdb(data_dir)
    connection.execute(f"CREATE TABLE expected AS {statement}")
    expected_schema = [
        row[:2] for row in connection.sql("DESCRIBE expected").fetchall()
    ]
    assert [
        (name, DUCKDB_TYPES[dtype]) for name, dtype in result.dtypes
    ] == expected_schema
    assert_same_rows(result, connection.sql("FROM expected").fetchall())


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the physical plan as printed by `explain(mode)`."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), mode)


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the physical plan."""
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(df)
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping_before_commit(suffix: str, after: int = 0) -> Iterator[None]:
    """Fail the job just before it commits to an output root ending in `suffix`.

    The first `after` matching commits still succeed.
    """
    original_commit = VersionedOutput.commit
    commit_counter = count()

    def failing_commit(output: VersionedOutput, *args: object) -> None:
        if output.root.endswith(suffix) and next(commit_counter) >= after:
            raise Stopped(f"Stopped before publishing {suffix}")
        original_commit(output, *args)

    with patch.object(VersionedOutput, "commit", failing_commit):
        with pytest.raises(
            (Stopped, StreamingQueryException), match="Stopped before publishing"
        ):
            yield


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return found == wanted
