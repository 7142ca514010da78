"""Helpers for building small test tables and comparing results."""

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow
import pyarrow.parquet
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from nightkeep import schemas

SPARK_TYPE_MAPPING = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
}

parse_ts = datetime.fromisoformat


def records(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated names in ``columns``."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def create_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pyarrow.Table:
    """Build an Arrow table with the table's declared schema. Omitted columns are null."""
    return pyarrow.Table.from_pylist(
        list(rows), to_arrow_schema(schemas.INPUTS[table_name])
    )


def create_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), schemas.INPUTS[table_name]
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write a Parquet snapshot and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in schemas.INPUTS:
        arrow_table = create_arrow_table(name, tables.get(name, ()))
        pyarrow.parquet.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def build_response_body(*products: Mapping) -> str:
    """Return the JSON body of a valid feed response."""
    return json.dumps(
        {"code": "0000", "message": None, "result": {"goodsList": products}}
    )


def build_response_rows(
    bodies_by_run: Mapping[str, Iterable[str | None]],
) -> list[dict]:
    """Build ``feed_responses`` rows from each run's bodies, numbered from 1 in input order."""
    responses = [
        (run_id, body) for run_id, bodies in bodies_by_run.items() for body in bodies
    ]
    return [
        {
            "response_id": response_id,
            "run_id": run_id,
            "fetched_at": parse_ts(f"{run_id} 01:00"),
            "body": body,
        }
        for response_id, (run_id, body) in enumerate(responses, start=1)
    ]


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def run_duckdb_query(
    data_dir: str, sql: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on a snapshot and return its Spark-style dtypes and its rows."""
    with duckdb.connect() as connection:
        for name in schemas.INPUTS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        type_names = (str(dtype).lower() for dtype in result.types)
        dtypes = [
            (name, SPARK_TYPE_MAPPING.get(t, t))
            for name, t in zip(result.columns, type_names)
        ]
        return dtypes, result.fetchall()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return run_duckdb_query(data_dir, sql)[1]


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert the schema and rows match DuckDB's, ignoring row order and floating-point rounding."""
    expected_dtypes, expected = run_duckdb_query(data_dir, sql)
    assert result_df.dtypes == expected_dtypes
    if all(dtype != "double" for _, dtype in expected_dtypes):
        assert to_multiset(result_df) == to_multiset(expected)
        return

    def non_float_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    def extract_floats(rows: list[tuple]) -> list[float]:
        return [value for row in rows for value in row if isinstance(value, float)]

    actual = sorted(result_df.collect(), key=non_float_key)
    expected = sorted(expected, key=non_float_key)
    assert list(map(non_float_key, actual)) == list(map(non_float_key, expected))
    assert extract_floats(actual) == pytest.approx(extract_floats(expected), rel=1e-10)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
