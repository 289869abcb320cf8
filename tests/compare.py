"""Helpers for comparing Spark results against DuckDB reference queries."""

from __future__ import annotations

from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame

from quayside.catalog import Job
from quayside.sources.inputs import INPUT_SCHEMAS


def get_reference_sql(job: Job) -> str | None:
    """Return the SQL constant named after the job from its sibling ``_sql`` module, if there is one."""
    module_name = f"{job.__module__}_sql"
    module = find_spec(module_name) and import_module(module_name)
    return getattr(module, job.__name__.upper(), None)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in INPUT_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection


def _normalize_table(table: pa.Table) -> pa.Table:
    """Drop time zones and nullability constraints, then sort by all columns, floating-point ones last."""
    schema = pa.schema(
        [
            (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
            for f in table.schema
        ]
    )
    sort_columns = sorted(
        schema.names, key=lambda name: pa.types.is_floating(schema.field(name).type)
    )
    return table.cast(schema).sort_by([(name, "ascending") for name in sort_columns])


def assert_same_rows(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual = _normalize_table(df.toArrow())
    expected = _normalize_table(connect_duckdb(data_dir).sql(sql).to_arrow_table())
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            arrays = actual[name].to_numpy(), expected[name].to_numpy()
            np.testing.assert_allclose(*arrays, rtol=1e-9, atol=1e-12, err_msg=name)
        elif not actual[name].equals(expected[name]):
            row = next(
                i
                for i in range(actual.num_rows)
                if actual[name][i] != expected[name][i]
            )
            raise AssertionError(
                f"{name}: {actual.slice(row, 1).to_pylist()} != {expected.slice(row, 1).to_pylist()}"
            )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls last."""
    rows = map(tuple, df.select(*columns or ["*"]).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def with_row_counter(df: DataFrame, counter: Accumulator) -> DataFrame:
    """Return the same rows, adding their count to ``counter`` every time they are computed."""

    def count_rows(batches):
        for batch in batches:
            counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def stored_files(folder: str) -> dict[str, int]:
    """Return the modification time of each Parquet file under a folder, for detecting rewrites."""
    mtimes = {
        str(path): path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")
    }
    assert mtimes, f"{folder} holds no files"
    return mtimes
