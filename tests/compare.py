"""Helpers for comparing Spark results with DuckDB query results and with each other."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.config import Config

TABLES = (
    "demand_wide",
    "retail_calendar",
    "sell_prices",
    "demand_daily",
    "demand_reports",
    "forecast_log",
    "sample_paths",
    "csv_uploads",
)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    connection = duckdb.connect(config={"memory_limit": "4GB", "temp_directory": ""})
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return pa.table(connection.sql(query))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(field.name, _normalize_type(field.type)) for field in actual.schema] == [
        (field.name, _normalize_type(field.type)) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_nested(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} has other nulls"
            actual_col, expected_col = (
                actual_col.fill_null(0).to_numpy(),
                expected_col.fill_null(0).to_numpy(),
            )
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                tolerance,
                tolerance,
                equal_nan=False,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert not mismatches[
                :3
            ], f"{name} differs in {len(mismatches)} rows, such as {mismatches[0]}"


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_nested(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    return str(data_type).removeprefix("large_")


def read_published_output(config: Config, name: str, subpath: str = "") -> pd.DataFrame:
    """Read the latest version of a job's output, or a subpath of it, without Spark."""
    return pd.read_parquet(max(Path(config.path(name)).iterdir()) / subpath)
