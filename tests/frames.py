"""Helpers for building and inspecting small test datasets."""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.models.per_series import Series
from shelfcast.sources.csv_files import RawFiles

MONDAY = datetime.date(2023, 1, 2)
WEEKLY_PATTERN = np.array([4, 3, 3, 5, 8, 14, 11])


def day(number: int) -> datetime.date:
    return MONDAY + datetime.timedelta(int(number))


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame backed by a local relation, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def daily(
    spark: SparkSession, sales_by_id: Mapping[str, Iterable], sales_type: str = "int"
) -> DataFrame:
    """Create a DataFrame of each series' sales on consecutive days starting at ``MONDAY``."""
    rows = [
        (series_id, day(offset), units)
        for series_id, sales in sales_by_id.items()
        for offset, units in enumerate(sales)
    ]
    return create_df(spark, rows, f"id string, date date, sales {sales_type}")


def generate_weekly_sales(days: int, seed: int = 0, size: float = 1.0) -> np.ndarray:
    """Generate Poisson-distributed daily sales whose means follow ``WEEKLY_PATTERN``, scaled by ``size``."""
    return np.random.default_rng(seed).poisson(size * np.resize(WEEKLY_PATTERN, days))


def create_single_store_sources(data_dir: Path, items: int, days: int) -> RawFiles:
    """Write synthetic source files for one store, using ``generate_weekly_sales`` and a fixed price per item."""
    raw_files = RawFiles(str(data_dir))
    dates = pd.date_range(MONDAY, periods=days)
    day_cols = [f"d_{n + 1}" for n in range(days)]
    weeks = dates.year * 100 + dates.isocalendar().week.to_numpy(int)
    date_parts = {
        "wm_yr_wk": weeks,
        "wday": dates.weekday,
        "month": dates.month,
        "year": dates.year,
    }
    no_events = {
        "event_name_1": "",
        "event_type_1": "",
        "snap_ca": 0,
        "snap_tx": 0,
        "snap_wi": 0,
    }
    hierarchy = {
        "dept_id": "dry",
        "cat_id": "pantry",
        "store_id": "CA_1",
        "state_id": "CA",
    }
    series = [
        {
            "id": f"s{n}",
            "item_id": f"i{n}",
            **hierarchy,
            **dict(zip(day_cols, generate_weekly_sales(days, n))),
        }
        for n in range(items)
    ]
    prices = [
        ("CA_1", f"i{n}", week, 1.5 + n)
        for n in range(items)
        for week in sorted(set(weeks))
    ]
    data_dir.mkdir()
    pd.DataFrame({"d": day_cols, "date": dates, **date_parts, **no_events}).to_csv(
        data_dir / raw_files.calendar, index=False
    )
    pd.DataFrame(series).to_csv(data_dir / raw_files.matrix, index=False)
    pd.DataFrame(
        prices, columns=["store_id", "item_id", "wm_yr_wk", "sell_price"]
    ).to_csv(data_dir / raw_files.prices, index=False)
    return raw_files


def as_series(
    values: Sequence[float], days: Sequence[int] | None = None, horizon: int = 28
) -> Series:
    """Build the input for a per-series model, targeting the ``horizon`` days after the last value."""
    days = np.arange(len(values)) if days is None else np.asarray(days)
    steps = np.arange(1, horizon + 1)
    return Series(1, days, np.asarray(values, float), days[-1] + steps, steps)


def column(df: DataFrame, name: str, order_by: Sequence[str] = ("id", "date")) -> list:
    """Collect one column's values, sorted by the ``order_by`` columns."""
    return [
        row[name]
        for row in sorted(df.collect(), key=lambda row: [row[key] for key in order_by])
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def count_records_written(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_records_written(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_records_written(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            count_records_written(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_records_written(df._jdf.queryExecution().executedPlan())
