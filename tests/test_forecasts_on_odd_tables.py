"""Edge-case tests for fitted forecasts: constant or empty series, gaps, and negative or very large values."""

from __future__ import annotations

import shutil
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from shelfcast.queries import forecasts
from tests.compare import assert_same_rows
from tests.odd_tables import DAYS, day

CUTOFF = day(DAYS - 29)
# The ensemble also exercises its members: the boosted, recurrent, zero-shot and additive models.
HOLDOUT_QUERIES = (
    forecasts.ensemble_forecast,
    forecasts.seasonal_arima_forecast,
    forecasts.recursive_boosted_forecast,
)
OUTLOOK_QUERIES = {
    forecasts.model_outlook_table: "forecast",
    forecasts.recursive_linear_forecast: "prediction",
    forecasts.pretrained_zero_shot_forecast: "median",
}


@pytest.fixture(scope="module")
def other_future(odd_tables, tmp_path_factory) -> str:
    """Return the path to a copy of the edge-case tables with modified sales in the last four weeks."""
    data_dir = shutil.copytree(
        odd_tables, tmp_path_factory.mktemp("other_future") / "tables"
    )
    table = pq.read_table(data_dir / "demand_daily.parquet")
    sales = pc.if_else(
        pc.greater(table["date"], CUTOFF), pc.add(table["sales"], 500), table["sales"]
    ).cast("int32")
    pq.write_table(
        table.drop_columns("sales").append_column("sales", sales),
        data_dir / "demand_daily.parquet",
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def result(spark, odd_tables, other_future):
    cases = [
        (query, data_dir)
        for query in HOLDOUT_QUERIES
        for data_dir in (odd_tables, other_future)
    ]
    cases += [(query, odd_tables) for query in OUTLOOK_QUERIES]
    pool = ThreadPoolExecutor(4)
    futures = {
        case: pool.submit(
            lambda query, data_dir: query(spark, data_dir).toArrow(), *case
        )
        for case in cases
    }
    yield lambda query, data_dir=odd_tables: futures[query, data_dir].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def known(odd_tables) -> pd.DataFrame:
    pdf = pd.read_parquet(
        f"{odd_tables}/demand_daily.parquet", columns=["id", "date", "sales"]
    )
    return pdf.dropna().drop_duplicates()


@pytest.mark.parametrize("query", HOLDOUT_QUERIES)
def test_every_holdout_row_has_finite_non_negative_forecast(result, known, query):
    pdf = result(query).to_pandas()
    holdout_pdf = known[known.date > CUTOFF]
    assert sorted(zip(pdf.id, pdf.date)) == sorted(
        zip(holdout_pdf.id, holdout_pdf.date)
    )
    float_values = pdf.select_dtypes(float).to_numpy()
    assert np.isfinite(float_values).all() and (float_values >= 0).all()


@pytest.mark.parametrize("query", HOLDOUT_QUERIES)
def test_holdout_sales_do_not_leak_into_forecast(result, other_future, query):
    original = result(query)
    modified = result(query, other_future)
    assert pc.min(modified["sales"]).as_py() > 400
    assert_same_rows(original.drop_columns("sales"), modified.drop_columns("sales"))


@pytest.mark.parametrize("query", OUTLOOK_QUERIES)
def test_outlooks_cover_every_non_empty_series(result, known, query):
    pdf = result(query).to_pandas()
    if query is forecasts.pretrained_zero_shot_forecast:
        known = known[known.date <= CUTOFF]
    assert pdf.groupby("id").date.nunique().to_dict() == dict.fromkeys(known.id, 28)
    assert pdf[OUTLOOK_QUERIES[query]].between(0, 2**33).all()
