"""DuckDB reference SQL for the jobs that read raw files."""

from shelfcast.queries import shared_sql as sql

_CELLS = f"""
cells AS (
    SELECT {sql.IDENTIFIERS_FROM_CSV}, d, sales
    FROM demand_wide UNPIVOT INCLUDE NULLS (sales FOR d IN (COLUMNS('^d_'))))"""

_LONG = f"""{_CELLS}, {sql.PRICES},
long_rows AS (
    SELECT cells.*, date, c.wm_yr_wk, wday, month, year, nullif(event_name_1, '') AS event_name_1,
        nullif(event_type_1, '') AS event_type_1, snap_ca, snap_tx, snap_wi, sell_price
    FROM cells LEFT JOIN retail_calendar AS c USING (d) LEFT JOIN prices USING (store_id, item_id, wm_yr_wk))"""

LOAD_LONG_DEMAND = f"WITH {_LONG} SELECT * FROM long_rows"

BUCKETED_WINDOW_FEATURES = f"""
WITH {_LONG}
SELECT id, date, sales, {sql.lag_columns()}, {sql.rolling_columns(mean="avg", std="stddev_samp", max="max")}
FROM long_rows WHERE date IS NOT NULL"""

BUILD_FEATURE_TABLE = f"""
WITH {_LONG}
SELECT *, {sql.lag_columns()}, {sql.rolling_columns(mean="avg", std="stddev_samp", max="max")},
    {sql.CALENDAR_COLUMNS}, {sql.PRICE_COLUMNS}, {sql.ENCODING_COLUMNS}
FROM long_rows WHERE date IS NOT NULL QUALIFY lag_42 IS NOT NULL"""

BASELINE_BENCHMARK_RUN = f"""
WITH {_CELLS},
warm AS (
    SELECT id, date, sales FROM cells JOIN retail_calendar USING (d)
    QUALIFY lag(sales, 42) OVER ({sql.SERIES_WINDOW}) IS NOT NULL),
{sql.spread_folds("warm")},
train AS (SELECT *, isodow(date) AS dow FROM warm JOIN folds ON date <= cutoff WHERE sales IS NOT NULL),
test AS (
    SELECT *, isodow(date) AS dow FROM warm JOIN folds ON date > cutoff AND date <= cutoff + 28
    WHERE sales IS NOT NULL),
errors AS (
    SELECT fold, sales, unnest(['global_mean', 'series_mean', 'weekly_naive']) AS model,
        abs(sales - greatest(0, unnest([overall, own, coalesce(latest, own)]))) AS error
    FROM test
    LEFT JOIN (SELECT fold, avg(sales) AS overall FROM train GROUP BY ALL) USING (fold)
    LEFT JOIN (SELECT fold, id, avg(sales) AS own FROM train GROUP BY ALL) USING (fold, id)
    LEFT JOIN (SELECT fold, id, dow, arg_max(sales, date) AS latest FROM train GROUP BY ALL) USING (fold, id, dow)),
scored AS (SELECT model, fold, {sql.MAE} AS mae, {sql.RMSE} AS rmse, {sql.MAPE} AS mape FROM errors GROUP BY ALL),
means AS (
    SELECT model, count(*)::INT AS folds, round(avg(mae), 4) AS mae, round(avg(rmse), 4) AS rmse,
        round(avg(mape), 2) AS mape
    FROM scored GROUP BY model)
SELECT model, (row_number() OVER (ORDER BY mae, model))::INT AS rank, folds, mae, rmse, mape FROM means"""
