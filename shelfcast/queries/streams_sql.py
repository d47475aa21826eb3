"""DuckDB reference SQL for the streaming jobs' output after all input has been processed."""

from shelfcast.queries import shared_sql as sql

STREAM_REPORT_UPSERT = f"""
WITH {sql.LATEST_REPORTS}
SELECT id, item_id, dept_id, cat_id, store_id, state_id, date, sales, report_id, reported_at FROM standing"""

STREAM_STORE_DAILY_UNITS = f"""
WITH {sql.LATEST_REPORTS}
SELECT store_id, date, count(*) AS n_series, count(*) - count(sales) AS n_uncounted,
    coalesce(sum(sales), 0)::BIGINT AS units
FROM standing GROUP BY ALL"""

STREAM_NEXT_DAY_FEATURES = f"""
WITH {sql.MERGED},
extended AS (SELECT id, date, sales FROM merged UNION ALL SELECT id, max(date) + 1, NULL FROM merged GROUP BY id)
SELECT id, date AS next_date, {sql.lag_columns()}, {sql.rolling_columns(mean="avg")}
FROM extended QUALIFY date = max(date) OVER (PARTITION BY id)"""

STREAM_WEEKDAY_FORECAST = f"""
WITH {sql.DAILY}
SELECT id, date, forecast, {sql.band("forecast", "deviation")} FROM {sql.weekday_forecast("known", sql.FUTURE_DATES)}"""

STREAM_ERROR_MONITOR = f"""
WITH {sql.PAIRS}
SELECT model, store_id, date - (isodow(date) - 1)::INT AS week_start, count(*) AS n_pairs, {sql.MAE} AS mae,
    {sql.RMSE} AS rmse, avg(residual) AS mean_residual
FROM pairs GROUP BY ALL"""

STREAM_BAND_ALERTS = f"""
WITH {sql.DAILY}, {sql.PATH_STEPS},
latest AS (SELECT * FROM path_bands QUALIFY cutoff = max(cutoff) OVER (PARTITION BY id, date))
SELECT id, date, sales, lower, upper, if(sales < lower, 'below', 'above') AS side
FROM known JOIN latest USING (id, date) WHERE NOT {sql.COVERED}"""

STREAM_UPLOAD_INGEST = f"""
WITH {sql.UPLOAD_LINES},
days AS (
    SELECT upload_id, count(*) FILTER (starts_with(name, 'd_')) AS n_days
    FROM (SELECT upload_id, unnest(header[7:]) AS name FROM headers) GROUP BY ALL),
line_counts AS (SELECT upload_id, count(*) - count(reason) AS good, count(reason) AS bad FROM checked GROUP BY ALL),
totals AS (
    SELECT upload_id, sum(try_cast(cell AS INT)) AS total
    FROM checked JOIN day_cells USING (upload_id, line_no) WHERE reason IS NULL GROUP BY ALL)
SELECT upload_id, file_name, coalesce(n_days, 0)::INT AS day_columns, coalesce(good, 0) AS good_lines,
    coalesce(bad, 0) AS bad_lines, coalesce(total, 0)::BIGINT AS units
FROM csv_uploads LEFT JOIN days USING (upload_id) LEFT JOIN line_counts USING (upload_id)
LEFT JOIN totals USING (upload_id) WHERE kind = 'matrix'"""
