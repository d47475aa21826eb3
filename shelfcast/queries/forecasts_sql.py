"""DuckDB reference SQL for the forecasts that require no model fitting."""

from shelfcast.queries import shared_sql as sql

_RANKED_BY_RECENCY = f"""{sql.DAILY},
aged AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY date DESC) AS age, count(*) OVER (PARTITION BY id) AS n
    FROM known),
ahead AS {sql.weekday_forecast("known", sql.FUTURE_DATES)}"""

WEEKDAY_MEAN_BAND = f"""
WITH {_RANKED_BY_RECENCY}
SELECT *, avg(upper - lower) OVER (PARTITION BY id) / 2 AS q_hat
FROM (SELECT id, date, forecast, {sql.band("forecast", "deviation")} FROM ahead)"""

SERIES_CONFORMAL_FORECAST = f"""
WITH {_RANKED_BY_RECENCY},
earlier AS (SELECT * FROM aged WHERE age > least(28, n // 3)),
held AS (SELECT * FROM aged WHERE age <= least(28, n // 3)),
widths AS (SELECT id, max(abs(sales - forecast)) AS q_hat FROM {sql.weekday_forecast("earlier", "held")} GROUP BY id)
SELECT id, date, forecast, {sql.band("forecast", "q_hat")}, q_hat FROM ahead LEFT JOIN widths USING (id)"""

SERIES_KPI_CARDS = f"""
WITH {_RANKED_BY_RECENCY},
earlier AS (SELECT * FROM aged WHERE age > 28),
held AS (SELECT * FROM aged WHERE age <= 28 AND n > 56),
tested AS (
    SELECT id, {sql.MAE} AS holdout_mae, {sql.SHIFTED_MAPE} AS holdout_mape,
        100 * avg({sql.COVERED}::INT) AS coverage_pct
    FROM (
        SELECT *, abs(sales - forecast) AS error, {sql.band("forecast", "deviation")}
        FROM {sql.weekday_forecast("earlier", "held")})
    GROUP BY id)
SELECT * FROM (SELECT id, avg(sales) AS recent_mean FROM aged WHERE age <= 28 GROUP BY id)
JOIN (SELECT id, avg(forecast) AS forecast_mean FROM ahead GROUP BY id) USING (id)
LEFT JOIN tested USING (id)"""
