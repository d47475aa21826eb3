"""DuckDB reference SQL for the fold and backtest queries."""

from shelfcast.queries import shared_sql as sql

_TAIL_SPLIT = f"""{sql.DAILY}, {sql.TAIL_FOLDS},
train AS (SELECT *, isodow(date) AS dow FROM known JOIN tail_folds ON date <= cutoff),
by_series AS (
    SELECT fold, id, count(*) AS n, avg(sales) AS series_mean,
        list_aggregate(list(sales::DOUBLE ORDER BY date DESC)[:28], 'median') AS recent_median
    FROM train GROUP BY fold, id),
by_weekday AS (
    SELECT fold, id, dow, avg(sales) AS weekday_mean, arg_max(sales, date) AS latest FROM train GROUP BY ALL),
test AS (
    SELECT * FROM (SELECT *, isodow(date) AS dow FROM daily JOIN tail_folds ON date > cutoff AND date <= cutoff + 28)
    LEFT JOIN by_series USING (fold, id) LEFT JOIN by_weekday USING (fold, id, dow))"""

WALK_FORWARD_FOLDS = f"""
WITH {sql.DAILY}, {sql.spread_folds("daily")}, {sql.TAIL_FOLDS},
schemes AS (
    SELECT 'spread' AS scheme, * FROM folds
    UNION ALL SELECT 'tail', * FROM tail_folds WHERE (SELECT count(*) FROM dates WHERE date <= cutoff) >= 365)
SELECT scheme, fold, cutoff, cutoff + 28 AS test_end, count(*) FILTER (date <= cutoff) AS train_rows,
    count(*) FILTER (date > cutoff) AS test_rows, count(DISTINCT id) FILTER (date > cutoff) AS test_series
FROM schemes JOIN daily ON date <= cutoff + 28 GROUP BY scheme, fold, cutoff"""

BACKTEST_GLOBAL_MEAN = f"""
WITH {sql.DAILY}, {sql.spread_folds("daily")},
means AS (SELECT fold, cutoff, avg(sales) AS mean FROM folds JOIN daily ON date <= cutoff GROUP BY ALL)
SELECT fold, id, date, cutoff, sales, greatest(0, mean) AS prediction, 'global_mean' AS model
FROM daily JOIN means ON date > cutoff AND date <= cutoff + 28"""

BACKTEST_WEEKLY_NAIVE = f"""
WITH {_TAIL_SPLIT}
SELECT fold, id, date, cutoff, sales, greatest(0, coalesce(latest, series_mean)) AS prediction, 'weekly_naive' AS model
FROM test"""

PLUGIN_FORECASTER_BACKTEST = f"""
WITH {_TAIL_SPLIT}
SELECT fold, id, date, sales, greatest(0, if(n >= 14, recent_median, series_mean)) AS prediction,
    coalesce(n, 0) < 14 AS fallback
FROM test"""

BACKTEST_RESUME = f"""
WITH {_TAIL_SPLIT}
SELECT 'series_mean' AS model, fold, id, date, sales, greatest(0, series_mean) AS prediction FROM test
UNION ALL SELECT 'weekday_mean', fold, id, date, sales, greatest(0, coalesce(weekday_mean, series_mean)) FROM test"""

# Per-fold input rows for the forecaster in ``feature_plugin_backtest``. Its five feature columns start at ``level``.
PLUGIN_INPUTS = f"""
WITH {sql.PRICED},
inputs AS (
    SELECT id, date, sales, max(date) OVER () - date AS age,
        avg(sales) OVER ({sql.SERIES_WINDOW} ROWS BETWEEN 55 PRECEDING AND 28 PRECEDING) AS level,
        ln(if(sell_price > 0, sell_price, NULL)) AS log_price, {sql.HAS_EVENT},
        coalesce({sql.BENEFIT_FLAG}, 0) AS is_snap, (isodow(date) >= 6)::INT AS is_weekend
    FROM priced)
SELECT fold, age >= 112 - 28 * fold AS is_train, inputs.*
FROM inputs JOIN range(1, 4) AS folds(fold) ON age >= 84 - 28 * fold"""
