"""DuckDB reference SQL for the evaluation, blending and roll-up queries."""

from shelfcast.queries import shared_sql as sql

_FOLD_SCORES = f"""{sql.PAIRS},
scored AS (
    SELECT model, fold, max(cutoff) AS cutoff, count(*) AS n_pairs,
        {sql.MAE} AS mae, {sql.RMSE} AS rmse, {sql.MAPE} AS mape,
        avg(100 * error / ((abs(sales::DOUBLE) + abs(prediction)) / 2 + 1e-8)) AS smape
    FROM pairs GROUP BY model, fold)"""

_NODES = "unnest(['item', 'store', 'state', 'total']) AS level, unnest([id, store_id, state_id, 'total']) AS node"

_WEIGHTS = """
weights(model, weight, weight_of_three) AS (
    VALUES ('boosted', 0.45, 0.45), ('recurrent', 0.25, 0.30), ('zeroshot', 0.15, 0.25), ('additive', 0.15, 0))"""

ALIGN_PREDICTIONS = f"""
WITH {sql.PAIRS},
runs AS (SELECT model, fold, max(cutoff) AS last FROM forecast_log GROUP BY ALL)
SELECT model, fold, id, date, sales, greatest(0, f.prediction) AS prediction, f.prediction IS NULL AS is_missing
FROM runs JOIN daily ON date > last AND date <= last + 28 LEFT JOIN forecasts AS f USING (model, fold, id, date)"""

FOLD_METRICS = f"WITH {_FOLD_SCORES} SELECT * FROM scored"

METRIC_SUMMARY = f"""
WITH {_FOLD_SCORES}
SELECT model, metric, count(*)::INT AS folds, avg(score) AS mean_value, stddev_samp(score) AS std_value,
    min(score) AS min_value, max(score) AS max_value
FROM scored UNPIVOT (score FOR metric IN (mae, rmse, mape, smape)) GROUP BY model, metric"""


def _extreme_metrics_sql(agg_func: str) -> str:
    exprs = (
        f"if({metric} = {agg_func}({metric}) OVER (), '{metric}', NULL)"
        for metric in ("mae", "rmse", "mape")
    )
    return f"concat_ws(',', {', '.join(exprs)})"


MODEL_LEADERBOARD = f"""
WITH {_FOLD_SCORES},
means AS (
    SELECT model, count(*)::INT AS folds, round(avg(mae), 4) AS mae, round(avg(rmse), 4) AS rmse,
        round(avg(mape), 2) AS mape
    FROM scored GROUP BY model)
SELECT model, (row_number() OVER (ORDER BY mae, model))::INT AS rank, folds, mae, rmse, mape,
    {_extreme_metrics_sql("min")} AS best_in, {_extreme_metrics_sql("max")} AS worst_in
FROM means"""

SERIES_SCALE_WEIGHT = f"""
WITH {sql.PRICED},
aged AS (SELECT *, max(date) OVER () - 28 - date AS age FROM priced),
changes AS (
    SELECT id, sales::DOUBLE - lag(sales) OVER ({sql.SERIES_WINDOW}) AS change FROM aged WHERE age >= 0 AND sales IS NOT NULL)
SELECT id, scale, dollars, dollars / nullif(sum(dollars) OVER (), 0) AS weight
FROM (SELECT id, greatest(0, sum(sales * sell_price) FILTER (age BETWEEN 0 AND 27)) AS dollars FROM aged GROUP BY id)
LEFT JOIN (SELECT id, avg(change * change) AS scale FROM changes GROUP BY id) USING (id)"""

HIERARCHICAL_WRMSSE = f"""
WITH {sql.PAIRS},
runs AS (SELECT model, fold, max(cutoff) AS cutoff FROM pairs GROUP BY ALL),
errors AS (
    SELECT model, fold, level, node, avg(residual * residual) AS mse
    FROM (
        SELECT model, fold, level, node, date, sum(residual) AS residual
        FROM (SELECT *, {_NODES} FROM pairs) GROUP BY ALL)
    GROUP BY ALL),
totals AS (
    SELECT level, node, date, sum(sales)::DOUBLE AS units, sum(sales * sell_price) AS dollars
    FROM (SELECT *, {_NODES} FROM priced WHERE sales IS NOT NULL) GROUP BY ALL),
measured AS (
    SELECT level, node, cutoff, avg(change * change) AS scale,
        greatest(0, sum(dollars) FILTER (date > cutoff - 28)) AS dollars
    FROM (SELECT *, units - lag(units) OVER (PARTITION BY level, node ORDER BY date) AS change FROM totals)
    JOIN (SELECT DISTINCT cutoff FROM runs) ON date <= cutoff
    GROUP BY level, node, cutoff HAVING count(*) >= 2)
SELECT model, fold, level, count(*) AS n_nodes,
    sum(dollars * sqrt(mse / (scale + 1e-8))) / nullif(sum(dollars), 0) AS wrmsse
FROM errors JOIN runs USING (model, fold) JOIN measured USING (level, node, cutoff) GROUP BY ALL"""

WRMSSE_BY_MODEL = f"SELECT model, fold, n_nodes AS n_series, wrmsse FROM ({HIERARCHICAL_WRMSSE}) WHERE level = 'item'"

SERIES_ACCURACY = f"""
WITH {sql.PAIRS}
SELECT *, mae - min(mae) OVER (PARTITION BY id) <= 1e-9 AS is_best,
    max(mae) OVER (PARTITION BY id) - mae <= 1e-9 AS is_worst
FROM (
    SELECT id, model, count(*) AS n_pairs, {sql.MAE} AS mae, {sql.RMSE} AS rmse, {sql.SHIFTED_MAPE} AS mape
    FROM pairs GROUP BY ALL)"""

ERROR_BY_HORIZON = f"""
WITH {sql.PAIRS}
SELECT model, (date - cutoff)::INT AS step, count(*) AS n_pairs, {sql.MAE} AS mae, {sql.RMSE} AS rmse,
    avg(residual) AS mean_residual
FROM pairs GROUP BY ALL"""

ERROR_BY_SEGMENT = f"""
WITH {sql.PAIRS}
SELECT model, ['store_cat', 'store', 'cat', 'all'][1 + grouping(store_id, cat_id)] AS level, store_id, cat_id,
    count(*) AS n_pairs, {sql.MAE} AS mae, {sql.RMSE} AS rmse, {sql.MAPE} AS mape
FROM pairs GROUP BY model, CUBE (store_id, cat_id)"""

RESIDUAL_HISTOGRAM = f"""
WITH {sql.PAIRS},
ranges AS (SELECT model, min(residual) AS lo, max(residual) AS hi FROM pairs GROUP BY model),
binned AS (
    SELECT model, residual, if(hi = lo, 0, least(19, floor(20 * (residual - lo) / (hi - lo))))::INT AS bin
    FROM pairs JOIN ranges USING (model))
SELECT model, bin, lo + bin * (hi - lo) / 20 AS bin_low, lo + (bin + 1) * (hi - lo) / 20 AS bin_high,
    count(residual) AS n_pairs
FROM (SELECT *, unnest(range(20))::INT AS bin FROM ranges) LEFT JOIN binned USING (model, bin) GROUP BY ALL"""

CHAMPION_MODEL_SELECTION = f"""
WITH {sql.PAIRS},
errors AS (
    SELECT id, model, avg(error) FILTER (NOT is_test) AS selection_mae, avg(error) FILTER (is_test) AS test_mae
    FROM pairs GROUP BY ALL)
SELECT id, model AS champion, selection_mae, test_mae, best_test_mae
FROM errors
JOIN (SELECT id, min(selection_mae) AS lowest, min(test_mae) AS best_test_mae FROM errors GROUP BY id) USING (id)
WHERE selection_mae - lowest <= 1e-9 QUALIFY row_number() OVER (PARTITION BY id ORDER BY model) = 1"""

ENSEMBLE_BLEND = f"""
WITH {_WEIGHTS},
sums AS (
    SELECT fold, id, date, count(usable)::INT AS members, sum(weight * usable) AS total,
        sum(weight) FILTER (usable IS NOT NULL) AS present
    FROM (SELECT DISTINCT *, if(isfinite(prediction), prediction, NULL) AS usable FROM forecast_log)
    JOIN weights USING (model) GROUP BY ALL)
SELECT fold, id, date, members, greatest(0, total) AS prediction, greatest(0, total) / present AS reweighted
FROM sums"""

ENSEMBLE_VS_MEMBERS = f"""
WITH {sql.PAIRS}, {_WEIGHTS},
cases AS (SELECT * FROM pairs JOIN weights USING (model) QUALIFY count(*) OVER (PARTITION BY fold, id, date) = 4),
errors AS (
    SELECT fold, model, error FROM cases
    UNION ALL SELECT fold, 'ensemble', abs(sales - greatest(0, sum(weight * prediction)))
        FROM cases GROUP BY fold, id, date, sales
    UNION ALL SELECT fold, 'ensemble_three', abs(sales - greatest(0, sum(weight_of_three * prediction)))
        FROM cases GROUP BY fold, id, date, sales)
SELECT *, mae / nullif(max(mae) FILTER (model = 'ensemble') OVER (PARTITION BY fold), 0) AS mae_over_ensemble
FROM (SELECT fold, model, count(*) AS n_cases, {sql.MAE} AS mae, {sql.RMSE} AS rmse FROM errors GROUP BY ALL)"""

BOTTOM_UP_ROLLUP = f"""
WITH {sql.PAIRS},
latest AS (SELECT id, store_id, state_id FROM daily QUALIFY date = max(date) OVER (PARTITION BY id))
SELECT model, fold, date, level, node, count(*) AS n_series, sum(greatest(0, prediction)) AS prediction
FROM (SELECT *, {_NODES} FROM forecasts JOIN latest USING (id)) GROUP BY ALL"""
