"""DuckDB reference SQL for the prediction interval queries."""

from shelfcast.queries import shared_sql as sql


def _half_widths(group_keys: str, predicate: str = "true", percent: int = 95) -> str:
    """Build a subquery for the conformal quantile of absolute forecast errors per group."""
    return f"""(
    SELECT {group_keys}, {percent} AS target_pct, n_scores, level,
        below + (sorted[1 + ceil(place)::BIGINT] - below) * (place - floor(place)) AS q_hat
    FROM (
        SELECT *, least(1, ((n_scores + 1) * {percent} + 99) // 100 / n_scores) AS level,
            (n_scores - 1) * level AS place, sorted[1 + floor(place)::BIGINT] AS below
        FROM (
            SELECT {group_keys}, count(*) AS n_scores, list(error ORDER BY error) AS sorted
            FROM pairs WHERE {predicate} GROUP BY ALL)))"""


SAMPLE_PATH_SUMMARY = f"WITH {sql.PATH_STEPS} SELECT * FROM steps"

SAMPLE_PATH_BAND = f"""
WITH {sql.DAILY}, {sql.PATH_STEPS}
SELECT id, cutoff, avg(upper - lower) / 2 AS q_hat, count(sales)::INT AS n_actuals,
    avg({sql.COVERED}::INT) AS coverage, avg(abs(sales - point)) AS mae
FROM path_bands LEFT JOIN known USING (id, date) GROUP BY ALL"""

CONFORMAL_QUANTILES = f"WITH {sql.PAIRS} " + " UNION ALL ".join(
    f"SELECT * FROM {_half_widths('model, fold', percent=percent)}"
    for percent in (80, 90, 95, 99)
)

CONFORMAL_INTERVALS = f"""
WITH {sql.PAIRS}
SELECT f.model, f.fold, id, date, sales, greatest(0, prediction) AS point, {sql.band("point", "q_hat")}
FROM forecasts AS f JOIN {_half_widths("model, fold")} AS q ON q.model = f.model AND q.fold = f.fold - 1
LEFT JOIN daily USING (id, date)"""

COVERAGE_REPORT = f"""
WITH {sql.PAIRS},
intervals AS (
    SELECT p.model, p.fold, q.fold AS calibration_fold, sales, q_hat, {sql.band("prediction", "q_hat")}
    FROM pairs AS p JOIN {_half_widths("model, fold")} AS q ON q.model = p.model AND p.fold - q.fold IN (0, 1))
SELECT model, fold, calibration_fold, round(share, 4) AS empirical_coverage, 0.95::DOUBLE AS target_coverage,
    round(share - 0.95, 4) AS coverage_gap, round(width, 4) AS mean_interval_width, round(q_hat, 4) AS q_hat,
    1 / (width + 1e-6) AS efficiency
FROM (
    SELECT model, fold, calibration_fold, q_hat, avg({sql.COVERED}::INT) AS share, avg(upper - lower) AS width
    FROM intervals GROUP BY ALL)"""

CONFORMAL_BY_SERIES = f"""
WITH {sql.PAIRS}
SELECT model, id, n_scores, q_hat, count(sales) AS n_test, avg({sql.COVERED}::INT) AS coverage,
    avg(upper - lower) AS mean_width
FROM (
    SELECT *, {sql.band("prediction", "q_hat")}
    FROM {_half_widths("model, id", "NOT is_test")} LEFT JOIN (SELECT * FROM pairs WHERE is_test) USING (model, id))
GROUP BY ALL"""

COVERAGE_BY_STORE = f"""
WITH {sql.PAIRS}
SELECT model, store_id, q_hat, count(*) AS n_test, count(*) FILTER {sql.COVERED} AS n_covered,
    n_covered / n_test AS coverage, 100 * n_covered < 95 * n_test AS below_target
FROM (
    SELECT *, {sql.band("prediction", "q_hat")}
    FROM pairs JOIN {_half_widths("model", "NOT is_test")} USING (model) WHERE is_test)
GROUP BY model, store_id, q_hat"""

CONFORMAL_VS_GAUSSIAN = f"""
WITH {sql.PAIRS},
methods AS (
    SELECT model, 'conformal' AS method, q_hat AS half_width
    FROM {_half_widths("model", "NOT is_test")} WHERE n_scores >= 2
    UNION ALL
    SELECT model, 'gaussian', 1.96 * stddev_samp(residual) FROM pairs WHERE NOT is_test GROUP BY model
    HAVING count(*) >= 2)
SELECT model, method, half_width, avg({sql.COVERED}::INT) AS coverage, avg(upper - lower) AS mean_width
FROM (SELECT *, {sql.band("prediction", "half_width")} FROM pairs JOIN methods USING (model) WHERE is_test)
GROUP BY ALL"""
