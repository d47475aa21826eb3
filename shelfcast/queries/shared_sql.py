"""Shared fragments of the DuckDB reference SQL that the Spark queries are tested against.

The reference SQL favours readability over performance and shares no code with the Spark
implementation.
"""

DAILY = """
daily AS (SELECT DISTINCT * FROM demand_daily),
known AS (SELECT * FROM daily WHERE sales IS NOT NULL)"""

PRICES = """
prices AS (
    SELECT DISTINCT store_id, item_id, wm_yr_wk, if(isfinite(sell_price), sell_price, NULL) AS sell_price
    FROM sell_prices)"""

PRICED = f"""{DAILY}, {PRICES},
priced AS (
    SELECT * FROM daily
    LEFT JOIN retail_calendar USING (date) LEFT JOIN prices USING (store_id, item_id, wm_yr_wk))"""

LATEST_REPORTS = """
standing AS (
    SELECT * FROM demand_reports
    QUALIFY row_number() OVER (PARTITION BY id, date ORDER BY reported_at DESC, report_id DESC) = 1)"""

MERGED = f"""{DAILY}, {LATEST_REPORTS},
merged AS (
    SELECT id, item_id, dept_id, cat_id, store_id, state_id, date, sales, report_id FROM standing
    UNION ALL BY NAME
    SELECT * FROM daily ANTI JOIN standing USING (id, date))"""

PAIRS = f"""{PRICED},
forecasts AS (SELECT DISTINCT * FROM forecast_log WHERE isfinite(prediction)),
pairs AS (
    SELECT *, sales - prediction AS residual, abs(sales - prediction) AS error,
        fold = (SELECT max(fold) FROM forecast_log) AS is_test
    FROM forecasts JOIN known USING (id, date))"""

PATH_STEPS = """
draws AS (
    SELECT id, cutoff, generate_subscripts(units, 1)::INT AS step, unnest(units) AS draw
    FROM (SELECT DISTINCT * FROM sample_paths)),
steps AS (
    SELECT id, cutoff, step, cutoff + step AS date, count(*)::INT AS n_samples, avg(draw) AS mean,
        quantile_cont(draw, 0.5) AS median, quantile_cont(draw, 0.1) AS q10, quantile_cont(draw, 0.9) AS q90
    FROM draws WHERE isfinite(draw) GROUP BY id, cutoff, step),
path_bands AS (
    SELECT id, cutoff, date, greatest(0, q10) AS lower, greatest(0, median) AS point, greatest(0, q90) AS upper
    FROM steps)"""

UPLOAD_LINES = r"""
all_lines AS (
    SELECT upload_id, kind, file_name, line_no::INT AS line_no, regexp_replace(raw, '\r$', '') AS line
    FROM (
        SELECT *, unnest(string_split(body, chr(10))) AS raw,
            generate_subscripts(string_split(body, chr(10)), 1) AS line_no
        FROM csv_uploads)),
headers AS (SELECT upload_id, string_split(line, ',') AS header FROM all_lines WHERE line_no = 1),
data_lines AS (
    SELECT *, string_split(line, ',') AS f
    FROM all_lines JOIN headers USING (upload_id) WHERE line_no > 1 AND line <> ''),
day_cells AS (
    SELECT * FROM (
        SELECT upload_id, line_no, generate_subscripts(header, 1) AS place, unnest(header) AS d, unnest(f) AS cell
        FROM data_lines WHERE kind = 'matrix')
    WHERE place > 6 AND starts_with(d, 'd_')),
bad_cells AS (
    SELECT DISTINCT upload_id, line_no, true AS has_bad_cell
    FROM day_cells WHERE cell <> '' AND NOT regexp_full_match(cell, '-?[0-9]{1,9}')),
checked AS (
    SELECT *, CASE
        WHEN len(f) <> if(kind = 'matrix', len(header), 4) THEN 'field_count'
        WHEN f[1] = '' OR (kind = 'prices' AND f[2] = '') THEN 'missing_key'
        WHEN has_bad_cell THEN 'bad_number'
        WHEN kind = 'prices' AND NOT regexp_full_match(f[3], '[0-9]{6}') THEN 'bad_number'
        WHEN kind = 'prices' AND f[4] <> '' AND NOT regexp_full_match(f[4], '[0-9]{1,9}(\.[0-9]+)?')
            THEN 'bad_number'
        END AS reason
    FROM data_lines LEFT JOIN bad_cells USING (upload_id, line_no) WHERE kind IN ('matrix', 'prices'))"""

IDENTIFIERS_FROM_CSV = ", ".join(
    f"nullif({name}, '') AS {name}"
    for name in ("id", "item_id", "dept_id", "cat_id", "store_id", "state_id")
)

SERIES_WINDOW = "PARTITION BY id ORDER BY date"
MAE = "avg(error)"
RMSE = "sqrt(avg(error * error))"
MAPE = "avg(100 * error / greatest(abs(sales::DOUBLE), 1))"
SHIFTED_MAPE = "avg(100 * error / (abs(sales::DOUBLE) + 1))"
COVERED = "(sales BETWEEN lower - 1e-9 AND upper + 1e-9)"

HAS_EVENT = "coalesce(event_name_1 <> '', false)::INT AS has_event"
BENEFIT_FLAG = "CASE state_id WHEN 'CA' THEN snap_ca WHEN 'TX' THEN snap_tx WHEN 'WI' THEN snap_wi END"

CALENDAR_COLUMNS = f"""
    (isodow(date) - 1)::INT AS dayofweek, day(date)::INT AS dayofmonth, dayofyear(date)::INT AS dayofyear,
    weekofyear(date)::INT AS weekofyear, (isodow(date) >= 6)::INT AS is_weekend,
    (day(date) = 1)::INT AS is_month_start, (day(date + 1) = 1)::INT AS is_month_end,
    round(sin(2 * pi() * (isodow(date) - 1) / 7), 14) + 0 AS dow_sin,
    round(cos(2 * pi() * (isodow(date) - 1) / 7), 14) + 0 AS dow_cos,
    round(sin(2 * pi() * month / 12), 14) + 0 AS month_sin,
    round(cos(2 * pi() * month / 12), 14) + 0 AS month_cos,
    {HAS_EVENT}, coalesce({BENEFIT_FLAG}, 0) AS is_snap"""

PRICE_COLUMNS = f"""
    lag(sell_price) OVER ({SERIES_WINDOW}) AS price_lag1,
    sell_price - price_lag1 AS price_change,
    price_change / nullif(price_lag1 + 1e-6, 0) AS price_change_pct,
    avg(sell_price) OVER ({SERIES_WINDOW} ROWS 27 PRECEDING) AS price_rolling_mean_28,
    if(cat_id IS NULL, NULL, sell_price / nullif(avg(sell_price) OVER (PARTITION BY cat_id, wm_yr_wk) + 1e-6, 0))
        AS price_vs_cat_mean"""

TARGET_ENCODED = ("store_id", "cat_id", "item_id")
ENCODING_COLUMNS = ", ".join(
    f"""if({name} IS NULL, NULL, (sum(sales) OVER (PARTITION BY {name}) + 20 * avg(sales) OVER ())
        / (count(sales) OVER (PARTITION BY {name}) + 20)) AS te_{name}"""
    for name in TARGET_ENCODED
)

TAIL_FOLDS = """
tail_folds AS (
    SELECT k::INT AS fold, (SELECT max(date) FROM demand_daily) - (112 - 28 * k)::INT AS cutoff
    FROM range(1, 4) AS numbers(k))"""


def spread_folds(table: str) -> str:
    """Build the ``folds`` CTE, with cutoffs evenly spaced over the dates in ``table``."""
    return f"""
dates AS (
    SELECT date, row_number() OVER (ORDER BY date) - 1 AS place, count(*) OVER () AS n
    FROM (SELECT DISTINCT date FROM {table})),
folds AS (
    SELECT fold, date AS cutoff FROM (SELECT *, unnest([1, 2, 3]) AS fold FROM dates)
    WHERE place = 364 + fold * greatest(1, (n - 28) // 3) AND place < n - 28)"""


def lag_columns(lags: tuple[int, ...] = (7, 14, 21, 28, 35, 42)) -> str:
    """Build select expressions for row-based lags of ``sales``."""
    return ", ".join(
        f"lag(sales, {lag}) OVER ({SERIES_WINDOW}) AS lag_{lag}" for lag in lags
    )


def rolling_columns(**aggregates: str) -> str:
    """Build rolling aggregates of ``sales`` over 7-, 28- and 90-row windows, each lagged by 28 rows."""
    return ", ".join(
        f"{agg_func}(sales) OVER ({SERIES_WINDOW} ROWS BETWEEN {27 + window_size} PRECEDING AND 28 PRECEDING)"
        f" AS rolling_{name}_{window_size}"
        for window_size in (7, 28, 90)
        for name, agg_func in aggregates.items()
    )


def band(point: str, half_width: str) -> str:
    """Build the ``lower`` (clipped at zero) and ``upper`` interval bounds. Both are null if the half-width is null."""
    return f"if({point} < {half_width}, 0, {point} - {half_width}) AS lower, {point} + {half_width} AS upper"


def weekday_forecast(train_table: str, target_table: str) -> str:
    """Build a subquery adding the weekday-mean ``forecast`` and the series' standard ``deviation`` to target rows."""
    return f"""(
    SELECT t.*, greatest(0, coalesce(w.mean, s.mean)) AS forecast, s.deviation
    FROM {target_table} AS t
    LEFT JOIN (SELECT id, avg(sales) AS mean, stddev_samp(sales) AS deviation FROM {train_table} GROUP BY id) AS s
        ON s.id = t.id
    LEFT JOIN (SELECT id, isodow(date) AS dow, avg(sales) AS mean FROM {train_table} GROUP BY ALL) AS w
        ON w.id = t.id AND w.dow = isodow(t.date))"""


FUTURE_DATES = """(
    SELECT id, last + unnest(range(1, 29))::INT AS date FROM (SELECT id, max(date) AS last FROM known GROUP BY id))"""
