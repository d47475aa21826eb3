"""DuckDB reference SQL for the feature queries."""

from shelfcast.queries import shared_sql as sql

LAG_FEATURES = (
    f"WITH {sql.DAILY} SELECT id, date, sales, {sql.lag_columns()} FROM daily"
)

ROLLING_FEATURES = f"""
WITH {sql.DAILY} SELECT id, date, {sql.rolling_columns(mean="avg", std="stddev_samp", max="max")} FROM daily"""

CALENDAR_FEATURES = f"""
WITH {sql.DAILY} SELECT id, date, {sql.CALENDAR_COLUMNS} FROM daily LEFT JOIN retail_calendar USING (date)"""

PRICE_FEATURES = (
    f"WITH {sql.PRICED} SELECT id, date, sell_price, {sql.PRICE_COLUMNS} FROM priced"
)

TARGET_ENCODING = f"WITH {sql.DAILY} SELECT id, date, {sql.ENCODING_COLUMNS} FROM daily"

_LEAVE_ONE_OUT_ENCODINGS = ", ".join(
    f"""if({name} IS NULL, NULL,
        (coalesce(sum(sales) OVER (PARTITION BY {name}), 0) - coalesce(sales, 0) + 20 * avg(sales) OVER ())
        / (count(sales) OVER (PARTITION BY {name}) - (sales IS NOT NULL)::INT + 20)) AS te_{name}"""
    for name in sql.TARGET_ENCODED
)
TARGET_ENCODING_LEAVE_ONE_OUT = (
    f"WITH {sql.DAILY} SELECT id, date, {_LEAVE_ONE_OUT_ENCODINGS} FROM daily"
)

_FOLD_ENCODINGS = ", ".join(
    f"""if({name} IS NULL, NULL,
        (sum(seen) OVER (PARTITION BY fold, {name}) + 20 * avg(seen) OVER (PARTITION BY fold))
        / (count(seen) OVER (PARTITION BY fold, {name}) + 20)) AS te_{name}"""
    for name in sql.TARGET_ENCODED
)
TARGET_ENCODING_BY_FOLD = f"""
WITH {sql.DAILY}, {sql.spread_folds("daily")}
SELECT fold, id, date, {_FOLD_ENCODINGS}
FROM (SELECT *, if(date <= cutoff, sales, NULL) AS seen FROM daily JOIN folds ON date <= cutoff + 28)
QUALIFY date > cutoff"""

_LABEL_ENCODED = ("item", "dept", "cat", "store", "state")
_CODE_JOINS = " ".join(
    f"""LEFT JOIN (
        SELECT label, row_number() OVER (ORDER BY label) - 1 AS code
        FROM (SELECT DISTINCT coalesce({name}_id, 'nan') AS label FROM marked WHERE is_train)
    ) AS {name}_codes ON {name}_codes.label = coalesce({name}_id, 'nan')"""
    for name in _LABEL_ENCODED
)
_CODES = ", ".join(
    f"coalesce({name}_codes.code, -1)::INT AS {name}_code" for name in _LABEL_ENCODED
)
LABEL_ENCODING = f"""
WITH {sql.DAILY}, marked AS (SELECT *, date <= max(date) OVER () - 28 AS is_train FROM daily)
SELECT id, date, is_train, {_CODES} FROM marked {_CODE_JOINS}"""

FUTURE_SCORING_FEATURES = f"""
WITH {sql.DAILY}, {sql.PRICES},
latest AS (SELECT * FROM daily QUALIFY date = max(date) OVER (PARTITION BY id)),
extended AS (
    SELECT * REPLACE (date + step AS date, NULL::INT AS sales)
    FROM (SELECT *, unnest(range(1, 29))::INT AS step FROM latest)
    UNION ALL BY NAME SELECT * FROM daily),
future AS (
    SELECT *, {sql.lag_columns((28, 35, 42))}, {sql.rolling_columns(mean="avg")} FROM extended QUALIFY step > 0)
SELECT id, date, step, COLUMNS('^(lag|rolling)_'), (isodow(date) - 1)::INT AS dayofweek, {sql.HAS_EVENT},
    coalesce({sql.BENEFIT_FLAG}, 0) AS is_snap, sell_price
FROM future LEFT JOIN retail_calendar USING (date) LEFT JOIN prices USING (store_id, item_id, wm_yr_wk)"""

FEATURE_LEAKAGE_AUDIT = f"""
WITH {sql.DAILY}, {sql.spread_folds("daily")},
numbered AS (SELECT id, date, row_number() OVER ({sql.SERIES_WINDOW}) AS place FROM daily)
SELECT fold, lag_rows, cutoff, count(test.id) AS test_rows,
    count(*) FILTER (source.date > cutoff) AS leaking_rows, leaking_rows / nullif(test_rows, 0) AS leak_share
FROM (SELECT *, unnest([7, 14, 21, 28, 35, 42]) AS lag_rows FROM folds)
LEFT JOIN numbered AS test ON test.date > cutoff AND test.date <= cutoff + 28
LEFT JOIN numbered AS source ON source.id = test.id AND source.place = test.place - lag_rows
GROUP BY fold, lag_rows, cutoff"""

SERIES_STANDARDIZATION = f"""
WITH {sql.DAILY},
fitted AS (
    SELECT id, avg(sales) AS mean, stddev_pop(sales) + 1e-8 AS deviation
    FROM known WHERE date <= (SELECT max(date) - 28 FROM daily) GROUP BY id)
SELECT id, date, sales, coalesce(mean, 0) AS center, coalesce(deviation, 1) AS scale, (sales - center) / scale AS z
FROM daily LEFT JOIN fitted USING (id)"""

SEQUENCE_WINDOWS = f"""
WITH {sql.DAILY}
SELECT id, date AS end_date, list(sales) OVER ({sql.SERIES_WINDOW} ROWS 27 PRECEDING) AS x,
    list(sales) OVER ({sql.SERIES_WINDOW} ROWS BETWEEN 1 FOLLOWING AND 28 FOLLOWING) AS y,
    avg(sales) OVER (PARTITION BY id) AS center, stddev_pop(sales) OVER (PARTITION BY id) + 1e-8 AS scale
FROM known QUALIFY len(x) = 28 AND len(y) = 28"""

CONTEXT_TAILS = f"""
WITH {sql.DAILY}
SELECT id, count(sales) AS n_values, max(date) FILTER (sales IS NOT NULL) AS last_date,
    if(n_values >= 28, (list(sales ORDER BY date) FILTER (sales IS NOT NULL))[-28:], NULL) AS context,
    coalesce(avg(sales), 0) AS fallback
FROM daily GROUP BY id"""

LAG_MATRIX = f"""
WITH {sql.DAILY} SELECT id, date, sales, {sql.lag_columns((1, 7, 14, 28))} FROM known QUALIFY lag_28 IS NOT NULL"""
