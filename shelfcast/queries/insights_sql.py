"""DuckDB reference SQL for the descriptive queries."""

from shelfcast.queries import shared_sql as sql

CATALOG_COUNTS = """
SELECT ['store_cat', 'store', 'cat', 'all'][1 + grouping(store_id, cat_id)] AS level, store_id, cat_id,
    count(DISTINCT id) AS n_series, count(DISTINCT item_id) AS n_items, count(DISTINCT date) AS n_days,
    min(id) AS first_series
FROM demand_daily GROUP BY CUBE (store_id, cat_id) HAVING count(*) > 0"""

RECENT_HISTORY_SMOOTHED = f"""
WITH {sql.DAILY}
SELECT id, date, store_id, cat_id, sales, avg(sales) OVER ({sql.SERIES_WINDOW} ROWS 27 PRECEDING) AS rolling_mean_28
FROM known QUALIFY row_number() OVER (PARTITION BY id ORDER BY date DESC) <= 120"""

SALES_HISTOGRAM = f"""
WITH {sql.DAILY},
ranges AS (SELECT id, min(sales)::BIGINT AS lo, (max(sales) - lo + 35) // 35 AS width FROM known GROUP BY id)
SELECT id, bin, lo + bin * width AS bin_low, lo + (bin + 1) * width - 1 AS bin_high, count(*) AS n_days
FROM (SELECT *, ((sales - lo) // width)::INT AS bin FROM known JOIN ranges USING (id)) GROUP BY ALL"""

ZERO_SALES_SHARE = f"""
WITH {sql.DAILY}
SELECT id, count(sales) AS n_days, count(*) FILTER (sales = 0) AS zero_days,
    100 * zero_days / nullif(n_days, 0) AS zero_pct
FROM daily GROUP BY id"""

WEEKDAY_PROFILE = f"""
WITH {sql.DAILY},
week AS (SELECT id, unnest(range(7))::INT AS dayofweek FROM (SELECT DISTINCT id FROM daily))
SELECT week.id, dayofweek, dayname(DATE '2024-01-01' + dayofweek) AS day_name, count(sales) AS n_days,
    avg(sales) AS mean_sales
FROM week LEFT JOIN known ON known.id = week.id AND isodow(date) - 1 = dayofweek GROUP BY ALL"""

MONTHLY_VOLUME = f"""
WITH {sql.DAILY},
spans AS (SELECT id, min(date) AS first, max(date) AS last FROM known GROUP BY id),
days AS (SELECT id, first + unnest(range(last - first + 1))::INT AS date FROM spans)
SELECT id, last_day(date) AS month_end, coalesce(sum(sales), 0)::BIGINT AS units, count(sales) AS n_days
FROM days LEFT JOIN known USING (id, date) GROUP BY ALL"""

WEEKLY_REVENUE = f"""
WITH {sql.DAILY}, {sql.PRICES},
weeks AS (
    SELECT store_id, item_id, (year(date) * 100 + weekofyear(date))::INT AS wm_yr_wk, count(*) AS n_values,
        sum(sales)::BIGINT AS units
    FROM known GROUP BY ALL)
SELECT store_id, item_id, wm_yr_wk, item_id || '_' || store_id AS series_key,
    split_part(store_id, '_', 1) AS store_prefix, n_values, units, sell_price, units * sell_price AS revenue
FROM weeks LEFT JOIN prices USING (store_id, item_id, wm_yr_wk)"""

EVENT_LIFT = f"""
WITH {sql.DAILY},
days AS (
    SELECT nullif(event_name_1, '') AS event_name, cat_id, sales,
        avg(sales) FILTER (coalesce(event_name_1, '') = '') OVER (PARTITION BY id, isodow(date)) AS baseline
    FROM known JOIN retail_calendar USING (date))
SELECT event_name, cat_id, count(*) AS n_rows, sum(sales)::BIGINT AS units, sum(baseline) AS baseline_units,
    if(baseline_units > 1e-9, units / baseline_units, NULL) AS lift
FROM days WHERE event_name IS NOT NULL AND baseline IS NOT NULL GROUP BY event_name, cat_id"""

BENEFIT_DAY_LIFT = f"""
WITH {sql.DAILY}
SELECT state_id, cat_id, count(*) FILTER (flag = 1) AS snap_rows, count(*) FILTER (flag <> 1) AS other_rows,
    avg(sales) FILTER (flag = 1) AS snap_mean, avg(sales) FILTER (flag <> 1) AS other_mean,
    if(other_mean > 0, snap_mean / other_mean, NULL) AS lift
FROM (SELECT *, {sql.BENEFIT_FLAG} AS flag FROM known JOIN retail_calendar USING (date))
WHERE flag IS NOT NULL GROUP BY state_id, cat_id"""

PRICE_ELASTICITY = f"""
WITH {sql.PRICED},
points AS (
    SELECT store_id, item_id, wm_yr_wk, sell_price, ln(sell_price) AS x, ln(1 + greatest(0, avg(sales))) AS y
    FROM priced WHERE sales IS NOT NULL AND sell_price > 0 GROUP BY store_id, item_id, wm_yr_wk, sell_price),
centered AS (
    SELECT store_id, item_id, x - avg(x) OVER shelf AS dx, y - avg(y) OVER shelf AS dy,
        sell_price > min(sell_price) OVER shelf AS varies
    FROM points WINDOW shelf AS (PARTITION BY store_id, item_id))
SELECT item_id, count(DISTINCT store_id) AS n_stores, count(*) AS n_points,
    if(bool_or(varies), sum(dx * dy) / sum(dx * dx), NULL) AS elasticity
FROM centered GROUP BY item_id"""
