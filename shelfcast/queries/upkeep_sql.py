"""DuckDB reference SQL for the ingestion, data quality and incremental refresh queries."""

from shelfcast.queries import shared_sql as sql

INGEST_MATRIX_UPLOADS = f"""
WITH {sql.UPLOAD_LINES}
SELECT f[1] AS id, nullif(f[2], '') AS item_id, nullif(f[3], '') AS dept_id, nullif(f[4], '') AS cat_id,
    nullif(f[5], '') AS store_id, nullif(f[6], '') AS state_id, d, date, try_cast(cell AS INT) AS sales, upload_id
FROM (SELECT upload_id, line_no, f[:6] AS f FROM checked WHERE reason IS NULL)
JOIN day_cells USING (upload_id, line_no) LEFT JOIN retail_calendar USING (d)
QUALIFY row_number() OVER (PARTITION BY f[1], d ORDER BY upload_id DESC, line_no DESC, place DESC) = 1"""

MERGE_PRICE_UPLOADS = f"""
WITH {sql.UPLOAD_LINES}, {sql.PRICES},
offers AS (
    SELECT f[1] AS store_id, f[2] AS item_id, try_cast(f[3] AS INT) AS wm_yr_wk,
        try_cast(f[4] AS DOUBLE) AS sell_price, upload_id, line_no
    FROM checked WHERE kind = 'prices' AND reason IS NULL
    UNION ALL BY NAME SELECT * FROM prices)
SELECT * EXCLUDE (line_no) FROM offers
QUALIFY row_number() OVER (
    PARTITION BY store_id, item_id, wm_yr_wk ORDER BY upload_id DESC NULLS LAST, line_no DESC) = 1"""

UPLOAD_QUARANTINE = f"""
WITH {sql.UPLOAD_LINES}
SELECT upload_id, line_no, kind, file_name, reason, line FROM checked WHERE reason IS NOT NULL"""

SOURCE_QUALITY_AUDIT = f"""
WITH {sql.PRICED},
stocked AS (SELECT store_id, item_id FROM daily UNION SELECT store_id, item_id FROM demand_wide)
SELECT 'daily_repeats' AS check_name, count(*) - (SELECT count(*) FROM daily) AS violations FROM demand_daily
UNION ALL SELECT 'price_repeats', count(*) - (SELECT count(*) FROM prices) FROM sell_prices
UNION ALL SELECT 'null_sales', count(*) FROM daily WHERE sales IS NULL
UNION ALL SELECT 'negative_sales', count(*) FROM daily WHERE sales < 0
UNION ALL SELECT 'no_category', count(*) FROM daily WHERE cat_id IS NULL
UNION ALL SELECT 'no_calendar_day', count(*) FROM priced WHERE d IS NULL
UNION ALL SELECT 'sold_without_price', count(*) FROM priced WHERE sales > 0 AND sell_price IS NULL
UNION ALL SELECT 'missing_days', coalesce(sum(missing), 0)::BIGINT
    FROM (SELECT max(date) - min(date) + 1 - count(*) AS missing FROM daily GROUP BY id)
UNION ALL SELECT 'bad_price', count(*) FROM prices WHERE sell_price IS NULL OR sell_price <= 0
UNION ALL SELECT 'orphan_price', count(*) FROM prices ANTI JOIN stocked USING (store_id, item_id)"""

SERIES_GAP_REPORT = f"""
WITH {sql.DAILY}
SELECT id, date + 1 AS gap_start, lead(date) OVER ({sql.SERIES_WINDOW}) - 1 AS gap_end, (gap_end - date)::INT AS gap_days
FROM known QUALIFY gap_days > 0"""

DENSE_DAILY_GRID = f"""
WITH {sql.DAILY},
spans AS (SELECT DISTINCT id, min(date) OVER () AS first, max(date) OVER () AS last FROM daily),
grid AS (SELECT id, first + unnest(range(last - first + 1))::INT AS date FROM spans)
SELECT id, date, coalesce(daily.sales, 0) AS sales, daily.sales IS NULL AS is_filled
FROM grid LEFT JOIN daily USING (id, date)"""

UPSERT_DEMAND_REPORTS = f"WITH {sql.MERGED} SELECT * FROM merged"

REFRESH_FEATURES_INCREMENTAL = f"""
WITH {sql.MERGED} SELECT id, date, sales, {sql.lag_columns()}, {sql.rolling_columns(mean="avg")} FROM merged"""

EXPORT_WIDE_MATRIX = f"""
WITH {sql.DAILY},
days AS (
    SELECT list(date) AS dates FROM retail_calendar
    WHERE date BETWEEN (SELECT min(date) FROM daily) AND (SELECT max(date) FROM daily)),
latest AS (SELECT * EXCLUDE (date, sales) FROM daily QUALIFY date = max(date) OVER (PARTITION BY id)),
cells AS (
    SELECT id, list(sales ORDER BY date) AS day_sales
    FROM (SELECT id, unnest((SELECT dates FROM days)) AS date FROM latest) LEFT JOIN daily USING (id, date)
    GROUP BY id)
SELECT {sql.IDENTIFIERS_FROM_CSV}, coalesce(day_sales, []) AS day_sales FROM latest LEFT JOIN cells USING (id)"""
