"""Schemas of the source tables."""

# A series is one item in one store, identified by `id`. The other columns are its product and location hierarchies.
IDENTIFIERS = ("id", "item_id", "dept_id", "cat_id", "store_id", "state_id")
HIERARCHY = IDENTIFIERS[1:]

# Each sales matrix column with this prefix holds one day's unit sales.
DAY_COLUMN_PREFIX = "d_"

IDENTIFIER_FIELDS = ", ".join(f"{name} string" for name in IDENTIFIERS)

DAILY_SCHEMA = f"{IDENTIFIER_FIELDS}, date date, sales int"
REPORTS_SCHEMA = f"{DAILY_SCHEMA}, report_id bigint, reported_at timestamp_ntz"
CALENDAR_SCHEMA = (
    "d string, date date, wm_yr_wk int, wday int, month int, year int, "
    "event_name_1 string, event_type_1 string, snap_ca int, snap_tx int, snap_wi int"
)
PRICES_SCHEMA = "store_id string, item_id string, wm_yr_wk int, sell_price double"
PRICE_KEY = ["store_id", "item_id", "wm_yr_wk"]
FORECAST_LOG_SCHEMA = (
    "id string, date date, prediction double, model string, fold int, cutoff date"
)
SAMPLE_PATHS_SCHEMA = "id string, cutoff date, sample_no int, units array<double>"
UPLOADS_SCHEMA = "upload_id bigint, kind string, file_name string, body string"
