"""Ingestion, data quality checks and incremental table maintenance for sales and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.quality import check_sales_quality, check_price_quality
from shelfcast.operators.reports import DAY_KEY, PRECEDENCE, latest_reports
from shelfcast.operators.timeline import get_date_range, fill_missing_days, gaps
from shelfcast.plans import intake
from shelfcast.plans.loading import export_matrix
from shelfcast.plans.refresh import FeatureStore
from shelfcast.queries import job
from shelfcast.sources.schemas import HIERARCHY
from shelfcast.sources.scratch import new_scratch_path
from shelfcast.sources.tables import Tables
from shelfcast.sources.uploads import MATRIX, PRICES, validate_lines


def ingest_matrix_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Write uploaded sales matrices in long format, resolving conflicts in favour of the latest upload."""
    tables = Tables(spark, folder)
    return intake.ingest_matrices(
        tables.uploads(), tables.calendar(), new_scratch_path(spark, "uploads")
    )


def merge_price_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Write the price table, then upsert the valid lines from uploaded price files."""
    tables = Tables(spark, folder)
    output_path = new_scratch_path(spark, "prices")
    intake.store_prices(tables.prices(), output_path)
    return intake.merge_prices(tables.uploads(), output_path)


def upload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid upload lines with their location and rejection reason so stores can resubmit them."""
    lines_df = validate_lines(Tables(spark, folder).uploads(), MATRIX, PRICES)
    return intake.quarantine(lines_df, new_scratch_path(spark, "quarantine"))


def source_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations of ten data quality checks that catch otherwise silent errors in sales and prices."""
    tables = Tables(spark, folder)
    daily_df = tables.raw_daily()
    prices_df = tables.raw_prices()
    store_items_df = daily_df.select("store_id", "item_id").union(
        tables.matrix().select("store_id", "item_id")
    )
    return check_sales_quality(daily_df, tables.calendar(), prices_df).union(
        check_price_quality(prices_df, store_items_df)
    )


def series_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """List date ranges with missing or null sales. Row-based lags differ from calendar-day lags across these gaps."""
    return gaps(Tables(spark, folder).by_series(known_only=True))


def dense_daily_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-fill every series over the table's full date range and flag the imputed rows."""
    tables = Tables(spark, folder)
    return fill_missing_days(tables.by_series(), *get_date_range(tables.raw_daily()))


def upsert_demand_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily history, then upsert new days and corrections from store reports."""
    with job(spark, "history", None) as config:
        tables = Tables(spark, folder)
        sales_table = intake.sales_table(spark, config.output)
        intake.store_history(tables.daily(*HIERARCHY), sales_table)
        intake.merge_reports(tables.reports(), sales_table)
        return sales_table.read().drop("reported_at")


def refresh_features_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Write lag and rolling-mean features, then recompute only the rows affected by store reports."""
    with job(spark, "features", None) as config:
        tables = Tables(spark, folder)
        feature_store = FeatureStore(spark, config.output)
        feature_store.build(tables.by_series())
        feature_store.refresh(
            latest_reports(tables.reports().select(*DAY_KEY, *PRECEDENCE, "sales"))
        )
        return feature_store.table.read()


def export_wide_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily history as a wide CSV matrix, and return its rows with daily sales as an array column."""
    tables = Tables(spark, folder)
    return export_matrix(
        tables.raw_daily(), tables.calendar(), new_scratch_path(spark, "matrix")
    ).rows
