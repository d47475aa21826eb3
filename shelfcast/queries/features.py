"""Feature engineering queries over the daily sales history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.evaluation.folds import Fold, lag_leakage, spread_folds, with_folds
from shelfcast.operators.encoding import TARGET_ENCODED, LabelEncoder, TargetEncoder
from shelfcast.operators.features import (
    CALENDAR_FEATURES,
    PRICE_FEATURES,
    FeatureSet,
    add_calendar_features,
    add_price_features,
)
from shelfcast.operators.history import (
    STEP_LAGS,
    build_context_windows,
    build_lagged_examples,
    pack_history,
    build_sliding_windows,
)
from shelfcast.operators.joins import (
    join_calendar,
    build_priced_history,
    with_calendar_and_prices,
)
from shelfcast.operators.rolling import (
    LAGS,
    WINDOWS,
    add_lags,
    add_rolling,
    reach,
    standardize,
)
from shelfcast.operators.timeline import (
    append_future,
    collect_distinct_dates,
    get_holdout_cutoff,
    get_latest_rows,
)
from shelfcast.sources.packing import unpack_days
from shelfcast.sources.schemas import HIERARCHY
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import Tables, deduplicate_daily_sales, pack_daily_sales


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily sales with per-series lags of 7 to 42 rows, in steps of 7."""
    return add_lags(Tables(spark, folder).daily())


def rolling_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rolling sales mean, standard deviation and max over 7, 28 and 90 rows, shifted by the horizon."""
    return add_rolling(Tables(spark, folder).daily()).drop("sales")


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute date parts, their cyclical encodings, and event and SNAP benefit day flags."""
    tables = Tables(spark, folder)
    features_df = add_calendar_features(
        join_calendar(tables.daily("state_id"), tables.calendar())
    )
    return features_df.select("id", "date", *CALENDAR_FEATURES)


def price_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each day's price relative to the previous day, the last four weeks and its category that week."""
    tables = Tables(spark, folder)
    daily_df = tables.raw_daily().select("id", "store_id", "item_id", "cat_id", "date")
    features_df = add_price_features(
        build_priced_history(daily_df, tables.calendar(), tables.raw_prices())
    )
    return features_df.select("id", "date", "sell_price", *PRICE_FEATURES)


def _target_encoded(spark: SparkSession, folder: str, leave_one_out: bool) -> DataFrame:
    daily_df = materialize(Tables(spark, folder).daily(*TARGET_ENCODED))
    return (
        TargetEncoder.fit(daily_df)
        .transform(daily_df, leave_one_out)
        .drop("sales", *TARGET_ENCODED)
    )


def target_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Target-encode store, category and item using smoothed mean sales over the full history."""
    return _target_encoded(spark, folder, leave_one_out=False)


def target_encoding_leave_one_out(spark: SparkSession, folder: str) -> DataFrame:
    """Target-encode store, category and item, excluding each row's own sales to avoid target leakage."""
    return _target_encoded(spark, folder, leave_one_out=True)


def target_encoding_by_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Target-encode each fold's test rows using encodings fitted only on that fold's training rows."""
    tables = Tables(spark, folder)
    daily_df = tables.daily(*TARGET_ENCODED)
    folds = spread_folds(collect_distinct_dates(tables.raw_daily()))
    encoder = TargetEncoder.fit(with_folds(daily_df, folds, Fold.is_train), by=["fold"])
    test_df = deduplicate_daily_sales(
        with_folds(tables.raw_daily(), folds, Fold.is_test), "fold", *TARGET_ENCODED
    )
    return encoder.transform(
        test_df.select("fold", "id", "date", *TARGET_ENCODED)
    ).drop(*TARGET_ENCODED)


def label_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Label-encode the hierarchy columns, fitting on data before the four-week holdout. Unseen labels map to -1."""
    tables = Tables(spark, folder)
    cutoff = get_holdout_cutoff(tables.raw_daily())
    packed_df = materialize(pack_daily_sales(tables.raw_daily(), *HIERARCHY))
    # Fit and apply the encoder before unpacking, while days with the same labels are still a single row.
    encoder = LabelEncoder.fit(packed_df.filter(F.array_min("date") <= cutoff))
    encoded_df = unpack_days(encoder.transform(packed_df.drop("sales")), ["date"])
    return encoded_df.select(
        "id", "date", (F.col("date") <= cutoff).alias("is_train"), *encoder.outputs
    )


def future_scoring_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build features for each series' next 28 days, using only data available at forecast time."""
    tables = Tables(spark, folder)
    lags = FeatureSet().leak_free().lags
    extended_df = append_future(
        get_latest_rows(tables.daily("store_id", "item_id", "state_id"), reach(lags))
    )
    future_df = add_rolling(add_lags(extended_df, lags), stats=["mean"]).filter(
        F.col("step") > 0
    )
    features_df = add_calendar_features(
        with_calendar_and_prices(future_df, tables.calendar(), tables.prices())
    )
    sales_features = [
        *(f"lag_{lag}" for lag in lags),
        *(f"rolling_mean_{window}" for window in WINDOWS),
    ]
    return features_df.select(
        "id",
        "date",
        "step",
        *sales_features,
        "dayofweek",
        "has_event",
        "is_snap",
        "sell_price",
    )


def feature_leakage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the test rows, per fold and lag, whose lag feature leaks data from after the cutoff."""
    tables = Tables(spark, folder)
    return lag_leakage(
        tables.daily(), spread_folds(collect_distinct_dates(tables.raw_daily())), LAGS
    )


def series_standardization(spark: SparkSession, folder: str) -> DataFrame:
    """Convert sales to per-series z-scores, using statistics from before the four-week holdout."""
    tables = Tables(spark, folder)
    return standardize(tables.daily(), get_holdout_cutoff(tables.raw_daily()))


def sequence_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sequence model's training windows: 28 input values and the next 28 as targets."""
    return build_sliding_windows(pack_history(Tables(spark, folder).raw_daily()))


def context_tails(spark: SparkSession, folder: str) -> DataFrame:
    """Return each series' last 28 values as its context window, with its mean as a fallback if it has fewer."""
    return build_context_windows(pack_history(Tables(spark, folder).raw_daily()))


def lag_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the recursive models' training examples: a target value and four lag features."""
    return build_lagged_examples(
        pack_history(Tables(spark, folder).raw_daily()), STEP_LAGS
    )
