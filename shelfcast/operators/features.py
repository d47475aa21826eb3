"""Calendar and price features, and the full feature set used to train the global model."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import (
    benefit_flag,
    cyclical_encoding,
    date_parts,
    event_name,
)
from shelfcast.operators.encoding import TARGET_ENCODED, TargetEncoder
from shelfcast.operators.joins import materialize_lookup
from shelfcast.operators.rolling import (
    LAGS,
    STATS,
    WINDOWS,
    add_lags,
    add_rolling,
    reach,
)
from shelfcast.operators.timeline import HORIZON, get_latest_rows, oldest_first

CALENDAR_FEATURES = (
    "dayofweek",
    "dayofmonth",
    "dayofyear",
    "weekofyear",
    "is_weekend",
    "is_month_start",
    "is_month_end",
    "dow_sin",
    "dow_cos",
    "month_sin",
    "month_cos",
    "has_event",
    "is_snap",
)
PRICE_FEATURES = (
    "price_lag1",
    "price_change",
    "price_change_pct",
    "price_rolling_mean_28",
    "price_vs_cat_mean",
)

# Epsilon added to price denominators, since zero is a valid price.
PRICE_FLOOR = 1e-6
PRICE_WINDOW = 28


def add_calendar_features(df: DataFrame) -> DataFrame:
    """Add calendar features to a DataFrame already joined to the calendar."""
    return df.withColumns(
        {
            **date_parts(),
            **cyclical_encoding("dow", F.weekday("date"), 7),
            **cyclical_encoding("month", F.col("month"), 12),
            "has_event": event_name().isNotNull().cast("int"),
            "is_snap": benefit_flag(df.columns),
        }
    )


def add_category_price(df: DataFrame, priced_df: DataFrame) -> DataFrame:
    """Add ``category_price``, the mean price in ``priced_df`` for the same category and week.

    One group can hold a large share of all rows, so this uses an aggregation and a join
    instead of a window function.
    """
    group_cols = ["cat_id", "wm_yr_wk"]
    means_df = materialize_lookup(
        priced_df.groupBy(*group_cols).agg(F.avg("sell_price").alias("category_price"))
    )
    return df.join(means_df, group_cols, "left").select(*df.columns, "category_price")


def add_price_features(df: DataFrame) -> DataFrame:
    """Add features comparing ``sell_price`` with the series' recent prices and the weekly category mean."""
    if "category_price" not in df.columns:
        df = add_category_price(df, df)
    price = F.col("sell_price")
    prev_price = F.lag("sell_price").over(oldest_first())
    return df.withColumns(
        {
            "price_lag1": prev_price,
            "price_change": price - prev_price,
            "price_change_pct": F.try_divide(
                price - prev_price, prev_price + PRICE_FLOOR
            ),
            "price_rolling_mean_28": F.avg(price).over(
                oldest_first().rowsBetween(1 - PRICE_WINDOW, 0)
            ),
            "price_vs_cat_mean": F.try_divide(
                price, F.col("category_price") + PRICE_FLOOR
            ),
        }
    ).drop("category_price")


@dataclass(frozen=True)
class FeatureSet:
    """Configuration of the features to build."""

    lags: tuple[int, ...] = LAGS
    windows: tuple[int, ...] = WINDOWS
    calendar: bool = True
    prices: bool = True
    target_encoding: bool = True

    def __post_init__(self):
        if not self.lags or min([*self.lags, *self.windows]) < 1:
            raise ValueError(
                "Features need at least one lag, and lags and windows must be positive."
            )

    def names(self, input_cols: Collection[str]) -> list[str]:
        """Return the feature names for the given input columns. Price features require ``sell_price``."""
        return [
            *(f"lag_{lag}" for lag in self.lags),
            *(f"rolling_{stat}_{window}" for window in self.windows for stat in STATS),
            *(CALENDAR_FEATURES if self.calendar else ()),
            *(PRICE_FEATURES if self.prices and "sell_price" in input_cols else ()),
            *(f"te_{name}" for name in TARGET_ENCODED if self.target_encoding),
        ]

    def add_to(
        self, df: DataFrame, horizon: int = HORIZON, only: Column | None = None
    ) -> DataFrame:
        """Add the features to a long-format DataFrame. Rolling windows end ``horizon`` rows before the current row.

        ``only`` is a predicate selecting trailing rows of each series. If given, only those rows are
        returned, and the history is limited to the lookback that their windows need.

        Target encodings are fitted on all input rows, and lags shorter than the horizon use sales
        that are unavailable at forecast time. ``leak_free`` returns a feature set without either.
        """
        feature_cols = self.names(df.columns)
        df = base_df = df.drop(*feature_cols)
        use_prices = self.prices and "sell_price" in df.columns
        # Join first, so that any shuffle happens while the rows are still narrow and unsorted.
        if self.target_encoding:
            df = TargetEncoder.fit(df).transform(df)
        if use_prices:
            df = add_category_price(df, base_df)
        if only is not None:
            # Finding the latest rows sorts the full history, so select only the columns the windows need.
            history_df = base_df.filter(~only).select(
                "id", "date", "sales", *["sell_price"] * use_prices
            )
            tail_df = get_latest_rows(
                history_df, max(PRICE_WINDOW, reach(self.lags, self.windows, horizon))
            ).drop("age")
            df = (
                df.filter(only)
                .withColumn("_wanted", F.lit(True))
                .unionByName(tail_df, allowMissingColumns=True)
            )
        df = add_lags(df, self.lags)
        df = add_rolling(
            add_price_features(df) if use_prices else df, self.windows, horizon
        )
        if only is not None:
            df = df.filter("_wanted")
        return (add_calendar_features(df) if self.calendar else df).select(
            *base_df.columns, *feature_cols
        )

    def leaking(self, horizon: int = HORIZON) -> tuple[str, ...]:
        """Return the names of features that leak future sales when forecasting ``horizon`` days ahead."""
        return (
            *(f"lag_{lag}" for lag in self.lags if lag < horizon),
            *(f"te_{name}" for name in TARGET_ENCODED),
        )

    def leak_free(self, horizon: int = HORIZON) -> FeatureSet:
        """Return a feature set limited to values that are known ``horizon`` days ahead."""
        lags = tuple(lag for lag in self.lags if lag >= horizon) or (horizon,)
        return FeatureSet(
            lags, self.windows, self.calendar, self.prices, target_encoding=False
        )
