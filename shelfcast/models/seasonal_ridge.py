"""Per-series ridge regression with a linear trend and weekly and yearly seasonality.

The fit needs only additive sufficient statistics: the sums of feature cross-products, computed with one matrix
multiplication per series. Statistics are added for new days and subtracted for retracted days, so a stored
fit can be updated incrementally without reading unchanged days.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import array_sum
from shelfcast.functions.dates import day_bit, day_block
from shelfcast.functions.numeric import coalesce_non_negative, snap_to_zero
from shelfcast.models.base import Forecaster
from shelfcast.session import register_pickle_by_value

SUMS_SCHEMA = "id string, products array<double>, known_days map<int, bigint>"
_DAYS_PER_YEAR = 365.25


@dataclass(frozen=True)
class SeasonalRidge(Forecaster):
    """Minimizes squared error with L2 regularization of strength ``penalty``. The intercept is not penalized."""

    weekly_order: int = 3
    yearly_order: int = 10
    penalty: float = 1.0

    def _terms(self) -> list[Column]:
        """Build the features from ``date``: intercept, years since 1970 and Fourier terms."""
        day = F.unix_date("date")
        fourier_orders = {7: self.weekly_order, _DAYS_PER_YEAR: self.yearly_order}
        angles = (
            2 * math.pi * k * (day % period) / period
            for period in fourier_orders
            for k in range(1, fourier_orders[period] + 1)
        )
        return [
            F.lit(1.0),
            day / _DAYS_PER_YEAR,
            *(trig_fn(angle) for angle in angles for trig_fn in (F.sin, F.cos)),
        ]

    def _terms_of(self, days: np.ndarray) -> np.ndarray:
        """Build the same features as ``_terms`` in a NumPy design matrix, with one row per Unix epoch day."""
        fourier_orders = {7: self.weekly_order, _DAYS_PER_YEAR: self.yearly_order}
        angles = (
            2 * np.pi * k * (days % period) / period
            for period in fourier_orders
            for k in range(1, fourier_orders[period] + 1)
        )
        fourier_terms = (
            trig_fn(angle) for angle in angles for trig_fn in (np.sin, np.cos)
        )
        return np.column_stack(
            [np.ones(len(days)), days / _DAYS_PER_YEAR, *fourier_terms]
        )

    def sums(self, sales_df: DataFrame) -> DataFrame:
        """Compute sufficient statistics (``SUMS_SCHEMA``) from ``id``, ``date``, ``sales`` and ``sign``.

        ``sign`` is 1 to add a day and -1 to retract it. ``products`` holds each feature's cross-products with
        all features and with sales. ``known_days`` is a bitmap of the included days. Rows are collected into
        one array per series first, so per-day products are never shuffled.
        """

        def compute_cross_products(packed_series: pa.Array) -> pa.Array:
            epoch_days, sales, signs = (
                field.to_numpy() for field in packed_series.flatten().flatten()
            )
            unique_days, day_indices = np.unique(epoch_days, return_inverse=True)
            features = self._terms_of(unique_days)
            products = []
            for start, end in pairwise(
                [0, *packed_series.value_lengths().to_numpy().cumsum()]
            ):
                design_matrix = features[day_indices[start:end]]
                products.append(
                    (
                        (design_matrix.T * signs[start:end])
                        @ np.column_stack([design_matrix, sales[start:end]])
                    ).ravel()
                )
            return pa.array(products, pa.list_(pa.float64()))

        register_pickle_by_value()
        valid_df = sales_df.dropna(subset=["date", "sales"]).select(
            "id", "date", F.col("sales").cast("double"), "sign"
        )
        daily_records = F.collect_list(
            F.struct(F.unix_date("date").alias("day"), "sales", "sign")
        ).alias("days")
        bitmaps_df = valid_df.groupBy("id", day_block().alias("block")).agg(
            F.bit_xor(day_bit()).alias("bits")
        )
        known_days = F.map_from_entries(
            F.collect_list(F.struct("block", "bits"))
        ).alias("known_days")
        products = F.arrow_udf(compute_cross_products, "array<double>")("days").alias(
            "products"
        )
        products_df = valid_df.groupBy("id").agg(daily_records).select("id", products)
        return products_df.join(
            bitmaps_df.groupBy("id").agg(known_days).hint("merge"), "id"
        )

    @staticmethod
    def added(changes_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        """Add the stored statistics to those in ``changes_df``, returning only the changed series."""
        joined_df = changes_df.join(
            stored_df.selectExpr(
                "id", "products AS old_products", "known_days AS old_days"
            ),
            "id",
            "left",
        )
        products = F.zip_with("products", "old_products", lambda new, old: new + old)
        known_days = F.expr(
            "map_zip_with(known_days, old_days, (block, new, old) -> zeroifnull(new) ^ zeroifnull(old))"
        )
        known_days = F.map_filter(
            F.coalesce(known_days, "known_days"), lambda _, bits: bits != 0
        )
        return joined_df.select(
            "id",
            F.coalesce(products, "products").alias("products"),
            known_days.alias("known_days"),
        )

    def solved(self, sums_df: DataFrame) -> DataFrame:
        """Fit each series from its statistics, adding ``n_values``, ``last_date`` and ``coefficients``."""
        n_features = len(self._terms())
        penalty = self.penalty

        def solve_ridge(products: pa.Array) -> pa.Array:
            augmented_gram = (
                products.flatten().to_numpy().reshape(-1, n_features, n_features + 1)
            )
            means = augmented_gram[:, :1] / np.maximum(augmented_gram[:, :1, :1], 1)
            centered = (augmented_gram - augmented_gram[:, :, :1] * means)[:, 1:, 1:]
            slopes = np.linalg.solve(
                centered[..., :-1] + penalty * np.eye(n_features - 1),
                centered[..., -1:],
            )
            coefficients = np.concatenate(
                [means[..., -1:] - means[..., 1:-1] @ slopes, slopes], axis=1
            )
            return pa.ListArray.from_arrays(
                np.arange(0, coefficients.size + 1, n_features), coefficients.ravel()
            )

        register_pickle_by_value()
        latest_block = F.array_max(F.map_entries("known_days"))
        return sums_df.withColumns(
            {
                "n_values": F.get("products", 0).cast("long"),
                "last_date": F.date_from_unix_date(
                    64 * latest_block["key"]
                    + F.length(F.bin(latest_block["value"]))
                    - 1
                ),
                "coefficients": F.arrow_udf(solve_ridge, "array<double>")("products"),
            }
        )

    def prediction(self) -> Column:
        """Return the prediction for ``date`` from ``coefficients``, or 0 if they are null."""
        raw_prediction = array_sum(
            F.zip_with(
                "coefficients", F.array(*self._terms()), lambda coef, term: coef * term
            )
        )
        return snap_to_zero(coalesce_non_negative(raw_prediction), 1e-9).alias(
            "prediction"
        )

    def forecast(self, train: DataFrame, targets: DataFrame) -> DataFrame:
        models_df = self.solved(
            self.sums(train.select("id", "date", "sales", F.lit(1).alias("sign")))
        )
        joined_df = targets.join(
            models_df.select("id", "coefficients").hint("merge"), "id", "left"
        )
        return joined_df.select(*targets.columns, self.prediction())
