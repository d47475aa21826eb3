"""A next-value model that is pretrained on one set of series and forecasts others zero-shot.

A day's expected sales are the series' recent level times its weekday's seasonal index over the full
history. Each value is normalized by that expectation and quantized into a token, so learned patterns
transfer between series. The model is the distribution of the next token, conditioned on one token for
the magnitude of the expectation and one for the drift of the recent level from the long-run mean.

Tokens use logarithmic scales, so no value is clipped and sales of up to 2**31 need only a few hundred
tokens. Pretraining is a single count aggregation over the corpus, and the vocabulary bounds the model size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.models.per_series import Series, map_series
from shelfcast.models.sampling import SamplingForecaster
from shelfcast.operators.timeline import oldest_first
from shelfcast.sources.published import StoredTable

RECENT_VALUES = 28
# Added to the recent mean so that a series with no recent sales still has a nonzero scale.
LEVEL_FLOOR = 0.25
# Pseudocount, in units sold, that shrinks each weekday's seasonal index toward 1.
PRIOR_UNITS = 10.0
# Number of tokens per doubling of the expectation, per doubling of the next value, and across the full drift range.
SIZE_STEPS, NEXT_STEPS, DRIFT_STEPS = 2, 16, 12
TOKENS = ("size", "drift", "next")
# Number of observations at which a context has the same weight as its backoff distribution.
BACKOFF_COUNT = 20.0


def _compute_context_tokens(
    backend, recent_mean, overall_mean, weekday_total, weekday_count
):
    """Return expected sales and the ``size`` and ``drift`` tokens. ``backend`` is NumPy or Spark's functions module."""
    expected = (
        (recent_mean + LEVEL_FLOOR)
        * (weekday_total + PRIOR_UNITS)
        / (weekday_count * overall_mean + PRIOR_UNITS)
    )
    size = backend.rint(SIZE_STEPS * backend.log2(1 + expected / LEVEL_FLOOR))
    drift = backend.rint(
        DRIFT_STEPS
        * (overall_mean + LEVEL_FLOOR)
        / (overall_mean + recent_mean + 2 * LEVEL_FLOOR)
    )
    return expected, size, drift


def pretrain(corpus: DataFrame) -> DataFrame:
    """Count how often each ``next`` token follows each context. Expects one row per series and day."""
    demand = F.greatest("sales", F.lit(0)).cast("double")
    preceding_frame = Window.unboundedPreceding, -1
    history_window = oldest_first().rowsBetween(*preceding_frame)
    weekday_window = (
        Window.partitionBy("id", F.weekday("date"))
        .orderBy("date")
        .rowsBetween(*preceding_frame)
    )
    stats_df = corpus.dropna(subset=["date", "sales"]).select(
        demand.alias("demand"),
        F.count("*").over(history_window).alias("seen"),
        F.avg(demand)
        .over(oldest_first().rowsBetween(-RECENT_VALUES, -1))
        .alias("recent"),
        F.avg(demand).over(history_window).alias("mean"),
        F.zeroifnull(F.sum(demand).over(weekday_window)).alias("weekday_total"),
        F.count("*").over(weekday_window).alias("weekday_count"),
    )
    expected, *context = _compute_context_tokens(F, *map(F.col, stats_df.columns[2:]))
    next_token = F.rint(NEXT_STEPS * F.log2(1 + F.col("demand") / expected))
    tokens = (
        token.cast("int").alias(name)
        for name, token in zip(TOKENS, (*context, next_token))
    )
    return (
        stats_df.filter(F.col("seen") >= SamplingForecaster.min_values)
        .groupBy(*tokens)
        .count()
    )


@dataclass(frozen=True)
class PretrainedSampler(SamplingForecaster):
    """Samples daily forecast paths autoregressively from the token counts stored at ``path``."""

    path: str
    paths: int = 20
    seed: int = 42
    point: str = "mean"

    def draw(
        self, history: DataFrame, targets: DataFrame, by: Sequence[str]
    ) -> DataFrame:
        sample_batch = partial(
            self._sample, self._cumulative_chances(history.sparkSession)
        )
        samples_df = map_series(
            history, targets, by, sample_batch, self.min_values, batch_size=256
        )
        return samples_df.withColumnRenamed("outputs", "samples")

    def _cumulative_chances(self, spark: SparkSession) -> np.ndarray:
        """Return the next-token CDF, indexed by ``size``, ``drift`` and ``next``.

        A rare context backs off to the distribution over all drifts of its size, which in turn backs off to the
        next smaller size. With no observations at all, the prediction is the expected sales.
        """
        counts_table = StoredTable(spark, self.path).read().toArrow()
        tokens = [counts_table[name].to_numpy() for name in TOKENS]
        counts = np.zeros(
            [
                1 + token_ids.max(initial=minimum)
                for token_ids, minimum in zip(tokens, (0, DRIFT_STEPS, NEXT_STEPS))
            ]
        )
        counts[tuple(tokens)] = counts_table["count"].to_numpy()
        prior = np.eye(counts.shape[2])[NEXT_STEPS]
        probabilities = []
        for size_counts in counts:
            prior = (size_counts.sum(axis=0) + BACKOFF_COUNT * prior) / (
                size_counts.sum() + BACKOFF_COUNT
            )
            probabilities.append(
                (size_counts + BACKOFF_COUNT * prior)
                / (size_counts.sum(axis=1, keepdims=True) + BACKOFF_COUNT)
            )
        return np.cumsum(probabilities, axis=-1)

    def _sample(self, cdf: np.ndarray, batch: list[Series]) -> Sequence[np.ndarray]:
        """Sample paths on arrays with trailing (series, path) axes. Size tokens are capped at the corpus maximum."""
        horizon = max(series.steps.max() for series in batch)
        series_indices = np.arange(len(batch))
        values = np.full((RECENT_VALUES + horizon, len(batch), self.paths), np.nan)
        totals, counts = np.zeros((2, 7, len(batch), self.paths))
        uniform_draws = np.empty((horizon, len(batch), self.paths, 1))
        weekdays = np.empty((horizon, len(batch)), int)
        steps = np.arange(1, horizon + 1)
        for i, series in enumerate(batch):
            demand = series.values.clip(0)
            values[max(RECENT_VALUES - len(demand), 0) : RECENT_VALUES, i] = demand[
                -RECENT_VALUES:, None
            ]
            totals[:, i] = np.bincount(series.days % 7, demand, 7)[:, None]
            counts[:, i] = np.bincount(series.days % 7, minlength=7)[:, None]
            uniform_draws[:, i] = np.random.default_rng(
                [self.seed, abs(series.id_hash)]
            ).random((horizon, self.paths, 1))
            # Infer the date of a step without a target by counting back from the next target, one day per step.
            next_target = np.searchsorted(series.steps, steps).clip(
                max=len(series.steps) - 1
            )
            weekdays[:, i] = (
                (series.target_days - series.steps)[next_target] + steps
            ) % 7
        for day, (weekday, draw) in enumerate(
            zip(weekdays, uniform_draws), start=RECENT_VALUES
        ):
            recent_mean = np.nanmean(values[day - RECENT_VALUES : day], axis=0)
            overall_mean = totals.sum(axis=0) / counts.sum(axis=0)
            expected, size, drift = _compute_context_tokens(
                np,
                recent_mean,
                overall_mean,
                totals[weekday, series_indices],
                counts[weekday, series_indices],
            )
            context = size.clip(max=len(cdf) - 1).astype(int), drift.astype(int)
            token = (cdf[context] < draw).sum(axis=-1)
            values[day] = np.rint((2 ** (token / NEXT_STEPS) - 1) * expected)
            totals[weekday, series_indices] += values[day]
            counts[weekday, series_indices] += 1
        return [
            values[RECENT_VALUES - 1 + series.steps, i]
            for i, series in enumerate(batch)
        ]
