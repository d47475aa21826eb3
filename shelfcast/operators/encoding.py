"""Label and target encoders for the hierarchy columns.

Each encoder is backed by a lookup table with one row per ``column`` and ``value``. The table is fitted in
a single pass over all columns and stays distributed, since it has a row for every item in the retail chain.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.broadcasts import broadcast_if_small, estimate_size_bytes
from shelfcast.operators.ranking import with_rank
from shelfcast.sources.schemas import HIERARCHY
from shelfcast.sources.scratch import checkpoint

TARGET_ENCODED = ("store_id", "cat_id", "item_id")
SMOOTHING = 20.0
NULL_LABEL = "nan"
UNSEEN_CODE = -1


def compute_encoding_stats(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count and sum of sales per ``column`` and ``value``, for fitting encoders.

    The encoded columns are constant within a series, so daily rows are pre-aggregated before unpivoting.
    """
    grouped = df.groupBy(*by, *(name for name in columns if name not in by))
    totals_df = grouped.agg(
        F.count("sales").alias("_count"), F.sum("sales").alias("_sum")
    )
    unpivoted_df = totals_df.unpivot(
        [*by, "_count", "_sum"], list(columns), "column", "value"
    )
    return unpivoted_df.groupBy(*by, "column", "value").agg(
        *(F.sum(name).alias(name) for name in ("_count", "_sum"))
    )


@dataclass(frozen=True)
class _Encoder:
    table: DataFrame
    columns: Sequence[str]

    @cached_property
    def _lookups(self) -> list[DataFrame]:
        """Return one lookup table per column, each sized separately for broadcast because cardinalities differ."""
        sizes = dict(
            self.table.groupBy("column").agg(estimate_size_bytes(self.table)).collect()
        )
        lookups = {
            name: self.table.filter(F.col("column") == name).drop("column")
            for name in self.columns
        }
        return [
            broadcast_if_small(lookup_df, sizes.get(name, 0))
            for name, lookup_df in lookups.items()
        ]


@dataclass(frozen=True)
class TargetEncoder(_Encoder):
    """Encodes a value as its mean sales, shrunk towards the global mean with a prior weight of ``smoothing`` rows."""

    smoothing: float = SMOOTHING
    by: Sequence[str] = ()

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        columns: Sequence[str] = TARGET_ENCODED,
        smoothing: float = SMOOTHING,
        by: Sequence[str] = (),
    ) -> TargetEncoder:
        """Fit on non-null sales, separately for each combination of the ``by`` columns."""
        return cls.from_totals(
            checkpoint(compute_encoding_stats(train, columns, by)),
            columns,
            smoothing,
            by,
        )

    @classmethod
    def from_totals(
        cls,
        stats_df: DataFrame,
        columns: Sequence[str],
        smoothing: float = SMOOTHING,
        by: Sequence[str] = (),
    ) -> TargetEncoder:
        """Fit from the output of ``compute_encoding_stats`` for ``columns`` or a superset of them."""
        observed_df = stats_df.filter(
            F.col("column").isin(*columns) & (F.col("_count") > 0)
        )
        global_means_df = observed_df.groupBy(*by, "column").agg(
            (F.sum("_sum") / F.sum("_count")).alias("_overall")
        )
        return cls(
            checkpoint(observed_df.join(global_means_df, [*by, "column"], "left")),
            columns,
            smoothing,
            by,
        )

    @property
    def outputs(self) -> list[str]:
        return [f"te_{name}" for name in self.columns]

    def transform(self, df: DataFrame, leave_one_out: bool = False) -> DataFrame:
        """Add ``te_<column>``, which is null for null values and for values without training sales.

        With ``leave_one_out``, ``df`` must be the training data. Each row's sales are excluded from
        its group's statistics, and a value with no other observations falls back to the global mean.
        """
        count = F.col("_count")
        total = F.col("_sum")
        global_mean = F.col("_overall")
        if leave_one_out:
            if self.by:
                raise ValueError(
                    "Leave-one-out encoding needs an encoder fitted on all rows at once."
                )
            count = F.zeroifnull(count) - F.col("sales").isNotNull().cast("int")
            total = F.zeroifnull(total) - F.zeroifnull("sales")
            global_mean = F.lit(self.table.agg(F.max("_overall")).first()[0]).cast(
                "double"
            )
        encoding = F.try_divide(
            total + self.smoothing * global_mean, count + self.smoothing
        )
        for name, lookup_df, output_col in zip(
            self.columns, self._lookups, self.outputs
        ):
            joined_df = df.join(
                lookup_df.withColumnRenamed("value", name), [*self.by, name], "left"
            )
            df = joined_df.select(
                *df.columns, F.when(F.col(name).isNotNull(), encoding).alias(output_col)
            )
        return df


def _label(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(NULL_LABEL))


@dataclass(frozen=True)
class LabelEncoder(_Encoder):
    """Encodes a value as its zero-based index among the sorted distinct training values of its column."""

    @classmethod
    def fit(cls, train: DataFrame, columns: Sequence[str] = HIERARCHY) -> LabelEncoder:
        """Assign a code to each distinct value. Duplicate rows do not affect the result."""
        return cls.from_totals(
            train.unpivot([], list(columns), "column", "value"), columns
        )

    @classmethod
    def from_totals(cls, stats_df: DataFrame, columns: Sequence[str]) -> LabelEncoder:
        """Fit from the output of ``compute_encoding_stats`` for ``columns``."""
        labels_df = stats_df.select("column", _label("value").alias("value")).distinct()
        ranked_df = with_rank(labels_df, ["column"], "value")
        return cls(
            checkpoint(
                ranked_df.select(
                    "column", "value", F.col("before").cast("int").alias("_code")
                )
            ),
            columns,
        )

    @property
    def outputs(self) -> list[str]:
        return [f"{name.removesuffix('_id')}_code" for name in self.columns]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add each column's label code, using -1 for values not seen in training."""
        code = F.coalesce("_code", F.lit(UNSEEN_CODE))
        for name, lookup_df, output_col in zip(
            self.columns, self._lookups, self.outputs
        ):
            labelled_df = df.withColumn("_label", _label(name))
            joined_df = labelled_df.join(
                lookup_df.withColumnRenamed("value", "_label"), "_label", "left"
            )
            df = joined_df.select(*df.columns, code.alias(output_col))
        return df
