"""A global one-step-ahead boosted model, applied recursively within the JVM."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import array_mean, constant_array
from shelfcast.functions.numeric import coalesce_non_negative
from shelfcast.models.base import Forecaster
from shelfcast.models.trees import (
    Splits,
    Tree,
    compute_bin_edges,
    grow_trees,
    leaf_nodes,
)
from shelfcast.operators.history import (
    MIN_EXAMPLES,
    STEP_LAGS,
    n_values,
    pack_history,
    build_sliding_windows,
)
from shelfcast.operators.timeline import HORIZON
from shelfcast.session import task_count
from shelfcast.sources.scratch import Workspace, materialize

_STEPS_PER_CHECKPOINT = 7
_NODES_SCHEMA = (
    "array<struct<input: int, threshold: double, right: int, value: double>>"
)


@dataclass(frozen=True)
class PooledTrees:
    """An additive ensemble of ``trees``, each with at most ``depth`` levels."""

    trees: list[Tree]
    depth: int

    def predict(self, features: ArrayLike) -> float:
        """Return the prediction for a single example."""
        return float(
            sum(
                tree.values[tree.leaves_of(np.array([list(features)]))[0]]
                for tree in self.trees
            )
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column computed from each row's ``features`` array."""

        def get_leaf_value(nodes: Column) -> Column:
            def get_child_index(index: Column, _: Column) -> Column:
                goes_left = (
                    F.get("features", nodes[index]["input"])
                    <= nodes[index]["threshold"]
                )
                return F.when(goes_left, index + 1).otherwise(nodes[index]["right"])

            return nodes[
                F.aggregate(
                    F.array_repeat(F.lit(0), self.depth), F.lit(0), get_child_index
                )
            ]["value"]

        field_names = "input", "threshold", "right", "value"
        tree_nodes = [
            [
                dict(zip(field_names, node))
                for node in zip(*(field.tolist() for field in tree))
            ]
            for tree in self.trees
        ]
        prediction = F.aggregate(
            constant_array(tree_nodes, _NODES_SCHEMA),
            F.lit(0.0),
            lambda acc, nodes: acc + get_leaf_value(nodes),
        )
        return df.withColumn("prediction", prediction)


@dataclass(frozen=True)
class RecursivePooled(Forecaster):
    """Boosted trees with squared error on the ``lags`` of all series. Steps past ``horizon`` repeat the last forecast.

    Values are scaled by the mean of the preceding ``max(lags)`` values, so short or low-volume series benefit from
    patterns in the others. Trees cannot distinguish examples whose features fall in the same ``bins``, so these are
    pre-aggregated, in tasks of at least ``task_rows`` rows. Trees train on the aggregated rows, whose count is
    bounded by the number of bin combinations.
    """

    lags: tuple[int, ...] = STEP_LAGS
    horizon: int = HORIZON
    trees: int = 10
    learning_rate: float = 0.3
    depth: int = 5
    min_leaf_rows: int = 50
    task_rows: int = 100_000
    seed: int = 42
    bins: int = 32

    reads_history = True

    def _with_inputs(self, windows: DataFrame) -> DataFrame:
        """Add ``unit`` (the scale) and ``features`` columns, given an array ``x`` that ends with the latest values."""
        lag_exprs = {
            lag: f"double(element_at(x, -{lag}))"
            for lag in range(1, max(self.lags) + 1)
        }
        scale = F.expr(
            f"greatest(({' + '.join(lag_exprs.values())}) / {len(lag_exprs)}, 0) + 1"
        )
        features = F.array(
            *(F.expr(f"{lag_exprs[lag]} / unit") for lag in self.lags), "unit"
        )
        return windows.withColumn("unit", scale).withColumn("features", features)

    def fit(self, history: DataFrame) -> PooledTrees | None:
        """Train on every value that has a complete set of lags. Return ``None`` if there are no such values."""
        num_examples = history.agg(
            F.sum(F.greatest(n_values() - max(self.lags), F.lit(0)))
        ).first()[0]
        if not num_examples:
            return None
        num_partitions = min(
            num_examples // self.task_rows + 1, task_count(history.sparkSession)
        )
        with Workspace(history.sparkSession) as workspace:
            repartitioned_df = workspace.advance(
                history.repartition(num_partitions, "id")
            )
            windows = self._with_inputs(
                build_sliding_windows(repartitioned_df, max(self.lags), horizon=1)
            )
            edges = compute_bin_edges(
                windows.withColumnRenamed("end_date", "date"),
                "features",
                num_examples,
                self.bins,
                self.seed,
            )
            bin_cols = [
                F.expr(_bin_index_sql(f"features[{i}]", edges[i])).alias(f"bin_{i}")
                for i in range(len(edges))
            ]
            agg_exprs = F.count("*").alias("count"), F.sum(
                _round_to_fixed_point(F.col("unit"))
            ).alias("weight")
            bin_stats_df, trees = (
                windows.groupBy(bin_cols).agg(
                    *agg_exprs, F.expr("sum(double(y[0])) AS error")
                ),
                [],
            )
            for _ in range(self.trees):
                bin_stats_df = workspace.stage(bin_stats_df)
                (splits,) = grow_trees(
                    1,
                    self.depth,
                    self.min_leaf_rows,
                    partial(self._histograms, bin_stats_df),
                )
                # The first tree fits the labels; later trees fit the negative gradient, which is twice the residual.
                rate, assigned_df = (
                    2 * self.learning_rate if trees else 1
                ), bin_stats_df.withColumn("node", F.expr(_leaf_node_sql(splits)))
                leaf_values = dict(
                    assigned_df.groupBy("node")
                    .agg(rate * F.sum("error") / F.sum("weight"))
                    .collect()
                )
                trees.append(tree := Tree.of(splits, edges))
                tree.values[tree.inputs < 0] = [
                    leaf_values[node] for node in leaf_nodes(splits)
                ]
                values_by_node = constant_array(
                    [
                        leaf_values.get(node, 0.0)
                        for node in range(max(leaf_values) + 1)
                    ],
                    "double",
                )
                residual = F.col("error") - _round_to_fixed_point(
                    F.col("weight") * F.get(values_by_node, "node")
                )
                bin_stats_df = assigned_df.withColumn("error", residual).drop("node")
        return PooledTrees(trees, self.depth)

    def _histograms(
        self,
        bin_stats_df: DataFrame,
        forest: list[Splits],
        requested_nodes: list[list[int]],
    ) -> list[np.ndarray]:
        """Compute count, weight and residual histograms for the ``requested_nodes`` of a single tree."""
        num_features = len(self.lags) + 1
        node_position = (
            F.array_position(
                F.lit(requested_nodes[0]), F.expr(_leaf_node_sql(forest[0]))
            )
            - 1
        )
        exploded_bins = F.posexplode(
            F.array(*(f"bin_{i}" for i in range(num_features)))
        ).alias("input", "bin")
        exploded_df = (
            bin_stats_df.withColumn("slot", node_position)
            .filter("slot >= 0")
            .select("*", exploded_bins)
        )
        histogram_df = exploded_df.groupBy("slot", "input", "bin").sum(
            "count", "weight", "error"
        )
        node_positions, feature_indices, bin_indices, *sums = map(
            np.asarray, histogram_df.toArrow().columns
        )
        histograms = np.zeros(
            (len(requested_nodes[0]), len(sums), num_features, self.bins)
        )
        histograms[node_positions, :, feature_indices, bin_indices] = np.transpose(sums)
        return [histograms]

    def roll(self, model: PooledTrees, history: DataFrame) -> DataFrame:
        """Return the ``id`` and recursive forecast ``path`` of each series with enough history.

        The state is one row per series. Each step scores it and appends the forecast, with no shuffle.
        """
        max_lag = max(self.lags)
        state = history.filter(n_values() >= max_lag + MIN_EXAMPLES)
        state = state.select(
            "id", F.slice("values", -max_lag, max_lag).cast("array<double>").alias("x")
        )
        with Workspace(history.sparkSession) as workspace:
            for step in range(self.horizon):
                state = (
                    state if step % _STEPS_PER_CHECKPOINT else workspace.advance(state)
                )
                forecast = coalesce_non_negative(F.col("prediction") * F.col("unit"))
                state = model.transform(self._with_inputs(state)).select(
                    "id", F.array_append("x", forecast).alias("x")
                )
            return materialize(
                state.select(
                    "id", F.slice("x", max_lag + 1, self.horizon).alias("path")
                )
            )

    def forecast(self, train: DataFrame, targets: DataFrame) -> DataFrame:
        return self.forecast_history(materialize(pack_history(train)), targets)

    def forecast_history(self, history: DataFrame, targets: DataFrame) -> DataFrame:
        series_df = history.select("id", array_mean("values").alias("_mean"))
        if model := self.fit(history):
            series_df = series_df.join(
                self.roll(model, history).toDF("id", "_path").hint("merge"),
                "id",
                "left",
            )
        else:
            series_df = series_df.withColumn("_path", F.lit(None).cast("array<double>"))
        return targets.join(series_df.hint("merge"), "id", "left").select(
            *targets.columns,
            coalesce_non_negative(
                F.get("_path", F.least("step", F.lit(self.horizon)) - 1), "_mean"
            ).alias("prediction"),
            F.isnull("_path").alias("fallback"),
        )


def _round_to_fixed_point(value: Column) -> Column:
    """Round to binary fixed point so that sums are exact and the model is reproducible across clusters."""
    return F.rint(value * 2**12) / 2**12


def _bin_index_sql(value_expr: str, edges: np.ndarray, offset: int = 0) -> str:
    """Build a SQL binary search that counts the edges below a value. ``edges`` must be in ascending order."""
    if not len(edges):
        return str(offset)
    mid = len(edges) // 2
    left_sql = _bin_index_sql(value_expr, edges[:mid], offset)
    right_sql = _bin_index_sql(value_expr, edges[mid + 1 :], offset + mid + 1)
    return f"if({value_expr} <= {edges[mid]}D, {left_sql}, {right_sql})"


def _leaf_node_sql(splits: Splits, node: int = 1) -> str:
    """Build a SQL expression for the leaf node that a binned row is assigned to."""
    if node not in splits:
        return str(node)
    feature, split_bin = splits[node]
    return f"if(bin_{feature} <= {split_bin}, {_leaf_node_sql(splits, 2 * node)}, {_leaf_node_sql(splits, 2 * node + 1)})"
