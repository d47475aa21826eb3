"""Gradient boosting with absolute error loss: trees split on residual signs and use medians as leaf values.

MLlib's booster sets each leaf to the mean sign of the residuals, so its step size never decreases and additional
trees only add noise. Here each leaf takes the weighted median of its residuals, which minimizes the loss
(Friedman, 2001). Sales are normalized by each row's scale and weighted by it, so the loss is still the absolute
error in sales, and low- and high-volume series converge at the same rate.
"""

from __future__ import annotations

import logging
import math
import threading
from collections.abc import Callable, Iterable, Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numeric import coalesce_non_negative
from shelfcast.models.example_blocks import (
    BLOCKS,
    ExampleBlock,
    binned,
    leaf_sums,
    moved,
    split_sums,
)
from shelfcast.models.stages import INPUTS, UNIT, VALIDATES, Stage, declare_param
from shelfcast.models.trees import Splits, Tree, compute_bin_edges, grow_trees
from shelfcast.session import register_pickle_by_value, tree_sum
from shelfcast.sources.scratch import Workspace

log = logging.getLogger(__name__)

# Reapplying a fit's last few trees in each pass costs about as much as checkpointing, and uses no disk space.
_REPLAYED_TREES = 16
# Above this many rows per core, one fit saturates the cluster. Such fits run serially so their states don't accumulate.
BUSY_ROWS_PER_CORE = 2_000_000
_TURN = threading.Lock()


@dataclass(frozen=True)
class Boosting:
    """Boosting hyperparameters.

    A step needs the same number of passes over the data regardless of its tree count, so it grows ``trees_per_step``
    trees on the same residuals. Their combined learning rate matches that of growing them sequentially. Each step
    samples ``input_share`` of the features, and each tree samples ``row_share`` of the rows; leaf values use all
    rows and are regularized by ``l1`` and ``l2``. Row sampling is hash-based, so it is independent of the cluster.
    A task processes ``task_rows`` rows at a time.
    """

    trees: int = 500
    learning_rate: float = 0.05
    leaves: int = 63
    min_leaf_rows: int = 20
    row_share: float = 0.8
    input_share: float = 0.8
    l1: float = 0.1
    l2: float = 0.1
    trees_per_step: int = 10
    bins: int = 32
    task_rows: int = 50_000
    seed: int = 42

    def __post_init__(self):
        if (
            min(self.trees, self.trees_per_step, self.min_leaf_rows, self.task_rows) < 1
            or self.leaves < 2
        ):
            raise ValueError(
                "Boosting needs at least two leaves, and its counts of trees and rows must be positive."
            )
        if not all(
            0 < fraction <= 1
            for fraction in (self.learning_rate, self.row_share, self.input_share)
        ):
            raise ValueError(
                "Boosting needs a learning rate, and shares of rows and inputs, above 0 and at most 1."
            )
        if min(self.l1, self.l2) < 0:
            raise ValueError("Boosting needs penalties that are not negative.")


class TreeEnsembleModel(Stage, Model):
    """Adds a ``prediction`` column: the sum of ``trees`` times the row's scale. The first tree is a constant.

    After a fit with validation rows, ``curve`` holds the training and validation row counts and errors per tree.
    """

    trees: list[Tree]
    curve: list[tuple]

    def cut(self, num_trees: int) -> TreeEnsembleModel:
        """Return a model truncated to the initial constant and the first ``num_trees`` trees."""
        model = TreeEnsembleModel()
        model.trees = self.trees[: 1 + num_trees]
        return model

    def gains(self, width: int) -> np.ndarray:
        """Return the total split gain for each of the ``width`` features."""
        return sum(
            np.bincount(tree.inputs + 1, tree.gains, width + 1)[1:]
            for tree in self.trees
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        trees = self.trees

        def predict_batch(features: pa.Array) -> pa.Array:
            matrix = features.flatten().to_numpy().reshape(len(features), -1)
            return pa.array(sum(tree.values[tree.leaves_of(matrix)] for tree in trees))

        register_pickle_by_value()
        return df.withColumn(
            "prediction",
            coalesce_non_negative(
                F.arrow_udf(predict_batch, "double")(INPUTS) * F.col(UNIT)
            ),
        )

    def save_tables(self, spark: SparkSession, folder: str) -> None:
        rows = [
            {"tree": index, **tree._asdict()} for index, tree in enumerate(self.trees)
        ]
        spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1).write.parquet(
            f"{folder}/trees"
        )

    def load_tables(self, spark: SparkSession, folder: str) -> None:
        rows = (
            spark.read.parquet(f"{folder}/trees").toArrow().sort_by("tree").to_pylist()
        )
        self.trees = [
            Tree(*(np.array(row[name]) for name in Tree._fields)) for row in rows
        ]


class MedianBooster(Stage, Estimator):
    """Fits ``sales`` on ``INPUTS`` using rows with a non-null ``warm`` column. ``VALIDATES`` rows are held out.

    Features are binned once. Each tree level in a step runs as one Spark job that sums the per-task histograms.
    Until only a few trees remain, each step checkpoints its state, replacing the previous checkpoint. Losing an
    executor repeats at most one pass.
    """

    boosting = declare_param("boosting", "the settings of the boosting")
    warm = declare_param(
        "warm", "a column that is null during a series' warm-up, if there is one"
    )

    @classmethod
    def of(cls, settings: Boosting, warm: str | None) -> MedianBooster:
        """Create an estimator from the boosting fields of ``settings``."""
        return cls(
            boosting={name: getattr(settings, name) for name in asdict(Boosting())},
            warm=warm,
        )

    @property
    def settings(self) -> Boosting:
        return Boosting(**self.getOrDefault("boosting"))

    def _fit(self, df: DataFrame) -> TreeEnsembleModel:
        settings = self.settings
        model = TreeEnsembleModel()
        has_validation = VALIDATES in df.columns
        rng = np.random.default_rng(settings.seed)
        register_pickle_by_value()
        blocks, edges, num_rows = self._blocks(df)
        is_large = (
            num_rows
            > BUSY_ROWS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
        )
        with _TURN if is_large else nullcontext(), Workspace(
            df.sparkSession
        ) as workspace:
            state, pending_splits, pending_values = workspace.advance(blocks), [], []
            blocks.rdd.cleanShuffleDependencies(blocking=True)
            if has_validation and state.filter("validates").isEmpty():
                raise ValueError(
                    "No row lies in the validation window of the boosted model."
                )
            model.trees, model.curve = (
                self._valued(_get_training_blocks(state, 0.0), [{}], edges, rate=1.0),
                [],
            )
            base_score = model.trees[0].values[0]
            num_features = len(edges)
            while num_trees := min(
                settings.trees_per_step, settings.trees + 1 - len(model.trees)
            ):
                feature_indices = np.sort(
                    rng.permutation(num_features)[
                        : math.ceil(settings.input_share * num_features)
                    ]
                ).tolist()
                train_blocks = _get_training_blocks(
                    state, base_score, pending_splits, pending_values
                )
                forest = self._grow(
                    train_blocks,
                    feature_indices,
                    rng.integers(2**32, size=num_trees, dtype=np.uint32) | 1,
                )
                trees = self._valued(
                    train_blocks,
                    forest,
                    edges,
                    rate=(1 - (1 - settings.learning_rate) ** num_trees) / num_trees,
                )
                pending_splits, pending_values = (
                    pending_splits + forest,
                    pending_values + [tree.values[tree.inputs < 0] for tree in trees],
                )
                remaining_trees = settings.trees + 1 - len(model.trees) - num_trees
                if has_validation or (
                    remaining_trees
                    and len(pending_splits) + remaining_trees > _REPLAYED_TREES
                ):
                    state = workspace.advance(
                        state.mapInArrow(
                            partial(moved, pending_splits, pending_values, base_score),
                            BLOCKS,
                        )
                    )
                    pending_splits, pending_values = [], []
                model.curve += (
                    _learning_curve(state, len(model.trees), num_trees)
                    if has_validation
                    else []
                )
                model.trees += trees
                log.info(
                    "Grew %d of %d trees on %d inputs",
                    len(model.trees) - 1,
                    settings.trees,
                    num_features,
                )
        return model

    def _blocks(self, df: DataFrame) -> tuple[DataFrame, list[np.ndarray], int]:
        """Return ``BLOCKS``, bin edges and the training row count. Uses few partitions, as each sends histograms."""
        settings = self.settings
        warmup_col = self.getOrDefault("warm") or "sales"
        is_validation = F.col(VALIDATES) if VALIDATES in df.columns else F.lit(False)
        num_rows = df.filter(~is_validation).count()
        edges = compute_bin_edges(
            df.filter(~is_validation & F.isnotnull(warmup_col)),
            INPUTS,
            num_rows,
            settings.bins,
            settings.seed,
        )
        if edges is None:
            raise ValueError("No series has enough history to train the boosted model.")
        eligible_df = df.filter(is_validation | F.isnotnull(warmup_col))
        examples = eligible_df.select(
            is_validation, F.xxhash64("id", "date"), UNIT, "sales", INPUTS
        )
        examples = examples.toDF("validates", "key", "unit", "sales", "inputs")
        num_partitions = min(
            math.ceil(num_rows / settings.task_rows),
            df.sparkSession.sparkContext.defaultParallelism,
        )
        return (
            examples.mapInArrow(
                partial(binned, edges, settings.task_rows), BLOCKS
            ).repartition(num_partitions),
            edges,
            num_rows,
        )

    def _grow(
        self, blocks: RDD, feature_indices: list[int], hash_multipliers: np.ndarray
    ) -> list[Splits]:
        """Grow trees on the residual signs, one per hash multiplier, which determines the tree's row sample."""
        settings = self.settings

        def compute_histograms(
            forest: list[Splits], requested_nodes: list[list[int]]
        ) -> list[np.ndarray]:
            partition_func = partial(
                split_sums,
                forest,
                requested_nodes,
                feature_indices,
                hash_multipliers,
                settings.row_share,
                settings.bins,
            )
            negative, zero, positive = _sum_over_partitions(
                blocks, partition_func
            ).transpose(2, 1, 0, 3)
            total = negative + zero + positive
            histograms = np.stack(
                [total.imag, total.real, positive.real - negative.real], axis=1
            )
            return np.split(histograms, np.cumsum(list(map(len, requested_nodes)))[:-1])

        forest = grow_trees(
            len(hash_multipliers),
            math.ceil(math.log2(settings.leaves)),
            settings.min_leaf_rows,
            compute_histograms,
        )
        return [
            {
                node: (feature_indices[i], split_bin)
                for node, (i, split_bin) in splits.items()
            }
            for splits in forest
        ]

    def _valued(
        self, blocks: RDD, forest: list[Splits], edges: list[np.ndarray], rate: float
    ) -> list[Tree]:
        """Build trees from their splits and compute their leaf values and split gains."""
        trees = [Tree.of(splits, edges) for splits in forest]
        for tree, splits, sums in zip(
            trees, forest, _sum_over_partitions(blocks, partial(leaf_sums, forest))
        ):
            leaf_stats = sums[: len(splits) + 1]
            self._fill(tree, *np.hsplit(leaf_stats[:, :-1], 2), leaf_stats[:, -1], rate)
        return trees

    def _fill(
        self,
        tree: Tree,
        weights: np.ndarray,
        errors: np.ndarray,
        signs: np.ndarray,
        rate: float,
    ) -> None:
        """Set leaf values and gains from ``leaf_sums``. Gain is the drop in the signs' regularized squared error."""
        l1, l2 = self.settings.l1, self.settings.l2

        def soft_threshold(total: np.ndarray) -> np.ndarray:
            return total - total.clip(-l1, l1)

        is_leaf, (node_weights, node_signs) = tree.inputs < 0, np.zeros(
            (2, len(tree.inputs))
        )
        node_weights[is_leaf], node_signs[is_leaf] = weights.sum(axis=1), signs
        median_index = np.arange(len(weights)), (
            2 * weights.cumsum(axis=1) >= node_weights[is_leaf, None]
        ).argmax(axis=1)
        medians = (errors[median_index] / weights[median_index]).astype(np.float32)
        tree.values[is_leaf] = (
            rate
            * soft_threshold(medians * node_weights[is_leaf])
            / (node_weights[is_leaf] + l2)
        ).astype(np.float32)
        for node in np.flatnonzero(~is_leaf)[::-1]:
            split_nodes = [node + 1, tree.right_children[node], node]
            node_weights[node], node_signs[node] = (
                node_weights[split_nodes].sum(),
                node_signs[split_nodes].sum(),
            )
            tree.gains[node] = max(
                soft_threshold(node_signs[split_nodes]) ** 2
                / (node_weights[split_nodes] + l2)
                @ [1, 1, -1],
                0,
            )


def _get_training_blocks(
    state: DataFrame,
    start: float,
    forest: Sequence[Splits] = (),
    values: Sequence[np.ndarray] = (),
) -> RDD:
    """Deserialize the training blocks and apply trees grown since the checkpoint. An RDD avoids replanning each pass."""
    train_df = state.filter("NOT validates").select("examples", "fitted")
    return train_df.rdd.map(
        lambda row: ExampleBlock.opened(*row, start).after(forest, values)
    )


def _sum_over_partitions(
    blocks: RDD, partition_func: Callable[[Iterable[ExampleBlock]], np.ndarray]
) -> np.ndarray:
    return tree_sum(blocks.mapPartitions(lambda partition: [partition_func(partition)]))


def _learning_curve(state: DataFrame, first: int, trees: int) -> list[tuple]:
    mean_errors = F.array(
        *(F.sum(F.get("errors", index)) / F.sum("size") for index in range(trees))
    )
    stats_by_split = {
        is_validation: stats
        for is_validation, *stats in state.groupBy("validates")
        .agg(F.sum("size"), mean_errors)
        .collect()
    }
    counts, mean_errors = zip(stats_by_split[False], stats_by_split[True])
    return [
        (index, *counts, *errors)
        for index, errors in enumerate(zip(*mean_errors), start=first)
    ]
