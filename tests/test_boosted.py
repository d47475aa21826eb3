"""Test the global boosted model against a NumPy reference, along with its determinism and persistence."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from shelfcast.evaluation.folds import Fold
from shelfcast.models.boosted import BoostedModel, GlobalBoosted
from shelfcast.models.stages import INPUTS, UNIT
from shelfcast.operators.features import FeatureSet
from shelfcast.sources.scratch import Workspace, checkpoint
from tests.compare import assert_same_rows
from tests.frames import WEEKLY_PATTERN, daily, day, generate_weekly_sales

SETTINGS = GlobalBoosted(
    trees=3, trees_per_step=2, learning_rate=0.5, leaves=8, l1=5, l2=50, task_rows=600
)
FOLD = Fold(1, day(292), 7)


@pytest.fixture(scope="module")
def featured(spark):
    sales_df = daily(
        spark,
        {
            str(seed): generate_weekly_sales(300, seed, size=1 + seed)
            for seed in range(12)
        },
    )
    return checkpoint(
        FeatureSet((7, 14), (7,), calendar=False, target_encoding=False).add_to(
            sales_df, horizon=7
        )
    )


@pytest.fixture(scope="module")
def model(featured) -> BoostedModel:
    return SETTINGS.fit(featured, validates=FOLD.is_test())


@pytest.fixture(scope="module")
def examples(featured, model):
    return (
        model.pipeline.transform(featured.dropna(subset="lag_14")).toArrow().to_pandas()
    )


def get_rows_by_node(
    tree, inputs: np.ndarray, row_mask: np.ndarray, node: int = 0
) -> dict[int, np.ndarray]:
    """Map each node to a boolean mask of the rows that reach it."""
    if tree.inputs[node] < 0:
        return {node: row_mask}
    left_mask = inputs[:, tree.inputs[node]] <= tree.thresholds[node]
    left_subtree = get_rows_by_node(tree, inputs, row_mask & left_mask, node + 1)
    return (
        {node: row_mask}
        | left_subtree
        | get_rows_by_node(
            tree, inputs, row_mask & ~left_mask, node + 1 + len(left_subtree)
        )
    )


def test_leaf_values_are_regularized_medians_and_importances_are_split_gains(
    spark, model, examples
):
    def soft_threshold(total: float) -> float:
        return np.sign(total) * max(abs(total) - SETTINGS.l1, 0)

    def score_node(mask: np.ndarray) -> float:
        return soft_threshold(scales[mask] @ np.sign(residuals[mask])) ** 2 / (
            scales[mask].sum() + SETTINGS.l2
        )

    inputs = np.stack(examples[INPUTS])
    scales = examples[UNIT].to_numpy(float)
    gains = dict.fromkeys(model.inputs, 0)
    predictions = np.zeros(len(scales))
    for tree, rate, is_step_start in zip(
        model.trees.trees, [1, 0.375, 0.375, 0.5], [1, 1, 0, 1], strict=True
    ):
        if is_step_start:
            residuals = examples.sales.to_numpy() / scales - predictions
        node_masks = get_rows_by_node(
            tree, inputs, (examples.date <= FOLD.cutoff).to_numpy()
        )
        assert len(set(tree.inputs) - {-1}) <= 0.8 * len(model.inputs)
        for node, mask in node_masks.items():
            if tree.inputs[node] >= 0:
                gain = (
                    score_node(node_masks[node + 1])
                    + score_node(mask & ~node_masks[node + 1])
                    - score_node(mask)
                )
                gains[model.inputs[tree.inputs[node]]] += max(gain, 0)
                continue
            median = np.quantile(
                residuals[mask], 0.5, weights=scales[mask], method="inverted_cdf"
            )
            weight = scales[mask].sum()
            assert tree.values[node] == pytest.approx(
                rate * soft_threshold(median * weight) / (weight + 50), 0.04, 0.002
            )
            predictions[mask] += tree.values[node]
    assert dict(
        model.importance(spark).select("feature", "importance").collect()
    ) == pytest.approx(gains)


def test_learning_curve_matches_errors_of_truncated_models(model, examples):
    inputs = np.stack(examples[INPUTS])
    is_validation = examples.date > FOLD.cutoff
    expected = []
    for num_trees in (1, 2, 3):
        forecast = (
            sum(
                tree.values[tree.leaves_of(inputs)]
                for tree in model.cut(num_trees).trees.trees
            )
            * examples[UNIT]
        )
        errors = (examples.sales - forecast.clip(0)).abs().groupby(is_validation)
        expected.append((num_trees, *errors.size(), *errors.mean()))
    np.testing.assert_allclose(model.trees.curve, expected)
    np.testing.assert_allclose(examples.prediction, forecast.clip(0))


def test_trees_are_independent_of_parallelism_and_validation_sales(
    featured, model, monkeypatch, setting
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 3)
    setting("spark.sql.shuffle.partitions", 3)
    modified_df = featured.repartition(3).withColumn(
        "sales", F.when(FOLD.is_test(), 99).otherwise(F.col("sales"))
    )
    np.testing.assert_equal(
        SETTINGS.fit(modified_df, validates=FOLD.is_test()).trees.trees,
        model.trees.trees,
    )


def test_executor_loss_after_each_checkpoint_does_not_change_trees(
    featured, model, lose_executors_after
):
    checkpoints = lose_executors_after(type(featured), "checkpoint")
    np.testing.assert_equal(
        SETTINGS.fit(featured, validates=FOLD.is_test()).trees.trees, model.trees.trees
    )
    assert len(checkpoints) >= 3


def test_model_round_trips_as_pipeline_and_predicts_every_row(spark, tmp_path):
    series = {
        "slow": generate_weekly_sales(228),
        "fast": generate_weekly_sales(228, 1, size=60),
        "new": [None] * 210 + [3] * 18,
    }
    calendar = {
        "item_id": F.col("id"),
        "month": F.month("date"),
        "event_name_1": F.lit(""),
    }
    sales_df = checkpoint(daily(spark, series).dropna().withColumns(calendar))
    fold = Fold(1, day(199))
    train_df = fold.train(sales_df)
    targets_df = fold.targets(sales_df)
    estimator = GlobalBoosted(
        24,
        0.3,
        16,
        5,
        input_share=1,
        trees_per_step=6,
        features=FeatureSet().leak_free(),
    )
    with pytest.raises(FileNotFoundError, match="no trained model"):
        BoostedModel.load(spark, str(tmp_path))

    trained = estimator.fit(train_df)
    assert isinstance(
        PipelineModel.load(trained.save(spark, str(tmp_path))), PipelineModel
    )
    forecast = (
        BoostedModel.load(spark, str(tmp_path))
        .predict(train_df, targets_df)
        .drop("sales")
        .toArrow()
    )
    assert_same_rows(
        forecast, trained.predict(train_df.repartition(3), targets_df.drop("sales"))
    )
    scored = forecast.to_pandas().sort_values("date")
    assert len(scored) == 28 + 28 + 18 and (scored.prediction >= 0).all()
    np.testing.assert_allclose(
        scored[scored.id == "fast"].prediction,
        60 * np.resize(WEEKLY_PATTERN, 228)[200:],
        rtol=0.25,
    )
    with pytest.raises(ValueError, match="enough history"):
        replace(estimator, target_encoding=False).fit(
            Fold(1, day(20)).train(sales_df).drop("item_id")
        )


@pytest.mark.parametrize(
    "name, value",
    [
        ("trees", 0),
        ("trees_per_step", 0),
        ("leaves", 1),
        ("learning_rate", 2),
        ("input_share", 0),
        ("l2", -1),
    ],
)
def test_rejects_invalid_hyperparameters(name, value):
    with pytest.raises(ValueError, match="Boosting needs"):
        replace(SETTINGS, **{name: value})


def test_fit_rejects_empty_validation_set(featured):
    with pytest.raises(ValueError, match="validation window"):
        SETTINGS.fit(featured, validates=F.lit(False))


def test_checkpointed_state_is_smaller_than_float32_inputs(
    featured, model, monkeypatch
):
    sizes, original_advance = [], Workspace.advance

    def advance_and_record_size(workspace, state):
        state = original_advance(workspace, state)
        sizes.append(
            sum(
                file.stat().st_size
                for file in Path(urlparse(workspace._state).path).glob("part-*")
            )
        )
        return state

    monkeypatch.setattr(Workspace, "advance", advance_and_record_size)
    SETTINGS.fit(featured.coalesce(1))
    assert 0 < max(sizes) < 4 * len(model.inputs) * featured.count()


def test_every_split_maximizes_gain_on_residual_signs(featured):
    train_df = checkpoint(
        featured.select("id", "date", "sales", "lag_7", "lag_14").dropna()
    )
    fitted = replace(SETTINGS, trees=1, row_share=1, input_share=1, bins=300).fit(
        train_df
    )
    train_pdf, (base_tree, tree) = train_df.toArrow().to_pandas(), fitted.trees.trees
    inputs = train_pdf[fitted.inputs].to_numpy()
    signs = np.sign(train_pdf.sales.to_numpy() - base_tree.values[0])

    def score_split(row_mask: np.ndarray, left_mask: np.ndarray) -> float:
        children = signs[row_mask & left_mask], signs[row_mask & ~left_mask]
        return (
            sum(child.sum() ** 2 / len(child) for child in children)
            if min(map(len, children)) >= SETTINGS.min_leaf_rows
            else 0
        )

    node_masks = get_rows_by_node(tree, inputs, np.ones(len(signs), bool))
    assert len(node_masks) > 7
    for node in np.flatnonzero(tree.inputs >= 0):
        best_score = max(
            score_split(node_masks[node], feature <= threshold)
            for feature in inputs.T
            for threshold in np.unique(feature)
        )
        assert score_split(node_masks[node], node_masks[node + 1]) == pytest.approx(
            best_score
        )
