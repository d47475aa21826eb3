"""A global gradient-boosted tree model for all series, built as an MLlib pipeline from daily rows to forecasts."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.models.base import Forecaster
from shelfcast.models.median_boosting import Boosting, MedianBooster, TreeEnsembleModel
from shelfcast.models.stages import (
    IS_TARGET,
    VALIDATES,
    FeatureBuilder,
    HierarchyEncoder,
    InputSelector,
)
from shelfcast.operators.encoding import TARGET_ENCODED
from shelfcast.operators.features import FeatureSet
from shelfcast.operators.timeline import HORIZON
from shelfcast.sources.published import VersionedOutput
from shelfcast.sources.schemas import HIERARCHY


@dataclass(frozen=True)
class BoostedModel:
    """A fitted ``pipeline``: encoding, optional feature generation, input selection and the tree ensemble."""

    pipeline: PipelineModel

    @property
    def trees(self) -> TreeEnsembleModel:
        return self.pipeline.stages[-1]

    @property
    def inputs(self) -> list[str]:
        return self.pipeline.stages[-2].getOrDefault("names")

    @property
    def horizon(self) -> int | None:
        """The ``FeatureBuilder`` horizon in days, or ``None`` if the model uses precomputed features."""
        builders = (
            stage for stage in self.pipeline.stages if isinstance(stage, FeatureBuilder)
        )
        return next((stage.getOrDefault("horizon") for stage in builders), None)

    def cut(self, n_trees: int) -> BoostedModel:
        """Return the model truncated to its first ``n_trees`` trees."""
        return BoostedModel(
            PipelineModel([*self.pipeline.stages[:-1], self.trees.cut(n_trees)])
        )

    def predict(self, history: DataFrame, targets: DataFrame) -> DataFrame:
        """Add ``prediction`` to the targets. Rows with missing inputs or unseen items are retained.

        If the pipeline generates its own features, it computes them from the ``history`` preceding the targets.
        """
        input_df = targets
        if self.horizon:
            input_df = history.unionByName(
                targets.withColumn(IS_TARGET, F.lit(True)), allowMissingColumns=True
            )
        return self.pipeline.transform(input_df).select(*targets.columns, "prediction")

    def importance(self, spark: SparkSession, top_n: int = 20) -> DataFrame:
        """Return the ``top_n`` features by total split gain, with each one's percentage of their combined gain.

        Gain understates the importance of rolling means, which also determine each row's scale.
        """
        gains = self.trees.gains(len(self.inputs)).tolist()
        ranked = sorted(
            zip(self.inputs, gains), key=lambda entry: (-entry[1], entry[0])
        )[:top_n]
        total = sum(gain for _, gain in ranked)
        return spark.createDataFrame(
            [
                (rank, name, gain, 100 * gain / total if total else 100 / len(ranked))
                for rank, (name, gain) in enumerate(ranked, start=1)
            ],
            "rank int, feature string, importance double, importance_pct double",
        )

    def save(self, spark: SparkSession, path: str) -> str:
        """Publish the pipeline under ``path``. It becomes visible to scoring only once fully written."""
        return VersionedOutput(spark, path).publish(
            lambda version: self.pipeline.write().session(spark).save(version.path)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedModel:
        """Load the latest model published under ``path``."""
        published = VersionedOutput(spark, path).current()
        if not published:
            raise FileNotFoundError(
                f"There is no trained model at {path}. Train one before scoring."
            )
        return cls(PipelineModel.read().session(spark).load(published[-1].path))


@dataclass(frozen=True)
class GlobalBoosted(Boosting, Forecaster):
    """Boosted trees with absolute-error loss, trained on all rows whose longest lag is available.

    By default, uses precomputed feature columns except those in ``ignored``. If ``features`` is set, the
    pipeline generates them from rows with calendar and price columns, and saves that configuration with
    the model. The tuning job selects the number of trees on the last ``validation_days`` days.
    """

    validation_days: int = HORIZON
    ignored: tuple[str, ...] = ()
    target_encoding: bool = True
    features: FeatureSet | None = None
    horizon: int = HORIZON

    needs_features = True

    def pipeline(self, columns: list[str]) -> Pipeline:
        """Build the training pipeline for the given input columns."""
        stages, feature_cols = [], (
            [*self.features.names(columns), "sell_price"]
            if self.features
            else list(columns)
        )
        if hierarchy_cols := [name for name in HIERARCHY if name in columns]:
            unencoded_cols = [
                name
                for name in TARGET_ENCODED
                if name in hierarchy_cols and f"te_{name}" not in feature_cols
            ]
            stages.append(
                HierarchyEncoder(
                    labelled=hierarchy_cols,
                    averaged=unencoded_cols if self.target_encoding else [],
                )
            )
            feature_cols += stages[0].outputs
        if self.features:
            stages.append(
                FeatureBuilder(features=asdict(self.features), horizon=self.horizon)
            )
        lags = {
            int(name.removeprefix("lag_")): name
            for name in feature_cols
            if name.startswith("lag_")
        }
        selector = (
            InputSelector(among=feature_cols) if self.features else InputSelector()
        )
        return Pipeline(
            stages=[
                *stages,
                selector,
                MedianBooster.of(self, warm=lags[max(lags)] if lags else None),
            ]
        )

    def fit(self, train: DataFrame, validates: Column | None = None) -> BoostedModel:
        """Train on the rows with non-null sales. ``train`` is scanned several times, so materialize it first.

        Rows matching ``validates`` are held out from encoder and tree fitting and used for the validation ``curve``.
        """
        train = train.dropna(subset="sales").drop(*self.ignored)
        flagged_df = (
            train if validates is None else train.withColumn(VALIDATES, validates)
        )
        return BoostedModel(self.pipeline(train.columns).fit(flagged_df))

    def forecast(self, train: DataFrame, targets: DataFrame) -> DataFrame:
        return self.fit(train).predict(train, targets)
