"""MLlib ``Pipeline`` stages that build a global model's features identically for training and scoring.

Settings are MLlib params, and fitted state is held in tables. Spark ML persistence saves both,
so scoring only needs ``PipelineModel.load``.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from shelfcast.functions.dates import BENEFIT_FLAGS
from shelfcast.functions.numeric import coalesce_non_negative
from shelfcast.operators.encoding import (
    LabelEncoder,
    TargetEncoder,
    compute_encoding_stats,
)
from shelfcast.operators.features import FeatureSet
from shelfcast.sources.csv_files import quoted
from shelfcast.sources.scratch import checkpoint

# Stage output columns, and row flags set by the caller.
INPUTS = "_inputs"
UNIT = "_unit"
IS_TARGET = "_is_target"
VALIDATES = "_validates"
# Numeric columns excluded from the features: the target, metadata, and raw forms of other features.
NON_FEATURE_COLUMNS = frozenset(
    {"sales", "step", "fold", "wm_yr_wk", "price_lag1", *BENEFIT_FLAGS.values()}
)
# Replaces missing feature values. It is below all real values, so a tree split can isolate it.
MISSING_SENTINEL = -1e12


def declare_param(name: str, doc: str) -> Param:
    """Declare an MLlib ``Param`` for a stage."""
    return Param(Params._dummy(), name, doc)


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base stage that takes params as keyword arguments and persists them along with its fitted tables."""

    def __init__(self, **kwargs):
        super().__init__()
        self._set(**kwargs)

    def save_tables(self, spark: SparkSession, path: str) -> None:
        """Save the stage's fitted tables, if any."""

    def load_tables(self, spark: SparkSession, path: str) -> None:
        """Load the tables written by ``save_tables``."""

    def write(self) -> DefaultParamsWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _StageReader(cls)


class _StageWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.save_tables(self.sparkSession, path)


class _StageReader(DefaultParamsReader):
    def load(self, path: str) -> Stage:
        stage = super().load(path)
        stage.load_tables(self.sparkSession, path)
        return stage


class _Encodes(Stage):
    labelled = declare_param("labelled", "the columns that get a label code")
    averaged = declare_param(
        "averaged", "those among them that also get their smoothed mean sales"
    )


class HierarchyEncoder(_Encodes, Estimator):
    """Fits label and target encodings in a single pass, excluding validation rows.

    ``StringIndexer`` would collect every label to the driver. These encodings stay distributed at any cardinality.
    """

    @property
    def outputs(self) -> list[str]:
        label_encoded_cols, target_encoded_cols = map(
            self.getOrDefault, ("labelled", "averaged")
        )
        return [
            *LabelEncoder(None, label_encoded_cols).outputs,
            *TargetEncoder(None, target_encoded_cols).outputs,
        ]

    def _fit(self, df: DataFrame) -> HierarchyEncoding:
        label_encoded_cols, target_encoded_cols = map(
            self.getOrDefault, ("labelled", "averaged")
        )
        train_df = df.filter(~F.col(VALIDATES)) if VALIDATES in df.columns else df
        stats_df = checkpoint(compute_encoding_stats(train_df, label_encoded_cols))
        model = HierarchyEncoding(
            labelled=label_encoded_cols, averaged=target_encoded_cols
        )
        model.encoders = [
            encoder_cls.from_totals(stats_df, columns)
            for encoder_cls, columns in model.kinds().items()
        ]
        return model


class HierarchyEncoding(_Encodes, Model):
    """Adds the fitted encodings, replacing any existing output columns."""

    encoders: list[LabelEncoder | TargetEncoder]

    def kinds(self) -> dict[type, list[str]]:
        """Map each encoder class to its input columns, omitting encoders that have none."""
        columns_by_encoder = {
            LabelEncoder: self.getOrDefault("labelled"),
            TargetEncoder: self.getOrDefault("averaged"),
        }
        return {
            encoder_cls: columns
            for encoder_cls, columns in columns_by_encoder.items()
            if columns
        }

    def _transform(self, df: DataFrame) -> DataFrame:
        for encoder in self.encoders:
            df = encoder.transform(df.drop(*encoder.outputs))
        return df

    def save_tables(self, spark: SparkSession, path: str) -> None:
        for encoder in self.encoders:
            encoder.table.write.parquet(f"{path}/{type(encoder).__name__}")

    def load_tables(self, spark: SparkSession, path: str) -> None:
        columns_by_encoder = self.kinds()
        self.encoders = [
            encoder_cls(
                spark.read.parquet(f"{path}/{encoder_cls.__name__}"),
                columns_by_encoder[encoder_cls],
            )
            for encoder_cls in columns_by_encoder
        ]


class FeatureBuilder(Stage, Transformer):
    """Adds a ``FeatureSet``. If ``IS_TARGET`` is present, unflagged rows serve only as history and are dropped."""

    features = declare_param("features", "the settings of the feature set")
    horizon = declare_param("horizon", "how many days ahead the features are known")

    def _transform(self, df: DataFrame) -> DataFrame:
        target_filter = F.isnotnull(IS_TARGET) if IS_TARGET in df.columns else None
        return FeatureSet(**self.getOrDefault("features")).add_to(
            df, self.getOrDefault("horizon"), target_filter
        )


class InputSelector(Stage, Estimator):
    """Selects a model's features and their order: the numeric columns not in ``NON_FEATURE_COLUMNS``."""

    among = declare_param("among", "the columns to choose from, if not all")

    def _fit(self, df: DataFrame) -> InputAssembler:
        numeric_cols = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
        candidate_cols = (
            self.getOrDefault("among") if self.isSet("among") else numeric_cols
        )
        return InputAssembler(
            names=[
                name
                for name in candidate_cols
                if name in numeric_cols and name.lower() not in NON_FEATURE_COLUMNS
            ]
        )


class InputAssembler(Stage, Model):
    """Adds the ``INPUTS`` feature array and each row's ``UNIT`` scale.

    Features are cast to single precision to remove rounding differences caused by summation order.
    """

    names = declare_param("names", "the inputs, in order")

    def _transform(self, df: DataFrame) -> DataFrame:
        features_sql = ", ".join(
            f"double({quoted(name)})" for name in self.getOrDefault("names")
        )
        # Per-feature expressions would share a codegen method with the scan and joins, too large for the JVM to compile.
        features = F.expr(
            f"transform(array({features_sql}), value -> float(coalesce(nanvl(value, NULL), {MISSING_SENTINEL}D)))"
        )
        return df.withColumns({INPUTS: features, UNIT: self._unit()})

    def _unit(self) -> Column:
        """Estimate the scale of a row's daily variation from recent sales, falling back to target encodings."""
        feature_cols = self.getOrDefault("names")
        rolling_means = [
            F.col(name) for name in feature_cols if name.startswith("rolling_mean_")
        ]
        recent_mean = (
            sum(rolling_means) / len(rolling_means) if rolling_means else F.lit(None)
        )
        target_encodings = [
            name
            for name in ("te_item_id", "te_cat_id", "te_store_id")
            if name in feature_cols
        ]
        return (
            coalesce_non_negative(recent_mean, *rolling_means, *target_encodings) + 1
        ).cast("float")
