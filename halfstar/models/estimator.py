"""The additive model as a ``pyspark.ml`` stage, for use in a ``Pipeline`` or ``CrossValidator``."""

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.stars import STAR_RANGE
from halfstar.models.additive import AdditiveModel
from halfstar.models.family import EFFECT_ORDER, DEFAULT_PENALTY


class _AdditiveParams(HasLabelCol, HasPredictionCol):
    keyCols = Param(
        Params._dummy(),
        "keyCols",
        "columns that get an effect, in order",
        TypeConverters.toListString,
    )
    penalty = Param(
        Params._dummy(),
        "penalty",
        "added to each key's row count to shrink it",
        TypeConverters.toFloat,
    )
    bounds = Param(
        Params._dummy(),
        "bounds",
        "lowest and highest prediction, or empty",
        TypeConverters.toListFloat,
    )
    baseline = Param(
        Params._dummy(),
        "baseline",
        "what effects are added to: mean or median",
        TypeConverters.toString,
    )

    def __init__(self):
        super().__init__()
        self._setDefault(
            labelCol="rating",
            keyCols=list(EFFECT_ORDER),
            penalty=DEFAULT_PENALTY,
            bounds=list(STAR_RANGE),
        )
        self._setDefault(baseline="mean")


class AdditiveEffects(
    Estimator, _AdditiveParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Estimator that fits the mean or median of ``labelCol`` plus one regularized effect for each of ``keyCols``."""

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> "AdditiveEffectsModel":
        key_cols, penalty, bounds = (
            self.getOrDefault(param)
            for param in (self.keyCols, self.penalty, self.bounds)
        )
        label_col = self.getLabelCol()
        baseline = self.getOrDefault(self.baseline)
        labeled_df = dataset.dropna(subset=[label_col])
        model = AdditiveModel.fit(
            labeled_df,
            None,
            key_cols,
            penalty,
            tuple(bounds) or None,
            label_col,
            baseline,
        )
        return self._copyValues(AdditiveEffectsModel(model))


class AdditiveEffectsModel(Model, _AdditiveParams, MLReadable, MLWritable):
    """Model that appends ``predictionCol``. The mean and effect tables are available through ``fitted``."""

    def __init__(self, fitted: AdditiveModel | None = None):
        super().__init__()
        self.fitted = fitted

    def _transform(self, dataset: DataFrame) -> DataFrame:
        keyed_df = dataset.select(F.struct("*").alias("_row"), *self.fitted.effects)
        return self.fitted.predict(keyed_df).select(
            "_row.*", F.col("prediction").alias(self.getPredictionCol())
        )

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.instance.fitted.save(self.sparkSession, f"{path}/effects")
        super().saveImpl(path)


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> AdditiveEffectsModel:
        model = super().load(path)
        model.fitted = AdditiveModel.load(self.sparkSession, f"{path}/effects")
        return model
