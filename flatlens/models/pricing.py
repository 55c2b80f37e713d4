"""Regression models for the price per m²."""

from dataclasses import dataclass
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens.models.features import FeaturePreparation
from flatlens.models.learners import (
    BoostedTrees,
    Forest,
    Learner,
    LeastSquares,
    Median,
    TreeSettings,
)
from flatlens.models.training import TrainingSet
from flatlens.sources import storage
from flatlens.sources.outputs import OutputFolder
from flatlens.sources.tables import read_json_document

# The median baseline, least squares, a random forest and gradient-boosted trees.
MODEL_NAMES = ("dummy", "linear", "rf", "gbr")

# Prevents overflow when a model extrapolates from an extreme feature value.
_MAX_LOG_PRICE = 700.0

_LEARNERS = {learner.__name__: learner for learner in get_args(Learner)}


@dataclass(frozen=True)
class PriceRegressor:
    """An estimator that fits a ``PriceModel``.

    Unit prices are right-skewed, so the target is log-transformed by default.
    """

    name: str = "linear"
    log_target: bool = True
    trees: TreeSettings = TreeSettings()

    def __post_init__(self) -> None:
        if self.name not in MODEL_NAMES:
            raise ValueError(
                f"Unknown model {self.name!r}: choose from {', '.join(MODEL_NAMES)}"
            )

    def fit(
        self, train_df: DataFrame, preparation: FeaturePreparation | None = None
    ) -> "PriceModel":
        """Fit on priced rows encoded by ``preparation``, which is optional only for the baseline."""
        return self.fit_to(TrainingSet(train_df, preparation, self.log_target))

    def fit_to(self, training_set: TrainingSet) -> "PriceModel":
        """Fit on a training set that other models may share. Constant labels give a constant model."""
        if self.name == "dummy":
            learner = Median.fit(training_set)
        elif training_set.preparation is None:
            raise ValueError(f"The {self.name} model needs a feature preparation")
        elif training_set.labels.low == training_set.labels.high:
            learner = Median(training_set.labels.low)
        elif self.name == "linear":
            learner = LeastSquares.fit(training_set)
        else:
            learner = (Forest if self.name == "rf" else BoostedTrees).fit(
                training_set, self.trees
            )
        return PriceModel(learner, training_set.log_target, training_set.preparation)

    def prepare_and_fit(self, train_df: DataFrame) -> "PriceModel":
        """Fit the feature preparation, if needed, and then the model on the same priced rows."""
        if self.name == "dummy":
            return self.fit(train_df)
        preparation = FeaturePreparation.fit(train_df)
        return self.fit(preparation.encode_once(train_df), preparation)


@dataclass(frozen=True)
class PriceModel:
    """A fitted model together with the feature preparation that it expects."""

    learner: Learner
    log_target: bool
    preparation: FeaturePreparation | None

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``predicted_price``, in VND per m², to encoded listings."""
        price = F.col("prediction")
        if self.log_target:
            price = F.expm1(
                F.when(price > _MAX_LOG_PRICE, _MAX_LOG_PRICE).otherwise(price)
            )
        predictions_df = self.learner.transform(encoded_df)
        return predictions_df.withColumn("predicted_price", price).drop("prediction")

    def value(self, cleaned_df: DataFrame) -> DataFrame:
        """Encode cleaned listings, with or without a price, and add ``predicted_price``."""
        return self.predict(
            self.preparation.encode(cleaned_df) if self.preparation else cleaned_df
        )

    def save(self, folder: OutputFolder) -> None:
        """Write the model and its feature preparation to a dedicated folder."""
        self.learner.save(folder)
        if self.preparation:
            self.preparation.save(folder)
        metadata = {
            "learner": type(self.learner).__name__,
            "log_target": self.log_target,
            "is_prepared": self.preparation is not None,
        }
        folder.document("model", metadata)

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether ``save`` completed successfully at ``path``."""
        return storage.exists(spark, f"{path}/model.json/_SUCCESS")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PriceModel":
        """Load a model written by ``save``."""
        metadata = read_json_document(spark, f"{path}/model.json")
        preparation = (
            FeaturePreparation.load(spark, path) if metadata["is_prepared"] else None
        )
        learner = _LEARNERS[metadata["learner"]].load(spark, path, preparation)
        return cls(learner, metadata["log_target"], preparation)
