"""Regression learners used by the price models.

All learners share four methods: ``fit`` trains on a training set, ``transform`` adds a
``prediction`` column to encoded listings, and ``save`` and ``load`` persist the model in a folder.
"""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens.models.features import FeaturePreparation
from flatlens.models.forest import SUBTREE_ROWS, Binning, GrownForest, ForestParams
from flatlens.models.linear import fit_least_squares
from flatlens.models.split import SEED
from flatlens.models.training import (
    CategoryEffects,
    TrainingSet,
    repartition_for_boosting,
)
from flatlens.models.weights import WeightTable
from flatlens.operators.quantiles import exact_quantiles
from flatlens.sources.outputs import OutputFolder
from flatlens.sources.storage import checkpoint
from flatlens.sources.tables import read_json_document


@dataclass(frozen=True)
class Median:
    """Predicts the exact median label for every row, or null if the training set was empty."""

    value: float | None

    @classmethod
    def fit(cls, training_set: TrainingSet) -> "Median":
        rows = (
            exact_quantiles(training_set.rows, "label", {"median": 0.5})
            .select("median")
            .collect()
        )
        return cls(rows[0].median if rows else None)

    def transform(self, encoded_df: DataFrame) -> DataFrame:
        return encoded_df.withColumn("prediction", F.lit(self.value).cast("double"))

    def save(self, folder: OutputFolder) -> None:
        folder.document("median", {"value": self.value})

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, preparation: FeaturePreparation
    ) -> "Median":
        return cls(**read_json_document(spark, f"{path}/median.json"))


@dataclass(frozen=True)
class LeastSquares:
    """Linear regression on the full feature vector, with an intercept."""

    weights: WeightTable

    @classmethod
    def fit(cls, training_set: TrainingSet) -> "LeastSquares":
        return cls(
            fit_least_squares(
                training_set.rows, training_set.preparation, training_set.labels
            )
        )

    def transform(self, encoded_df: DataFrame) -> DataFrame:
        predictions_df = self.weights.apply(encoded_df, "prediction")
        return predictions_df.withColumn("prediction", F.col("prediction")[0])

    def save(self, folder: OutputFolder) -> None:
        folder.table("weights", self.weights.table)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, preparation: FeaturePreparation
    ) -> "Learner":
        return cls(
            WeightTable(spark.read.parquet(f"{path}/weights.parquet"), preparation)
        )


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for both tree ensembles. ``forest_depth=None`` means unlimited depth."""

    forest_trees: int = 200
    forest_depth: int | None = None
    min_leaf_rows: int = 2
    subtree_rows: int = SUBTREE_ROWS
    boosting_trees: int = 200
    boosting_depth: int = 4
    learning_rate: float = 0.05
    tree_seed: int = SEED


@dataclass(frozen=True)
class Forest:
    """A random forest trained on bootstrap samples, considering all features at each split."""

    model: GrownForest
    effects: CategoryEffects

    @classmethod
    def fit(cls, training_set: TrainingSet, settings: TreeSettings) -> "Forest":
        (effects, train_df), label_stats = training_set.for_trees(), training_set.labels
        binning = Binning.fit(
            train_df, effects.inputs, label_stats.low, label_stats.high
        )
        params = ForestParams(
            settings.forest_trees,
            settings.forest_depth,
            settings.min_leaf_rows,
            settings.tree_seed,
            settings.subtree_rows,
        )
        return cls(
            GrownForest.fit(train_df, label_stats.rows, binning, params), effects
        )

    def transform(self, encoded_df: DataFrame) -> DataFrame:
        return self.model.transform(self.effects.attach(encoded_df)).drop(
            *self.effects.added
        )

    def save(self, folder: OutputFolder) -> None:
        self.model.save(folder)
        self.effects.save(folder)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, preparation: FeaturePreparation
    ) -> "Forest":
        return cls(
            GrownForest.load(spark, path),
            CategoryEffects.load(spark, path, preparation),
        )


@dataclass(frozen=True)
class BoostedTrees:
    """MLlib gradient-boosted trees with squared error loss."""

    model: PipelineModel
    effects: CategoryEffects

    @classmethod
    def fit(cls, training_set: TrainingSet, settings: TreeSettings) -> "BoostedTrees":
        effects, train_df = training_set.for_trees()
        assembler = VectorAssembler(inputCols=effects.inputs, outputCol="features")
        regressor = GBTRegressor(
            maxIter=settings.boosting_trees,
            maxDepth=settings.boosting_depth,
            stepSize=settings.learning_rate,
            seed=settings.tree_seed,
        )
        train_df = repartition_for_boosting(train_df, training_set.labels.rows)
        # Checkpoint to truncate lineage, since each of the many training jobs ships the input plan.
        features_df = checkpoint(
            assembler.transform(train_df).select("features", "label")
        )
        return cls(PipelineModel([assembler, regressor.fit(features_df)]), effects)

    def transform(self, encoded_df: DataFrame) -> DataFrame:
        predictions_df = self.model.transform(self.effects.attach(encoded_df))
        return predictions_df.drop("features", *self.effects.added)

    def save(self, folder: OutputFolder) -> None:
        self.model.write().overwrite().save(f"{folder.path}/trees")
        self.effects.save(folder)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, preparation: FeaturePreparation
    ) -> "Learner":
        effects = CategoryEffects.load(spark, path, preparation)
        return cls(PipelineModel.load(f"{path}/trees"), effects)


Learner = Median | LeastSquares | Forest | BoostedTrees
