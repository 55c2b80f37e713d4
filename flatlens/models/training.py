"""Training data partitioning, plus the derived features and statistics shared by estimators."""

from dataclasses import dataclass
from functools import cached_property
from math import ceil, inf
from threading import RLock

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from flatlens.functions.prices import log_price
from flatlens.models.features import FeaturePreparation
from flatlens.operators.joins import lookup_join
from flatlens.sources.outputs import OutputFolder
from flatlens.sources.storage import checkpoint, materialize

# A fit runs hundreds of short jobs, so scheduling overhead outweighs the gain from smaller tasks.
MIN_TASK_ROWS = 20_000
MAX_TASK_ROWS = 2_000_000

# Tasks stay small up to this task count, then grow to ``MAX_TASK_ROWS`` before more are added.
_MIN_SMALL_TASK_ROWS = 256

# Boosting runs 1,600 stages and every task reports to the driver, so it switches to larger
# partitions sooner. Each tier is (rows per partition, maximum number of partitions).
_BOOSTING_PARTITION_TIERS = ((MIN_TASK_ROWS, 4), (250_000, 24), (MAX_TASK_ROWS, inf))


def repartition_evenly(
    df: DataFrame, row_count: int, min_rows: int = MIN_TASK_ROWS
) -> DataFrame:
    """Repartition evenly, with a partition count and row order that depend only on the data.

    MLlib samples by row position, so a deterministic layout makes fits reproducible across
    clusters, even when a lost partition is recomputed.
    """
    num_partitions = max(
        1,
        min(_MIN_SMALL_TASK_ROWS, ceil(row_count / min_rows)),
        ceil(row_count / MAX_TASK_ROWS),
    )
    return df.repartition(num_partitions, "id").sortWithinPartitions("id")


def repartition_for_boosting(df: DataFrame, row_count: int) -> DataFrame:
    """Like ``repartition_evenly``, but use the fewest partitions that keep a cluster busy."""
    num_partitions = max(
        1,
        *(
            min(limit, ceil(row_count / size))
            for size, limit in _BOOSTING_PARTITION_TIERS
        ),
    )
    return df.repartition(num_partitions, "id").sortWithinPartitions("id")


@dataclass(frozen=True)
class CategoryEffects:
    """Target encoding (category mean minus global mean) that replaces one-hot features for trees.

    Regression trees already split categories by ordering them by mean label. Precomputing the
    means in a lookup table gives the trees one input per column regardless of cardinality.
    The means are computed only from the rows that the trees are trained on.
    """

    # Smoothing: each category's mean is shrunk as if it had this many extra rows at the global mean.
    PRIOR_ROWS = 5

    table: DataFrame
    preparation: FeaturePreparation

    @classmethod
    def fit(cls, training_set: "TrainingSet") -> "CategoryEffects":
        """Fit the effects, rounding them so that they do not depend on summation order."""
        effect = F.sum(F.col("label") - training_set.labels.mean) / (
            F.count("*") + cls.PRIOR_ROWS
        )
        indexes = F.array(*training_set.preparation.index_columns).cast("array<int>")
        exploded_df = training_set.rows.select(
            "label", F.explode(indexes).alias("feature_index")
        )
        rounded = effect.cast("float").cast("double").alias("effect")
        return cls(
            materialize(exploded_df.groupBy("feature_index").agg(rounded)),
            training_set.preparation,
        )

    @property
    def added(self) -> list[str]:
        """Names of the columns added by ``attach``."""
        return [f"_{column}_effect" for column in self.preparation.index_columns]

    @property
    def inputs(self) -> list[str]:
        """Names of the feature columns that the trees split on."""
        return [*self.preparation.scaling.columns, *self.added]

    def attach(self, encoded_df: DataFrame) -> DataFrame:
        """Add an effect column per categorical feature, using 0 for unseen categories."""
        for index_col, effect_col in zip(self.preparation.index_columns, self.added):
            encoded_df = lookup_join(
                encoded_df,
                self.table.toDF(index_col, effect_col),
                [index_col],
                spread_by="id",
            )
        return encoded_df.fillna(0.0, self.added)

    def save(self, folder: OutputFolder) -> None:
        """Write the effects into a model's folder."""
        folder.table("category_effects", self.table)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, preparation: FeaturePreparation
    ) -> "CategoryEffects":
        """Load the effects written by ``save``."""
        return cls(spark.read.parquet(f"{path}/category_effects.parquet"), preparation)


class TrainingSet:
    """Priced rows with a ``label`` column. Derived data is cached and shared by concurrent fits."""

    def __init__(
        self, df: DataFrame, preparation: FeaturePreparation | None, log_target: bool
    ) -> None:
        price = F.col("price_per_m2")
        self.rows = df.withColumn("label", log_price(price) if log_target else price)
        self.preparation = preparation
        self.log_target = log_target
        self._lock = RLock()

    @property
    def labels(self) -> Row:
        """Label statistics: ``rows`` (count), ``mean``, ``spread`` (stddev), ``low`` and ``high``."""
        with self._lock:
            return self._labels

    def for_trees(self) -> tuple[CategoryEffects, DataFrame]:
        """Return the category effects and a checkpoint of ``id``, ``label`` and the tree features."""
        with self._lock:
            return self._tree_table

    @cached_property
    def _labels(self) -> Row:
        agg_funcs = {"mean": F.avg, "spread": F.stddev_pop, "low": F.min, "high": F.max}
        agg_exprs = (func("label").alias(name) for name, func in agg_funcs.items())
        return self.rows.agg(F.count("*").alias("rows"), *agg_exprs).first()

    @cached_property
    def _tree_table(self) -> tuple[CategoryEffects, DataFrame]:
        effects = CategoryEffects.fit(self)
        features_df = effects.attach(self.rows).select("id", "label", *effects.inputs)
        return effects, checkpoint(repartition_evenly(features_df, self.labels.rows))
