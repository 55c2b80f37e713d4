"""Preparing listings for modelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens.models.features import (
    FeaturePreparation,
    model_inputs_from_deliveries,
    model_inputs,
)
from flatlens.models.scaling import NumericScaling
from flatlens.models.split import TEST_SHARE, split_priced_listings, train_rows
from flatlens.models.vocabulary import INDEX_COLUMNS
from flatlens.plans.stages import cleaned_listings
from flatlens.sources.outputs import OutputFolder
from flatlens.sources.tables import load


def split_listings(
    spark: SparkSession, data_dir: str, *, test_share: float = TEST_SHARE
) -> DataFrame:
    """Add the log price, a deterministic train/test split and five folds to priced listings."""
    listings = split_priced_listings(cleaned_listings(spark, data_dir), test_share)
    return listings.select(
        "id", "listing_id", "price_per_m2", "log_price", "split", "fold"
    )


def _load_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_inputs(cleaned_listings(spark, data_dir))


def numeric_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit imputation and scaling statistics for the nine numeric features on the training set."""
    return NumericScaling.fit(train_rows(_load_model_inputs(spark, data_dir))).table(
        spark
    )


def feature_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all feature names and indexes, grouping rare districts, directions and projects."""
    return FeaturePreparation.fit(
        train_rows(_load_model_inputs(spark, data_dir))
    ).features()


def feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each priced listing as imputed, scaled numeric features and three category indexes.

    Saves ``feature_matrix``, including each row's full feature vector, and ``feature_vocabulary``.
    """
    inputs = _load_model_inputs(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    preparation = FeaturePreparation.fit(train_rows(inputs))
    encoded = preparation.encode(inputs).select(
        "id", "listing_id", "split", *preparation.columns
    )
    output.table("feature_vocabulary", preparation.features())
    return output.table("feature_matrix", preparation.with_vectors(encoded)).drop(
        "features"
    )


def encode_recrawled_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode recrawls with preprocessing fitted on stored listings, counting unseen categories.

    Saves ``feature_preparation`` and reloads it for encoding.
    """
    folder = OutputFolder(spark, output_dir).subfolder("feature_preparation")
    FeaturePreparation.fit(train_rows(_load_model_inputs(spark, data_dir))).save(folder)
    preparation = FeaturePreparation.load(spark, folder.path)
    unseen_count = sum(
        F.col(name).isNull().cast("int") for name in INDEX_COLUMNS.values()
    )
    encoded = preparation.encode(
        model_inputs_from_deliveries(load(spark, data_dir, "listing_recrawls"))
    )
    return encoded.select(
        "id", "listing_id", *preparation.columns, unseen_count.alias("unseen_count")
    )
