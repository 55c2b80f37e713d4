"""Pipeline stages shared by multiple jobs."""

import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens.functions.rules import OUTLIER_RULES, RangeRule
from flatlens.models.evaluation import with_errors, worst
from flatlens.models.features import FeatureMatrix, model_inputs
from flatlens.models.learners import TreeSettings
from flatlens.models.pricing import PriceModel, PriceRegressor
from flatlens.models.segments import Segmentation
from flatlens.models.split import holdout_rows, train_rows
from flatlens.operators import cleaning
from flatlens.operators.amenities import (
    get_distinct_wards,
    compute_ward_amenities,
    with_amenity_score,
)
from flatlens.parallel import run_concurrently
from flatlens.recommend.engine import recommend, with_details
from flatlens.sources.outputs import OutputFolder
from flatlens.sources.storage import materialize
from flatlens.sources.tables import load

logger = logging.getLogger(__name__)


def cleaned_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the listings in ``data_dir``."""
    return cleaning.clean(load(spark, data_dir, "listings"))


def load_enriched_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the listings in ``data_dir``, then add their amenity score."""
    amenities = load(spark, data_dir, "neighborhood_amenities")
    return with_amenity_score(cleaned_listings(spark, data_dir), amenities)


def save_cleaned(
    listings: DataFrame,
    output: OutputFolder,
    log_output: OutputFolder,
    rules: Sequence[RangeRule] = OUTLIER_RULES,
    row_key: Sequence[str] = ("id",),
) -> tuple[DataFrame, DataFrame]:
    """Save and return the cleaned listings and cleaning log. Also save the error summary."""
    counts = cleaning.compute_cleaning_counts(listings, rules)
    write_tasks = [
        lambda: output.table("cleaned_listings", cleaning.clean(listings, rules)),
        lambda: log_output.table(
            "cleaning_log", cleaning.drop_log(listings, rules, row_key)
        ),
        lambda: log_output.text(
            "error_summary", cleaning.format_error_summary(counts.first())
        ),
    ]
    cleaned_listings, cleaning_log, _ = run_concurrently(
        listings.sparkSession, write_tasks
    )
    return cleaned_listings, cleaning_log


def save_ward_amenities(
    listings: DataFrame, map_elements: DataFrame, output: OutputFolder
) -> DataFrame:
    """Save the amenity table for the wards of raw listings, and the districts without map data."""
    ward_amenities = materialize(
        compute_ward_amenities(get_distinct_wards(listings), map_elements)
    )
    unmapped_by_district = ward_amenities.filter(~F.col("has_map_data")).groupBy(
        "district_clean"
    )
    amenities = ward_amenities.drop("has_map_data")
    output.csv("neighborhood_amenities", amenities)
    output.csv(
        "districts_without_map_data",
        unmapped_by_district.agg(F.count("*").alias("ward_count")),
    )
    return amenities


def save_enriched(
    cleaned_listings: DataFrame, amenities: DataFrame, output: OutputFolder
) -> DataFrame:
    """Save the listings with their amenity score, and a report of how many were matched."""
    enriched_listings = output.table(
        "enriched_listings", with_amenity_score(cleaned_listings, amenities)
    )
    listing_count, matched_count = enriched_listings.agg(
        F.count("*"), F.count("amenity_score")
    ).first()
    logger.info("%d of %d listings have an amenity score", matched_count, listing_count)
    output.document(
        "enrichment_report",
        {"listing_count": listing_count, "matched_count": matched_count},
    )
    return enriched_listings


def save_model(
    regressor: PriceRegressor, cleaned_listings: DataFrame, folder: OutputFolder
) -> None:
    """Fit a price model on the training set and save it with its feature preprocessing."""
    regressor.prepare_and_fit(train_rows(model_inputs(cleaned_listings))).save(folder)


def build_model_metrics(
    model_metrics: list[dict],
    tree_settings: TreeSettings,
    *,
    test_share: float,
    fold_count: int,
    seed: int
) -> dict:
    """Build a metrics document from per-model metrics and the training settings."""
    split_settings = {"seed": seed, "test_share": test_share, "folds": fold_count}
    return {
        "settings": {
            **split_settings,
            "log_target": True,
            "trees": asdict(tree_settings),
        },
        "models": model_metrics,
    }


def save_test_errors(
    model: PriceModel, matrix: FeatureMatrix, output: OutputFolder
) -> DataFrame:
    """Save the model's prediction and error for every test row."""
    return save_prediction_errors(model.predict(holdout_rows(matrix.rows)), output)


def save_prediction_errors(predictions: DataFrame, output: OutputFolder) -> DataFrame:
    """Add error columns to existing test set predictions and save them."""
    return output.table("test_predictions", with_errors(predictions))


def get_largest_errors(errors: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the ten largest prediction errors with their listing titles."""
    largest_errors = F.broadcast(worst(errors))
    return largest_errors.join(listings.select("id", "title"), "id").select(
        "error_rank",
        "id",
        "listing_id",
        "title",
        "district_clean",
        "area_m2",
        "bedrooms",
        "price_per_m2",
        "predicted_price",
        "abs_error",
        "pct_error",
    )


def save_segment_scores(segmentation: Segmentation, output: OutputFolder) -> DataFrame:
    """Save the training set's cluster labels and the scores for each candidate ``k``."""
    labels = segmentation.train_labels().select("k", "id", "listing_id", "cluster_id")
    output.table("segment_labels", labels)
    output.document("segment_scores", segmentation.report())
    return segmentation.scores


def save_clustered(
    split_listings: DataFrame, segmentation: Segmentation, output: OutputFolder
) -> DataFrame:
    """Save the output of ``split_priced_listings`` with the selected model's ``cluster_id``."""
    listings = split_listings.drop("log_price", "fold")
    return output.table("clustered_listings", segmentation.model().label(listings))


def get_segment_assignments(
    clustered_listings: DataFrame, segmentation: Segmentation
) -> DataFrame:
    """Return each listing's segment, with the selected ``k`` and its silhouette score."""
    model_columns = {
        name: F.lit(segmentation.chosen[name]) for name in ("k", "silhouette")
    }
    return clustered_listings.select(
        "id", "listing_id", "split", "cluster_id"
    ).withColumns(model_columns)


def save_recommendations(
    offers: DataFrame, listings: DataFrame, profiles: DataFrame, output: OutputFolder
) -> DataFrame:
    """Save each profile's top offers with their score components and all ``listings`` columns."""
    recommendations = materialize(recommend(offers, profiles))
    return output.table(
        "recommendations", with_details(recommendations, listings, profiles)
    )
