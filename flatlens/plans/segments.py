"""Market segmentation: clustering listings or assigning them to stored cluster centres."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens.models import segments
from flatlens.models.features import FeatureMatrix
from flatlens.models.scaling import NumericScaling
from flatlens.models.segments import K_RANGE, Segmentation, SegmentModel
from flatlens.models.silhouette import MIN_TASK_POINTS, silhouettes
from flatlens.models.split import SEED, split_priced_listings, train_rows
from flatlens.models.stored_segments import StoredSegments
from flatlens.models.training import repartition_evenly
from flatlens.operators.cleaning import clean
from flatlens.plans import stages
from flatlens.sources.outputs import OutputFolder
from flatlens.sources.storage import checkpoint
from flatlens.sources.tables import load


def segment_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k_range: Sequence[int] = K_RANGE,
    seed: int = SEED,
) -> DataFrame:
    """Cluster all priced listings into market segments, selecting k by silhouette score.

    Saves ``clustered_listings`` and ``segment_scores``.
    """
    cleaned = stages.cleaned_listings(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    segmentation = Segmentation.build(FeatureMatrix.build(cleaned), k_range, seed=seed)
    output.document("segment_scores", segmentation.report())
    clustered = stages.save_clustered(
        split_priced_listings(cleaned), segmentation, output
    )
    return stages.get_segment_assignments(clustered, segmentation)


def segment_recrawled_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k_range: Sequence[int] = K_RANGE,
    seed: int = SEED,
    model_dir: str | None = None,
) -> DataFrame:
    """Label stored and recrawled listings using a saved segment model, without refitting.

    Without ``model_dir``, first fits the model on the stored listings and saves it as
    ``segment_model``. Saves the recrawls, with all columns, as ``clustered_recrawls``.
    """
    cleaned = stages.cleaned_listings(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    records = clean(load(spark, data_dir, "listing_recrawls")).dropDuplicates(["id"])
    if model_dir is None:
        folder = output.subfolder("segment_model")
        Segmentation.build(
            FeatureMatrix.build(cleaned), k_range, seed=seed
        ).model().save(folder)
        model_dir = folder.path
    model = SegmentModel.load(spark, model_dir)
    recrawls = output.table("clustered_recrawls", model.label(records))
    columns = ["id", "listing_id", "cluster_id", F.lit(model.k).alias("k")]
    stored_listings = model.label(split_priced_listings(cleaned)).select(
        F.col("split").alias("origin"), *columns
    )
    return stored_listings.union(recrawls.select(F.lit("recrawl"), *columns))


def choose_segment_count(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k_range: Sequence[int] = K_RANGE,
    seed: int = SEED,
) -> DataFrame:
    """Select the segment count (three to six by default) with the highest silhouette score.

    Saves ``segment_labels`` and ``segment_scores``.
    """
    matrix = FeatureMatrix.build(stages.cleaned_listings(spark, data_dir))
    segmentation = Segmentation.build(matrix, k_range, seed=seed)
    return stages.save_segment_scores(segmentation, OutputFolder(spark, output_dir))


def fit_segment_centers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, k: int = 3
) -> DataFrame:
    """Fit ``k`` market segments and return each segment's centre and mean feature values.

    Saves the cluster assignments as ``segment_labels``.
    """
    matrix = FeatureMatrix.build(stages.cleaned_listings(spark, data_dir))
    labelled = Segmentation.build(matrix, (k, k)).rows(k)
    labels = labelled.select("id", "listing_id", "split", "cluster_id")
    OutputFolder(spark, output_dir).table("segment_labels", labels)
    return segments.feature_means(labelled, matrix.preparation)


def _load_segments_and_listings(
    spark: SparkSession, data_dir: str
) -> tuple[StoredSegments, DataFrame]:
    """Load the stored centres and priced listings, both scaled with training set statistics."""
    centers = load(spark, data_dir, "segment_centers")
    listings = split_priced_listings(stages.cleaned_listings(spark, data_dir))
    scaling = NumericScaling.fit(train_rows(listings))
    return StoredSegments.of(centers, scaling), scaling.transform(listings)


def _assign_to_stored_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    stored_segments, listings = _load_segments_and_listings(spark, data_dir)
    return stored_segments.assign(listings).drop(*stored_segments.scaling.columns)


def assign_stored_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each priced listing to the nearest stored segment centre, without refitting.

    Saves ``clustered_listings``.
    """
    saved = OutputFolder(spark, output_dir).table(
        "clustered_listings", _assign_to_stored_segments(spark, data_dir)
    )
    return saved.select("id", "listing_id", "split", "cluster_id", "distance")


def refine_segment_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the stored centres on the current training set until convergence, keeping their ids."""
    stored_segments, listings = _load_segments_and_listings(spark, data_dir)
    return stored_segments.refine(train_rows(listings)).table(spark)


def segment_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of every model feature for each stored segment."""
    centers = load(spark, data_dir, "segment_centers")
    matrix = FeatureMatrix.build(stages.cleaned_listings(spark, data_dir))
    labelled = StoredSegments.of(centers, matrix.preparation.scaling).assign(
        matrix.rows
    )
    means = segments.feature_means(labelled, matrix.preparation)
    return means.select("cluster_id", "feature_index", "feature_name", "mean_value")


def segment_market_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each stored segment: size, market share, median unit price and median area."""
    cluster_ids = load(spark, data_dir, "segment_centers").select("cluster_id")
    return segments.market_profile(
        _assign_to_stored_segments(spark, data_dir), cluster_ids
    )


def small_segment_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag buyers whose preferred segment has too few listings for its score bonus to be useful."""
    sizes = segments.segment_sizes(_assign_to_stored_segments(spark, data_dir))
    return segments.small_segment_warnings(
        load(spark, data_dir, "buyer_profiles"), sizes
    )


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate silhouette scores for the stored segments, per segment and overall."""
    stored_segments, listings = _load_segments_and_listings(spark, data_dir)
    feature_cols = stored_segments.scaling.columns
    assigned = stored_segments.assign(
        repartition_evenly(listings, listings.count(), MIN_TASK_POINTS)
    )
    points = checkpoint(assigned.select("id", "cluster_id", *feature_cols))
    return silhouettes(points.withColumn("labelling", F.lit(0)), feature_cols).drop(
        "labelling"
    )
