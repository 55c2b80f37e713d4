"""Streaming jobs that append each incoming record to a table exactly once."""

from pyspark.sql import DataFrame, SparkSession

from flatlens.models.features import model_inputs_from_deliveries
from flatlens.models.pricing import PriceModel, PriceRegressor
from flatlens.models.stored_segments import StoredSegments
from flatlens.operators.amenities import with_amenity_score
from flatlens.operators.cleaning import clean, drop_log
from flatlens.plans import stages
from flatlens.sources import csv_exports
from flatlens.sources.outputs import OutputFolder
from flatlens.sources.tables import load
from flatlens.streaming.runner import (
    FILES_PER_BATCH,
    append_to_tables,
    read_landing_files,
    read_stream,
)


def stream_clean_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate incoming crawl records by ``id``, then clean and enrich them.

    Appends to ``cleaned_records`` and ``cleaning_log``, both under ``crawl_intake``.
    """
    amenities = load(spark, data_dir, "neighborhood_amenities")
    recrawls = read_stream(spark, data_dir, "listing_recrawls", files_per_batch)
    tables = append_to_tables(
        recrawls.dropDuplicates(["id"]),
        OutputFolder(spark, output_dir).subfolder("crawl_intake"),
        cleaned_records=lambda records: with_amenity_score(clean(records), amenities),
        cleaning_log=drop_log,
    )
    return tables["cleaned_records"].select(
        "id",
        "listing_id",
        "crawled_at",
        "district_clean",
        "ward",
        "direction_clean",
        "furnishing_label",
        "legal_label",
        "price_per_m2",
        "amenity_score",
    )


def stream_file_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    exports_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest and clean incoming CSV exports, recording each file's status and row counts.

    Reads from ``exports_dir`` if given, otherwise from the ``listing_files`` table. Appends to
    ``cleaned_records``, ``cleaning_log``, ``rejected_records``, ``unsupported_files`` and
    ``receipts``, all under ``file_intake``.
    """
    if exports_dir:
        files = read_landing_files(spark, exports_dir, files_per_batch)
    else:
        files = read_stream(spark, data_dir, "listing_files", files_per_batch)
    get_loaded_records = csv_exports.loaded_records
    record_key = csv_exports.RECORD_KEY
    tables = append_to_tables(
        csv_exports.parse_files(files.dropDuplicates(["file_id"])),
        OutputFolder(spark, output_dir).subfolder("file_intake"),
        cleaned_records=lambda parsed: clean(get_loaded_records(parsed)),
        cleaning_log=lambda parsed: drop_log(
            get_loaded_records(parsed), row_key=record_key
        ),
        rejected_records=csv_exports.rejected_records,
        unsupported_files=csv_exports.unsupported_files,
        receipts=csv_exports.file_tallies,
    )
    return tables["receipts"].select(
        "file_id", "file_status", "kept_count", "dropped_count", "rejected_count"
    )


def stream_listing_valuation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Predict the unit price and market segment of each incoming listing using saved models.

    Without ``model_dir``, the first run fits the linear model on the stored listings and saves it
    as ``valuation/price_model``; later runs reuse it. Appends to ``valuation/valuations``.
    """
    output = OutputFolder(spark, output_dir).subfolder("valuation")
    recrawls = read_stream(spark, data_dir, "listing_recrawls", files_per_batch)
    centers = load(spark, data_dir, "segment_centers")
    if model_dir is None:
        model_folder = output.subfolder("price_model")
        if not PriceModel.is_saved(spark, model_folder.path):
            stages.save_model(
                PriceRegressor(), stages.cleaned_listings(spark, data_dir), model_folder
            )
        model_dir = model_folder.path
    model = PriceModel.load(spark, model_dir)
    if model.preparation is None:
        raise ValueError(
            "Segments need a model that was saved with its feature preparation"
        )
    segments = StoredSegments.of(centers, model.preparation.scaling)

    def score_listings(records: DataFrame) -> DataFrame:
        predictions = segments.assign(model.value(records))
        return predictions.select(
            "id", "listing_id", "price_per_m2", "predicted_price", "cluster_id"
        )

    return append_to_tables(
        model_inputs_from_deliveries(recrawls), output, valuations=score_listings
    )["valuations"]
