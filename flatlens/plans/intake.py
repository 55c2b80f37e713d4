"""Ingesting the crawler's CSV and spreadsheet exports.

Exports come from a table with one row per file or, if ``exports_dir`` is given, from that folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens.operators.cleaning import with_cleaning_decision
from flatlens.parallel import run_concurrently
from flatlens.plans import stages
from flatlens.schemas import TABLE_SCHEMAS
from flatlens.sources import csv_exports, workbooks
from flatlens.sources.deliveries import read_files
from flatlens.sources.outputs import OutputFolder
from flatlens.sources.storage import materialize
from flatlens.sources.tables import load, get_table_path

_DISPLAY_COLUMNS = (
    "listing_id",
    "title",
    "description",
    "district",
    "ward",
    "area_m2",
    "bedrooms",
    "direction",
    "furnishing_status",
    "legal_status",
    "total_price",
    "price_per_m2",
    "posted_at",
)


def _read_exports(
    spark: SparkSession, data_dir: str, table: str, exports_dir: str | None
) -> DataFrame:
    return read_files(
        spark, exports_dir or get_table_path(data_dir, table), TABLE_SCHEMAS[table]
    )


def _ingest_csv_files(files: DataFrame, output: OutputFolder) -> DataFrame:
    """Parse files once, quarantine rejected records and unsupported files, and return the rest."""
    parsed = materialize(csv_exports.parse_files(files))
    output.table("rejected_records", csv_exports.rejected_records(parsed))
    output.table("unsupported_files", csv_exports.unsupported_files(parsed))
    return csv_exports.loaded_records(parsed)


def _ingest_workbooks(files: DataFrame, output: OutputFolder) -> DataFrame:
    parsed = materialize(workbooks.parse_workbooks(files))
    output.table("failed_files", workbooks.failed_files(parsed))
    return workbooks.loaded_rows(parsed)


def load_listing_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    exports_dir: str | None = None,
) -> DataFrame:
    """Load CSV exports with differing headers and multi-line text into one typed table.

    Saves ``loaded_listings`` with all listing columns, ``rejected_records`` and
    ``unsupported_files``.
    """
    output = OutputFolder(spark, output_dir)
    records = _ingest_csv_files(
        _read_exports(spark, data_dir, "listing_files", exports_dir), output
    )
    return output.table("loaded_listings", records).select(
        *csv_exports.RECORD_KEY, *_DISPLAY_COLUMNS
    )


def load_listing_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    exports_dir: str | None = None,
) -> DataFrame:
    """Load the first sheet of each spreadsheet export into one typed table.

    Saves ``loaded_listings`` with all listing columns, and ``failed_files``.
    """
    output = OutputFolder(spark, output_dir)
    files = _read_exports(spark, data_dir, "listing_workbooks", exports_dir)
    loaded = output.table("loaded_listings", _ingest_workbooks(files, output))
    return loaded.select(*workbooks.ROW_KEY, *_DISPLAY_COLUMNS)


def prepare_market_from_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    exports_dir: str | None = None,
    map_elements_path: str | None = None,
    logs_dir: str | None = None,
) -> DataFrame:
    """Build ward amenities and enriched listings from spreadsheet exports and map elements.

    Saves ``neighborhood_amenities``, ``districts_without_map_data``, ``cleaned_listings``,
    ``enriched_listings`` and ``enrichment_report``; and ``cleaning_log``, ``error_summary`` and
    ``failed_files`` under ``logs_dir``. A rerun overwrites each output.
    """
    files = _read_exports(spark, data_dir, "listing_workbooks", exports_dir)
    map_elements = load(spark, data_dir, "map_elements", map_elements_path)
    output = OutputFolder(spark, output_dir)
    logs = OutputFolder(spark, logs_dir or f"{output.path}/logs")
    loaded = _ingest_workbooks(files, logs)
    steps = [
        lambda: stages.save_ward_amenities(loaded, map_elements, output),
        lambda: stages.save_cleaned(loaded, output, logs, row_key=workbooks.ROW_KEY),
    ]
    amenities, (cleaned, _) = run_concurrently(spark, steps)
    return stages.save_enriched(cleaned, amenities, output).select(
        *workbooks.ROW_KEY,
        "listing_id",
        "district_clean",
        "ward",
        "area_m2",
        "bedrooms",
        "total_price",
        "price_per_m2",
        "direction_clean",
        "furnishing_label",
        "legal_label",
        "amenity_score",
    )


def clean_listing_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    exports_dir: str | None = None,
) -> DataFrame:
    """Ingest and clean CSV exports, and report whether each record was kept or dropped.

    Saves ``cleaned_listings``, ``cleaning_log``, ``error_summary``, ``rejected_records`` and
    ``unsupported_files``.
    """
    output = OutputFolder(spark, output_dir)
    records = _ingest_csv_files(
        _read_exports(spark, data_dir, "listing_files", exports_dir), output
    )
    stages.save_cleaned(records, output, output, row_key=csv_exports.RECORD_KEY)
    return with_cleaning_decision(records).select(
        *csv_exports.RECORD_KEY,
        "listing_id",
        "decision",
        "issue_type",
        "district_clean",
        "direction_clean",
        "furnishing_label",
        "legal_label",
        "price_per_m2",
    )


def file_structure_errors(
    spark: SparkSession, data_dir: str, *, exports_dir: str | None = None
) -> DataFrame:
    """Check each input file's format, missing columns, rejected records and missing districts."""
    files = _read_exports(spark, data_dir, "listing_files", exports_dir)
    is_loaded = F.col("file_status") == "loaded"
    lacks_district = F.array_contains("absent_columns", "district")
    return csv_exports.file_tallies(csv_exports.parse_files(files)).select(
        "file_id",
        "file_name",
        "file_status",
        F.when(is_loaded, F.col("record_count")).alias("record_count"),
        F.when(is_loaded, F.col("rejected_count")).alias("rejected_count"),
        lacks_district.alias("lacks_district"),
        F.array_contains("absent_columns", "direction").alias("lacks_direction"),
        "absent_columns",
        F.when(~lacks_district, F.col("missing_districts")).alias(
            "missing_district_count"
        ),
    )
