"""Upsert new crawls into the listing store and incrementally refresh the cleaned table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from flatlens.functions.places import normalize_district
from flatlens.operators.amenities import (
    WARD_KEY,
    compute_ward_means,
    with_amenity_score,
)
from flatlens.operators.cleaning import clean, drop_log, with_cleaning_decision
from flatlens.operators.grouping import get_latest_per_key
from flatlens.operators.joins import lookup_join
from flatlens.operators.membership import build_bloom_filter
from flatlens.schemas import DOUBLE, LISTINGS_SCHEMA, LONG, TEXT, build_schema
from flatlens.sources.tables import create_local_dataframe
from flatlens.sources.versioned import AppendTable, UpsertTable

_STORED_LISTINGS_SCHEMA = StructType(
    [*LISTINGS_SCHEMA, StructField("change_type", TEXT)]
)
_EXPORT_VERSION = 0

# Input state of a refresh: one row per ward score, plus one row for the last merge version.
_ENRICHMENT_STATE_SCHEMA = build_schema(
    district_clean=TEXT, ward=TEXT, amenity_score=DOUBLE, last_merge=LONG
)

# Relative tolerance: means of the same ratings can differ slightly depending on summation order.
_ROUNDING_TOLERANCE = 1e-13


def get_latest_crawls(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the most recently crawled row per listing, breaking ties by the highest ``id``."""
    return get_latest_per_key(df, ["listing_id"], ["crawled_at", "id"], *aggregates)


class ListingStore:
    """Stores the latest version of each listing, from a database export plus merged deliveries.

    ``change_type`` is a row's status relative to the export: unchanged, updated or inserted.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.table = UpsertTable(
            spark, f"{folder}/stored_listings", _STORED_LISTINGS_SCHEMA, ["listing_id"]
        )

    def start_from(self, export_df: DataFrame) -> None:
        """Initialize the store from an export. This is a no-op if it is already initialized."""
        latest_df = get_latest_crawls(export_df).withColumn(
            "change_type", F.lit("unchanged")
        )
        self.table.commit(_EXPORT_VERSION, latest_df)

    def merge(self, delivery_df: DataFrame) -> None:
        """Upsert the delivered rows that are new or more recent than the stored version.

        For equal crawl times, a delivery takes precedence over the export, and the highest id
        breaks ties between deliveries. This ordering is total, so merges are idempotent and
        independent of delivery order and batching. A delivery with no newer rows writes nothing.
        """
        versions = self.table.versions()
        if not versions:
            raise RuntimeError(
                "Start the store from an export before merging deliveries into it"
            )
        stored_change_type = F.col("change_type")
        stored_df = self.table.read().select(
            "listing_id",
            stored_change_type,
            _merge_precedence(stored_change_type != "unchanged").alias("_stored"),
        )
        is_newer = F.col("_stored").isNull() | (
            _merge_precedence(F.lit(True)) > F.col("_stored")
        )
        upserts_df = (
            get_latest_crawls(delivery_df)
            .join(stored_df, "listing_id", "left")
            .filter(is_newer)
        )
        new_change_type = F.when(stored_change_type != "inserted", "updated").otherwise(
            "inserted"
        )
        if (
            not delivery_df.join(stored_df, "listing_id", "left")
            .filter(is_newer)
            .isEmpty()
        ):
            self.table.commit(
                versions[-1] + 1, upserts_df.withColumn("change_type", new_change_type)
            )

    def refresh_cleaned(self, amenities: DataFrame) -> DataFrame:
        """Incrementally refresh the cleaned, enriched table to match a full rebuild, and return it.

        Only listings merged since the last refresh, or whose ward score has changed, are written.
        A listing whose new version fails a cleaning rule is deleted and logged. Each refresh
        commits its input state first, so an interrupted refresh completes before the next begins.
        """
        export_df = self.table.rows_of(_EXPORT_VERSION)
        schema = _clean_and_enrich(export_df, amenities).schema
        cleaned_table = UpsertTable(
            self.spark, f"{self.folder}/cleaned_listings", schema, ["listing_id"]
        )
        log_table = AppendTable(
            self.spark, f"{self.folder}/cleaning_log", drop_log(export_df).schema
        )
        for merge_version in sorted(
            set(self.table.versions()) - set(log_table.versions())
        ):
            log_table.commit(merge_version, drop_log(self.table.rows_of(merge_version)))

        state_table = AppendTable(
            self.spark, f"{self.folder}/refresh_bases", _ENRICHMENT_STATE_SCHEMA
        )
        last_merge_df = create_local_dataframe(
            self.spark,
            [(None, None, None, self.table.versions()[-1])],
            _ENRICHMENT_STATE_SCHEMA,
        )
        current_state_df = last_merge_df.unionByName(
            compute_ward_means(amenities, "amenity_score"), True
        )
        state_versions = state_table.versions()
        if not state_versions or _has_state_changed(
            state_table.rows_of(state_versions[-1]), current_state_df
        ):
            state_table.commit(
                max([*state_versions, *cleaned_table.versions()], default=-1) + 1,
                current_state_df,
            )

        for refresh_version in sorted(
            set(state_table.versions()) - set(cleaned_table.versions())
        ):
            state_df = state_table.rows_of(refresh_version)
            if refresh_version - 1 in state_table.versions():
                outdated_df = self._outdated(
                    state_table.rows_of(refresh_version - 1), state_df
                )
            else:
                outdated_df = self.table.read(_get_last_merge_version(state_df))
            cleaned_table.commit(
                refresh_version,
                _clean_and_enrich(outdated_df, state_df),
                replacing=outdated_df,
            )
        return cleaned_table.read()

    def _outdated(self, old_state_df: DataFrame, new_state_df: DataFrame) -> DataFrame:
        """Return the stored listings that need reprocessing between two refresh states."""
        first_version = _get_last_merge_version(old_state_df) + 1
        last_version = _get_last_merge_version(new_state_df)
        merged_df = self.table.newest_of(range(first_version, last_version + 1))
        changed_wards_df = _find_changed_wards(old_state_df, new_state_df)
        ward_hash = F.xxhash64(*WARD_KEY).alias("ward_hash")
        if changed_wards_df.isEmpty():
            return merged_df
        listings_df = self.table.read(last_version).withColumn(
            "district_clean", normalize_district("district")
        )
        candidates_df = listings_df.filter(
            build_bloom_filter(changed_wards_df.select(ward_hash))(ward_hash)
        )
        affected_df = lookup_join(
            candidates_df, changed_wards_df, WARD_KEY, spread_by="id", how="left_semi"
        )
        return merged_df.union(
            affected_df.join(merged_df, "listing_id", "left_anti").select(
                *merged_df.columns
            )
        )

    def cleaned_changes(self, amenities: DataFrame) -> DataFrame:
        """Classify each delivered listing's change to the cleaned table, relative to the export."""

        def build_outcome_columns(prefix: str) -> list[Column]:
            passes_cleaning = F.col("decision") == "keep"
            return [
                passes_cleaning.alias(f"{prefix}_kept"),
                F.col("price_per_m2").alias(f"{prefix}_price_per_m2"),
            ]

        delivered_df = with_cleaning_decision(
            self.table.read().filter(F.col("change_type") != "unchanged")
        )
        new_df = with_amenity_score(delivered_df, amenities)
        old_df = with_cleaning_decision(self.table.rows_of(_EXPORT_VERSION))
        was_valid = F.col("old_kept")
        is_valid = F.col("new_kept")
        change_type = F.when(is_valid & was_valid, "replaced").when(is_valid, "added")
        return (
            new_df.select("listing_id", *build_outcome_columns("new"), "amenity_score")
            .join(
                old_df.select("listing_id", *build_outcome_columns("old")),
                "listing_id",
                "left",
            )
            .select(
                "listing_id",
                change_type.when(was_valid, "removed")
                .otherwise("rejected")
                .alias("change_type"),
                "old_price_per_m2",
                "new_price_per_m2",
                F.when(is_valid, F.col("amenity_score")).alias("amenity_score"),
            )
        )


def _merge_precedence(is_delivered: Column) -> Column:
    return F.struct("crawled_at", is_delivered.alias("is_delivered"), "id")


def _clean_and_enrich(stored_df: DataFrame, amenities: DataFrame) -> DataFrame:
    return with_amenity_score(clean(stored_df.drop("change_type")), amenities)


def _get_last_merge_version(state_df: DataFrame) -> int:
    return state_df.dropna(subset="last_merge").first().last_merge


def _find_changed_wards(old_state_df: DataFrame, new_state_df: DataFrame) -> DataFrame:
    """Return the wards whose score was added, removed or changed."""
    old_score, new_score = F.col("old"), F.col("new")
    old_scores_df, new_scores_df = (
        state_df.select(*WARD_KEY, F.col("amenity_score").alias(name)).dropna()
        for name, state_df in (("old", old_state_df), ("new", new_state_df))
    )
    is_unchanged = F.coalesce(
        F.abs(old_score - new_score) <= _ROUNDING_TOLERANCE * F.abs(old_score),
        F.lit(False),
    )
    return (
        old_scores_df.join(new_scores_df, WARD_KEY, "full")
        .filter(~is_unchanged)
        .select(*WARD_KEY)
    )


def _has_state_changed(old_state_df: DataFrame, new_state_df: DataFrame) -> bool:
    return (
        _get_last_merge_version(old_state_df) != _get_last_merge_version(new_state_df)
        or not _find_changed_wards(old_state_df, new_state_df).isEmpty()
    )
