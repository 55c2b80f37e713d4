"""Listing deduplication, and entity resolution for listings of the same flat."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlens.operators.components import find_connected_components
from flatlens.operators.grouping import get_latest_per_key
from flatlens.operators.joins import lookup_join
from flatlens.operators.quantiles import summarize
from flatlens.sources.storage import materialize

# Listings that match on either key, with no nulls in that key, are treated as the same flat.
OFFER_KEY = ["district_clean", "ward", "area_m2", "bedrooms", "total_price"]
GEO_MATCH_KEY = ["latitude", "longitude", "area_m2", "bedrooms"]


def get_latest_postings(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the most recently posted row per key, breaking ties by the largest ``id``."""
    return get_latest_per_key(df, keys, ["posted_at", "id"], *aggregates)


def find_duplicate_members(cleaned: DataFrame) -> DataFrame:
    """Return one row per listing that matches another on location, area, bedrooms and price.

    Each row includes its group's ``first_listing_id``, ``listing_count`` and ``row_count``.
    """
    listings = _count_copies_per_offer(cleaned)
    groups = _aggregate_duplicate_groups(
        listings, F.min("listing_id").alias("first_listing_id")
    )
    return lookup_join(listings, groups, OFFER_KEY, spread_by="listing_id", how="inner")


def find_duplicate_groups(cleaned: DataFrame) -> DataFrame:
    """Return one row per duplicate group, with its sorted ``listing_ids``.

    A group's distinct ids must fit in one row; ``find_duplicate_members`` has no such limit.
    """
    ids = F.sort_array(F.collect_list("listing_id")).alias("listing_ids")
    return _aggregate_duplicate_groups(_count_copies_per_offer(cleaned), ids)


def _count_copies_per_offer(cleaned: DataFrame) -> DataFrame:
    complete = cleaned.dropna(subset=OFFER_KEY)
    return complete.groupBy(*OFFER_KEY, "listing_id").agg(
        F.count("*").alias("copy_count")
    )


def _aggregate_duplicate_groups(listings: DataFrame, extra_agg: Column) -> DataFrame:
    counts = F.count("*").alias("listing_count"), F.sum("copy_count").alias("row_count")
    return (
        listings.groupBy(*OFFER_KEY)
        .agg(*counts, extra_agg)
        .filter(F.col("listing_count") > 1)
    )


def _build_match_edges(cleaned: DataFrame, match_key: Sequence[str]) -> DataFrame:
    """Link each listing to the smallest listing id in its match group, avoiding pairwise edges."""
    listings = cleaned.select(*match_key, "id", "listing_id").dropna()
    match_groups = (
        listings.groupBy(*match_key)
        .agg(
            F.min("listing_id").alias("first_id"), F.max("listing_id").alias("last_id")
        )
        .filter(F.col("first_id") < F.col("last_id"))
    )
    matched = lookup_join(
        listings, match_groups, match_key, spread_by="id", how="inner"
    )
    return matched.select("listing_id", "first_id")


def find_reposts(cleaned: DataFrame) -> DataFrame:
    """Find listings that transitively match one with a smaller id; ``flat_id`` is the smallest."""
    edges = _build_match_edges(cleaned, OFFER_KEY).union(
        _build_match_edges(cleaned, GEO_MATCH_KEY)
    )
    return find_connected_components(edges).toDF("listing_id", "flat_id")


def _flat_id_expr() -> Column:
    """Return ``flat_id``, falling back to ``listing_id`` for listings that are not reposts."""
    return F.coalesce("flat_id", "listing_id").alias("flat_id")


def assign_flat_ids(cleaned: DataFrame) -> DataFrame:
    """Return one row per listing with its ``flat_id`` and the flat's ``listing_count``."""
    reposts = find_reposts(cleaned)
    listings = (
        cleaned.select("listing_id").distinct().join(reposts, "listing_id", "left")
    )
    listings = listings.select("listing_id", _flat_id_expr())
    counts = reposts.groupBy("flat_id").agg((F.count("*") + 1).alias("listing_count"))
    with_counts = lookup_join(listings, counts, ["flat_id"], spread_by="listing_id")
    return with_counts.fillna({"listing_count": 1})


def compute_district_duplicate_effect(cleaned: DataFrame) -> DataFrame:
    """Compute each district's counts and median price before and after deduplicating by flat."""
    df = cleaned.select(
        "id", "listing_id", "posted_at", "district_clean", "price_per_m2"
    )
    resolved = lookup_join(df, find_reposts(cleaned), ["listing_id"], spread_by="id")
    resolved = resolved.select(*df.columns, _flat_id_expr())
    latest_per_flat = materialize(
        get_latest_postings(resolved, ["flat_id"]).drop("flat_id")
    )
    combined = df.withColumn("by_flat", F.lit(False)).unionByName(
        latest_per_flat.withColumn("by_flat", F.lit(True))
    )
    stats = summarize(
        combined.dropna(subset=["district_clean"]),
        "price_per_m2",
        {"median": 0.5},
        ["district_clean", "by_flat"],
        F.count("*").alias("rows"),
        F.count_distinct("listing_id").alias("adverts"),
    )

    def pivot_metric(name: str, by_flat: bool) -> Column:
        return F.max(F.when(F.col("by_flat") == by_flat, F.col(name)))

    return stats.groupBy("district_clean").agg(
        pivot_metric("rows", by_flat=False).alias("row_count"),
        pivot_metric("adverts", by_flat=False).alias("listing_count"),
        F.zeroifnull(pivot_metric("rows", by_flat=True)).alias("flat_count"),
        pivot_metric("median", by_flat=False).alias("median_price_rows"),
        pivot_metric("median", by_flat=True).alias("median_price_flats"),
    )


def deduplicate_offers(cleaned: DataFrame) -> DataFrame:
    """Keep the latest row per listing, then the latest listing per offer. Null keys never match."""
    has_null_key = F.greatest(*(F.col(name).isNull() for name in OFFER_KEY))
    listings = get_latest_postings(cleaned, ["listing_id"])
    with_dedup_key = listings.withColumn("_alone", F.when(has_null_key, F.col("id")))
    return get_latest_postings(with_dedup_key, [*OFFER_KEY, "_alone"]).drop("_alone")
