"""Candidate availability in each buyer's preferred segment."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlens.operators.joins import lookup_join
from flatlens.recommend.candidates import candidate_figures
from flatlens.sources.storage import materialize


def compute_segment_reach(
    offers: DataFrame, profiles: DataFrame, cluster_ids: Collection[int]
) -> DataFrame:
    """Count total and preferred-segment candidates for each profile with a preferred segment.

    ``cluster_ids`` are the offers' ``cluster_id`` values. If a buyer has candidates but none in
    the preferred segment, suggest the segment with the most candidates, breaking ties by lowest id.
    """
    offer_attributes = offers.select(
        "district_clean", "bedrooms", "total_price", "cluster_id"
    )
    offers = materialize(offer_attributes).withColumn(
        "amenity_score", F.lit(None).cast("double")
    )
    profiles_with_preference = profiles.dropna(subset="preferred_cluster")
    profile_clusters = profiles_with_preference.withColumn(
        "cluster_id", F.explode(F.lit(list(cluster_ids)).cast("array<long>"))
    )
    cluster_counts = candidate_figures(offers, profile_clusters, by=["cluster_id"])

    count, cluster, preferred_cluster = map(
        F.col, ["candidate_count", "cluster_id", "preferred_cluster"]
    )
    profile_counts = (
        profiles_with_preference.select("profile_id", preferred_cluster)
        .join(cluster_counts, "profile_id", "left")
        .groupBy("profile_id", preferred_cluster)
        .agg(
            F.zeroifnull(F.sum(count)).alias("candidate_count"),
            F.zeroifnull(F.sum(F.when(cluster == preferred_cluster, count))).alias(
                "preferred_count"
            ),
            F.min_by(cluster, F.struct(-count, cluster)).alias("suggested_cluster"),
            F.max(count).alias("suggested_count"),
        )
    )
    segment_prices = offers.groupBy(cluster.alias("preferred_cluster")).agg(
        F.min("total_price").alias("segment_min_price"),
        F.max("total_price").alias("segment_max_price"),
    )
    price_ranges = materialize(segment_prices)
    counts_with_prices = lookup_join(
        profile_counts, price_ranges, ["preferred_cluster"], spread_by="profile_id"
    )
    suggestion_columns = ["suggested_cluster", "suggested_count"]
    needs_suggestion = F.col("preferred_count") == 0
    return counts_with_prices.select(
        *counts_with_prices.drop(*suggestion_columns).columns,
        *(
            F.when(needs_suggestion, F.col(name)).alias(name)
            for name in suggestion_columns
        ),
    )
