"""Diagnostics for buyer profiles with no candidates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlens.operators.joins import lookup_join
from flatlens.recommend.candidates import (
    ANYWHERE,
    TARGETS,
    buyer_scopes,
    candidate_figures,
    offer_scopes,
)
from flatlens.sources.storage import materialize


def explain_unmatched(offers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each unmatched profile with the first filter it fails and its unknown districts."""
    offers = offers.withColumn("amenity_score", F.lit(None).cast("double"))
    matched_profiles = candidate_figures(offers, profiles)
    unmatched_profiles = materialize(
        profiles.join(matched_profiles, "profile_id", "left_anti")
    )
    available_scopes = (
        offer_scopes(offers).select("scope", F.lit(True).alias("is_served")).distinct()
    )
    reason = (
        F.when(F.greatest(*(F.col(name).isNull() for name in TARGETS)), "incomplete")
        .when(F.col("has_district").isNull(), "district")
        .when(F.col("has_budget").isNull(), "budget")
        .otherwise("bedrooms")
    )
    return (
        unmatched_profiles.join(
            _find_unknown_districts(unmatched_profiles, available_scopes), "profile_id"
        )
        .join(
            _check_district_filter(unmatched_profiles, available_scopes),
            "profile_id",
            "left",
        )
        .join(
            _get_profiles_passing_budget(unmatched_profiles, offers),
            "profile_id",
            "left",
        )
        .select("profile_id", reason.alias("reason"), "unknown_districts")
    )


def _find_unknown_districts(
    profiles: DataFrame, available_scopes: DataFrame
) -> DataFrame:
    preferred_districts = profiles.select(
        "profile_id", F.explode_outer("preferred_districts").alias("scope")
    )
    known_districts = available_scopes.filter(F.col("scope") != ANYWHERE)
    unknown_district = F.when(F.col("is_served").isNull(), F.col("scope"))
    return (
        lookup_join(
            preferred_districts, known_districts, ["scope"], spread_by="profile_id"
        )
        .groupBy("profile_id")
        .agg(F.sort_array(F.collect_set(unknown_district)).alias("unknown_districts"))
    )


def _check_district_filter(
    profiles: DataFrame, available_scopes: DataFrame
) -> DataFrame:
    profile_scopes = lookup_join(
        buyer_scopes(profiles), available_scopes, ["scope"], spread_by="profile_id"
    )
    return profile_scopes.groupBy("profile_id").agg(
        F.max("is_served").alias("has_district")
    )


def _get_profiles_passing_budget(profiles: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the profiles that have candidates when the bedroom filter is ignored."""
    candidate_stats = candidate_figures(
        offers.withColumn("bedrooms", F.lit(0)),
        profiles.withColumn("target_bedrooms", F.lit(0)),
    )
    return candidate_stats.select("profile_id", F.lit(True).alias("has_budget"))
