"""Neighbourhood amenities: counting map elements, scoring wards and enriching listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlens.functions.amenities import AMENITY_GROUPS, amenity_group, amenity_score
from flatlens.functions.codes import UNKNOWN
from flatlens.functions.places import normalize_district
from flatlens.operators.grouping import aggregate_with_total
from flatlens.operators.joins import lookup_join
from flatlens.operators.quantiles import exact_quantiles
from flatlens.operators.ranking import with_global_rank
from flatlens.schemas import AMENITIES_SCHEMA, conform_to_schema
from flatlens.sources.storage import materialize

WARD_KEY = ["district_clean", "ward"]
MAP_ELEMENT_KEY = ["element_type", "element_id"]

_MEAN_COUNT_COLUMNS = {
    "mean_schools": "school_count",
    "mean_hospitals": "hospital_count",
    "mean_supermarkets": "supermarket_count",
    "mean_parks": "park_count",
    "mean_bus_stops": "bus_stops_count",
}


def explode_element_tags(map_elements: DataFrame) -> DataFrame:
    """Return one row per tag with its ``amenity_group``. Untagged elements get one null-tag row."""
    tags = F.inline_outer("tags").alias("tag_key", "tag_value")
    group = amenity_group(F.col("tag_key"), F.col("tag_value"))
    return map_elements.select("district", *MAP_ELEMENT_KEY, tags).withColumn(
        "amenity_group", group
    )


def count_elements_by_tag(map_elements: DataFrame) -> DataFrame:
    """Count distinct map elements per district and amenity tag."""
    return (
        explode_element_tags(map_elements)
        .filter(F.col("amenity_group").isNotNull())
        .groupBy("district", "tag_key", "tag_value", "amenity_group")
        .agg(F.count_distinct(*MAP_ELEMENT_KEY).alias("element_count"))
    )


def count_amenities_by_district(map_elements: DataFrame) -> DataFrame:
    """Count distinct elements per amenity group for every input district. Supports streaming."""
    group = F.col("amenity_group")
    # Non-amenity tags only keep the district in the output. Null their keys to deduplicate them.
    element_key = [
        F.when(group.isNotNull(), F.col(name)).alias(name) for name in MAP_ELEMENT_KEY
    ]
    return (
        explode_element_tags(map_elements)
        .select("district", group, *element_key)
        .dropDuplicates()
        .groupBy("district")
        .agg(*(F.count_if(group == name).alias(name) for name in AMENITY_GROUPS))
    )


def get_distinct_wards(listings: DataFrame) -> DataFrame:
    """Return the distinct wards of raw listings. Blank or placeholder districts become unknown."""
    district = F.coalesce(normalize_district("district"), F.lit(UNKNOWN))
    with_location = listings.dropna(subset=["district", "ward"])
    return with_location.select(district.alias("district_clean"), "ward").distinct()


def compute_ward_amenities(wards: DataFrame, map_elements: DataFrame) -> DataFrame:
    """Enrich each ward with its district's amenity counts, score and ``has_map_data`` flag."""
    counts = count_amenities_by_district(map_elements).withColumnRenamed(
        "district", "district_clean"
    )
    flagged_counts = counts.withColumn("has_map_data", F.lit(True))
    return (
        lookup_join(wards, flagged_counts, ["district_clean"], spread_by="ward")
        .fillna({**dict.fromkeys(AMENITY_GROUPS, 0), "has_map_data": False})
        .withColumn("amenity_score", amenity_score())
    )


def compute_ward_means(amenities: DataFrame, *columns: str) -> DataFrame:
    """Aggregate the amenity table to one row per ward, averaging each of ``columns``."""
    with_location = conform_to_schema(amenities, AMENITIES_SCHEMA).dropna(
        subset=WARD_KEY
    )
    return with_location.groupBy(*WARD_KEY).agg(
        *(F.avg(name).alias(name) for name in columns)
    )


def with_amenity_score(cleaned: DataFrame, amenities: DataFrame) -> DataFrame:
    """Add the ward's ``amenity_score`` (null if unmatched) without dropping or duplicating rows."""
    return lookup_join(
        cleaned,
        compute_ward_means(amenities, "amenity_score"),
        WARD_KEY,
        spread_by="id",
    )


def fill_with_district_median(enriched: DataFrame) -> DataFrame:
    """Impute missing scores with the district's median listing score and add ``score_source``."""
    medians = exact_quantiles(
        enriched, "amenity_score", {"_median": 0.5}, ["district_clean"]
    )
    medians = materialize(medians.select("district_clean", "_median"))
    ward_score = F.col("amenity_score")
    median = F.col("_median")
    source = F.when(ward_score.isNotNull(), "ward").when(
        median.isNotNull(), "district_median"
    )
    return (
        lookup_join(enriched, medians, ["district_clean"], spread_by="id")
        .withColumn("score_source", source.otherwise("none"))
        .withColumn("amenity_score", F.coalesce(ward_score, median))
        .drop("_median")
    )


def _count_listings_with_ward_score(
    cleaned: DataFrame, amenities: DataFrame
) -> DataFrame:
    """Count listings per ward and join its score. Aggregating first makes the join one-to-one."""
    counts = cleaned.groupBy(*WARD_KEY).agg(F.count("*").alias("listings"))
    wards = counts.join(
        compute_ward_means(amenities, "amenity_score"), WARD_KEY, "left"
    )
    return wards.withColumn(
        "scored", F.when(F.col("amenity_score").isNotNull(), F.col("listings"))
    )


def compute_score_coverage(cleaned: DataFrame, amenities: DataFrame) -> DataFrame:
    """Compute the count and percentage of listings with a score, per district and overall."""
    totals = aggregate_with_total(
        _count_listings_with_ward_score(cleaned, amenities),
        "district_clean",
        F.zeroifnull(F.sum("listings")).alias("listing_count"),
        F.zeroifnull(F.sum("scored")).alias("matched_count"),
    )
    matched_pct = F.try_divide(100.0 * F.col("matched_count"), F.col("listing_count"))
    return totals.withColumn("matched_pct", matched_pct)


def by_district(cleaned: DataFrame, amenities: DataFrame) -> DataFrame:
    """Rank districts by mean listing score and include the mean amenity counts of their wards."""
    mean_score = F.sum(F.col("amenity_score") * F.col("scored")) / F.sum("scored")
    scores = (
        _count_listings_with_ward_score(
            cleaned.dropna(subset=["district_clean"]), amenities
        )
        .groupBy("district_clean")
        .agg(mean_score.alias("mean_score"))
    )
    mean_counts = (
        compute_ward_means(amenities, *AMENITY_GROUPS)
        .groupBy("district_clean")
        .agg(
            *(
                F.avg(count_col).alias(name)
                for name, count_col in _MEAN_COUNT_COLUMNS.items()
            )
        )
    )
    order = [F.round("mean_score", 6).desc_nulls_last(), "district_clean"]
    ranked = with_global_rank(
        scores.join(mean_counts, "district_clean", "left"), order, "score_rank"
    )
    return ranked.select(
        "district_clean", "mean_score", "score_rank", *_MEAN_COUNT_COLUMNS
    )


def compute_district_scores(amenities: DataFrame) -> DataFrame:
    """Compute each district's ward count and mean ward score, rounded to two decimals."""
    # Round twice so that floating-point summation order cannot change how an exact half rounds.
    mean_score = F.round(F.round(F.avg("amenity_score"), 6), 2)
    return (
        compute_ward_means(amenities, "amenity_score")
        .groupBy("district_clean")
        .agg(F.count("*").alias("ward_count"), mean_score.alias("mean_score"))
    )
