"""Market summary tables. Every function takes cleaned listings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatlens.functions.codes import DIRECTIONS, UNKNOWN
from flatlens.functions.dates import month_of
from flatlens.functions.prices import (
    BILLION,
    MILLION,
    PRICE_BANDS,
    log_price,
    price_band,
)
from flatlens.operators import statistics
from flatlens.operators.cleaning import filter_priced
from flatlens.operators.grouping import aggregate_with_total, with_share_pct
from flatlens.operators.quantiles import QUARTILES, exact_quantiles, summarize
from flatlens.operators.ranking import get_top_n, with_global_rank

# A district's mean price is too noisy to rank below this many listings.
MIN_RANKED_LISTINGS = 30

TYPICAL_BEDROOM_RANGE = (1, 4)

# Axis limits for the chart of total price against area.
CHART_AREA_M2 = (0, 200)
CHART_TOTAL_PRICE = (0, 15_000_000_000)

CORRELATED_COLUMNS = (
    "area_m2",
    "bedrooms",
    "bathrooms",
    "direction_code",
    "balcony_code",
    "furnishing_code",
    "legal_code",
    "total_price",
    "price_per_m2",
)

_LABELLED_ATTRIBUTES = {
    "district": "district_clean",
    "direction": "direction_clean",
    "furnishing": "furnishing_label",
    "legal": "legal_label",
}


def _listing_count() -> Column:
    return F.count("*").alias("listing_count")


def _filter_non_null_district(cleaned: DataFrame) -> DataFrame:
    return cleaned.filter(F.col("district_clean").isNotNull())


def _aggregate_by_district_with_total(df: DataFrame, *aggregates: Column) -> DataFrame:
    groups = aggregate_with_total(df, "district_clean", *aggregates)
    return groups.filter(F.col("is_total") | F.col("district_clean").isNotNull())


def district_price_ranking(
    cleaned: DataFrame, min_listings: int = MIN_RANKED_LISTINGS
) -> DataFrame:
    """Rank districts with at least ``min_listings`` priced listings by mean unit price."""
    means = (
        _filter_non_null_district(filter_priced(cleaned))
        .groupBy("district_clean")
        .agg(_listing_count(), F.avg("price_per_m2").alias("mean_price"))
        .filter(F.col("listing_count") >= min_listings)
    )
    return with_global_rank(
        means, [F.round("mean_price").desc(), "district_clean"], "price_rank"
    )


def district_price_median(cleaned: DataFrame) -> DataFrame:
    """Rank all districts with priced listings by median unit price."""
    medians = exact_quantiles(
        _filter_non_null_district(cleaned),
        "price_per_m2",
        {"median_price": 0.5},
        ["district_clean"],
    ).select(
        "district_clean", F.col("value_count").alias("listing_count"), "median_price"
    )
    return with_global_rank(
        medians, [F.round("median_price").desc(), "district_clean"], "price_rank"
    )


def _compute_price_boxplot_stats(cleaned: DataFrame, group_col: str) -> DataFrame:
    in_millions = cleaned.select(
        "id", group_col, (F.col("price_per_m2") / MILLION).alias("price")
    )
    return statistics.compute_boxplot_stats(in_millions, "price", group_col)


def price_box_by_direction(cleaned: DataFrame) -> DataFrame:
    """Compute unit price box plot statistics in millions per direction, ranked by median."""
    order = [F.round("median", 6).desc(), "direction_clean"]
    stats = _compute_price_boxplot_stats(cleaned, "direction_clean")
    return get_top_n(stats, order, len(DIRECTIONS), "price_rank")


def price_box_by_bedrooms(cleaned: DataFrame) -> DataFrame:
    """Compute unit price box plot statistics in millions for each typical bedroom count."""
    return _compute_price_boxplot_stats(
        cleaned.filter(F.col("bedrooms").between(*TYPICAL_BEDROOM_RANGE)), "bedrooms"
    )


def price_histograms(cleaned: DataFrame, bins: int = 50) -> DataFrame:
    """Compute histograms of the unit price in millions and on the log scale."""
    price = F.col("price_per_m2")
    scales = {"millions": price / MILLION, "log": log_price(price)}
    return statistics.compute_histograms(filter_priced(cleaned), scales, bins)


def price_summary(cleaned: DataFrame) -> DataFrame:
    """Compute summary statistics for the unit price and its logarithm."""
    price = F.col("price_per_m2")
    return statistics.describe(
        filter_priced(cleaned), {"vnd": price, "log": log_price(price)}
    )


def correlation_matrix(cleaned: DataFrame) -> DataFrame:
    """Compute pairwise correlations of area, room counts, category codes and prices."""
    return statistics.compute_correlations(cleaned, CORRELATED_COLUMNS)


def area_price_points(cleaned: DataFrame) -> DataFrame:
    """Return the listings within the axis limits of the area and price chart."""
    area = F.col("area_m2")
    price = F.col("total_price")
    in_range = cleaned.filter(
        area.between(*CHART_AREA_M2) & price.between(*CHART_TOTAL_PRICE)
    )
    return in_range.select(
        "id", "listing_id", area, (price / BILLION).alias("price_billions")
    )


def area_price_trend(cleaned: DataFrame) -> DataFrame:
    """Fit a least-squares regression of total price on area, per district and overall."""
    points = cleaned.select("district_clean", "area_m2", "total_price")
    return _aggregate_by_district_with_total(
        points.dropna(subset=["area_m2", "total_price"]),
        F.count("area_m2").alias("listing_count"),
        *statistics.linear_fit_aggregates("area_m2", "total_price"),
    )


def approx_price_quartiles(cleaned: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate district and overall quartiles in one pass, with rank error <= ``1 / accuracy``."""
    estimates = F.percentile_approx("price_per_m2", list(QUARTILES.values()), accuracy)
    return _aggregate_by_district_with_total(
        filter_priced(cleaned).select("district_clean", "price_per_m2"),
        F.count("price_per_m2").alias("listing_count"),
        *(estimates[index].alias(name) for index, name in enumerate(QUARTILES)),
    )


def district_price_bands(cleaned: DataFrame) -> DataFrame:
    """Count priced listings per district, with one column for each price band."""
    return (
        _filter_non_null_district(filter_priced(cleaned))
        .withColumn("band", price_band(F.col("price_per_m2")))
        .groupBy("district_clean")
        .agg(
            *(F.count_if(F.col("band") == b).alias(b) for b in PRICE_BANDS),
            _listing_count(),
        )
    )


def price_by_attribute(cleaned: DataFrame) -> DataFrame:
    """Compute count, mean and median unit price per value of five attributes, in long format."""
    keys = ["attribute", "label", "bedrooms"]

    def build_key(attribute: str, label=F.lit(None), bedrooms=F.lit(None)) -> Column:
        values = F.lit(attribute), label.cast("string"), bedrooms.cast("double")
        return F.struct(*(value.alias(key) for key, value in zip(keys, values)))

    groups = [
        build_key(name, label=F.col(column))
        for name, column in _LABELLED_ATTRIBUTES.items()
    ]
    groups.append(build_key("bedrooms", bedrooms=F.col("bedrooms")))
    prices = cleaned.select("price_per_m2", F.inline(F.array(*groups)))
    non_null = prices.dropna(how="all", subset=["label", "bedrooms"])
    return exact_quantiles(
        non_null, "price_per_m2", {"median_price": 0.5}, keys
    ).withColumnsRenamed({"value_count": "listing_count", "value_mean": "mean_price"})


def listings_by_district(cleaned: DataFrame) -> DataFrame:
    """Rank districts by listing count and include their market share."""
    counts = (
        _filter_non_null_district(cleaned)
        .groupBy("district_clean")
        .agg(_listing_count())
    )
    ranked = with_global_rank(
        counts, [F.desc("listing_count"), "district_clean"], "count_rank"
    )
    return with_share_pct(ranked, "listing_count").select(
        *counts.columns, "share_pct", "count_rank"
    )


def listings_by_month(cleaned: DataFrame) -> DataFrame:
    """Count listings per posting month and flag the busiest month (the earliest, if tied)."""
    month = F.col("posted_month")
    counts = cleaned.groupBy(month_of("posted_at").alias("posted_month")).agg(
        _listing_count()
    )
    sort_key = F.struct(month.isNull(), -F.col("listing_count"), month)
    busiest = counts.agg(F.min_by(month, sort_key)).scalar()
    return counts.withColumn("is_busiest", F.coalesce(month == busiest, F.lit(False)))


def bedroom_distribution(cleaned: DataFrame) -> DataFrame:
    """Compute listing counts and shares by bedroom count, within the typical range."""
    in_range = cleaned.filter(F.col("bedrooms").between(*TYPICAL_BEDROOM_RANGE))
    return with_share_pct(
        in_range.groupBy("bedrooms").agg(_listing_count()), "listing_count"
    )


def furnishing_legal_distribution(cleaned: DataFrame) -> DataFrame:
    """Compute shares and ranks of the furnishing and legal labels, counting nulls as unknown."""
    attributes = ["furnishing", "legal"]
    labels = cleaned.select(
        *(F.col(_LABELLED_ATTRIBUTES[name]).alias(name) for name in attributes)
    )
    counts = (
        labels.fillna(UNKNOWN)
        .unpivot([], attributes, "attribute", "label")
        .groupBy("attribute", "label")
        .agg(_listing_count())
    )
    count = F.col("listing_count")
    window = Window.partitionBy("attribute")
    return counts.withColumns(
        {
            "share_pct": 100.0 * count / F.sum(count).over(window),
            "count_rank": F.row_number().over(window.orderBy(count.desc(), "label")),
        }
    )


def project_ranking(cleaned: DataFrame) -> DataFrame:
    """Rank building projects by listing count and include their median unit price."""
    project_listings = cleaned.filter(F.col("project_name").isNotNull())
    projects = summarize(
        project_listings,
        "price_per_m2",
        {"median_price": 0.5},
        ["project_name"],
        _listing_count(),
    )
    return with_global_rank(
        projects, [F.desc("listing_count"), "project_name"], "count_rank"
    )
