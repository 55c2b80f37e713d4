"""Exploratory market analysis: data for each table and chart, individually or as one report."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens.operators import amenities, market
from flatlens.parallel import run_concurrently
from flatlens.plans.stages import cleaned_listings
from flatlens.sources.outputs import OutputFolder
from flatlens.sources.storage import materialize
from flatlens.sources.tables import load

_REPORT_TABLES = {
    "price_histograms": market.price_histograms,
    "price_summary": market.price_summary,
    "district_price_ranking": market.district_price_ranking,
    "district_price_median": market.district_price_median,
    "price_box_by_direction": market.price_box_by_direction,
    "price_box_by_bedrooms": market.price_box_by_bedrooms,
    "area_price_points": market.area_price_points,
    "correlation_matrix": market.correlation_matrix,
    "listings_by_district": market.listings_by_district,
    "listings_by_month": market.listings_by_month,
    "bedroom_distribution": market.bedroom_distribution,
    "furnishing_legal_distribution": market.furnishing_legal_distribution,
}

_REPORT_COLUMNS = (
    "id",
    "listing_id",
    *amenities.WARD_KEY,
    "direction_clean",
    "furnishing_label",
    "legal_label",
    "posted_at",
    *market.CORRELATED_COLUMNS,
)


def market_exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build all market report tables in one run and return the key findings.

    Saves thirteen tables, each named after the corresponding standalone job.
    """
    output = OutputFolder(spark, output_dir)
    amenity_table = load(spark, data_dir, "neighborhood_amenities")
    cleaned = materialize(cleaned_listings(spark, data_dir).select(*_REPORT_COLUMNS))
    builders = {
        **_REPORT_TABLES,
        "amenity_by_district": partial(amenities.by_district, amenities=amenity_table),
    }

    def save_table(name: str) -> DataFrame:
        return output.table(name, builders[name](cleaned))

    saved = run_concurrently(spark, [partial(save_table, name) for name in builders])
    return _build_findings(dict(zip(builders, saved)))


def _build_findings(tables: dict[str, DataFrame]) -> DataFrame:
    def get_top_ranked(
        table_name: str, rank_col: str, label_col: str, value_col: str
    ) -> DataFrame:
        return (
            tables[table_name].filter(F.col(rank_col) == 1).select(label_col, value_col)
        )

    def get_top_label(attribute: str) -> DataFrame:
        is_top = (F.col("attribute") == attribute) & (F.col("count_rank") == 1)
        return (
            tables["furnishing_legal_distribution"]
            .filter(is_top)
            .select("label", "share_pct")
        )

    district_col = "district_clean"
    top_rows_by_finding = {
        "dearest_district_mean": get_top_ranked(
            "district_price_ranking", "price_rank", district_col, "mean_price"
        ),
        "dearest_district_median": get_top_ranked(
            "district_price_median", "price_rank", district_col, "median_price"
        ),
        "dearest_direction": get_top_ranked(
            "price_box_by_direction", "price_rank", "direction_clean", "median"
        ),
        "busiest_district": get_top_ranked(
            "listings_by_district", "count_rank", district_col, "listing_count"
        ),
        "busiest_month": tables["listings_by_month"]
        .filter("is_busiest")
        .drop("is_busiest"),
        "top_furnishing": get_top_label("furnishing"),
        "top_legal": get_top_label("legal"),
        "best_amenity_district": get_top_ranked(
            "amenity_by_district", "score_rank", district_col, "mean_score"
        ),
    }
    findings = (
        top_rows.toDF("label", "value").select(
            F.lit(name).alias("finding"), "label", F.col("value").cast("double")
        )
        for name, top_rows in top_rows_by_finding.items()
    )
    return reduce(DataFrame.union, findings)


def district_price_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank districts with at least 30 priced listings by mean price per square metre."""
    return market.district_price_ranking(cleaned_listings(spark, data_dir))


def district_price_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all districts by their exact median price per square metre."""
    return market.district_price_median(cleaned_listings(spark, data_dir))


def approx_district_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the unit price per district and overall, in a single pass."""
    return market.approx_price_quartiles(cleaned_listings(spark, data_dir))


def price_box_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the unit price, in millions, for each compass direction."""
    return market.price_box_by_direction(cleaned_listings(spark, data_dir))


def price_box_by_bedrooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the unit price, in millions, for one to four bedrooms."""
    return market.price_box_by_bedrooms(cleaned_listings(spark, data_dir))


def price_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin histograms of the unit price and its logarithm."""
    return market.price_histograms(cleaned_listings(spark, data_dir))


def price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the unit price and its logarithm: count, mean, spread, quartiles and skewness."""
    return market.price_summary(cleaned_listings(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of area, room counts, codes and prices, tolerating nulls."""
    return market.correlation_matrix(cleaned_listings(spark, data_dir))


def area_price_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return area vs. total price scatter plot points, up to 200 square metres and 15 billion."""
    return market.area_price_points(cleaned_listings(spark, data_dir))


def area_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend of total price against area, per district and overall."""
    return market.area_price_trend(cleaned_listings(spark, data_dir))


def district_price_band_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate listings by district and price band."""
    return market.district_price_bands(cleaned_listings(spark, data_dir))


def price_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the unit price by district, direction, bedrooms, furnishing and legal status."""
    return market.price_by_attribute(cleaned_listings(spark, data_dir))


def listings_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned listings per district, with each district's share of the market."""
    return market.listings_by_district(cleaned_listings(spark, data_dir))


def listings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned listings by posting month and flag the month with the most listings."""
    return market.listings_by_month(cleaned_listings(spark, data_dir))


def bedroom_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of listings by bedroom count, for one to four bedrooms."""
    return market.bedroom_distribution(cleaned_listings(spark, data_dir))


def furnishing_legal_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each furnishing and legal status, including unknown values."""
    return market.furnishing_legal_distribution(cleaned_listings(spark, data_dir))


def project_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank building projects by listing count, with their median unit price."""
    return market.project_ranking(cleaned_listings(spark, data_dir))
