"""Streaming jobs over the latest version of each listing; a new version retracts the previous one.

Spark's streaming state tracks the latest version. The superseded version is looked up in the
pre-batch snapshot of a table of active versions, so a replayed batch computes the same delta.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from flatlens.operators.amenities import with_amenity_score
from flatlens.operators.cleaning import with_cleaning_decision
from flatlens.operators.market import MIN_RANKED_LISTINGS
from flatlens.operators.recrawls import get_latest_crawls
from flatlens.recommend.candidates import candidate_figures, within_reach
from flatlens.recommend.engine import recommend
from flatlens.schemas import BOOLEAN, DOUBLE, INT, LONG, TEXT, build_schema
from flatlens.sources.outputs import OutputFolder
from flatlens.sources.storage import materialize
from flatlens.sources.tables import load
from flatlens.sources.versioned import UpsertTable
from flatlens.streaming.runner import (
    FILES_PER_BATCH,
    process_available_batches,
    read_stream,
)

# Sum prices as decimals so that retractions do not accumulate floating-point error.
_EXACT_DECIMAL_TYPE = DecimalType(38, 9)

_PRICE_SORT_ORDER = ["total_price"]

_DISTRICT_PRICES_SCHEMA = build_schema(
    district_clean=TEXT,
    listing_count=LONG,
    mean_price=DOUBLE,
    is_ranked=BOOLEAN,
    price_sum=_EXACT_DECIMAL_TYPE,
)
_RECOMMENDATIONS_SCHEMA = build_schema(
    profile_id=LONG,
    score_rank=INT,
    id=LONG,
    listing_id=LONG,
    score_price=DOUBLE,
    score_area=DOUBLE,
    score_amenity=DOUBLE,
    score_total=DOUBLE,
)


def _get_latest_versions(recrawls: DataFrame, *columns: str) -> DataFrame:
    """Return each listing's latest version, with a null ``price_per_m2`` if cleaning rejects it."""
    base_columns = ["listing_id", "id", "crawled_at", "district_clean", "price_per_m2"]
    return get_latest_crawls(
        with_cleaning_decision(recrawls).select(*base_columns, *columns)
    ).drop("crawled_at")


def stream_district_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each district's mean unit price as listings are added and repriced.

    Maintains the ``districts`` table and its contributing ``adverts`` under ``district_prices``.
    """
    output = OutputFolder(spark, output_dir).subfolder("district_prices")
    latest = _get_latest_versions(
        read_stream(spark, data_dir, "listing_recrawls", files_per_batch)
    )
    listings_table = UpsertTable(
        spark, f"{output.path}/adverts", latest.schema, ["listing_id"]
    )
    districts_table = UpsertTable(
        spark, f"{output.path}/districts", _DISTRICT_PRICES_SCHEMA, ["district_clean"]
    )

    def to_deltas(listings: DataFrame, sign: int) -> DataFrame:
        signed_price = (
            (sign * F.col("price_per_m2")).cast(_EXACT_DECIMAL_TYPE).alias("price_sum")
        )
        return listings.select(
            "district_clean", F.lit(sign).alias("listing_count"), signed_price
        )

    def save_batch(version: int, updates: DataFrame) -> None:
        valid_updates = updates.dropna(subset=["district_clean", "price_per_m2"])
        superseded = listings_table.lookup(updates, as_of=version - 1)
        deltas = materialize(
            to_deltas(valid_updates, 1).union(to_deltas(superseded, -1))
        )
        affected_districts = deltas.select("district_clean").distinct()
        previous_totals = districts_table.lookup(affected_districts, as_of=version - 1)
        listing_count = F.sum("listing_count")
        price_sum = F.sum("price_sum")
        updated_totals = (
            deltas.union(previous_totals.select(*deltas.columns))
            .groupBy("district_clean")
            .agg(
                listing_count.alias("listing_count"),
                F.try_divide(price_sum.cast("double"), listing_count).alias(
                    "mean_price"
                ),
                (listing_count >= MIN_RANKED_LISTINGS).alias("is_ranked"),
                price_sum.alias("price_sum"),
            )
        )
        districts_table.commit(
            version,
            updated_totals.filter(F.col("listing_count") > 0),
            replacing=affected_districts,
        )
        listings_table.commit(version, valid_updates, replacing=updates)

    process_available_batches(latest, output, save_batch)
    return districts_table.read().drop("price_sum")


def stream_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each buyer's top five newly crawled listings as they arrive and change.

    Re-ranks only buyers for whom a new or superseded version is a candidate, and only against
    offers in their districts and price ranges. Maintains the ``recommendations`` table and its
    source ``offers`` under ``live_recommendations``.
    """
    output = OutputFolder(spark, output_dir).subfolder("live_recommendations")
    amenities = load(spark, data_dir, "neighborhood_amenities")
    profiles = load(spark, data_dir, "buyer_profiles")
    recrawls = read_stream(spark, data_dir, "listing_recrawls", files_per_batch)
    latest = _get_latest_versions(
        recrawls, "ward", "area_m2", "bedrooms", "total_price"
    )

    def to_offers(listings: DataFrame) -> DataFrame:
        return with_amenity_score(listings.dropna(subset=["price_per_m2"]), amenities)

    offers_table = UpsertTable(
        spark,
        f"{output.path}/offers",
        to_offers(latest).schema,
        ["listing_id"],
        order=_PRICE_SORT_ORDER,
    )
    recommendations_table = UpsertTable(
        spark, f"{output.path}/recommendations", _RECOMMENDATIONS_SCHEMA, ["profile_id"]
    )

    def save_batch(version: int, updates: DataFrame) -> None:
        offers_table.commit(version, to_offers(updates), replacing=updates)
        changed_offers = offers_table.rows_of(version)
        if version == offers_table.versions()[0]:
            recommendations_table.commit(version, recommend(changed_offers, profiles))
            return
        changed_offers = changed_offers.unionByName(
            offers_table.lookup(updates, as_of=version - 1)
        )
        candidate_stats = candidate_figures(changed_offers, profiles)
        affected_profiles = materialize(
            profiles.join(candidate_stats, "profile_id", "left_semi")
        )
        if not affected_profiles.isEmpty():
            candidates = within_reach(offers_table.read(version), affected_profiles)
            recommendations_table.commit(
                version,
                recommend(candidates, affected_profiles),
                replacing=affected_profiles,
            )

    process_available_batches(latest, output, save_batch)
    return recommendations_table.read()
