"""Tests for cleaning and enrichment, covering missing input columns and job output tables."""

import json

import pytest

from flatlens.operators.amenities import with_amenity_score
from flatlens.operators.cleaning import (
    clean,
    drop_log,
    format_error_summary,
    compute_cleaning_counts,
)
from flatlens.plans import amenities, cleaning, duplicates
from flatlens.schemas import AMENITIES_SCHEMA, LISTINGS_SCHEMA
from flatlens.sources.tables import load, read_table
from tests.support import (
    NAN,
    make_dataframe,
    make_listing,
    read_text,
    collect_sorted_tuples,
    write_tables,
)


def test_any_subset_of_columns_can_be_cleaned(spark):
    df = spark.createDataFrame(
        [(80.0, 7e7), (NAN, 6e7), (5.0, 1.0)], ["area_m2", "price_per_m2"]
    )
    assert collect_sorted_tuples(
        clean(df), "area_m2", "price_per_m2", "district_clean"
    ) == [
        (80.0, 7e7, None),
        (None, 6e7, None),
    ]
    assert collect_sorted_tuples(drop_log(df)) == [
        (None, -1, "area_out_of_range", 5.0, "drop")
    ]
    assert format_error_summary(compute_cleaning_counts(df).first())[2:] == [
        "- column 'district' is absent for 3 rows",
        "- column 'direction' is absent for 3 rows",
    ]


def test_amenity_score_is_null_when_lookup_is_empty_or_lacks_score_column(spark):
    cleaned_df = clean(make_dataframe(spark, "listings", [make_listing(1)]))
    wards_df = make_dataframe(
        spark, "neighborhood_amenities", [{"district_clean": "North", "ward": "First"}]
    )
    for lookup_df in (wards_df.limit(0), wards_df.drop("amenity_score")):
        assert collect_sorted_tuples(
            with_amenity_score(cleaned_df, lookup_df), "id", "amenity_score"
        ) == [(1, None)]


def test_cleaned_table_and_log_cover_each_row_once_and_are_overwritten_on_rerun(
    spark, data_dir, tmp_path
):
    output_dir = tmp_path / "out"

    def read_output(table_name):
        return spark.read.parquet(f"{output_dir}/{table_name}.parquet")

    cleaning.clean_listings(spark, data_dir, str(output_dir))
    ids_df = (
        read_output("cleaned_listings")
        .select("id")
        .union(read_output("cleaning_log").select("id"))
    )
    assert collect_sorted_tuples(ids_df) == collect_sorted_tuples(
        load(spark, data_dir, "listings"), "id"
    )
    assert read_output("cleaned_listings").columns[:32] == LISTINGS_SCHEMA.names

    cleaning.clean_listings(
        spark, write_tables(tmp_path, listings=[make_listing(1)]), str(output_dir)
    )
    assert read_output("cleaned_listings").count() == 1
    assert (
        read_output("cleaning_log").count() == 0
        and "issue_type" in read_output("cleaning_log").columns
    )
    summary = read_text(output_dir / "error_summary.txt")
    assert summary.splitlines() == [
        "Logged as outliers: none",
        "Structural errors: none",
    ]


@pytest.mark.parametrize(
    "job", [cleaning.iqr_price_outliers, cleaning.three_sigma_price_outliers]
)
def test_union_of_outliers_and_remaining_rows_equals_cleaned_listings(
    spark, data_dir, tmp_path, job
):
    outliers_df = job(spark, data_dir, str(tmp_path)).select("id")
    remaining_df = spark.read.parquet(f"{tmp_path}/remaining_listings.parquet").select(
        "id"
    )
    assert outliers_df.count() > 0
    cleaned_df = clean(load(spark, data_dir, "listings"))
    assert collect_sorted_tuples(
        outliers_df.union(remaining_df)
    ) == collect_sorted_tuples(cleaned_df, "id")


def test_invalid_listings_are_quarantined_with_their_reason(spark, tmp_path):
    rows = [
        make_listing(1),
        make_listing(2, area_m2=0.0, total_price=None),
        make_listing(3, total_price=0),
    ]
    cleaning.validate_listings(
        spark, write_tables(tmp_path, listings=rows), f"{tmp_path}/out"
    )
    invalid_df = spark.read.parquet(f"{tmp_path}/out/invalid_listings.parquet")
    assert collect_sorted_tuples(invalid_df, "id", "invalid_reason") == [
        (2, "area"),
        (3, "price"),
    ]


def test_deduplicated_table_keeps_all_columns(spark, data_dir, tmp_path):
    duplicates.dedup_listings(spark, data_dir, str(tmp_path))
    deduplicated_df = spark.read.parquet(f"{tmp_path}/deduplicated_listings.parquet")
    assert deduplicated_df.columns == [*LISTINGS_SCHEMA.names, "copy_count"]


def test_enrichment_reports_total_and_matched_counts(spark, data_dir, tmp_path):
    enriched_df = amenities.enrich_listings(spark, data_dir, str(tmp_path))
    assert json.loads(read_text(tmp_path / "enrichment_report.json")) == {
        "listing_count": enriched_df.count(),
        "matched_count": enriched_df.dropna(subset=["amenity_score"]).count(),
    }


def test_amenity_output_is_readable_by_downstream_jobs(spark, data_dir, tmp_path):
    amenities.build_ward_amenities(spark, data_dir, str(tmp_path))
    amenities_df = read_table(
        spark, f"{tmp_path}/neighborhood_amenities.csv", AMENITIES_SCHEMA
    )
    first_ward_df = amenities_df.filter("district_clean = 'North' AND ward = 'First'")
    assert collect_sorted_tuples(first_ward_df) == [
        ("First", "North", 2, 0, 0, 1, 0, 2.0)
    ]
    unmapped_df = spark.read.csv(
        f"{tmp_path}/districts_without_map_data.csv", header=True
    )
    unmapped_districts = {row.district_clean for row in unmapped_df.collect()}
    assert "Bleak" in unmapped_districts and "North" not in unmapped_districts
