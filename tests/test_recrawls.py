import pytest

from flatlens.operators.amenities import with_amenity_score
from flatlens.operators.cleaning import clean
from flatlens.operators.recrawls import ListingStore
from flatlens.plans.recrawls import refresh_cleaned_listings, upsert_recrawled_listings
from flatlens.schemas import LISTINGS_SCHEMA
from flatlens.sources.tables import load
from tests.support import (
    assert_matches_sql,
    make_dataframe,
    make_listing,
    collect_sorted_tuples,
)


def test_upsert_is_idempotent_and_independent_of_order_and_batching(
    spark, data_dir, tmp_path
):
    recrawls_df = load(spark, data_dir, "listing_recrawls")
    amenities_df = load(spark, data_dir, "neighborhood_amenities")
    store = ListingStore(spark, str(tmp_path))
    store.start_from(load(spark, data_dir, "listings"))
    store.merge(recrawls_df.filter("id % 2 = 1"))
    store.refresh_cleaned(amenities_df)
    store.merge(recrawls_df.filter("id % 2 = 0"))

    for job in (upsert_recrawled_listings, refresh_cleaned_listings):
        assert_matches_sql(job(spark, data_dir, str(tmp_path)), job.__name__, data_dir)
        assert store.table.versions() == [0, 1, 2]

    rebuilt_df = with_amenity_score(
        clean(store.table.read().select(*LISTINGS_SCHEMA.names)), amenities_df
    )
    assert collect_sorted_tuples(
        store.refresh_cleaned(amenities_df), *rebuilt_df.columns
    ) == collect_sorted_tuples(rebuilt_df)
    log_df = spark.read.parquet(f"{tmp_path}/cleaning_log/*")
    assert collect_sorted_tuples(
        log_df.filter("listing_id = 9002"), "id", "original_value"
    ) == [(8002, 5.0)]


def test_refresh_applies_ward_score_updates_and_writes_only_changed_rows(
    spark, tmp_path
):
    def refresh_and_list_commits(**scores):
        rows = [
            dict(district_clean="North", ward=w, amenity_score=s)
            for w, s in scores.items()
        ]
        refreshed_df = store.refresh_cleaned(
            make_dataframe(spark, "neighborhood_amenities", rows)
        )
        assert collect_sorted_tuples(refreshed_df, "ward", "amenity_score") == [
            (w, scores.get(w)) for w in "abcd"
        ]
        return sorted(tmp_path.glob("cleaned_listings/changes/*"))

    store = ListingStore(spark, str(tmp_path))
    store.start_from(
        make_dataframe(
            spark, "listings", [make_listing(n, ward=w) for n, w in enumerate("abcd")]
        )
    )
    refresh_and_list_commits(a=1.0, b=2.0, d=4.0)
    commits = refresh_and_list_commits(a=9.0, c=3.0, d=4.0)
    assert collect_sorted_tuples(
        spark.read.parquet(str(commits[1])).select("ward").dropna()
    ) == list(zip("abc"))
    assert refresh_and_list_commits(a=9.0, c=3.0, d=4.0) == commits

    # Simulate a crash just before the last refresh completed its commit.
    (commits[1] / "_SUCCESS").unlink()
    assert len(refresh_and_list_commits(a=9.0, d=5.0)) == 3


def test_merge_into_uninitialized_store_raises(spark, data_dir, tmp_path):
    with pytest.raises(RuntimeError, match="Start the store"):
        ListingStore(spark, str(tmp_path)).merge(
            load(spark, data_dir, "listing_recrawls")
        )
