"""Test that streaming output is independent of input order, batching and interruptions."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from flatlens.catalog import JOBS
from flatlens.plans import intake
from flatlens.sources import storage
from flatlens.sources.outputs import OutputFolder
from flatlens.sources.tables import load
from flatlens.streaming import market, records, runner
from tests.awkward import build_edge_case_tables
from tests.support import (
    CRAWLED_AT,
    JOB_SQL,
    assert_matches_sql,
    append_input_file,
    make_listing,
    make_profile,
    collect_sorted_tuples,
    write_tables,
)


def run_stream_with_replay(spark, job, table_name: str, folder: Path):
    """Run a job on half of a shuffled table, delete its commits, then resume with the other half."""
    tables = build_edge_case_tables()
    rows = tables[table_name].to_pylist()
    random.Random(7).shuffle(rows)
    data_dir = write_tables(folder / "in", **tables | {table_name: rows[::2]})
    job(spark, data_dir, f"{folder}/out")
    # Simulate a failure after the output is written but before Spark commits the batch to the checkpoint.
    for commit_file in list(folder.glob("out/*/_progress/commits/*")):
        commit_file.unlink()
    append_input_file(folder / "in", table_name, rows[1::2])
    return job(spark, data_dir, f"{folder}/out")


@pytest.fixture(scope="module")
def resumed(spark, tmp_path_factory, run_together):
    folder = tmp_path_factory.mktemp("streams")

    def run_job(name):
        table_name = (
            "map_elements" if name == "stream_amenity_counts" else "listing_recrawls"
        )
        return run_stream_with_replay(spark, JOBS[name], table_name, folder / name)

    return run_together(test_a_replayed_and_resumed_stream_matches_its_sql, run_job)


@pytest.mark.parametrize(
    "name", [name for name in JOB_SQL if name.startswith("stream_")]
)
def test_a_replayed_and_resumed_stream_matches_its_sql(resumed, data_dir, name):
    assert_matches_sql(resumed[name].result(), name, data_dir)


@pytest.mark.parametrize("name", ["stream_district_prices", "stream_recommendations"])
def test_retracts_superseded_listing_versions(spark, tmp_path, name):
    listings = [make_listing(n, area_m2=60.0 + n) for n in range(7)]
    profiles = [
        make_profile(1, preferred_districts=["North"]),
        make_profile(2, preferred_districts=["South"]),
    ]
    initial_rows = [*listings, make_listing(7, district="South")]
    data_dir = write_tables(
        tmp_path, listing_recrawls=initial_rows, buyer_profiles=profiles
    )
    recrawled_at = CRAWLED_AT.replace(day=9)
    invalid_updates = [
        make_listing(10 + n, listing_id=n, crawled_at=recrawled_at, area_m2=1.0)
        for n in (0, 7)
    ]
    append_input_file(tmp_path, "listing_recrawls", invalid_updates)
    assert_matches_sql(JOBS[name](spark, data_dir, files_per_batch=1), name, data_dir)


def test_small_batch_ranks_only_affected_districts_and_removes_scratch_tables(
    spark, tmp_path, monkeypatch
):
    listings = [
        make_listing(n, district=f"D{n % 20}", area_m2=50.0 + n / 100)
        for n in range(1000)
    ]
    profiles = [make_profile(n, preferred_districts=[f"D{n}"]) for n in range(20)]
    data_dir = write_tables(
        tmp_path, listing_recrawls=listings, buyer_profiles=profiles
    )
    for batch in (
        [make_listing(2000, district="D3")],
        [make_listing(2001, district="Unwanted")],
        [],
    ):
        append_input_file(tmp_path, "listing_recrawls", batch)
    original_recommend = market.recommend
    input_counts = []

    def recommend_spy(offers_df, profiles_df):
        input_counts.append((offers_df.count(), profiles_df.count()))
        return original_recommend(offers_df, profiles_df)

    def get_scratch_paths():
        return set(
            storage.glob_paths(spark, f"{storage.get_shared_folder(spark)}/*-scratch-*")
        )

    monkeypatch.setattr(market, "recommend", recommend_spy)
    initial_scratch_paths = get_scratch_paths()
    result_df = market.stream_recommendations(spark, data_dir, files_per_batch=1)
    assert_matches_sql(result_df, "stream_recommendations", data_dir)
    assert (
        input_counts == [(1000, 20), (51, 1)]
        and get_scratch_paths() <= initial_scratch_paths
    )


def test_each_record_is_kept_or_logged_exactly_once(spark, tmp_path):
    initial_rows = [make_listing(1), make_listing(2, bedrooms=11.0)]
    data_dir = write_tables(tmp_path, listing_recrawls=initial_rows)
    append_input_file(
        tmp_path, "listing_recrawls", [*initial_rows, make_listing(3, listing_id=1)]
    )
    cleaned_df = records.stream_clean_listings(
        spark, data_dir, f"{tmp_path}/out", files_per_batch=1
    )
    assert collect_sorted_tuples(cleaned_df, "id") == [(1,), (3,)]
    log_df = spark.read.parquet(f"{tmp_path}/out/crawl_intake/cleaning_log/*")
    assert collect_sorted_tuples(log_df) == [(2, 2, "bedrooms_outlier", 11.0, "drop")]


def test_recovers_from_failure_between_table_writes_without_loss_or_duplicates(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path, listing_recrawls=[make_listing(1), make_listing(2), make_listing(1)]
    )
    output = OutputFolder(spark, f"{tmp_path}/out")
    stream_df = runner.read_stream(spark, data_dir, "listing_recrawls").dropDuplicates(
        ["id"]
    )

    def select_ids(df):
        return df.select("id")

    def inject_failure(df):
        return df.selectExpr("if(id > 0, raise_error('stop'), id) AS id")

    with pytest.raises(StreamingQueryException):
        runner.append_to_tables(
            stream_df, output, first=select_ids, second=inject_failure
        )
    append_input_file(tmp_path, "listing_recrawls", [make_listing(2), make_listing(3)])
    for table_df in runner.append_to_tables(
        stream_df, output, first=select_ids, second=select_ids
    ).values():
        assert collect_sorted_tuples(table_df) == [(1,), (2,), (3,)]


def test_file_receipts_match_batch_job(spark, data_dir, tmp_path):
    receipts_df = run_stream_with_replay(
        spark, records.stream_file_intake, "listing_files", tmp_path
    )
    decisions = collect_sorted_tuples(
        intake.clean_listing_files(spark, data_dir), "file_id", "decision"
    )
    reports_df = intake.file_structure_errors(spark, data_dir)
    assert collect_sorted_tuples(receipts_df) == [
        (
            file_id,
            status,
            decisions.count((file_id, "keep")),
            decisions.count((file_id, "drop")),
            rejected or 0,
        )
        for file_id, status, rejected in collect_sorted_tuples(
            reports_df, "file_id", "file_status", "rejected_count"
        )
    ]
    cleaned_df = spark.read.parquet(f"{tmp_path}/out/file_intake/cleaned_records/*")
    assert cleaned_df.count() == sum(decision == "keep" for _, decision in decisions)
