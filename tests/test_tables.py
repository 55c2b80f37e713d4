"""Tests for input readers, output writers and versioned tables."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flatlens.schemas import (
    AMENITIES_SCHEMA,
    BUYER_PROFILES_SCHEMA,
    LONG,
    TEXT,
    build_schema,
)
from flatlens.sources import storage
from flatlens.sources.outputs import OutputFolder
from flatlens.sources.tables import create_local_dataframe, read_table
from flatlens.sources.versioned import AppendTable, UpsertTable
from tests.support import collect_sorted_tuples

PAIRS_SCHEMA = build_schema(key=LONG, text=TEXT)


@pytest.mark.parametrize("read", [lambda *args: read_table(*args, AMENITIES_SCHEMA)])
def test_missing_path_and_unsupported_format_raise(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError):
        read(spark, f"{tmp_path}/absent.csv")
    (tmp_path / "notes.txt").write_text("x")
    with pytest.raises(ValueError, match="Unsupported format"):
        read(spark, f"{tmp_path}/notes.txt")


def test_csv_tables_match_columns_by_name(spark, tmp_path):
    path = tmp_path / "wards.CSV"
    path.write_text(
        "amenity_score,note,ward,school_count\nNaN,x, A ,3.0\n4.5,y,B,many\n"
    )
    amenities_df = read_table(spark, str(path), AMENITIES_SCHEMA)
    assert amenities_df.columns == AMENITIES_SCHEMA.names
    assert collect_sorted_tuples(
        amenities_df, "ward", "district_clean", "school_count", "amenity_score"
    ) == [
        (" A ", None, 3, None),
        ("B", None, None, 4.5),
    ]


def test_reads_buyer_profiles_from_json(spark, tmp_path):
    path = tmp_path / "buyers.json"
    path.write_text(json.dumps({"profile_id": 1, "preferred_districts": ["North"]}))
    buyers_df = read_table(spark, str(path), BUYER_PROFILES_SCHEMA)
    assert collect_sorted_tuples(
        buyers_df, "profile_id", "preferred_districts", "name"
    ) == [(1, ["North"], None)]


@pytest.mark.parametrize("file_format", ["csv", "json"])
@settings(max_examples=3, deadline=None, database=None)
@given(
    st.lists(st.text(' ",\\\r\n\t#aữ\U0001f3e1', max_size=6), min_size=100, unique=True)
)
@example([None, "", '""', '"', "\r", "a\r\nb", "null", "NaN", 'long "text",\n' * 5000])
def test_exported_text_round_trips(spark, file_format, texts):
    write = getattr(OutputFolder(spark), file_format)
    reloaded_df = write(
        "texts", create_local_dataframe(spark, enumerate(texts), PAIRS_SCHEMA)
    )
    expected = [text or None for text in texts] if file_format == "csv" else texts
    assert collect_sorted_tuples(reloaded_df) == list(enumerate(expected))


def test_overwriting_output_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("mine")
    output = OutputFolder(spark, str(tmp_path))
    output.table("numbers", spark.range(5))
    assert collect_sorted_tuples(output.table("numbers", spark.range(1))) == [(0,)]
    assert (tmp_path / "keep.txt").read_text() == "mine"


def test_scratch_tables_are_written_to_shared_folder_and_cleaned_up(spark):
    with storage.materialized(spark.range(3)) as scratch_df:
        file_path = Path(scratch_df.inputFiles()[0].removeprefix("file://"))
        assert file_path.is_relative_to(
            storage.get_shared_folder(spark).removeprefix("file:")
        )
        assert scratch_df.count() == 3
    assert not file_path.exists()


def test_replayed_append_is_skipped(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), PAIRS_SCHEMA)
    assert table.read().count() == 0
    for version, text in [(0, "a"), (1, "b"), (1, "replayed")]:
        table.commit(
            version, create_local_dataframe(spark, [(version, text)], PAIRS_SCHEMA)
        )
    assert collect_sorted_tuples(table.read()) == [(0, "a"), (1, "b")]


def test_upserts_and_deletes_apply_across_compactions(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), PAIRS_SCHEMA, ["key"], compact_after=3)
    commits = [
        ([(1, "a"), (2, "b"), (3, "c")], []),
        ([(2, "b2"), (2, "b3")], [3]),
        ([(3, "back")], [1, 3]),
        ([(2, "b4")], []),
        ([], [3, 9]),
    ]
    expected_states, state = [], []
    for version, (rows, deleted_keys) in enumerate(commits):
        deleted_keys_df = create_local_dataframe(
            spark, [(key, None) for key in deleted_keys], PAIRS_SCHEMA
        )
        table.commit(
            version, create_local_dataframe(spark, rows, PAIRS_SCHEMA), deleted_keys_df
        )
        state = sorted(
            [row for row in state if row[0] not in {*deleted_keys, *dict(rows)}] + rows
        )
        expected_states.append(state)
    assert [
        collect_sorted_tuples(table.read(version)) for version in table.versions()
    ] == expected_states
    assert len(list(tmp_path.glob("snapshots/*"))) == 1


def test_run_deletes_only_its_own_superseded_snapshots(spark, tmp_path):
    for versions in (range(2), range(2, 6)):
        table = UpsertTable(
            spark, str(tmp_path), PAIRS_SCHEMA, ["key"], compact_after=1
        )
        for version in versions:
            table.commit(
                version,
                create_local_dataframe(
                    spark, [(version % 2, str(version))], PAIRS_SCHEMA
                ),
            )
    assert sorted(int(path.name) for path in tmp_path.glob("snapshots/*")) == [
        0,
        1,
        4,
        5,
    ]
    assert collect_sorted_tuples(table.read(3)) == [(0, "2"), (1, "3")]


def test_key_lookup_avoids_full_table_scan(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), PAIRS_SCHEMA, ["key"])
    table.commit(
        0, spark.range(80_000).repartition(8).selectExpr("id AS key", "'a' AS text")
    )
    result_df = table.lookup(
        create_local_dataframe(spark, [(40_000, None)], PAIRS_SCHEMA)
    )
    assert result_df.collect() == [(40_000, "a")]
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 20_000


def test_failed_commit_leaves_table_unchanged(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), PAIRS_SCHEMA, ["key"])
    table.commit(0, create_local_dataframe(spark, [(1, "a")], PAIRS_SCHEMA))
    failing_df = spark.range(2).select(
        F.col("id").alias("key"), F.raise_error("stop").cast(TEXT)
    )
    with pytest.raises(Exception, match="stop"):
        table.commit(1, failing_df.toDF(*PAIRS_SCHEMA.names))
    assert collect_sorted_tuples(table.read()) == [(1, "a")]
    table.commit(1, create_local_dataframe(spark, [(1, "b")], PAIRS_SCHEMA))
    assert collect_sorted_tuples(table.read()) == [(1, "b")]
