import csv
import io

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flatlens.plans import intake
from flatlens.schemas import LISTINGS_SCHEMA
from flatlens.sources import csv_exports
from flatlens.streaming.records import stream_file_intake
from tests.support import (
    make_dataframe,
    read_text,
    get_sample_dir,
    collect_sorted_tuples,
    write_tables,
)

# Synthetic CSV exports, several of which are intentionally malformed.
FILES = {
    "reordered.CSV": (
        "\ufeff\r\ntitle,note,listing_id,area_m2,total_price,direction,district,price_per_m2\r\n"
        '"two\r\nlines, ""quoted"" \\",x,11, 50 ,3e9,5.9, North ,1\r\n'
        "\r\n"
        "long,x,12,50,3e9,1,North,1,extra\n"
        "short,x,#REF\n"
        'a 5" lone\rreturn,x,14,5,1,Nam,null,1\n'
        '"cut off,x,15\n'
    ),
    "bare.csv": "bedrooms,price_per_m2\n11,7e7\n2,8e7\n2,8e7",
    "header.csv": ",".join(LISTINGS_SCHEMA.names),
    "blank.csv": "\n\r\n",
    "null.csv": None,
    "old.csv.bak": "title\nignored",
}


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    rows = [
        {"file_id": file_id, "file_name": name, "body": body}
        for file_id, (name, body) in enumerate(FILES.items())
    ]
    return write_tables(tmp_path_factory.mktemp("exports"), listing_files=rows)


def test_cleaning_handles_missing_columns_per_file(spark, exports, tmp_path):
    assert collect_sorted_tuples(
        intake.clean_listing_files(spark, exports, str(tmp_path))
    ) == [
        (0, 1, 11, "keep", None, "North", "Đông Nam", None, None, 6e7),
        (0, 3, None, "keep", None, None, None, None, None, None),
        (0, 4, 14, "drop", "area_out_of_range", None, None, None, None, None),
        (1, 1, -1, "drop", "bedrooms_outlier", None, None, None, None, None),
        (1, 2, None, "keep", None, None, None, None, None, 8e7),
        (1, 3, None, "keep", None, None, None, None, None, 8e7),
    ]
    assert spark.read.parquet(f"{tmp_path}/cleaned_listings.parquet").count() == 4
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/cleaning_log.parquet")
    ) == [
        (0, 4, 14, "area_out_of_range", 5.0, "drop"),
        (1, 1, -1, "bedrooms_outlier", 11.0, "drop"),
    ]
    assert read_text(tmp_path / "error_summary.txt").splitlines() == [
        "Logged as outliers: 2 rows",
        "Structural errors:",
        "- column 'district' is absent for 3 rows",
        "- column 'direction' is absent for 3 rows",
        "- 2 rows have no district",
    ]


def test_every_file_gets_a_structure_report(spark, exports):
    missing_columns = [
        name
        for name in LISTINGS_SCHEMA.names
        if name not in ("bedrooms", "price_per_m2")
    ]
    reports = [
        row[2:]
        for row in collect_sorted_tuples(intake.file_structure_errors(spark, exports))
    ]
    assert reports[0][:5] + reports[0][6:] == ("loaded", 3, 2, False, False, 2)
    assert reports[1:] == [
        ("loaded", 3, 0, True, True, missing_columns, None),
        ("loaded", 0, 0, False, False, [], 0),
        *((status, *[None] * 6) for status in ("empty", "empty", "unsupported")),
    ]


def test_loads_exports_from_directory(spark, exports, tmp_path):
    for name, body in FILES.items():
        (tmp_path / name).write_bytes((body or "").encode())
    loaded_df = intake.load_listing_files(spark, exports, exports_dir=str(tmp_path))
    assert collect_sorted_tuples(loaded_df.filter("listing_id = 11"), "title") == [
        ('two\r\nlines, "quoted" \\',)
    ]
    assert loaded_df.count() == 6
    intake_log_df = stream_file_intake(spark, exports, exports_dir=str(tmp_path)).drop(
        "file_id"
    )
    assert set(collect_sorted_tuples(intake_log_df)) == set(
        collect_sorted_tuples(stream_file_intake(spark, exports).drop("file_id"))
    )
    with pytest.raises(FileNotFoundError):
        intake.load_listing_files(spark, exports, exports_dir=f"{tmp_path}/absent")


def test_parsed_sample_exports_match_stdlib_csv_reader(spark):
    sample_dir = get_sample_dir("sf0.01")
    expected = []
    for file in pq.read_table(f"{sample_dir}/listing_files.parquet").to_pylist():
        if not file["body"] or not file["file_name"].lower().endswith(".csv"):
            continue
        stream = io.StringIO(file["body"].removeprefix("\ufeff"), newline="")
        try:
            for record_no, record in enumerate(
                csv.DictReader(stream, strict=True), start=1
            ):
                if None not in record:
                    text_values = (
                        record.get(name) or None
                        for name in ("title", "description", "ward")
                    )
                    expected.append((file["file_id"], record_no, *text_values))
        except csv.Error as error:
            assert "unexpected end of data" in str(error)
    loaded_df = intake.load_listing_files(spark, sample_dir)
    columns = ["file_id", "record_no", "title", "description", "ward"]
    assert collect_sorted_tuples(loaded_df, *columns) == sorted(expected)


@settings(max_examples=3, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.text(' ",\\\r\naữ', max_size=5)] * 2), min_size=60, unique=True
    )
)
def test_csv_round_trip_preserves_arbitrary_text(spark, records):
    records = [*records, ('""' * 50_000, "x\r" * 50_000)]
    body = io.StringIO()
    csv.writer(body).writerows([("title", "ward"), *records])
    file = {"file_id": 1, "file_name": "any.csv", "body": body.getvalue()}
    parsed_df = csv_exports.parse_files(make_dataframe(spark, "listing_files", [file]))
    assert collect_sorted_tuples(parsed_df, "record_no", "title", "ward") == [
        (record_no, title or None, ward or None)
        for record_no, (title, ward) in enumerate(records, 1)
    ]
