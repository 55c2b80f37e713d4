from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flatlens.functions import codes, parsing
from flatlens.functions.dates import month_of
from flatlens.functions.numbers import magnitude_bucket
from flatlens.functions.places import normalize_district
from flatlens.functions.prices import log_price, price_band
from flatlens.schemas import DOUBLE, TEXT, TIME, build_schema
from flatlens.sources.tables import create_local_dataframe


def apply(spark, function, values, data_type=TEXT):
    df = create_local_dataframe(
        spark, [(value,) for value in values], build_schema(value=data_type)
    )
    return dict(df.select("value", function(F.col("value"))).collect())


def test_normalize_district_trims_whitespace_and_nulls_placeholders(spark):
    expected = {
        " Quận 7\t": "Quận 7",
        "\u3000Quận  7\u00a0\n": "Quận  7",
        "QUẬN 7": "QUẬN 7",
        "Nancy": "Nancy",
        "\u200bnan": "\u200bnan",
        **dict.fromkeys(["", " \n", "nan", " None ", "NULL", None]),
    }
    assert apply(spark, normalize_district, expected) == expected


def test_code_to_label_parses_strings_and_truncates_decimals(spark):
    expected = {"1": "Đông", "5.9": "Đông Nam", " 8 ": "Tây Bắc"}
    expected |= dict.fromkeys(["0", "0.9", "9", "-1", "abc", "NaN", "1e30", "", None])
    assert (
        apply(spark, lambda code: codes.code_to_label(code, codes.DIRECTIONS), expected)
        == expected
    )


def test_unused_legal_code_has_no_label(spark):
    expected = {2.0: "Sổ hồng lâu dài", 3.0: None, 4.0: "Hợp đồng mua bán"}
    actual = apply(
        spark,
        lambda code: codes.code_to_label(code, codes.LEGAL_STATUSES),
        expected,
        DOUBLE,
    )
    assert actual == expected


def test_price_band_assigns_boundary_values_to_higher_band(spark):
    expected = {
        49_999_999.0: "thap",
        5e7: "trung_cap",
        9e7: "trung_cao",
        1.5e8: "cao",
        None: None,
    }
    assert apply(spark, price_band, expected, DOUBLE) == expected


def test_log_price_clamps_negative_prices_to_zero(spark):
    actual = apply(
        spark, lambda price: F.expm1(log_price(price)), [-5.0, 0.0, 7e7, None], DOUBLE
    )
    assert actual == {-5.0: 0, 0.0: 0, 7e7: pytest.approx(7e7), None: None}


def test_month_of_ignores_session_time_zone(spark, configured):
    expected = {
        datetime(2024, 3, 31, 23, 59): "2024-03",
        datetime(2024, 4, 1): "2024-04",
    }
    with configured({"spark.sql.session.timeZone": "Pacific/Kiritimati"}):
        assert apply(spark, month_of, expected, TIME) == expected


def test_parse_number_rejects_malformed_and_non_finite_values(spark):
    expected = {"7": 7, " -1.5 ": -1.5, "+.5": 0.5, "2.": 2, "3.2E9": 3.2e9}
    expected |= dict.fromkeys(
        ["1,5", "nan", "inf", "1e999", "5d", "0x1p3", "7\n", "7 m2", "", "."]
    )
    assert apply(spark, parsing.parse_number, expected) == expected


def test_parse_digits_accepts_only_digits(spark):
    expected = {"007": 7, "9007199254740993": 9007199254740993}
    expected |= dict.fromkeys(["7.0", " 7", "-7", "#REF", "9" * 20])
    assert apply(spark, parsing.parse_digits, expected) == expected


def test_parse_whole_number_accepts_decimal_and_scientific_notation(spark):
    expected = {"7.0": 7, "5e9": 5_000_000_000, "9007199254740993": 9007199254740993}
    expected |= dict.fromkeys(["7.5", "1e30", "x"])
    assert apply(spark, parsing.parse_whole_number, expected) == expected


def test_parse_timestamp_accepts_only_one_format(spark):
    expected = {
        "2024-02-29 01:02:03": datetime(2024, 2, 29, 1, 2, 3),
        "2024-02-29 01:02:03.25": datetime(2024, 2, 29, 1, 2, 3, 250_000),
        **dict.fromkeys(["2023-02-29 01:02:03", "2024-02-29", "2024-02-29T01:02:03"]),
    }
    assert apply(spark, parsing.parse_timestamp, expected) == expected


def test_parse_sheet_time_rounds_to_milliseconds(spark):
    expected = {
        "0": datetime(1899, 12, 30),
        "45292.5": datetime(2024, 1, 1, 12),
        "45292.00000001": datetime(2024, 1, 1, 0, 0, 0, 1000),
        **dict.fromkeys(["1e300", "-1e7", "soon"]),
    }
    assert apply(spark, parsing.parse_sheet_time, expected) == expected


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=20))
def test_magnitude_bucket_is_monotonic(spark, values):
    buckets = apply(spark, lambda value: magnitude_bucket(value, 1024), values, DOUBLE)
    buckets_in_value_order = [buckets[value] for value in sorted(buckets)]
    assert buckets_in_value_order == sorted(buckets_in_value_order)
