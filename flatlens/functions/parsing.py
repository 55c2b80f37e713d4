"""Parse exported cell text into typed values. Unparseable values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_DIGITS_PATTERN = r"\A\d++\z"
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d++)?\z"

# Excel serial dates count days from this epoch; the range covers the years 1 to 9999.
_EXCEL_EPOCH = "1899-12-30"
_EXCEL_SERIAL_RANGE = (-693_593, 2_958_465)
_MILLISECONDS_PER_DAY = 86_400_000


def parse_number(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation, allowing surrounding spaces."""
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_digits(text: Column) -> Column:
    """Parse a digits-only identifier as a bigint."""
    return F.when(text.rlike(_DIGITS_PATTERN), text.try_cast("bigint"))


def parse_whole_number(text: Column) -> Column:
    """Parse an integer in any notation. Digits-only strings keep full precision beyond 2^53."""
    number = text.try_cast("double")
    integer = F.when(
        text.rlike(_NUMBER_PATTERN) & (number % 1 == 0), number.try_cast("bigint")
    )
    return F.coalesce(parse_digits(text), integer)


def parse_timestamp(text: Column) -> Column:
    """Parse a local ``yyyy-MM-dd HH:mm:ss`` timestamp with optional fractional seconds."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_sheet_time(text: Column) -> Column:
    """Parse an Excel serial date as a local timestamp, rounded to the nearest millisecond."""
    days = parse_number(text)
    millis = F.round(days * _MILLISECONDS_PER_DAY).try_cast("bigint")
    valid_millis = F.when(days.between(*_EXCEL_SERIAL_RANGE), millis)
    return F.timestamp_add(
        "MILLISECOND", valid_millis, F.lit(_EXCEL_EPOCH).cast("timestamp_ntz")
    )
