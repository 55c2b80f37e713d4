"""Parser for the crawler's CSV exports.

Spark's CSV reader applies one header to all files and cannot number records or report why one is
malformed. Headers vary between exports, so the files are parsed with regular expressions
instead, which still keeps all processing in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlens.functions import parsing
from flatlens.functions.places import normalize_district
from flatlens.functions.rules import passes_rules
from flatlens.schemas import DOUBLE, EXPORTED_LISTINGS_SCHEMA, INT, LONG, TEXT, TIME
from flatlens.sources import deliveries

RECORD_KEY = ("file_id", "record_no")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = (
    rf"(?:\A\uFEFF)?+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
)
_UNCLOSED_QUOTE_PATTERN = rf'\A"{_QUOTED_TEXT_PATTERN}\z'

_PARSERS = {
    TEXT: lambda text: F.when(text != "", text),
    DOUBLE: parsing.parse_number,
    LONG: parsing.parse_digits,
    INT: lambda text: parsing.parse_whole_number(text).try_cast("int"),
    TIME: parsing.parse_timestamp,
}


def _fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Parse CSV files into one row per record, with the file status and typed listing columns.

    A file with no records yields one row with a null ``record_no``. Malformed records have a
    ``reject_reason``. The raw text of malformed records and unsupported files is in ``unread_text``.
    """
    is_csv = deliveries.has_suffix("csv")
    lines = F.col("lines")
    header = F.col("header")
    fields = F.col("fields")
    raw_records = F.array_remove(
        F.regexp_extract_all("body", F.lit(_RECORD_PATTERN)), ""
    )
    status = (
        F.when(~is_csv, "unsupported")
        .when(header.isNull(), "empty")
        .otherwise("loaded")
    )
    files_with_headers = (
        files.withColumns(
            {
                "lines": F.when(is_csv, raw_records),
                "body": F.when(~is_csv, F.col("body")),
            }
        )
        .withColumn("header", F.transform(_fields(F.get(lines, 0)), _unquote))
        .withColumns(
            {
                "file_status": status,
                "absent_columns": deliveries.absent_columns(header),
                "positions": deliveries.column_positions(header),
                "width": F.array_size(header),
            }
        )
    )
    metadata_columns = ["file_id", "file_name", "file_status", "absent_columns"]
    records = F.posexplode_outer(F.slice(lines, 2, F.array_size(lines))).alias(
        "index", "record"
    )
    reject_reason = F.when(
        F.try_element_at(fields, F.lit(-1)).rlike(_UNCLOSED_QUOTE_PATTERN),
        "ends_inside_quotes",
    )
    reject_reason = reject_reason.when(
        F.array_size(fields) > F.col("width"), "too_many_fields"
    )
    return (
        files_with_headers.select(
            *metadata_columns, "body", "positions", "width", records
        )
        .withColumn("fields", _fields(F.col("record")))
        .withColumns(
            {"reject_reason": reject_reason, "cells": F.transform(fields, _unquote)}
        )
        .select(
            *metadata_columns,
            (F.col("index") + 1).alias("record_no"),
            "reject_reason",
            F.nvl2("reject_reason", "record", "body").alias("unread_text"),
            *deliveries.typed_columns(F.col("cells"), F.col("positions"), _PARSERS),
        )
    )


def _is_loaded() -> Column:
    return F.col("record_no").isNotNull() & F.col("reject_reason").isNull()


def loaded_records(parsed: DataFrame) -> DataFrame:
    """Return the well-formed records from ``parse_files`` as listings."""
    columns = [*RECORD_KEY, *EXPORTED_LISTINGS_SCHEMA.names, "absent_columns"]
    return parsed.filter(_is_loaded()).select(*columns)


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the malformed records with their raw text so they can be repaired."""
    malformed_records = parsed.filter(F.col("reject_reason").isNotNull())
    return malformed_records.select(
        *RECORD_KEY, "file_name", "reject_reason", "unread_text"
    )


def unsupported_files(parsed: DataFrame) -> DataFrame:
    """Return the files without a CSV extension, with their raw text."""
    non_csv_files = parsed.filter(F.col("file_status") == "unsupported")
    return non_csv_files.select("file_id", "file_name", "unread_text")


def file_tallies(parsed: DataFrame) -> DataFrame:
    """Return one row per file with its status, missing columns and record counts by outcome."""
    is_loaded = _is_loaded()
    return parsed.groupBy("file_id", "file_name", "file_status", "absent_columns").agg(
        F.count_if(is_loaded).alias("record_count"),
        F.count_if(is_loaded & passes_rules()).alias("kept_count"),
        F.count_if(is_loaded & ~passes_rules()).alias("dropped_count"),
        F.count("reject_reason").alias("rejected_count"),
        F.count_if(is_loaded & normalize_district("district").isNull()).alias(
            "missing_districts"
        ),
    )
