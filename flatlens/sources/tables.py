"""Schema-aware table readers. A table is a file or folder whose extension determines its format."""

import json
from collections.abc import Iterable, Sequence
from pathlib import PurePosixPath

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegralType, StructField, StructType

from flatlens.functions.parsing import parse_whole_number
from flatlens.schemas import TABLE_SCHEMAS, nan_to_null, add_missing_columns
from flatlens.sources import storage

# RFC 4180: header row, quotes escaped by doubling, line breaks and surrounding spaces preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Fail fast on malformed records or mismatched headers rather than produce incorrect results.
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**CSV_DIALECT, "mode": "FAILFAST", "enforceSchema": "false"},
    "json": {"mode": "FAILFAST"},
}


def get_file_format(path: str) -> str:
    """Return the lowercase extension of ``path``, without the dot."""
    return PurePosixPath(path).suffix.lower().removeprefix(".")


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns of ``schema`` by name. Missing columns and NaN values become null."""
    reader = _build_reader(spark, path)
    if get_file_format(path) != "csv":
        return nan_to_null(reader.schema(schema).load())
    raw_df = reader.load()
    typed_df = raw_df.select(
        *(_cast_from_string(field) for field in schema if field.name in raw_df.columns)
    )
    return nan_to_null(add_missing_columns(typed_df, schema).select(*schema.names))


def get_stored_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the column names present in the stored table."""
    return _build_reader(spark, path).load().columns


def _build_reader(spark: SparkSession, path: str) -> DataFrameReader:
    path = storage.require_path(spark, path)
    file_format = get_file_format(path)
    if file_format not in _READ_OPTIONS:
        raise ValueError(
            f"Unsupported format of {path}: tables are {', '.join(_READ_OPTIONS)}"
        )
    return spark.read.format(file_format).options(
        path=path, **_READ_OPTIONS[file_format]
    )


def _cast_from_string(field: StructField) -> Column:
    column = F.col(field.name)
    if isinstance(field.dataType, ArrayType):
        return F.from_json(column, field.dataType).alias(field.name)
    if isinstance(field.dataType, IntegralType):
        column = parse_whole_number(column)
    return column.try_cast(field.dataType).alias(field.name)


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load(
    spark: SparkSession, data_dir: str, name: str, path: str | None = None
) -> DataFrame:
    """Read the input table ``name`` from ``data_dir``, or from ``path`` if given."""
    return read_table(
        spark, path or get_table_path(data_dir, name), TABLE_SCHEMAS[name]
    )


def read_json_document(spark: SparkSession, path: str) -> dict:
    """Read a small JSON document, such as a model's settings."""
    return json.loads(
        spark.read.text(storage.require_path(spark, path), wholetext=True).first().value
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, e.g. of fitted parameters, using Arrow to avoid Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
